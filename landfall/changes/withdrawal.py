"""Loads that can be rolled back, slice by slice and in any order."""

from functools import partial

from pyspark.sql import DataFrame

from landfall.changes.load import RELOAD_DAY, ChangeLoader, LoadReport, ParsedChanges
from landfall.concurrency import run_concurrently
from landfall.functions.times import folder_time
from landfall.operators.changes import apply_changes, prefilter_by_tables
from landfall.plans.slices import TimeSlice, slice_folder
from landfall.sinks.journal import LoadJournal


class ReversibleLoader:
    """Loads subsets of an `archive` of capture rows by day, recording their files in the journal.

    Rows overwritten by a reload can be rebuilt from the archive, except for those that predate
    all journaled loads. Those are backed up to `<target>_baseline` on the target's first reload.
    """

    def __init__(self, loader: ChangeLoader, archive: DataFrame):
        self._loader, self._archive = loader, archive
        self._warehouse = loader.warehouse
        self._journal = LoadJournal(loader.warehouse)

    def load(self, captures: DataFrame) -> LoadReport:
        """Load the files in `captures` that belong to a slice and have not been loaded yet."""
        new_captures = self._journal.unlisted(
            captures.filter(folder_time().isNotNull())
        )
        with self._loader.stage(new_captures, "day") as parsed:
            reloaded_targets = filter(parsed.last_reload, self._loader.feeds.targets)
            self._together(
                [partial(self._keep_baseline, target) for target in reloaded_targets]
            )
            report = self._loader.write(parsed)
        self._journal.record(new_captures)
        return report

    def withdraw(self, time_slice: TimeSlice) -> list[str]:
        """Roll back a slice as if it had been empty, and return the targets it had written to."""
        loader, warehouse = self._loader, self._warehouse
        is_outside_slice = ~slice_folder(time_slice.depth).eqNullSafe(time_slice.folder)
        with loader.stage(
            self._journal.listed(time_slice.rows_of(self._archive)), "day"
        ) as slice_changes:
            if not slice_changes.captured_rows:
                return []
            affected_targets = list(filter(slice_changes.count, loader.feeds.targets))
            reloaded_targets = [
                target
                for target in affected_targets
                if warehouse.exists(_baseline_table_name(target))
            ]
            appended_targets = [
                target for target in affected_targets if target not in reloaded_targets
            ]
            self._together(
                [
                    partial(self._subtract, slice_changes, target)
                    for target in appended_targets
                ]
            )
        if reloaded_targets:
            rebuild_loader = loader.only(reloaded_targets)
            other_captures = self._journal.listed(
                self._archive.filter(is_outside_slice)
            )
            with rebuild_loader.stage(
                prefilter_by_tables(other_captures, rebuild_loader.feeds.tables), "day"
            ) as remaining:
                self._together(
                    [
                        partial(self._restore, remaining, target)
                        for target in reloaded_targets
                    ]
                )
        if slice_changes.rejected_rows:
            warehouse.save(
                loader.quarantine,
                warehouse.read(loader.quarantine).filter(is_outside_slice),
            )
        # Update the journal last, so that a rollback that fails midway can be retried.
        self._journal.forget(time_slice)
        return affected_targets

    def _keep_baseline(self, target: str) -> None:
        if not self._warehouse.exists(_baseline_table_name(target)):
            feeds = self._loader.feeds.into(target)
            loaded_images = apply_changes(self._journal.listed(self._archive), feeds)
            self._warehouse.create_as(
                _baseline_table_name(target), self._without(target, loaded_images)
            )

    def _subtract(self, slice_changes: ParsedChanges, target: str) -> None:
        self._warehouse.overwrite_by_position(
            target, self._without(target, slice_changes.images(target))
        )

    def _restore(self, remaining: ParsedChanges, target: str) -> None:
        warehouse = self._warehouse
        last_reload = remaining.last_reload(target)
        rows = warehouse.align(
            target,
            self._loader.table_rows(target, remaining.images(target, last_reload)),
        )
        restored_rows = (
            rows
            if last_reload
            else rows.union(warehouse.read(_baseline_table_name(target)))
        )
        warehouse.overwrite_by_position(target, restored_rows)
        warehouse.set_properties(target, {RELOAD_DAY: remaining.reload_day(target)})

    def _without(self, target: str, images: DataFrame) -> DataFrame:
        rows = self._warehouse.align(target, self._loader.table_rows(target, images))
        return self._warehouse.read(target).exceptAll(rows)

    def _together(self, actions: list) -> None:
        run_concurrently(self._warehouse.spark, actions)


def _baseline_table_name(target: str) -> str:
    return f"{target}_baseline"
