"""Multi-slice loads that can resume after a stop or a crash."""

from collections.abc import Callable, Iterable
from contextlib import closing
from functools import partial
from itertools import takewhile

from pyspark.sql import SparkSession

from landfall.changes.load import ChangeLoader, LoadReport, ParsedChanges, TargetWrite
from landfall.concurrency import run_concurrently
from landfall.plans.feeds import Feeds
from landfall.plans.slices import Hub, TimeSlice
from landfall.sinks.ledger import FINISHED, STARTED, Ledger
from landfall.sinks.warehouse import Warehouse
from landfall.sources.archive import CaptureArchive
from landfall.sources.captures import CaptureSource

# Returns whether a slice may now be written to a table.
WritePredicate = Callable[[TimeSlice, str], bool]


class ResumableRun:
    """Loads slices in order, writing each table exactly once per slice across restarts.

    The ledger records the start and finish of each write. A write with no recorded finish may
    have been applied fully, partially or not at all, so it is retried with only the rows missing
    from the table; the audit columns identify a slice's rows.
    """

    def __init__(
        self, loader: ChangeLoader, source: CaptureSource, hub: Hub, ledger: Ledger
    ):
        self._loader = loader
        self._source = source
        self._hub = hub
        self._ledger = ledger

    def run(
        self,
        slices: Iterable[TimeSlice],
        may_write: WritePredicate = lambda *args: True,
    ) -> bool:
        """Load the pending `slices` and return whether all of them completed.

        `may_write` is called before each write begins. The first time it returns False, the run
        finishes the writes already allowed and stops.
        """
        pending_slices = [
            time_slice
            for time_slice in slices
            if not self._ledger.is_complete(time_slice)
        ]
        captures = (
            self._source.read(self._hub, [time_slice]) for time_slice in pending_slices
        )
        with closing(self._loader.parse_each(captures)) as parsed_slices:
            return all(
                self._load(*pair, may_write)
                for pair in zip(pending_slices, parsed_slices)
            )

    def _load(
        self, time_slice: TimeSlice, parsed: ParsedChanges, may_write: WritePredicate
    ) -> bool:
        loader = self._loader
        loader.admit(parsed)
        finished = self._ledger.tables(time_slice, FINISHED)
        interrupted = self._ledger.tables(time_slice, STARTED) - finished
        tables = [target for target in loader.feeds.targets if parsed.count(target)]
        tables += [loader.quarantine] if parsed.rejected_rows else []
        pending = [table for table in tables if table not in finished]
        allowed = list(takewhile(partial(may_write, time_slice), pending))
        writes = run_concurrently(
            loader.warehouse.spark,
            [
                partial(self._write, parsed, time_slice, name, name in interrupted)
                for name in allowed
            ],
        )
        LoadReport(parsed.captured_rows, parsed.rejected_rows, tuple(writes)).checked()
        if allowed == pending:
            self._ledger.record_complete(time_slice)
        return allowed == pending

    def _write(
        self, parsed: ParsedChanges, time_slice: TimeSlice, table: str, is_retry: bool
    ) -> TargetWrite:
        self._ledger.record(time_slice, table, STARTED)
        if table == self._loader.quarantine:
            self._loader.write_rejects(parsed, is_retry)
            write = TargetWrite(table, "written")
        else:
            write = self._loader.write_target(parsed, table, is_retry)
        if not write.error:
            self._ledger.record(time_slice, table, FINISHED)
        return write


def resume_changes(
    spark: SparkSession,
    slice_text: str,
    depth: str,
    archive_root: str,
    namespace: str,
    entity: str,
    feed_file: str,
    *,
    last_slice_text: str,
    ledger_path: str,
    database: str | None = None,
    file_format: str = "avro",
    strict: bool = True,
) -> None:
    """Like `load_changes`, but slice by slice, skipping work the ledger records as complete."""
    slices = TimeSlice.parse_range(slice_text, last_slice_text, depth)
    hub = Hub(namespace, entity).lower()
    loader = ChangeLoader(
        Feeds.read(spark, feed_file), Warehouse(spark, database), strict
    )
    archive = CaptureArchive(spark, archive_root, file_format)
    ResumableRun(loader, archive, hub, Ledger(spark, ledger_path)).run(slices)
