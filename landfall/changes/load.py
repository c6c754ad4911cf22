"""CDC job that routes captured database changes into their source-image tables.

A load parses its capture rows once, counts the rows per target, and then writes each target once.
A REFRESH row indicates a full reload at the source, so its target is overwritten; all other
targets are appended to. Appends are not idempotent: rerunning a slice duplicates its rows. See
`landfall.changes.resume` for runs that are safe to retry.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from landfall.concurrency import prefetch_resources, run_concurrently
from landfall.errors import (
    ColumnMismatch,
    InvalidLaunch,
    LoadError,
    MissingTable,
    RejectedRows,
)
from landfall.functions.expressions import built_once, no_rows, quoted
from landfall.functions.times import enqueue_time
from landfall.operators.changes import (
    audit_values,
    from_table_layout,
    is_accepted,
    open_envelopes,
    rejected_rows,
    route_envelopes,
    to_table_layout,
    with_images,
)
from landfall.plans.feeds import AUDIT_COLUMNS, Feeds
from landfall.plans.slices import Hub, TimeSlice, slice_folder
from landfall.sinks.journal import LoadJournal
from landfall.sinks.quarantine import CHANGE_QUARANTINE, QUARANTINE_COLUMNS
from landfall.sinks.warehouse import SPARK_ERRORS, Warehouse, build_string_schema
from landfall.sources.archive import CaptureArchive
from landfall.sources.captures import CaptureSource, repartition_slice
from landfall.storage import Scratch

# Table property storing the day folder of the last full reload written to a target.
RELOAD_DAY = "landfall.reload_day"

_STATUS_BY_ERROR = {MissingTable: "missing_target", ColumnMismatch: "column_mismatch"}
_MIN_ROWS_PER_FILE = 20_000
# Bytes a cached row uses for each configured column that is missing from its message.
_MISSING_CELL_BYTES = 32


@dataclass(frozen=True)
class TargetWrite:
    """Write result for one target: written, no_rows, missing_target, column_mismatch or failed."""

    target_table: str
    status: str
    write_mode: str | None = None
    rows_ready: int = 0
    rows_written: int = 0
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    captured_rows: int
    rejected_rows: int
    targets: tuple[TargetWrite, ...]

    @property
    def written(self) -> list[TargetWrite]:
        return [result for result in self.targets if result.status == "written"]

    def checked(self) -> "LoadReport":
        """Return this report, or raise `TargetsFailed` if any target failed."""
        if any(result.error for result in self.targets):
            raise TargetsFailed(self)
        return self


class TargetsFailed(LoadError):
    """Raised when some target writes fail. The rest completed; see `report` for details."""

    def __init__(self, report: LoadReport):
        super().__init__(
            "; ".join(result.error for result in report.targets if result.error)
        )
        self.report = report


class ParsedChanges:
    """Parsed, routed and counted capture rows, ready to be written to each target."""

    def __init__(self, parsed_df: DataFrame, skipped_rows: int = 0):
        self._outcomes = parsed_df
        # Safe to collect: one row per target and slice, regardless of input size.
        slice_stats = (
            parsed_df.withColumn("task", F.spark_partition_id())
            .groupBy("target_table", "slice")
            .agg(
                F.max("task").alias("last_task"),
                F.count("*").alias("rows"),
                F.count_if(~F.col("cancels")).alias("captured"),
                F.count("reason").alias("rejected"),
                F.bool_or(F.col("audit_msg_operation") == "REFRESH").alias("reloads"),
                F.max("reload_day").alias("reload_day"),
            )
            .collect()
        )
        self.captured_rows = skipped_rows + sum(stats.captured for stats in slice_stats)
        self.rejected_rows = sum(stats.rejected for stats in slice_stats)
        self._tasks = 1 + max((stats.last_task for stats in slice_stats), default=0)
        self._tallies: dict[str, list[Row]] = defaultdict(list)
        for stats in slice_stats:
            self._tallies[stats.target_table].append(stats)

    def rejects(self) -> DataFrame:
        unrouted_df = self._outcomes.filter("target_table IS NULL")
        return self._in_few_files(rejected_rows(unrouted_df), self.rejected_rows)

    def reload_day(self, target: str) -> str:
        """Return the latest day folder with a REFRESH row for the target, or an empty string."""
        return max(
            (stats.reload_day or "" for stats in self._tallies[target]), default=""
        )

    def last_reload(self, target: str) -> str | None:
        """Return the latest slice with a REFRESH row for the target, or None."""
        reload_slices = (
            stats.slice for stats in self._tallies[target] if stats.reloads
        )
        return max(filter(None, reload_slices), default=None)

    def count(self, target: str, since: str | None = None) -> int:
        """Return the row count of `images` for the same arguments."""
        slice_stats = self._tallies[target]
        return sum(
            stats.rows for stats in slice_stats if (stats.slice or "") >= (since or "")
        )

    def images(self, target: str, since: str | None = None) -> DataFrame:
        """Return the target's image rows with their `slice`, optionally starting at `since`."""
        target_df = self._outcomes.filter(F.col("target_table") == target)
        filtered_df = (
            target_df if since is None else target_df.filter(F.col("slice") >= since)
        )
        return self._in_few_files(filtered_df, self.count(target, since))

    def _in_few_files(self, df: DataFrame, row_count: int) -> DataFrame:
        """Rebalance sparse partitions to avoid small files. Large outputs are never shuffled."""
        is_sparse = self._tasks > 1 and row_count < self._tasks * _MIN_ROWS_PER_FILE
        return df.hint("rebalance") if is_sparse else df


class ChangeLoader:
    """Loads capture rows into the existing target tables of the given feeds.

    In strict mode, rejected rows raise `RejectedRows` before anything is written. Otherwise they
    are written to the quarantine table and the remaining rows are loaded.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        strict: bool = True,
        quarantine_table: str = CHANGE_QUARANTINE,
    ):
        self.feeds = feeds
        self.warehouse = warehouse
        self.strict = strict
        self.quarantine = quarantine_table

    def only(self, targets: Sequence[str] | None) -> "ChangeLoader":
        """Return a loader restricted to `targets`, or this loader if `targets` is None."""
        if targets is None:
            return self
        if unknown := sorted(set(targets) - set(self.feeds.targets)):
            raise InvalidLaunch("bad_target", f"no feed writes to {', '.join(unknown)}")
        return ChangeLoader(
            self.feeds.into(*targets), self.warehouse, self.strict, self.quarantine
        )

    def load(self, captures_df: DataFrame, depth: str | None = None) -> LoadReport:
        """Load `captures_df` as one slice, or as if its `depth` slices were loaded sequentially.

        In both cases, each target is written once.
        """
        with (
            self.stage(captures_df, depth) if depth else self.parse(captures_df)
        ) as parsed:
            return self.write(parsed)

    @contextmanager
    def parse(
        self, captures_df: DataFrame, depth: str | None = None
    ) -> Iterator[ParsedChanges]:
        """Parse a slice or batch once and cache the required columns until the context exits.

        Each partition is cached as one block, so a large slice is first repartitioned by size.
        A message with few columns, such as a delete by key, still expands to all its feed's columns.
        """
        max_columns = max((len(feed.columns) for feed in self.feeds), default=0)
        repartitioned_df = repartition_slice(
            captures_df, parsed_bytes=max_columns * _MISSING_CELL_BYTES
        )
        # Sort so that each target's write can prune the cached batches of other targets.
        parsed_df = self._outcomes(repartitioned_df, depth).sortWithinPartitions(
            "target_table"
        )
        try:
            yield ParsedChanges(parsed_df.persist())
        finally:
            parsed_df.unpersist()

    @contextmanager
    def stage(self, captures_df: DataFrame, depth: str) -> Iterator[ParsedChanges]:
        """Like `parse`, but for a range of slices that may not fit on the executors' local disks.

        The result is staged in shared storage, partitioned by target. Rows without a matching feed
        are only counted.
        """
        spark = self.warehouse.spark
        observation = Observation()
        should_stage = F.expr("target_table IS NOT NULL OR reason IS NOT NULL")
        parsed_df = self._outcomes(captures_df, depth)
        filtered_df = parsed_df.observe(
            observation, F.count_if(~should_stage).alias("rows")
        ).filter(should_stage)
        with Scratch(spark, "parsed") as staging_dir:
            filtered_df.write.partitionBy("target_table").parquet(staging_dir.path)
            staged_df = spark.read.schema(parsed_df.schema).parquet(staging_dir.path)
            yield ParsedChanges(staged_df, observation.get["rows"])

    def parse_slices(
        self, source: CaptureSource, hub: Hub, slices: Sequence[TimeSlice]
    ) -> AbstractContextManager[ParsedChanges]:
        captures_df = source.read(hub, slices)
        return (
            self.stage(captures_df, slices[0].depth)
            if len(slices) > 1
            else self.parse(captures_df)
        )

    def parse_each(self, slice_dfs: Iterable[DataFrame]) -> Iterator[ParsedChanges]:
        """Yield the parsed rows of each slice in order, prefetching the next few slices."""
        return prefetch_resources(self.warehouse.spark, map(self.parse, slice_dfs))

    def write(self, parsed: ParsedChanges) -> LoadReport:
        """Write all targets concurrently. A failed write does not stop the others;
        `TargetsFailed` is raised after all writes have been attempted."""
        self.admit(parsed)
        write_tasks = [
            partial(self.write_target, parsed, target) for target in self.feeds.targets
        ]
        write_tasks.append(partial(self.write_rejects, parsed))
        *results, _ = run_concurrently(self.warehouse.spark, write_tasks)
        return LoadReport(
            parsed.captured_rows, parsed.rejected_rows, tuple(results)
        ).checked()

    def admit(self, parsed: ParsedChanges) -> None:
        if self.strict and parsed.rejected_rows:
            raise RejectedRows(parsed.captured_rows, parsed.rejected_rows)

    def write_target(
        self, parsed: ParsedChanges, target: str, redo: bool = False
    ) -> TargetWrite:
        """Write one target by column position. With `redo`, skip rows already in the table."""
        reload_slice = parsed.last_reload(target)
        row_count = parsed.count(target, since=reload_slice)
        if not row_count:
            return TargetWrite(target, "no_rows")
        result = TargetWrite(
            target,
            "written",
            "append" if reload_slice is None else "overwrite",
            row_count,
        )
        try:
            df = self.table_rows(target, parsed.images(target, reload_slice))
            if reload_slice is None:
                self.warehouse.append_by_position(
                    target, self._unwritten(target, df, redo)
                )
            else:
                self.warehouse.overwrite_by_position(target, df)
                self.warehouse.set_properties(
                    target, {RELOAD_DAY: parsed.reload_day(target)}
                )
        except (LoadError, *SPARK_ERRORS) as error:
            return replace(
                result,
                status=_STATUS_BY_ERROR.get(type(error), "failed"),
                error=str(error),
            )
        return replace(result, rows_written=row_count)

    def write_rejects(self, parsed: ParsedChanges, redo: bool = False) -> None:
        if parsed.rejected_rows:
            rejected_df = self._unwritten(self.quarantine, parsed.rejects(), redo)
            self.warehouse.append_by_name(self.quarantine, rejected_df)

    def table_rows(
        self, target: str, images_df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Project image rows and `extra_columns` to the target's column names and order."""
        self.warehouse.require(target)
        columns = image_columns(self.warehouse, target, *extra_columns)
        data_columns = columns[: -len(AUDIT_COLUMNS)]
        _validate_column_count(self.feeds, target, data_columns)
        df = to_table_layout(images_df, data_columns, *extra_columns).toDF(
            *columns, *extra_columns
        )
        target_columns = self.warehouse.schema(target).names
        return (
            df
            if df.columns == target_columns
            else df.selectExpr(*map(quoted, target_columns))
        )

    def _outcomes(self, captures_df: DataFrame, depth: str | None) -> DataFrame:
        images_df = with_images(
            route_envelopes(open_envelopes(captures_df), self.feeds), self.feeds
        )
        # Give a single slice a unique name so that two loads of it do not share a cache entry.
        slice_name = slice_folder(depth) if depth else F.lit(uuid.uuid4().hex[-12:])
        return images_df.select(slice_name.alias("slice"), *_outcome_columns())

    def _unwritten(self, table: str, df: DataFrame, redo: bool) -> DataFrame:
        """Exclude rows already in `table` when `redo` is set.

        Only existing rows within the slice's sequence number and enqueue time ranges are compared.
        """
        if not redo or not self.warehouse.exists(table):
            return df
        df = self.warehouse.align(table, df)
        existing_df = self.warehouse.read(table)
        if table == self.quarantine:
            sequence_col = "sequence_number"
            time_col = "enqueued_time_utc"
        else:
            _, sequence_col, _, time_col, *_ = image_columns(self.warehouse, table)[
                -len(AUDIT_COLUMNS) :
            ]
        enqueue_seconds = F.unix_seconds(enqueue_time(quoted(time_col)))
        range_exprs = [F.col(quoted(sequence_col)).try_cast("bigint"), enqueue_seconds]
        bounds = df.agg(
            *(F.array(F.min(expr), F.max(expr)) for expr in range_exprs)
        ).first()
        for expr, (lower, upper) in zip(range_exprs, bounds):
            existing_df = existing_df.filter(
                expr.isNull() | expr.between(F.lit(lower), F.lit(upper))
            )
        return df.exceptAll(existing_df)


def load_changes(
    spark: SparkSession,
    slice_text: str,
    depth: str,
    archive_root: str,
    namespace: str,
    entity: str,
    feed_file: str,
    *,
    last_slice_text: str | None = None,
    targets: Sequence[str] | None = None,
    journal: bool = False,
    database: str | None = None,
    file_format: str = "avro",
    strict: bool = True,
) -> LoadReport:
    """Run the CDC job for one archive slice, or for the range ending at `last_slice_text`.

    The arguments and feed file are validated before any capture file is opened. The hub name is
    lowercased. If `targets` is given, only those tables are written. With `journal`, the loaded
    files are recorded so that a streaming job can later take over without reprocessing them.
    """
    slices = TimeSlice.parse_range(slice_text, last_slice_text or slice_text, depth)
    hub = Hub(namespace, entity).lower()
    loader = ChangeLoader(
        Feeds.read(spark, feed_file), Warehouse(spark, database), strict
    )
    loader = loader.only(targets)
    archive = CaptureArchive(spark, archive_root, file_format)
    captures_df = archive.read(hub, slices)
    report = loader.load(captures_df, depth if len(slices) > 1 else None)
    if journal:
        LoadJournal(loader.warehouse).record(captures_df)
    return report


def image_columns(
    warehouse: Warehouse, target: str, *excluded_columns: str
) -> list[str]:
    """Return the target's columns in image order (data, then audit), minus `excluded_columns`."""
    columns = [
        name for name in warehouse.schema(target).names if name not in excluded_columns
    ]
    trailing_columns = [name.lower() for name in columns[-len(AUDIT_COLUMNS) :]]
    if trailing_columns == [name.lower() for name in AUDIT_COLUMNS]:
        return columns
    return [
        name
        for name in warehouse.declared_columns(target)
        if name not in excluded_columns
    ]


def _validate_column_count(feeds: Feeds, target: str, data_columns: list[str]) -> None:
    """Check that the target's feeds match its data column count, since writes are positional."""
    mismatched_counts = {len(feed.columns) for feed in feeds.into(target)} - {
        len(data_columns)
    }
    if mismatched_counts:
        expected, actual = (
            n + len(AUDIT_COLUMNS) for n in (len(data_columns), min(mismatched_counts))
        )
        raise ColumnMismatch(
            f"{target} has {expected} columns, but a feed makes {actual}"
        )


def create_targets(warehouse: Warehouse, feeds: Feeds) -> None:
    """Create any missing target tables for the feeds, using an all-string schema."""
    for feed in feeds:
        warehouse.create(
            feed.target_table, build_string_schema([*feed.columns, *AUDIT_COLUMNS])
        )


def read_targets(
    warehouse: Warehouse, targets: Iterable[str], *excluded_columns: str
) -> DataFrame:
    """Return the union of the given target tables as image rows."""
    empty_df = no_rows(
        warehouse.spark, build_string_schema(["key", *AUDIT_COLUMNS]).toDDL()
    )
    target_dfs = [
        from_table_layout(warehouse.read(name).selectExpr(*map(quoted, columns)), name)
        for name in targets
        for columns in [image_columns(warehouse, name, *excluded_columns)]
    ]
    return (
        reduce(DataFrame.unionByName, target_dfs)
        if target_dfs
        else from_table_layout(empty_df, "")
    )


@built_once
def _outcome_columns() -> tuple[Column, ...]:
    """Return the columns required for writing. Only rejected rows retain the message body."""
    is_rejected = F.col("reason").isNotNull()
    return (
        F.when(is_accepted(), F.col("target_table")).alias("target_table"),
        F.col("cells"),
        F.col("cancels"),
        F.when(F.col("operation") == "REFRESH", slice_folder("day")).alias(
            "reload_day"
        ),
        *audit_values(),
        *(F.when(is_rejected, F.col(name)).alias(name) for name in QUARANTINE_COLUMNS),
    )
