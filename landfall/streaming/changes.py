"""Streaming queries for the change data capture (CDC) hub."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.changes.load import RELOAD_DAY, ChangeLoader, ParsedChanges
from landfall.concurrency import run_concurrently
from landfall.errors import ColumnMismatch
from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import commit_time, enqueue_time, hour_start
from landfall.images.state import CurrentRows
from landfall.operators.changes import (
    DATA_ONLY,
    NO_IMAGES,
    TABLE_KEY,
    apply_changes,
    column_keys,
    read_changes,
)
from landfall.plans.feeds import AUDIT_COLUMNS, Feeds
from landfall.plans.slices import TimeSlice
from landfall.sinks.batches import BatchTable
from landfall.sinks.journal import LoadJournal
from landfall.sinks.keyed import UpsertTable
from landfall.sinks.quarantine import QUARANTINE_SCHEMA
from landfall.sinks.warehouse import Warehouse, build_string_schema
from landfall.streaming.runs import StreamRun

DAY = "slice_day"

# Sorts before every real date, so that a reload deletes rows without a folder time.
_UNKNOWN_DAY = "0000-00-00"

# Returns the capture rows from the given day onward.
HistoryReader = Callable[[TimeSlice], DataFrame]


class _StreamingTarget:
    """A CDC target table. Files can arrive out of order, so a reload deletes only earlier days.

    A target partitioned by day drops the older partitions. Other targets do not record each
    row's day, so they keep only the rows reproduced by replaying `history` since the reload.
    """

    def __init__(self, loader: ChangeLoader, name: str, history: HistoryReader | None):
        self._loader = loader
        self._name = name
        self._history = history
        self._warehouse = loader.warehouse
        self._feeds = loader.feeds.into(name)
        schema = build_string_schema(
            [*next(iter(self._feeds)).columns, *AUDIT_COLUMNS, DAY]
        )
        self._table = BatchTable(self._warehouse, name, schema, [DAY])
        self._is_by_day = self._table.partition_by == [DAY]
        if not self._is_by_day and history is None:
            raise ColumnMismatch(
                f"{name} is not partitioned by {DAY}, so it needs a history"
            )

    def write(self, parsed: ParsedChanges, batch_label: str) -> None:
        if not parsed.count(self._name):
            return
        last_reload = self._warehouse.properties(self._name).get(RELOAD_DAY, "")
        cutoff_day = max(last_reload, parsed.reload_day(self._name))
        if cutoff_day > last_reload:
            self._erase_before(cutoff_day.replace("/", "-"))
            self._warehouse.set_properties(self._name, {RELOAD_DAY: cutoff_day})
        if parsed.count(self._name, cutoff_day):
            day = F.coalesce(F.translate("slice", "/", "-"), F.lit(_UNKNOWN_DAY))
            images = parsed.images(self._name, cutoff_day or None).withColumn(DAY, day)
            self._table.append(self._rows(images), batch_label)

    def _erase_before(self, day: str) -> None:
        warehouse, name = self._warehouse, self._name
        if self._is_by_day:
            warehouse.drop_partitions(
                name, [p for p in warehouse.partitions(name) if p[DAY] < day]
            )
        else:
            captures = self._history(TimeSlice.parse(f"{day} 00:00:00", "day"))
            replayed_df = self._rows(apply_changes(captures, self._feeds))
            warehouse.overwrite_by_position(
                name, warehouse.read(name).intersectAll(replayed_df)
            )

    def _rows(self, images: DataFrame) -> DataFrame:
        df = self._loader.table_rows(
            self._name, images, *([DAY] if self._is_by_day else [])
        )
        return self._warehouse.align(self._name, df)


def start_change_load(
    captures: DataFrame,
    feeds: Feeds,
    warehouse: Warehouse,
    run: StreamRun,
    history: HistoryReader | None = None,
) -> StreamingQuery:
    """Start the streaming CDC load with exactly-once semantics. Rejected rows are quarantined.

    Missing targets are created with an extra partition column, `slice_day`. With `history`, the
    stream can also write to the targets of batch slice loads. Files in their journal are skipped.
    """
    loader = ChangeLoader(feeds, warehouse, strict=False)
    journal = LoadJournal(warehouse)
    targets = [_StreamingTarget(loader, name, history) for name in feeds.targets]
    quarantine = BatchTable(warehouse, loader.quarantine, QUARANTINE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with loader.parse(journal.unlisted(batch_df), depth="day") as parsed:
            writes = [partial(target.write, parsed, batch_label) for target in targets]
            if parsed.rejected_rows:
                writes.append(partial(quarantine.append, parsed.rejects(), batch_label))
            run_concurrently(warehouse.spark, writes)

    return run.start(captures, write_batch)


def start_upsert(
    captures: DataFrame, current: CurrentRows, run: StreamRun
) -> StreamingQuery:
    """Upsert one feed's changes into its current-state table as they arrive."""
    images = apply_changes(captures, Feeds([current.feed]))
    return run.start(images, lambda batch_df, batch_label: current.merge(batch_df))


def hourly_count_table(warehouse: Warehouse, name: str) -> UpsertTable:
    """Return the sink for `start_hourly_counts`. Counts only grow, so the highest is the latest."""
    key_schema = "window_start timestamp, source_table string, operation string"
    return UpsertTable(warehouse, name, key_schema, "row_count bigint")


def start_hourly_counts(
    captures: DataFrame, counts: UpsertTable, run: StreamRun
) -> StreamingQuery:
    """Count changes per commit hour, table and operation. Late changes update past counts."""
    hour = hour_start(F.coalesce(commit_time(), enqueue_time()))
    hourly_counts = (
        with_columns_computed_once(
            read_changes(captures, images=NO_IMAGES), window_start=hour
        )
        .dropna(subset="window_start")
        .groupBy("window_start", "source_table", "operation")
        .agg(F.count("*").alias("row_count"))
    )
    return run.start(
        hourly_counts,
        lambda batch_df, batch_label: counts.merge(batch_df),
        mode="update",
    )


def start_schema_alerts(
    captures: DataFrame, feeds: Feeds, warehouse: Warehouse, table: str, run: StreamRun
) -> StreamingQuery:
    """Append a schema drift alert the first time a table or column not in `feeds` appears.

    The alert table serves as the stream's state. Nearly every change repeats an alert, so each
    batch is deduplicated map-side first, which stateful deduplication would not do.
    """
    configured_keys = column_keys(feeds)
    unknown_keys = F.array_except(
        F.array_remove(F.map_keys("data"), TABLE_KEY), configured_keys
    )
    alerts = read_changes(captures, images=DATA_ONLY).select(
        F.when(configured_keys.isNull(), "new_table")
        .otherwise("new_column")
        .alias("alert"),
        "source_table",
        F.explode(F.coalesce(unknown_keys, F.lit([""]))).alias("data_key"),
    )
    # Partition the table, or Spark would write an empty file for each batch without alerts.
    warehouse.create(table, alerts.schema.toNullable(), partition_by=["alert"])

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        existing_alerts = warehouse.read(table).select(batch_df.columns)
        warehouse.append_by_name(table, batch_df.subtract(existing_alerts))

    return run.start(alerts, write_batch)
