"""Streaming queries for the web event hub."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import MINUTE, enqueue_time, period_number
from landfall.operators.events import (
    event_rows,
    flatten,
    is_readable,
    fill_to_null,
    read_events,
    get_unreadable_rows,
    with_texts,
)
from landfall.plans.web_columns import (
    DEFAULT_FILL_VALUE,
    RAW_MESSAGE,
    STANDARD_KEYS,
    keys_by_column,
)
from landfall.sinks.batches import BatchTable
from landfall.sinks.keyed import UpsertTable
from landfall.sinks.quarantine import QUARANTINE_SCHEMA, WEB_QUARANTINE
from landfall.sinks.warehouse import Warehouse, build_string_schema
from landfall.sources.captures import MESSAGE_ID
from landfall.streaming.runs import StreamRun, deduplicate_stream
from landfall.web.load import event_journal

# A visit ends when inactivity exceeds this timeout.
IDLE_TIMEOUT_SECONDS = 30 * MINUTE


def start_event_load(
    captures: DataFrame,
    warehouse: Warehouse,
    table: str,
    run: StreamRun,
    json_keys: Sequence[str] = STANDARD_KEYS,
    fill: str | None = DEFAULT_FILL_VALUE,
) -> StreamingQuery:
    """Start the streaming web load with exactly-once semantics. Malformed rows are quarantined.

    Malformed rows are counted during the event write, so a clean batch is parsed only once.
    Files recorded in the table's journal by batch slice loads are skipped.
    """
    columns = keys_by_column(json_keys)
    journal = event_journal(warehouse, table)
    sink = BatchTable(warehouse, table, build_string_schema([*columns, RAW_MESSAGE]))
    quarantine = BatchTable(warehouse, WEB_QUARANTINE, QUARANTINE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        unprocessed_df = journal.unlisted(batch_df)
        observation = Observation()
        malformed_count = F.count_if(~is_readable()).alias("unreadable")
        parsed_df = with_texts(unprocessed_df, columns.values()).observe(
            observation, malformed_count
        )
        has_metrics = sink.append(event_rows(parsed_df, columns, fill), batch_label)
        if not has_metrics or observation.get["unreadable"]:
            quarantine.append(
                get_unreadable_rows(unprocessed_df).hint("rebalance"), batch_label
            )

    return run.start(captures, write_batch)


def start_distinct_event_load(
    captures: DataFrame,
    warehouse: Warehouse,
    table: str,
    run: StreamRun,
    json_keys: Sequence[str] = STANDARD_KEYS,
) -> StreamingQuery:
    """Append valid events deduplicated by body, regardless of how late duplicates arrive.

    The state store holds a SHA-256 digest of each body rather than the body itself.
    """
    events = flatten(captures, json_keys)
    # Sanitized keys never contain spaces, so this name cannot collide with an event column.
    digest_column = "body digest"
    hashed_df = events.withColumn(digest_column, F.unhex(F.sha2(RAW_MESSAGE, 256)))
    sink = BatchTable(warehouse, table, events.schema)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not sink.append(batch_df, batch_label):
            # The batch is already in the table, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return run.start(
        deduplicate_stream(hashed_df, [digest_column]).drop(digest_column), write_batch
    )


class VisitStore:
    """Sessionize events into visits, storing one aggregate per visitor and 30-minute bucket.

    Events in one bucket always belong to the same visit, so only their first and last timestamps
    and count are stored. A late event updates a single row, even if it merges two visits, and
    even the most active visitor has at most one row per half hour.
    """

    def __init__(self, warehouse: Warehouse, table: str):
        self._spans = UpsertTable(
            warehouse,
            table,
            keys="ut_visitor_id string, period bigint",
            order="event_count bigint, started_at timestamp, ended_at timestamp",
        )

    def start(self, captures: DataFrame, run: StreamRun) -> StreamingQuery:
        events = with_columns_computed_once(
            read_events(captures, "ut_visitor_id"), time=enqueue_time()
        )
        valid_df = events.filter(
            fill_to_null("ut_visitor_id").isNotNull() & F.col("time").isNotNull()
        )
        spans = (
            deduplicate_stream(
                valid_df.select(*MESSAGE_ID, "ut_visitor_id", "time"), MESSAGE_ID
            )
            .groupBy(
                "ut_visitor_id",
                period_number("time", IDLE_TIMEOUT_SECONDS).alias("period"),
            )
            .agg(
                F.count("*").alias("event_count"),
                F.min("time").alias("started_at"),
                F.max("time").alias("ended_at"),
            )
        )
        return run.start(
            spans,
            lambda batch_df, batch_label: self._spans.merge(batch_df),
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return all visits so far, including those still in progress."""
        window = Window.partitionBy("ut_visitor_id").orderBy("period")
        gap_seconds = F.unix_seconds("started_at") - F.unix_seconds(
            F.lag("ended_at").over(window)
        )
        return (
            self._spans.read()
            .withColumn("opens", gap_seconds > IDLE_TIMEOUT_SECONDS)
            .withColumn("visit", F.count_if("opens").over(window))
            .groupBy("ut_visitor_id", "visit")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("event_count").alias("event_count"),
            )
            .drop("visit")
        )
