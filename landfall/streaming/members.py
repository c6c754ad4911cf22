"""Stream-stream join of member updates (CDC hub) to the member's preceding events (web hub)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.cells import cell
from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import (
    DAY,
    MINUTE,
    commit_time,
    enqueue_time,
    period_number,
)
from landfall.operators.changes import DATA_ONLY, read_changes
from landfall.operators.events import fill_to_null, read_events
from landfall.operators.joins import lookup
from landfall.plans.feeds import Feed
from landfall.sinks.batches import BatchTable
from landfall.sinks.warehouse import Warehouse
from landfall.sources.captures import MESSAGE_ID
from landfall.storage import Scratch
from landfall.streaming.runs import StreamRun

LOOK_BACK_SECONDS = 30 * MINUTE

_PERIODS_PER_DAY = DAY // LOOK_BACK_SECONDS
_UPDATE_COLUMNS = ("cdc_partition", "cdc_sequence", "member_id", "commit_time")
_EVENT_COLUMNS = ("web_partition", "web_sequence", "event_time", "page_name")


def start_update_matching(
    change_captures: DataFrame,
    web_captures: DataFrame,
    member: Feed,
    warehouse: Warehouse,
    table: str,
    run: StreamRun,
) -> StreamingQuery:
    """Join each member update to that member's events in the prior 30 minutes; append the matches.

    Late data must never cause a missed match, so state cannot expire. The only state is therefore
    the `<table>_seen` table, which stores deduplicated messages partitioned by day. Each
    micro-batch reads only the 30-minute periods that contain or are adjacent to its messages.
    """
    messages = (
        _read_member_updates(change_captures, member)
        .unionByName(_read_member_events(web_captures), allowMissingColumns=True)
        .dropna(subset=["member_hash", "time"])
        .withColumn("period", period_number("time", LOOK_BACK_SECONDS))
        .withColumn("day", period_number("time", DAY))
    )
    state_table = f"{table}_seen"
    state_sink = BatchTable(warehouse, state_table, messages.schema, ["day"])
    match_sink = BatchTable(
        warehouse,
        table,
        _join_updates_to_events(*[warehouse.read(state_table)] * 2).schema,
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        create_scratch = partial(Scratch, warehouse.spark, "messages")
        with create_scratch() as batch_scratch, create_scratch() as new_rows_scratch:
            batch_rows, metrics = batch_scratch.hold_measuring(
                batch.distinct(), at=F.collect_set("period")
            )
            periods = {
                period + offset for period in metrics["at"] for offset in (-1, 0, 1)
            }
            days = {period // _PERIODS_PER_DAY for period in periods}
            seen_rows = warehouse.read(state_table).filter(
                F.col("day").isin(days) & F.col("period").isin(periods)
            )
            new_rows = new_rows_scratch.hold(
                batch_rows.join(seen_rows, ["is_update", *MESSAGE_ID], "anti")
            )
            # Write matches first: once the state table is updated, a retried batch has no new rows.
            match_sink.append(
                _join_updates_to_events(
                    new_rows, seen_rows.unionByName(new_rows)
                ).union(_join_updates_to_events(seen_rows, new_rows)),
                batch_label,
            )
            state_sink.append(new_rows, batch_label)

    return run.start(messages, write_batch)


def _join_updates_to_events(update_side: DataFrame, event_side: DataFrame) -> DataFrame:
    """Join on member and 30-minute period so each update is compared only with nearby events."""
    periods = F.explode(F.array(F.col("period") - 1, "period"))
    updates = update_side.filter("is_update").select(
        "member_hash", periods, *MESSAGE_ID, "member_id", "time"
    )
    events = event_side.filter("NOT is_update").select(
        "member_hash", "period", *MESSAGE_ID, "time", "page_name"
    )
    join_keys = ["member_hash", "period"]
    delay_ms = F.unix_millis("commit_time") - F.unix_millis("event_time")
    return (
        lookup(
            events.toDF(*join_keys, *_EVENT_COLUMNS),
            updates.toDF(*join_keys, *_UPDATE_COLUMNS),
            join_keys,
            "inner",
        )
        .filter(delay_ms.between(0, LOOK_BACK_SECONDS * 1000))
        .select(
            *_UPDATE_COLUMNS[:2],
            *_EVENT_COLUMNS[:2],
            *_UPDATE_COLUMNS[2:],
            *_EVENT_COLUMNS[2:],
        )
    )


def _read_member_updates(captures: DataFrame, member: Feed) -> DataFrame:
    changes = read_changes(captures, [member.source_table], "UPDATE", DATA_ONLY)
    return with_columns_computed_once(changes, time=commit_time()).select(
        F.lit(True).alias("is_update"),
        *MESSAGE_ID,
        cell(F.col("data"), "MEMBER_HASH").alias("member_hash"),
        "time",
        cell(F.col("data"), "MEMBER_ID").alias("member_id"),
    )


def _read_member_events(captures: DataFrame) -> DataFrame:
    events = read_events(captures, "member_id_hash", "page_name")
    return with_columns_computed_once(events, time=enqueue_time()).select(
        F.lit(False).alias("is_update"),
        *MESSAGE_ID,
        fill_to_null("member_id_hash").alias("member_hash"),
        "time",
        "page_name",
    )
