"""Predefined streaming queries over the dataset in `data_dir`, each returning its final output.

The capture tables are replayed as out-of-order files, and the query is stopped and restarted
partway through (see `replay`). All output goes to new directories under `spark.checkpoint.dir`.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.changes.load import ChangeLoader, read_targets
from landfall.dataset import MEMBER, Dataset
from landfall.functions.times import folder_time
from landfall.images.state import CurrentRows
from landfall.plans.slices import TimeSlice
from landfall.plans.web_columns import RAW_MESSAGE, keys_by_column
from landfall.sinks.journal import LoadJournal
from landfall.sinks.warehouse import Warehouse
from landfall.streaming import changes, events
from landfall.streaming.members import start_update_matching
from landfall.streaming.repairs import RepairStore
from landfall.streaming.replay import replay
from landfall.web.load import EVENT_TABLE, EventLoader, event_journal


def stream_cdc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CDC load as a stream and return the rows of all target tables."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.feeds()
    warehouse = dataset.warehouse(earlier_rows=False, partition_by=[changes.DAY])
    replay(
        partial(changes.start_change_load, feeds=feeds, warehouse=warehouse),
        dataset.cdc,
    )
    return read_targets(warehouse, feeds.targets, changes.DAY)


def stream_cdc_handover(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2024, 1, 30, 4, 5, tzinfo=UTC),
) -> DataFrame:
    """Batch-load slices before `time`, then stream into the same targets and return their rows."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.feeds()
    warehouse = dataset.warehouse()
    batch_captures = dataset.cdc.filter(folder_time() < time)
    ChangeLoader(feeds, warehouse, strict=False).load(batch_captures, depth="day")
    LoadJournal(warehouse).record(batch_captures)

    def read_history(day: TimeSlice) -> DataFrame:
        return dataset.cdc.filter(folder_time() >= day.start)

    start_query = partial(
        changes.start_change_load,
        feeds=feeds,
        warehouse=warehouse,
        history=read_history,
    )
    replay(start_query, dataset.cdc)
    return read_targets(warehouse, feeds.targets)


def stream_reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair updates that lack a before image as their predecessors arrive on the stream."""
    dataset = Dataset(spark, data_dir)
    repairs = RepairStore(Warehouse.scratch(spark), "repairs", dataset.feeds())
    replay(repairs.start, dataset.cdc)
    return repairs.read()


def stream_member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC stream into the table of current members."""
    dataset = Dataset(spark, data_dir)
    members = CurrentRows(Warehouse.scratch(spark), "members", MEMBER)
    members.merge(dataset.earlier_images(MEMBER.target_table))
    replay(partial(changes.start_upsert, current=members), dataset.cdc)
    members.last_rows.flush()
    return members.read()


def stream_cdc_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of changes per commit hour, source table and operation."""
    counts = changes.hourly_count_table(Warehouse.scratch(spark), "hourly_changes")
    replay(
        partial(changes.start_hourly_counts, counts=counts),
        Dataset(spark, data_dir).cdc,
    )
    return counts.read()


def stream_schema_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one schema drift alert for each table or column not defined in the active feeds."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = "schema_alerts"
    feeds = dataset.feeds()
    replay(
        partial(
            changes.start_schema_alerts, feeds=feeds, warehouse=warehouse, table=table
        ),
        dataset.cdc,
    )
    return warehouse.read(table).select("alert", "source_table", "data_key")


def stream_web_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the web load as a stream and return the event table."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(
        events.start_event_load, warehouse=warehouse, table=EVENT_TABLE
    )
    replay(start_query, Dataset(spark, data_dir).web)
    return warehouse.read(EVENT_TABLE)


def stream_web_handover(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2024, 1, 30, 4, 5, tzinfo=UTC),
) -> DataFrame:
    """Batch-load slices before `time`, then stream into the same event table and return it."""
    web_captures = Dataset(spark, data_dir).web
    warehouse = Warehouse.scratch(spark)
    batch_captures = web_captures.filter(folder_time() < time)
    EventLoader(warehouse, strict=False).load(batch_captures)
    event_journal(warehouse).record(batch_captures)
    replay(
        partial(events.start_event_load, warehouse=warehouse, table=EVENT_TABLE),
        web_captures,
    )
    return warehouse.read(EVENT_TABLE)


def stream_web_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web events, deduplicating repeated and resent message bodies."""
    warehouse = Warehouse.scratch(spark)
    json_keys = ("ut.visitor_id", "ut.session_id", "event_name", "page_name")
    start_query = partial(
        events.start_distinct_event_load,
        warehouse=warehouse,
        table=EVENT_TABLE,
        json_keys=json_keys,
    )
    replay(start_query, Dataset(spark, data_dir).web)
    return warehouse.read(EVENT_TABLE).select(RAW_MESSAGE, *keys_by_column(json_keys))


def stream_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the web stream into visits per visitor, with a 30-minute inactivity timeout."""
    visits = events.VisitStore(Warehouse.scratch(spark), "visit_spans")
    replay(visits.start, Dataset(spark, data_dir).web)
    return visits.read()


def stream_member_change_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each member update to that member's web events in the prior 30 minutes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = "update_events"
    start_query = partial(
        start_update_matching, member=MEMBER, warehouse=warehouse, table=table
    )
    replay(start_query, dataset.cdc, dataset.web)
    return warehouse.read(table)
