"""Predefined queries for the web job and its reports, each run on the dataset in `data_dir`.

Queries that write tables use a new database under `spark.checkpoint.dir`.
"""

import logging
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.dataset import MEMBER, POLICY, WEB_HUB, Dataset
from landfall.errors import ColumnMismatch, InvalidLaunch
from landfall.functions.expressions import quoted, create_report_df
from landfall.operators.events import flatten, get_unreadable_rows
from landfall.plans.slices import Hub, TimeSlice
from landfall.plans.web_columns import RAW_MESSAGE, STANDARD_KEYS, resolve_column_names
from landfall.sinks.quarantine import TRIAGE_COLUMNS, WEB_QUARANTINE
from landfall.sinks.warehouse import Warehouse
from landfall.sources.archive import CaptureArchive
from landfall.sources.captures import CaptureTable, list_captured_slices
from landfall.storage import Scratch
from landfall.web import audience, members, sessions, tagging
from landfall.web.inference import infer_daily_types
from landfall.web.load import (
    EVENT_TABLE,
    EventLoader,
    EventLoadReport,
    backfill_columns,
    load_events,
)
from landfall.web.propensity import score_join_propensity

_log = logging.getLogger(__name__)


def web_slice_load(
    spark: SparkSession,
    data_dir: str,
    slice_text: str = "2024-01-31 10:00:00",
    depth: str = "day",
) -> DataFrame:
    """Run the web job end to end and return the newly loaded table.

    The time slice is first staged as an Avro archive, the input format the job expects.
    """
    archive_root = Scratch(spark, "archive").path
    warehouse = Warehouse.scratch(spark)
    captures_df = TimeSlice.parse(slice_text, depth).rows_of(
        Dataset(spark, data_dir).web
    )
    CaptureArchive(spark, archive_root).write(captures_df)
    load_events(
        spark,
        slice_text,
        depth,
        archive_root,
        WEB_HUB.namespace,
        WEB_HUB.entity,
        database=warehouse.database,
        strict=False,
    )
    return EventLoader(warehouse).read()


def web_requested_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the web job's launch requests in order and return one report row per request."""
    dataset = Dataset(spark, data_dir)
    loader = EventLoader(Warehouse.scratch(spark), strict=False)
    source = CaptureTable(dataset.web)
    report_rows = []
    for request in dataset.requests("web"):
        try:
            time_slice = TimeSlice.parse(request.slice_text, request.slice_depth)
            hub = Hub(request.hub_namespace, request.hub_entity)
        except InvalidLaunch:
            report, status = EventLoadReport(), "invalid"
        else:
            report = loader.load(source.read(hub, [time_slice]))
            status = "empty" if report.is_empty else "loaded"
        row_count = loader.read().count()
        report_rows.append(
            {
                "request_id": request.request_id,
                "status": status,
                "rows_after": row_count,
            }
            | asdict(report)
        )
    return create_report_df(
        spark,
        report_rows,
        "request_id bigint, status string, rows_written bigint, rows_rejected bigint, "
        "rows_after bigint",
    )


def web_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three days into one table, each with a different key list, and return the table.

    The second list is reversed, and its columns are matched by name. The third has an extra key
    and is rejected as a schema mismatch.
    """
    captures_df = Dataset(spark, data_dir).web
    warehouse = Warehouse.scratch(spark)
    keys_by_day = {
        "2024-01-31 00:00:00": STANDARD_KEYS,
        "2024-02-01 00:00:00": STANDARD_KEYS[::-1],
        "2024-02-02 00:00:00": (*STANDARD_KEYS, "scroll_depth"),
    }
    for day, json_keys in keys_by_day.items():
        loader = EventLoader(warehouse, json_keys=json_keys, strict=False)
        loader.create_table()
        try:
            loader.load(TimeSlice.parse(day, "day").rows_of(captures_df))
        except ColumnMismatch as error:
            _log.warning("slice %s was refused: %s", day, error)
    return warehouse.read(EVENT_TABLE)


def web_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month with inferred column types and return the typed table."""
    captures_df = Dataset(spark, data_dir).web
    loader = EventLoader(Warehouse.scratch(spark), strict=False, infer_types=True)
    for month in list_captured_slices(captures_df, "month"):
        loader.load(month.rows_of(captures_df))
    return loader.read()


def web_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parseable events into the standard columns without writing a table."""
    return flatten(Dataset(spark, data_dir).web)


def web_flatten_custom(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "custom",
    fill: str = "No Value",
) -> DataFrame:
    """Load all events with a custom key list and fill value; return row values as arrays."""
    dataset = Dataset(spark, data_dir)
    entries_df = resolve_column_names(dataset.key_list(list_name)).filter("is_kept")
    json_keys = [
        key for _, key in sorted(entries_df.select("entry_id", "json_key").collect())
    ]
    loader = EventLoader(
        Warehouse.scratch(spark), json_keys=json_keys, fill=fill, strict=False
    )
    loader.load(dataset.web)
    row_values = F.array(*map(quoted, loader.columns)).cast("array<string>")
    return loader.read().select(row_values.alias("cells"), RAW_MESSAGE)


def web_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events, backfill three columns from stored raw messages, and return the table."""
    loader = EventLoader(Warehouse.scratch(spark), strict=False)
    loader.create_table()
    loader.load(Dataset(spark, data_dir).web)
    backfill_columns(
        loader.warehouse, loader.table, ["ab.test", "_cmp.source", "scroll_depth"]
    )
    return loader.read()


def web_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the web messages that cannot be flattened, and return them."""
    rejected_df = get_unreadable_rows(Dataset(spark, data_dir).web).hint("rebalance")
    return (
        Warehouse.scratch(spark)
        .save(WEB_QUARANTINE, rejected_df)
        .select(*TRIAGE_COLUMNS)
    )


def web_clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed web key to a column name, flagging which entry is kept on a collision."""
    return resolve_column_names(Dataset(spark, data_dir).table("web_columns"))


def web_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per day and flag type drift from the first day."""
    return infer_daily_types(Dataset(spark, data_dir).web)


def web_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty and populated values per day and column."""
    return tagging.compute_fill_rates(Dataset(spark, data_dir).web)


def web_unlisted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event keys that are dropped because they are not in the standard key list."""
    dataset = Dataset(spark, data_dir)
    return tagging.find_unlisted_keys(dataset.web, dataset.key_list("standard"))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session table."""
    summary_df = sessions.summarise_sessions(Dataset(spark, data_dir).web)
    return Warehouse.scratch(spark).save("web_sessions", summary_df)


def web_join_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel at each funnel step: product, quote, join and confirmation."""
    return sessions.compute_join_funnel(Dataset(spark, data_dir).web)


def web_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and session exits."""
    return sessions.count_page_transitions(Dataset(spark, data_dir).web)


def web_campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each completed sign-up to the visitor's last-touch campaign."""
    return sessions.attribute_sign_ups(Dataset(spark, data_dir).web)


def web_join_propensity(
    spark: SparkSession,
    data_dir: str,
    learn_until: datetime = datetime(2024, 2, 2, tzinfo=UTC),
) -> DataFrame:
    """Train on sessions before `learn_until` and predict sign-up probability for later ones."""
    model_path = Scratch(spark, "join_model").path
    return score_join_propensity(Dataset(spark, data_dir).web, learn_until, model_path)


def web_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day."""
    return audience.get_top_pages(Dataset(spark, data_dir).web)


def web_cover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up interest in insurance covers by code and type, with a grand total."""
    return audience.compute_cover_rollup(Dataset(spark, data_dir).web)


def web_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly visitor sketches and use them to estimate distinct visitors per time slice."""
    sketches_df = audience.build_hourly_visitor_sketches(Dataset(spark, data_dir).web)
    return audience.estimate_visitors_per_slice(
        Warehouse.scratch(spark).save("visitor_sketches", sketches_df)
    )


def web_member_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged-in member's web activity to their current member and policy records."""
    dataset = Dataset(spark, data_dir)
    return members.summarise_member_activity(
        dataset.web, dataset.log([MEMBER, POLICY]), MEMBER, POLICY
    )


def web_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor IDs into households linked by shared member logins."""
    return members.resolve_identity_groups(Dataset(spark, data_dir).web)
