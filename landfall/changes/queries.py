"""Predefined CDC job runs and reports over the dataset in `data_dir`.

Queries that write output use a new database under `spark.checkpoint.dir`.
"""

from dataclasses import asdict
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.changes import columns, delivery, feed_files, reloads, routing, updates
from landfall.changes.audit import audit_targets
from landfall.changes.launches import iter_load_requests, load_requests
from landfall.changes.load import (
    ChangeLoader,
    TargetsFailed,
    create_targets,
    load_changes,
    read_targets,
)
from landfall.changes.repair import replay_quarantine
from landfall.changes.resume import ResumableRun
from landfall.changes.withdrawal import ReversibleLoader
from landfall.concurrency import run_concurrently
from landfall.dataset import (
    ACTIVE_FILE,
    CHANGE_HUB,
    INITIAL_ROW_SCHEMAS,
    MEMBER,
    PAYMENT_TARGET,
    POLICY,
    PROPOSED_FILE,
    PROVIDER,
    Dataset,
)
from landfall.errors import RejectedRows
from landfall.functions.expressions import create_report_df
from landfall.functions.times import folder_time
from landfall.operators.changes import (
    NO_IMAGES,
    apply_changes,
    prefilter_by_tables,
    open_envelopes,
    read_changes,
    rejected_rows,
    route_envelopes,
    to_table_layout,
)
from landfall.plans.feeds import Feeds, get_first_file, read_feed_files
from landfall.plans.slices import TimeSlice
from landfall.sinks.ledger import Ledger
from landfall.sinks.quarantine import CHANGE_QUARANTINE, TRIAGE_COLUMNS
from landfall.sinks.warehouse import Warehouse, build_string_schema
from landfall.sources.archive import CaptureArchive
from landfall.sources.captures import MESSAGE_ID, CaptureTable, list_captured_slices
from landfall.storage import Scratch
from landfall.web.load import EVENT_TABLE, EventLoader


def cdc_slice_load(
    spark: SparkSession,
    data_dir: str,
    slice_text: str = "2024-01-31 10:00:00",
    depth: str = "day",
) -> DataFrame:
    """Run the CDC job end to end and return the contents of all target tables.

    The slice and the active feed config are first staged as files in the layout the job expects.
    """
    dataset = Dataset(spark, data_dir)
    input_dir = Scratch(spark, "inputs")
    archive_root = input_dir.child("archive")
    feed_file = input_dir.child("feeds")
    captures_df = TimeSlice.parse(slice_text, depth).rows_of(dataset.cdc)
    warehouse, *_ = run_concurrently(
        spark,
        [
            dataset.warehouse,
            lambda: CaptureArchive(spark, archive_root).write(captures_df),
            lambda: dataset.feed_file(ACTIVE_FILE)
            .select("file_text")
            .write.text(feed_file),
        ],
    )
    report = load_changes(
        spark,
        slice_text,
        depth,
        archive_root,
        CHANGE_HUB.namespace,
        CHANGE_HUB.entity,
        feed_file,
        database=warehouse.database,
        strict=False,
    )
    return read_targets(warehouse, [result.target_table for result in report.targets])


def cdc_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all targets from the full archive in one pass, matching the result of daily loads."""
    dataset = Dataset(spark, data_dir)
    loader = ChangeLoader(dataset.feeds(), dataset.warehouse(), strict=False)
    loader.load(dataset.cdc.filter(folder_time().isNotNull()), depth="day")
    return read_targets(loader.warehouse, loader.feeds.targets)


def cdc_slice_rollback(
    spark: SparkSession,
    data_dir: str,
    slice_text: str = "2024-02-02 00:00:00",
    depth: str = "day",
) -> DataFrame:
    """Load the full archive, roll back one slice, and return the contents of all target tables."""
    dataset = Dataset(spark, data_dir)
    loader = ChangeLoader(dataset.feeds(), dataset.warehouse(), strict=False)
    ReversibleLoader(loader, dataset.cdc).load(dataset.cdc)
    ReversibleLoader(loader, dataset.cdc).withdraw(TimeSlice.parse(slice_text, depth))
    return read_targets(loader.warehouse, loader.feeds.targets)


def warehouse_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CDC and web jobs month by month against one database and return its contents.

    Two targets are partitioned. All targets use Hive format if the catalog is persistent.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.warn_unless_lasting()
    columns_by_target = dataset.target_layouts()
    partition_columns = {
        POLICY.target_table: ["isdeleted"],
        PROVIDER.target_table: ["isdeleted"],
    }

    def initialize_target(target: str) -> None:
        schema = build_string_schema(columns_by_target[target])
        warehouse.create(
            target, schema, partition_columns.get(target, []), warehouse.is_lasting
        )
        if target in INITIAL_ROW_SCHEMAS:
            warehouse.append_by_name(target, dataset.table(target))

    def run_cdc_jobs() -> None:
        run_concurrently(
            spark, [partial(initialize_target, target) for target in columns_by_target]
        )
        for month in list_captured_slices(dataset.cdc, "month"):
            loader = ChangeLoader(
                dataset.feeds(), Warehouse(spark, warehouse.database), strict=False
            )
            loader.load(month.rows_of(dataset.cdc))

    def run_web_jobs() -> None:
        for month in list_captured_slices(dataset.web, "month"):
            loader = EventLoader(Warehouse(spark, warehouse.database), strict=False)
            loader.load(month.rows_of(dataset.web))

    run_concurrently(spark, [run_cdc_jobs, run_web_jobs])
    events_df = EventLoader(warehouse).read().select(F.lit(EVENT_TABLE), F.array("*"))
    return read_targets(warehouse, columns_by_target).unionByName(
        events_df.toDF("target_table", "cells"), allowMissingColumns=True
    )


def cdc_requested_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CDC launch requests in order and report each write."""
    dataset = Dataset(spark, data_dir)
    loader = ChangeLoader(dataset.feeds(), dataset.warehouse(), strict=False)
    report_rows = []
    for request_id, report in iter_load_requests(
        loader, CaptureTable(dataset.cdc), dataset.requests("cdc")
    ):
        target_dfs = [
            loader.warehouse.read(result.target_table) for result in report.written
        ]
        row_counts = run_concurrently(spark, [df.count for df in target_dfs])
        for result, row_count in zip(report.written, row_counts):
            report_rows.append(
                {"request_id": request_id, "rows_after": row_count, **asdict(result)}
            )
    return create_report_df(
        spark,
        report_rows,
        "request_id bigint, target_table string, write_mode string, rows_written bigint, "
        "rows_after bigint",
    )


def cdc_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the launch requests against empty targets and find missing or duplicate rows."""
    dataset = Dataset(spark, data_dir)
    loader = ChangeLoader(
        dataset.feeds(), dataset.warehouse(earlier_rows=False), strict=False
    )
    load_requests(loader, CaptureTable(dataset.cdc), dataset.requests("cdc"))
    return audit_targets(loader, dataset.cdc)


def cdc_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day in strict mode into initially empty targets and report which days failed."""
    dataset = Dataset(spark, data_dir)
    loader = ChangeLoader(
        dataset.feeds(), dataset.warehouse(earlier_rows=False), strict=True
    )
    days = list_captured_slices(dataset.cdc, "day")
    report_rows = []
    for parsed, day in zip(
        loader.parse_each(day.rows_of(dataset.cdc) for day in days), days
    ):
        try:
            outcome = loader.write(parsed)
            status, write_results = "loaded", outcome.written
        except RejectedRows as error:
            outcome, status, write_results = error, "failed", []
        report_rows.append(
            {
                "slice_day": day.start.date(),
                "status": status,
                "captured_rows": outcome.captured_rows,
                "rejected_rows": outcome.rejected_rows,
                "targets_written": len(write_results),
                "rows_written": sum(result.rows_written for result in write_results),
            }
        )
    return create_report_df(
        spark,
        report_rows,
        "slice_day date, status string, captured_rows bigint, rejected_rows bigint, "
        "targets_written bigint, rows_written bigint",
    )


def cdc_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load February 2024 with the proposed feeds and report the status of each target.

    Some of these feeds are incompatible with the existing target tables.
    """
    dataset = Dataset(spark, data_dir)
    feeds = dataset.feeds(PROPOSED_FILE)
    loader = ChangeLoader(feeds, dataset.warehouse(earlier_rows=False), strict=False)
    february = TimeSlice.parse("2024-02-01 00:00:00", "month")
    try:
        report = loader.load(february.rows_of(dataset.cdc))
    except TargetsFailed as error:
        report = error.report
    return create_report_df(
        spark,
        map(asdict, report.targets),
        "target_table string, status string, rows_ready bigint, rows_written bigint, error string",
    )


def cdc_refresh_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hour containing the full provider reload and return the overwritten target."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(only=[PROVIDER.target_table])
    hour = TimeSlice.parse("2024-01-29 03:00:00", "hour")
    ChangeLoader(Feeds([PROVIDER]), warehouse, strict=False).load(
        hour.rows_of(dataset.cdc)
    )
    return warehouse.read(PROVIDER.target_table)


def cdc_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the daily loads mid-slice, rerun twice, and count the rows."""
    dataset = Dataset(spark, data_dir)
    loader = ChangeLoader(
        dataset.feeds(), dataset.warehouse(earlier_rows=False), strict=False
    )
    ledger = Ledger(spark, Scratch(spark, "ledger").path)
    source = CaptureTable(dataset.cdc.filter(folder_time().isNotNull()))
    runner = ResumableRun(loader, source, CHANGE_HUB, ledger)
    days = list_captured_slices(dataset.cdc, "day")
    stop_day = TimeSlice.parse("2024-01-31 00:00:00", "day")
    write_counter = count()
    runner.run(
        days, may_write=lambda day, table: day != stop_day or next(write_counter) == 0
    )
    runner.run(days)
    runner.run(days)
    return (
        read_targets(loader.warehouse, loader.feeds.targets)
        .groupBy(
            "target_table",
            F.col("audit_msg_operation").alias("operation"),
            (F.col("isDeleted") == "true").alias("is_deleted"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def cdc_shared_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three months of payments and legacy receipts into their shared target table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(only=[PAYMENT_TARGET])
    loader = ChangeLoader(dataset.feeds().into(PAYMENT_TARGET), warehouse, strict=False)
    months = TimeSlice.parse_range(
        "2023-12-01 00:00:00", "2024-02-01 00:00:00", "month"
    )
    for parsed in loader.parse_each(month.rows_of(dataset.cdc) for month in months):
        loader.write(parsed)
    return warehouse.read(PAYMENT_TARGET)


def feed_onboard_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill new targets with the full history of source tables added by the proposed feeds."""
    dataset = Dataset(spark, data_dir)
    active_tables = dataset.feeds().tables
    new_feeds = Feeds(
        feed
        for feed in dataset.feeds(PROPOSED_FILE)
        if feed.source_table not in active_tables
    )
    warehouse = Warehouse.scratch(spark)
    create_targets(warehouse, new_feeds)
    ChangeLoader(new_feeds, warehouse, strict=False).load(
        prefilter_by_tables(dataset.cdc, new_feeds.tables)
    )
    return read_targets(warehouse, new_feeds.targets)


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages that the active feeds cannot process."""
    dataset = Dataset(spark, data_dir)
    rejected_df = rejected_rows(
        route_envelopes(open_envelopes(dataset.cdc), dataset.feeds())
    ).hint("rebalance")
    return (
        Warehouse.scratch(spark)
        .save(CHANGE_QUARANTINE, rejected_df)
        .select(*TRIAGE_COLUMNS)
    )


def cdc_reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined policy updates that lack a before image, and return the loaded rows."""
    captures_df = Dataset(spark, data_dir).cdc
    feeds = Feeds([POLICY])
    warehouse = Warehouse.scratch(spark)
    create_targets(warehouse, feeds)
    rejected_df = rejected_rows(
        route_envelopes(read_changes(captures_df, feeds.tables), feeds)
    )
    warehouse.append_by_name(CHANGE_QUARANTINE, rejected_df.hint("rebalance"))
    replay_quarantine(warehouse, captures_df, POLICY)
    return warehouse.read(POLICY.target_table)


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw changes partitioned by target, with one partition for tables without a feed."""
    dataset = Dataset(spark, data_dir)
    routed_df = routing.route_messages(dataset.cdc, dataset.feeds())
    return Warehouse.scratch(spark).save(
        "raw_changes", routed_df, partition_by=["target_table"]
    )


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-image rows for all policy changes, including reversal rows."""
    images_df = apply_changes(Dataset(spark, data_dir).cdc, Feeds([POLICY]))
    return to_table_layout(images_df, POLICY.columns)


def cdc_apply_no_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one source-image row per member change, since that feed has no business date."""
    images_df = apply_changes(Dataset(spark, data_dir).cdc, Feeds([MEMBER]))
    return to_table_layout(images_df, MEMBER.columns)


def cdc_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table name, before and after images, and headers of each CDC message."""
    return routing.parse_envelopes(Dataset(spark, data_dir).cdc)


def cdc_table_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by source table and operation."""
    return routing.count_table_operations(Dataset(spark, data_dir).cdc)


def cdc_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's row count and write mode for a dry run over the full archive."""
    dataset = Dataset(spark, data_dir)
    return routing.target_counts(dataset.cdc, dataset.feeds())


def cdc_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's changes by the insert, update, delete or refresh rule they match."""
    dataset = Dataset(spark, data_dir)
    return routing.rule_counts(dataset.cdc, dataset.feeds())


def cdc_unconfigured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tables that have no active feed, with their observed columns."""
    dataset = Dataset(spark, data_dir)
    return routing.find_unconfigured_tables(dataset.cdc, dataset.feeds())


def cdc_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily captured row counts against rejected, skipped, loaded and output counts."""
    dataset = Dataset(spark, data_dir)
    return routing.reconcile(dataset.cdc, dataset.feeds())


def feed_config_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of the proposed feeds on each source table."""
    dataset = Dataset(spark, data_dir)
    return routing.feed_impact(
        dataset.cdc, dataset.feeds(), dataset.feeds(PROPOSED_FILE)
    )


def feed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target, column layout and business date of each entry in the first feed file.

    The feed files are first staged in a directory in the layout the job expects.
    """
    files_df = read_feed_files(spark, Dataset(spark, data_dir).feed_folder())
    return feed_files.describe_feeds(get_first_file(files_df)).drop("file_name")


def feed_config_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each feed file."""
    return feed_files.validate_feed_files(Dataset(spark, data_dir).table("feed_files"))


def cdc_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each configured column is missing, null or populated in the source."""
    dataset = Dataset(spark, data_dir)
    return columns.column_coverage(dataset.cdc, dataset.feeds())


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each configured table's columns and JSON types, and when they were observed."""
    dataset = Dataset(spark, data_dir)
    return columns.schema_drift(dataset.cdc, dataset.feeds())


def cdc_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each replicated column with counts, lengths and an approximate distinct count."""
    return columns.column_profile(Dataset(spark, data_dir).cdc)


def cdc_business_date_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that change a row's business date."""
    dataset = Dataset(spark, data_dir)
    return updates.find_business_date_changes(dataset.cdc, dataset.feeds())


def cdc_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of all updates."""
    dataset = Dataset(spark, data_dir)
    return updates.find_changed_columns(dataset.cdc, dataset.feeds())


def cdc_resend_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes and report how many times each was delivered."""
    changes_df = read_changes(Dataset(spark, data_dir).cdc, images=NO_IMAGES)
    deduped_df = delivery.deduplicate_changes(changes_df, "operation")
    return deduped_df.select(
        *MESSAGE_ID, "source_table", "operation", "change_sequence", "copies"
    )


def cdc_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions across tables, hub partitions and hours."""
    return delivery.summarize_transactions(Dataset(spark, data_dir).cdc)


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row."""
    dataset = Dataset(spark, data_dir)
    return delivery.find_chain_breaks(dataset.cdc, dataset.feeds())


def cdc_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that reached the hub after a newer change to the same row."""
    dataset = Dataset(spark, data_dir)
    return delivery.find_out_of_order_changes(dataset.cdc, dataset.feeds())


def cdc_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication lag from commit to hub arrival, per source table and hour."""
    return delivery.hourly_lag(Dataset(spark, data_dir).cdc)


def cdc_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 replication lag for each source table."""
    return delivery.lag_quantiles(Dataset(spark, data_dir).cdc)


def cdc_split_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List full reloads and how many of their rows would be overwritten by hourly loads."""
    dataset = Dataset(spark, data_dir)
    return reloads.find_reloads(dataset.cdc, dataset.feeds())


def cdc_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between consecutive full reloads."""
    dataset = Dataset(spark, data_dir)
    return reloads.diff_reloads(dataset.cdc, dataset.feeds())
