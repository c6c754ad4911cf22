"""Predefined queries on the source-image tables of the dataset in `data_dir`.

Queries write any output to a new database under `spark.checkpoint.dir`.
"""

from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.changes.load import read_targets
from landfall.changes.reloads import get_current_rows_since_reload
from landfall.concurrency import run_concurrently
from landfall.dataset import (
    CLAIM_TABLE,
    MEMBER,
    PAYMENT_TABLE,
    POLICY,
    PROPOSED_FILE,
    Dataset,
)
from landfall.functions.times import commit_time, folder_time
from landfall.images import erasure, maintenance, policies
from landfall.images.claims import ClaimsByMonth, cast_claim_columns
from landfall.images.history import build_version_history, join_state_as_of
from landfall.images.lapse import HORIZON, score_lapse_risk
from landfall.images.state import (
    CurrentRows,
    net_changes,
    rows_as_of,
    rows_by_business_date,
)
from landfall.operators.changes import apply_changes, to_table_layout
from landfall.operators.events import flatten
from landfall.operators.logs import as_log
from landfall.plans.feeds import Feed, Feeds
from landfall.sinks.warehouse import Warehouse
from landfall.sources.captures import MESSAGE_ID, list_captured_slices
from landfall.storage import Scratch, materialize
from landfall.web.load import EVENT_TABLE


def image_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer view of the policy image: the live row per policy and business date."""
    return rows_by_business_date(Dataset(spark, data_dir).log([POLICY]), POLICY)


def image_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches of changes into a table of current policies, and return it."""
    data = Dataset(spark, data_dir)
    current_policies = CurrentRows(Warehouse.scratch(spark), "current_policies", POLICY)
    images = apply_changes(data.cdc, Feeds([POLICY]), "capture_path")
    # Spark pushes each day's filter down to the scan, so each merge parses only that day.
    daily_batches = (
        day.rows_of(images) for day in list_captured_slices(data.cdc, "day")
    )
    current_policies.merge(data.earlier_images(POLICY.target_table))
    current_policies.last_rows.flush()
    current_policies.merge(*daily_batches)
    return current_policies.read()


def image_reload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reloaded table's current rows, from its latest reload and subsequent changes."""
    data = Dataset(spark, data_dir)
    return get_current_rows_since_reload(data.cdc, data.feeds())


def image_as_of(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2024, 1, 30, 15, tzinfo=UTC),
) -> DataFrame:
    """Return a snapshot of the policy table as of `time`, flagging rows enqueued after it."""
    return rows_as_of(Dataset(spark, data_dir).log([POLICY]), POLICY, time)


def image_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table: every policy version with its validity interval."""
    history = build_version_history(Dataset(spark, data_dir).log([POLICY]), POLICY)
    return Warehouse.scratch(spark).save("policy_history", history)


def image_net_changes(
    spark: SparkSession,
    data_dir: str,
    day: datetime = datetime(2024, 1, 31, tzinfo=UTC),
) -> DataFrame:
    """Export one day's net changes to policies, members and claims, partitioned by target table."""
    data = Dataset(spark, data_dir)
    log = data.log([POLICY, MEMBER, data.feeds()[CLAIM_TABLE]])
    changes = net_changes(log, day, day + timedelta(days=1))
    return Warehouse.scratch(spark).save(
        "net_changes", changes, partition_by=["target_table"]
    )


def image_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a working copy of the policy image; return each row with its original count."""
    warehouse = Warehouse.scratch(spark)
    warehouse.save(
        POLICY.target_table, Dataset(spark, data_dir).table(POLICY.target_table)
    )
    backup_table = maintenance.deduplicate_table(warehouse, POLICY.target_table)
    return maintenance.count_copies(
        warehouse.read(POLICY.target_table), warehouse.read(backup_table)
    )


def image_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all policy changes, compact the target table to drop superseded rows, and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.save(POLICY.target_table, data.table(POLICY.target_table))
    _append_to_log(warehouse, data.cdc, POLICY)
    maintenance.compact_log(warehouse, POLICY, keep_old=False)
    return warehouse.read(POLICY.target_table)


def image_add_column(
    spark: SparkSession,
    data_dir: str,
    switch: datetime = datetime(2024, 2, 2, tzinfo=UTC),
) -> DataFrame:
    """Load policies up to `switch`, add the proposed feed's new columns, and load the rest."""
    data = Dataset(spark, data_dir)
    target_table = POLICY.target_table
    proposed_feed = data.feeds(PROPOSED_FILE)[POLICY.source_table]
    warehouse = Warehouse.scratch(spark)
    before_cutover, after_cutover = _split_by_time(data.cdc, switch)
    warehouse.save(target_table, data.table(target_table))
    _append_to_log(warehouse, before_cutover, POLICY)
    for column in proposed_feed.columns[len(POLICY.columns) :]:
        maintenance.add_column(warehouse, target_table, column.lower(), keep_old=False)
    _append_to_log(warehouse, after_cutover, proposed_feed)
    return warehouse.read(target_table)


def member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted members from working copies of five tables; report before/after row counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    claim_feed = data.feeds()[CLAIM_TABLE]
    members, claims = (
        to_table_layout(apply_changes(data.cdc, Feeds([feed])), feed.columns)
        for feed in (MEMBER, claim_feed)
    )
    tables = {
        MEMBER.target_table: (
            members.union(data.table(MEMBER.target_table)),
            erasure.mark_columns,
        ),
        claim_feed.target_table: (claims, erasure.mark_columns),
        EVENT_TABLE: (flatten(data.web), erasure.mark_columns),
        "cdc_capture": (data.cdc, erasure.mark_changes),
        "web_capture": (data.web, erasure.mark_events),
    }
    run_concurrently(
        spark, [partial(warehouse.save, name, df) for name, (df, _) in tables.items()]
    )
    deleted_identifiers = erasure.get_deleted_member_identifiers(
        as_log(read_targets(warehouse, [MEMBER.target_table])), MEMBER
    )

    def erase_from_table(table: str) -> DataFrame:
        counts = erasure.erase(warehouse, table, tables[table][1], deleted_identifiers)
        return counts.select(F.lit(table).alias("store"), "*")

    reports = run_concurrently(
        spark, [partial(erase_from_table, table) for table in tables]
    )
    return reduce(DataFrame.union, reports)


def image_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current members, claims and payments whose policy does not exist."""
    log, _ = _account_log(Dataset(spark, data_dir))
    return policies.find_orphans(log, POLICY)


def policy_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current policy with the counts and totals of its members, claims and payments."""
    log, feeds = _account_log(Dataset(spark, data_dir))
    return policies.summarize_accounts(log, *feeds)


def policy_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the policies in force at the end of each captured day, by product and status."""
    data = Dataset(spark, data_dir)
    days = [day.start.date() for day in list_captured_slices(data.cdc, "day")]
    return policies.count_daily_policies_in_force(data.log([POLICY]), POLICY, days)


def policy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current policy with its root policy and its depth in the lineage."""
    return policies.trace_lineage(Dataset(spark, data_dir).log([POLICY]), POLICY)


def policy_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Score each policy's three-day lapse risk at `time`, training on the preceding three days."""
    log = Dataset(spark, data_dir).log([POLICY])
    return score_lapse_risk(
        log, POLICY, time - HORIZON, time, Scratch(spark, "lapse_model").path
    )


def cdc_typed_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all claim changes to a target table with typed columns, and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    claim_feed = data.feeds()[CLAIM_TABLE]
    claims = cast_claim_columns(
        apply_changes(data.cdc, Feeds([claim_feed])), claim_feed
    )
    warehouse.create("typed_claims", claims.schema.toNullable())
    warehouse.append_by_position("typed_claims", claims)
    return warehouse.read("typed_claims")


def claim_month_partitions(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 2, 3, tzinfo=UTC),
) -> DataFrame:
    """Partition claims captured before `built_at` by month, merge the rest, and return totals."""
    data = Dataset(spark, data_dir)
    claim_feed = data.feeds()[CLAIM_TABLE]
    claims = ClaimsByMonth(Warehouse.scratch(spark), "current_claims", claim_feed)
    for captures in _split_by_time(data.cdc, built_at):
        claims.merge(apply_changes(captures, Feeds([claim_feed])))
    return claims.totals()


def claim_policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted claim to the policy version that was valid at its commit time."""
    data = Dataset(spark, data_dir)
    claim_feed = Feed(CLAIM_TABLE, "new_claims", ("CLAIM_ID", "POLICY_ID"))
    is_claim = F.col("target_table") == claim_feed.target_table
    # Parse the message bodies once for both tables.
    images = apply_changes(data.cdc, Feeds([POLICY, claim_feed]), *MESSAGE_ID)
    images = materialize(
        images.filter(~is_claim | (F.col("audit_msg_operation") == "INSERT"))
    )
    claims = images.filter(is_claim).select(
        *MESSAGE_ID,
        *claim_feed.named_cells(),
        commit_time("audit_msg_timestamp").alias("commit_time"),
    )
    policy_images = images.filter(~is_claim).drop(*MESSAGE_ID)
    log = as_log(policy_images.unionByName(data.earlier_images(POLICY.target_table)))
    return join_state_as_of(claims, "policy_id", "commit_time", log).select(
        *claims.columns,
        F.col("cells").isNotNull().alias("policy_found"),
        *POLICY.named_cells("PRODUCT_CODE", "POLICY_STATUS", "PREMIUM"),
    )


def _append_to_log(warehouse: Warehouse, captures: DataFrame, feed: Feed) -> None:
    """Write to the feed's target table as an append-only log. Even reloads do not overwrite it."""
    df = to_table_layout(apply_changes(captures, Feeds([feed])), feed.columns)
    warehouse.append_by_position(feed.target_table, df)


def _split_by_time(captures: DataFrame, time: datetime) -> tuple[DataFrame, DataFrame]:
    """Split captures into the rows with a folder time before `time` and all other rows."""
    is_before_cutoff = (folder_time() < time).eqNullSafe(True)
    return captures.filter(is_before_cutoff), captures.filter(~is_before_cutoff)


def _account_log(data: Dataset) -> tuple[DataFrame, list[Feed]]:
    """Return the combined change log of policies, members, claims and payments, and their feeds."""
    active_feeds = data.feeds()
    feeds = [POLICY, MEMBER, active_feeds[CLAIM_TABLE], active_feeds[PAYMENT_TABLE]]
    return data.log(active_feeds.into(*(feed.target_table for feed in feeds))), feeds
