"""Reports on policies and their members, claims and payments (foreign key in the second column)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.cells import as_amount, has_value, total
from landfall.functions.expressions import nested_literal, with_columns_computed_once
from landfall.functions.times import day_of
from landfall.operators.graphs import trace_roots
from landfall.operators.joins import lookup
from landfall.operators.logs import last_rows, log_position, get_current_states
from landfall.plans.feeds import Feed
from landfall.storage import materialize

_POLICY_CELL_INDEX = 1


def count_daily_policies_in_force(
    log: DataFrame, policy_feed: Feed, days: Sequence[date]
) -> DataFrame:
    """Count the policies in force at the end of each of `days`, by product and status.

    To avoid exploding every policy by day, each yields one interval per day on which it changed.
    Identical intervals are pre-aggregated, and only the totals are exploded to the days they cover.
    """
    report_days = nested_literal(list(days), "array<date>")
    # A change at exactly midnight belongs to the day that just ended.
    effective_day = day_of(F.col("commit_time") - F.expr("INTERVAL 1 MILLISECOND"))
    dated_log = with_columns_computed_once(log, day=effective_day).filter(
        F.col("day") <= F.array_max(report_days)
    )
    start_day = F.greatest("day", F.array_min(report_days)).alias("since")
    daily_latest = dated_log.groupBy("row_key", start_day).agg(
        F.max(log_position()).alias("last")
    )
    # Each window partition has at most one row per day, so it stays bounded even for hot keys.
    policy_window = Window.partitionBy("row_key").orderBy("since")
    intervals = daily_latest.withColumns(
        {
            "until": F.lead("since").over(policy_window),
            "row": F.max("last").over(policy_window),
        }
    ).select("since", "until", "row.*")
    interval_totals = (
        intervals.filter("is_live")
        .groupBy(
            "since", "until", *policy_feed.named_cells("PRODUCT_CODE", "POLICY_STATUS")
        )
        .agg(
            F.count("*").alias("policies"),
            F.count_if(policy_feed.cell("IN_ARREARS") == "true").alias("in_arrears"),
            F.sum(as_amount(policy_feed.cell("PREMIUM"))).alias("premiums"),
        )
    )
    covered_days = F.filter(
        report_days,
        lambda day: (day >= F.col("since")) & ~(day >= F.col("until")).eqNullSafe(True),
    )
    return (
        interval_totals.withColumn("report_day", F.explode(covered_days))
        .groupBy("report_day", "product_code", "policy_status")
        .agg(
            F.sum("policies").alias("policy_count"),
            F.sum("in_arrears").alias("arrears_count"),
            total("premiums").alias("premium_total"),
        )
    )


def summarize_accounts(
    log: DataFrame,
    policy_feed: Feed,
    member: Feed,
    claim_feed: Feed,
    payment_feed: Feed,
) -> DataFrame:
    """Aggregate members, claims and payments per current policy from a combined change log.

    All four tables are grouped by policy in a single aggregation, which avoids join skew.
    """
    is_policy, is_member, is_claim, is_payment = (
        F.col("target_table") == feed.target_table
        for feed in (policy_feed, member, claim_feed, payment_feed)
    )
    policy_id = F.when(is_policy, F.col("row_key")).otherwise(
        F.col("cells")[_POLICY_CELL_INDEX]
    )
    accounts = (
        get_current_states(log)
        .groupBy(policy_id.alias("policy_id"))
        .agg(
            F.bool_or(is_policy).alias("exists"),
            F.max(F.when(is_policy, policy_feed.cell("PRODUCT_CODE"))).alias(
                "product_code"
            ),
            F.max(F.when(is_policy, policy_feed.cell("POLICY_STATUS"))).alias(
                "policy_status"
            ),
            F.count_if(is_member).alias("member_count"),
            F.count_if(is_claim).alias("claim_count"),
            F.count_if(is_payment).alias("payment_count"),
            total(F.when(is_claim, as_amount(claim_feed.cell("AMOUNT")))).alias(
                "claimed_total"
            ),
            total(F.when(is_payment, as_amount(payment_feed.cell("AMOUNT")))).alias(
                "paid_total"
            ),
        )
    )
    return accounts.filter(F.col("exists")).drop("exists")


def find_orphans(log: DataFrame, policy_feed: Feed) -> DataFrame:
    """Return the current child-table rows whose policy is missing, with the reason."""
    latest_rows = materialize(
        last_rows(log).select(
            "target_table",
            "row_key",
            "is_live",
            F.col("cells")[_POLICY_CELL_INDEX].alias("policy_id"),
        )
    )
    is_policy = F.col("target_table") == policy_feed.target_table
    policies = (
        latest_rows.filter(is_policy)
        .select("row_key", "is_live")
        .toDF("policy_id", "in_force")
    )
    reason = (
        F.when(~has_value(F.col("policy_id")), "no_reference")
        .when(F.col("in_force").isNull(), "unknown")
        .when(~F.col("in_force"), "deleted")
    )
    return (
        lookup(
            latest_rows.filter(~is_policy & F.col("is_live")), policies, ["policy_id"]
        )
        .select("target_table", "row_key", "policy_id", reason.alias("reason"))
        .dropna(subset="reason")
    )


def trace_lineage(log: DataFrame, policy_feed: Feed) -> DataFrame:
    """Trace each current policy to its root through its predecessors, including deleted ones."""
    policies = materialize(
        last_rows(log).select(
            F.col("row_key").alias("node"),
            policy_feed.cell("PREVIOUS_POLICY_ID").alias("parent"),
            "is_live",
        )
    )
    lineage = trace_roots(policies.drop("is_live")).join(
        policies.filter("is_live"), "node"
    )
    return lineage.select(
        F.col("node").alias("policy_id"),
        F.col("root").alias("root_policy_id"),
        F.col("depth").alias("generation"),
        F.col("root").isNull().alias("has_cycle"),
    )
