"""Identity resolution: link visitors to logged-in members and to households that share devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import enqueue_time
from landfall.operators.events import fill_to_null, read_events
from landfall.operators.graphs import find_connected_components
from landfall.operators.joins import lookup
from landfall.operators.logs import get_current_states
from landfall.plans.feeds import Feed
from landfall.sources.captures import MESSAGE_ID
from landfall.storage import materialize


def summarise_member_activity(
    captures: DataFrame, change_log: DataFrame, member: Feed, policy: Feed
) -> DataFrame:
    """Summarise web activity per logged-in member, with their current member and policy, if any."""
    activity = (
        read_events(captures, "member_id_hash")
        .filter(fill_to_null("member_id_hash").isNotNull())
        .select(*MESSAGE_ID, "member_id_hash", enqueue_time().alias("seen"))
        .distinct()
        .groupBy("member_id_hash")
        .agg(F.count("*").alias("event_count"), F.max("seen").alias("last_seen"))
    )
    current_states = materialize(
        get_current_states(change_log).select("target_table", "cells")
    )
    members, policies = (
        current_states.filter(F.col("target_table") == feed.target_table)
        for feed in (member, policy)
    )
    members_by_hash = members.groupBy(
        member.cell("MEMBER_HASH").alias("member_id_hash")
    ).agg(F.min(F.struct(*member.named_cells("MEMBER_ID", "POLICY_ID"))).alias("owner"))
    policy_details = policies.select(
        policy.named_cells("POLICY_ID", "PRODUCT_CODE", "POLICY_STATUS")
    )
    member_policies = lookup(
        members_by_hash.select("member_id_hash", "owner.*"),
        policy_details,
        ["policy_id"],
    )
    return activity.join(member_policies, "member_id_hash", "left").select(
        *activity.columns, "member_id", *policy_details.columns
    )


def resolve_identity_groups(captures: DataFrame) -> DataFrame:
    """Assign each visitor to a household: the visitors transitively linked by shared logins."""
    visitor_members = materialize(
        read_events(captures, "ut_visitor_id", "member_id_hash")
        .select(
            fill_to_null("ut_visitor_id").alias("visitor"),
            fill_to_null("member_id_hash").alias("member"),
        )
        .dropna(subset="visitor")
        .distinct()
    )
    # Link each member's visitors to the one with the lowest ID to avoid generating all pairs.
    logins = visitor_members.dropna(subset="member")
    representatives = logins.groupBy("member").agg(F.min("visitor").alias("stand_in"))
    edges = lookup(logins, representatives, ["member"], "inner").select(
        "visitor", "stand_in"
    )
    components = find_connected_components(edges).toDF("visitor", "least")

    weights = visitor_members.select("visitor", F.lit(0).alias("members")).union(
        representatives.select("stand_in", F.lit(1))
    )
    visitors = weights.groupBy("visitor").agg(F.sum("members").alias("members"))
    visitor_groups = materialize(
        lookup(visitors, components, ["visitor"]).select(
            "visitor", F.coalesce("least", "visitor").alias("group_id"), "members"
        )
    )
    group_sizes = visitor_groups.groupBy("group_id").agg(
        F.count("*").alias("visitor_count"), F.sum("members").alias("member_count")
    )
    return lookup(visitor_groups, group_sizes, ["group_id"]).select(
        F.col("visitor").alias("ut_visitor_id"), *group_sizes.columns
    )
