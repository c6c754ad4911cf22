"""Reports on archived changes per source table and how feeds route them to targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.json_objects import fields, with_parsed_object
from landfall.functions.times import enqueue_time, folder_day
from landfall.operators.changes import (
    DATA_ONLY,
    HEADERS,
    NO_IMAGES,
    TABLE_KEY,
    business_date_key,
    is_accepted,
    open_envelopes,
    read_changes,
    route_envelopes,
    verdict,
)
from landfall.plans.feeds import Feeds
from landfall.sources.captures import MESSAGE_ID, hub_fields, repartition_for_parsing


def parse_envelopes(captures: DataFrame) -> DataFrame:
    """Extract each capture row's table name, both images as JSON text, headers and hub fields."""
    schema = fields(message=fields("data", "beforeData", headers=fields(*HEADERS)))
    # Parse with types to distinguish an image object from a string that contains JSON.
    parsed = with_parsed_object(
        repartition_for_parsing(captures), "parsed", schema, typed=True
    )
    message = F.col("parsed.message")
    images = {
        name: json_tokens.text(F.when(message[name].startswith("{"), message[name]))
        for name in ("data", "beforeData")
    }
    return parsed.withColumns(images).select(
        F.from_json("data", fields(TABLE_KEY))[TABLE_KEY].alias("schema_table"),
        *images,
        *(json_tokens.text(message["headers"][name]).alias(name) for name in HEADERS),
        *hub_fields(),
    )


def count_table_operations(captures: DataFrame) -> DataFrame:
    """Count rows and distinct messages per table name and operation, without normalising either."""
    return (
        read_changes(captures, images=NO_IMAGES)
        .groupBy("schema_table", "operation")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*MESSAGE_ID).alias("message_count"),
        )
    )


def route_messages(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Return each change's raw body with its feed number and target (null if it has no feed)."""
    return read_changes(captures, images=NO_IMAGES).select(
        *MESSAGE_ID,
        "source_table",
        feeds.lookup(lambda feed: feed.feed_no, "bigint").alias("feed_no"),
        feeds.lookup(lambda feed: feed.target_table, "string").alias("target_table"),
        "operation",
        F.col("body").cast("string").alias("body"),
    )


def find_unconfigured_tables(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the tables that a load skips because they have no feed, with their data keys."""
    changes = read_changes(captures, images=DATA_ONLY)
    unconfigured = changes.filter(~F.col("source_table").isin(feeds.tables))
    timestamped = unconfigured.select(
        "source_table", "schema_table", "data", enqueue_time().alias("seen")
    )
    keys = timestamped.select("*", F.explode(F.map_keys("data")).alias("key"))
    # Every change has the table key exactly once, so counting that key counts the changes.
    is_table_key = F.col("key") == TABLE_KEY
    data_key = F.when(~is_table_key, F.col("key"))
    return keys.groupBy("source_table").agg(
        F.count_if(is_table_key).alias("row_count"),
        F.sort_array(F.collect_set("schema_table")).alias("spellings"),
        F.sort_array(F.collect_set(data_key)).alias("data_keys"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


def target_counts(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Return each target's row counts and write mode for a dry run of `captures` as one slice."""
    accepted = route_envelopes(
        read_changes(captures, feeds.tables, exact=False), feeds
    ).filter(is_accepted())
    has_refresh = F.bool_or(F.col("operation") == "REFRESH")
    return accepted.groupBy("target_table").agg(
        F.count("*").alias("change_rows"),
        (F.count("*") + F.count_if("moved")).alias("image_rows"),
        F.when(has_refresh, "overwrite").otherwise("append").alias("write_mode"),
    )


def rule_counts(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Count the changes and their output rows per configured table and change rule."""
    operation = F.col("operation")
    reason = F.col("reason")
    rule = (
        F.when(reason.isNotNull(), reason)
        .when(operation.isin("INSERT", "DELETE", "REFRESH"), F.lower(operation))
        .when(operation != "UPDATE", "other_operation")
        .when(business_date_key(feeds).isNull(), "update_undated")
        .when(F.col("moved"), "update_moved")
        .otherwise("update_same_date")
    )
    return (
        route_envelopes(read_changes(captures, feeds.tables, exact=False), feeds)
        .groupBy("source_table", rule.alias("rule"))
        .agg(
            F.count("*").alias("change_rows"),
            F.count_if(reason.isNull() & (operation != "DELETE")).alias("live_rows"),
            F.count_if(F.col("moved") | (operation == "DELETE")).alias("deleted_rows"),
        )
    )


def reconcile(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Break down each day's capture rows into rejected, unconfigured and accepted counts."""
    accepted_count = F.count_if(is_accepted())
    moved_count = F.count_if("moved")
    delete_count = F.count_if(is_accepted() & (F.col("operation") == "DELETE"))
    return (
        with_columns_computed_once(
            route_envelopes(open_envelopes(captures), feeds), slice_day=folder_day()
        )
        .dropna(subset="slice_day")
        .groupBy("slice_day")
        .agg(
            F.count("*").alias("captured_rows"),
            F.count("reason").alias("rejected_rows"),
            (F.count("*") - F.count("reason") - accepted_count).alias(
                "unconfigured_rows"
            ),
            accepted_count.alias("accepted_rows"),
            moved_count.alias("moved_rows"),
            (accepted_count + moved_count).alias("image_rows"),
            (delete_count + moved_count).alias("deleted_rows"),
        )
    )


def feed_impact(captures: DataFrame, old_feeds: Feeds, new_feeds: Feeds) -> DataFrame:
    """Compare each table's target, image rows and rejects under two sets of feeds in one pass."""
    targets, row_counts, reject_counts = [], [], []
    for prefix, feeds in (("old", old_feeds), ("new", new_feeds)):
        target, reason, moved = verdict(feeds)
        accepted_count = F.count_if(target.isNotNull() & reason.isNull())
        targets.append(target.alias(f"{prefix}_target"))
        row_counts.append((accepted_count + F.count_if(moved)).alias(f"{prefix}_rows"))
        reject_counts.append(F.count(reason).alias(f"{prefix}_rejects"))
    by_table = read_changes(captures).groupBy("source_table")
    return by_table.agg(
        F.count("*").alias("change_rows"), *targets, *row_counts, *reject_counts
    )
