"""Data quality reports for page tagging: fill rates of listed keys and usage of unlisted keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.expressions import nested_literal, with_columns_computed_once
from landfall.functions.times import enqueue_time, folder_day
from landfall.operators.events import with_members
from landfall.plans.web_columns import STANDARD_KEYS, keys_by_column


def compute_fill_rates(
    captures_df: DataFrame, json_keys: Iterable[str] = STANDARD_KEYS
) -> DataFrame:
    """Count the events with a missing, empty or populated value, per day and column."""
    columns_by_key = {
        json_tokens.of_string(key): name
        for name, key in keys_by_column(json_keys).items()
    }
    events_df = with_columns_computed_once(
        with_members(captures_df), slice_day=folder_day()
    ).dropna(subset="slice_day")
    fields_df = events_df.select("slice_day", F.posexplode_outer("members"))
    # Each event has exactly one row with pos 0 (null if it has no fields), so count those rows.
    key_counts_df = fields_df.groupBy(
        "slice_day",
        F.when(F.col("key").isin(*columns_by_key), F.col("key")).alias("key"),
    ).agg(
        F.count_if(F.zeroifnull("pos") == 0).alias("events"),
        F.count("*").alias("sent"),
        F.count_if(json_tokens.is_empty(F.col("value"))).alias("empty"),
    )
    count_entry = F.when(
        F.col("key").isNotNull(), F.struct("key", F.struct("sent", "empty"))
    )
    daily_counts_df = key_counts_df.groupBy("slice_day").agg(
        F.sum("events").alias("events"),
        F.map_from_entries(F.collect_list(count_entry)).alias("counts"),
    )
    present_count, empty_count = (
        F.zeroifnull(F.col("counts")[F.col("key")][field])
        for field in ("sent", "empty")
    )
    return daily_counts_df.select(
        "*", F.explode(nested_literal(columns_by_key, "map<string,string>"))
    ).select(
        "slice_day",
        F.col("value").alias("column_name"),
        (F.col("events") - present_count).alias("missing_count"),
        empty_count.alias("empty_count"),
        (present_count - empty_count).alias("filled_count"),
    )


def find_unlisted_keys(captures_df: DataFrame, listed_keys_df: DataFrame) -> DataFrame:
    """Return the event keys that are dropped because they are not in `listed_keys_df.json_key`."""
    events_df = with_members(captures_df).select(
        enqueue_time().alias("seen"), "members"
    )
    key_stats_df = (
        events_df.select("seen", F.explode("members"))
        .groupBy("key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~json_tokens.is_empty(F.col("value"))).alias("filled_count"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    decoded_df = with_columns_computed_once(
        key_stats_df, json_key=json_tokens.text(F.col("key"))
    ).drop("key")
    return decoded_df.join(listed_keys_df, "json_key", "anti")
