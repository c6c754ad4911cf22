"""Column coverage, schema drift and data profiling reports for source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_tokens
from landfall.functions.expressions import create_report_df
from landfall.functions.sketches import distinct_sketch
from landfall.functions.times import enqueue_time
from landfall.operators.changes import DATA_ONLY, TABLE_KEY, column_keys, read_changes
from landfall.plans.feeds import Feeds


def column_coverage(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Count missing, null and non-null values per configured column. Idle feeds report zeros."""
    changes = read_changes(captures, feeds.tables, images=DATA_ONLY)
    data = F.col("data")
    presence_flags = F.transform(
        column_keys(feeds),
        lambda key: F.struct(
            key.alias("column_name"),
            F.map_contains_key(data, key).alias("is_sent"),
            data[key].isNotNull().alias("has_value"),
        ),
    )
    configured_df = create_report_df(
        captures.sparkSession,
        (
            {"source_table": feed.source_table, "column_name": column}
            for feed in feeds
            for column in feed.columns
        ),
        "source_table string, column_name string, is_sent boolean, has_value boolean",
    )
    return (
        changes.select("source_table", F.inline(presence_flags))
        .unionByName(configured_df)
        .groupBy("source_table", "column_name")
        .agg(
            F.count_if(~F.col("is_sent")).alias("missing_count"),
            F.count_if(F.col("is_sent") & ~F.col("has_value")).alias("null_count"),
            F.count_if("has_value").alias("value_count"),
        )
    )


def schema_drift(captures: DataFrame, feeds: Feeds) -> DataFrame:
    """Report each configured table's keys and JSON types, with first and last seen times."""
    changes = read_changes(captures, feeds.tables, images=DATA_ONLY, typed=True)
    timestamped_df = changes.withColumn("seen", enqueue_time())
    exploded_df = timestamped_df.select("source_table", "seen", F.explode("data"))
    type_stats = (
        exploded_df.filter(F.col("key") != json_tokens.of_string(TABLE_KEY))
        .groupBy(
            "source_table",
            "key",
            json_tokens.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    data_key = json_tokens.text(F.col("key"))
    return type_stats.select(
        "source_table",
        data_key.alias("data_key"),
        "json_type",
        F.array_contains(column_keys(feeds), data_key).alias("is_configured"),
        "row_count",
        "first_seen",
        "last_seen",
    )


def column_profile(captures: DataFrame) -> DataFrame:
    """Compute the non-null count, max length and approximate distinct count per table column."""
    return (
        read_changes(captures, images=DATA_ONLY)
        .select("source_table", F.explode("data").alias("data_key", "text"))
        .filter(F.col("data_key") != TABLE_KEY)
        .groupBy("source_table", "data_key")
        .agg(
            F.count("text").alias("value_count"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(F.col("text"))).alias(
                "distinct_estimate"
            ),
        )
    )
