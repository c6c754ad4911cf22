"""Analyze full reloads, in which the source sends every row of a table as a REFRESH change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.cells import has_value
from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import (
    HOUR,
    commit_time,
    enqueue_time,
    folder_day,
    folder_time,
    period_number,
    period_start,
)
from landfall.operators.changes import (
    DATA_ONLY,
    NO_IMAGES,
    cells_of,
    read_changes,
    row_key,
)
from landfall.operators.joins import lookup
from landfall.plans.feeds import Feeds
from landfall.sources.captures import arrival_order
from landfall.storage import materialize


def find_reloads(captures_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Return one row per run of consecutive hours in which a table sent REFRESH rows.

    Each hourly load overwrites the target, so all rows before the last hour are counted as
    `rows_at_risk`. A reload that spans multiple hours must be loaded as a single, larger slice.
    """
    return _find_reloads_with_start_time(captures_df, feeds).drop("began")


def diff_reloads(captures_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the rows added, removed or changed between each table's successive reload days."""
    refresh_df = with_columns_computed_once(
        read_changes(captures_df, feeds.tables, "REFRESH", DATA_ONLY),
        day=folder_day(),
        cells=cells_of(feeds),
    )
    key = F.col("cells")[0]
    snapshots_df = materialize(
        refresh_df.filter(has_value(key) & F.col("day").isNotNull())
        .groupBy("source_table", "day", key.alias("row_key"))
        .agg(F.max_by("cells", arrival_order()).alias("cells"))
    )
    day_window = Window.partitionBy("source_table").orderBy("day")
    reload_days_df = materialize(
        snapshots_df.select("source_table", "day")
        .distinct()
        .withColumn(
            "new_in", F.when(F.lag("day").over(day_window).isNotNull(), F.col("day"))
        )
        .withColumn("old_in", F.lead("day").over(day_window))
    )
    # Each snapshot is the new version in its own day's diff and the baseline for the next diff.
    exploded_df = lookup(snapshots_df, reload_days_df, ["source_table", "day"]).select(
        "*", F.explode(F.array_compact(F.array("new_in", "old_in"))).alias("reload_day")
    )
    is_new = F.col("day") == F.col("reload_day")
    comparison_df = exploded_df.groupBy("source_table", "reload_day", "row_key").agg(
        F.max(F.when(~is_new, F.col("cells"))).alias("old_cells"),
        F.max(F.when(is_new, F.col("cells"))).alias("new_cells"),
    )
    old, new = F.col("old_cells"), F.col("new_cells")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        "source_table",
        "reload_day",
        "row_key",
        change_type.alias("difference"),
        old,
        new,
    )


def get_current_rows_since_reload(captures_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Rebuild each reloaded table's current rows from its latest reload and subsequent changes.

    Keys removed by the reload are excluded, and changes committed before it are ignored.
    """
    # Safe to broadcast: at most one row per configured feed.
    latest_reloads_df = materialize(
        _find_reloads_with_start_time(captures_df, feeds)
        .groupBy("source_table")
        .agg(
            F.max(F.struct("first_hour", F.coalesce("began", "first_hour"))).alias(
                "reload"
            )
        )
        .select("source_table", "reload.*")
        .toDF("source_table", "first_hour", "start")
    )
    tables = (
        latest_reloads_df.agg(F.collect_list("source_table")).first()[0] or feeds.tables
    )
    changes_df = read_changes(captures_df, sorted(tables), images=DATA_ONLY)
    is_refresh = F.col("operation") == "REFRESH"
    key = row_key(feeds)
    is_since_reload = F.when(
        is_refresh, folder_time() >= F.col("first_hour")
    ).otherwise(F.coalesce(commit_time(), enqueue_time()) >= F.col("start"))
    row_version = F.struct(
        ~is_refresh,
        "change_sequence",
        arrival_order(),
        "operation",
        cells_of(feeds).alias("cells"),
    )
    return (
        changes_df.join(F.broadcast(latest_reloads_df), "source_table")
        .filter(is_since_reload & has_value(key))
        .groupBy("source_table", key.alias("row_key"))
        .agg(F.max(row_version).alias("last"))
        .select("source_table", "row_key", "last.cells", "last.operation")
        .filter("operation <> 'DELETE'")
        .select("source_table", "row_key", "cells", is_refresh.alias("from_reload"))
    )


def _find_reloads_with_start_time(captures_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the `find_reloads` result plus `began`, the earliest enqueue time of each reload."""
    hourly_df = (
        read_changes(captures_df, feeds.tables, "REFRESH", NO_IMAGES)
        .groupBy("source_table", period_number(folder_time(), HOUR).alias("hour"))
        .agg(F.count("*").alias("rows"), F.min(enqueue_time()).alias("began"))
        .dropna(subset="hour")
    )
    # Window partitions stay small: each has at most one row per hour.
    row_number = F.row_number().over(Window.partitionBy("source_table").orderBy("hour"))
    return (
        hourly_df.withColumn("run", F.col("hour") - row_number)
        .groupBy("source_table", "run")
        .agg(
            feeds.lookup(lambda feed: feed.target_table, "string").alias(
                "target_table"
            ),
            period_start(F.min("hour"), HOUR).alias("first_hour"),
            period_start(F.max("hour"), HOUR).alias("last_hour"),
            F.sum("rows").alias("refresh_rows"),
            (F.sum("rows") - F.max_by("rows", "hour")).alias("rows_at_risk"),
            F.min("began").alias("began"),
        )
        .drop("run")
    )
