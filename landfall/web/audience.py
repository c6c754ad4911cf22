"""Audience reports: page views, cover activity and distinct visitor counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.sketches import distinct_sketch
from landfall.functions.times import folder_day, folder_hour
from landfall.operators.events import fill_to_null, read_events
from landfall.plans.slices import slice_starts
from landfall.sources.captures import MESSAGE_ID


def get_top_pages(captures: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most viewed pages (case-insensitive) with distinct visitor counts."""
    events = read_events(captures, "ut_event", "page_name", "ut_visitor_id")
    views = events.filter(
        (F.col("ut_event") == "view") & fill_to_null("page_name").isNotNull()
    )
    page_counts = (
        with_columns_computed_once(views, slice_day=folder_day())
        .dropna(subset="slice_day")
        .select(
            *MESSAGE_ID,
            "slice_day",
            F.lower(F.trim("page_name")).alias("page"),
            fill_to_null("ut_visitor_id").alias("visitor"),
        )
        .distinct()
        .groupBy("slice_day", "page")
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct("visitor").alias("visitor_count"),
        )
    )
    # Spark pushes down the rank limit, so each task shuffles only its top rows per day.
    rank = F.row_number().over(
        Window.partitionBy("slice_day").orderBy(F.desc("view_count"), "page")
    )
    ranked = page_counts.withColumn("page_rank", rank).filter(
        F.col("page_rank") <= top_n
    )
    return ranked.select(
        "slice_day",
        F.col("page_rank").cast("bigint"),
        "page",
        "view_count",
        "visitor_count",
    )


def compute_cover_rollup(captures: DataFrame) -> DataFrame:
    """Count events, quotes and exact distinct visitors by cover code, by cover type and overall."""
    events = read_events(
        captures, "cover_type", "cover_code", "page_type", "ut_visitor_id"
    )
    per_visitor = (
        events.filter(fill_to_null("cover_code").isNotNull())
        .select(
            *MESSAGE_ID,
            "cover_type",
            "cover_code",
            fill_to_null("ut_visitor_id").alias("visitor"),
            (F.col("page_type") == "quote").alias("is_quote"),
        )
        .distinct()
        .groupBy("cover_type", "cover_code", "visitor")
        .agg(F.count("*").alias("events"), F.count_if("is_quote").alias("quotes"))
    )
    level = F.grouping_id()
    grain = F.when(level == 0, "code").when(level == 1, "type").otherwise("all")
    return (
        per_visitor.rollup("cover_type", "cover_code")
        .agg(
            grain.alias("grain"),
            F.sum("events").alias("event_count"),
            F.sum("quotes").alias("quote_count"),
            F.count_distinct("visitor").alias("visitor_count"),
        )
        .select(
            "grain",
            "cover_type",
            "cover_code",
            "event_count",
            "quote_count",
            "visitor_count",
        )
    )


def build_hourly_visitor_sketches(captures: DataFrame) -> DataFrame:
    """Aggregate events with a visitor ID into hourly counts and bounded-size visitor sketches."""
    events = read_events(captures, "ut_visitor_id").filter(
        fill_to_null("ut_visitor_id").isNotNull()
    )
    sketch = distinct_sketch(F.col("ut_visitor_id"))
    return (
        with_columns_computed_once(events, slice_hour=folder_hour())
        .dropna(subset="slice_hour")
        .groupBy("slice_hour")
        .agg(F.count("*").alias("row_count"), sketch.alias("visitors"))
    )


def estimate_visitors_per_slice(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per hour, day, month and year by merging hourly HLL sketches."""
    starts_by_depth = slice_starts(F.col("slice_hour"))
    return (
        sketches.withColumns(starts_by_depth)
        .unpivot(
            ["row_count", "visitors"],
            list(starts_by_depth),
            "slice_depth",
            "slice_start",
        )
        .groupBy("slice_depth", "slice_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias(
                "visitor_estimate"
            ),
        )
    )
