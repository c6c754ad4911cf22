"""Health checks for capture completeness, traffic volume and skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import (
    HOUR,
    enqueue_time,
    folder_time,
    period_number,
    period_start,
)
from landfall.operators.ordered import add_running_aggregates, last_non_null_before
from landfall.sources.captures import body_bytes

PARTITION = ("hub", "hub_partition")

# Sequence numbers are dense within a hub partition, so they are shuffled as 64-bit bitmaps.
_WORD_INDEX_EXPR = "shiftright(sequence_number, 6) AS word"
_BITMAP_EXPR = "bit_or(shiftleft(1L, CAST(sequence_number & 63 AS INT))) AS bits"


def partition_totals(captures: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return file, row and byte counts and the sequence number range for each hub partition."""
    return captures.groupBy("hub", *extra_group_cols, "hub_partition").agg(
        F.count_distinct("capture_path").alias("file_count"),
        F.count("*").alias("row_count"),
        F.sum(body_bytes()).alias("body_bytes"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
    )


def hourly_rows(captures: DataFrame) -> DataFrame:
    """Count `rows` per hub partition and epoch `hour`. Each path is parsed once, not per row."""
    file_stats = captures.groupBy(*PARTITION, "capture_path").count()
    files_with_hour = with_columns_computed_once(
        file_stats, hour=period_number(folder_time(), HOUR)
    ).dropna(subset="hour")
    return files_with_hour.groupBy(*PARTITION, "hour").agg(F.sum("count").alias("rows"))


def hourly_volume(captures: DataFrame) -> DataFrame:
    """Report each hourly slice's volume, duplication, skew and rows enqueued in another hour."""
    enriched_df = with_columns_computed_once(
        captures, hour=period_number(folder_time(), HOUR), size=body_bytes()
    )
    is_hour_mismatch = period_number(enqueue_time(), HOUR) != F.col("hour")
    bitmaps = (
        enriched_df.dropna(subset="hour")
        .groupBy(*PARTITION, "hour", F.expr(_WORD_INDEX_EXPR))
        .agg(
            F.expr(_BITMAP_EXPR),
            F.count("*").alias("row_count"),
            F.sum("size").alias("body_bytes"),
            F.max("size").alias("largest_body"),
            F.count_if(is_hour_mismatch).alias("spilled_rows"),
        )
        .withColumn("message_count", F.bit_count("bits"))
    )
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.sum("message_count").alias("message_count"),
        F.sum("body_bytes").alias("body_bytes"),
        F.max("largest_body").alias("largest_body"),
        F.sum("spilled_rows").alias("spilled_rows"),
    ]
    return (
        bitmaps.groupBy(*PARTITION, "hour")
        .agg(*agg_exprs)
        .groupBy("hub", period_start(F.col("hour"), HOUR).alias("slice_hour"))
        .agg(
            *agg_exprs,
            (F.max("row_count") / F.sum("row_count")).alias("top_partition_share"),
        )
    )


def find_sequence_gaps(captures: DataFrame) -> DataFrame:
    """Find gaps between captured sequence numbers, which indicate lost messages."""
    bitmaps = captures.groupBy(*PARTITION, F.expr(_WORD_INDEX_EXPR)).agg(
        F.expr(_BITMAP_EXPR)
    )
    range_starts = _decode_sequence_bitmap(F.expr("bits & ~shiftleft(bits, 1)")).alias(
        "first"
    )
    range_ends = _decode_sequence_bitmap(
        F.expr("bits & ~shiftrightunsigned(bits, 1)")
    ).alias("last")
    ranges = bitmaps.select(
        *PARTITION, F.inline(F.arrays_zip(range_starts, range_ends))
    )
    start, prev_end = F.col("first"), F.col("reached")
    return (
        add_running_aggregates(
            ranges, PARTITION, ["first"], reached=last_non_null_before("last")
        )
        .filter(prev_end + 1 < start)
        .select(
            *PARTITION,
            (prev_end + 1).alias("gap_first"),
            (start - 1).alias("gap_last"),
            (start - prev_end - 1).alias("missing_count"),
        )
    )


def find_idle_hours(captures: DataFrame) -> DataFrame:
    """Find consecutive hours with no data for a hub partition, within the hub's time range."""
    active_hours = hourly_rows(captures).drop("rows")
    hub_window = Window.partitionBy("hub")
    # Sentinel hours just outside the range turn leading and trailing idle periods into normal gaps.
    sentinel_hours = F.array(
        F.min(F.min("hour")).over(hub_window) - 1,
        F.max(F.max("hour")).over(hub_window) + 1,
    )
    sentinels = active_hours.groupBy(*PARTITION).agg(sentinel_hours.alias("hour"))
    hours = active_hours.unionByName(sentinels.withColumn("hour", F.explode("hour")))
    # The window has one row per hour, so its size is bounded by the time range.
    next_hour = F.lead("hour").over(Window.partitionBy(*PARTITION).orderBy("hour"))
    return hours.select(
        *PARTITION,
        period_start(F.col("hour") + 1, HOUR).alias("first_hour"),
        period_start(next_hour - 1, HOUR).alias("last_hour"),
        (next_hour - F.col("hour") - 1).alias("silent_hours"),
    ).filter("silent_hours > 0")


def find_hot_keys(captures: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least `min_share` of a hub's keyed rows, and none below half of that.

    Uses a single-pass frequent-items sketch, so only sketches are shuffled, not keys. With m
    counters the error is below 3.5 / m of the rows, here at most a tenth of `min_share`.
    """
    top_k = int(2 / min_share)
    num_counters = int(40 / min_share)
    sketches = (
        captures.dropna(subset="message_key")
        .groupBy("hub")
        .agg(
            F.count("*").alias("keyed_rows"),
            F.expr(f"approx_top_k(message_key, {top_k}, {num_counters})").alias("top"),
        )
    )
    return sketches.select(
        "hub", F.inline("top").alias("message_key", "row_estimate"), "keyed_rows"
    ).filter(F.col("row_estimate") >= 0.75 * min_share * F.col("keyed_rows"))


def _decode_sequence_bitmap(bitmap: Column) -> Column:
    """Return the sequence numbers encoded by the set bits of a bitmap word."""
    offsets = F.filter(
        F.expr("sequence(0, 63)"), lambda offset: F.bit_get(bitmap, offset) == 1
    )
    return F.transform(offsets, lambda offset: F.col("word") * 64 + offset)
