"""Match load requests against the files present in the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import folder_hour
from landfall.plans.slices import DEPTHS, matches_pattern, path_folder, resolve_requests
from landfall.sources.captures import body_bytes


def compute_request_sizes(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Count the files, rows and bytes that each valid request would read."""
    row_count = F.zeroifnull(F.sum("rows"))
    return (
        _get_valid_requests(requests)
        .join(_files_by_slice(captures), _file_join_condition(), "left")
        .groupBy("request_id")
        .agg(
            F.count("capture_path").alias("file_count"),
            row_count.alias("row_count"),
            F.zeroifnull(F.sum("bytes")).alias("body_bytes"),
            (row_count == 0).alias("is_empty"),
        )
    )


def hourly_coverage(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Classify each archive hour as missed, loaded once or appended by multiple requests."""
    file_requests = (
        _files_by_slice(captures)
        .join(_get_valid_requests(requests), _file_join_condition(), "left")
        .groupBy("hub", "capture_path", "rows")
        .agg(F.sort_array(F.collect_set("request_id")).alias("readers"))
    )
    request_ids = F.array_distinct(F.flatten(F.collect_set("readers")))
    request_count = F.size(request_ids).cast("bigint")
    coverage = (
        F.when(request_count == 0, "missed")
        .when(request_count == 1, "once")
        .otherwise("repeated")
    )
    return (
        with_columns_computed_once(file_requests, slice_hour=folder_hour())
        .dropna(subset="slice_hour")
        .groupBy("hub", "slice_hour")
        .agg(
            F.sum("rows").alias("row_count"),
            request_count.alias("request_count"),
            F.array_min(request_ids).alias("first_request_id"),
            coverage.alias("coverage"),
        )
    )


def _get_valid_requests(requests: DataFrame) -> DataFrame:
    return resolve_requests(requests).filter("error IS NULL")


def _files_by_slice(captures: DataFrame) -> DataFrame:
    """Explode per-file totals across the four slice depths, with `folder` as an equi-join key."""
    file_stats = captures.groupBy("hub", "capture_path").agg(
        F.count("*").alias("rows"), F.sum(body_bytes()).alias("bytes")
    )
    return file_stats.withColumn(
        "folder", F.explode(F.array(*map(path_folder, DEPTHS)))
    )


def _file_join_condition() -> Column:
    return (
        (F.col("job_name") == F.col("hub"))
        & (F.col("slice_folder") == F.col("folder"))
        & matches_pattern(F.col("capture_path"), F.col("path_pattern"))
    )
