"""Compact the archive's small files into a single table to make reprocessing cheaper."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.functions.times import folder_day
from landfall.sinks.warehouse import Warehouse
from landfall.sources.captures import MESSAGE_ID, body_bytes
from landfall.storage import materialize

_PARTITION_COLUMNS = ["hub", "slice_day"]
_ROWS_PER_FILE = 500_000
# Measured in uncompressed message body bytes, since that is what a task sorts.
_BYTES_PER_FILE = 128 << 20
_MAX_HOT_KEYS = 100_000


def compact(captures: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Write deduplicated messages partitioned by hub and day, and return input and output stats.

    Pass complete days: each overwrites its partition, and other partitions are left unchanged.
    """
    file_stats = captures.groupBy("hub", "capture_path").agg(
        F.count("*").alias("rows"), F.sum(body_bytes()).alias("bytes")
    )
    files_with_day = with_columns_computed_once(file_stats, slice_day=folder_day())
    input_stats = materialize(
        files_with_day.groupBy(_PARTITION_COLUMNS).agg(
            F.count("*").alias("source_files"),
            F.sum("rows").alias("source_rows"),
            F.sum("bytes").alias("source_bytes"),
        )
    )
    messages = deduplicate_messages(captures, input_stats)
    warehouse.create(table, messages.schema.toNullable(), _PARTITION_COLUMNS)
    warehouse.replace_partitions(table, messages)
    output_stats = (
        warehouse.read(table)
        .groupBy(_PARTITION_COLUMNS)
        .agg(F.count("*").alias("kept_rows"), F.sum(body_bytes()).alias("kept_bytes"))
    )
    return input_stats.drop("source_bytes").join(output_stats, _PARTITION_COLUMNS)


def deduplicate_messages(captures: DataFrame, days: DataFrame) -> DataFrame:
    """Return deduplicated messages with `slice_day`, repartitioned by output file.

    Message bodies are shuffled once. The file count per day comes from `source_rows` and, if
    present, `source_bytes` in the materialized `days`. Messages are assigned to files by a hash of
    the message id, then deduplicated within each partition.
    """
    source_rows = F.col("source_rows")
    source_bytes = F.col("source_bytes") if "source_bytes" in days.columns else F.lit(0)
    rows_per_file = F.ceil(
        F.lit(_BYTES_PER_FILE) / F.greatest(source_bytes / source_rows, F.lit(1))
    )
    rows_per_file = F.least(rows_per_file, F.lit(_ROWS_PER_FILE))
    num_files = F.ceil(source_rows / rows_per_file)
    # One row per hub and day, so the window and broadcast sizes are bounded by the date range.
    file_offset = F.sum(num_files).over(Window.orderBy(*_PARTITION_COLUMNS)) - num_files
    file_ranges = days.select(*_PARTITION_COLUMNS, num_files, file_offset).toDF(
        "of_hub", "of_day", "files", "first_file"
    )
    totals = days.agg(
        *map(F.zeroifnull, (F.sum(source_rows), F.sum(num_files), F.min(rows_per_file)))
    )
    total_rows, total_files, min_rows_per_file = totals.first()
    file_id = F.col("first_file") + F.pmod(F.xxhash64(*MESSAGE_ID), F.col("files"))
    bucketed_df = (
        _deduplicate_hot_keys(captures, total_rows, min_rows_per_file)
        .withColumn("slice_day", folder_day())
        .join(
            F.broadcast(file_ranges), F.expr("hub <=> of_hub AND slice_day <=> of_day")
        )
        .withColumn("file", file_id.cast("int"))
    )
    if total_rows <= min_rows_per_file:
        # All rows fit in a single task, so Spark can safely coalesce partitions across days.
        partitioned_df = bucketed_df.repartition("file")
    else:
        # One task per file: hashing or coalescing by compressed size would put several in one task.
        partitioned_df = bucketed_df.repartitionById(total_files, "file")
    messages = partitioned_df.dropDuplicates([*_PARTITION_COLUMNS, "file", *MESSAGE_ID])
    return messages.select(*captures.columns, "slice_day")


def _deduplicate_hot_keys(
    captures: DataFrame, total_rows: int, rows_per_file: int
) -> DataFrame:
    """Deduplicate heavily duplicated messages up front to avoid partition skew."""
    key_cols = ["hub", *MESSAGE_ID]
    threshold = max(rows_per_file, total_rows // _MAX_HOT_KEYS)
    hot_keys = materialize(
        captures.groupBy(key_cols).count().filter(F.col("count") > threshold)
    )
    if hot_keys.isEmpty():
        return captures
    skewed_df = captures.join(F.broadcast(hot_keys), key_cols, "semi")
    return captures.join(F.broadcast(hot_keys), key_cols, "anti").unionByName(
        skewed_df.distinct()
    )
