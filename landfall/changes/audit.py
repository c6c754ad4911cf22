"""Reconcile target tables with the archive, since missed and duplicate loads are not recorded."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.changes.load import ChangeLoader, read_targets
from landfall.functions.times import day_of, enqueue_time, folder_time
from landfall.session import session_settings
from landfall.sizing import is_small
from landfall.storage import materialize

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Target maximum uncompressed size of a shuffle partition in the comparison.
_MOST_COMPARED_BYTES = 128 << 20
# Approximate overhead per image row, excluding its string values.
_ROW_BYTES = 200


def compare_images(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count missing and surplus image rows in `loaded` per target table and enqueue day."""
    combined_df = expected.withColumn("is_loaded", F.lit(False)).unionByName(
        loaded.withColumn("is_loaded", F.lit(True))
    )
    row_counts = combined_df.groupBy(expected.columns).agg(
        F.count_if(~F.col("is_loaded")).alias("expected"),
        F.count_if("is_loaded").alias("loaded"),
    )
    count_diff = F.col("loaded") - F.col("expected")
    day = day_of(enqueue_time("audit_eventhub_EnqueuedTimeUtc"))
    return row_counts.groupBy("target_table", day.alias("enqueue_day")).agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("loaded").alias("loaded_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_rows"),
    )


def audit_targets(loader: ChangeLoader, captures: DataFrame) -> DataFrame:
    """Compare the loader's targets with the expected result of loading all `captures` daily."""
    targets = loader.feeds.targets
    loaded = read_targets(loader.warehouse, targets)
    # Rows without a folder time belong to no slice, so they do not count as missing.
    with loader.stage(
        captures.filter(folder_time().isNotNull()), depth="day"
    ) as parsed:
        expected_dfs = (
            parsed.images(target, since=parsed.last_reload(target))
            for target in targets
        )
        expected = reduce(DataFrame.unionByName, expected_dfs).select(loaded.columns)
        num_partitions = _estimate_shuffle_partitions(expected.unionByName(loaded))
        # Using repartition() would shuffle all duplicates of a row to one task before aggregating.
        with session_settings(
            loaded.sparkSession, {_SHUFFLE_PARTITIONS: str(num_partitions)}
        ):
            return materialize(compare_images(expected, loaded))


def _estimate_shuffle_partitions(images: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if `images` is too large for it."""
    configured_partitions = int(images.sparkSession.conf.get(_SHUFFLE_PARTITIONS))
    if is_small(images):
        return configured_partitions
    row_bytes = F.octet_length(F.concat_ws("", *images.columns)) + _ROW_BYTES
    total_bytes = images.agg(F.sum(row_bytes)).first()[0] or 0
    return max(configured_partitions, ceil(total_bytes / _MOST_COMPARED_BYTES))
