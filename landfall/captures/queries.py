"""Predefined queries over both hubs' captures, using the dataset in `data_dir`.

Queries that write data use a new directory under `spark.checkpoint.dir`.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.captures import health
from landfall.captures.catch_up import catch_up_launches
from landfall.captures.compaction import compact
from landfall.captures.forecast import forecast_day
from landfall.captures.requests import hourly_coverage, compute_request_sizes
from landfall.concurrency import run_concurrently
from landfall.dataset import CHANGE_HUB, WEB_HUB, Dataset
from landfall.plans.slices import DEPTHS, TimeSlice, resolve_requests
from landfall.sinks.warehouse import Warehouse
from landfall.sources.archive import CaptureArchive
from landfall.sources.captures import unpack_captures
from landfall.storage import Scratch

_HUBS = {"cdc": CHANGE_HUB, "web": WEB_HUB}


def capture_archive_scan(
    spark: SparkSession, data_dir: str, slice_text: str = "2024-01-31 10:00:00"
) -> DataFrame:
    """Write both hubs to an Avro archive, then report one slice's totals at all four depths."""
    archive = CaptureArchive(spark, Scratch(spark, "archive").path)
    archive.write(Dataset(spark, data_dir).both_hubs)

    def read_slice(hub: str, depth: str) -> DataFrame:
        time_slice = TimeSlice.parse(slice_text, depth)
        captures = time_slice.rows_of(archive.read(_HUBS[hub], [time_slice]))
        return captures.withColumns({"hub": F.lit(hub), "slice_depth": F.lit(depth)})

    slice_dfs = run_concurrently(
        spark, [partial(read_slice, hub, depth) for depth in DEPTHS for hub in _HUBS]
    )
    return health.partition_totals(
        reduce(DataFrame.unionByName, slice_dfs), "slice_depth"
    )


def capture_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each capture record into message text and the hub's audit fields."""
    return unpack_captures(Dataset(spark, data_dir).both_hubs, "hub")


def capture_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both hubs into one deduplicated table and return daily stats."""
    return compact(
        Dataset(spark, data_dir).both_hubs, Warehouse.scratch(spark), "captures"
    )


def capture_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from gaps in the captured sequence numbers."""
    return health.find_sequence_gaps(Dataset(spark, data_dir).both_hubs)


def capture_silent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours in which a hub partition captured no messages."""
    return health.find_idle_hours(Dataset(spark, data_dir).both_hubs)


def capture_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplication and partition skew for each hourly slice."""
    return health.hourly_volume(Dataset(spark, data_dir).both_hubs)


def capture_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for roughly 1% or more of their hub's keyed rows."""
    return health.find_hot_keys(Dataset(spark, data_dir).both_hubs)


def capture_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 3)
) -> DataFrame:
    """Compare each hub partition's hourly row counts on `day` with a forecast from earlier days."""
    return forecast_day(Dataset(spark, data_dir).both_hubs, day)


def slice_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load request to a path pattern, partition key and date folder, or an error."""
    resolved = resolve_requests(Dataset(spark, data_dir).table("load_requests"))
    return resolved.select(
        "request_id", "error", "path_pattern", "partition_key", "date_dir"
    )


def slice_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each requested slice so that empty slices can be skipped."""
    dataset = Dataset(spark, data_dir)
    return compute_request_sizes(dataset.table("load_requests"), dataset.both_hubs)


def slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive hour is covered by zero, one or multiple load requests."""
    dataset = Dataset(spark, data_dir)
    return hourly_coverage(dataset.table("load_requests"), dataset.both_hubs)


def slice_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the runs that backfill each table's missing rows without data loss or duplication."""
    dataset = Dataset(spark, data_dir)
    return catch_up_launches(
        dataset.table("load_requests"), dataset.cdc, dataset.web, dataset.feeds()
    )
