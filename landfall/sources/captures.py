"""Schema and helpers for capture rows, which all sources produce and all jobs consume."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from os.path import commonprefix
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import DAY, HOUR, enqueue_time, folder_time, period_number
from landfall.plans.slices import Hub, TimeSlice, translate_pattern, coalesce_slices
from landfall.sizing import bounded_task_count, is_small, task_count

CAPTURE_SCHEMA = (
    "sequence_number bigint, hub_partition bigint, byte_offset string, enqueued_time_utc string, "
    "message_key string, capture_path string, body binary"
)

# Deduplication key: rows that match on these columns are duplicates of one message.
MESSAGE_ID = ("hub_partition", "sequence_number")

# Amount of compressed JSON whose parsing cost justifies a separate task.
_PARSE_TASK_BYTES = 256 << 10

# Minimum and maximum uncompressed bytes of a slice per task.
_MIN_SLICE_TASK_BYTES = 2 << 20
_MOST_SLICE_TASK_BYTES = 128 << 20
# Approximate size of a capture row, excluding its body.
_ROW_BYTES = 150
# Hash buckets per split for measuring skew. A bucket's size bounds that of a message's duplicates.
_MESSAGE_GROUPS = 1024


class CaptureSource(Protocol):
    def read(self, hub: Hub, slices: Sequence[TimeSlice]) -> DataFrame:
        """Read capture rows for non-overlapping slices; empty if nothing was captured."""


class CaptureTable:
    """A table-backed capture source, filtered by the same path patterns as an archive."""

    def __init__(self, captures: DataFrame):
        self._captures = captures

    def read(self, hub: Hub, slices: Sequence[TimeSlice]) -> DataFrame:
        path = F.col("capture_path")
        slices = coalesce_slices(slices)
        patterns = [
            translate_pattern(hub.files(time_slice), re.escape, "[^/]*")
            for time_slice in slices
        ]
        # This predicate is pushed down to Parquet, which skips row groups without these slices.
        prefilter = path.contains(
            commonprefix([time_slice.folder for time_slice in slices])
        )
        return self._captures.filter(
            prefilter & path.rlike(rf"\A(?:{'|'.join(patterns)})\z")
        )


def list_captured_slices(captures: DataFrame, depth: str) -> list[TimeSlice]:
    """List non-empty slices, oldest first. The list is bounded by time range, not data volume."""
    seconds = HOUR if depth == "hour" else DAY
    periods = captures.agg(
        F.collect_set(period_number(folder_time(), seconds))
    ).first()[0]
    starts = (datetime.fromtimestamp(period * seconds, UTC) for period in periods)
    return sorted({TimeSlice.holding(start, depth) for start in starts})


def arrival_order() -> Column:
    """Return a struct sort key that orders messages by arrival at the hub."""
    return F.struct(enqueue_time().alias("time"), *MESSAGE_ID)


def body_text() -> Column:
    """Decode the body as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.col("body").cast("string"))


def has_bad_encoding() -> Column:
    return F.col("body").isNotNull() & body_text().isNull()


def body_bytes() -> Column:
    return F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")


def hub_fields() -> list[Column]:
    """Return the hub's three audit columns, aliased to their capture file field names."""
    return [
        F.col("sequence_number").alias("SequenceNumber"),
        F.col("byte_offset").alias("Offset"),
        F.col("enqueued_time_utc").alias("EnqueuedTimeUtc"),
    ]


def unpack_captures(captures: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, the decoded body, a bad-encoding flag and the audit fields."""
    return captures.select(
        *passthrough_columns,
        body_text().alias("body"),
        has_bad_encoding().alias("bad_encoding"),
        *hub_fields(),
    )


def repartition_for_parsing(captures: DataFrame) -> DataFrame:
    """Repartition a small input whose scan would otherwise leave cores idle.

    Compressed JSON expands tenfold or more, so a few megabytes take seconds to parse. Inputs
    large enough to use every core are never shuffled.
    """
    if captures.isStreaming or not is_small(captures):
        return captures
    num_partitions = task_count(captures, task_bytes=_PARSE_TASK_BYTES)
    return captures.repartition(num_partitions) if num_partitions > 1 else captures


def repartition_slice(captures: DataFrame, parsed_bytes: int = 0) -> DataFrame:
    """Repartition a slice of a large input into size-bounded partitions, unless already balanced.

    File sizes do not reveal skew: a slice of a table may fall in one or two splits, each of which
    expands tenfold. The slice is therefore measured first, reading bodies without parsing them.
    Each body counts as at least `parsed_bytes`, the size even the shortest may reach once parsed.
    Small inputs are left to `repartition_for_parsing`.
    """
    if is_small(captures):
        return captures
    split_id = F.spark_partition_id()
    row_sizes = captures.select(
        split_id.alias("split"),
        F.pmod(F.hash(*MESSAGE_ID), _MESSAGE_GROUPS).alias("group"),
        (F.greatest(body_bytes(), F.lit(parsed_bytes)) + _ROW_BYTES).alias("bytes"),
    )
    sum_bytes = F.sum("bytes").alias("bytes")
    bucket_sizes = row_sizes.groupBy("split", "group").agg(sum_bytes)
    split_sizes = bucket_sizes.groupBy("split").agg(
        sum_bytes, F.max("bytes").alias("heaviest")
    )
    total_bytes, max_split_bytes, max_bucket_bytes = split_sizes.agg(
        sum_bytes, F.max("bytes"), F.max("heaviest")
    ).first()
    if not total_bytes:
        return captures
    num_partitions = bounded_task_count(
        captures, total_bytes, _MIN_SLICE_TASK_BYTES, _MOST_SLICE_TASK_BYTES
    )
    if max_split_bytes <= 1.5 * total_bytes / num_partitions:
        return captures
    if max_bucket_bytes > _MOST_SLICE_TASK_BYTES / 8:
        # No key distinguishes a message's duplicates, so use round-robin partitioning.
        return captures.repartition(num_partitions)
    # Hash partitioning avoids round-robin's local sort. Salting the key with the split ID
    # spreads a message's duplicates from different splits across tasks.
    return captures.repartition(num_partitions, *MESSAGE_ID, split_id)
