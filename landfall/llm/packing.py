"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Uses bounded-space online best-fit bin packing (Csirik and Johnson, 2001): each chunk goes into the
open sequence with the tightest fit, and the fullest sequence is closed when too many are open.
"""

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import run_offsets, run_ids, concat_ranges, rebatch_by_bytes
from landfall.llm.frames import (
    hash_bucket,
    partition_groups_round_robin,
    required_group_count,
    one_per_id,
    select_texts,
)
from landfall.llm.tokens import Encoder

_TEXT_BATCH_BYTES = 8 << 20
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID = np.dtype("<u4")


class OpenBinIndex:
    """Tracks up to `limit` open bins. Bit f of a bitmask is set if any bin has exactly f free space."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset."""
        if candidate_mask := self._spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(self._spaces)
            bin_id, free_space = self._made, self._capacity
            self._made += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop(), free_space


def tokenize_into_chunks(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4_096
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of `capacity` plus a remainder.

    `tokenizer` is the string returned by `read_tokenizer`. Each chunk has a doc_id, a zero-based
    index `piece`, its token `start` and `length` in the document, and the `ids` as little-endian
    unsigned 32-bit integers. A null or empty text gives one chunk containing only `end_id`. Rows
    are deduplicated with `one_per_id`; other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer)
        for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = run_ids(chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
            byte_offsets = (run_offsets(lengths) * _ID.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(ids.astype(_ID, copy=False)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    return select_texts(one_per_id(docs, "doc_id")).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, num_shards: int, capacity: int = 4_096, open_bins: int = 512
) -> DataFrame:
    """Assign each (doc_id, piece, length) a `sequence_id` and an `offset`, contiguous from 0.

    Chunks are hash-partitioned into `num_shards` shards, and each shard is packed in id order with
    its own `open_bins`, so the result is deterministic across clusters and retries. Ties between
    equally full sequences go to the most recently used. Other columns are passed through, but
    existing `sequence_id` and `offset` columns are overwritten.
    """
    if open_bins < 1:
        raise ValueError("packing needs at least one open bin")
    rows = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            assignments = []
            lengths = batch["row"].field("length").to_pylist()
            for shard, length in zip(batch["shard"].to_pylist(), lengths):
                if not 0 < (length or 0) <= capacity:
                    raise ValueError(
                        f"a piece must have 1 to {capacity} tokens, not {length}"
                    )
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBinIndex(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments.append((bin_id * num_shards + shard, offset))
            sequence_id, offset = np.array(assignments, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_id, "offset": offset}
            )

    output_schema = (
        rows.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    return (
        partition_groups_round_robin(
            rows,
            "shard",
            hash_bucket(num_shards, "row.doc_id", "row.piece"),
            num_shards,
        )
        .sortWithinPartitions("shard", "row.doc_id", "row.piece", "row.length")
        .mapInArrow(pack_partition, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def estimate_shard_count(docs: DataFrame, shard_bytes: int = 32 << 20) -> int:
    """Return the number of shards needed for about `shard_bytes` of text per shard."""
    total_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
    return required_group_count(total_bytes or 0, shard_bytes)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4_096,
    open_bins: int = 512,
) -> DataFrame:
    """Run `tokenize_into_chunks` followed by `pack_chunks`. Empty input gives empty output."""
    chunks = tokenize_into_chunks(docs, tokenizer, end_id, capacity)
    return pack_chunks(chunks, estimate_shard_count(docs), capacity, open_bins)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence_id with its `ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
