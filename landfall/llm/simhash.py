"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.anchors import find_spanning_edges
from landfall.llm.arrays import iter_utf8_bytes
from landfall.llm.frames import one_per_id, materialize, select_texts
from landfall.operators.graphs import find_connected_components
from landfall.operators.joins import lookup

# This seed makes shingle hashes match Spark's built-in `xxhash64`.
_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's doc_id and a 64-bit `fingerprint` of its ASCII-lowercased text.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates.
    A text shorter than `shingle_words` is a single shingle. Null and blank texts hash to zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = b"".join(
                _simhash(text, shingle_words) for text in iter_utf8_bytes(batch["text"])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(digests, "<i8"),
                }
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add `component_id` to materialized (doc_id, fingerprint) rows with unique ids.

    `component_id` is the minimum doc_id in the connected component, where edges link fingerprints
    within Hamming distance `max_distance`. Fingerprints are deduplicated first, so a group of exact
    duplicates costs the same as one document.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = (
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
        .join(nodes, "fingerprint")
        .join(nodes.toDF("other", "other_node"), "other")
    )
    components = nodes.join(
        find_connected_components(edges.select("node", "other_node")), "node", "left"
    ).select("fingerprint", F.coalesce("least", "node").alias("component_id"))
    grouped = lookup(fingerprints, materialize(components), ["fingerprint"], "inner")
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each doc_id with its `fingerprint` and `component_id` (its group's minimum doc_id).

    Null and empty texts are duplicates of each other, long texts are not truncated, and a tied vote
    leaves the fingerprint bit unset. Rows are deduplicated with `one_per_id`, other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        compute_simhash_fingerprints(one_per_id(docs, "doc_id"), shingle_words)
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the minimum doc_id in each group from `find_near_duplicate_groups`."""
    docs = one_per_id(docs, "doc_id")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(groups.filter("doc_id <> component_id").select("doc_id"))
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
