"""Fingerprint a text as the multiset of its paragraphs, using a homomorphic hash.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo
2**32 in every lane (after Bellare and Micciancio, 1997). It depends on paragraph counts but not on
their order, and a paragraph can be inserted or deleted without reading the others.

Each paragraph adds only a signed 16-bit value to a lane. The sums therefore rarely overflow, and
also act as a random projection of the paragraph counts, which `tanimoto_similarity` relies on.

Paragraphs are non-empty lines. Null or empty text has a zero fingerprint, and long text is not
truncated. Duplicate rows and null ids are preserved, and empty input produces empty output.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import iter_utf8_bytes
from landfall.llm.frames import ensure_parallelism, sanitize_text

LANES = 128

_PARAGRAPH_BATCH_SIZE = 10_000


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text as an array of LANES integers."""
    return F.arrow_udf(_compute_fingerprints, "array<int>")(sanitize_text(text))


def insert(base_fingerprint: Column, paragraphs: Column | str) -> Column:
    """Return `base_fingerprint` with the text in `paragraphs` added."""
    return _add(base_fingerprint, fingerprint(paragraphs), 1)


def delete(base_fingerprint: Column, paragraphs: Column | str) -> Column:
    """Return `base_fingerprint` with the text in `paragraphs` removed."""
    return _add(base_fingerprint, fingerprint(paragraphs), -1)


def update_fingerprint(
    base_fingerprint: Column, old_text: Column | str, new_text: Column | str
) -> Column:
    """Replace `old_text` with `new_text` in a fingerprint, hashing only the changed paragraphs."""
    delta = F.arrow_udf(_compute_fingerprint_deltas, "array<int>")(
        sanitize_text(old_text), sanitize_text(new_text)
    )
    return _add(base_fingerprint, delta, 1)


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two fingerprints have in common.

    The Tanimoto coefficient is 1 only for equal fingerprints, and otherwise accurate to about 0.05.
    """

    def compute_terms(a: Column, b: Column) -> Column:
        a, b = a.cast("double"), b.cast("double")
        return F.array(a * b, (a - b) * (a - b))

    def compute_coefficient(sums: Column) -> Column:
        dot_product = F.greatest(sums[0], F.lit(0.0))
        squared_distance = sums[1]
        return F.when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    return F.aggregate(
        F.zip_with(left, right, compute_terms),
        F.lit([0.0, 0.0]),
        lambda acc, terms: F.array(acc[0] + terms[0], acc[1] + terms[1]),
        compute_coefficient,
    )


def as_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    hex_lanes = F.transform(
        lanes, lambda lane: F.lpad(F.hex(lane.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each row's text."""
    return ensure_parallelism(docs).withColumn("fingerprint", fingerprint("text"))


def fingerprint_groups(docs: DataFrame, key: str) -> DataFrame:
    """Return the combined `fingerprint` of all texts for each value of `key`, including null.

    Use it to check whether two copies of a source contain the same paragraphs, regardless of order
    or row boundaries. Partial aggregation runs before the shuffle, so skewed groups stay cheap.
    """
    lanes_df = ensure_parallelism(docs).select(
        F.col(key).alias("key"), fingerprint("text").alias("lanes")
    )
    lane_sums = (
        F.sum(F.col("lanes")[lane].cast("decimal(28)")) % (1 << 32)
        for lane in range(LANES)
    )
    group_fingerprint = F.array(
        *(_wrap_to_int32(lane_sum.cast("bigint")) for lane_sum in lane_sums)
    )
    return lanes_df.groupBy("key").agg(group_fingerprint).toDF(key, "fingerprint")


def compare_revisions(revisions_df: DataFrame) -> DataFrame:
    """Compare each row's `text` with its `edited_text` and, as a control, with `other_text`.

    Adds or replaces the fingerprint, edited_fingerprint, near_edited and near_other columns. The
    edited text's fingerprint is computed incrementally with `update_fingerprint`.
    """
    base_fingerprint = F.col("fingerprint")
    return (
        revisions_df.withColumn("fingerprint", fingerprint("text"))
        .withColumn(
            "edited_fingerprint",
            update_fingerprint(fingerprint("text"), "text", "edited_text"),
        )
        .withColumn(
            "near_edited",
            tanimoto_similarity(base_fingerprint, F.col("edited_fingerprint")),
        )
        .withColumn(
            "near_other",
            tanimoto_similarity(base_fingerprint, fingerprint("other_text")),
        )
    )


def _add(left: Column, right: Column, sign: int) -> Column:
    return F.zip_with(
        left, right, lambda a, b: _wrap_to_int32(a + sign * b.cast("bigint"))
    )


def _wrap_to_int32(value: Column) -> Column:
    """Return the low 32 bits of a long as a signed integer."""
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return _to_lane_arrays(
        [
            _sum_paragraph_hashes(_split_paragraphs(text))
            for text in iter_utf8_bytes(texts)
        ]
    )


def _compute_fingerprint_deltas(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
    deltas = []
    for texts in zip(iter_utf8_bytes(old_texts), iter_utf8_bytes(new_texts)):
        old, new = (Counter(_split_paragraphs(text)) for text in texts)
        deltas.append(
            _sum_paragraph_hashes((new - old).elements())
            - _sum_paragraph_hashes((old - new).elements())
        )
    return _to_lane_arrays(deltas)


def _split_paragraphs(text: bytes) -> Iterator[bytes]:
    return filter(None, text.splitlines())


def _sum_paragraph_hashes(paragraphs: Iterable[bytes]) -> np.ndarray:
    digests = (
        hashlib.shake_128(paragraph).digest(2 * LANES) for paragraph in paragraphs
    )
    total = np.zeros(LANES, np.int32)
    while chunk := b"".join(islice(digests, _PARAGRAPH_BATCH_SIZE)):
        total += (
            np.frombuffer(chunk, "<i2").reshape(-1, LANES).sum(axis=0, dtype=np.int32)
        )
    return total


def _to_lane_arrays(sums: list[np.ndarray]) -> pa.Array:
    offsets = np.arange(len(sums) + 1) * LANES
    return pa.ListArray.from_arrays(offsets, np.array(sums, np.int32).ravel())
