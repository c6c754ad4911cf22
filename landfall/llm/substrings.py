"""Deduplicate substrings across a corpus by seed-and-extend matching, keeping first occurrences.

1. *Seed.* For each window of `min_words` words, winnowing (Schleimer, Wilkerson and Aiken, 2003)
   selects the n-gram of `seed_words` words with the minimum hash as its anchor. Identical windows
   have the same anchor and adjacent windows usually share one, so a few seeds cover every repeat.
2. *Join.* Fetch the surrounding words only for seeds whose anchor occurs more than once.
3. *Extend.* Extend each anchor's seeds left and right, one word at a time. Tracking equivalence
   classes of the seeds that still match avoids pairwise comparisons.
4. *Merge.* Merge matches of at least `min_words` words into maximal repeated spans.

Hashes are only used to find candidates. The words themselves are compared, so the result is exact.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_columns_computed_once
from landfall.llm.arrays import (
    run_offsets,
    concat_ranges,
    run_starts,
    split_words,
    rebatch_by_bytes,
    iter_utf8_bytes,
)
from landfall.llm.frames import (
    hash_bucket,
    partition_groups_round_robin,
    required_group_count,
    salted_join,
    one_per_id,
    materialize,
    materialize_with_metric,
    stored,
    select_texts,
    sanitize_text,
)
from landfall.operators.joins import lookup

_TEXT_BATCH_BYTES = 1 << 20
_SEEDS_PER_TASK = 10_000
# An anchor with more seeds is a hot key (`crowded`) and is split into partitions of about this size.
_SEEDS_PER_PART = 1_000

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@stored
def repeated_spans(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Return (doc_id, start, end) for each maximal span of words that duplicates earlier text.

    Word offsets are zero-based and `end` is exclusive. A word is a duplicate if it is in a window
    of `min_words` words that also occurs in a lower doc_id or starts earlier in the same text.
    Longer seeds produce more anchors but fewer spurious candidates, without changing the result.

    Null and short texts produce no spans, and long texts are not truncated. Among identical texts,
    the minimum doc_id counts as the original. Rows are deduplicated with `one_per_id`, other
    columns are ignored, and empty input produces empty output.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("repeats and seeds must have at least one word")
    size_kwargs = {"min_words": min_words, "seed_words": min(seed_words, min_words)}
    texts = select_texts(one_per_id(docs, "doc_id"))
    seeds = texts.mapInArrow(
        partial(_winnow, **size_kwargs),
        "anchor bigint, doc_id bigint, start int, lead int, length int",
    )
    contexts = texts.join(
        _find_shared_seeds(seeds).hint("shuffle_hash"), "doc_id"
    ).mapInArrow(
        _fetch_contexts,
        "doc_id bigint, task bigint, crowded boolean, start int, lead int, context string",
    )
    by_task = partition_groups_round_robin(contexts, "task", F.col("task")).groupBy(
        "task"
    )
    matches = materialize(
        by_task.applyInArrow(
            lambda seeds: _extend_seeds(seeds, **size_kwargs),
            "doc_id bigint, start bigint, end bigint, unsettled string",
        )
    )
    confirmed = matches.where("unsettled IS NULL").drop("unsettled")
    return _merge_spans(
        confirmed.unionByName(_find_cross_partition_duplicates(matches.dropna()))
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Remove `repeated_spans` from each `text` and add n_words (before removal) and n_removed.

    Spans are detected on the original input only. The remaining text keeps its whitespace, and
    texts without repeats, including nulls, are unchanged. Rows are deduplicated with
    `one_per_id`. Other columns pass through, but existing n_words and n_removed columns are
    overwritten.
    """
    docs = one_per_id(docs, "doc_id")
    spans = (
        repeated_spans(docs, min_words, seed_words)
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias(
                "bounds"
            )
        )
    )
    packed = docs.select(F.struct("*").alias("row"))
    joined = packed.join(
        spans.hint("shuffle_hash"), F.expr("row.doc_id = owner"), "left"
    )
    text = F.when(F.col("row.text").isNotNull(), sanitize_text("row.text"))
    result = F.arrow_udf(
        _remove_spans_batch, "text string, n_words bigint, n_removed bigint"
    )(text, "bounds")
    row = F.col("row")
    for field in _REMOVAL_RESULT_TYPE:
        row = row.withField(field.name, F.col("cut")[field.name])
    # Evaluate the UDF once, or a filter on the counts would rerun it in a second Python worker.
    return (
        with_columns_computed_once(joined, cut=result)
        .select(row.alias("row"))
        .select("row.*")
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Select seeds by winnowing and emit one row per seed with the bounds of its context.

    The context spans all windows that selected the seed: `length` words beginning at `start`.
    `lead` is the seed's word offset within its context.
    """
    for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
        hashes_by_doc = [
            np.fromiter(map(zlib.crc32, text.split()), "u8")
            for text in iter_utf8_bytes(batch["text"])
        ]
        lengths = np.fromiter(map(len, hashes_by_doc), np.int64)
        offsets = run_offsets(lengths)
        word_hashes = np.concatenate(hashes_by_doc)
        windows = concat_ranges(offsets[:-1], np.maximum(lengths - min_words + 1, 0))
        if not len(windows):
            continue
        anchors = np.zeros(len(word_hashes) - seed_words + 1, np.uint64)
        for step in range(seed_words):
            anchors = (
                anchors ^ word_hashes[step : step + len(anchors)]
            ) * _GOLDEN_RATIO
            anchors ^= anchors >> np.uint64(32)
        candidates = sliding_window_view(anchors, min_words - seed_words + 1)
        min_positions = windows + candidates.argmin(axis=1)[windows]
        first_windows = run_starts(min_positions)
        starts = windows[first_windows]
        seeds = min_positions[first_windows]
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "anchor": anchors[seeds].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "lead": (seeds - starts).astype(np.int32),
                "length": (
                    np.diff(first_windows, append=len(windows)) + min_words - 1
                ).astype(np.int32),
            }
        )


@stored
def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Collect seeds with a non-unique anchor per doc_id, assigning each to an extension task."""
    seeds = materialize(seeds)
    shared_anchors, seed_count = materialize_with_metric(
        seeds.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1"),
        F.sum("uses"),
    )
    n_salts = F.ceil(F.col("uses") / _SEEDS_PER_PART)
    task = hash_bucket(
        required_group_count(seed_count, _SEEDS_PER_TASK),
        "anchor",
        hash_bucket(n_salts, "doc_id", "start"),
    )
    seed = F.struct(
        task.alias("task"), (n_salts > 1).alias("crowded"), "start", "lead", "length"
    )
    joined = salted_join(
        seeds, shared_anchors, "anchor", seed_count, salt_from=["doc_id", "start"]
    )
    return materialize(
        joined.groupBy("doc_id").agg(F.collect_list(seed).alias("seeds"))
    )


def _fetch_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
        words, seeds = split_words(batch["text"]), batch["seeds"].flatten()
        counts = batch["seeds"].value_lengths().to_numpy()
        starts = (
            np.repeat(words.offsets.to_numpy()[:-1], counts)
            + seeds.field("start").to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                **{
                    name: seeds.field(name)
                    for name in ("task", "crowded", "start", "lead")
                },
                "context": _build_phrases(
                    words.values, starts, seeds.field("length").to_numpy()
                ),
            }
        )


def _extend_seeds(seeds: pa.Table, min_words: int, seed_words: int) -> pa.Table:
    """Extend each seed and return the spans that match the context of an earlier seed.

    For a hot (`crowded`) anchor, a window with no match here may still have one in another
    partition. These windows are appended after the spans, with their text in `unsettled`.
    """
    seeds = seeds.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = split_words(seeds["context"].combine_chunks())
    doc_id, start, lead = (
        seeds[name].to_numpy() for name in ("doc_id", "start", "lead")
    )
    # Column c of these matrices corresponds to the window starting c words before the seed.
    window_offsets = lead[:, None] - np.arange(min_words - seed_words + 1)
    max_offsets = words.value_lengths().to_numpy()[:, None] - min_words
    in_bounds = (window_offsets >= 0) & (window_offsets <= max_offsets)
    is_duplicate = in_bounds & _matches_earlier(words, lead, min_words, seed_words)

    matched = np.flatnonzero(is_duplicate.any(axis=1))
    first_match = np.where(is_duplicate, window_offsets, min_words).min(axis=1)
    last_match = np.where(is_duplicate, window_offsets, 0).max(axis=1)
    rows, columns = np.nonzero(
        in_bounds & ~is_duplicate & seeds["crowded"].to_numpy()[:, None]
    )
    unmatched_offsets = window_offsets[rows, columns]
    phrases = _build_phrases(
        words.values,
        words.offsets.to_numpy()[rows] + unmatched_offsets,
        np.full(len(rows), min_words),
    )
    seed_rows = np.concatenate([matched, rows])
    return pa.table(
        {
            "doc_id": doc_id[seed_rows],
            "start": start[seed_rows]
            + np.concatenate([first_match[matched], unmatched_offsets]),
            "end": start[seed_rows]
            + np.concatenate([last_match[matched], unmatched_offsets])
            + min_words,
            "unsettled": pa.concat_arrays(
                [pa.nulls(len(matched), phrases.type), phrases]
            ),
        }
    )


def _matches_earlier(
    contexts: pa.ListArray, lead: np.ndarray, min_words: int, seed_words: int
) -> np.ndarray:
    """Return a boolean matrix marking the windows that duplicate an earlier seed's window.

    Entry (r, c) is for the window of `min_words` words starting c words before seed r.
    """
    encoded = pc.dictionary_encode(contexts.values)
    word_ids = encoded.indices.to_numpy() + 1
    vocab_size = len(encoded.dictionary) + 1
    offsets = contexts.offsets.to_numpy()

    def refine_classes(classes: np.ndarray, step: int) -> np.ndarray:
        """Split the equivalence classes by the word at offset `step` from each seed's start."""
        positions = offsets[:-1] + lead + step
        next_ids = word_ids.take(positions, mode="clip") * (
            (positions >= offsets[:-1]) & (positions < offsets[1:])
        )
        return pd.factorize(classes * vocab_size + next_ids)[0]

    seed_classes = np.zeros(len(contexts), np.int64)
    for step in range(seed_words):
        seed_classes = refine_classes(seed_classes, step)
    left_classes = [seed_classes]
    right_classes = [seed_classes]
    for step in range(min_words - seed_words):
        left_classes.append(refine_classes(left_classes[-1], -1 - step))
        right_classes.append(refine_classes(right_classes[-1], seed_words + step))
    window_classes = (
        left * len(contexts) + right
        for left, right in zip(left_classes, right_classes[::-1])
    )
    return np.column_stack(
        [pd.Series(classes).duplicated() for classes in window_classes]
    )


def _build_phrases(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    word_lists = pa.ListArray.from_arrays(
        run_offsets(lengths), words.take(concat_ranges(starts, lengths))
    )
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def _find_cross_partition_duplicates(windows: DataFrame) -> DataFrame:
    """Return windows that are first in their own partition but occur earlier in another."""
    position = F.struct("doc_id", "start")
    earliest = windows.groupBy("unsettled").agg(
        F.min(position).alias("earliest"), F.count("*").alias("parts")
    )
    shared_windows = lookup(
        windows, materialize(earliest.where("parts > 1")), ["unsettled"], "inner"
    )
    return shared_windows.where(position > F.col("earliest")).select(
        "doc_id", "start", "end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_first", F.col("start") > prev_max_end)
        .withColumn("repeat", F.count_if("is_first").over(doc_window))
        .groupBy("doc_id", "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("repeat")
    )


def _remove_spans_batch(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text, spans.as_py() or []) if is_valid else (None, 0, 0)
        for text, is_valid, spans in zip(
            iter_utf8_bytes(texts), texts.is_valid().to_pylist(), bounds
        )
    ]
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans(text: bytes, bounds: list[int]) -> tuple[bytes, int, int]:
    """Remove word spans and their trailing whitespace, given flattened [start, end) `bounds`."""
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    byte_bounds = [0, *word_starts[bounds], len(text)]
    cleaned = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    n_words = len(word_starts) - 1
    n_removed = sum(bounds[1::2]) - sum(bounds[::2])
    return cleaned.rstrip() if bounds[-1:] == [n_words] else cleaned, n_words, n_removed
