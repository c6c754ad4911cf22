"""Score texts by their code length under prediction by partial matching (Cleary and Witten, 1984).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model codes an escape and backs off to the next shorter context, excluding the bytes
that the longer one predicted. The escape count is the number of distinct bytes left in the context
after exclusion (method C of Moffat, 1990).

An *event* is a byte and its context packed into an integer: the byte in the lowest bits, then the
preceding bytes, most recent first. Masking off high bytes therefore moves up the context trie.
A pretrained trie is partitioned by subtree, with its top two levels replicated to every task. An
adaptive trie starts empty for each text and is updated after each byte is coded.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    batch_slices,
    run_offsets,
    run_ids,
    concat_ranges,
    run_starts,
    rebatch_by_bytes,
    iter_utf8_bytes,
)
from landfall.llm.frames import (
    hash_bucket,
    required_group_count,
    one_per_id,
    select_texts,
)
from landfall.llm.frequencies import (
    MAX_FREQUENT_UNITS,
    Frequencies,
    count_units,
    sum_prices,
)

# This byte never occurs in UTF-8, so it serves as both start padding and end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
_ALPHABET_SIZE = 256

# Contexts shorter than this are shared by all subtrees. They have at most 65,536 events.
_SUBTREE_DEPTH = 2
_EVENTS_PER_TASK = 100_000

_TEXT_BATCH_BYTES = 1 << 20
_EXCLUSIONS_AT_ONCE = 500_000


@dataclass(frozen=True)
class ContextModel:
    """A PPM model: highest-order event frequencies, and the (events, counts) of the shared levels."""

    order: int
    events: Frequencies
    shared: tuple[np.ndarray, np.ndarray]


class _TrieLevel(NamedTuple):
    """The trie nodes at one depth, stored as sorted arrays.

    `counts` is aligned with `events`. `nodes` holds three values for each of `contexts`: its total
    count, its number of distinct bytes, and the total count of those bytes in its parent context.
    """

    events: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    nodes: np.ndarray


class _ContextStats(NamedTuple):
    """Per-event counts and context node statistics (see `_TrieLevel`) at one depth."""

    count: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    in_parent: np.ndarray


def train_context_model(
    docs: DataFrame, order: int = 4, max_frequent: int = MAX_FREQUENT_UNITS
) -> ContextModel:
    """Count each byte with its `order` bytes of context across all rows, after lowercasing A-Z.

    Code lengths are broadcast for up to `max_frequent` events; this limit does not affect scores.
    """
    if not _SUBTREE_DEPTH <= order <= 6:
        raise ValueError(f"the order must be from {_SUBTREE_DEPTH} to 6, not {order}")
    events = count_units(
        docs, partial(_extract_events, order=order), "bigint", max_frequent
    )
    low_order_event = F.col("unit").bitwiseAND(_context_mask(_SUBTREE_DEPTH - 1))
    shared = events.counts.groupBy(low_order_event).agg(F.sum("count")).toArrow()
    return ContextModel(order, events, (shared[0].to_numpy(), shared[1].to_numpy()))


def compute_code_lengths(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Return `score` (log10 probability of the text and end marker) and bits_per_byte per doc_id.

    The end marker counts as one byte and is the only byte of a null or empty text. A model trained
    on no texts assigns eight bits per byte. Texts are never truncated. Rows are deduplicated with
    `one_per_id`, other columns are ignored, and empty input gives empty output.
    """
    return _to_scores(
        sum_prices(docs, model.events, partial(_lookup_log_probabilities, model))
    )


def compute_adaptive_code_lengths(docs: DataFrame, order: int = 4) -> DataFrame:
    """Like `compute_code_lengths`, but predict each byte from the earlier bytes of the same text.

    This needs no training and shuffles no text. Low bits per byte indicates repetitive text, and
    high indicates noise. A null or empty text costs eight bits. Identical texts get the same score.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"the order must be from 0 to 6, not {order}")

    def log_probability(events: np.ndarray) -> float:
        stats = (
            _compute_adaptive_stats(events, depth) for depth in range(order, -1, -1)
        )
        return _score_with_escapes(stats, len(events)).sum()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
            events = _extract_events(batch["text"], order)
            totals = [
                log_probability(doc_events.values.to_numpy()) for doc_events in events
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": events.value_lengths(),
                    "total": totals,
                }
            )

    texts = select_texts(one_per_id(docs, "doc_id"))
    return _to_scores(
        texts.mapInArrow(score_batches, "doc_id bigint, n_units int, total double")
    )


def _to_scores(totals: DataFrame) -> DataFrame:
    return totals.select(
        "doc_id",
        F.col("total").alias("score"),
        (F.col("total") / F.log10(F.lit(0.5)) / F.col("n_units")).alias(
            "bits_per_byte"
        ),
    )


def _extract_events(texts: pa.Array, order: int) -> pa.ListArray:
    padded = [
        _BOUNDARY_BYTE * order + text.lower() + _BOUNDARY_BYTE
        for text in iter_utf8_bytes(texts)
    ]
    sizes = np.fromiter(map(len, padded), np.int64)
    data = np.frombuffer(b"".join(padded), np.uint8)
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[lag:, lag] = data[: len(data) - lag]
    padding_idx = run_offsets(sizes)[:-1, None] + np.arange(order)
    events = np.delete(packed.view("<i8").ravel(), padding_idx.ravel())
    return pa.ListArray.from_arrays(run_offsets(sizes - order), events)


def _lookup_log_probabilities(model: ContextModel, wanted: DataFrame) -> DataFrame:
    """Cogroup `wanted` events with the model's counts by subtree and compute log probabilities."""
    order, shared = model.order, model.shared

    def score_events(event_counts: pa.Table, queries: pa.Table) -> pa.Table:
        trie = _build_trie(
            order,
            shared,
            (event_counts["unit"].to_numpy(), event_counts["count"].to_numpy()),
        )
        events = queries["unit"].to_numpy()
        return pa.table(
            {
                "unit": events,
                "uses": queries["uses"],
                "price": _compute_log_probabilities(trie, events),
                "known": _lookup_values(trie[-1].events, trie[-1].counts, events) > 0,
            }
        )

    subtree = F.shiftright("unit", 8).bitwiseAND(_context_mask(_SUBTREE_DEPTH - 1))
    task = hash_bucket(
        required_group_count(model.events.distinct, _EVENTS_PER_TASK), subtree
    )
    grouped_counts, grouped_queries = (
        df.toDF(*df.columns).withColumn("task", task).groupBy("task")
        for df in (model.events.counts, wanted)
    )
    return grouped_counts.cogroup(grouped_queries).applyInArrow(
        score_events, "unit bigint, uses bigint, price double, known boolean"
    )


def _build_trie(
    order: int,
    shared: tuple[np.ndarray, np.ndarray],
    subtrees: tuple[np.ndarray, np.ndarray],
) -> list[_TrieLevel]:
    """Build the trie levels, root first, from the (events, counts) of complete subtrees."""
    levels: list[_TrieLevel] = []
    for depth in range(order + 1):
        source_events, source_counts = shared if depth < _SUBTREE_DEPTH else subtrees
        events, inverse = np.unique(
            source_events & _context_mask(depth), return_inverse=True
        )
        counts = np.bincount(inverse, source_counts)
        parent_counts = np.zeros_like(counts)
        if levels:
            parent_counts = _lookup_values(
                levels[-1].events, levels[-1].counts, events & _context_mask(depth - 1)
            )
        starts = run_starts(events >> 8)
        nodes = np.add.reduceat(
            [counts, np.ones_like(counts), parent_counts], starts, axis=1
        )
        levels.append(_TrieLevel(events, counts, events[starts] >> 8, nodes))
    return levels


def _compute_log_probabilities(
    trie: list[_TrieLevel], events: np.ndarray
) -> np.ndarray:
    def lookup_stats(depth: int) -> _ContextStats:
        level = trie[depth]
        event = events & _context_mask(depth)
        count = _lookup_values(level.events, level.counts, event)
        return _ContextStats(
            count, *_lookup_values(level.contexts, level.nodes, event >> 8)
        )

    return _score_with_escapes(
        map(lookup_stats, reversed(range(len(trie)))), len(events)
    )


def _compute_adaptive_stats(events: np.ndarray, depth: int) -> _ContextStats:
    """Compute context statistics for each event in one text, using only the events before it."""
    event = events & _context_mask(depth)
    length = len(events)
    count, total = (
        _exclusive_cumsum_by_key(key, np.ones(length, bool))
        for key in (event, event >> 8)
    )
    num_distinct = _exclusive_cumsum_by_key(event >> 8, count == 0)
    parent_counts = np.zeros(length)
    if not depth:
        return _ContextStats(count, total, num_distinct, parent_counts)
    # Only first occurrences escape. A stable sort by context puts each after the events it excludes.
    first_seen = np.flatnonzero(count == 0)
    first_seen = first_seen[np.argsort(event[first_seen] >> 8, kind="stable")]
    parent_keys = (
        np.unique(events & _context_mask(depth - 1), return_inverse=True)[1] * length
    )
    occurrences = np.sort(parent_keys + np.arange(length))
    for batch in batch_slices(num_distinct[first_seen], _EXCLUSIONS_AT_ONCE):
        positions = first_seen[batch]
        sizes = num_distinct[first_seen[batch]]
        excluded = parent_keys[
            first_seen[concat_ranges(np.arange(batch.start, batch.stop) - sizes, sizes)]
        ]
        prior_counts = occurrences.searchsorted(
            excluded + positions.repeat(sizes)
        ) - occurrences.searchsorted(excluded)
        parent_counts[positions] = np.bincount(run_ids(sizes), prior_counts, len(sizes))
    return _ContextStats(count, total, num_distinct, parent_counts)


def _exclusive_cumsum_by_key(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position, sum the weights of all earlier positions with the same key."""
    sort_idx = np.argsort(keys, kind="stable")
    sums = np.empty(len(keys), np.int64)
    prefix_sums = run_offsets(weights[sort_idx])[:-1]
    starts = run_starts(keys[sort_idx])
    sums[sort_idx] = prefix_sums - prefix_sums[starts].repeat(
        np.diff(starts, append=len(keys))
    )
    return sums


def _score_with_escapes(
    stats_longest_first: Iterable[_ContextStats], length: int
) -> np.ndarray:
    """Return the log10 probability of each of `length` events, including escape probabilities."""
    log_probs = np.zeros(length)
    escaping = np.ones(length, bool)
    excluded_distinct = excluded_count = np.zeros(length)
    for count, total, num_distinct, parent_counts in stats_longest_first:
        escape_count = num_distinct - excluded_distinct
        # A context with no bytes left after exclusion is skipped at no cost.
        coded = escaping & (escape_count > 0)
        symbol_count = np.where(count > 0, count, escape_count)[coded]
        log_probs[coded] += np.log10(
            symbol_count / (total - excluded_count + escape_count)[coded]
        )
        escaping &= count == 0
        excluded_distinct = num_distinct
        excluded_count = parent_counts
    log_probs[escaping] -= np.log10(_ALPHABET_SIZE - excluded_distinct[escaping])
    return log_probs


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up the `wanted` keys along the last axis of `values`, returning zero for missing keys."""
    if not len(keys):
        return np.zeros((*values.shape[:-1], len(wanted)))
    idx = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return values[..., idx] * (keys[idx] == wanted)


def _context_mask(depth: int) -> int:
    """Return the bitmask for a byte and `depth` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1
