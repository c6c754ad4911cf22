"""Helpers for processing Arrow batches and ragged NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total at most `target_size` plus their last element."""
    starts = run_starts(run_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `target_bytes` of text each, bounding the size of derived arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for chunk in batch_slices(sizes, target_bytes):
            yield batch[chunk]
            # Workers are reused across tasks, and Arrow would otherwise retain this batch's memory.
            pa.default_memory_pool().release_unused()


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace and drop empty tokens, matching `bytes.split`."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = run_offsets(is_word)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, tokens.values.filter(is_word))
