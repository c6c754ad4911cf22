"""Link 64-bit fingerprints within a small Hamming distance, using anchor-point covering.

This follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). The anchors are a Hamming code: the words in which the positions of the set bits
XOR to zero. Its covering radius is one, so each fingerprint's nearest anchor is at most one bit
away. A fingerprint probes every anchor within that radius plus the distance threshold, which covers
the nearest anchors of all its neighbours. It is compared with the fingerprints assigned to each
probed anchor: at most 64 per anchor, regardless of data skew.

A threshold of two requires about 680 probes per fingerprint. To reduce shuffle volume, anchors with
the same low bits are grouped into a *cell*, and a fingerprint is replicated once per probed cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import batch_slices, run_ids, concat_ranges, run_starts
from landfall.llm.frames import (
    hash_bucket,
    partition_groups_round_robin,
    required_group_count,
)

_COVERING_RADIUS = 1
# Larger distances would require probing more than 100,000 anchors per fingerprint.
_MAX_DISTANCE = 3

# With this many bits, a fingerprint is replicated to about 80 cells in corpora of up to 30 million.
_MIN_CELL_BITS = 12

_ROWS_PER_TASK = 250_000
_VISIT_BATCH_SIZE = 100_000

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
# The Hamming code's six parity checks: check k covers the positions whose index has bit k set.
_PARITY_CHECK_MASKS = [
    np.bitwise_or.reduce(_BIT_MASKS[np.arange(64) >> k & 1 == 1]) for k in range(6)
]


@dataclass(frozen=True)
class _BitFlipRoutes:
    """All bit-flip masks within a Hamming radius, grouped into *routes*.

    A mask maps a fingerprint to an anchor if the mask and fingerprint have the same syndrome. Masks
    in a route also share their `cell_mask` bits, so they target the same cell. Route r consists of
    `flips[first_flip[r]:first_flip[r + 1]]`; `first_route` likewise indexes routes by syndrome.
    """

    cell_mask: np.uint64
    flips: np.ndarray
    first_flip: np.ndarray
    first_route: np.ndarray

    def cells(self, fingerprints: np.ndarray, route_ids: np.ndarray) -> np.ndarray:
        return (fingerprints ^ self.flips[self.first_flip[route_ids]]) & self.cell_mask


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = 8_192
) -> DataFrame:
    """Return (fingerprint, other) edges for a materialized column of distinct `fingerprint`s.

    Each task emits only a spanning forest, but the connected components are the same as for all
    pairs within `max_distance` bits. Cells are sized to contain at most `cell_size` fingerprints,
    even on skewed data; `cell_size` does not affect the components.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_DISTANCE}, not {max_distance}"
        )
    row_count = fingerprints_df.count()
    routes = _build_routes(
        _COVERING_RADIUS + max_distance,
        _choose_cell_bits(fingerprints_df, row_count, cell_size),
    )

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            syndromes = _syndromes(fingerprints)
            starts = routes.first_route[syndromes]
            lengths = np.diff(routes.first_route)[syndromes]
            for chunk in batch_slices(lengths, _VISIT_BATCH_SIZE):
                replicas = np.repeat(fingerprints[chunk], lengths[chunk])
                route_ids = concat_ranges(starts[chunk], lengths[chunk])
                yield pa.record_batch(
                    {
                        "cell": routes.cells(replicas, route_ids).view(np.int64),
                        "fingerprint": replicas.view(np.int64),
                        "route": route_ids.astype(np.int32),
                    }
                )

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for pairs in _find_close_pairs(
            fingerprints, group["route"].to_numpy(), routes, max_distance
        ):
            roots = _union_components(roots, node_ids[pairs])
        is_child = roots != np.arange(len(nodes))
        signed_nodes = nodes.view(np.int64)
        return pa.table(
            {
                "fingerprint": signed_nodes[is_child],
                "other": signed_nodes[roots[is_child]],
            }
        )

    n_tasks = required_group_count(
        row_count * int(routes.first_route[-1]) // 64, _ROWS_PER_TASK
    )
    replicated_df = fingerprints_df.mapInArrow(
        replicate, "cell bigint, fingerprint bigint, route int"
    )
    by_task = (
        partition_groups_round_robin(
            replicated_df, "task", hash_bucket(n_tasks, "cell"), n_tasks
        )
        .drop("cell")
        .groupBy("task")
    )
    return by_task.applyInArrow(
        build_spanning_forest, "fingerprint bigint, other bigint"
    )


def _choose_cell_bits(
    fingerprints_df: DataFrame, row_count: int, cell_size: int
) -> int:
    """Return how many low bits to group by so that no cell exceeds `cell_size` fingerprints."""
    bits = max(
        _MIN_CELL_BITS, (required_group_count(row_count, cell_size) - 1).bit_length()
    )
    while row_count > cell_size and bits < 64:
        cell_counts_df = fingerprints_df.groupBy(
            F.col("fingerprint").bitwiseAND((1 << bits) - 1)
        ).count()
        max_count = cell_counts_df.agg(F.max("count")).first()[0]
        if max_count <= cell_size:
            break
        bits += (required_group_count(max_count, cell_size) - 1).bit_length()
    return min(bits, 64)


def _build_routes(radius: int, cell_bits: int) -> _BitFlipRoutes:
    flips = np.zeros(1, np.uint64)
    for _ in range(radius):
        flips = np.union1d(flips, flips[:, None] | _BIT_MASKS)
    cell_mask = np.uint64((1 << cell_bits) - 1)
    flips = flips[np.lexsort((flips & cell_mask, _syndromes(flips)))]
    syndromes = _syndromes(flips)
    starts = np.union1d(run_starts(syndromes), run_starts(flips & cell_mask))
    first_route = np.searchsorted(syndromes[starts], np.arange(65))
    return _BitFlipRoutes(cell_mask, flips, np.append(starts, len(flips)), first_route)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of each word's set-bit positions: the bit to flip to obtain an anchor."""
    return sum(
        (np.bitwise_count(words & mask) & 1) << k
        for k, mask in enumerate(_PARITY_CHECK_MASKS)
    )


def _find_close_pairs(
    fingerprints: np.ndarray,
    route_ids: np.ndarray,
    routes: _BitFlipRoutes,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Join probed anchors to nearest anchors and yield the index pairs within `max_distance`."""
    syndromes = _syndromes(fingerprints)
    nearest_anchors = fingerprints ^ (_BIT_MASKS[syndromes] * (syndromes > 0))
    build_indices = np.flatnonzero(
        nearest_anchors & routes.cell_mask == routes.cells(fingerprints, route_ids)
    )
    build_indices = build_indices[np.argsort(nearest_anchors[build_indices])]
    build_anchors = nearest_anchors[build_indices]
    if not len(build_anchors):
        return
    starts = routes.first_flip[route_ids]
    lengths = np.diff(routes.first_flip)[route_ids]
    for chunk in batch_slices(lengths, _VISIT_BATCH_SIZE):
        probe_indices = chunk.start + run_ids(lengths[chunk])
        probe_anchors = (
            fingerprints[probe_indices]
            ^ routes.flips[concat_ranges(starts[chunk], lengths[chunk])]
        )
        positions = np.searchsorted(build_anchors, probe_anchors).clip(
            max=len(build_anchors) - 1
        )
        matches = np.flatnonzero(build_anchors[positions] == probe_anchors)
        match_counts = (
            np.searchsorted(build_anchors, probe_anchors[matches], side="right")
            - positions[matches]
        )
        left = np.repeat(probe_indices[matches], match_counts)
        right = build_indices[concat_ranges(positions[matches], match_counts)]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield np.column_stack([left[is_close], right[is_close]])


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge components linked by `pairs`; return each node's root, its smallest connected node."""
    while len(pairs := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=1), pair_roots.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
