"""Approximate nearest neighbour search by cosine similarity, with one small-world graph per shard.

Rows are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
Queries are sent to every shard in blocks, and Spark merges the per-shard results into a top k.

Only vectors of the same dimension are compared. Null, empty and zero vectors are skipped, as are
those with a null, infinite or NaN component. Rows are deduplicated with `one_per_id` and
other columns are ignored. An empty index or query set gives no results.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import run_offsets, concat_ranges
from landfall.llm.frames import (
    hash_bucket,
    required_group_count,
    one_per_id,
    materialize,
)
from landfall.llm.small_world import NO_NODE, Graph

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. `nodes` is materialized, with one row per distinct vector per shard.

    Its columns are shard, dimensions, node, vec_ids (ascending), vector and `neighbours`, the
    node's adjacency lists for all layers as one flat array.
    """

    nodes: DataFrame
    shards: int
    degree: int


def build_index(
    embeddings: DataFrame, shard_rows: int = 8_192, degree: int = 16, beam: int = 80
) -> VectorIndex:
    """Index every (vec_id, embedding) row. A higher `degree` or `beam` improves graph quality."""
    if degree < 2:
        raise ValueError("a graph needs a degree of at least 2")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        node_ids = np.random.default_rng(0).permutation(len(unique_vectors))[inverse]
        row_order = np.argsort(node_ids, kind="stable")
        offsets = run_offsets(np.bincount(node_ids))
        nodes = shard.take(row_order[offsets[:-1]])
        graph = Graph.build(_l2_normalize(_to_matrix(nodes["vector"])), degree, beam)
        return pa.table(
            {
                "shard": nodes["shard"],
                "dimensions": nodes["dimensions"],
                "node": np.arange(len(nodes), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    offsets, shard["vec_id"].to_numpy()[row_order]
                ),
                "vector": nodes["vector"],
                "neighbours": pa.ListArray.from_arrays(graph.offsets, graph.neighbours),
            }
        )

    num_shards = required_group_count(embeddings.count(), shard_rows)
    sharded = _get_valid_vectors(embeddings).withColumn(
        "shard", hash_bucket(num_shards, "vec_id")
    )
    # Shards are small but CPU-heavy, so prevent Spark from coalescing partitions by size.
    nodes = (
        sharded.repartition(_partition_count(num_shards), "shard", "dimensions")
        .groupBy("shard", "dimensions")
        .applyInArrow(
            build_shard,
            "shard bigint, dimensions int, node int, vec_ids array<bigint>, "
            "vector array<double>, neighbours array<int>",
        )
    )
    return VectorIndex(materialize(nodes), num_shards, degree)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    beam: int = 160,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the approximate top `k` for each (vec_id, embedding): query_id, rank, vec_id, score.

    The row with the query's own id is excluded. `score` is the exact cosine similarity in double
    precision. Ranks start at 1, and ties are broken by ascending vec_id. A wider `beam` improves
    recall.
    """
    beam_width = max(beam, k + 1)
    return _search_shards(
        index,
        queries,
        k,
        block_rows,
        lambda graph, batch: graph.search(batch, beam_width),
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 5, beam: int = 160
) -> float:
    """Return recall@k of `search_index` against brute force, or 1 if there are no neighbours."""

    def brute_force(graph: Graph, batch: np.ndarray) -> np.ndarray:
        return np.argsort(-batch @ graph.vectors.T, axis=1)[:, : max(beam, k + 1)]

    ground_truth = _search_shards(index, queries, k, 8_192, brute_force).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(
        search_index(index, queries, k, beam), ["query_id", "vec_id"], "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _search_shards(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_rows: int,
    find_candidates: Callable[[Graph, np.ndarray], np.ndarray],
) -> DataFrame:
    """Run `find_candidates` for each query block on each shard, and keep the top `k` per query."""
    degree = index.degree

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        query_block = query_block.sort_by("vec_id")
        neighbours = nodes["neighbours"].combine_chunks()
        node_vec_ids = nodes["vec_ids"].combine_chunks()
        vectors = _l2_normalize(_to_matrix(nodes["vector"]))
        graph = Graph(
            vectors, neighbours.offsets.to_numpy(), neighbours.values.to_numpy(), degree
        )
        results = []
        for start in range(0, len(query_block), graph.batch_size):
            batch = query_block.slice(start, graph.batch_size)
            query_vectors = _l2_normalize(_to_matrix(batch["vector"]))
            candidates = find_candidates(graph, query_vectors)
            # Unlike a matrix product, this gives bitwise-identical scores for identical vectors.
            scores = (
                (vectors[candidates] * query_vectors[:, None, :])
                .sum(axis=2)
                .clip(-1, 1)
            )
            results.append(
                _top_k_rows(
                    batch["vec_id"].to_numpy(), candidates, scores, node_vec_ids, k
                )
            )
        return pa.concat_tables(results)

    num_blocks = required_group_count(queries.count(), block_rows)
    cogroup_keys = ["shard", "block", "dimensions"]
    query_blocks = _get_valid_vectors(queries).withColumn(
        "block", hash_bucket(num_blocks, "vec_id")
    )
    nodes, query_blocks = (
        df.repartition(
            _partition_count(index.shards * num_blocks), *cogroup_keys
        ).groupBy(*cogroup_keys)
        for df in (
            index.nodes.withColumn("block", _explode_range(num_blocks)),
            query_blocks.withColumn("shard", _explode_range(index.shards)),
        )
    )
    matches = nodes.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_k_rows(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    node_vec_ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Return the top `k` rows per query. Only the first k + 1 ids of each candidate node can qualify."""
    query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
    nodes = candidates[query_idx, candidate_idx]
    counts = np.minimum(node_vec_ids.value_lengths().to_numpy()[nodes], k + 1)
    vec_id = node_vec_ids.values.to_numpy()[
        concat_ranges(node_vec_ids.offsets.to_numpy()[nodes], counts)
    ]
    score = np.repeat(scores[query_idx, candidate_idx], counts)
    query_idx = np.repeat(query_idx, counts)
    order = np.lexsort((vec_id, -score, query_idx))
    order = order[vec_id[order] != query_ids[query_idx[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        [query_ids[query_idx[top_k]], vec_id[top_k], score[top_k]],
        schema=_RESULT_SCHEMA,
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # Spark treats NaN as greater than any number, and a null component makes this predicate null.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        one_per_id(df, "vec_id")
        .filter(is_finite & F.exists(vector, lambda component: component != 0))
        .select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("bigint")))


def _partition_count(num_groups: int) -> int:
    """Return enough partitions to make hash collisions between groups rare, up to a fixed cap."""
    return min(4 * num_groups - 3, 100_000)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
