"""Test the sharded HNSW index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from landfall.llm.neighbours import build_index, measure_recall, search_index
from landfall.llm.queries import nearest_embeddings
from landfall.llm.small_world import NO_NODE, Graph
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import add_dirty_data, read_parquet_rows


def embeddings(spark, vectors):
    return make_df(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(results, vectors):
    """Return recall@5, asserting that scores are cosine similarities ranked in descending order."""
    vectors = normalize_vectors(np.array(vectors, np.float64))
    hits = []
    for query_id in {row.query_id for row in results}:
        similarities = vectors @ vectors[query_id]
        similarities[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits.extend(np.isin(np.argsort(-similarities)[:5], ids))
    return np.mean(hits)


def test_recall_with_one_third_near_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 24))
    vectors[::3] = vectors[0] + rng.normal(scale=1e-3, size=(1_000, 24))
    embeddings_df = embeddings(spark, vectors.tolist())
    index = build_index(embeddings_df, shard_rows=1_500)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert index.nodes.selectExpr("explode(vec_ids)").distinct().count() == 3_000
    results = search_index(index, queries_df, beam=30, block_rows=25).collect()
    assert len(results) == 300 and compute_recall(results, vectors) >= 0.95
    assert measure_recall(index, queries_df, beam=30) == pytest.approx(
        compute_recall(results, vectors)
    )


def test_nodes_link_only_to_other_nodes_in_same_layer():
    graph = Graph.build(
        normalize_vectors(np.random.default_rng(2).normal(size=(600, 8))),
        degree=4,
        beam=20,
    )
    levels = np.diff(graph.offsets) // 4 - 2
    assert levels[0] >= 2 and 100 < (levels > 0).sum() < 200
    for node, level in enumerate(levels):
        node_slots = graph.neighbours[graph.offsets[node] : graph.offsets[node + 1]]
        for layer, slots in enumerate(np.split(node_slots, 8 + 4 * np.arange(level))):
            neighbours = slots[slots != NO_NODE]
            assert node not in neighbours and len(set(neighbours)) == len(neighbours)
            assert (levels[neighbours] >= layer).all()


def test_breaks_ties_by_lowest_id_within_and_across_shards(spark):
    embeddings_df = embeddings(spark, [[0.3, 0.7, 0.1]] * 400)
    result_df = search_index(
        build_index(embeddings_df, shard_rows=150),
        embeddings_df.filter("vec_id IN (1, 399)"),
        k=3,
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (399, 1, 0), (399, 2, 1), (399, 3, 2)]
    assert_rows_equal(result_df.drop("score"), expected)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    vectors = [
        [1.0, 0.0],
        [-1e-300, 0.0],
        [3e300, 4e300],
        [1.0, 0.0, 0.0],
        *invalid_vectors,
    ]
    dirty_df = add_dirty_data(embeddings(spark, vectors), "shard", "vector", "score")
    assert_rows_equal(
        search_index(build_index(dirty_df), dirty_df.filter("vec_id NOT IN (1, 2)")),
        [(0, 1, 2, 0.6), (0, 2, 1, -1.0)],
    )


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [[1.0]])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()


def test_recall_on_dataset(spark, data_root):
    rows = sorted(
        read_parquet_rows(data_root / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    results = nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert len(results) == 5 * len(rows[::50])
    assert compute_recall(results, [row["embedding"] for row in rows]) >= 0.97
