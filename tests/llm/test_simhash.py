"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from landfall.llm.anchors import find_spanning_edges
from landfall.llm.queries import simhash_groups
from landfall.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_simhash_fingerprints,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_dirty_data,
    read_parquet_rows,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two Words",
        "a tie of\ntwo",
        "a b c " * 18_000 + generate_text(1, 9_000),
    ]
    expected = [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        compute_simhash_fingerprints(create_corpus_df(spark, texts)), expected
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 99), (1, 1), (2, 1), (2, 30), (3, 200)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, cell_size):
    rng, fingerprints = random.Random(distance), {0, 1, 3, 1 << 63, (1 << 64) - 1}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    fingerprints = sorted(fingerprints | {i << 40 for i in range(128)})
    nodes = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    fingerprints_df = make_df(spark, [(node,) for node in nodes], "fingerprint bigint")
    edges = find_spanning_edges(fingerprints_df, distance, cell_size).collect()
    expected = [
        (nodes[i], nodes[j])
        for i, j in find_pairs_within_distance(fingerprints, distance)
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected)


def test_dense_cluster_yields_spanning_tree(spark):
    cluster_df = spark.range(2_048).toDF("fingerprint")
    assert find_spanning_edges(cluster_df, 2).count() == 2_047
    with pytest.raises(ValueError, match="distance"):
        find_spanning_edges(cluster_df, 4)


def test_deduplication_keeps_one_full_row_per_group(spark, as_if_large):
    text = generate_text(1, 2_000)
    variants = (f"{text} end{i}" for i in range(50))
    near_duplicate = next(
        v
        for v in variants
        if (reference_simhash(v) ^ reference_simhash(text)).bit_count() == 2
    )
    texts = [
        generate_text(2, 50),
        text,
        None,
        *[text.replace("a", "A")] * 300,
        near_duplicate,
        "",
    ]
    dirty_df = add_dirty_data(
        create_corpus_df(spark, texts), "fingerprint", "component_id"
    )
    deduped_df = drop_near_duplicates(dirty_df)
    assert deduped_df.schema.simpleString() == dirty_df.schema.simpleString()
    assert_rows_equal(deduped_df.select("doc_id", "text"), list(enumerate(texts[:3])))


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).isEmpty()


def test_simhash_groups_query_matches_reference(spark, data_root):
    docs = read_parquet_rows(data_root / "sf0.001", "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    component_ids = reference_connected_components(
        ids, [(ids[i], ids[j]) for i, j in find_pairs_within_distance(fingerprints, 2)]
    )
    assert len(set(component_ids.values())) < len(ids)
    assert_rows_equal(
        simhash_groups(spark, str(data_root / "sf0.001")),
        [
            (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
            for doc_id, fingerprint in zip(ids, fingerprints)
        ],
    )
