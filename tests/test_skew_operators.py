"""Compare the operators for hot keys and long chains against brute-force implementations."""

import random

import pytest
from pyspark.sql import functions as F

from landfall.operators import ordered
from landfall.operators.graphs import find_connected_components, trace_roots
from landfall.operators.joins import lookup
from landfall.storage import materialize
from tests.building import make_df
from tests.comparing import assert_rows_equal


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate rows where about half share a key; some keys, most values and one position are null."""
    rng = random.Random(num_rows)
    keys = ["hot"] * 6 + [None, "a", "i", "j", "k", "z"]
    return [
        (rng.choice(keys), i or None, rng.choice([None] * 60 + [1, 2, 3, 4]))
        for i in range(num_rows)
    ]


@pytest.mark.parametrize("size", [0, 3, 400])
def test_running_aggregates_match_brute_force(spark, as_if_large, size):
    rows, expected = generate_skewed_rows(size), []
    for index, (key, position, value) in enumerate(rows):
        before, after = (
            [v for k, _, v in frame if k == key and v is not None]
            for frame in (rows[:index], rows[index + 1 :])
        )
        nearest_values = (before[-1] if before else None, after[0] if after else None)
        max_values = (max(before, default=None), max(after, default=None))
        expected.append(
            (
                key,
                position,
                value,
                *nearest_values,
                *max_values,
                sum(v > 1 for v in before),
            )
        )
    result_df = ordered.add_running_aggregates(
        make_df(spark, rows[::-1], "key string, position int, value int"),
        ["key"],
        ["position"],
        previous=ordered.last_non_null_before("value"),
        following=ordered.following("value"),
        before=ordered.max_before("value"),
        after=ordered.max_after("value"),
        large=ordered.count_before(F.col("value") > 1),
    )
    assert_rows_equal(result_df, expected)


def compute_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_aggregates_spread_hot_key_across_tasks(spark, as_if_large):
    df = spark.range(8000).withColumn("key", F.lit("hot"))
    result_df = ordered.add_running_aggregates(
        df, ["key"], ["id"], earlier=ordered.last_non_null_before("id")
    )
    assert compute_max_partition_fraction(result_df.filter("earlier = id - 1")) < 0.55


def create_join_inputs(spark):
    skewed_df = materialize(
        make_df(
            spark, generate_skewed_rows(2000), "key string, position int, value int"
        )
    )
    lookup_rows = [("hot", "H"), ("a", "A"), (None, "never matches"), ("unused", "U")]
    return skewed_df, materialize(
        make_df(spark, lookup_rows, "key string, name string")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_join_and_reduces_skew(spark, as_if_large, how):
    skewed_df, lookup_df = create_join_inputs(spark)
    result_df = lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(result_df, skewed_df.join(lookup_df, "key", how).collect())
    assert (
        compute_max_partition_fraction(result_df)
        < 0.45
        < compute_max_partition_fraction(skewed_df.join(lookup_df, "key", how))
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys, request):
    skewed_df, lookup_df = create_join_inputs(spark)
    lookup(skewed_df, lookup_df, ["key"]).explain()
    assert "Broadcast" in capsys.readouterr().out
    request.getfixturevalue("as_if_large")
    lookup(skewed_df, lookup_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_trace_roots_matches_brute_force(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {
        100: None,
        101: 101,
        102: 101,
        110: 111,
        111: 112,
        112: 110,
        113: 110,
        114: 113,
    }
    parents |= dict.fromkeys(range(200, 260), 35)

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = materialize(
        make_df(spark, list(parents.items()), "node int, parent int")
    )
    assert_rows_equal(
        trace_roots(edges_df), [(node, *find_root_and_depth(node)) for node in parents]
    )


def test_connected_components_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (95, 95),
        (99, 50),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    assert_rows_equal(
        find_connected_components(make_df(spark, edges, "a int, b int")),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )
