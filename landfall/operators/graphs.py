"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.storage import Scratch


def trace_roots(links: DataFrame) -> DataFrame:
    """Return (node, root, depth) for materialized (node, parent) rows, one per node.

    A node is a root if its parent is null or unknown. Root and depth are null if the path leads
    into a cycle. Uses pointer jumping: each iteration links a node to its ancestor's ancestor.
    """
    nodes = links.select(F.col("node").alias("parent"), F.lit(True).alias("has_parent"))
    is_root = F.col("has_parent").isNull()
    paths = lookup(links, nodes, ["parent"]).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("done"),
    )
    resolved = paths.limit(0)
    while True:
        paths, counts = Scratch(links.sparkSession, "paths").hold_measuring(
            paths, done=F.count_if("done"), all=F.count("*")
        )
        resolved = resolved.unionByName(paths.filter("done"))
        unresolved = paths.filter("NOT done")
        all_paths = resolved.unionByName(unresolved)
        # Each iteration resolves the nodes closest to a root. If none were resolved, the
        # remaining nodes have no root.
        if counts["done"] in (0, counts["all"]):
            break
        ancestor_paths = all_paths.toDF("ancestor", "farther", "extra_depth", "reached")
        paths = lookup(unresolved, ancestor_paths, ["ancestor"]).select(
            "node",
            F.col("farther").alias("ancestor"),
            (F.col("depth") + F.col("extra_depth")).alias("depth"),
            F.col("reached").alias("done"),
        )
    return all_paths.select(
        "node",
        F.when(F.col("done"), F.col("ancestor")).alias("root"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, least) for an edge list, where `least` is the component's minimum node.

    The minimum node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    spark = pairs.sparkSession
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    scratch = Scratch(spark, "edges")
    edges = scratch.hold(edges.filter("high <> low").distinct())
    steps: list[Callable[[DataFrame], DataFrame]] = [_small_star, _large_star]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        next_edges = (
            steps[0](edges).groupBy("high", "low").agg(F.max("is_new").alias("is_new"))
        )
        previous_scratch = scratch
        scratch = Scratch(spark, "edges")
        next_edges, counts = scratch.hold_measuring(
            next_edges, new=F.count_if("is_new")
        )
        previous_scratch.remove()
        edges = next_edges.select("high", "low")
        unchanged_steps = 0 if counts["new"] else unchanged_steps + 1
        steps.reverse()
    return edges.toDF("node", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low"))
        .toDF("low", "least")
    )
    return lookup(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("is_new"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_new = F.col("low") != F.col("least")
    return lookup(edges, min_neighbours, ["high"]).select(
        F.when(is_new, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        is_new.alias("is_new"),
    )
