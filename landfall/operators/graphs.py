"""Transitive closure algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits
recomputation after an executor failure to part of one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.operators.joins import join_lookup
from landfall.runtime.scratch import materialize, temporary_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another in a two-column edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash.
    This removes a constant fraction of the nodes for any graph, so the total cost is a small
    multiple of the first iteration. Neighbours of high-degree nodes are aggregated, not collected.
    """
    with temporary_folder(edges.sparkSession, "components") as scratch_dir:
        edges = materialize(_simplify_edges(edges.toDF("left", "right")), scratch_dir)
        mappings = []
        for seed in count():
            mappings.append(materialize(_find_min_neighbours(edges, seed), scratch_dir))
            edges = materialize(_contract(edges, mappings[-1]), scratch_dir)
            if edges.isEmpty():
                break
        labels = mappings.pop()
        while mappings:
            labels = _relabel(mappings.pop(), labels)
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    left, right = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("left", "right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), least(left, right).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        joined = join_lookup(
            edges, mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return _simplify_edges(edges)


def _relabel(mapping: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Propagate labels back from later iterations. Unmatched nodes have already converged."""
    joined = mapping.join(later_labels.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each node to its root, given one (node, next node or null) row per node.

    Returns each `node`, the `root` that terminates its chain, and the number of `hops` to it. Both
    are null if the chain reaches a cycle or a dangling pointer. Pointer jumping doubles the
    distance covered in each iteration; once an iteration resolves no chain, only cycles remain.
    """
    nodes = pointers.toDF("node", "target")
    with temporary_folder(pointers.sparkSession, "pointers") as scratch_dir:
        state = nodes.select(
            "node",
            coalesce("target", "node").alias("target"),
            col("target").isNotNull().cast("bigint").alias("hops"),
            col("target").isNotNull().alias("open"),
        )
        previous_count, unresolved_count = None, state.filter("open").count()
        while unresolved_count not in (0, previous_count):
            state = materialize(_pointer_jump(state), scratch_dir)
            previous_count, unresolved_count = (
                unresolved_count,
                state.filter("open").count(),
            )
        is_resolved = ~col("open")
        return materialize(
            state.select(
                "node",
                when(is_resolved, col("target")).alias("root"),
                when(is_resolved, col("hops")).alias("hops"),
            )
        )


def _pointer_jump(state: DataFrame) -> DataFrame:
    successors = state.toDF("target", "next_target", "next_hops", "next_open")
    advanced = join_lookup(state.filter("open"), successors, "target", "left").select(
        "node",
        col("next_target").alias("target"),
        (col("hops") + col("next_hops")).alias("hops"),
        coalesce("next_open", lit(False)).alias("open"),
    )
    return advanced.unionByName(state.filter(~col("open")))
