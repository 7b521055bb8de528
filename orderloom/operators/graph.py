"""Iterative graph algorithms on edge tables.

Every pass is written to the shared checkpoint directory. This truncates lineage, tolerates
executor loss, and gives the next pass accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.shaping import union_by_name
from orderloom.operators.skew import lookup_join
from orderloom.sources.scratch import Scratch

# Number of joins between checkpoints. They all read the same table, so its shuffle is reused.
JUMPS_PER_PASS = 3
HOPS_PER_PASS = 4


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following its single `target` pointer.

    Returns the root as `target` and the distance to it as `steps`. Nodes that lead into a cycle
    are omitted. Each pass applies several rounds of pointer jumping, so the number of passes is
    logarithmic in the length of the longest chain.
    """
    return _run_and_materialize(_find_roots, pointers, "pointers")


def _run_and_materialize(
    algorithm: Callable[[DataFrame, Scratch], DataFrame], df: DataFrame, label: str
) -> DataFrame:
    """Run an algorithm, materialize its result and delete the intermediate checkpoints."""
    with Scratch(df.sparkSession, f"{label}-passes") as scratch:
        return Scratch(df.sparkSession, label).save(algorithm(df, scratch)).rows


def _find_roots(pointers: DataFrame, scratch: Scratch) -> DataFrame:
    is_done = F.col("done")
    initial = pointers.select("node", "target", F.lit(1).cast("long").alias("steps"))
    current = scratch.save(initial.withColumn("done", F.lit(False))).rows
    resolved: list[DataFrame] = []
    while True:
        lookup = union_by_name([*resolved, current]).toDF(
            "key", "next_target", "next_steps", "next_done"
        )
        pending = current.filter(~is_done)
        for _ in range(JUMPS_PER_PASS):
            pending = _jump_pointers(pending, lookup)
        checkpoint = scratch.save(pending, arrived=F.count_if(is_done))
        resolved.append(current.filter(is_done))
        current = checkpoint.rows
        # Each pass resolves at least one node unless all remaining nodes lead into cycles.
        if checkpoint.measures["arrived"] in (0, checkpoint.row_count):
            return union_by_name([*resolved, current.filter(is_done)]).drop("done")


def _jump_pointers(pending: DataFrame, lookup: DataFrame) -> DataFrame:
    is_done = F.col("done")
    # Resolved rows use their own node as the join key to avoid partition skew.
    join_key = F.when(is_done, F.col("node")).otherwise(F.col("target"))
    can_advance = ~is_done & F.isnotnull("next_done")
    return lookup_join(pending.withColumn("key", join_key), lookup, "key").select(
        "node",
        F.when(can_advance, F.col("next_target"))
        .otherwise(F.col("target"))
        .alias("target"),
        (F.col("steps") + F.when(can_advance, F.col("next_steps")).otherwise(0)).alias(
            "steps"
        ),
        (~can_advance | F.col("next_done")).alias("done"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected component.

    The `source`-`target` edges are undirected. Each pass links nodes to their smallest neighbour
    and contracts the resulting trees; the edges between trees form the next, smaller graph.
    The graph halves at least every second pass.
    """
    return _run_and_materialize(_connected_components, edges, "components")


def _connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    remaining = scratch.save(_canonicalize_edges(edges))
    if not remaining.row_count:
        return remaining.rows.toDF("node", "component")
    merges = []
    while remaining.row_count:
        parents = remaining.rows.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("target")
        )
        roots = _find_roots(parents, scratch).select("node", "target")
        merges.append(roots)
        contracted = remaining.rows
        for endpoint in ("source", "target"):
            contracted = (
                lookup_join(contracted, roots.toDF(endpoint, "root"), endpoint)
                .withColumn(endpoint, F.coalesce("root", endpoint))
                .drop("root")
            )
        previous = remaining
        remaining = scratch.save(_canonicalize_edges(contracted))
        scratch.discard(previous)
    # A root from one pass may itself have been merged in a later pass.
    members = (
        _find_roots(union_by_name(merges), scratch) if len(merges) > 1 else merges[0]
    )
    root_nodes = members.select("target").distinct().withColumn("node", F.col("target"))
    return union_by_name([members, root_nodes]).select(
        "node", F.col("target").alias("component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoints = ("source", "target")
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
        )
        .distinct()
    )


def shortest_path_lengths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from any start `node` using breadth-first search.

    Edges are directed from `source` to `target`. Targets are deduplicated before the shuffle,
    so nodes with a high in-degree do not cause skew.
    """
    scratch = Scratch(edges.sparkSession, "hops")
    # Filter nulls explicitly so both uses of a frontier have the same plan and reuse its shuffle.
    edges = edges.filter(F.isnotnull("source") & F.isnotnull("target"))
    visited = scratch.save(
        start_nodes.select("node", F.lit(0).alias("hops")), frontier=F.count("*")
    )
    depth = 0
    while visited.measures["frontier"]:
        frontier = visited.rows.filter(F.col("hops") == depth).select("node")
        candidates = [visited.rows]
        for _ in range(HOPS_PER_PASS):
            depth += 1
            outgoing_edges = edges.join(frontier.toDF("source"), "source", "left_semi")
            frontier = outgoing_edges.select(F.col("target").alias("node")).distinct()
            candidates.append(frontier.withColumn("hops", F.lit(depth)))
        min_hops = (
            union_by_name(candidates).groupBy("node").agg(F.min("hops").alias("hops"))
        )
        checkpoint = scratch.save(min_hops, frontier=F.count_if(F.col("hops") == depth))
        scratch.discard(visited)
        visited = checkpoint
    return visited.rows
