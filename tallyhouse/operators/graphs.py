"""Iterative message-passing graph algorithms. Edges are rows of ``src``, ``dst`` and, where needed, ``weight``.

The edges are read in every iteration, so checkpoint or stage them first if they are expensive to compute.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.operators.relational import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    union_all,
)
from tallyhouse.scratch import checkpoint, materialize_and_count, stage, staging_path

# Iterations between checkpoints run as a single query and reuse one shuffle exchange of the edges.
_ITERATIONS_PER_CHECKPOINT = 4


def propagate_values(
    edges: DataFrame, values: DataFrame, plus: DataFrame | None = None
) -> DataFrame:
    """Sum the weighted source ``value`` over each ``node``'s incoming edges, adding its value in ``plus`` if given."""
    joined = lookup_join(edges, values.withColumnRenamed("node", "src"), ["src"])
    messages = joined.selectExpr("dst AS node", "weight * value AS value")
    return (
        (messages if plus is None else messages.unionByName(plus))
        .groupBy("node")
        .agg(F.sum("value").alias("value"))
    )


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_every: int = _ITERATIONS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply ``step`` ``iterations`` times, truncating lineage to limit recomputation after an executor is lost."""
    for iteration in range(iterations):
        state = step(
            checkpoint(state)
            if iteration and iteration % checkpoint_every == 0
            else state
        )
    return state


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` and its ``incoming`` and ``outgoing`` edge counts.

    A virtual node with a null ID holds the rank distributed uniformly by teleportation and dangling nodes. Each
    iteration is then a single :func:`propagate_values` call, with no global sum to collect between iterations.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transitions = lookup_join(edges, out_weights, ["src"]).select(
        "src",
        "dst",
        (damping * col("weight").cast("double") / col("leaving").cast("double")).alias(
            "weight"
        ),
    )
    endpoints = transitions.select(
        posexplode(array("src", "dst")).alias("is_dst", "node"), "weight"
    )
    nodes, n_nodes = materialize_and_count(
        checkpoint,
        endpoints.groupBy("node").agg(
            F.sum("is_dst").alias("incoming"),
            F.sum(1 - col("is_dst")).alias("outgoing"),
            F.sum(col("is_dst") * col("weight")).alias("arriving"),
        ),
    )
    uniform_rank = 1 / max(n_nodes, 1)
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    teleport_weight = when(col("outgoing") > 0, (1 - damping) * uniform_rank).otherwise(
        uniform_rank
    )
    augmented_edges = stage(
        union_all(
            [
                transitions,
                nodes.select(col("node").alias("dst"), col("arriving").alias("weight")),
                nodes.select(col("node").alias("src"), teleport_weight.alias("weight")),
                nodes.agg(F.sum(teleport_weight).alias("weight")),
            ]
        )
    )
    initial_ranks = edges.sparkSession.range(1, numPartitions=1).select(
        virtual_node.alias("node"), lit(uniform_rank).alias("value")
    )
    final_ranks = checkpoint(
        iterate(
            initial_ranks,
            lambda ranks: propagate_values(augmented_edges, ranks),
            iterations,
        )
    )
    base_rank = final_ranks.filter(isnull("node")).agg(F.sum("value")).scalar()
    score = coalesce("value", lit(0.0)) + base_rank
    return nodes.join(final_ranks, "node", "left").select(
        "node", score.alias("score"), "incoming", "outgoing"
    )


def shortest_paths_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for each ``node`` that can reach a ``target``; ties go to the smallest ``next_node``.

    Runs a reverse breadth-first search in which each hop appends only its new frontier. While the frontier is small it
    is broadcast, which avoids shuffling the edges and the visited nodes.
    """
    spark = edges.sparkSession
    null_node = lit(None).cast(targets.schema["target"].dataType)
    visited_path = staging_path(spark)

    def append_visited(rows: DataFrame) -> DataFrame:
        rows.write.mode("append").parquet(visited_path)
        return spark.read.schema(rows.schema).parquet(visited_path)

    new_nodes = targets.distinct().select(
        col("target").alias("node"),
        "target",
        lit(0).alias("hops"),
        null_node.alias("next_node"),
    )
    n_visited = 0
    for hops in itertools.count(1):
        visited, n_new = materialize_and_count(append_visited, new_nodes)
        if not n_new:
            return visited
        n_visited += n_new
        frontier = visited.filter(col("hops") == hops - 1).selectExpr(
            "node AS dst", "target"
        )
        predecessors = lookup_join(
            edges, broadcast_if_small(frontier, n_new), ["dst"]
        ).groupBy(col("src").alias("node"))
        next_hops = predecessors.agg(F.min(struct("dst", "target")).alias("way"))
        new_nodes = _anti_join_nodes(
            next_hops, visited.select("node"), n_visited
        ).selectExpr("node", "way.target", f"{hops} AS hops", "way.dst AS next_node")


def _anti_join_nodes(rows: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Drop rows whose ``node`` is in ``nodes``, first reducing ``nodes`` by a semi join if too large to broadcast."""
    if not is_broadcastable(n_nodes):
        rows, n_nodes = materialize_and_count(stage, rows)
        nodes = nodes.join(
            broadcast_if_small(rows.select("node"), n_nodes), "node", "left_semi"
        )
    return rows.join(broadcast_if_small(nodes, n_nodes), "node", "left_anti")
