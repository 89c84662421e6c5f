"""Louvain-style community detection for weighted graphs.

Nodes move to the neighbouring community with the highest modularity gain. Communities are then contracted into nodes,
which move in the same way, and the two phases alternate until neither improves modularity. Edges are rows of ``src``,
``dst`` and a positive ``weight``, and are treated as undirected.

Convergence takes many iterations, so nodes get numeric IDs and their adjacency lists are cached on the executors. Each
iteration shuffles one narrow row along each edge, to the task that selects the best move for the receiving node.
"""

from __future__ import annotations

import itertools
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.relational import (
    hint_shuffle_join,
    arg_max,
    lookup_join,
    union_all,
)
from tallyhouse.scratch import drop_staged, stage
from tallyhouse.session import run_concurrently, task_count

# Approximate limit on edges per adjacency list row. Higher-degree nodes are split across several rows.
_EDGES_PER_LIST = 1_000
_FEWEST_EDGES_PER_TASK = 100_000
_MOST_EDGES_PER_TASK = 2_000_000


class _CommunityAssignment(NamedTuple):
    """Each node's community and best move, with metrics in units of edge weight."""

    members: DataFrame
    quality: float
    on_offer: float
    """Total potential gain of all moves, each evaluated independently."""
    keenest: object


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-4
) -> DataFrame:
    """Assign a ``community`` to each ``node`` in ``edges``. A higher ``resolution`` gives smaller communities.

    Stops when the total potential modularity gain is at most ``tolerance``, both for single-node moves and for
    pairwise community merges.
    """
    symmetric_edges = union_all(
        [
            edges.select("src", "dst", "weight"),
            edges.selectExpr("dst AS src", "src AS dst", "weight"),
        ]
    )
    named_graph = _merged(symmetric_edges)
    # Assign IDs in name order so that IDs and names break ties the same way.
    sorted_degrees = (
        _weighted_degrees(named_graph).withColumnRenamed("node", "name").orderBy("name")
    )
    volumes = stage(sorted_degrees.withColumn("node", monotonically_increasing_id()))
    graph = stage(_relabel_edges(named_graph, volumes.select("name", "node")))
    names = volumes.select("node", "name")
    total_volume = float(volumes.agg(F.sum("volume")).first()[0] or 1)
    size_penalty = resolution / total_volume
    gain_threshold = tolerance * total_volume

    members = _merge_best_neighbours(graph, volumes, size_penalty)
    adjacency = _build_adjacency_lists(graph)
    drop_staged(named_graph)
    while True:
        members, _ = _run_local_moves(adjacency, members, size_penalty, gain_threshold)
        coarse_graph = _merged(
            _relabel_edges(graph, members.select("node", "community"))
        )
        singletons = (
            _weighted_degrees(coarse_graph)
            .join(hint_shuffle_join(names), "node")
            .selectExpr("*", "node AS community")
        )
        singletons, coarse_adjacency = run_concurrently(
            edges.sparkSession,
            partial(stage, singletons),
            partial(_build_adjacency_lists, coarse_graph),
        )
        merges, any_merged = _run_local_moves(
            coarse_adjacency, singletons, size_penalty, gain_threshold
        )
        coarse_adjacency.unpersist()
        if not any_merged:
            adjacency.unpersist()
            named_members = lookup_join(
                members,
                hint_shuffle_join(names.toDF("community", "called")),
                ["community"],
            )
            return named_members.selectExpr("name AS node", "called AS community")
        relabelled = lookup_join(
            members,
            merges.selectExpr("node AS community", "community AS merged"),
            ["community"],
        )
        members, previous_members = (
            stage(
                relabelled.selectExpr("node", "name", "volume", "merged AS community")
            ),
            members,
        )
        drop_staged(previous_members, coarse_graph, singletons, merges)


def _merged(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _weighted_degrees(graph: DataFrame) -> DataFrame:
    return graph.groupBy(col("src").alias("node")).agg(F.sum("weight").alias("volume"))


def _relabel_edges(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a lookup table of (old, new) labels."""
    for endpoint in ("src", "dst"):
        graph = (
            lookup_join(
                graph, hint_shuffle_join(labels.toDF(endpoint, "label")), [endpoint]
            )
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return graph


def _build_adjacency_lists(graph: DataFrame) -> DataFrame:
    """Build lists of ``neighbours`` and edge ``weights`` for each ``node``, excluding self-loops.

    The lists are partitioned by node and cached to avoid reshuffling. ``graph`` must outlive them so that they can be
    recomputed if an executor is lost.
    """
    edges = graph.filter("src <> dst")
    n_edges = graph.count()
    n_partitions = task_count(
        graph.sparkSession,
        2 + n_edges // _FEWEST_EDGES_PER_TASK,
        n_edges / _MOST_EDGES_PER_TASK,
    )
    hubs = (
        edges.groupBy("src")
        .agg(ceil(count("*") / _EDGES_PER_LIST).alias("lists"))
        .filter("lists > 1")
    )
    salted_groups = lookup_join(edges, hubs, ["src"], "left").groupBy(
        "src", pmod(xxhash64("dst"), "lists")
    )
    edge_lists = salted_groups.agg(collect_list(struct("dst", "weight")).alias("edges"))
    adjacency = edge_lists.selectExpr(
        "src AS node", "edges.dst AS neighbours", "edges.weight AS weights"
    )
    adjacency = (
        adjacency.repartition(n_partitions, "node")
        .sortWithinPartitions("node")
        .persist()
    )
    # Spark only uses a cached table's partitioning once the cache is materialized.
    adjacency.count()
    return adjacency


def _merge_best_neighbours(
    graph: DataFrame, volumes: DataFrame, price: float
) -> DataFrame:
    """Link each node to the neighbour with the highest positive gain, if any. Each resulting tree is a community."""
    pairs = graph.filter("src <> dst")
    for endpoint in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            hint_shuffle_join(
                volumes.selectExpr(
                    f"node AS {endpoint}", f"volume AS {endpoint}_volume"
                )
            ),
            [endpoint],
        )
    gains = pairs.withColumn(
        "gain",
        col("weight") - price * (col("src_volume").cast("double") * col("dst_volume")),
    )
    best_neighbours = (
        gains.filter("gain > 0").groupBy("src").agg(arg_max("dst", "gain").alias("dst"))
    )
    return stage(
        with_component(
            volumes, "node", connected_components(best_neighbours)
        ).withColumnRenamed("component", "community")
    )


def _run_local_moves(
    lists: DataFrame, members: DataFrame, price: float, gain_threshold: float
) -> tuple[DataFrame, bool]:
    """Move nodes until the remaining gain is at most ``gain_threshold``; return the members and whether any moved.

    Simultaneous moves of neighbours can cancel out, so only a sampled fraction of nodes moves per iteration. An
    iteration that does not improve modularity is discarded and the fraction is halved. The node with the highest gain
    always moves, and moving it alone is guaranteed to improve modularity.
    """
    best = _assessed(lists, members, price)
    move_fraction = 0.5
    for iteration in itertools.count():
        if best.on_offer <= gain_threshold:
            return best.members, iteration > 0
        is_sampled = pmod(xxhash64("name", lit(iteration)), lit(2**32)) < int(
            move_fraction * 2**32
        )
        should_move = (col("gain") > 0) & (
            is_sampled | (col("node") == lit(best.keenest))
        )
        community = (
            when(should_move, col("option"))
            .otherwise(col("community"))
            .alias("community")
        )
        candidate = _assessed(
            lists, best.members.select("node", "name", "volume", community), price
        )
        improved = candidate.quality > best.quality
        drop_staged((best if improved else candidate).members)
        best, move_fraction = (
            (candidate, min(1.0, 1.25 * move_fraction))
            if improved
            else (best, move_fraction / 2)
        )


def _assessed(
    lists: DataFrame, members: DataFrame, price: float
) -> _CommunityAssignment:
    members = members.select("node", "name", "volume", "community")
    community_volumes = members.groupBy("community").agg(F.sum("volume").alias("size"))
    senders = members.join(community_volumes, "community").join(
        hint_shuffle_join(lists), "node", "left"
    )
    # Each node also sends itself a zero-weight message, so its current community is always a candidate.
    messages = senders.selectExpr(
        "inline(arrays_zip(concat(array(node), nvl(neighbours, array())), concat(array(0), nvl(weights, array()))))",
        "community",
        "size",
    ).toDF("node", "weight", "option", "size")
    community_weights = (
        messages.repartition("node")
        .groupBy("node", "option", "size")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = community_weights.join(hint_shuffle_join(members), "node")

    is_current = col("option") == col("community")
    score = col("weight") - price * col("volume") * (
        col("size") - when(is_current, col("volume")).otherwise(0)
    )
    current_score = F.max(when(is_current, score))
    best_moves = candidates.groupBy("node").agg(
        *(first(column).alias(column) for column in ("name", "volume", "community")),
        arg_max("option", score).alias("option"),
        current_score.alias("worth"),
        (2 * (F.max(score) - current_score)).alias("gain"),
    )
    metrics = {
        "quality": zeroifnull(F.sum("worth")),
        "on_offer": zeroifnull(F.sum("gain")),
        "keenest": arg_max("node", "gain"),
    }
    observation = Observation()
    staged = stage(
        best_moves.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return _CommunityAssignment(staged, **observation.get)
