"""Connected and strongly connected components for graphs of any size and diameter.

Edges are rows of non-null ``src`` and ``dst`` of the same orderable type. A component's ID is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, expr, posexplode, when

from tallyhouse.operators import blocks
from tallyhouse.operators.relational import hint_shuffle_join, lookup_join, union_all
from tallyhouse.scratch import materialize_and_count, drop_staged, stage

# Keep trimming while a pass retains less than this fraction of the edges. This bounds the total cost to a constant
# multiple of the first pass.
_TRIM_THRESHOLD = 0.8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, omitting each component's smallest node, which serves as its ID.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which need a polylogarithmic number of passes. Neighbourhoods are only aggregated with ``min``, so
    high-degree nodes are not a bottleneck.
    """
    links = _contract_partitions(
        edges.filter("src <> dst").select(
            col("src").alias("node"), col("dst").alias("parent")
        )
    )
    while not _is_star_forest(links):
        links, previous_links = (
            _contract_partitions(_small_star(_large_star(links))),
            links,
        )
        drop_staged(previous_links)
    return links.withColumnRenamed("parent", "component")


def with_component(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of ``node_col`` from :func:`connected_components`, defaulting to the node itself."""
    joined = lookup_join(
        rows, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("component", coalesce("component", node_col))


def _contract_partitions(links: DataFrame) -> DataFrame:
    return stage(
        links.hint("rebalance", "node").mapInArrow(
            blocks.contract_to_stars, links.schema.toNullable()
        )
    )


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    with_grandparents = lookup_join(
        links,
        _min_parents(links).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return with_grandparents.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    relinked_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    return lookup_join(links, _min_parents(links), ["node"]).select(
        relinked_node.alias("node"), col("smallest").alias("parent")
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    roles = endpoints.groupBy("id").agg(
        count_if(col("is_parent") == 0).alias("parents"),
        F.max("is_parent").alias("is_parent"),
    )
    return roles.filter("parents + is_parent > 1").isEmpty()


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that lies on a cycle of at least two nodes.

    Each node is labelled with the smallest node that can reach it (``above``) and the smallest node it can reach
    (``below``). If the labels are equal, they identify its component. Nodes within any unresolved component share both
    labels, so edges with mismatched endpoint labels are dropped and propagation restarts on the remaining edges. Only
    counts are collected to the driver.
    """
    needs_update = expr("src_above < dst_above OR dst_below < src_below")
    labels_match = expr("src_above = dst_above AND src_below = dst_below")
    is_resolved = expr("src_above = src_below")

    components = []
    labelled = _init_labels(_trim_acyclic_edges(edges.filter("src <> dst")))
    pending_cleanup = []
    while True:
        labelled, n_unconverged, n_unresolved = materialize_and_count(
            stage,
            _propagate_labels(labelled),
            needs_update,
            labels_match & ~is_resolved,
        )
        drop_staged(*pending_cleanup)
        pending_cleanup = [labelled] if n_unconverged else []
        if n_unconverged:
            continue
        components.append(
            labelled.filter(labels_match & is_resolved).selectExpr(
                "src AS node", "src_above AS component"
            )
        )
        if not n_unresolved:
            return union_all(components).distinct()
        labelled = _init_labels(
            _trim_acyclic_edges(labelled.filter(labels_match & ~is_resolved))
        )


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Prune edges that cannot be on a cycle because their source has in-degree 0 or their destination out-degree 0."""
    edges, n_edges = materialize_and_count(stage, edges.select("src", "dst"))
    while n_edges:
        trimmed = edges
        previous_edges = edges
        n_previous = n_edges
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            trimmed = lookup_join(
                trimmed,
                hint_shuffle_join(
                    edges.selectExpr(f"{opposite} AS {endpoint}").distinct()
                ),
                [endpoint],
                "left_semi",
            )
        edges, n_edges = materialize_and_count(stage, trimmed)
        drop_staged(previous_edges)
        if n_edges >= _TRIM_THRESHOLD * n_previous:
            break
    return edges


def _init_labels(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "src",
        "dst",
        *(
            f"{endpoint} AS {endpoint}_{direction}"
            for endpoint in ("src", "dst")
            for direction in ("above", "below")
        ),
    )


def _propagate_labels(labelled: DataFrame) -> DataFrame:
    schema = labelled.selectExpr(
        "src AS node", "src AS above", "src AS below"
    ).schema.toNullable()
    block_labels = labelled.hint("rebalance", "src").mapInArrow(
        blocks.pass_smallest_labels, schema
    )
    # A retried task can form different blocks and produce different labels. Stage them so both endpoint joins agree.
    labels = stage(
        block_labels.groupBy("node").agg(
            F.min("above").alias("above"), F.min("below").alias("below")
        )
    )
    edges = labelled.select("src", "dst")
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            hint_shuffle_join(
                labels.toDF(endpoint, f"{endpoint}_above", f"{endpoint}_below")
            ),
            [endpoint],
        )
    return edges
