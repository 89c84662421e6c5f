"""Compare the DataFrame operators with brute-force reference implementations, with and without hot keys."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, lit, sort_array, spark_partition_id

from tallyhouse.operators import blocks, ordered, relational
from tallyhouse.operators.communities import find_communities
from tallyhouse.operators.components import (
    connected_components,
    strongly_connected_components,
)
from tallyhouse.operators.graphs import pagerank, shortest_paths_to
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.partitions import in_partitions
from tallyhouse.operators.relational import (
    collect_bounded,
    get_latest_rows,
    lookup_join,
    top_k,
)
from tallyhouse.operators.similarity import find_overlapping_sets, find_similar_rows
from tests.support import (
    to_multiset,
    get_final_plan,
    create_df,
    find_components,
    rows,
    settings,
)

# Disable AQE partition coalescing so that a small graph is spread across tasks like a large one.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_join_uses_skew_join_against_an_aggregate(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        )


def test_top_k_limits_each_group_before_the_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert "Partial" in get_final_plan(top_df)
    assert rows(top_df) == to_multiset([(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_get_latest_rows_returns_entire_row_including_nulls(spark):
    versions_df = create_df(
        spark, "key n value", [("a", 1, "old"), ("a", 2, None), (None, 3, "x")]
    )
    assert rows(
        get_latest_rows(versions_df, ["key"], "n", count("*").alias("all"))
    ) == to_multiset([("a", 2, None, 2), (None, 3, "x", 1)])


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_in_partitions_matches_composite_keys(spark):
    periods_df = create_df(
        spark, "year period", [*itertools.product("ab", "12"), (None, "1")]
    )
    partition_keys = [("a", "1"), ("b", "2"), (None, "1")]
    assert rows(
        periods_df.filter(in_partitions(["year", "period"], partition_keys))
    ) == to_multiset(partition_keys)
    assert periods_df.filter(~in_partitions(["year", "period"], [])).count() == 5


def check_scans(spark) -> None:
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            n,
            rng.choice([None, None, None, n]),
        )
        for n in range(200)
    ]
    value_col, order_col = col("value"), col("n")
    scanned_df = ordered.scan_groups(
        create_df(spark, "key n value", rng.sample(records, len(records))),
        ["key"],
        ["n"],
        number=ordered.row_number(),
        so_far=ordered.running_sum(value_col),
        overall=ordered.group_sum(value_col),
        greatest=ordered.group_max(value_col),
        before=ordered.lag(order_col),
        after=ordered.lead(order_col),
        known=ordered.forward_fill(value_col),
    )
    expected = []
    for record in records:
        group = [other for other in records if other[0] == record[0]]
        index, padded_order = group.index(record), [
            None,
            *(n for _, n, _ in group),
            None,
        ]
        prefix_values, group_values = (
            [value for *_, value in frame if value is not None]
            for frame in (group[: index + 1], group)
        )
        sums = [
            sum(values) if values else None for values in (prefix_values, group_values)
        ]
        last_non_null = prefix_values[-1] if prefix_values else None
        expected.append(
            (
                *record,
                index + 1,
                *sums,
                max(group_values, default=None),
                padded_order[index],
                padded_order[index + 2],
                last_non_null,
            )
        )
    assert rows(scanned_df) == to_multiset(expected)


def test_scan_groups_without_hot_keys(spark):
    check_scans(spark)


def test_scan_groups_with_hot_keys(spark, everything_is_hot):
    check_scans(spark)


def test_scan_groups_splits_hot_key_across_partitions(spark, everything_is_hot):
    with settings(spark, NO_COALESCE_CONF):
        scanned_df = ordered.scan_groups(
            spark.range(900).withColumn("key", lit(1)),
            ["key"],
            ["id"],
            n=ordered.row_number(),
        )
        result = scanned_df.select("id", "n", spark_partition_id()).collect()
    assert all(n == row_id + 1 for row_id, n, _ in result)
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 500


def test_as_of_join_selects_version_effective_at_event_time(spark):
    events_df = create_df(
        spark, "key time id", [("a", 1, 1), ("a", 2, 2), ("a", 9, 3), ("b", 9, 4)]
    )
    versions_df = create_df(
        spark,
        "key time id state",
        [("a", 2, 8, "loser"), ("a", 2, 9, "winner"), ("a", 5, 1, None)],
    )
    joined_df = ordered.as_of_join(events_df, versions_df, ["key"], "time", "id")
    assert rows(joined_df, "id state") == to_multiset(
        [(1, None), (2, "winner"), (3, None), (4, None)]
    )


def test_lower_medians(spark):
    value_counts_df = create_df(
        spark,
        "key value count",
        [("even", 1, 2), ("even", 5, 2), ("odd", 1, 1), ("odd", 5, 2), ("one", 7, 1)],
    )
    assert rows(ordered.lower_medians(value_counts_df, ["key"])) == to_multiset(
        [("even", 1, 4), ("odd", 5, 3), ("one", 7, 1)]
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_contract_to_stars_preserves_connected_components(edges):
    batch = pa.record_batch(
        dict(zip(("node", "parent"), map(list, zip(*edges, strict=True)), strict=True))
    )
    (stars,) = blocks.contract_to_stars([batch])
    expected = {
        node: root for node, root in find_components(edges).items() if node != root
    }
    assert {row["node"]: row["parent"] for row in stars.to_pylist()} == expected


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1_000), 120)
    edges = [
        *itertools.pairwise(chain),
        *((2_500, n) for n in range(2_000, 2_300)),
        (7_000, 7_000),
        (8, 8),
        (5_001, 5_000),
    ]
    with settings(spark, NO_COALESCE_CONF):
        components_df = connected_components(create_df(spark, "src dst", edges * 2))
    assert rows(components_df) == to_multiset(
        (node, root) for node, root in find_components(edges).items() if node != root
    )


def reachable(edges, start) -> set:
    visited, frontier = set(), {start}
    while frontier := {dst for src, dst in edges if src in frontier} - visited:
        visited |= frontier
    return visited


def test_strongly_connected_components_across_partitions(spark):
    # Cycles connected in one direction only, paths into and out of them, and a self-loop.
    edges = [tuple(edge) for edge in "ad de ef fd fg gh hg hb cj jc jg zz".split()]
    reachable_from = {node: reachable(edges, node) for edge in edges for node in edge}
    scc_by_node = {
        node: {other for other in reachable_from[node] if node in reachable_from[other]}
        for node in reachable_from
    }
    with settings(spark, NO_COALESCE_CONF):
        components_df = strongly_connected_components(
            create_df(spark, "src dst", edges)
        )
    assert rows(components_df) == to_multiset(
        (node, min(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    )


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    weights = {
        (rng.randrange(8), rng.randrange(4, 12)): rng.randint(1, 9) for _ in range(25)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (src, _), weight in weights.items() if src == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        incoming_rank = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (src, dst), weight in weights.items():
            incoming_rank[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * incoming_rank[node] for node in nodes
        }
    ranks_df = pagerank(
        create_df(
            spark,
            "src dst weight",
            [(*edge, weight) for edge, weight in weights.items()],
        ),
        iterations=6,
    )
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        scores, abs=1e-12
    )


@pytest.mark.parametrize("broadcast_rows", [2, 100])
def test_shortest_paths_break_ties_by_smallest_next_node(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "_BROADCAST_ROWS", broadcast_rows)
    edges_df = create_df(
        spark, "src dst", map(tuple, "ct bt ac ab tz da td xy".split())
    )
    paths_df = shortest_paths_to(edges_df, create_df(spark, "target", ["t"]))
    assert rows(paths_df, "node hops next_node") == to_multiset(
        [("t", 0, None), ("b", 1, "t"), ("c", 1, "t"), ("a", 2, "b"), ("d", 3, "a")]
    )


def make_overlapping_sets(seed: int, sizes: list[int]) -> dict[str, set[int]]:
    """Generate clusters of sets with varying overlap. Every set contains item 0."""
    rng, sets = random.Random(seed), {}
    for cluster_id, size in enumerate(sizes):
        base_items = rng.sample(range(1, 4 * size), size)
        for member_id in range(8):
            extra_items = rng.sample(range(1, 4 * size), rng.randint(0, size // 4))
            sets[f"{cluster_id}-{member_id}"] = {
                0,
                *rng.sample(base_items, size - rng.randint(0, size // 3)),
                *extra_items,
            }
    return sets


@pytest.mark.parametrize(("min_shared", "tenths"), [(1, 0), (3, 3)])
def test_find_overlapping_sets_matches_brute_force(
    spark, everything_is_hot, min_shared, tenths
):
    sets = make_overlapping_sets(4, [1, 2, 5, 9, 30])
    members_df = create_df(
        spark,
        "set item",
        [(name, item) for name, items in sets.items() for item in items],
    )
    expected = [
        (a, len(sets[a]), b, len(sets[b]), shared_count)
        for a, b in itertools.combinations(
            sorted(sets, key=lambda name: (len(sets[name]), name)), 2
        )
        if (shared_count := len(sets[a] & sets[b])) >= min_shared
        and 10 * shared_count >= tenths * len(sets[a] | sets[b])
    ]
    assert rows(
        find_overlapping_sets(members_df, min_shared, tenths / 10)
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_find_similar_rows_matches_brute_force_across_set_sizes(
    spark, everything_is_hot, threshold
):
    sets = make_overlapping_sets(5, [1, 2, 3, 4, 8, 20, 26, 50, 56, 120]) | {
        "single": {0},
        "twin": {0},
    }
    expected = [
        (a, b, similarity)
        for a, b in itertools.combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    sets_df = create_df(
        spark, "name items", [(name, list(items)) for name, items in sets.items()]
    )
    assert rows(find_similar_rows(sets_df, threshold)) == to_multiset(expected)


def test_frequent_itemsets_with_basket_containing_all_items(spark):
    rng = random.Random(6)
    baskets = [set(rng.sample(range(7), rng.randint(1, 6))) for _ in range(25)] + [
        set(range(500))
    ]
    candidates = (
        items
        for size in range(2, 8)
        for items in itertools.combinations(range(7), size)
    )
    supports = {
        items: sum(set(items) <= basket for basket in baskets) for items in candidates
    }
    basket_items_df = create_df(
        spark,
        "basket item",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    itemsets_df = frequent_itemsets(basket_items_df, 5).withColumn(
        "items", sort_array("items")
    )
    assert rows(itemsets_df) == to_multiset(
        (items, support) for items, support in supports.items() if support >= 5
    )


def test_find_communities_recovers_planted_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    edges = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ] + [(5, 10), (15, 20), (25, 30)]
    members = defaultdict(set)
    for node, community in find_communities(
        create_df(spark, "src dst", edges).withColumn("weight", lit(1))
    ).collect():
        members[community].add(node)
    assert sorted(members.values(), key=min) == [set(clique) for clique in cliques]


def test_find_communities_converges_to_local_modularity_optimum(spark):
    rng = random.Random(7)
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(48), 2)
        if rng.random() < (0.05, 0.4)[a % 4 == b % 4]
    ]
    community_by_node = dict(
        find_communities(
            create_df(spark, "src dst", edges).withColumn("weight", lit(1))
        ).collect()
    )

    def compute_modularity(assignment: dict) -> float:
        degree_sums = Counter(assignment[node] for edge in edges for node in edge)
        internal_edge_count = sum(assignment[a] == assignment[b] for a, b in edges)
        return internal_edge_count / len(edges) - sum(
            (degree / degree_sums.total()) ** 2 for degree in degree_sums.values()
        )

    single_node_moves = (
        community_by_node | {node: target}
        for node in community_by_node
        for target in set(community_by_node.values())
    )
    assert (
        max(map(compute_modularity, single_node_moves))
        <= compute_modularity(community_by_node) + 1e-4
    )


def test_scan_groups_slices_every_group_with_thousands_of_hot_keys(
    spark, everything_is_hot
):
    rows_in_slice = replace(ordered.group_sum(lit(1)), merge=lambda local, carry: local)
    groups_df = spark.range(2_500 * 12).withColumn("key", col("id") % 2_500)
    scanned_df = ordered.scan_groups(
        groups_df, ["key"], ["id"], n=ordered.row_number(), held=rows_in_slice
    )
    assert rows(
        scanned_df.selectExpr("every(n = id DIV 2500 + 1)", "max(held)", "count(*)")
    ) == {(True, 5, 30_000): 1}
