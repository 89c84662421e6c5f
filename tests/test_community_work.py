"""Tests for the shuffle cost of each community detection iteration."""

from __future__ import annotations

import itertools

import pytest

from tallyhouse.operators import communities
from tests.support import to_multiset, create_df, measured, rows, settings

NODES, CLIQUE = 24, 6
EXPECTED_COMMUNITIES = to_multiset(
    (node, node - node % CLIQUE) for node in range(NODES)
)


@pytest.fixture
def cliques(spark):
    clique_edges = [
        (a, b, 5)
        for a, b in itertools.combinations(range(NODES), 2)
        if a // CLIQUE == b // CLIQUE
    ]
    return create_df(
        spark,
        "src dst weight",
        clique_edges + [(node, (node + CLIQUE) % NODES, 1) for node in range(NODES)],
    )


def test_edges_are_shuffled_only_once_per_iteration(spark, cliques, monkeypatch):
    original_assessed = communities._assessed
    large_shuffle_counts = []

    def assess_with_metrics(*args):
        with measured(spark) as stages:
            result = original_assessed(*args)
        large_shuffle_counts.append(
            sum(stage.shuffled_rows > NODES for stage in stages)
        )
        return result

    monkeypatch.setattr(communities, "_assessed", assess_with_metrics)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(communities.find_communities(cliques)) == EXPECTED_COMMUNITIES
    assert max(large_shuffle_counts) == 1


def test_hub_edges_can_span_multiple_adjacency_lists(cliques, monkeypatch):
    monkeypatch.setattr(communities, "_EDGES_PER_LIST", 2)
    assert rows(communities.find_communities(cliques)) == EXPECTED_COMMUNITIES
