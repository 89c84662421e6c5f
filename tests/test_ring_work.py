"""Tests for the amount of data sent to the driver when computing strongly connected components."""

from __future__ import annotations

from hashlib import sha256

from tallyhouse.operators.components import strongly_connected_components
from tests.support import to_multiset, create_df, measured, rows


def test_component_labels_are_not_collected_to_driver(spark):
    nodes = [sha256(str(i).encode()).hexdigest() for i in range(8_000)]
    groups = [nodes[start : start + 4] for start in range(0, len(nodes), 4)]
    edges = [
        edge
        for source, a, b, sink in groups
        for edge in ((source, a), (a, b), (b, a), (b, sink))
    ]
    with measured(spark) as stages:
        components_df = strongly_connected_components(
            create_df(spark, "src dst", edges)
        )
    assert rows(components_df) == to_multiset(
        (node, min(cycle)) for _, *cycle, _ in groups for node in cycle
    )
    assert max(stage.bytes_to_driver for stage in stages) < 20 * len(nodes)
