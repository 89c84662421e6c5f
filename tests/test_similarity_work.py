"""Tests for similarity join shuffle size when random overlaps produce many false-positive candidates."""

from __future__ import annotations

import itertools
import random

from tallyhouse.operators.similarity import find_similar_rows
from tests.support import to_multiset, create_df, measured, rows


def test_false_positive_candidates_are_not_shuffled(spark):
    rng = random.Random(8)
    sets = [rng.sample(range(40), 16) for _ in range(3_000)]
    sets += [[*items[1:], 40] for items in sets[:20]]
    masks = [sum(1 << item for item in items) for items in sets]
    expected = [
        (a, b, similarity)
        for (a, mask_a), (b, mask_b) in itertools.combinations(enumerate(masks), 2)
        if (similarity := (mask_a & mask_b).bit_count() / (mask_a | mask_b).bit_count())
        >= 0.75
    ]
    with measured(spark) as stages:
        actual = rows(
            find_similar_rows(create_df(spark, "name items", enumerate(sets)), 0.75)
        )
    assert actual == to_multiset(expected)
    assert max(stage.shuffled_rows for stage in stages) < 40 * len(sets)
