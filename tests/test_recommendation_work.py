"""Tests for recommendation shuffle size and parity of the short- and long-history paths. All data is synthetic."""

from __future__ import annotations

import random

import pytest

from tallyhouse.models import donors
from tests.support import measured, rows, table


@pytest.fixture
def gifts(spark):
    rng = random.Random(9)
    records = [
        (
            f"donor {n}",
            f"{(7 * (n % 12) + rng.randrange(12)):02}",
            rng.choice(("2012", "2013")),
            "IB",
        )
        for n in range(600)
        for _ in range(rng.choice((1, 1, 2, 5)))
    ]
    records += [("keen", f"{n:02}", "2012", "IB") for n in range(40)] + [
        ("alone", "closed", "2010", "IB")
    ]
    return table(spark, "contrib", "contributor filerid year section", *records)


def test_recommendation_candidates_are_not_shuffled_individually(spark, gifts):
    with measured(spark) as stages:
        recommendations = rows(donors.recommend_filers(gifts))
    assert len(recommendations) == 5 * 602
    assert max(stage.shuffled_rows for stage in stages) <= gifts.count()


def test_short_and_long_history_paths_return_same_results(gifts, monkeypatch):
    expected = rows(donors.recommend_filers(gifts))
    monkeypatch.setattr(donors, "_PROPOSALS_PER_ROW", 0)
    assert rows(donors.recommend_filers(gifts)) == expected
