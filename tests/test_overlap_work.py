"""Tests for donor overlap shuffle volume and edge cases. All donors are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.networks.shared_donors import donor_overlap, build_donor_edges
from tests.support import to_multiset, measured, rows, settings, table


def make_individual_contributions(
    spark: SparkSession, columns: str, *records: tuple
) -> DataFrame:
    return table(
        spark, "contrib", f"section {columns}", *(("IB", *record) for record in records)
    )


def test_donor_overlap_avoids_joining_donors_back_to_their_aggregates(spark):
    rng = random.Random(3)
    names = [rng.randbytes(100).hex() for _ in range(3_000)]
    records = [(str(index % 5), name) for index, name in enumerate(names)]
    records += [(filerid, name) for filerid in "ab" for name in "xyz"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as stages:
        result = rows(
            donor_overlap(
                make_individual_contributions(spark, "filerid contributor", *records)
            )
        )
    assert result == to_multiset([("a", "b", 3, 3, 3, 1.0)])
    # Names are shuffled twice (to deduplicate and to assign donor IDs), as are IDs (to count and to rank).
    assert sum(stage.shuffled_bytes for stage in stages) < 3 * sum(map(len, names))
    assert sum(stage.shuffled_rows for stage in stages) < 4.5 * len(records)


def test_donor_overlap_handles_donors_shared_by_all_filers(spark, everything_is_hot):
    filers = [f"{number:02}" for number in range(12)]
    records = [(filerid, name) for name in "xyz" for filerid in filers] + [
        ("00", "own"),
        ("00", "x"),
    ]
    contrib_df = make_individual_contributions(spark, "filerid contributor", *records)
    shared_donor_edges = [
        (filerid, first_row_id, 12)
        for first_row_id in (1, 13, 25)
        for filerid in filers
    ]
    assert rows(build_donor_edges(contrib_df)) == to_multiset(
        [*shared_donor_edges, ("00", 37, 1)]
    )
    donor_counts = dict.fromkeys(filers, 3) | {"00": 4}
    expected_pairs = [
        (a, b, donor_counts[a], 3, 3, 3 / donor_counts[a])
        for a in filers
        for b in filers
        if a < b
    ]
    assert rows(donor_overlap(contrib_df)) == to_multiset(expected_pairs)


def test_donor_overlap_handles_null_blank_and_duplicate_rows(spark):
    records = [
        ("a", " ann", None),
        ("b", "ANN ", ""),
        ("a", "Bo", "12345-1"),
        ("b", "bo", "12345"),
        ("b", "bo", "9"),
    ]
    records += [
        (filerid, name, "1")
        for filerid in ("a", "b", None)
        for name in ("Cy", " ", "", None)
    ]
    records_with_ids = [(row_id, *record) for row_id, record in enumerate(records)]
    contrib_df = make_individual_contributions(
        spark,
        "row_id filerid contributor zipcode",
        *records_with_ids,
        *records_with_ids,
    )
    assert rows(donor_overlap(contrib_df)) == to_multiset([("a", "b", 3, 4, 3, 0.75)])
    assert not rows(donor_overlap(contrib_df.filter("contributor IS NULL")))
    assert not rows(donor_overlap(contrib_df.limit(0)))


def test_donors_with_same_first_row_id_are_merged(spark):
    records = [
        (row_id, filerid, f"{filerid}{row_id}")
        for filerid in "ab"
        for row_id in range(3)
    ]
    contrib_df = make_individual_contributions(
        spark, "row_id filerid contributor", *records
    )
    assert rows(donor_overlap(contrib_df)) == to_multiset([("a", "b", 3, 3, 3, 1.0)])
