"""Sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import trim, upper

from tallyhouse.analytics import queries, sketches
from tallyhouse.audits.payments import draw_audit_sample
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import load_sql
from tests.support import to_multiset, rows, run_sql

CONTRIBUTIONS_SQL = f"({load_sql('tallyhouse.sources', 'contribution_rows')})"
SLOTS_SQL = f"({load_sql('tallyhouse.sources', 'contribution_slots')})"


def test_approx_distinct_donors_is_within_tolerance_at_every_grain(spark, archive):
    _, exact = run_sql(
        archive,
        f"""SELECT year, filerid, count(*), count(DISTINCT (donor, zip)) FROM {CONTRIBUTIONS_SQL}
            WHERE filerid IS NOT NULL AND donor IS NOT NULL GROUP BY CUBE (year, filerid)""",
    )
    estimates = {
        (row.year, row.filerid): row
        for row in queries.approx_distinct_donors(spark, archive).collect()
    }
    assert len(estimates) == len(exact)
    for year, filerid, records, donors in exact:
        row = estimates[year, filerid]
        assert row.grain == (
            "_".join(
                name for name, value in (("filer", filerid), ("year", year)) if value
            )
            or "all"
        )
        assert row.records == records and abs(row.donors - donors) <= max(
            2, 0.05 * donors
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, archive):
    _, exact = run_sql(
        archive,
        f"""SELECT year, section, list(amount ORDER BY amount) FROM {SLOTS_SQL}
            WHERE section IN ('IA', 'IB', 'IC', 'ID') AND amount > 0 GROUP BY ALL""",
    )
    estimates = {
        (row.year, row.section): row
        for row in queries.approx_gift_quantiles(spark, archive).collect()
    }
    assert len(estimates) == len(exact)
    for year, section, amounts in exact:
        row, tolerance = estimates[year, section], 0.005 * len(amounts) + 1
        assert (row.gifts, row.smallest, row.largest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect.bisect_left(amounts, amount) + 1
            max_rank = bisect.bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    size = 200_000
    employer_expr = (
        "if(id % 4 = 0, concat(' firm ', int(sqrt(id / 8))), string(id)) AS ename"
    )
    contrib = spark.range(size).selectExpr("'2014' AS year", employer_expr)
    counts_df = contrib.groupBy(upper(trim("ename"))).count().filter("count > 1")
    exact = dict(counts_df.collect())
    estimates = sketches.estimate_frequent_employers(contrib).collect()
    assert {name for name, count in exact.items() if count >= 0.002 * size} <= {
        row.employer for row in estimates
    }
    for row in estimates:
        assert row.year_records == size and exact[row.employer] >= 0.001 * size >= abs(
            row.records - exact[row.employer]
        )


def test_audit_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, archive, everything_is_hot
):
    _, ranked_rows = run_sql(
        archive,
        """SELECT row_id, year, filerid, count(*) OVER stratum, row_number() OVER (stratum ORDER BY row_id),
                  row_number() OVER (stratum ORDER BY expamt, row_id)
           FROM expense WHERE filerid IS NOT NULL AND expamt IS NOT NULL
           WINDOW stratum AS (PARTITION BY year, filerid)""",
    )
    sizes = {(year, filerid): size for _, year, filerid, size, *_ in ranked_rows}
    expected_counts = {
        stratum: min(size, max(3, math.ceil(size / 20)))
        for stratum, size in sizes.items()
    }
    expense = read_table(spark, archive, "expense")
    sample = draw_audit_sample(expense).collect()
    assert Counter((row.year, row.filerid) for row in sample) == expected_counts
    assert all(
        row.weight
        == sizes[row.year, row.filerid] / expected_counts[row.year, row.filerid]
        for row in sample
    )

    sampled_ids = {row.row_id for row in sample if row.weight > 1}
    for rank_index in (4, 5):
        assert (
            0.45
            < fmean(
                (row[rank_index] - 0.5) / row[3]
                for row in ranked_rows
                if row[0] in sampled_ids
            )
            < 0.55
        )
    assert rows(draw_audit_sample(expense.repartition(5, "expname"))) == to_multiset(
        sample
    )


def test_approx_frequent_employers_is_within_tolerance_on_sample_archive(
    spark, archive
):
    _, counts = run_sql(
        archive,
        """SELECT year, upper(trim(ename)), count(*), sum(count(*)) OVER (PARTITION BY year)
           FROM contrib WHERE trim(ename) <> '' GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_frequent_employers(spark, archive).collect()
    }
    for year, employer, count, size in counts:
        if estimate := estimates.pop((year, employer), None):
            assert (
                estimate[1] == size
                and abs(estimate[0] - count) <= 0.001 * size <= count
            )
        else:
            assert count < 0.002 * size
    assert counts and not estimates
