"""Approximate aggregations that shuffle fixed-size sketches instead of raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tallyhouse.functions.text import upper_trim, has_text
from tallyhouse.schemas import CASH_SECTIONS, MONEY_FIELDS
from tallyhouse.views import DONOR_KEY, select_donations, in_sections

# 2^14 HyperLogLog registers give a standard error of 0.8 percent. Estimates are near-exact at low cardinality.
_LOG_REGISTERS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def donor_sketches(contrib: DataFrame) -> DataFrame:
    """Compute a ``records`` count and a mergeable HyperLogLog ``sketch`` of donors for each filer and year."""
    sketch = hll_sketch_agg(xxhash64(*DONOR_KEY), _LOG_REGISTERS)
    return (
        select_donations(contrib, None)
        .groupBy("year", "filerid")
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_distinct_donors(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct donors per filer and year, per filer, per year and overall."""
    year, filerid = col("year"), col("filerid")
    grain = get(lit(["filer_year", "year", "filer", "all"]), grouping_id().cast("int"))
    cube_df = sketches.cube(year, filerid).agg(
        grain.alias("grain"),
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("donors"),
    )
    return cube_df.select("grain", year, filerid, "records", "donors")


def estimate_gift_quantiles(
    contrib: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 contributions per year and section. Each is an observed amount within ``rank_error``."""
    amounts = explode(array(*MONEY_FIELDS["contrib"])).alias("amount")
    contributions = (
        contrib.filter(in_sections(CASH_SECTIONS))
        .select("year", "section", amounts)
        .filter("amount > 0")
    )
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return contributions.groupBy("year", "section").agg(
        count("*").alias("gifts"),
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_frequent_employers(
    contrib: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every employer with at least ``min_share`` of a year's rows that name one, and none below half that share.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows. Here that is under
    ``0.25 * min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    max_items_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    employers = contrib.filter(has_text("ename")).select(
        "year", upper_trim("ename").alias("employer")
    )
    sketch = expr(f"approx_top_k(employer, {k}, {max_items_tracked})")
    top_by_year = employers.groupBy("year").agg(
        sketch.alias("top"), count("*").alias("year_records")
    )
    employer_counts = top_by_year.select(
        "year", inline("top").alias("employer", "records"), "year_records"
    )
    return employer_counts.filter(
        col("records") >= 0.75 * min_share * col("year_records")
    )
