"""Expense audits: duplicates, outliers, payments to donors, and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.text import upper_trim
from tallyhouse.operators.ordered import (
    group_sum,
    lower_medians,
    lag,
    row_number,
    scan_groups,
)
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.schemas import CASH_SECTIONS, MONEY, PERIOD_KEY, TOTAL_TYPE
from tallyhouse.scratch import checkpoint
from tallyhouse.views import attributed, gifts, in_sections, payments


def find_duplicate_expenses(expense: DataFrame, within_days: int = 7) -> DataFrame:
    """Return payments made at most ``within_days`` days after another with the same filer, payee and amount."""
    match_key = ["filerid", "payee", "expamt"]
    payment_rows = payments(expense).select(
        "row_id", *match_key, "paid_on", *PERIOD_KEY
    )
    previous_payment = lag(struct("row_id", "paid_on", *PERIOD_KEY))
    with_previous = scan_groups(
        payment_rows, match_key, ["paid_on", "row_id"], before=previous_payment
    ).select(
        "row_id",
        *match_key,
        "paid_on",
        col("before.row_id").alias("previous_row_id"),
        datediff("paid_on", "before.paid_on").alias("days_apart"),
        (
            (col("year") == col("before.year"))
            & (col("period") == col("before.period"))
        ).alias("same_report"),
    )
    return with_previous.filter(col("days_apart") <= within_days)


def expense_outliers(
    expense: DataFrame, min_payments: int = 20, mad_threshold: int = 20
) -> DataFrame:
    """Return payments more than ``mad_threshold`` median absolute deviations (MAD) above the filer's exact median."""
    payment_rows = (
        attributed(expense)
        .filter(col("expamt") > 0)
        .select("row_id", "filerid", "expamt")
    )
    amount_counts = checkpoint(
        payment_rows.groupBy("filerid", col("expamt").alias("value")).count()
    )
    medians = lower_medians(amount_counts, ["filerid"]).filter(
        col("size") >= min_payments
    )

    keys = ["filerid", "median_amount"]
    with_median = lookup_join(
        amount_counts, medians.withColumnRenamed("median", "median_amount"), ["filerid"]
    )
    abs_deviation = F.abs(col("value") - col("median_amount")).cast(MONEY)
    deviation_counts = checkpoint(
        with_median.groupBy(*keys, abs_deviation.alias("value")).agg(
            F.sum("count").alias("count")
        )
    )
    median_deviations = (
        lower_medians(deviation_counts, keys)
        .filter("median > 0")
        .select(*keys, col("median").alias("median_deviation"))
    )
    is_outlier = col("expamt") - col("median_amount") > mad_threshold * col(
        "median_deviation"
    )
    return lookup_join(payment_rows, median_deviations, ["filerid"]).filter(is_outlier)


def find_payments_to_donors(
    contrib: DataFrame, expense: DataFrame, within_days: int = 90
) -> DataFrame:
    """Return payments whose payee contributed to the paying filer in the preceding ``within_days`` days.

    Gifts are aggregated by day and summed over a sliding window, which avoids joining payments to individual gifts.
    """
    payee_key = ["filerid", "payee"]
    daily_key = ["filerid", "payee", "paid_on"]
    payment_rows = payments(expense).select("row_id", *daily_key, "expamt")
    # Few donors are also payees, so filter out the rest with a semi join before further processing.
    cash_contributions = contrib.filter(in_sections(CASH_SECTIONS)).withColumn(
        "payee", upper_trim("contributor")
    )
    payee_contributions = lookup_join(
        cash_contributions,
        payment_rows.select(*payee_key).distinct(),
        payee_key,
        "left_semi",
    )
    gift_rows = gifts(payee_contributions).withColumnRenamed("given_on", "paid_on")
    daily_totals = (
        union_all(
            [
                gift_rows.select(*daily_key, "amount"),
                payment_rows.select(*daily_key, "expamt"),
            ]
        )
        .groupBy(*daily_key)
        .agg(
            count("amount").alias("gifts"),
            total("amount").alias("given"),
            count("expamt").alias("payments"),
        )
    )
    # Each filer and payee pair has one row per day, so the window partition size is bounded by the number of days.
    lookback_window = (
        Window.partitionBy(*payee_key)
        .orderBy(unix_date("paid_on"))
        .rangeBetween(-within_days, 0)
    )
    rolling_totals = daily_totals.select(
        *daily_key,
        "payments",
        F.sum("gifts").over(lookback_window).alias("gifts"),
        F.sum("given").over(lookback_window).cast(TOTAL_TYPE).alias("given"),
        F.max(when(col("gifts") > 0, col("paid_on")))
        .over(lookback_window)
        .alias("last_given_on"),
    )
    return lookup_join(
        payment_rows,
        rolling_totals.filter("payments > 0 AND gifts > 0").drop("payments"),
        daily_key,
    )


def draw_audit_sample(
    expense: DataFrame, sampling_interval: int = 20, min_samples: int = 3, seed: int = 0
) -> DataFrame:
    """Sample 1 in ``sampling_interval`` expenses per filer and year (at least ``min_samples``), with sampling weights.

    Rows are ordered by a hash of their ID and ``seed``, so the stratified sample is deterministic.
    """
    stratum_key = ["year", "filerid"]
    population = attributed(expense).filter(col("expamt").isNotNull())
    hashed = population.select(
        "row_id", *stratum_key, "expamt", xxhash64("row_id", lit(seed)).alias("lot")
    )
    numbered = scan_groups(
        hashed,
        stratum_key,
        ["lot", "row_id"],
        turn=row_number(),
        stratum_rows=group_sum(lit(1)),
    )
    stratum_size = col("stratum_rows")
    sample_size = least(
        stratum_size, greatest(ceil(stratum_size / sampling_interval), lit(min_samples))
    )
    return numbered.filter(col("turn") <= sample_size).select(
        "row_id",
        *stratum_key,
        "expamt",
        stratum_size,
        (stratum_size / sample_size).alias("weight"),
    )
