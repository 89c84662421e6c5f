"""Streaming jobs for contributions: deduplication, weekly totals and disclosure threshold alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tallyhouse.functions.dates import utc_date, week_start
from tallyhouse.functions.money import contribution_amount, total, sum_or_zero
from tallyhouse.operators.ordered import group_sum, running_sum, scan_groups
from tallyhouse.schemas import (
    DISCLOSURE_THRESHOLD,
    FILING_FIELDS,
    PERIOD_KEY,
    REPORT_KEY,
    TOTAL_TYPE,
)
from tallyhouse.sources.versioned import AppendTable
from tallyhouse.streaming.job import KeyedRecomputeJob, RunningAggregate, StreamJob
from tallyhouse.views import DONOR_KEY, attributed, select_cash_slots, select_donations

_REPORT_DONOR_KEY = (*REPORT_KEY, *DONOR_KEY)


class ContributionDeduplicator(StreamJob):
    """Deduplicates contribution records and appends them to ``table``, no matter how late duplicates arrive.

    The state store holds a 32-byte hash of every record. No watermark is used, as it would let late duplicates through.
    """

    def __init__(self, contrib: DataFrame, folder: str) -> None:
        records = attributed(contrib).select(*PERIOD_KEY, *FILING_FIELDS["contrib"])
        fingerprinted = records.withColumn(
            "fingerprint", unhex(sha2(to_json(struct("*")), 256))
        )
        super().__init__(
            fingerprinted.dropDuplicates(["fingerprint"]).drop("fingerprint"), folder
        )
        self.table = AppendTable(
            self.spark, f"{folder}/table", records.schema, PERIOD_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def summary(self) -> DataFrame:
        """Return the number of ``records`` and total ``amount`` per report in the deduplicated table."""
        by_report = self.table.read().groupBy(*REPORT_KEY)
        return by_report.agg(
            count("*").alias("records"), total(contribution_amount()).alias("amount")
        )


def compute_weekly_totals(contrib: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Total contributions by filer and week given, with subtotals for those arriving over ``late_after_days`` later."""
    is_late = datediff(utc_date("landed_at"), "given_on") > late_after_days
    return (
        select_cash_slots(contrib)
        .groupBy("filerid", week_start("given_on").alias("week_start"))
        .agg(
            count("*").alias("gifts"),
            total("amount").alias("amount"),
            count_if(is_late).alias("late_gifts"),
            sum_or_zero(when(is_late, col("amount"))).alias("late_amount"),
        )
    )


def build_weekly_fundraising_job(contrib: DataFrame, folder: str) -> RunningAggregate:
    """Build a job that incrementally maintains the result of :func:`compute_weekly_totals`."""
    return RunningAggregate(
        compute_weekly_totals(contrib), ["filerid", "week_start"], folder
    )


def threshold_crossings(giving: DataFrame) -> DataFrame:
    """Return the first row per report and donor, if any, where the running total exceeds the disclosure threshold."""
    amount = col("amount")
    totals = scan_groups(
        giving,
        _REPORT_DONOR_KEY,
        ["landed_at", "row_id"],
        then=running_sum(amount),
        now=group_sum(amount),
    )
    above_threshold = totals.filter(col("then") > DISCLOSURE_THRESHOLD).groupBy(
        *_REPORT_DONOR_KEY
    )
    return above_threshold.agg(
        F.min(struct("landed_at", "row_id", "then", "now")).alias("first")
    ).select(
        *_REPORT_DONOR_KEY,
        col("first.row_id").alias("crossing_row_id"),
        col("first.landed_at").alias("crossed_at"),
        col("first.then").cast(TOTAL_TYPE).alias("amount_then"),
        col("first.now").cast(TOTAL_TYPE).alias("amount_now"),
    )


def build_threshold_alerts_job(contrib: DataFrame, folder: str) -> KeyedRecomputeJob:
    """Build a job that maintains :func:`threshold_crossings`. Out-of-order rows can update or retract an alert."""
    donations = select_donations(contrib).select(
        *_REPORT_DONOR_KEY, "landed_at", "row_id", "amount"
    )
    return KeyedRecomputeJob(donations, _REPORT_DONOR_KEY, threshold_crossings, folder)
