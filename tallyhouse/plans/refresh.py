"""Incrementally refresh stored cash balances as late and amended filings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    equal_null,
    isnull,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.types import LongType

from tallyhouse.operators.partitions import in_partitions, partition_values
from tallyhouse.plans.periods import missing_types_column, row_counts, union_filings
from tallyhouse.plans.rollup import ITEM_E, report_figures
from tallyhouse.schemas import (
    PERIOD_KEY,
    REPORT_KEY,
    REQUIRED_TYPES,
    TOTAL_TYPE,
    record,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.tables import Filings
from tallyhouse.sources.versioned import PartitionedTable


class BalanceStore:
    """Stores the ending cash balance of every report with a cover record in a complete period.

    Each balance is stored with a fingerprint of its period's input rows. Comparing fingerprints detects periods with
    new rows, regardless of those rows' arrival timestamps.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = record(*REPORT_KEY, balance=TOTAL_TYPE, fingerprint=LongType())
        self.table = PartitionedTable(spark, f"{base_dir}/balances", schema, PERIOD_KEY)

    def read(self) -> DataFrame:
        """Return the current balances."""
        return self.table.read().drop("fingerprint")

    def refresh(self, filings: Filings) -> DataFrame:
        """Recompute only the complete periods that changed, and return the ``added`` or ``restated`` balances."""
        filings = {
            filing_type: filings[filing_type].filter(col("filerid").isNotNull())
            for filing_type in REQUIRED_TYPES
        }
        before_df = self.table.read()
        fingerprints_df = before_df.select(*PERIOD_KEY, "fingerprint").distinct()
        changed_df = checkpoint(
            _fingerprint_complete_periods(filings).join(
                fingerprints_df, fingerprints_df.columns, "left_anti"
            )
        )
        changed_periods = partition_values(changed_df, PERIOD_KEY)
        is_changed = in_partitions(PERIOD_KEY, changed_periods)
        if changed_periods:
            figures_df = report_figures(
                {
                    filing_type: df.filter(is_changed)
                    for filing_type, df in filings.items()
                }
            )
            balances_df = figures_df.filter("filer_rows > 0").select(
                *REPORT_KEY, col(ITEM_E).alias("balance")
            )
            # Safe to broadcast: partition_values has already checked that the number of changed periods is small.
            self.table.replace_partitions(
                balances_df.join(broadcast(changed_df), list(PERIOD_KEY))
            )
        return _diff_balances(
            before_df.filter(is_changed), self.read().filter(is_changed)
        )


def _fingerprint_complete_periods(filings: Filings) -> DataFrame:
    fingerprint = bit_xor(xxhash64("filing_type", "row_id")).alias("fingerprint")
    periods_df = (
        union_filings(filings, *PERIOD_KEY, "row_id")
        .groupBy(*PERIOD_KEY)
        .agg(*row_counts(filings), fingerprint)
    )
    return periods_df.filter(size(missing_types_column()) == 0).select(
        *PERIOD_KEY, "fingerprint"
    )


def _diff_balances(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    old_df = before_df.select(
        *REPORT_KEY,
        lit("restated").alias("change"),
        col("balance").alias("old_balance"),
    )
    joined_df = after_df.withColumnRenamed("balance", "new_balance").join(
        old_df, list(REPORT_KEY), "left"
    )
    changed_df = joined_df.filter(
        isnull("change") | ~equal_null("old_balance", "new_balance")
    )
    return changed_df.fillna({"change": "added"}).select(
        *REPORT_KEY, "change", "old_balance", "new_balance"
    )
