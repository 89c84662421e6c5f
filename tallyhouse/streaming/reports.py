"""Streaming jobs that maintain cash positions, filer profiles and expense-to-cover matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, unix_micros

from tallyhouse.functions.dates import SECONDS_PER_DAY, utc_date
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.annual import get_yearly_profiles
from tallyhouse.plans.rollup import cash_positions, report_figures
from tallyhouse.schemas import REPORT_KEY
from tallyhouse.scratch import stage
from tallyhouse.sources.summaries import MATRIX_KEY
from tallyhouse.sources.tables import Filings
from tallyhouse.sources.versioned import KeyedTable
from tallyhouse.streaming.job import RunningAggregate, StreamJob
from tallyhouse.views import attributed

_PAIR_KEY = ("expense_row_id", "cover_row_id")


def build_cash_balances_job(filings: Filings, out_dir: str) -> RunningAggregate:
    """Build the job that maintains items A to E of every report, using the same aggregation as the batch roll-up."""
    return RunningAggregate(
        cash_positions(report_figures(filings)), REPORT_KEY, out_dir
    )


def build_filer_profiles_job(covers: DataFrame, out_dir: str) -> RunningAggregate:
    """Build the job that maintains each filer's latest profile per year. Later-loaded covers always take precedence."""
    return RunningAggregate(get_yearly_profiles(covers), MATRIX_KEY, out_dir)


def join_expenses_to_covers(expenses: DataFrame, covers: DataFrame) -> DataFrame:
    """Join expenses to the covers of their report that landed at most 24 hours before or after them.

    Each cover is exploded into its own and both adjacent day buckets, so the join only compares rows close in time.
    """
    day = utc_date("landed_at")
    bucketed_covers = covers.select(
        *REPORT_KEY,
        "cover_row_id",
        "landed_at",
        explode(array(day - 1, day, day + 1)).alias("day"),
    )
    bucketed_expenses = expenses.select(
        *REPORT_KEY, "expense_row_id", "expamt", "landed_at", day.alias("day")
    )
    gap_micros = F.abs(
        unix_micros("expense.landed_at") - unix_micros("cover.landed_at")
    )
    key_conditions = [
        col(f"expense.{name}") == col(f"cover.{name}") for name in (*REPORT_KEY, "day")
    ]
    pairs = bucketed_expenses.alias("expense").join(
        bucketed_covers.alias("cover"),
        [*key_conditions, gap_micros <= SECONDS_PER_DAY * 1_000_000],
    )
    return pairs.select(
        *_PAIR_KEY, *(f"expense.{name}" for name in REPORT_KEY), "expamt"
    )


class ExpenseCoverMatch(StreamJob):
    """Maintains a ``table`` pairing each expense with every cover submitted with it, or with null if unmatched.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the most recent ones. An inner
    join does not, so all expenses are unioned with its output and stored as unmatched until a matching cover arrives.
    """

    def __init__(self, expense: DataFrame, covers: DataFrame, out_dir: str) -> None:
        expenses = expense.select(
            col("row_id").alias("expense_row_id"), *REPORT_KEY, "landed_at", "expamt"
        )
        pairs = join_expenses_to_covers(
            attributed(expenses),
            attributed(covers).withColumnRenamed("row_id", "cover_row_id"),
        )
        super().__init__(union_all([pairs, expenses.drop("landed_at")]), out_dir)
        self.table = KeyedTable(
            self.spark, f"{out_dir}/table", self.stream.schema, _PAIR_KEY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        staged_batch = stage(batch)
        is_pair = isnotnull("cover_row_id")
        pairs = staged_batch.filter(is_pair)
        new_expenses = staged_batch.filter(~is_pair)
        unmatched = new_expenses.join(
            pairs.select("expense_row_id"), "expense_row_id", "left_anti"
        )
        prior_expense_ids = (
            pairs.select("expense_row_id")
            .distinct()
            .join(new_expenses, "expense_row_id", "left_anti")
        )
        stale_unmatched_keys = prior_expense_ids.withColumn(
            "cover_row_id", lit(None).cast("long")
        )
        self.table.upsert(
            union_all([pairs, unmatched]), batch_id, withdraw=stale_unmatched_keys
        )
