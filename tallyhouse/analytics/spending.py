"""Spending analytics: top payees and changes in debt balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.money import or_zero, total, sum_or_zero
from tallyhouse.functions.text import upper_trim, has_text
from tallyhouse.operators.relational import arg_max, lookup_join, top_k
from tallyhouse.schemas import FULL_REPORT_PERIODS, PERIOD_KEY, REPORT_KEY
from tallyhouse.views import attributed


def top_payees(expense: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` payees by total amount per year, with each payee's filer count and highest-paying filer."""
    payments = attributed(expense).filter(
        has_text("expname") & col("expamt").isNotNull()
    )
    payee_filer_totals = payments.groupBy(
        "year", upper_trim("expname").alias("payee"), "filerid"
    ).agg(total("expamt").alias("paid"), count("*").alias("payments"))
    payee_totals = payee_filer_totals.groupBy("year", "payee").agg(
        total("paid").alias("amount"),
        F.sum("payments").alias("payments"),
        count("*").alias("filers"),
        arg_max("filerid", "paid").alias("main_filerid"),
        F.max("paid").alias("main_amount"),
    )
    return top_k(payee_totals, ["year"], [desc("amount"), "payee"], k).select(
        "year", "place", *payee_totals.columns[1:]
    )


def debt_movements(covers: DataFrame, debt: DataFrame) -> DataFrame:
    """Compare debt balances per filer and creditor across consecutive full reports."""
    reports = (
        attributed(covers)
        .filter(col("period").isin(*FULL_REPORT_PERIODS))
        .select(*REPORT_KEY)
        .distinct()
    )
    # Window partitions stay small because each filer has at most one row per period.
    next_period = lead(struct(*PERIOD_KEY)).over(
        Window.partitionBy("filerid").orderBy(*PERIOD_KEY)
    )
    creditor = coalesce(upper_trim("dbtname"), lit("")).alias("creditor")
    balances = debt.groupBy(*REPORT_KEY, creditor).agg(
        sum_or_zero("dbtamt").alias("owed")
    )
    with_next_period = lookup_join(
        balances, reports.withColumn("next_period", next_period), REPORT_KEY
    )

    # Emit each balance twice: as its own report's current balance and as the next report's previous balance.
    target_reports = posexplode(array(struct(*PERIOD_KEY), "next_period")).alias(
        "age", "report"
    )
    exploded_df = (
        with_next_period.select("filerid", "creditor", "owed", target_reports)
        .filter(isnotnull("report"))
        .select("*", "report.*")
    )
    previous_balance, current_balance = (
        F.max(when(col("age") == offset, col("owed"))) for offset in (1, 0)
    )
    movement = (
        when(previous_balance.isNull(), "new")
        .when(current_balance.isNull(), "cleared")
        .when(current_balance > previous_balance, "up")
        .when(current_balance < previous_balance, "down")
        .otherwise("same")
    )
    return exploded_df.groupBy(*REPORT_KEY, "creditor").agg(
        or_zero(previous_balance).alias("previous_balance"),
        or_zero(current_balance).alias("balance"),
        movement.alias("movement"),
    )
