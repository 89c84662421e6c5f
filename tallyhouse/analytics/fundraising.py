"""Fundraising analytics: amounts raised by filer, source type and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    lit,
    unix_date,
    when,
)

from tallyhouse.functions.dates import valid_date
from tallyhouse.functions.money import add_nulls_as_zero, safe_ratio, total, sum_or_zero
from tallyhouse.functions.text import clean_name, out_of_state, zip5
from tallyhouse.operators.ordered import group_max, group_sum, running_sum, scan_groups
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.schemas import (
    CASH_SECTIONS,
    COMMITTEE_SECTIONS,
    IN_KIND_SECTIONS,
    INDIVIDUAL_SECTIONS,
    REPORT_KEY,
    TOTAL_TYPE,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.views import (
    attributed,
    select_cash_slots,
    select_contributions,
    in_sections,
    get_latest_covers,
    slots,
)

_FILER_YEAR_KEYS = ["year", "filerid"]


def build_contribution_ledger(contrib: DataFrame) -> DataFrame:
    """Return one typed row per non-zero contribution amount. The ledger's totals match those of the input rows."""
    contribution_type = when(in_sections(CASH_SECTIONS), "cash").when(
        in_sections(IN_KIND_SECTIONS), "in_kind"
    )
    return (
        slots(contrib)
        .filter("amount <> 0")
        .select(
            "row_id",
            "slot",
            *REPORT_KEY,
            "section",
            contribution_type.otherwise("unknown").alias("kind"),
            clean_name("contributor").alias("donor"),
            zip5("zipcode").alias("zip5"),
            "given_on",
            "amount",
        )
    )


def build_fundraising_cube(contrib: DataFrame, covers: DataFrame) -> DataFrame:
    """Cube itemised cash by year, party and office. ``rolled_up`` is the ``grouping_id`` bitmask of omitted dimensions.

    Contributions are pre-aggregated by filer and year so that the cube does not expand the raw rows eightfold.
    """
    filer_totals = (
        select_contributions(contrib)
        .groupBy(*_FILER_YEAR_KEYS)
        .agg(count("*").alias("records"), total("amount").alias("amount"))
    )
    enriched_df = filer_totals.join(
        get_latest_covers(covers, _FILER_YEAR_KEYS, "party", "office"),
        _FILER_YEAR_KEYS,
        "left",
    ).withColumns(
        {
            name: coalesce(clean_name(name), lit("UNKNOWN"))
            for name in ("party", "office")
        }
    )
    cube_df = enriched_df.cube("year", "party", "office").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("records").alias("records"),
        count_distinct("filerid").alias("filers"),
        total("amount").alias("amount"),
    )
    return cube_df.select(
        "rolled_up", "year", "party", "office", "records", "filers", "amount"
    )


def race_standings(
    covers: DataFrame, contrib: DataFrame, expense: DataFrame
) -> DataFrame:
    """Rank filers by cash raised within each year, office and district. Ties get the same rank."""
    transactions = union_all(
        [
            select_contributions(contrib).select(*_FILER_YEAR_KEYS, "amount"),
            expense.select(*_FILER_YEAR_KEYS, "expamt"),
        ]
    )
    filer_totals = transactions.groupBy(*_FILER_YEAR_KEYS).agg(
        total("amount").alias("raised"), total("expamt").alias("spent")
    )
    candidates = get_latest_covers(
        covers, _FILER_YEAR_KEYS, "office", "district", "party"
    ).filter(col("office").isNotNull())
    candidate_totals = checkpoint(
        candidates.join(filer_totals, _FILER_YEAR_KEYS, "left").withColumns(
            {name: add_nulls_as_zero(name) for name in ("raised", "spent")}
        )
    )

    race_keys = ["year", "office", "district"]
    tie_count = col("count")
    raised = col("raised")
    counts_by_amount = (
        candidate_totals.groupBy(*race_keys, "raised")
        .count()
        .withColumn("falling", -raised)
    )
    scans = {
        "reached": running_sum(tie_count),
        "contenders": group_sum(tie_count),
        "most": group_max(raised),
    }
    ranks = scan_groups(counts_by_amount, race_keys, ["falling"], **scans).select(
        *race_keys,
        "raised",
        (col("reached") - tie_count + 1).cast("int").alias("place"),
        "contenders",
        (col("most") - raised).cast(TOTAL_TYPE).alias("behind_leader"),
    )
    return lookup_join(candidate_totals, ranks, [*race_keys, "raised"])


def compute_funding_mix(covers: DataFrame, contrib: DataFrame) -> DataFrame:
    """Compute small-dollar, individual, committee and out-of-state contribution totals per filer and year."""
    small_dollar_totals = (
        get_latest_covers(covers, REPORT_KEY, "monetary")
        .groupBy(*_FILER_YEAR_KEYS)
        .agg(total("monetary").alias("small"))
    )
    source_conditions = {
        "individuals": in_sections(INDIVIDUAL_SECTIONS),
        "committees": in_sections(COMMITTEE_SECTIONS),
        "out_of_state": out_of_state("state"),
    }
    itemised_totals = (
        select_contributions(contrib)
        .groupBy(*_FILER_YEAR_KEYS)
        .agg(
            *(
                total(when(condition, col("amount"))).alias(name)
                for name, condition in source_conditions.items()
            )
        )
    )
    mix_df = small_dollar_totals.join(itemised_totals, _FILER_YEAR_KEYS, "left").select(
        *_FILER_YEAR_KEYS,
        *(
            add_nulls_as_zero(name).alias(name)
            for name in ("small", *source_conditions)
        ),
        add_nulls_as_zero("small", "individuals", "committees").alias("total"),
    )
    return mix_df.withColumns(
        {
            f"{name}_share": safe_ratio(name, "total")
            for name in ("small", "out_of_state")
        }
    )


def daily_cash_flow(
    contrib: DataFrame, receipt: DataFrame, expense: DataFrame
) -> DataFrame:
    """Compute each filer's daily inflow and outflow, running net total and rolling 30-day inflow."""
    transactions = union_all(
        [
            select_cash_slots(contrib).select(
                "filerid",
                col("given_on").alias("flow_date"),
                col("amount").alias("money_in"),
            ),
            receipt.select(
                "filerid",
                valid_date("recdate").alias("flow_date"),
                col("recamt").alias("money_in"),
            ),
            expense.select(
                "filerid",
                valid_date("expdate").alias("flow_date"),
                col("expamt").alias("money_out"),
            ),
        ]
    )
    valid_df = attributed(transactions).filter(
        isnotnull("flow_date") & coalesce("money_in", "money_out").isNotNull()
    )
    daily_totals = valid_df.groupBy("filerid", "flow_date").agg(
        *(sum_or_zero(name).alias(name) for name in ("money_in", "money_out"))
    )
    # Window partitions stay small because each filer has at most one row per day.
    filer_window = Window.partitionBy("filerid").orderBy("day")
    return daily_totals.withColumn("day", unix_date("flow_date")).select(
        *daily_totals.columns,
        F.sum(col("money_in") - col("money_out"))
        .over(filer_window)
        .cast(TOTAL_TYPE)
        .alias("running_net"),
        F.sum("money_in")
        .over(filer_window.rangeBetween(-29, 0))
        .cast(TOTAL_TYPE)
        .alias("money_in_30d"),
    )
