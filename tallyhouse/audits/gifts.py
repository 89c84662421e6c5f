"""Audits for misclassified, double-counted, restated and bundled contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    least,
    lit,
    when,
)

from tallyhouse.functions.money import contribution_amount, total
from tallyhouse.functions.text import clean_name
from tallyhouse.operators.ordered import row_number, scan_groups
from tallyhouse.operators.partitions import in_partitions, partition_values
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.schemas import (
    CASH_SECTIONS,
    COMMITTEE_SECTIONS,
    DISCLOSURE_THRESHOLD,
    FILING_FIELDS,
    INDIVIDUAL_SECTIONS,
    ITEMISING_THRESHOLD,
    NOTICE_PERIODS,
    PERIOD_KEY,
    REPORT_KEY,
    TOTAL_TYPE,
)
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.views import gifts, in_sections

# Placeholder values entered by donors who have no employer.
EMPLOYER_PLACEHOLDERS = ("RETIRED", "SELF-EMPLOYED", "N/A")


def find_section_tier_mismatches(contrib: DataFrame) -> DataFrame:
    """Return rows filed in the wrong section for their amount. Rows totalling 0 or less are skipped as corrections."""
    amount = col("amount")
    is_from_committee = in_sections(COMMITTEE_SECTIONS)
    expected_section = (
        when(amount <= ITEMISING_THRESHOLD, "unitemised")
        .when(
            amount <= DISCLOSURE_THRESHOLD,
            when(is_from_committee, "IA").otherwise("IB"),
        )
        .otherwise(when(is_from_committee, "IC").otherwise("ID"))
    )
    cash_contributions = contrib.filter(in_sections(CASH_SECTIONS)).select(
        "row_id", *REPORT_KEY, "section", contribution_amount().alias("amount")
    )
    return cash_contributions.withColumn("expected_section", expected_section).filter(
        "amount > 0 AND section <> expected_section"
    )


def rereported_late_gifts(contrib: DataFrame) -> DataFrame:
    """Match each gift in a 24-hour notice one-to-one with an identical gift in the following full report.

    Duplicates are numbered on each side and joined on that row number to prevent join fan-out.
    """
    full_period = create_map(
        *(lit(period) for pair in NOTICE_PERIODS.items() for period in pair)
    )[col("period")]
    relevant_gifts = gifts(
        contrib.filter(col("period").isin(*NOTICE_PERIODS, *NOTICE_PERIODS.values()))
    ).withColumns(
        {
            "is_notice": full_period.isNotNull(),
            "full_period": coalesce(full_period, "period"),
        }
    )
    gift_key = ["filerid", "donor", "given_on", "amount"]
    match_key = ["year", "full_period", *gift_key]
    checkpointed = checkpoint(
        relevant_gifts.select(*match_key, "is_notice", "row_id", "slot")
    )
    numbered = scan_groups(
        checkpointed, [*match_key, "is_notice"], ["row_id", "slot"], copy=row_number()
    )
    candidates = numbered.filter("NOT is_notice").select(
        *match_key,
        "copy",
        col("row_id").alias("matched_row_id"),
        col("slot").alias("matched_slot"),
    )
    matched = numbered.filter("is_notice").join(
        candidates, [*match_key, "copy"], "left"
    )
    return matched.select("row_id", "slot", *gift_key, "matched_row_id", "matched_slot")


def export_changes(incoming: DataFrame, contrib: DataFrame) -> DataFrame:
    """Summarise how merging the incoming contributions would change each report, comparing records as multisets."""
    record_columns = (*PERIOD_KEY, *FILING_FIELDS["contrib"])
    incoming = stage(incoming.select(*record_columns))
    affected_partitions = contrib.filter(
        in_partitions(PERIOD_KEY, partition_values(incoming, PERIOD_KEY))
    ).select(*record_columns)
    existing = lookup_join(
        affected_partitions,
        incoming.select(*REPORT_KEY).distinct(),
        REPORT_KEY,
        "left_semi",
    )
    combined = union_all(
        [
            incoming.withColumn("is_new", lit(True)),
            existing.withColumn("is_new", lit(False)),
        ]
    )

    is_new = col("is_new")
    new_count = col("new")
    old_count = col("old")
    record_counts = combined.groupBy(*record_columns).agg(
        count_if(is_new).alias("new"),
        count_if(~is_new).alias("old"),
        total(
            when(is_new, contribution_amount()).otherwise(-contribution_amount())
        ).alias("amount_change"),
    )
    unchanged_count = least(new_count, old_count)
    reports = record_counts.groupBy(*REPORT_KEY).agg(
        F.sum(unchanged_count).alias("unchanged"),
        F.sum(new_count - unchanged_count).alias("added"),
        F.sum(old_count - unchanged_count).alias("removed"),
        F.sum("amount_change").cast(TOTAL_TYPE).alias("amount_change"),
    )
    status = (
        when(col("unchanged") + col("removed") == 0, "new")
        .when(col("added") + col("removed") == 0, "same")
        .otherwise("changed")
    )
    return reports.withColumn("status", status)


def find_employer_bundles(contrib: DataFrame, min_donors: int = 3) -> DataFrame:
    """Return the dates on which at least ``min_donors`` individuals with the same employer gave to the same filer."""
    with_employer = contrib.filter(in_sections(INDIVIDUAL_SECTIONS)).withColumn(
        "employer", clean_name("ename")
    )
    daily_totals = (
        gifts(with_employer.filter(~col("employer").isin(*EMPLOYER_PLACEHOLDERS)))
        .groupBy("filerid", "employer", "given_on")
        .agg(
            count_distinct("donor").alias("donors"),
            count("*").alias("gifts"),
            total("amount").alias("amount"),
        )
    )
    return daily_totals.filter(col("donors") >= min_donors)
