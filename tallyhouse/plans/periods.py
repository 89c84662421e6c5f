"""Filing completeness and consolidation status by reporting period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.schemas import PERIOD_KEY, REQUIRED_TYPES
from tallyhouse.sources.fragments import FRAGMENT_PARTITION_COLUMNS, with_fragment_keys
from tallyhouse.sources.tables import Filings


def union_filings(filings: Filings, *columns: str) -> DataFrame:
    """Union the given columns of all filing tables, tagging each row with its ``filing_type``."""
    return union_all(
        df.select(lit(filing_type).alias("filing_type"), *columns)
        for filing_type, df in filings.items()
    )


def row_counts(filing_types: Iterable[str]) -> list[Column]:
    """Build a ``<type>_rows`` count expression per filing type. The input must have a ``filing_type`` column."""
    return [
        count_if(col("filing_type") == filing_type).alias(f"{filing_type}_rows")
        for filing_type in filing_types
    ]


def _filing_types_by_presence(filing_types: Iterable[str], *, present: bool) -> Column:
    return array_compact(
        array(
            *(
                when((col(f"{name}_rows") > 0) == present, name)
                for name in sorted(filing_types)
            )
        )
    )


def missing_types_column() -> Column:
    """Return an array column of the required filing types whose ``<type>_rows`` is 0, sorted alphabetically."""
    return _filing_types_by_presence(REQUIRED_TYPES, present=False)


def period_inventory(filings: Filings) -> DataFrame:
    """Return each period's row counts by filing type, and whether it has every type required for the rollup."""
    with_filer_df = union_filings(filings, *PERIOD_KEY, "filerid").filter(
        col("filerid").isNotNull()
    )
    return (
        with_filer_df.groupBy(*PERIOD_KEY)
        .agg(*row_counts(filings))
        .select(
            "*",
            array_join(_filing_types_by_presence(filings, present=True), ",").alias(
                "present_types"
            ),
            array_join(missing_types_column(), ",").alias("missing_types"),
            (size(missing_types_column()) == 0).alias("complete"),
        )
    )


def missing_filing_types(inventory_df: DataFrame) -> DataFrame:
    """Return one row of ``year``, ``period`` and ``filing_type`` for each required type missing from a period."""
    return inventory_df.select(
        *PERIOD_KEY, explode(missing_types_column()).alias("filing_type")
    )


def pending_periods(fragments_df: DataFrame, filings: Filings) -> DataFrame:
    """Compare staged fragments with the stored tables to get the status of each filing type and period.

    A period is ``pending`` if it has no stored rows, ``stale`` if fragments landed after its stored rows, and ``done``
    otherwise. Stale periods are only reprocessed by a forced run.
    """
    grouped_filings = union_filings(filings, *PERIOD_KEY, "landed_at").groupBy(
        *FRAGMENT_PARTITION_COLUMNS
    )
    stored_df = grouped_filings.agg(F.max("landed_at").alias("output_landed_at"))
    staged_df = with_fragment_keys(fragments_df).select(
        *FRAGMENT_PARTITION_COLUMNS, "landed_at"
    )
    output_landed_at = col("output_landed_at")
    freshness_df = (
        lookup_join(staged_df, stored_df, FRAGMENT_PARTITION_COLUMNS, "left")
        .groupBy(*FRAGMENT_PARTITION_COLUMNS)
        .agg(
            count("*").alias("fragments"),
            F.max(output_landed_at).alias("output_landed_at"),
            count_if(
                output_landed_at.isNull() | (col("landed_at") > output_landed_at)
            ).alias("newer_fragments"),
        )
    )
    status = (
        when(output_landed_at.isNull(), "pending")
        .when(col("newer_fragments") > 0, "stale")
        .otherwise("done")
    )
    return freshness_df.withColumn("status", status)
