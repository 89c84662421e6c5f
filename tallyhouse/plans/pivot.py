"""Pivot the annual summary to one column per measure, using either all measures in the matrices or a requested list.

Each year is written as a separate table with its own header, so one year's headings never affect another year's schema.
A measure's cell holds its amount, or the original text if it does not parse as one.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    element_at,
    explode_outer,
    get,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions import paths
from tallyhouse.functions.arrays import bind_once
from tallyhouse.functions.money import parse_money
from tallyhouse.functions.text import null_if_empty
from tallyhouse.operators.relational import collect_bounded
from tallyhouse.plans.annual import (
    PROFILE_FIELDS,
    PROFILE_YEAR,
    SUMMARY_NAME,
    validate_documents,
    with_profiles,
)
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.csv_tables import read_csv_cells, write_csv
from tallyhouse.sources.quarantine import quarantine

# The columns that follow the measures.
_TRAILING_COLUMNS = ("most_recent_cycle", *PROFILE_FIELDS)
_RESERVED_COLUMNS = ("", "filer_id", *_TRAILING_COLUMNS)
# Limit on the total number of columns across all years. This is far more than any CSV reader supports.
_MAX_COLUMNS = 1_000_000


def write_wide_summary(
    documents_df: DataFrame,
    covers_df: DataFrame,
    regular_cycles: Sequence[str],
    out_dir: str,
    profile_year: str = PROFILE_YEAR,
    measures: Sequence[str] | None = None,
) -> None:
    """Write the same summary as :func:`~tallyhouse.plans.annual.write_annual_summary`, with dynamic measure columns.

    The columns are ``measures`` in the given order or, by default, all measures in the year's valid documents, sorted
    by code point. Measures with an empty or reserved name are dropped. If several headings in a document map to the
    same measure, the first is used. A previously written year with no documents is overwritten with an empty table.
    """
    spark = documents_df.sparkSession
    valid_df, rejected_df = validate_documents(
        documents_df, regular_cycles, [_cells().alias("cells")]
    )
    summary_df, measures_by_year, _ = run_concurrently(
        spark,
        # Sort by year so that each year's write scans only its own rows of the staged table.
        lambda: stage(
            with_profiles(valid_df, covers_df, profile_year).sortWithinPartitions(
                "year"
            )
        ),
        lambda: _get_measures_by_year(valid_df, measures),
        lambda: quarantine(rejected_df, out_dir, "summary_docs"),
    )

    def write_partition(
        partition_dir: str, year_filter: Column, year_measures: Sequence[str]
    ) -> None:
        measure_columns = (col("cells")[measure] for measure in year_measures)
        year_df = (
            summary_df.filter(year_filter)
            .hint("rebalance")
            .select("filer_id", *measure_columns, *_TRAILING_COLUMNS)
        )
        write_csv(
            year_df.toDF("filer_id", *year_measures, *_TRAILING_COLUMNS),
            out_dir,
            f"{SUMMARY_NAME}/{partition_dir}",
            [],
        )

    partitions = dict.fromkeys(
        storage.glob(spark, f"{out_dir}/{SUMMARY_NAME}", "year=*"), (lit(False), [])
    )
    for year, year_measures in measures_by_year.items():
        partitions[paths.partition_folder("year", year)] = (
            col("year").eqNullSafe(year),
            year_measures,
        )
    run_concurrently(
        spark,
        *(
            functools.partial(write_partition, path, *args)
            for path, args in partitions.items()
        ),
    )


def _cells() -> Column:
    """Build a map column from measure name to cell text for a flattened matrix."""

    def build_map(names: Column) -> Column:
        def build_entry(name: Column) -> Column:
            value = element_at("measures", array_position(names, name).cast("int"))[
                "value"
            ]
            return struct(
                name,
                bind_once(
                    value, lambda raw: coalesce(parse_money(raw).cast("string"), raw)
                ),
            )

        return map_from_entries(transform(array_distinct(names), build_entry))

    return bind_once(col("measures.measure"), build_map)


def _get_measures_by_year(
    df: DataFrame, measures: Sequence[str] | None
) -> dict[str | None, list[str]]:
    """Return the measure column names for each year that has at least one document."""
    measure_column = explode_outer(map_keys("cells")) if measures is None else lit(None)
    by_year = {}
    for year, measure in collect_bounded(
        df.select("year", measure_column).distinct(), _MAX_COLUMNS, "columns"
    ):
        by_year.setdefault(year, set()).add(measure or "")
    selected = {
        year: sorted(names) if measures is None else dict.fromkeys(measures)
        for year, names in by_year.items()
    }
    return {
        year: [measure for measure in names if measure not in _RESERVED_COLUMNS]
        for year, names in selected.items()
    }


def read_wide_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Unpivot the tables in ``summary_dir`` to one row per year, filer and non-key column, including empty cells.

    Columns are identified by ``column_name`` and a 1-based ``column_no``. ``amount`` holds a measure's parsed amount,
    and ``text_value`` holds any other cell content.
    """
    cells_df = read_csv_cells(spark, summary_dir, ["year"]).select(
        "year",
        get("cells", 0).alias("filer_id"),
        (size("header") - len(_TRAILING_COLUMNS)).alias("first_trailing"),
        posexplode(arrays_zip("header", "cells")).alias("index", "cell"),
    )
    cell_text = col("cell.cells")
    parsed_df = cells_df.withColumn(
        "amount", when(col("index") < col("first_trailing"), parse_money(cell_text))
    )
    return parsed_df.filter("index > 0").select(
        "year",
        "filer_id",
        (col("index") + 1).alias("column_no"),
        col("cell.header").alias("column_name"),
        "amount",
        when(isnull("amount"), null_if_empty(cell_text)).alias("text_value"),
    )
