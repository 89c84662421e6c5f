"""Parse summary matrices: the figures that the portal publishes for each filer and year.

A matrix is an ordered ``map<row label, map<column header, value>>`` with one row per reporting cycle and a totals row.
It is parsed from a saved HTML page or a stored JSON document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    exists,
    explode,
    explode_outer,
    forall,
    get,
    inline,
    map_from_arrays,
    map_from_entries,
    map_values,
    reverse,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions import paths
from tallyhouse.functions.arrays import bind_once
from tallyhouse.functions.decoding import undecodable
from tallyhouse.functions.json import parse_json_strict
from tallyhouse.functions.text import null_if_empty
from tallyhouse.sources import markup
from tallyhouse.sources.documents import damage, valid_body, unreadable

# ID of the div that contains the yearly tables on a filer's page.
SUMMARY_DIV_ID = "ctl00_ContentPlaceHolder1_divCFSummary"

MATRIX_KEY = ("year", "filer_id")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``file_path`` with its parsed ``tables``, or with its rejection ``reason`` and ``body``.

    Tables come in pairs: the first has the year as its title, and the second contains that year's figures.
    """
    parsed = pages.withColumn(
        "tables", markup.extract_child_tables("body", f".//div[@id='{SUMMARY_DIV_ID}']")
    )
    reason = (
        when(damage(pages).isNotNull(), damage(pages))
        .when(col("tables").isNull(), "no_summary_div")
        .when(size("tables") % 2 == 1, "odd_tables")
        .when(exists(_years(), lambda year: year.isNull()), "no_year")
    )
    is_valid = col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "file_path",
        when(is_valid, col("tables")).alias("tables"),
        "reason",
        when(~is_valid, col("body")).alias("body"),
        undecodable(pages),
    )


def _years() -> Column:
    return F.filter(col("tables.title"), lambda _, index: index % 2 == 0)


def get_rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return quarantine records for the pages rejected by :func:`parse_pages`."""
    return parsed.filter(col("reason").isNotNull()).drop("tables")


def extract_page_matrices(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``year``, ``filer_id``, ``matrix`` and any ``extra_cols`` for each year on a valid page.

    Blank years, labels and headers are dropped. Deduplication keeps the last table per year, the first row per label
    and the first column per header. Columns with no values are dropped.
    """
    yearly_tables = parsed.select(
        paths.file_stem("file_path").alias("filer_id"),
        inline(bind_once(_years(), _last_table_per_year)),
        *extra_cols,
    )
    header_row = get("rows", 1)
    data_rows = F.filter("rows", lambda _, index: index >= 2)
    labels = transform(data_rows, lambda row: get(row, 0))
    headers = transform(header_row, lambda header, index: when(index > 0, header))
    indexed = yearly_tables.select(
        *MATRIX_KEY,
        transform(
            _first_occurrences(labels), lambda label: get("rows", label["index"] + 2)
        ).alias("rows"),
        _first_occurrences(headers).alias("columns"),
        *extra_cols,
    )

    def get_cell(row: Column, column: Column) -> Column:
        return null_if_empty(get(row, column["index"]))

    def to_map_entry(row: Column) -> Column:
        values = transform("columns", lambda column: get_cell(row, column))
        return struct(row[0], map_from_arrays(col("columns.name"), values))

    nonempty_cols = F.filter(
        "columns",
        lambda column: exists("rows", lambda row: get_cell(row, column).isNotNull()),
    )
    matrix = map_from_entries(transform("rows", to_map_entry))
    return indexed.withColumn("columns", nonempty_cols).select(
        *MATRIX_KEY, matrix.alias("matrix"), *extra_cols
    )


def _last_table_per_year(years: Column) -> Column:
    def get_year_table(year: Column) -> Column:
        table = get("tables", size("tables") - 1 - 2 * year["index"])
        return struct(year["name"].alias("year"), table["rows"].alias("rows"))

    return transform(_first_occurrences(reverse(years)), get_year_table)


def _first_occurrences(names: Column) -> Column:
    """Return each distinct non-blank ``name`` with the ``index`` of its first occurrence."""

    def index_names(all_names: Column) -> Column:
        return transform(
            F.filter(array_distinct(all_names), lambda name: name != ""),
            lambda name: struct(
                name.alias("name"),
                (array_position(all_names, name) - 1).cast("int").alias("index"),
            ),
        )

    return bind_once(names, index_names)


def parse_matrix(body: Column | str) -> Column:
    """Parse a JSON matrix, with numbers as strings. Return null unless it is a complete object of objects."""
    # Parse as variant to preserve precision; parsing directly as string would convert numbers through a double.
    parsed = parse_json_strict(body, "map<string, map<string, variant>>").cast(
        "map<string, map<string, string>>"
    )
    return bind_once(
        parsed,
        lambda rows: when(forall(map_values(rows), lambda row: row.isNotNull()), rows),
    )


def with_matrix_key(docs: DataFrame) -> DataFrame:
    """Add ``year`` and ``filer_id`` from paths of the form ``<year>/<filer_id>.json``."""
    if "name" in docs.columns:
        # Packed documents already have key columns, which may contain characters that are invalid in a path.
        return docs.withColumnRenamed("name", "filer_id")
    return docs.withColumns(
        {
            "year": paths.ancestor_folder_name("file_path", 1),
            "filer_id": paths.file_stem("file_path"),
        }
    )


def parse_matrix_documents(docs: DataFrame) -> DataFrame:
    """Add ``year``, ``filer_id`` and ``matrix`` to a table of JSON files. ``matrix`` is null for unreadable files."""
    return with_matrix_key(docs).withColumn("matrix", parse_matrix(valid_body(docs)))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Return quarantine records for unreadable documents."""
    return unreadable(docs.filter(parse_matrix(valid_body(docs)).isNull()))


def explode_matrix_cells(matrices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per cell, including nulls: ``filer_id``, ``year``, ``row_label``, ``measure`` and ``value``."""
    rows = matrices.select(
        "filer_id",
        "year",
        explode_outer("matrix").alias("row_label", "cells"),
        *extra_cols,
    )
    return rows.select(
        "filer_id",
        "year",
        "row_label",
        explode("cells").alias("measure", "value"),
        *extra_cols,
    )
