"""Build the schema catalog from the table definitions in each period's data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dictionaries import DICTIONARY_KEY, parse_dictionary_fields
from tallyhouse.sources.documents import damage
from tallyhouse.sources.quarantine import quarantine
from tallyhouse.sources.tables import publish_table


def _collect_ordered(order_col: str, value: Column) -> Column:
    return sort_array(
        collect_list(when(value.isNotNull(), struct(order_col, value.alias("value"))))
    )["value"]


def _collect_map(key: str, value: str) -> Column:
    def compare_keys(left: Column, right: Column) -> Column:
        return (
            when(left[key] < right[key], -1)
            .when(left[key] > right[key], 1)
            .otherwise(0)
        )

    return map_from_entries(array_sort(collect_list(struct(key, value)), compare_keys))


def nest_catalog(fields: DataFrame) -> DataFrame:
    """Return one row per ``site`` with a fully ordered ``catalog``: ``{year: {period: [{title, columns: [...]}]}}``.

    A site has one dictionary per period, so row size scales with the number of periods, not the volume of filings.
    """
    column = when(col("name").isNotNull(), struct("name", "sql_type", "dtype"))
    by_site = fields.repartition("site")
    tables = by_site.groupBy(*DICTIONARY_KEY, "table_no", "title").agg(
        _collect_ordered("field_no", column).alias("columns")
    )
    periods = tables.groupBy(*DICTIONARY_KEY).agg(
        _collect_ordered("table_no", struct("title", "columns")).alias("tables")
    )
    years = periods.groupBy("site", "year").agg(
        _collect_map("period", "tables").alias("periods")
    )
    return years.groupBy("site").agg(_collect_map("year", "periods").alias("catalog"))


def describe_exports(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the catalog to ``catalog`` as one JSON line per site, and unparseable lines to ``malformed_lines``.

    Dictionaries that could not be opened or decoded are quarantined. Returns the parsed field lines of the rest.
    """
    is_readable = damage(files).isNull()
    fields = checkpoint(parse_dictionary_fields(files.filter(is_readable)))
    malformed = fields.filter(col("bad_line").isNotNull()).drop(
        "name", "sql_type", "dtype"
    )
    run_concurrently(
        files.sparkSession,
        lambda: nest_catalog(fields).write.mode("overwrite").json(f"{out_dir}/catalog"),
        lambda: publish_table(malformed, out_dir, "malformed_lines"),
        lambda: quarantine(
            files.filter(~is_readable).withColumn("reason", damage(files)),
            out_dir,
            "dictionaries",
        ),
    )
    return fields
