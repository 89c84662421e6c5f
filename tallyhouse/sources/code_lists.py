"""Lookup tables for coded fields: parties, counties, offices, filer types, sections and cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    min_by,
    posexplode,
)

from tallyhouse.functions.arrays import find_first
from tallyhouse.functions.json import parse_json_strict, parse_json_records
from tallyhouse.operators.relational import collect_bounded, lookup_join

# Cycle groups on the regular election calendar. All other groups are for special elections.
REGULAR_CYCLE_GROUPS = ("PRIMARY", "ELECTION", "ANNUAL")

# Maps each filing table's coded fields to their code lists.
CODED_FIELDS = {
    "filer": {
        "party": "parties",
        "county": "counties",
        "office": "offices",
        "filertype": "filer_types",
        "cycle": "report_cycles",
    },
    "contrib": {"section": "report_sections"},
}

_MAX_CYCLES = 1_000


def read_code_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file like ``{"parties": [...], "counties": [...]}`` into ``list_name`` and ``body`` columns."""
    code_lists = explode(parse_json_strict("value", "map<string, string>"))
    return spark.read.text(path, wholetext=True).select(
        code_lists.alias("list_name", "body")
    )


def _get_value_by_key_suffix(suffix: str) -> Column:
    return find_first(
        map_entries("record"), lambda entry: entry["key"].endswith(suffix)
    )["value"]


def parse_code_records(code_lists: DataFrame) -> DataFrame:
    """Parse each valid code list into one row per record. Codes remain strings and are not deduplicated."""
    records = posexplode(parse_json_records("body", "map<string, string>")).alias(
        "index", "record"
    )
    record = col("record")
    cycle_group = record["report_cycle_group"]
    return code_lists.select("list_name", records).select(
        "list_name",
        (col("index") + 1).alias("position"),
        _get_value_by_key_suffix("_code").alias("code"),
        _get_value_by_key_suffix("_name").alias("name"),
        cycle_group.alias("cycle_group"),
        record["schedule"].alias("schedule"),
        record["part"].alias("section_part"),
        coalesce(cycle_group.isin(*REGULAR_CYCLE_GROUPS), lit(False)).alias(
            "regular_cycle"
        ),
    )


def distinct_codes(code_lists: DataFrame) -> DataFrame:
    """Deduplicate on the join key (``list_name``, ``code``), keeping the first ``name`` and a ``listings`` count."""
    coded_records = parse_code_records(code_lists).filter(col("code").isNotNull())
    return coded_records.groupBy("list_name", "code").agg(
        min_by("name", "position").alias("name"), count("*").alias("listings")
    )


def code_tables(code_lists: DataFrame) -> DataFrame:
    """Return all code records, with a ``repeated`` flag for codes that are duplicated within their list."""
    records = parse_code_records(code_lists)
    with_counts = lookup_join(
        records, distinct_codes(code_lists).drop("name"), ["list_name", "code"], "left"
    )
    return with_counts.select(
        *records.columns, coalesce(col("listings") > 1, lit(False)).alias("repeated")
    )


def regular_cycles(code_lists: DataFrame) -> list[str]:
    """Return the codes of the regular reporting cycles."""
    cycles = parse_code_records(code_lists).filter(
        "list_name = 'report_cycles' AND regular_cycle AND code IS NOT NULL"
    )
    return [
        row.code
        for row in collect_bounded(
            cycles.select("code"), _MAX_CYCLES, "reporting cycles"
        )
    ]
