"""Build and parse fragments.

A fragment is a JSON array of one filer's records for one filing type and period, with upper-case field names as keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    count,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from tallyhouse.functions import csv, paths
from tallyhouse.functions.json import parse_json_records
from tallyhouse.functions.money import add_ignoring_nulls, total
from tallyhouse.operators.ordered import group_sum, row_number, scan_groups
from tallyhouse.schemas import (
    FILING_FIELDS,
    FILING_TYPES,
    MONEY,
    MONEY_FIELDS,
    PERIOD_KEY,
    REPORT_KEY,
    field_types,
)
from tallyhouse.sources.documents import valid_body, unreadable
from tallyhouse.sources.exports import Delivery, typed_field_exprs

# Partition columns, matching the three folder levels of a fragment's path.
FRAGMENT_PARTITION_COLUMNS = ("filing_type", *PERIOD_KEY)

RECORDS_PER_SLICE = 10_000

_MONEY_JSON_FIELDS = [name.upper() for names in MONEY_FIELDS.values() for name in names]


def with_fragment_keys(files: DataFrame) -> DataFrame:
    """Filter to files of a known type at ``<type>/<year>/<period>/<name>`` and add the three partition columns."""
    if "filing_type" in files.columns:
        # Packed fragments already have the partition columns, so filtering on them prunes whole partitions.
        return files.filter(col("filing_type").isin(*FILING_TYPES))
    keyed_df = files.select(
        "*",
        paths.ancestor_folder_name("file_path", 3).alias("filing_type"),
        *paths.extract_period_columns("file_path"),
    )
    return keyed_df.filter(
        (paths.folder_depth("file_path") == 3) & col("filing_type").isin(*FILING_TYPES)
    )


def record_count(body: Column | str) -> Column:
    """Return the number of records in a fragment, or null if it is not a complete JSON array of objects."""
    return array_size(parse_json_records(body, "struct<FILERID: string>"))


def rejected_fragments(files: DataFrame) -> DataFrame:
    """Return quarantine rows for unreadable fragments."""
    return unreadable(files.filter(record_count(valid_body(files)).isNull()))


def parse_records(
    body: Column | str, filing_types: Sequence[str] = FILING_TYPES
) -> Column:
    """Parse a fragment into untyped records with the fields of ``filing_types``, or null if it is malformed.

    Fields are matched by name. Missing fields are null, and unknown fields are ignored.
    """
    # Read money fields as variants to preserve precision. Reading them as strings would convert them through a double.
    is_money_by_field = {
        name.upper(): name in MONEY_FIELDS[filing_type]
        for filing_type in filing_types
        for name in FILING_FIELDS[filing_type]
    }
    fields_ddl = ", ".join(
        f"{name}: {'variant' if is_money else 'string'}"
        for name, is_money in is_money_by_field.items()
    )
    return parse_json_records(body, f"struct<{fields_ddl}>")


def build_cast_expressions(
    record_col: str, filing_types: Sequence[str] = FILING_TYPES
) -> list[str]:
    """Build SQL expressions that cast the fields of a :func:`parse_records` record. Non-numeric amounts become null."""
    types = {
        name: data_type.simpleString()
        for filing_type in filing_types
        for name, data_type in field_types(filing_type).items()
    }
    return [
        f"try_cast(string({record_col}.{name.upper()}) AS {data_type}) AS {name}"
        for name, data_type in types.items()
    ]


def extract_fragment_records(fragments: DataFrame, filing_type: str) -> DataFrame:
    """Extract typed records from the valid fragments of one filing type."""
    record = explode(parse_records(valid_body(fragments), [filing_type])).alias(
        "record"
    )
    records = fragments.filter(col("filing_type") == filing_type).select(
        *PERIOD_KEY, record
    )
    return records.selectExpr(
        *PERIOD_KEY, *build_cast_expressions("record", [filing_type])
    )


def to_fragments(
    delivery: Delivery, records_per_slice: int = RECORDS_PER_SLICE
) -> DataFrame:
    """Convert a staged delivery to one JSON array per filing type, filer and period.

    Records are ordered by ``file_path`` and ``record_no``, and null fields are included. Arrays are split at record
    boundaries into :mod:`tallyhouse.sources.documents` slices, so no task holds a large array. Records are shuffled as
    raw CSV and serialized to JSON only afterwards.
    """
    key_cols = ["filing_type", *REPORT_KEY]
    records = delivery.attributed().records.withColumn(
        "filerid", csv.unquote(csv.first_field("record"))
    )
    numbered_df = scan_groups(
        records,
        key_cols,
        ["file_path", "record_no"],
        place=row_number(),
        size=group_sum(lit(1)),
    )
    struct_exprs = {
        filing_type: f"struct({', '.join(typed_field_exprs(filing_type, str.upper))})"
        for filing_type in FILING_TYPES
    }
    when_clauses = " ".join(
        f"WHEN '{filing_type}' THEN to_json({expr}, map('ignoreNullFields', 'false'))"
        for filing_type, expr in struct_exprs.items()
    )
    element_expr = f"concat(if(place = 1, '[', ','), CASE filing_type {when_clauses} END, if(place = size, ']', '')) AS element"
    serialized_df = (
        replace(delivery, records=numbered_df)
        .values()
        .selectExpr(*key_cols, "place", "size", element_expr)
    )
    sorted_elements = sort_array(collect_list(struct("place", "element")))["element"]
    slice_groups = serialized_df.groupBy(
        *key_cols, F.expr(f"(place - 1) DIV {records_per_slice} AS part")
    )
    slices = slice_groups.agg(
        F.expr("bool_or(place = size) AS last"),
        array_join(sorted_elements, "").alias("text"),
    )
    return slices.withColumnRenamed("filerid", "name")


def _parse_money_fields(body: Column | str) -> Column:
    fields_ddl = ", ".join(
        f"{name}: {MONEY.simpleString()}" for name in _MONEY_JSON_FIELDS
    )
    return from_json(body, f"array<struct<{fields_ddl}>>", {"mode": "FAILFAST"})


def record_amounts(body: Column | str) -> Column:
    """Sum the money fields of each record in a fragment from :func:`to_fragments`. Records with no amounts give null."""
    return transform(
        _parse_money_fields(body),
        lambda record: add_ignoring_nulls(
            *(record[name] for name in _MONEY_JSON_FIELDS)
        ),
    )


def compute_fragment_totals(files: DataFrame) -> DataFrame:
    """Compute the ``records`` count and total ``amount`` per fragment, given the files of a fragment folder."""
    records = files.select(
        *FRAGMENT_PARTITION_COLUMNS, "name", inline(_parse_money_fields("body"))
    )
    return records.groupBy(
        *FRAGMENT_PARTITION_COLUMNS, col("name").alias("filerid")
    ).agg(
        count("*").alias("records"),
        total(add_ignoring_nulls(*_MONEY_JSON_FIELDS)).alias("amount"),
    )
