"""Field-level data quality checks: formats, codes, column widths, and schema drift in the data dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tallyhouse.functions.dates import valid_date
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.operators.validation import Check, violations
from tallyhouse.schemas import DATE_AMOUNT_FIELDS, FILING_FIELDS, MONEY, MONEY_FIELDS
from tallyhouse.sources.code_lists import CODED_FIELDS, distinct_codes
from tallyhouse.sources.dictionaries import DICTIONARY_KEY
from tallyhouse.sources.tables import Filings, publish_table

# Required format for each leaf field of a registration form.
UUID_RULES = {"ids.uuid_hex": "uuid_hex", "ids.uuid_int": "uuid_int"}
URL_RULES = {"contact.web.homepage": "url_http", "contact.web.ftp": "url_ftp"}
EMAIL_RULES = {"contact.email": "email"}

# Fields declared as integers in the data dictionaries but stored as strings.
_INTEGER_FIELDS = ("eyear", "cycle")


def _build_filing_checks(filing_type: str) -> list[Check]:
    def build_check(field: str, rule: str, is_invalid: Column) -> Check:
        return Check(field, col(field), rule, is_invalid)

    checks = [
        build_check("filerid", "missing_id", isnull("filerid")),
        build_check("eyear", "wrong_year", col("eyear") != col("year")),
        build_check("cycle", "wrong_cycle", col("cycle") != col("period")),
        build_check(
            "zipcode", "bad_zip", ~col("zipcode").rlike(r"\A[0-9]{5}(?:-?[0-9]{4})?\z")
        ),
    ]
    for date_field, amount_field in DATE_AMOUNT_FIELDS.get(filing_type, ()):
        checks.append(
            build_check(
                date_field,
                "bad_date",
                isnotnull(date_field) & valid_date(date_field).isNull(),
            )
        )
        checks.append(
            build_check(
                amount_field,
                "missing_amount",
                isnotnull(date_field) & isnull(amount_field),
            )
        )
    return checks


def find_field_violations(
    filings: Filings, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return each field that is missing, malformed or inconsistent with its partition, along with the row's ``keys``."""
    return union_all(
        violations(
            df,
            [lit(filing_type).alias("filing_type"), *keys],
            _build_filing_checks(filing_type),
        )
        for filing_type, df in filings.items()
    )


def validate_filings(
    filings: Filings, out_dir: str, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Write the result of :func:`find_field_violations` to the ``violations`` table and return it."""
    return publish_table(find_field_violations(filings, keys), out_dir, "violations")


def find_unknown_codes(filings: Filings, code_lists: DataFrame) -> DataFrame:
    """Return the codes in use that are missing from their code list (``unlisted``) or duplicated (``ambiguous``)."""
    coded_values = union_all(
        filings[filing_type].unpivot("filerid", list(field_lists), "field", "code")
        for filing_type, field_lists in CODED_FIELDS.items()
    )
    code_counts = (
        coded_values.filter(col("code").isNotNull())
        .groupBy("field", "code")
        .agg(count("*").alias("records"), count_distinct("filerid").alias("filers"))
    )
    list_name_by_field = create_map(
        *(
            lit(name)
            for field_lists in CODED_FIELDS.values()
            for pair in field_lists.items()
            for name in pair
        )
    )
    used_codes = code_counts.withColumn("list_name", list_name_by_field[col("field")])
    joined = lookup_join(
        used_codes, distinct_codes(code_lists), ["list_name", "code"], "left"
    )
    problem = when(isnull("listings"), "unlisted").when(
        col("listings") > 1, "ambiguous"
    )
    findings = joined.select(
        "field",
        col("code").alias("value"),
        problem.alias("problem"),
        "records",
        "filers",
    )
    return findings.filter(col("problem").isNotNull())


def column_profile(filings: Filings) -> DataFrame:
    """Profile each filing field: null and exact distinct counts, blanks and max length for text, min/max for money.

    Each table is scanned once and aggregated to value counts per field, from which all statistics are derived.
    """
    cells = union_all(_cells(filing_type, df) for filing_type, df in filings.items())
    value_counts = cells.groupBy("filing_type", "field", "value").agg(
        F.sum("weight").alias("records")
    )

    value = col("value")
    is_money = col("field").isin(
        [name for names in MONEY_FIELDS.values() for name in names]
    )
    text = when(~is_money, value)
    amount = when(is_money, value.try_cast(MONEY))

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    return value_counts.groupBy("filing_type", "field").agg(
        F.sum("records").alias("records"),
        count_records_if(value.isNull()).alias("null_values"),
        count(value).alias("distinct_values"),
        when(~is_money, count_records_if(trim(value) == "")).alias("blank_values"),
        F.max(length(text)).alias("max_length"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )


def _cells(filing_type: str, df: DataFrame) -> DataFrame:
    field_names = list(FILING_FIELDS[filing_type])
    rows = df.selectExpr(
        *(f"string({name}) AS {name}" for name in field_names), "1 AS weight"
    )
    # Add a zero-weight placeholder row so that an empty table's fields still appear in the profile.
    placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr("0 AS weight")
    cells = union_all([rows, placeholder]).unpivot(
        "weight", field_names, "field", "value"
    )
    return cells.withColumn("filing_type", lit(filing_type))


def _expected_fields() -> Column:
    def get_expected_type(filing_type: str, name: str) -> str:
        return (
            "MONEY"
            if name in MONEY_FIELDS[filing_type]
            else "INT" if name in _INTEGER_FIELDS else "VARCHAR"
        )

    fields = ", ".join(
        f"('{filing_type}' AS filing_type, '{name.upper()}' AS name, {position} AS expected_position,"
        f" '{get_expected_type(filing_type, name)}' AS expected_type)"
        for filing_type, field_names in FILING_FIELDS.items()
        for position, name in enumerate(field_names, start=1)
    )
    return expr(f"array({fields})")


def detect_schema_drift(dictionary_fields: DataFrame) -> DataFrame:
    """Return the differences between each data dictionary and the fixed schemas that would break positional reads."""
    valid_fields = dictionary_fields.filter(col("name").isNotNull())
    actual = valid_fields.select(
        *DICTIONARY_KEY,
        lower("title").alias("filing_type"),
        "name",
        struct("table_no", "field_no", "sql_type").alias("found"),
    )
    expected = (
        valid_fields.select(*DICTIONARY_KEY)
        .distinct()
        .select("*", inline(_expected_fields()))
    )
    field_key = (*DICTIONARY_KEY, "filing_type", "name")
    aggregations = (
        F.min(name).alias(name)
        for name in ("expected_position", "expected_type", "found")
    )
    drift = (
        when(isnull("found"), "missing")
        .when(isnull("expected_type"), "added")
        .when(col("expected_type") != col("found.sql_type"), "retyped")
        .when(col("expected_position") != col("found.field_no"), "moved")
    )
    compared = union_all([actual, expected]).groupBy(*field_key).agg(*aggregations)
    return compared.filter(drift.isNotNull()).select(
        *field_key,
        drift.alias("drift"),
        "expected_position",
        "expected_type",
        col("found.field_no").alias("found_position"),
        col("found.sql_type").alias("found_type"),
    )
