"""Load annual summaries into a typed warehouse table, enforcing its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, length, struct
from pyspark.sql.types import IntegerType, StringType

from tallyhouse.operators.validation import Check, fails_any, violations
from tallyhouse.plans.annual import MEASURES, PROFILE_FIELDS
from tallyhouse.schemas import MONEY, record
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.csv_tables import read_csv_by_header
from tallyhouse.sources.summaries import MATRIX_KEY
from tallyhouse.sources.tables import publish_table
from tallyhouse.sources.versioned import SnapshotTable

# Warehouse table constraints: non-null columns, integer columns, and maximum string lengths in characters.
REQUIRED_COLUMNS = ("filer_id", *MEASURES, "most_recent_cycle")
INTEGER_COLUMNS = ("most_recent_cycle", "filer_type", "district")
MAX_LENGTHS = {
    "filer_id": 9,
    "filer_name": 114,
    "address1": 47,
    "address2": 30,
    "city": 19,
    "county": 4,
    "state": 4,
    "zipcode": 10,
    "office": 4,
    "party": 4,
    "phone": 10,
}

_STRING_FIELD_TYPES = dict.fromkeys((*REQUIRED_COLUMNS, *PROFILE_FIELDS), StringType())
SUMMARY_TABLE_SCHEMA = record(
    "year",
    **(
        _STRING_FIELD_TYPES
        | dict.fromkeys(MEASURES, MONEY)
        | dict.fromkeys(INTEGER_COLUMNS, IntegerType())
    ),
)


class ConstraintError(ValueError):
    """Raised when a row being loaded violates a warehouse table constraint."""


def _build_constraint_checks() -> list[Check]:
    def build_check(name: str, rule: str, is_invalid) -> Check:
        return Check(name, col(name), rule, is_invalid)

    return [
        *(build_check(name, "required", isnull(name)) for name in REQUIRED_COLUMNS),
        *(
            build_check(
                name, "money", isnotnull(name) & col(name).try_cast(MONEY).isNull()
            )
            for name in MEASURES
        ),
        *(
            build_check(
                name, "integer", ~col(name).cast("string").rlike(r"\A[0-9]{1,9}\z")
            )
            for name in INTEGER_COLUMNS
        ),
        *(
            build_check(name, f"max_length_{limit}", length(name) > limit)
            for name, limit in MAX_LENGTHS.items()
        ),
    ]


def summary_table(spark: SparkSession, warehouse_dir: str) -> SnapshotTable:
    """Return the warehouse table of annual summaries."""
    return SnapshotTable(spark, f"{warehouse_dir}/summary_table", SUMMARY_TABLE_SCHEMA)


def overwrite_summaries(df: DataFrame, table: SnapshotTable) -> None:
    """Atomically overwrite the table with ``df``. If any row violates a constraint, raise without modifying it."""
    violation = violations(df, MATRIX_KEY, _build_constraint_checks()).first()
    if violation is not None:
        raise ConstraintError(
            f"Nothing was loaded, because a row breaks a constraint: {violation.asDict()}"
        )
    table.replace(_cast_to_schema(df))


def _cast_to_schema(df: DataFrame) -> DataFrame:
    return df.select(
        *(col(field.name).cast(field.dataType) for field in SUMMARY_TABLE_SCHEMA)
    )


def load_summary_table(
    spark: SparkSession, csv_dir: str, warehouse_dir: str, view: str | None = None
) -> DataFrame:
    """Overwrite the warehouse table with the valid rows of the annual CSV, and return its contents.

    Values are never trimmed or truncated. Invalid rows are written to ``unloadable_summaries``, once per column and
    violated rule. If ``view`` is given, a catalog view with that name is created or replaced over the new snapshot.
    """
    if not storage.exists(spark, csv_dir):
        raise FileNotFoundError(
            f"There is no annual summary at {csv_dir}, so the table stays as it is."
        )
    summary_df = read_csv_by_header(spark, csv_dir, _STRING_FIELD_TYPES, ["year"])
    checks = _build_constraint_checks()
    table = summary_table(spark, warehouse_dir)
    violations_df = violations(
        summary_df, [*MATRIX_KEY, struct("*").alias("row")], checks
    )
    run_concurrently(
        spark,
        lambda: overwrite_summaries(summary_df.filter(~fails_any(checks)), table),
        lambda: publish_table(violations_df, warehouse_dir, "unloadable_summaries"),
    )
    if view:
        escaped_path = table.location().replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS SELECT * FROM parquet.`{escaped_path}`",
            {"view": view},
        )
    return table.read()
