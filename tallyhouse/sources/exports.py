"""Validate and parse the raw CSV files of a bulk delivery, stored at ``<year>/<period>/<name>``.

The file name determines the filing type, and fields map to that type's schema by position. Each file is accepted or
rejected as a whole, because partially loading a corrupt file would produce plausible but incorrect totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions import csv, paths
from tallyhouse.functions.decoding import (
    BAD_ENCODING,
    column_or_default,
    undecodable,
    strip_bom,
)
from tallyhouse.functions.money import PLAIN_DECIMAL
from tallyhouse.schemas import (
    FILING_FIELDS,
    FILING_TYPES,
    MONEY_FIELDS,
    PERIOD_KEY,
    field_types,
)
from tallyhouse.scratch import stage
from tallyhouse.sources.splitting import OVERSIZED
from tallyhouse.sources.tables import Filings

UNCLOSED_QUOTE = "unclosed_quote"
# File rejection reasons in order of precedence. Only the first match is reported.
REJECTION_REASONS = (
    "unknown_type",
    BAD_ENCODING,
    UNCLOSED_QUOTE,
    OVERSIZED,
    "too_many_fields",
    "bad_amount",
)

# Columns derived from the file path.
FILE_COLUMNS = ("file_path", "filing_type", *PERIOD_KEY)

_VERDICT_COLUMNS = ("position", "reason", "body", "undecodable")
_MAX_FIELDS = max(map(len, FILING_FIELDS.values()))


@dataclass(frozen=True)
class ExportFormat:
    """Portal-specific CSV parsing options."""

    skip_first_record: bool = True
    """Whether to treat each file's first record as a header, regardless of its content."""
    null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NULL", "NaN")
    """Values parsed as null, whether quoted or unquoted. They must not contain commas."""

    def null_fields(self) -> list[str]:
        """Return the unquoted and quoted form of each null token."""
        return [
            variant for token in self.null_tokens for variant in (token, f'"{token}"')
        ]


DEFAULT_FORMAT = ExportFormat()


@dataclass(frozen=True)
class Delivery:
    """A delivery's files and the records from its accepted files."""

    files: DataFrame
    """``FILE_COLUMNS``, ``body`` and ``reason`` (null if accepted). A file split across tasks has one row per
    ``position``, with ``fault`` set if that row contains only a partial record."""
    records: DataFrame
    """``FILE_COLUMNS``, a 1-based ``record_no``, and either the raw ``record`` text or its parsed fields."""
    export_format: ExportFormat = DEFAULT_FORMAT

    @classmethod
    def of_judged(cls, files: DataFrame, export_format: ExportFormat) -> Delivery:
        """Split validated files into records. Each row needs ``reason`` and its in-file offset, ``records_before``."""
        return cls(
            files,
            _filter_data_records(
                _split_records(files, export_format, isnull("reason"))
            ),
            export_format,
        )

    def staged(self, *, parsed: bool = False) -> Delivery:
        """Materialize the delivery so that a job reusing it reads, validates and splits the files only once.

        Only rejected files keep their body. With ``parsed``, records are stored with one column per field, so
        downstream steps read only the columns they need.
        """
        # Sorting clusters the rejected files, so they can be found without scanning the accepted records.
        sorted_files = self.files.sortWithinPartitions("reason", "filing_type")
        split_df = _split_records(sorted_files, self.export_format, isnull("reason"))
        staged_df = stage(
            _parse_fields(split_df, self.export_format) if parsed else split_df,
            clustered=True,
        )
        files = staged_df.filter(zeroifnull("index") == 0).select(
            *FILE_COLUMNS, *_VERDICT_COLUMNS
        )
        return Delivery(files, _filter_data_records(staged_df), self.export_format)

    def only(self, filing_type: str) -> Delivery:
        """Filter the delivery to one filing type."""
        matches_type = col("filing_type") == filing_type
        return Delivery(
            self.files.filter(matches_type),
            self.records.filter(matches_type),
            self.export_format,
        )

    def attributed(self) -> Delivery:
        """Drop records with no filer ID. Only the first field is checked."""
        return replace(self, records=self.records.filter(self._names_filer()))

    def _names_filer(self) -> Column:
        if "record" not in self.records.columns:
            return isnotnull("field_0")
        return ~substring_index("record", ",", 1).isin(self.export_format.null_fields())

    def rejected(self) -> DataFrame:
        """Return quarantine rows for the rejected files."""
        return self.files.filter(col("reason").isNotNull()).select(
            "file_path", *_VERDICT_COLUMNS
        )

    def judged_records(self) -> DataFrame:
        """Return records from files with CSV errors, each with its own ``reason``, which may be ``no_id``."""
        split_df = _filter_data_records(
            _split_records(
                self.files,
                self.export_format,
                col("reason").isin(*REJECTION_REASONS[2:]),
                "fault",
            )
        )
        record_bodies = split_df.withColumns(
            {"body": concat("record", lit("\r\n")), "undecodable": lit(None)}
        )
        reason = rejection_reason(
            col("body"), replace(self.export_format, skip_first_record=False)
        )
        reason = coalesce(reason, when(~self._names_filer(), "no_id"))
        return record_bodies.select(
            *split_df.drop("fault").columns, reason.alias("reason")
        )

    def values(self) -> DataFrame:
        """Return records of all types as string columns ``field_0``, ``field_1``, etc. Null tokens become null."""
        return (
            _parse_fields(self.records, self.export_format)
            if "record" in self.records.columns
            else self.records
        )

    def table(self, filing_type: str) -> DataFrame:
        """Return the typed records of one filing type, with their source file and record number."""
        return (
            self.only(filing_type)
            .values()
            .selectExpr(
                "file_path", "record_no", *PERIOD_KEY, *typed_field_exprs(filing_type)
            )
        )

    def filings(self) -> Filings:
        """Return the typed records of all five filing types, excluding records with no filer ID."""
        attributed = self.attributed()
        return {
            filing_type: attributed.table(filing_type) for filing_type in FILING_TYPES
        }


def _split_records(
    files: DataFrame,
    export_format: ExportFormat,
    should_split: Column,
    *extra_cols: str,
) -> DataFrame:
    """Explode matching files into numbered records, including headers. Other files stay as one row with their body."""
    first_record_no = col("records_before") + (
        0 if export_format.skip_first_record else 1
    )
    records = posexplode_outer(when(should_split, csv.records(csv_text()))).alias(
        "index", "record"
    )
    prepared_df = files.withColumns(
        {"first": first_record_no, "kept": when(~should_split, col("body"))}
    )
    split_df = prepared_df.select(
        *FILE_COLUMNS,
        "position",
        "reason",
        "kept",
        "undecodable",
        "first",
        *extra_cols,
        records,
    )
    return (
        split_df.withColumnRenamed("kept", "body")
        .selectExpr("*", "first + index AS record_no")
        .drop("first")
    )


def _filter_data_records(split_df: DataFrame) -> DataFrame:
    return split_df.filter("record_no > 0").drop("index", *_VERDICT_COLUMNS)


def _parse_fields(records: DataFrame, export_format: ExportFormat) -> DataFrame:
    null_values = export_format.null_fields()
    fields = transform(
        csv.fields("record"),
        lambda field: when(~field.isin(null_values), csv.unquote(field)),
    )
    field_exprs = (
        f"get(record, {position}) AS field_{position}"
        for position in range(_MAX_FIELDS)
    )
    return (
        records.withColumn("record", fields)
        .selectExpr("*", *field_exprs)
        .drop("record")
    )


def typed_field_exprs(
    filing_type: str, rename: Callable[[str], str] = str
) -> list[str]:
    """Build SQL expressions that cast the columns of :meth:`Delivery.values` to a filing type's schema."""
    return [
        f"try_cast(field_{position} AS {data_type.simpleString()}) AS {rename(name)}"
        for position, (name, data_type) in enumerate(field_types(filing_type).items())
    ]


def with_export_keys(files: DataFrame) -> DataFrame:
    """Add ``filing_type``, ``year`` and ``period`` from each file's path."""
    return files.select(
        "*",
        paths.filing_type("file_path").alias("filing_type"),
        *paths.extract_period_columns("file_path"),
    )


def csv_text() -> Column:
    """Return ``body`` with the byte order mark stripped at ``position`` 0. Quarantine rows keep the original body."""
    return when(col("position") == 0, strip_bom(col("body"))).otherwise(col("body"))


def rejection_reason(body: Column, export_format: ExportFormat) -> Column:
    """Return why ``body`` is invalid for its ``filing_type``, or null if valid. Valid files need only one regex pass."""
    unknown_type, bad_encoding, unclosed_quote, _, too_many_fields, bad_amount = (
        REJECTION_REASONS
    )
    skip_header = export_format.skip_first_record
    amount_pattern = csv.build_field_pattern(PLAIN_DECIMAL, export_format.null_tokens)
    reason = when(~col("filing_type").isin(*FILING_TYPES), unknown_type)
    reason = reason.when(isnotnull("undecodable"), bad_encoding).when(
        isnotnull("fault"), col("fault")
    )
    for filing_type, field_names in FILING_FIELDS.items():
        patterns = [
            amount_pattern if name in MONEY_FIELDS[filing_type] else csv.ANY_FIELD
            for name in field_names
        ]
        reason = reason.when(
            col("filing_type") == filing_type,
            when(csv.records_match_patterns(body, patterns, skip_header), None)
            .when(~csv.has_balanced_quotes(body), unclosed_quote)
            .when(
                ~csv.records_match_patterns(
                    body, [csv.ANY_FIELD] * len(field_names), skip_header
                ),
                too_many_fields,
            )
            .otherwise(bad_amount),
        )
    return reason


def parse_exports(
    files: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> Delivery:
    """Validate files and split them into records. Each file is processed by the task that reads it, with no shuffle.

    A row can hold only about one typical input split of text. Leave larger files in their folder and read them with
    :class:`tallyhouse.sources.landing.LandingFolder`, which splits each file across tasks.
    """
    zero_offsets = dict.fromkeys(("position", "records_before"), lit(0).cast("long"))
    error = column_or_default(files, "damage", lit(None).cast("string")).alias("fault")
    keyed_df = with_export_keys(
        files.select("file_path", "body", undecodable(files), error)
    ).withColumns(zero_offsets)
    return Delivery.of_judged(
        keyed_df.withColumn("reason", rejection_reason(csv_text(), export_format)),
        export_format,
    )


def is_filing_type(filing_type: str | None) -> Column:
    """Check whether ``file_path`` matches the filing type. Always true if no type is given."""
    return paths.filing_type("file_path") == filing_type if filing_type else lit(True)


def is_main_cover_file() -> Column:
    """Check whether ``file_path`` is a period's main cover file, as opposed to a numbered or renamed one."""
    return paths.file_name("file_path").rlike(r"\A[fF]iler\.[tT]xt\z")


def extract_cover_filer_ids(files: DataFrame) -> DataFrame:
    """Extract distinct ``filer_id`` values from the first field of each record in the main cover files.

    This is deliberately lenient, because requesting an extra ID from the portal is harmless: header rows and corrupt
    files are included, and null tokens are treated as ordinary values.
    """
    cover_files = files.filter(is_main_cover_file()).select(
        "body", column_or_default(files, "position", lit(0))
    )
    first_fields = cover_files.select(
        explode(csv.first_fields(csv_text())).alias("field")
    )
    return (
        first_fields.select(csv.unquote(col("field")).alias("filer_id"))
        .filter("filer_id <> ''")
        .distinct()
    )
