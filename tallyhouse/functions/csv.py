"""Column expressions for parsing the CSV dialect of the bulk exports.

Fields are comma-separated and may be quoted. Inside quotes, a quote is escaped by doubling it and line breaks are
preserved. Records end in LF or CRLF, and backslashes are literal. Spark's CSV reader silently repairs malformed input
and does not expose a row's position in its file, so the dialect is parsed with regular expressions instead. All
quantifiers are possessive, which keeps matching linear in time and free of recursion.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    contains,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_LINE_END = r"\r?(?:\n|\z)"
_BLANK_LINES = rf"(?:{_LINE_END})*+"
_LONE_CR = r"\r(?!\n|\z)"
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
# Optional quoted prefix of a field. An unclosed quote extends to the end of the text.
_QUOTED_PART = rf'(?:"{_QUOTED_CONTENT}"?+)?+'

# A field with no unclosed quote. A record's last field also consumes the CR of a CRLF, which is harmless in validation.
ANY_FIELD = rf'(?:(?!")|"{_QUOTED_CONTENT}")[^,\n]*+'
# Matches unquoted text, quoted prefixes of fields, and literal quotes or CRs.
_REST_OF_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT}"?+|"|{_LONE_CR})*+'


def build_field_pattern(pattern: str, words: Sequence[str]) -> str:
    """Build a regex for an optionally quoted field that matches ``pattern`` or equals one of ``words``."""
    content = "|".join([pattern, *(rf"\Q{word}\E" for word in words)])
    return rf'(?>(?:"(?:{content})"|{content})(?=,|{_LINE_END}))'


def has_balanced_quotes(text: Column) -> Column:
    """Check that every quoted field is closed before the end of the text."""
    return text.rlike(rf"\A(?:{ANY_FIELD}(?:,|{_LINE_END}))*+\z")


def records_match_patterns(
    text: Column, field_patterns: Sequence[str], skip_header: bool
) -> Column:
    """Check that every record matches ``field_patterns`` by position. Records may have fewer fields, but not more."""
    record = functools.reduce(
        lambda acc, field: f"{field}(?:,{acc})?+", reversed(field_patterns)
    )
    header = (
        rf"(?:{ANY_FIELD}(?:,{ANY_FIELD})*+{_BLANK_LINES})?+" if skip_header else ""
    )
    return text.rlike(
        rf"\A{_BLANK_LINES}{header}(?:{record}{_LINE_END}{_BLANK_LINES})*+\z"
    )


def records(text: Column | str) -> Column:
    """Split text into records, dropping blank lines and line terminators."""
    return regexp_extract_all(
        text, lit(f"(?!{_LINE_END})({_REST_OF_RECORD}){_LINE_END}"), 1
    )


def first_record(text: Column | str) -> Column:
    """Return the first record, or an empty string if there is none."""
    return regexp_extract(text, f"(?!{_LINE_END})({_REST_OF_RECORD}){_LINE_END}", 1)


def first_fields(text: Column | str) -> Column:
    """Return the first field of each record, keeping quotes. An unclosed quote extends to the end of the text."""
    field_pattern = rf"{_QUOTED_PART}(?:[^,\r\n]++|{_LONE_CR})*+"
    return regexp_extract_all(
        text, lit(f"(?!{_LINE_END})({field_pattern}){_REST_OF_RECORD}{_LINE_END}"), 1
    )


def fields(record: Column | str) -> Column:
    """Split a record into fields, keeping quotes."""
    matched = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED_PART}[^,]*+),"), 1
    )
    return when(contains(record, lit('"')), matched).otherwise(split(record, ","))


def first_field(record: Column | str) -> Column:
    """Return the first field of a record, keeping quotes."""
    return regexp_extract(record, rf"\A{_QUOTED_PART}[^,]*+", 0)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is left unchanged."""
    content, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
        for group in (1, 2)
    )
    return (
        when(~field.startswith('"'), field)
        .when(locate('"', field, 2) == length(field), btrim(field, lit('"')))
        .otherwise(concat(replace(content, lit('""'), lit('"')), suffix))
    )


def values(record: Column | str) -> Column:
    """Split a record into unquoted field values."""
    return when(
        contains(record, lit('"')), transform(fields(record), unquote)
    ).otherwise(split(record, ","))
