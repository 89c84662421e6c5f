"""Normalise filer-entered names and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    sort_array,
    split,
    substring,
    translate,
    trim,
    unhex,
    upper,
    when,
)

from tallyhouse.schemas import HOME_STATE

_SCOPE_SEPARATOR = "\0"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def upper_trim(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case."""
    return upper(trim(text))


def has_text(text: Column | str) -> Column:
    """Check that the text is non-empty after trimming spaces. Returns null for null input."""
    return trim(text) != ""


def clean_name(text: Column | str) -> Column:
    """Trim and upper-case a name, returning null if the result is empty."""
    return when(has_text(text), upper_trim(text))


def sorted_name(text: Column | str) -> Column:
    """Upper-case a name, drop punctuation and initials, and sort its tokens: ``Doe, Jane Q.`` becomes ``DOE JANE``."""
    tokens = regexp_extract_all(upper(text), lit("[^ ,.]{2,}"), 0)
    return array_join(sort_array(tokens), " ")


def zip_prefix(zipcode: Column | str) -> Column:
    """Return the first five characters of a ZIP code without validation, or an empty string for null."""
    return coalesce(substring(zipcode, 1, 5), lit(""))


def zip5(zipcode: Column | str) -> Column:
    """Return the first five characters of a ZIP code if they are all digits, otherwise null."""
    return when(rlike(zipcode, lit(r"\A[0-9]{5}")), substring(zipcode, 1, 5))


def phone_digits(phone: Column | str) -> Column:
    """Return the digits of a phone number if there are exactly ten, otherwise null."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) == 10, digits)


def out_of_state(state: Column | str, home_state: str = HOME_STATE) -> Column:
    """Check whether the normalised state differs from ``home_state``. Returns false for a null or blank state."""
    return coalesce(clean_name(state) != home_state, lit(False))


def words(text: Column | str) -> Column:
    """Tokenise text into lower-case runs of letters. Returns an empty array for null input."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def column_name(header: Column | str) -> Column:
    """Convert a table header to a column name by lower-casing it and replacing spaces with underscores."""
    return translate(lower(header), " ", "_")


def fingerprint(*texts: Column | str) -> Column:
    """Hash several strings into a 32-byte SHA-256 digest for use in equality comparisons.

    Each string's length is included, so null differs from empty and embedded commas cannot be mistaken for delimiters.
    """
    lengths = (
        coalesce(octet_length(text).cast("string"), lit("null")) for text in texts
    )
    return unhex(sha2(concat_ws(",", *lengths, *texts), 256))


def make_scoped_id(scope: Column | str, name: Column | str) -> Column:
    """Build a composite ID for a name within a scope, such as a filer within a year. IDs in a scope sort by name."""
    return concat(scope, lit(_SCOPE_SEPARATOR), name)


def split_scoped_id(scoped_id: Column | str) -> tuple[Column, Column]:
    """Split an ID built by :func:`make_scoped_id` into its scope and name."""
    parts = split(scoped_id, _SCOPE_SEPARATOR, 2)
    return parts[0], parts[1]
