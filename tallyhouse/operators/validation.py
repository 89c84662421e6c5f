"""Validate a table against multiple rules in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.formats import has_format
from tallyhouse.functions.nested import get_path


class Check(NamedTuple):
    """A validation rule for one field. A row violates it when ``fails`` is true; null counts as passing."""

    field: str
    value: Column
    rule: str
    fails: Column


def findings(checks: Iterable[Check]) -> Column:
    """Build an array of ``(field, value, rule)`` structs for the checks that a row violates."""
    return array_compact(
        array(*(when(check.fails, _violation_struct(check)) for check in checks))
    )


def _violation_struct(check: Check) -> Column:
    return struct(
        lit(check.field).alias("field"),
        check.value.cast("string").alias("value"),
        lit(check.rule).alias("rule"),
    )


def fails_any(checks: Iterable[Check]) -> Column:
    """Return whether a row violates at least one check. The result is never null."""
    failed = lit(False)
    for check in checks:
        failed |= check.fails
    return coalesce(failed, lit(False))


def violations(
    df: DataFrame, keys: Sequence[Column | str], checks: Sequence[Check]
) -> DataFrame:
    """Return one row of ``keys``, ``field``, ``value`` and ``rule`` per input row and failed check."""
    return df.filter(fails_any(checks)).select(*keys, inline(findings(checks)))


def find_format_violations(
    df: DataFrame, keys: Sequence[str], record_col: str, rules: Mapping[str, str]
) -> DataFrame:
    """Validate leaf fields of the nested column ``record_col``; ``rules`` maps each dotted path to a format name.

    Null fields and fields under a null parent are skipped.
    """
    values = {path: get_path(df, f"{record_col}.{path}") for path in rules}
    checks = [
        Check(path, values[path], rule, ~has_format(values[path], rule))
        for path, rule in rules.items()
    ]
    return violations(df, keys, checks)
