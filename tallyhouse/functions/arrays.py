"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, transform


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return array(*map(lit, values)).cast("array<string>")


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches ``predicate``, or null if there is none."""
    return get(F.filter(items, predicate), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often ``func`` references it."""
    return transform(array(value), func)[0]
