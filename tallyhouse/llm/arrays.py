"""Spark expressions for prefix scans, lookups and substrings that scale to very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    concat,
    element_at,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sqrt,
    when,
)

from tallyhouse.functions.arrays import bind_once

_BLOCK_BITS = 8


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial zero followed by the cumulative results of ``combine`` over an integer array.

    Appending to an array copies it, so the results are accumulated in blocks of about sqrt(n) elements.
    """

    def get_last(acc: Column) -> Column:
        return element_at(acc, -1)

    def scan_element(acc: Column, number: Column) -> Column:
        return concat(acc, array(combine(get_last(acc), number)))

    def scan_array(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1

        def scan_block(acc: Column, start: Column) -> Column:
            block_results = aggregate(
                F.slice(values, start, block_size), array(get_last(acc)), scan_element
            )
            return concat(acc, F.slice(block_results, 2, block_size))

        return aggregate(
            sequence(lit(1), size(values) + 1, block_size), array(lit(0)), scan_block
        )

    return bind_once(numbers, scan_array)


def binary_search_lookup(entries: Column, key: Column) -> Column:
    """Binary-search sorted, non-empty ``entries`` for ``key`` and return its ``value``, or null if not found."""

    def advance_index(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(get(entries, candidate)["key"] <= key, candidate).otherwise(index)

    bits = sequence(ceil(log2(size(entries))).cast("int"), lit(0))
    return aggregate(
        bits,
        lit(0),
        advance_index,
        lambda i: when(entries[i]["key"] == key, entries[i]["value"]),
    )


def split_text_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks of code points, since Spark needs a linear scan to index into a string."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}+"), 0)


def slice_text_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract the zero-based code point range ``[start, end)`` from the output of :func:`split_text_blocks`."""
    first_block = shiftright(start, _BLOCK_BITS)
    last_block = shiftright(greatest(start, end), _BLOCK_BITS)
    joined_text = array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return joined_text.substr(
        start - shiftleft(first_block, _BLOCK_BITS) + 1, end - start
    )
