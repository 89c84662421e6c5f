"""Extract keys and partition values from file paths."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    forall,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    translate,
    try_url_decode,
    when,
)

# Maximum name length on common file systems, and maximum path length on object stores.
MAX_NAME_BYTES, MAX_PATH_BYTES = 255, 1_024

# Spark's placeholder for a null partition value, and the characters it escapes in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""")
_NUMBER_PAD_WIDTH = 20


def file_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), r"\.[^.]*\z", "")


def ancestor_folder_name(path: Column | str, levels: int) -> Column:
    """Return the name of the folder ``levels`` above the file (1 is its parent), or null if the path is too short."""
    subpath = substring_index(path, "/", -levels)
    from_ancestor = substring_index(path, "/", -levels - 1)
    return when(from_ancestor != subpath, substring_index(from_ancestor, "/", 1))


def folder_depth(path: Column | str) -> Column:
    """Return the number of folders in a path."""
    return size(split(path, "/")) - 1


def extract_period_columns(path: Column | str) -> list[Column]:
    """Extract the ``year`` and ``period`` columns from the last two folders of a path."""
    return [
        ancestor_folder_name(path, 2).alias("year"),
        ancestor_folder_name(path, 1).alias("period"),
    ]


def filing_type(path: Column | str) -> Column:
    """Derive the filing type from an export's file name, e.g. ``contrib`` from ``Contrib2.txt``."""
    return lower(translate(substring_index(file_name(path), ".", 1), "0123456789", ""))


def rebase_folder(path: Column | str, zone: str) -> Column:
    """Return a file's folder path with its first component replaced by ``zone``."""
    parts = split(path, "/")
    return concat_ws(
        "/", lit(zone), F.slice(parts, 2, greatest(size(parts) - 2, lit(0)))
    )


def is_safe_name(name: Column, max_bytes: int = MAX_NAME_BYTES) -> Column:
    """Check that ``name`` can be used unchanged as a file or folder name."""
    return (
        ~name.isin("", ".", "..")
        & (octet_length(name) <= max_bytes)
        & ~name.rlike(r"[/\x00-\x1F\x7F]")
    )


def is_safe_path(path: Column | str) -> Column:
    """Check that a relative path fits the length limit and contains only safe names, preventing path traversal."""
    return (octet_length(path) <= MAX_PATH_BYTES) & forall(
        split(path, "/"), lambda name: is_safe_name(name)
    )


def natural_sort_key(path: Column | str) -> Column:
    """Build a key that sorts numbers in paths numerically, so ``part-99999`` comes before ``part-100000``."""
    padded = regexp_replace(path, "[0-9]+", "0" * _NUMBER_PAD_WIDTH + "$0")
    return regexp_replace(padded, f"(?<![0-9])0+(?=[0-9]{{{_NUMBER_PAD_WIDTH}}})", "")


def percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs. A path with malformed escapes is returned unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def partition_folder(name: str, value: str | None) -> str:
    """Return the Hive-style folder name that Spark uses for a partition."""
    return f"{name}={_CHARS_TO_ESCAPE.sub(lambda match: f'%{ord(match[0]):02X}', value) if value else NULL_PARTITION}"


def partition_value(path: str, name: str, partition_by: Sequence[str]) -> Column:
    """Extract one ``partition_by`` column from a path such as ``year=2014/period=3/a.csv`` or ``2014/3.csv``."""
    levels = len(partition_by) - 1 - partition_by.index(name)
    hive_pattern = rf"(?:\A|/){name}=([^/]*)/"
    positional_value = (
        ancestor_folder_name(path, levels)
        if levels
        else substring_index(file_name(path), ".", 1)
    )
    hive_value = nullif(
        percent_decode(regexp_extract(path, hive_pattern, 1)), lit(NULL_PARTITION)
    )
    return (
        when(col(path).rlike(hive_pattern), hive_value)
        .otherwise(positional_value)
        .alias(name)
    )
