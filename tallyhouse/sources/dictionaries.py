"""Parse the data dictionary (``readme.txt``) included with each period of a bulk delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tallyhouse.functions import paths
from tallyhouse.functions.text import null_if_empty
from tallyhouse.schemas import PERIOD_KEY

DICTIONARY_NAME = "readme.txt"
DICTIONARY_KEY = ("site", *PERIOD_KEY)

# Maps the SQL types declared in data dictionaries to pandas dtypes.
DTYPES = {"VARCHAR": "object", "INT": "int64", "MONEY": "float64"}

_HEADER_LINES_PATTERN = r"\A(?:[^\n]*+\n?){2}"
_TRIM_PATTERN = r"(?Udm)^[\s&&[^\n]]++|(?<!\s)[\s&&[^\n]]++$"
# Matches a title, a dashed underline, and all following lines up to the next blank line.
_TABLE_PATTERN = r"(?dm)^(?:(.*+)\n)??-++$((?:\n.++)*+)"
_FIELD_PATTERN = rf"(?U)\A([A-Z0-9]++)\s++({'|'.join(DTYPES)})"


def parse_dictionary_fields(files: DataFrame) -> DataFrame:
    """Parse each data dictionary at ``<site>/<year>/<period>/readme.txt`` into one row per field line.

    Tables and fields are numbered from 1. A line that does not match a name followed by a known type is still
    numbered, and its text is returned in ``bad_line``.
    """
    is_dictionary = (paths.file_name("file_path") == DICTIONARY_NAME) & (
        paths.folder_depth("file_path") == 3
    )
    text = regexp_replace(
        regexp_replace("body", _HEADER_LINES_PATTERN, ""), _TRIM_PATTERN, ""
    )
    tables = files.where(is_dictionary).select(
        paths.ancestor_folder_name("file_path", 3).alias("site"),
        *paths.extract_period_columns("file_path"),
        posexplode(regexp_extract_all(text, lit(_TABLE_PATTERN), 0)).alias(
            "table_index", "table"
        ),
    )
    with_titles = tables.withColumn("title", regexp_extract("table", _TABLE_PATTERN, 1))
    field_lines = regexp_extract_all(
        regexp_extract("table", _TABLE_PATTERN, 2), lit(r"[^\n]+"), 0
    )
    lines = with_titles.select(
        *DICTIONARY_KEY,
        "table_index",
        "title",
        posexplode(field_lines).alias("field_index", "line"),
    )

    name, sql_type = (
        null_if_empty(regexp_extract("line", _FIELD_PATTERN, group)) for group in (1, 2)
    )
    dtype_map = create_map(
        *(lit(type_name) for pair in DTYPES.items() for type_name in pair)
    )
    return lines.select(
        *DICTIONARY_KEY,
        (col("table_index") + 1).alias("table_no"),
        (col("field_index") + 1).alias("field_no"),
        "title",
        name.alias("name"),
        sql_type.alias("sql_type"),
        dtype_map[sql_type].alias("dtype"),
        when(name.isNull(), col("line")).alias("bad_line"),
    )
