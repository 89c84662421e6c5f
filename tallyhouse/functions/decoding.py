"""Decode binary file contents to text and detect encoding errors."""

from __future__ import annotations

import codecs
import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    substr,
    try_validate_utf8,
    when,
)

from tallyhouse.functions.charsets import page_codec
from tallyhouse.functions.portions import map_documents

UTF_8 = "utf-8"
BOM = "\N{BYTE ORDER MARK}"
BAD_ENCODING = "bad_encoding"


def decode_files(
    files: DataFrame, encoding: str = UTF_8, *, html: bool = False
) -> DataFrame:
    """Replace the binary ``content`` column with the decoded ``body`` and an ``undecodable`` column.

    ``undecodable`` is null when decoding succeeds. If a file has invalid bytes or its text cannot be stored as UTF-8,
    it holds the full raw content and ``body`` is only a lossy approximation. With ``html``, a page's declared encoding
    (see :mod:`tallyhouse.functions.charsets`) overrides ``encoding``.
    """

    def transcode_to_utf_8(content: bytes) -> bytes | None:
        try:
            return content.decode((html and page_codec(content)) or encoding).encode()
        except UnicodeError:
            return None

    content = col("content")
    is_plain_utf_8 = codecs.lookup(encoding).name == UTF_8 and not html
    text = (
        try_validate_utf8(content.cast("string"))
        if is_plain_utf_8
        else map_documents(content, transcode_to_utf_8, pa.string())
    )
    columns = {
        "body": coalesce("body", make_valid_utf8(content.cast("string"))),
        "undecodable": when(isnull("body"), content),
    }
    return files.withColumn("body", text).withColumns(columns).drop("content")


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark that some programs write."""
    return when(text.startswith(BOM), substr(text, lit(2))).otherwise(text)


@functools.cache
def extends_ascii(encoding: str) -> bool:
    """Check that bytes below "0", including quotes, commas and line terminators, always have their ASCII meaning.

    This is false for stateful encodings that switch between character sets, such as ISO-2022-JP.
    """
    encoded_non_ascii = "".join(map(chr, range(0x80, 0xD800))).encode(
        encoding, "ignore"
    )
    return b'",\n'.decode(encoding, "replace") == '",\n' and all(
        byte >= ord("0") for byte in encoded_non_ascii
    )


def column_or_default(rows: DataFrame, name: str, default: Column) -> Column:
    """Return the column ``name`` if it exists in ``rows``, otherwise ``default`` aliased to that name."""
    return (col(name) if name in rows.columns else default).alias(name)


def undecodable(files: DataFrame) -> Column:
    """Return the ``undecodable`` column, defaulting to null for files that were supplied as text."""
    return column_or_default(files, "undecodable", lit(None).cast("binary"))
