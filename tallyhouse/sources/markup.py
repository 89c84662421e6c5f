"""Extract tables and links from saved HTML pages.

The pages are not well-formed XML, so Spark's XPath functions reject them. These helpers find the requested elements in
each page and return their raw values; validation, matching and cleaning are left to Spark.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Collection
from html import unescape
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import from_json, udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_CELL_TAGS = {"td", "th"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
# Maps each start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": {"tr", "caption", *_CELL_TAGS},
    **dict.fromkeys(_ROW_GROUP_TAGS, {"tr", "caption", *_CELL_TAGS, *_ROW_GROUP_TAGS}),
    **dict.fromkeys(("p", "div", "table"), {"p"}),
    "a": {"a"},
}
# A cell directly inside a row, or a row directly inside a table, has no element to close.
_EXPECTED_PARENT_TAGS = {"td": "tr", "th": "tr", "tr": "table"}

# Matches a comment, script, style sheet, declaration or tag, plus the text after it. The standard library's parser
# emits the same events but is several times slower, and this is the most expensive step in processing pages.
_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | (?i:script\b.*?(?:</script\s*>|\Z) | style\b.*?(?:</style\s*>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? | [!?/][^>]*+>? )
        ((?:[^<]++|<(?![a-zA-Z!?/]))*+)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ENTITY = re.compile(r"&#?\w+;")
# Captures the first eight significant digits of a numeric character reference. No valid code point needs that many.
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# With the default options, a string longer than 20 million characters would silently become null.
_JSON_PARSE_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric ones are truncated first, as Python rejects integers with thousands of digits."""
    return unescape(_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _parse(page: str) -> Element:
    """Parse a page into an element tree. A tag inside a table never closes an element outside that table."""
    builder, open_tags = TreeBuilder(), [""]
    root = builder.start("", {})

    def close_element(tags: Collection[str]) -> bool:
        for depth in range(len(open_tags) - 1, 0, -1):
            if open_tags[depth] in tags:
                while len(open_tags) > depth:
                    builder.end(open_tags.pop())
                return True
            if open_tags[depth] == "table":
                break
        return False

    for is_end_tag, tag, attributes, text in _TOKEN.findall(page):
        tag = tag.lower()
        if is_end_tag and open_tags[-1] == tag:
            builder.end(open_tags.pop())
        elif is_end_tag:
            close_element((tag,))
        elif tag:
            while (
                tag in _IMPLIED_END_TAGS
                and open_tags[-1] != _EXPECTED_PARENT_TAGS.get(tag)
                and close_element(_IMPLIED_END_TAGS[tag])
            ):
                pass
            if tag == "table" and open_tags[-1] in ("table", "tr", *_ROW_GROUP_TAGS):
                close_element(("table",))
            builder.start(tag, _parse_attributes(attributes) if attributes else {})
            if tag in _VOID_TAGS:
                builder.end(tag)
            else:
                open_tags.append(tag)
        if text:
            builder.data(_decode_entities(text) if "&" in text else text)
    while open_tags:
        builder.end(open_tags.pop())
    return root


def _parse_attributes(text: str) -> dict[str, str]:
    """Return each attribute's first value. Only complete entities are decoded, so ``&copy=1`` in a URL is preserved."""
    matches = reversed(_ATTRIBUTE.findall(text))
    return {
        name.lower(): _ENTITY.sub(
            lambda entity: _decode_entities(entity[0]), "".join(value)
        )
        for name, *value in matches
    }


def _get_text(element: Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def _get_cell_grid(table: Element) -> list[list[Element]]:
    rows = (
        row
        for child in table
        for row in (child if child.tag in _ROW_GROUP_TAGS else [child])
        if row.tag == "tr"
    )
    return [[cell for cell in row if cell.tag in _CELL_TAGS] for row in rows]


def _extract_table(table: Element) -> dict[str, Any]:
    grid = _get_cell_grid(table)
    span = grid[0][1].find(".//span") if grid and len(grid[0]) > 1 else None
    return {
        "title": None if span is None else _get_text(span).strip(),
        "rows": [[_get_text(cell).strip() for cell in row] for row in grid],
    }


def _extract_from_pages(
    html: Column | str, result_schema: str, extractor: Callable[[Element], Any]
) -> Column:
    """Apply ``extractor`` to each parsed page and return a column of type ``result_schema``.

    Pages are parsed one at a time, so Arrow offers no benefit. Without it, a worker receives batches of 100 pages
    instead of 10,000 and imports neither Arrow nor pandas. Each result is buffered as one JSON string, not per cell.
    """

    def extract_as_json(page: str | None) -> str | None:
        result = extractor(_parse(page or ""))
        return None if result is None else json.dumps(result, ensure_ascii=False)

    # Mark as nondeterministic, or Spark copies the UDF into a later filter and a second worker re-parses matching pages.
    extract_udf = udf(extract_as_json, useArrow=False).asNondeterministic()
    return from_json(extract_udf(html), result_schema, _JSON_PARSE_OPTIONS)


def extract_child_tables(html: Column | str, container_path: str) -> Column:
    """Extract the child tables of the first element at ElementTree path ``container_path``, or null if none matches.

    Each table has ``rows``, its trimmed cell text, and ``title``, the trimmed text of the first span in row 1, cell 2.
    """

    def extract_tables(root: Element) -> list[dict[str, Any]] | None:
        parent = root.find(container_path)
        return (
            None
            if parent is None
            else [_extract_table(table) for table in parent.findall("table")]
        )

    return _extract_from_pages(
        html, "array<struct<title string, rows array<array<string>>>>", extract_tables
    )


def anchors(html: Column | str, path: str, provided: str = ".") -> Column:
    """Extract ``text``, ``href`` and ``onclick`` from the elements at ``path``, if an element matches ``provided``."""

    def extract_links(root: Element) -> list[dict[str, Any]]:
        links = (
            [] if root.find(provided) is None else dict.fromkeys(root.iterfind(path))
        )
        return [
            {
                "text": _get_text(link),
                "href": link.get("href"),
                "onclick": link.get("onclick"),
            }
            for link in links
        ]

    return _extract_from_pages(
        html, "array<struct<text string, href string, onclick string>>", extract_links
    )
