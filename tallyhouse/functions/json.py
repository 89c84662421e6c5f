"""Strict JSON parsing of whole documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    lit,
    map_keys,
    when,
    xxhash64,
)

from tallyhouse.functions.arrays import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strict(body: Column | str, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null on truncated input, a schema mismatch or trailing content.

    ``from_json`` alone returns partial results and stops after the first value. To detect this, the document is wrapped
    as the first entry of a map whose only other key must be a trailing sentinel. The sentinel is the document's own
    hash, so the document cannot spoof it.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit('{"entries":{"":'), body, lit(',"'), sentinel, lit('":null}}'))

    def unwrap_document(wrapper: Column) -> Column:
        is_complete = wrapper["damage"].isNull() & (
            map_keys(wrapper["entries"]) == array(lit(""), sentinel)
        )
        return when(is_complete, wrapper["entries"][""])

    return bind_once(
        from_json(
            wrapped,
            f"entries map<string, {data_type}>, damage string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_document,
    )


def parse_json_records(body: Column | str, record_type: str) -> Column:
    """Parse a complete JSON array of objects, returning null for any other input."""
    parsed = parse_json_strict(body, f"array<{record_type}>")
    return bind_once(
        parsed,
        lambda records: when(
            forall(records, lambda record: record.isNotNull()), records
        ),
    )
