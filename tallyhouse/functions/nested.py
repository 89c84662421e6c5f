"""Read, update and remap nested struct fields by dotted path.

Paths are resolved against the schema when the plan is built, so each operation is a single projection and unused leaf
fields are pruned from the scan.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType, StructType


def _quote_path(parts: Sequence[str]) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _get_field_type(parent: DataType | None, name: str) -> DataType | None:
    return (
        parent[name].dataType
        if isinstance(parent, StructType) and name in parent.names
        else None
    )


def _get_path_type(df: DataFrame, parts: Sequence[str]) -> DataType | None:
    return functools.reduce(_get_field_type, parts, df.schema)


def get_path(df: DataFrame, path: str) -> Column:
    """Return the value at a dotted path, or null if a parent is null or the path is not in the schema."""
    parts = path.split(".")
    return (
        lit(None).cast("string")
        if _get_path_type(df, parts) is None
        else col(_quote_path(parts))
    )


def set_path(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Add or replace a leaf field. The parent struct must exist in the schema, and null parents stay null."""
    root, *subpath = parts = path.split(".")
    if not isinstance(_get_path_type(df, parts[:-1]), StructType):
        raise ValueError(
            f"Cannot set {path!r}: its parent is not a record of this table."
        )
    return df.withColumn(
        root,
        (
            col(_quote_path([root])).withField(_quote_path(subpath), value)
            if subpath
            else value
        ),
    )


def drop_path(df: DataFrame, path: str) -> DataFrame:
    """Drop a leaf field or struct, along with any parents left empty. A missing path is a no-op."""
    root, *subpath = parts = path.split(".")
    if _get_path_type(df, parts) is None:
        return df
    if not subpath:
        return df.drop(root)
    if len(_get_path_type(df, parts[:-1])) == 1:
        return drop_path(df, ".".join(parts[:-1]))
    return df.withColumn(
        root, col(_quote_path([root])).dropFields(_quote_path(subpath))
    )


def remap(
    df: DataFrame,
    path_mappings: Iterable[tuple[str, str]],
    template: Mapping[str, Any],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project each row into a new nested schema.

    ``template`` is a nested mapping whose leaves are default values. Each ``(source path, target path)`` pair
    overwrites its target, even with null, so later pairs take precedence. Columns in ``keep`` pass through unchanged.
    """
    for source, target in path_mappings:
        template = _set_leaf(template, target.split("."), get_path(df, source), target)
    return df.select(*keep, *_layout_to_columns(template))


def _set_leaf(
    layout: Any, parts: Sequence[str], value: Column, target: str
) -> dict[str, Any]:
    if not isinstance(layout, Mapping):
        raise ValueError(f"Cannot fill {target!r}: the template lacks its parent.")
    name, *subpath = parts
    return {
        **layout,
        name: _set_leaf(layout.get(name), subpath, value, target) if subpath else value,
    }


def _layout_to_columns(layout: Mapping[str, Any]) -> list[Column]:
    return [_node_to_column(node).alias(name) for name, node in layout.items()]


def _node_to_column(node: Any) -> Column:
    if isinstance(node, Mapping):
        return struct(*_layout_to_columns(node))
    return lit(None).cast("string") if node is None else lit(node)
