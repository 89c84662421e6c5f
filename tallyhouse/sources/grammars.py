"""Find record boundaries in a block of bytes from the middle of a file, without reading the preceding data.

The preceding data affects only the nesting depth and which of a few parser states applies, such as being inside quotes.
A grammar scans the block once per possible start state by prepending a short prefix (*lead*) that ends in that state.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Code unit dtypes for ASCII-compatible encodings, UTF-16LE and UTF-16BE.
BYTE, LITTLE_ENDIAN, BIG_ENDIAN = map(np.dtype, ("u1", "<u2", ">u2"))

_QUOTE, _COMMA, _LINE_FEED = b'",\n'
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_IS_JSON_DELIMITER = np.array([byte in b'"[]{},' for byte in range(256)])


class BlockTrace(NamedTuple):
    """The result of scanning a block from one start state. Depths and split offsets are relative to the block start."""

    exit: int
    is_open: bool
    """Whether the block ends inside quotes."""
    first_cut: int | None
    last_cut: int | None
    cut_depth: int = 0
    depth: int = 0

    def in_bytes(self, unit_size: int, offset: int) -> BlockTrace:
        """Convert the split offsets from code units of ``unit_size`` bytes to bytes, shifted by ``offset``."""
        first, last = (
            None if split is None else offset + split * unit_size
            for split in (self.first_cut, self.last_cut)
        )
        return self._replace(first_cut=first, last_cut=last)


TRACES_TYPE = pa.list_(
    pa.struct(
        {
            name: pa.bool_() if name == "is_open" else pa.int32()
            for name in BlockTrace._fields
        }
    )
)


class Grammar(NamedTuple):
    """Rules for finding record boundaries in a file format."""

    leads: tuple[bytes, ...]
    """One prefix per parser state. The first is for the state at the start of a file."""
    trace: Callable[[bytes, bytes], BlockTrace]
    record_depth: int
    """The nesting depth at which a split point is a record boundary."""
    separator: str
    """A character that appears in nearly every record."""
    unit: np.dtype = BYTE
    """The encoding's code unit dtype. Blocks must start on a code unit boundary."""
    mark: bytes = b""
    """The encoding's byte order mark (BOM). A file's first block must not end inside it."""

    def traces(self, block: bytes) -> list[BlockTrace]:
        """Scan the block from each start state. If it begins with the BOM, also scan it as a file's first block."""
        traces = self._traces(block, self.leads, 0)
        if self.mark and block.startswith(self.mark):
            traces += self._traces(
                block.removeprefix(self.mark), self.leads[:1], len(self.mark)
            )
        return traces

    def _traces(
        self, block: bytes, leads: tuple[bytes, ...], offset: int
    ) -> list[BlockTrace]:
        if (unit_size := self.unit.itemsize) > 1:
            # Only ASCII affects parsing, so each code unit, even a truncated final one, can be reduced to one byte.
            code_units = np.frombuffer(
                block + b"\xff" * (-len(block) % unit_size), self.unit
            )
            block = np.minimum(code_units, 0xFF).astype(BYTE).tobytes()
        return [self.trace(lead, block).in_bytes(unit_size, offset) for lead in leads]


def _first_and_last_split(split_offsets: np.ndarray) -> tuple[int | None, int | None]:
    return (
        (int(split_offsets[0]), int(split_offsets[-1]))
        if len(split_offsets)
        else (None, None)
    )


def _trace_csv(lead: bytes, block: bytes) -> BlockTrace:
    """Scan a CSV block for split points after unquoted line endings.

    A quote opens a quoted field in state 0, is a literal in state 1, and closes the field in state 2.
    """
    data = np.frombuffer(lead + block, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    run_offsets = quote_offsets[run_indices]
    is_odd = np.diff(run_indices, append=len(quote_offsets)) % 2 == 1
    follows_separator = np.isin(data[run_offsets - 1], (_COMMA, _LINE_FEED))
    # An even-length run of quotes has no effect. An odd-length run toggles quoting after a separator, and can only
    # close a quoted field anywhere else.
    toggles = np.cumsum(is_odd & follows_separator)
    toggles -= np.maximum.accumulate(np.where(is_odd & ~follows_separator, toggles, 0))
    in_quotes = np.append(False, toggles % 2 == 1)

    line_ends = np.flatnonzero(data == _LINE_FEED)
    split_offsets = (
        line_ends[~in_quotes[np.searchsorted(run_offsets, line_ends)]] + 1 - len(lead)
    )
    just_closed = data[-1] == _QUOTE and (in_quotes[-2] or follows_separator[-1])
    state = (
        2
        if in_quotes[-1]
        else 0 if just_closed or data[-1] in (_COMMA, _LINE_FEED) else 1
    )
    return BlockTrace(state, state == 2, *_first_and_last_split(split_offsets))


def _trace_json(lead: bytes, block: bytes) -> BlockTrace:
    """Scan a JSON block for split points before the least deeply nested commas.

    State 0 is outside a string, 1 is inside a string, and 2 is after an escaping backslash in a string.
    """
    text = (lead + block).replace(rb"\\", b"__").replace(rb"\"", b"__")
    data = np.frombuffer(text, np.uint8)
    offsets = np.flatnonzero(_IS_JSON_DELIMITER[data])
    delimiters = data[offsets]
    in_string = np.cumsum(delimiters == _QUOTE) % 2 == 1
    depth_deltas = np.where(in_string, 0, _DEPTH_DELTAS[delimiters])

    commas = np.flatnonzero((delimiters == _COMMA) & ~in_string)
    depths = np.cumsum(depth_deltas)[commas]
    min_depth = int(depths.min()) if len(commas) else 0
    state = 1 + text.endswith(b"\\") if in_string[-1:].any() else 0
    return BlockTrace(
        state,
        state > 0,
        *_first_and_last_split(offsets[commas[depths == min_depth]] - len(lead)),
        min_depth,
        int(depth_deltas.sum()),
    )


CSV = Grammar((b",", b"x", b',"x'), _trace_csv, record_depth=0, separator="\n")
JSON_ARRAY = Grammar((b"", b'"', b'"\\'), _trace_json, record_depth=1, separator="}")
