"""Format conversations as training windows that fit a token budget.

Window boundaries are computed from prefix sums of token counts and always fall between turns. Each window repeats the
active system turn and a limited history, and the loss mask covers only its new assistant turns.

The chat template renders turns in order, each followed by a newline::

    [SYS]...[/SYS]    [INST]...[/INST]    [REPLY]...</s>    [ROLE]any other role[TEXT]...[/TEXT]

Control tokens in the input, including ones that already look escaped, get a backslash after their first character.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import chunk_texts
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tokenizing import CHUNK_BYTES, broadcast_encoder
from tallyhouse.operators.ordered import (
    forward_fill,
    row_number,
    running_sum,
    scan_groups,
)

# Opening and closing control tokens for each role.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]\n"),
    "user": ("[INST]", "[/INST]\n"),
    "assistant": ("[REPLY]", "</s>\n"),
}
_CONTROL_TOKEN_SUFFIX = r"/?(?:s>|(?:SYS|INST|REPLY|ROLE|TEXT)\])"
_CONTROL_TOKEN = re.compile(rf"([<\[]{_CONTROL_TOKEN_SUFFIX})")
_ESCAPE = re.compile(rf"(?<=[<\[])\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})")

_ROWS_PER_BATCH = 256
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int64(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for training windows."""

    window_tokens: int = 2_048
    history_tokens: int = 512
    section_tokens: int = 131_072
    """Conversations are processed in sections of this size. Each section starts a new window."""


def format_conversations(
    turns: DataFrame, tokenizer_path: str, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window's ``text`` starts with ``n_repeated`` context turns from earlier windows, followed by new turns starting at
    the zero-based index ``first_turn``. ``loss_spans`` holds the code point ranges of the new assistant texts. Turns
    are never split: one that does not fit alongside the system turn gets its own window, with ``n_tokens`` over budget.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces no rows.
    """
    if budget.history_tokens > budget.section_tokens:
        raise ValueError("The history must fit into a section.")
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = (
            np.diff(encoder.value.encode(chunk)[1])
            for chunk in chunk_texts(texts, CHUNK_BYTES)
        )
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    def build_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                window
                for section in _rows(batches)
                for window in _split_into_windows(section, budget)
            ),
            _WINDOW_SCHEMA,
        )

    role = coalesce(col("role"), lit("")).alias("role")
    sort_columns = (
        isnull("turn").alias("unnumbered"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    filled_turns = turns.select(col("conv_id").cast("long"), *sort_columns)
    rendered = _render_turn(col("role"), col("text"))
    turn = struct("role", "tokens", rendered.alias("piece"))
    numbered_turns = scan_groups(
        filled_turns.withColumn("tokens", arrow_udf(count_tokens, "long")(rendered)),
        ["conv_id"],
        filled_turns.columns[1:],
        place=row_number(),
        reached=running_sum(col("tokens")),
        system=forward_fill(when(col("role") == "system", turn)),
    )
    # Turns near the end of a section are also copied into the next section as history.
    own_section = expr(f"(reached - tokens) DIV {budget.section_tokens}")
    last_section = expr(
        f"(reached - tokens + {budget.history_tokens}) DIV {budget.section_tokens}"
    )
    entry = struct(
        "place",
        (col("section") > own_section).alias("lent"),
        "role",
        "tokens",
        rendered.alias("piece"),
    )
    by_section = numbered_turns.withColumn(
        "section", explode(sequence(own_section, last_section))
    ).groupBy("conv_id", "section")
    sorted_turns = sort_array(collect_list(entry))
    sections = by_section.agg(
        sorted_turns.alias("turns"), min_by("system", "place").alias("system")
    )
    return sections.mapInArrow(build_windows, from_arrow_schema(_WINDOW_SCHEMA))


def parse_turns(window_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a window."""
    roles = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
    parts = iter(_CONTROL_TOKEN.split(window_text)[1:])
    for opening in parts:
        role = roles.get(opening)
        if role is None:
            role, _ = map(unescape, islice(parts, 2))
        text, _, _ = islice(parts, 3)
        yield role, unescape(text)


def unescape(text: str) -> str:
    """Reverse the chat template's escaping of control tokens."""
    return _ESCAPE.sub("", text)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Re-parse windows into per-conversation digests for verifying that nothing was lost or trained on twice.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text in the loss spans. Windows are hashed incrementally to avoid holding them all in memory.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _digest_conversation(*group)
                for group in groupby(_rows(batches), itemgetter("conv_id"))
            ),
            _DIGEST_SCHEMA,
        )

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _render_turn(role: Column, text: Column) -> Column:
    def escape(value: Column) -> Column:
        return regexp_replace(value, rf"[<\[](?=\\*+{_CONTROL_TOKEN_SUFFIX})", r"$0\\")

    opening, closing = concat(lit("[ROLE]"), escape(role), lit("[TEXT]")), lit(
        "[/TEXT]\n"
    )
    for name, delimiters in _ROLE_DELIMITERS.items():
        opening, closing = (
            when(role == name, delimiter).otherwise(fallback)
            for delimiter, fallback in zip(delimiters, (opening, closing))
        )
    return concat(opening, escape(text), closing)


def _split_into_windows(section: dict, budget: TokenBudget) -> Iterator[dict]:
    turns = section["turns"]
    token_offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    system_turns = [
        (-1, section["system"]),
        *((i, turn) for i, turn in enumerate(turns) if turn["role"] == "system"),
    ]
    first_new = sum(turn["lent"] for turn in turns)
    while first_new < len(turns):
        system_index, system_turn = system_turns[
            bisect_right(system_turns, first_new, key=itemgetter(0)) - 1
        ]
        system_prefix = (
            [system_turn] if system_turn and system_index < first_new else []
        )
        available_tokens = budget.window_tokens - sum(
            turn["tokens"] for turn in system_prefix
        )
        history_tokens = min(
            budget.history_tokens, available_tokens - turns[first_new]["tokens"]
        )
        start = min(
            first_new,
            max(
                system_index + 1,
                bisect_left(token_offsets, token_offsets[first_new] - history_tokens),
            ),
        )
        end = max(
            first_new + 1,
            bisect_right(token_offsets, token_offsets[start] + available_tokens) - 1,
        )
        yield _build_window(
            section["conv_id"],
            system_prefix + turns[start:first_new],
            turns[first_new:end],
        )
        first_new = end


def _build_window(
    conv_id: int | None, context_turns: list[dict], new_turns: list[dict]
) -> dict:
    opening, closing = _ROLE_DELIMITERS["assistant"]
    starts = accumulate(
        (len(turn["piece"]) for turn in new_turns),
        initial=sum(len(turn["piece"]) for turn in context_turns),
    )
    return {
        "conv_id": conv_id,
        "first_turn": new_turns[0]["place"] - 1,
        "n_repeated": len(context_turns),
        "n_tokens": sum(turn["tokens"] for turn in context_turns + new_turns),
        "text": "".join(turn["piece"] for turn in context_turns + new_turns),
        "loss_spans": [
            {
                "start": start + len(opening),
                "end": start + len(turn["piece"]) - len(closing),
            }
            for turn, start in zip(new_turns, starts)
            if turn["role"] == "assistant"
        ],
    }


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
