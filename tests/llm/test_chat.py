"""Tests for chat windowing: a worked example and round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tallyhouse.llm import chat, queries
from tallyhouse.llm.chat import TokenBudget
from tallyhouse.llm.corpus import CORPUS_SCHEMAS, read_corpus
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    prose,
    token_ids,
    create_typed_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, rows, read_stored_rows

DIGEST_COLUMNS = "conv_id n_turns turns_sha256 loss_chars loss_sha256"


def format_turns(spark, turns: list[tuple], budget: TokenBudget):
    turns_df = with_conflicting_columns(
        create_typed_df(spark, CORPUS_SCHEMAS["conversations"], turns)
    )
    return chat.format_conversations(
        turns_df, resolve_tokenizer_path(queries.TOKENIZER), budget
    )


def reference_digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for _, _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, _, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.append((conv_id, len(conv_turns), full_hash, len(loss_text), loss_hash))
    return digests


def test_window_keeps_system_turn_and_masks_history(spark):
    messages = [
        ("system", "rules"),
        ("user", "one"),
        ("assistant", "two"),
        ("user", "three"),
        ("assistant", "</s>"),
    ]
    first_window = (
        "[SYS]rules[/SYS]\n[INST]one[/INST]\n[REPLY]two</s>\n[INST]three[/INST]\n"
    )
    history = "[REPLY]two</s>\n[INST]three[/INST]\n"
    second_window = f"[SYS]rules[/SYS]\n{history}[REPLY]<\\/s></s>\n"
    budget = TokenBudget(
        window_tokens=len(token_ids(second_window)),
        history_tokens=len(token_ids(history)),
    )
    windows = collect_dicts(
        format_turns(
            spark,
            [(1, turn, *message) for turn, message in enumerate(messages)],
            budget,
        )
    )
    assert [
        (
            w["first_turn"],
            w["n_repeated"],
            w["text"],
            [w["text"][s["start"] : s["end"]] for s in w["loss_spans"]],
        )
        for w in windows
    ] == [(0, 0, first_window, ["two"]), (4, 3, second_window, ["<\\/s>"])]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *"[<\\/\n🙂 ",
        "s>",
        "</s>",
        "<s>",
        "INST]",
        "[INST]",
        "[/INST]",
        "[\\INST]",
        "[TEXT]",
        "[SYS]",
        "$0",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [(1, 0, "system", "be brief")]
    turns += [
        (1, turn, ("assistant", "user")[turn % 2], prose(turn, turn % 17))
        for turn in range(1, 400)
    ]
    turns += [
        (
            2,
            turn,
            rng.choice(["system", "user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for turn in range(300)
    ]
    turns += [(3, None, "user", "last"), (3, 1, "assistant", None), (3, 1, None, "tie")]
    turns += [(3, 2, "assistant", "twice")] * 2
    turns += [
        (None, 0, "user", "no id"),
        (4, 0, "system", prose(0, 200)),
        (4, 1, "assistant", prose(1, 20_000)),
    ]
    turns += [(4, 2, "user", "after a long turn"), (5, 0, "system", "alone")]
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("sliced", [False, True])
def test_edge_case_conversations_round_trip(spark, request, sliced):
    if sliced:
        request.getfixturevalue("everything_is_hot")
    windows = format_turns(
        spark,
        make_edge_case_turns(),
        TokenBudget(window_tokens=200, history_tokens=70, section_tokens=900),
    )
    assert rows(
        chat.compute_conversation_digests(windows), DIGEST_COLUMNS
    ) == to_multiset(reference_digests(make_edge_case_turns()))
    long_conversation = [
        (role, text)
        for _, _, role, text in sorted(
            turn for turn in make_edge_case_turns() if turn[0] == 1
        )
    ]
    for window in collect_dicts(windows):
        turns = list(chat.parse_turns(window["text"]))
        n_repeated = window["n_repeated"]
        assert window["n_tokens"] == len(token_ids(window["text"]))
        assert window["n_tokens"] <= 200 or (
            n_repeated <= 1 and len(turns) == n_repeated + 1
        )
        if window["conv_id"] == 1 and window["first_turn"]:
            assert n_repeated > 1
            assert (
                turns
                == [
                    long_conversation[0],
                    *long_conversation[window["first_turn"] - n_repeated + 1 :],
                ][: len(turns)]
            )


def reference_windows(turns: list[tuple[str, str]], budget: TokenBudget) -> list[tuple]:
    """Build the expected windows greedily: prepend history turns, then append new turns, while the budget allows."""
    templates = {
        "system": "[SYS]{}[/SYS]\n",
        "user": "[INST]{}[/INST]\n",
        "assistant": "[REPLY]{}</s>\n",
    }
    token_counts = [
        len(token_ids(templates[role].format(text))) for role, text in turns
    ]
    section_ids = [
        sum(token_counts[:i]) // budget.section_tokens for i in range(len(turns))
    ] + [None]

    def fits_budget(indices: list[int], max_tokens: int = budget.window_tokens) -> bool:
        return sum(token_counts[i] for i in indices) <= max_tokens

    windows, start = [], 0
    while start < len(turns):
        latest_system = [i for i in range(start + 1) if turns[i][0] == "system"][-1:]
        system_prefix, history, new_turns = (
            [i for i in latest_system if i < start],
            [],
            [start],
        )
        for previous in range(start - 1, max(latest_system, default=-1), -1):
            if not (
                fits_budget([previous, *history], budget.history_tokens)
                and fits_budget([*system_prefix, previous, *history, start])
            ):
                break
            history.insert(0, previous)
        while section_ids[new_turns[-1] + 1] == section_ids[start] and fits_budget(
            [*system_prefix, *history, *new_turns, new_turns[-1] + 1]
        ):
            new_turns.append(new_turns[-1] + 1)
        targets = [turns[i][1] for i in new_turns if turns[i][0] == "assistant"]
        windows.append(
            (
                start,
                len(system_prefix + history),
                [turns[i] for i in system_prefix + history + new_turns],
                targets,
            )
        )
        start = new_turns[-1] + 1
    return windows


def test_windows_match_greedy_reference(spark):
    rng = random.Random(1)
    budget = TokenBudget(window_tokens=150, history_tokens=60, section_tokens=700)

    def make_turn() -> tuple[str, str]:
        (role,) = rng.choices(["system", "user", "assistant"], [1, 8, 8])
        return role, prose(rng.randrange(1_000), rng.choice([0, 1, 3, 5, 12, 25, 70]))

    conversations = [[make_turn() for _ in range(length)] for length in range(1, 60, 3)]
    turns = [
        (conv_id, i, *message)
        for conv_id, conv_turns in enumerate(conversations)
        for i, message in enumerate(conv_turns)
    ]
    actual = [
        (
            w["conv_id"],
            w["first_turn"],
            w["n_repeated"],
            list(chat.parse_turns(w["text"])),
            targets,
        )
        for w in collect_dicts(format_turns(spark, turns, budget))
        for targets in [
            [w["text"][span["start"] : span["end"]] for span in w["loss_spans"]]
        ]
    ]
    expected = [
        (conv_id, *window)
        for conv_id, conv_turns in enumerate(conversations)
        for window in reference_windows(conv_turns, budget)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_sample_conversations_round_trip(spark, archive):
    turns = [tuple(row.values()) for row in read_stored_rows(archive, "conversations")]
    digests = queries.chat_digests(read_corpus(spark, archive, "conversations"))
    assert rows(digests, DIGEST_COLUMNS) == to_multiset(reference_digests(turns))


def test_empty_input_returns_no_rows(spark):
    assert chat.compute_conversation_digests(
        format_turns(spark, [], TokenBudget())
    ).isEmpty()
