"""Tests for PII detection against reference regexes, and disclosure against worked examples and brute-force scoring.

All names, addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm import pii, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import (
    to_multiset,
    collect_dicts,
    get_final_plan,
    find_components,
    measured,
    rows,
    read_stored_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..-+ ()_a1🙂\n",
        "a@b.c",
        "192.0.2.",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 555 ",
        "0000",
    ]
    records = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for i in range(1_000, 2_500)
    ]
    records += [
        *make_edge_case_documents(),
        (1, "a@b.c_d@e.f"),
        (2, "7 " * 30_000),
        (3, "x@y" + ".z" * 30_000),
    ]
    records += [(4, " é ".join(f"192.0.2.{i % 300}" for i in range(700)))]
    actual = collect_dicts(pii.find_personal_data(documents(spark, records)))
    entities = [
        (
            row["doc_id"],
            [
                (s["kind"], s["start"], s["end"])
                for s in row["spans"]
                if s["kind"] in pii.ENTITY_KINDS
            ],
        )
        for row in actual
    ]
    assert {kind for _, spans in entities for kind, _, _ in spans} == set(
        REFERENCE_DETECTORS
    )
    assert to_multiset(entities) == to_multiset(
        (doc_id, plain_spans(text)) for doc_id, text in records
    )


def test_terms_are_redacted_by_disclosure_score(spark):
    # The address is in 8 of 1,000 documents. "Quillon" is in only those and scores 1. "Marsh" is in one more:
    # 1 - log(9/8) / log(1000/8) = 0.976. "fencing" is in 8 more: 0.856. "Vex" is in two documents, one with another
    # address: 1 - log(2) / log(1000) = 0.9, but that score is based on a single context.
    days = "one two three four five six seven eight".split()
    records = [
        (i, f"ask Quillon Marsh {day} qm@example.org fencing")
        for i, day in enumerate(days)
    ]
    records += [
        (10, "ask MARSH, not marshal"),
        (11, "ask Vex 192.0.2.1"),
        (12, "ask Vex"),
        (13, None),
        (14, ""),
    ]
    records += [(15, f"remote{' one' * 25} +4111 1111 1117 ask")]
    records += [(20 + i, "fencing") for i in range(8)]
    records += [(100 + i, f"ask {' '.join(days)}") for i in range(1_000 - len(records))]
    sanitised = pii.sanitise(
        documents(spark, records), pii.DisclosureConfig(generalise_from=0.88)
    )

    expected = dict(records) | {
        i: f"ask [removed] [name] {day} [email] fencing" for i, day in enumerate(days)
    }
    expected |= {
        10: "ask [name], not marshal",
        11: "ask [name] [ip]",
        15: f"remote{' one' * 25} [phone][card] ask",
    }
    assert sanitised.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(sanitised, "doc_id text findings") == to_multiset(
        (*pair, "mine") for pair in expected.items()
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(sanitised))


FILLER = " and so on" * 12


def sanitise_in_corpus(spark, texts: list[str]) -> list[str]:
    background_texts = [f"dear{FILLER} {' '.join(f'n{i}' for i in range(20))}"] * (
        1_000 - len(texts)
    )
    sanitised = collect_dicts(
        pii.sanitise(documents(spark, enumerate([*texts, *background_texts]))).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in sanitised[len(texts) :]] == background_texts
    return [row["text"] for row in sanitised[: len(texts)]]


def test_term_always_distant_from_recurring_entity_is_redacted(spark):
    letters = [f"dear Quillon Marsh n{i}{FILLER} qm@example.org" for i in range(20)]
    expected = [f"dear [removed] [name] n{i}{FILLER} [email]" for i in range(20)]
    assert sanitise_in_corpus(spark, [*letters, "dear MARSH"]) == [
        *expected,
        "dear [name]",
    ]


def test_distant_term_counts_as_cooccurrence_with_entity(spark):
    # The address is in two distinct texts. "Vex" appears near it once; the unrelated rare word "zither" never does.
    letters = ["dear Vex v@example.org", *[f"zither Vex{FILLER} v@example.org"] * 6]
    expected = ["dear [removed] [email]", *[f"zither [removed]{FILLER} [email]"] * 6]
    assert sanitise_in_corpus(spark, letters) == expected


def test_redacts_recurring_name_but_preserves_near_duplicate_article(spark):
    letters = [f"Quillon n{i}{FILLER} qm@example.org" for i in range(4)]
    article = " ".join(f"rare{i}" for i in range(100))
    near_duplicates = [f"n{i} {article}{FILLER} press@example.org" for i in range(5)]
    expected = [
        re.sub(r"\S+@\S+", "[email]", text).replace("Quillon", "[name]")
        for text in letters + near_duplicates
    ]
    assert sanitise_in_corpus(spark, letters + near_duplicates) == expected


def reference_added_spans(
    texts: list[str], config: pii.DisclosureConfig
) -> list[list[tuple]]:
    """Return the term spans to redact by scoring all term-entity pairs, grouping near-duplicates by shingle overlap."""
    words = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    entity_spans = list(map(plain_spans, texts))
    shingles = {
        i: set(zip(*([word[0] for word in words[i][n:]] for n in range(5))))
        for i in range(len(texts))
    }
    pairs = itertools.combinations((i for i in shingles if entity_spans[i]), 2)
    near_duplicates = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    context_by_doc, term_contexts, entity_contexts, nearby_pairs = (
        find_components(near_duplicates, shingles),
        defaultdict(set),
        defaultdict(set),
        set(),
    )
    for doc_id, text in enumerate(texts):
        for word in words[doc_id]:
            term_contexts[word[0].lower()].add(context_by_doc[doc_id])
        for _, start, end in entity_spans[doc_id]:
            entity_contexts[text[start:end]].add(context_by_doc[doc_id])
            windows = range(start - config.near_chars, start + 1), range(
                end, end + config.near_chars + 1
            )
            nearby_words = (
                word
                for word in words[doc_id]
                for window in windows
                if word.start() in window and word.end() in window
            )
            nearby_pairs |= {
                (text[start:end], word[0].lower()) for word in nearby_words
            }
    n_contexts = len(set(context_by_doc.values()))

    def score_disclosure(term: str, entity: str, doc_id: int) -> float:
        cooccurrences = len(term_contexts[term] & entity_contexts[entity])
        adjusted_count = cooccurrences + config.near_meetings * (
            (entity, term) in nearby_pairs
            and context_by_doc[doc_id] in entity_contexts[entity]
        )
        information = cooccurrences and 1 - math.log(
            len(term_contexts[term]) / cooccurrences
        ) / math.log(n_contexts / len(entity_contexts[entity]))
        return information * (1 - config.coincidence**adjusted_count)

    def iter_term_spans(doc_id: int):
        for word in words[doc_id]:
            max_score = max(
                score_disclosure(word[0].lower(), entity, doc_id)
                for entity in entity_contexts
            )
            if max_score >= config.generalise_from and not any(
                a < word.end() and word.start() < b for _, a, b in entity_spans[doc_id]
            ):
                yield (
                    pii.REMOVED if max_score >= config.remove_from else pii.GENERALISED
                ), *word.span()

    return [list(iter_term_spans(doc_id)) for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "rule",
    [pii.DisclosureConfig(), pii.DisclosureConfig(0.7, 0.9, 0.4, 25, 2, tile_size=2)],
)
def test_term_spans_match_brute_force_scoring(spark, rule):
    rng, texts = random.Random(rule.near_chars), []
    for seed in range(400):
        words = prose(seed % 7, 200).split() + [
            f"stray{rng.randrange(300)}" for _ in range(3)
        ]
        for person in rng.sample(range(40), rng.choice([0, 0, 0, 1, 1, 3])):
            probabilities = {
                f"p{person}@example.org": 0.85,
                rng.choice(["Name", "NAME"]) + str(person): 0.8,
            }
            words += [
                word
                for word, probability in (
                    probabilities | {f"town{person // 2}": 0.5}
                ).items()
                if rng.random() < probability
            ]
        text = " ".join(rng.sample(words, len(words)))
        texts += [text, text, f"{text} again"] if seed % 20 == 0 else [text]
    expected = reference_added_spans(texts, rule)
    assert {kind for spans in expected for kind, *_ in spans} == {
        pii.REMOVED,
        pii.GENERALISED,
    }
    actual = collect_dicts(
        pii.find_personal_data(documents(spark, enumerate(texts)), rule).orderBy(
            "doc_id"
        )
    )
    term_spans = [
        [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "email"
        ]
        for row in actual
    ]
    assert term_spans == expected


def test_shuffled_rows_scale_linearly_for_multiple_versions_of_long_contact_list(spark):
    rng, people = random.Random(0), range(5_000)

    def make_contact_list() -> str:
        sampled_people = rng.sample(people, 4_800)
        return "\n".join(
            f"Person{n if rng.random() < 0.9 else ''} the p{n}@example.org"
            for n in sampled_people
        )

    docs = documents(
        spark,
        enumerate([*(make_contact_list() for _ in range(5)), *["the person"] * 995]),
    )
    with measured(spark) as stages:
        sanitised = pii.sanitise(docs).where("doc_id = 0").first().text
    assert (
        sanitised.count("[email]") == 4_800
        and len(re.findall("Person[0-9]", sanitised)) < 20
    )
    assert max(stage.shuffled_rows for stage in stages) < 100 * len(people)


def test_long_contact_list_is_fully_sanitised(spark):
    contact_list = "".join(f"é Person{i} the p{i}@example.org\n" for i in range(5_000))
    docs = documents(
        spark, [(1, contact_list), *((i, "é the example org") for i in range(2, 9))]
    )
    assert (
        pii.sanitise(docs).where("doc_id = 1").first().text
        == "é [removed] the [email]\n" * 5_000
    )


def test_entity_in_every_document_triggers_no_term_redaction(spark):
    sanitised = pii.sanitise(
        documents(spark, [(1, "see a@example.org"), (1, "see a@example.org")])
    )
    assert rows(sanitised, "text") == {("see [email]",): 2}


def test_query_reports_entity_counts_and_digests_without_flagging_clean_documents(
    spark, archive
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(archive, "documents")
    }
    actual = collect_dicts(queries.personal_data(spark, archive))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    assert any(pii.REMOVED in row["spans"] for row in actual)
    for row in actual:
        spans = plain_spans(texts[row["doc_id"]])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_DETECTORS
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(pii.ENTITY_KINDS)
        ] == formatted_spans
        assert bool(spans) == bool(row["spans"]) == row["has_personal_data"]


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).isEmpty()
