"""Tests for the filter audit against a reference that applies every filter permutation directly to the documents."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.llm import filter_audit, queries
from tallyhouse.llm.corpus import CORPUS_SCHEMAS
from tallyhouse.statements import load_sql
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    create_typed_df,
    write_corpus,
)
from tests.support import assert_matches_sql, to_multiset, rows, settings


def failed_filters(doc_id: int | None, text: str, docs: list[tuple]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in docs
        ),
    }
    return "".join(filter_id for filter_id, failed in failures.items() if failed)


def reference_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_docs = [
        (lang or "", doc_id, failed_filters(doc_id, text or "", docs))
        for doc_id, text, lang in docs
    ]
    steps = []
    for partition, order in itertools.product(
        {doc[0] for doc in evaluated_docs},
        map("".join, itertools.permutations("ABCDE")),
    ):
        remaining = partition_docs = [
            doc[1:] for doc in evaluated_docs if doc[0] == partition
        ]
        for step, filter_id in enumerate(order, 1):
            removed_ids = [
                doc_id for doc_id, failed in remaining if filter_id in failed
            ]
            remaining = [doc for doc in remaining if filter_id not in doc[1]]
            failures = [failed for _, failed in partition_docs if filter_id in failed]
            removed_by_label = (
                sum(doc_id in labelled_ids for doc_id in removed_ids)
                for labelled_ids in (good_ids, toxic_ids)
            )
            counts = (
                len(remaining),
                len(removed_ids),
                len(failures) - len(removed_ids),
                failures.count(filter_id),
            )
            steps.append((partition, order, step, *counts, *removed_by_label))
    shapley_totals = {}
    for partition, order, step, _, n_removed, *_ in steps:
        shapley_totals[partition, order[step - 1]] = (
            shapley_totals.get((partition, order[step - 1]), 0) + n_removed
        )
    return [(*row, shapley_totals[row[0], row[1][row[2] - 1]]) for row in steps]


def make_synthetic_text(words: int, distinct_words: int, prefix: str) -> str:
    return prefix + "\x0b".join(f"w{min(i, distinct_words - 1)}" for i in range(words))


def test_audit_matches_reference_for_all_masks_thresholds_and_edge_cases(
    spark, tmp_path
):
    text_specs = itertools.product(
        [99, 100], [79, 80], ["", "$", "X" * 99, "X" * 99 + "|"]
    )
    texts = [make_synthetic_text(*spec) for spec in text_specs] + [
        "Aé🙂defghij",
        "Aé🙂defghi",
        "a " * 200,
    ]
    docs = [
        (doc_id, text, ["en", None, "", "de"][doc_id % 4])
        for doc_id, text in enumerate(texts * 3)
    ]
    docs += [
        (doc_id, text, "en")
        for doc_id, text in [*make_edge_case_documents(), (None, texts[0])]
    ]
    labels = [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(0, 50)]
    labels += [
        (907, 1, None),
        (907, 0, 1),
        (907, 0, 1),
        (None, 1, 1),
        (5_000, 1, 1),
        (903, None, None),
    ]
    assert (
        len({failed_filters(doc_id, text or "", docs) for doc_id, text, _ in docs})
        == 32
    )
    corpus_dir = write_corpus(
        tmp_path, documents=[(*doc, None, None) for doc in docs], labels=labels
    )
    assert rows(queries.filter_interactions(spark, corpus_dir)) == to_multiset(
        reference_audit(docs, labels)
    )


def test_query_matches_reference_sql(spark, archive):
    audit = queries.filter_interactions(spark, archive)
    assert [dtype for _, dtype in audit.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_matches_sql(
        audit, archive, load_sql("tallyhouse.llm", "filter_interactions")
    )


def test_supports_custom_filters_and_output_above_cte_recursion_row_limit(spark):
    docs = documents(spark, enumerate(["x", "y"] * 100))
    labels = create_typed_df(spark, CORPUS_SCHEMAS["labels"], [])
    filters = {
        "x": lambda text: when(text == "x", True),
        "s": filter_audit.fewer_words_than(2),
    }
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "50"}):
        audit = rows(
            filter_audit.audit_filters(docs, labels, filters, col("doc_id")),
            "filter_order step shapley",
        )
    expected_shapley = {
        ("xs", 1): (1, 0),
        ("xs", 2): (1, 2),
        ("sx", 1): (1, 2),
        ("sx", 2): (1, 0),
    }
    assert audit == {
        (*step, shapley): 100
        for step, values in expected_shapley.items()
        for shapley in values
    }


def test_empty_input_returns_no_rows_and_filter_ids_must_be_single_letters(spark):
    docs = documents(spark, [])
    labels = create_typed_df(spark, CORPUS_SCHEMAS["labels"], [(1, 1, 1)])
    assert filter_audit.audit_filters(
        docs, labels, queries.AUDITED_FILTERS, lit("all")
    ).isEmpty()
    with pytest.raises(ValueError):
        filter_audit.audit_filters(
            docs, labels, {"long": filter_audit.REPEATED_TEXT}, lit("all")
        )
