"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from tallyhouse.llm import quality, queries
from tallyhouse.llm.corpus import CORPUS_SCHEMAS
from tallyhouse.scratch import stage
from tests.llm.support import (
    make_edge_case_documents,
    token_ids,
    create_typed_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, rows, read_stored_rows


def create_documents_df(spark, records):
    padded_records = [(doc_id, text, None, None, None) for doc_id, text in records]
    return with_conflicting_columns(
        create_typed_df(spark, CORPUS_SCHEMAS["documents"], padded_records)
    )


def test_each_stage_filters_or_transforms_its_target_documents(spark, archive):
    benchmark_texts = [row["text"] for row in read_stored_rows(archive, "benchmark")]
    high_quality_ids = {
        row["doc_id"] for row in read_stored_rows(archive, "labels") if row["quality"]
    }
    texts = (
        row["text"]
        for row in read_stored_rows(archive, "documents")
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2_000
    )
    clean_texts = [
        text
        for text in texts
        if not any(map(str.isdigit, text))
        and not any(item in text for item in benchmark_texts)
    ]
    # The low-quality text and the email address are synthetic.
    records = [
        (1, clean_texts[0]),
        (2, " | ".join(clean_texts[1].split())),
        (3, clean_texts[0].replace(" ", "  ", 3)),
    ]
    records += [
        (4, f"{clean_texts[2]} {benchmark_texts[0]}"),
        (5, f"{clean_texts[3]} nobody@example.org"),
    ]

    docs = create_documents_df(spark, records)
    results = []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == create_documents_df(spark, []).columns
        docs = stage(run_stage(spark, docs, archive))
        results.append(collect_dicts(docs))
    doc_ids_by_stage = [{row["doc_id"] for row in result} for result in results]
    assert doc_ids_by_stage == [{1, 3, 4, 5}, {1, 4, 5}, {1, 5}, {1, 5}, {1, 5}]
    sanitised = {row["doc_id"]: row["text"] for row in results[3]}
    assert sanitised[1] == clean_texts[0] and sanitised[5].endswith(" [email]")
    assert all(row["n_chars"] == len(row["text"]) for row in results[3])
    assert sum(row["length"] for row in results[4]) == sum(
        len(token_ids(text)) + 1 for text in sanitised.values()
    )


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tiny_archive):
    edge_case_docs = create_documents_df(spark, make_edge_case_documents())
    filtered, deduplicated, decontaminated, sanitised, packed = (
        run_stage(spark, edge_case_docs, tiny_archive)
        for _, run_stage in corpus_pipeline.STAGES
    )
    scored = quality.with_quality_score(
        edge_case_docs, queries.quality_model(spark, tiny_archive)
    )
    assert (
        rows(filtered, "doc_id text")
        == rows(scored.filter("score >= 0.3"), "doc_id text")
        != {}
    )
    # Empty and whitespace-only texts count as duplicates of the null text.
    assert rows(deduplicated, "doc_id text") == to_multiset(
        {record for record in make_edge_case_documents() if record[0] not in (901, 902)}
    )
    assert (
        rows(decontaminated, "doc_id text")
        == rows(sanitised, "doc_id text")
        == to_multiset(make_edge_case_documents())
    )
    token_counts = Counter(
        doc_id
        for doc_id, text in make_edge_case_documents()
        for _ in [*token_ids(text), 0]
    )
    assert dict(packed.groupBy("doc_id").sum("length").collect()) == token_counts
    for _, run_stage in corpus_pipeline.STAGES:
        assert run_stage(spark, create_documents_df(spark, []), tiny_archive).isEmpty()


def test_end_to_end_run_packs_most_documents(spark, tiny_archive):
    packed_ids = {
        row["doc_id"] for row in collect_dicts(corpus_pipeline.run(spark, tiny_archive))
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(tiny_archive, "documents")
    }
    assert (
        0.6 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
        < len(texts)
    )


def test_output_sequences_match_tokens_of_output_documents(
    spark, tiny_archive, tmp_path
):
    corpus_pipeline.write_training_set(spark, tiny_archive, str(tmp_path))
    chunks_by_doc, expected = defaultdict(list), {}
    for sequence in collect_dicts(spark.read.parquet(f"{tmp_path}/sequences")):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) <= 2_048
        for doc_id, chunk in zip(
            sequence["doc_ids"], np.split(ids, sequence["offsets"][1:]), strict=True
        ):
            chunks_by_doc[doc_id].append(chunk.tolist())
    docs = collect_dicts(spark.read.parquet(f"{tmp_path}/documents"))
    for doc in docs:
        ids = [*token_ids(doc["text"]), 0]
        expected[doc["doc_id"]] = sorted(
            ids[max(0, end - 2_048) : end] for end in range(len(ids), 0, -2_048)
        )
    assert {
        doc_id: sorted(chunks) for doc_id, chunks in chunks_by_doc.items()
    } == expected
    assert any("[email]" in doc["text"] for doc in docs)
