"""Tests for tokenization, token files and packing, checked against the tokenizer library and a sequential packer."""

from __future__ import annotations

import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from tallyhouse.llm import packing, queries, token_files, tokenizing
from tallyhouse.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests import support
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    token_ids,
    create_typed_df,
)
from tests.support import to_multiset, collect_dicts, rows, read_stored_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "the",
    "é",
    "'s",
    "'",
    "1",
    ".",
    "🙂",
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, ",", "<|endoftext|>"])).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_encoder_matches_tokenizer_library(name, texts):
    assert encode_texts(encoder(name), texts) == [
        [*token_ids(text, name), 7] for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    small_cache_encoder = encoder.__wrapped__(queries.TOKENIZER)
    for text in map(prose, range(6), [300] * 6):
        assert encode_texts(small_cache_encoder, [text]) == [[*token_ids(text), 7]]


def test_broadcast_encoder_unpickles_without_package_installed(spark, tmp_path):
    broadcast = tokenizing.broadcast_encoder(
        spark, resolve_tokenizer_path(queries.TOKENIZER)
    )
    script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.load(sys.stdin.buffer).encode"
    subprocess.run(
        [sys.executable, "-c", script],
        input=Path(broadcast._path).read_bytes(),
        cwd=tmp_path,
        check=True,
    )


def test_token_files_store_edge_case_documents_in_order(spark, tmp_path):
    output_dir = str(tmp_path / "ids")
    records = make_edge_case_documents()
    with support.settings(spark, NO_COALESCE_CONF):
        token_files.write_token_files(
            documents(spark, records),
            output_dir,
            resolve_tokenizer_path(queries.TOKENIZER),
            end_id=2,
        )
    expected = [(doc_id, [*token_ids(text), 2]) for doc_id, text in records]
    assert len(list(Path(output_dir).glob("*.orc"))) > 1
    assert rows(token_files.read_token_files(spark, output_dir)) == to_multiset(
        expected
    )

    manifest = sorted(
        collect_dicts(token_files.build_token_manifest(spark, output_dir)),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in manifest] == [
        None,
        *sorted(i for i, _ in records if i is not None),
    ]
    assert [row["start"] for row in manifest] == [
        0,
        *accumulate(row["n_tokens"] for row in manifest),
    ][:-1]
    assert to_multiset(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in manifest
    ) == to_multiset((doc_id, len(ids), checksum(ids)) for doc_id, ids in expected)
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            documents(spark, []),
            output_dir,
            resolve_tokenizer_path(queries.TOKENIZER),
            end_id=2,
        )


def test_duplicate_rows_are_distributed_across_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "ids")
    docs_df = spark.range(0, 600, 1, 6).selectExpr(
        "if(id % 10 = 0, id, 305) AS doc_id", "'one and the same' AS text"
    )
    with support.settings(spark, NO_COALESCE_CONF):
        token_files.write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(queries.TOKENIZER), end_id=2
        )
    assert max(orc.ORCFile(file).nrows for file in Path(output_dir).glob("*.orc")) < 200
    doc_ids = sorted(row["doc_id"] for row in collect_dicts(docs_df))
    length = len(token_ids("one and the same")) + 1
    start_offsets = rows(
        token_files.build_token_manifest(spark, output_dir), "doc_id start"
    )
    assert start_offsets == to_multiset(
        (doc_id, length * i) for i, doc_id in enumerate(doc_ids)
    )


def test_orc_stripes_are_read_in_parallel_and_pruned_by_index(spark, tmp_path):
    output_dir = str(tmp_path / "ids")
    records = [(2 * i, prose(i, 30)) for i in range(8_000)]
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_token_files(
            documents(spark, records),
            output_dir,
            resolve_tokenizer_path(queries.TOKENIZER),
            end_id=2,
            stripe_bytes=128 << 10,
        )
    (file,) = Path(output_dir).glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = token_files.read_token_files(spark, output_dir).filter(
            f"doc_id = {doc_id}"
        )
        assert len(filtered_df.collect()) == (doc_id % 2 == 0)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5_000) <= 1_000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5_001) == 0
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        start_offsets = rows(
            token_files.build_token_manifest(spark, output_dir), "doc_id start"
        )
    assert start_offsets == to_multiset(
        zip(
            dict(records),
            accumulate((len(token_ids(text)) + 1 for _, text in records), initial=0),
        )
    )


def test_token_query_lists_every_document(spark, tiny_archive):
    ids = {
        row["doc_id"]: [*token_ids(row["text"]), 2]
        for row in read_stored_rows(tiny_archive, "documents")
    }
    start_offsets = accumulate((len(ids[doc_id]) for doc_id in sorted(ids)), initial=0)
    assert rows(queries.token_id_files(spark, tiny_archive)) == to_multiset(
        (doc_id, start, len(ids[doc_id]), checksum(ids[doc_id]))
        for doc_id, start in zip(sorted(ids), start_offsets)
    )


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        longest = large_lengths.pop()
        candidate_indices = [
            i for i, length in enumerate(large_lengths) if longest + length <= capacity
        ]
        fills.append(
            longest
            + (large_lengths.pop(candidate_indices[-1]) if candidate_indices else 0)
        )
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def check_contiguous_fills(positions: list[tuple[int, int, int]]) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(positions):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity, lengths = case
    positions = [
        (
            entry.first_sequence + i // entry.per_sequence,
            entry.offset + i % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry in packing.plan_packing(Counter(lengths), capacity)
        for i in range(entry.pieces)
    ]
    assert sorted(length for _, _, length in positions) == sorted(lengths)
    assert check_contiguous_fills(positions) == reference_bin_fills(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 2_049)}
    plan = packing.plan_packing(histogram, 2_048)
    assert sum(placement.pieces for placement in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_edge_case_documents_round_trip_through_packing(spark):
    records = [
        *make_edge_case_documents(),
        *((i, "one and the same") for i in range(300)),
        (301, " a" * 127),
    ]
    pieces_df = packing.tokenize_and_split(
        documents(spark, records),
        resolve_tokenizer_path(queries.TOKENIZER),
        0,
        capacity=64,
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS rank", "3 AS salt", "4 AS row"),
        capacity=64,
    )
    sequence_rows = collect_dicts(packing.assemble_sequences(packed_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequence_rows
    }

    expected = []
    for doc_id, text in records:
        ids = [*token_ids(text), 0]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(pairwise(boundaries))
        ]
    assert to_multiset(expected) == to_multiset(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in collect_dicts(packed_df)
    )
    assert sorted(map(len, sequences.values())) == reference_bin_fills(
        [len(piece[3]) for piece in expected], 64
    )


def test_skewed_doc_ids_are_ranked_in_small_partitions(spark):
    records = (
        [(7, 0, 5)] * 600
        + [(None, 0, 11)] * 600
        + [(i, 0, 1 + i % 16) for i in range(600)]
    )
    pieces_df = create_typed_df(spark, "doc_id long, piece int, length long", records)
    _, partitions_df = packing.partition_for_ranking(pieces_df, part_size=50)
    assert max(partition["count"] for partition in collect_dicts(partitions_df)) < 100

    packed_rows = collect_dicts(packing.pack(pieces_df, capacity=16, part_size=50))
    assert to_multiset(
        (row["doc_id"], row["piece"], row["length"]) for row in packed_rows
    ) == to_multiset(records)
    fills = check_contiguous_fills(
        [(row["sequence_id"], row["offset"], row["length"]) for row in packed_rows]
    )
    assert fills == reference_bin_fills([length for _, _, length in records], 16)


def test_packing_query_has_high_utilization(spark, tiny_archive):
    ids = {
        row["doc_id"]: [*token_ids(row["text"]), 0]
        for row in read_stored_rows(tiny_archive, "documents")
    }
    pieces = collect_dicts(queries.best_fit_packing(spark, tiny_archive))
    fills = check_contiguous_fills(
        [(row["sequence_id"], row["offset"], row["length"]) for row in pieces]
    )
    assert sum(fills) == sum(map(len, ids.values())) > 0.97 * 2_048 * len(fills)
    assert max(fills) == 2_048
    assert all(
        row["ids_crc32"]
        == checksum(ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )


def test_pack_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(
            create_typed_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]),
            capacity=8,
        )


def test_empty_input_produces_no_tokens_or_pieces(spark, tmp_path):
    output_dir = str(tmp_path / "ids")
    token_files.write_token_files(
        documents(spark, []),
        output_dir,
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=2,
    )
    assert token_files.build_token_manifest(spark, output_dir).isEmpty()
    assert queries.packing_layout(documents(spark, [])).isEmpty()
