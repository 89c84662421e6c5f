"""Tests for sharding against a scalar reference implementation of jump consistent hash and its invariants."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.errors import SparkRuntimeException

from tallyhouse.llm import queries, sharding
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    write_corpus,
)
from tests.support import (
    to_multiset,
    get_data_file_mtimes,
    collect_dicts,
    get_final_plan,
    rows,
    read_stored_rows,
)


def reference_jump_hash(seed: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        seed = (seed * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((seed >> 33) + 1)))
    return shard


def seed_of(doc_id: int | None) -> int:
    return (
        42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
    )


def reference_layout(records: list[tuple]) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    doc_metadata = sorted(
        (seed_of(doc_id) ^ 2**63, doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in texts
    )
    next_slot, layout = Counter(), []
    for _, doc_id, size, checksum in doc_metadata:
        shard = reference_jump_hash(seed_of(doc_id), 8)
        layout.append(
            (
                doc_id,
                size,
                checksum,
                "key",
                shard,
                next_slot[shard],
                reference_jump_hash(seed_of(doc_id), 9),
            )
        )
        next_slot[shard] += 1
    return layout


@pytest.mark.parametrize("shards", [1, 2, 8, 1_000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    seeds = [0, 1, 2**63, 2**64 - 1, *map(seed_of, range(2_000))]
    assert sharding.jump_hash(np.array(seeds, np.uint64), shards).tolist() == [
        reference_jump_hash(seed, shards) for seed in seeds
    ]


def test_jump_hash_matches_vectors_from_other_implementations():
    expected = {(1, 1): 0, (42, 57): 43, (0xDEAD10CC, 666): 361, (256, 1_024): 520}
    assert {
        case: sharding.jump_hash(np.array(case[:1], np.uint64), case[1])[0]
        for case in expected
    } == expected


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    seeds = np.array([seed_of(doc_id) for doc_id in range(100_000)], np.uint64)
    for n_shards in range(1, 20):
        before = sharding.jump_hash(seeds, n_shards)
        after = sharding.jump_hash(seeds, n_shards + 1)
        assert set(after[before != after]) == {n_shards}
        assert np.bincount(after) == pytest.approx(
            [len(seeds) / (n_shards + 1)] * (n_shards + 1), rel=0.06
        )


def test_query_matches_reference_layout(spark, archive):
    expected = reference_layout(
        [(row["doc_id"], row["text"]) for row in read_stored_rows(archive, "documents")]
    )
    layout = queries.document_shards(spark, archive)
    assert layout.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    assert rows(layout) == to_multiset(expected)


def test_assigns_slots_to_edge_case_rows_and_hot_key_duplicates(spark, tmp_path):
    records = [*make_edge_case_documents(), *[(1, "copy")] * 500]
    corpus = write_corpus(
        tmp_path, documents=[(*record, None, None, None) for record in records]
    )
    assert rows(queries.document_shards(spark, corpus)) == to_multiset(
        reference_layout(records)
    )


def test_slot_assignment_preserves_other_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a")]).selectExpr(
        "*", "'old' AS shard", "'old' AS slot", "map(1, 2) AS `a.b`"
    )
    (row,) = collect_dicts(sharding.assign_shard_slots(docs, "doc_id", 8))
    assert list(row) == ["doc_id", "text", *CONFLICTING_COLUMNS, "shard", "slot", "a.b"]
    assert (row["order"], row["shard"], row["slot"]) == (
        "mine",
        reference_jump_hash(seed_of(1), 8),
        0,
    )
    assert sharding.assign_shard_slots(documents(spark, []), "doc_id", 8).isEmpty()
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", 0)


def test_append_shards_writes_only_reassigned_rows(spark, tmp_path):
    records = [
        *make_edge_case_documents(),
        *((doc_id, "text") for doc_id in range(300)),
    ]
    table_path = f"{tmp_path}/shards"
    sharding.write_shards(documents(spark, records), table_path, "doc_id", 4)
    mtimes_before = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        sharding.append_shards(spark, table_path, "doc_id", 4, 6)
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    for n_shards in (4, 6):
        expected = [
            (*record, reference_jump_hash(seed_of(record[0]), n_shards))
            for record in records
        ]
        assert rows(
            sharding.read_shards(spark, table_path, "doc_id", n_shards),
            "doc_id text shard",
        ) == to_multiset(expected)
    assert spark.read.parquet(table_path).count() == len(records) + sum(
        shard >= 4 for *_, shard in expected
    )


@pytest.mark.parametrize("count", [0, 200])
def test_resharding_twice_matches_writing_at_final_shard_count(spark, tmp_path, count):
    table_path = f"{tmp_path}/shards"
    sharding.write_shards(
        documents(spark, ((doc_id, "text") for doc_id in range(count))),
        table_path,
        "doc_id",
        1,
    )
    for old_shard_count, new_shard_count in ((1, 3), (3, 7)):
        sharding.append_shards(
            spark, table_path, "doc_id", old_shard_count, new_shard_count
        )
    expected = to_multiset(
        (doc_id, reference_jump_hash(seed_of(doc_id), 7)) for doc_id in range(count)
    )
    assert (
        rows(sharding.read_shards(spark, table_path, "doc_id", 7), "doc_id shard")
        == expected
    )
    with pytest.raises(ValueError):
        sharding.append_shards(spark, table_path, "doc_id", 7, 6)


def test_appended_rows_are_readable_at_every_recorded_shard_count(spark, tmp_path):
    initial_records = [(doc_id, "first") for doc_id in range(100)]
    new_records = [*make_edge_case_documents(), *[(7, "later")] * 50]
    table_path = f"{tmp_path}/shards"
    with pytest.raises(ValueError, match="no sharded table"):
        sharding.append_rows(documents(spark, new_records), table_path, "doc_id")
    sharding.write_shards(documents(spark, initial_records), table_path, "doc_id", 2)
    sharding.append_shards(spark, table_path, "doc_id", 2, 5)
    mtimes_before = get_data_file_mtimes(tmp_path)
    for records in (new_records, []):
        sharding.append_rows(documents(spark, records), table_path, "doc_id")
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    sharding.append_shards(spark, table_path, "doc_id", 5, 9)
    for n_shards in (2, 5, 9):
        expected = to_multiset(
            (*record, reference_jump_hash(seed_of(record[0]), n_shards))
            for record in initial_records + new_records
        )
        assert (
            rows(
                sharding.read_shards(spark, table_path, "doc_id", n_shards),
                "doc_id text shard",
            )
            == expected
        )


def test_rejects_lossy_operations_and_resumes_interrupted_resharding(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    table_path = f"{tmp_path}/shards"
    sharding.write_shards(
        documents(spark, ((doc_id, f"text {doc_id}") for doc_id in range(100))),
        table_path,
        "doc_id",
        2,
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(sharding.storage, "touch", raise_interrupted)
        sharding.append_shards(spark, table_path, "doc_id", 2, 4)
    with pytest.raises(ValueError, match="never 4"):
        sharding.read_shards(spark, table_path, "doc_id", 4)

    sharding.append_shards(spark, table_path, "doc_id", 2, 4)
    assert sharding.list_shard_counts(spark, table_path) == [2, 4]
    with pytest.raises(ValueError, match="from 2 to 7"):
        sharding.append_shards(spark, table_path, "doc_id", 2, 7)
    with pytest.raises(SparkRuntimeException, match="another key"):
        sharding.read_shards(spark, table_path, "text", 4).collect()
    resharded = sharding.read_shards(spark, table_path, "doc_id", 4)
    assert rows(resharded, "doc_id") == to_multiset(zip(range(100)))
    assert re.search(
        r"PartitionFilters: \[[^]]*= 3\)", get_final_plan(resharded.filter("shard = 3"))
    )
