"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    prose,
    create_typed_df,
)
from tests.support import to_multiset, find_components, rows, read_stored_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    return find_components(
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
        fingerprints,
    )


def reference_components(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in records
    ]
    components = reference_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    ):
        min_doc_ids[components[fingerprint]] = doc_id
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_corpus() -> list[tuple]:
    original = prose(1, 1_500)
    variants = [(10 + i, f"{original} {prose(i, i)}") for i in range(25)]
    return [
        *make_edge_case_documents(),
        (1, original.upper()),
        (2, "A  b\nC"),
        (3, "a b c"),
        (None, "a b c"),
        *variants,
    ]


def test_edge_case_components_match_pairwise_comparison(spark):
    expected = reference_components(make_corpus())
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 10})
        > 5
    )
    assert rows(
        simhash.find_near_duplicates(documents(spark, make_corpus()), tile_size=2)
    ) == to_multiset(expected)


def test_query_matches_pairwise_comparison(spark, tiny_archive):
    records = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tiny_archive, "documents")
    ]
    assert rows(queries.simhash_near_duplicates(spark, tiny_archive)) == to_multiset(
        reference_components(records)
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 100), (1, 100), (4, 5), (7, 100)]
)
def test_signature_blocking_preserves_components_at_max_hamming_distance(
    spark, distance, tile_size
):
    rng, fingerprints = random.Random(distance), set()
    for chain_index in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(60 if chain_index == 0 else 3):
            fingerprints.add(fingerprint - 2**63)
            flipped_bits = rng.sample(
                range(24 if chain_index == 0 else 64), distance + rng.randint(0, 1)
            )
            fingerprint ^= sum(1 << bit for bit in flipped_bits)
    fingerprints_df = create_typed_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = rows(simhash.build_fingerprint_edges(fingerprints_df, distance, tile_size))
    assert find_components(edges, fingerprints) == reference_groups(
        fingerprints, distance
    )


def test_bit_counts_accumulate_across_shingle_batches(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    assert simhash.compute_simhash(prose(2, 100).encode(), 4) == reference_fingerprint(
        prose(2, 100)
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    deduplicated = simhash.drop_near_duplicates(documents(spark, make_corpus()))
    representatives = {
        row for row in reference_components(make_corpus()) if row[0] == row[2]
    }
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(deduplicated, "doc_id key key_") == to_multiset(
        (doc_id, "mine", "mine") for doc_id, _, _ in representatives
    )


def test_hot_key_rows_are_partially_deduplicated_before_shuffle(spark):
    distinct_records = [(1, prose(1, 50)), (None, prose(2, 50)), (3, prose(3, 50))]
    deduplicated = simhash.drop_near_duplicates(
        documents(
            spark, [*distinct_records, *distinct_records[:2] * 500, (4, prose(1, 50))]
        )
    )
    assert rows(deduplicated, "doc_id text") == to_multiset(distinct_records)
    assert re.search(
        "WindowGroupLimit.*Partial",
        deduplicated._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
