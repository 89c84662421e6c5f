"""Tests for the Merkle manifest against in-memory reference trees."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    overlay,
    struct,
    translate,
    when,
)

from tallyhouse.llm import merkle, queries
from tallyhouse.llm.corpus import CORPUS_SCHEMAS, read_corpus
from tallyhouse.llm.positions import with_positions
from tallyhouse.scratch import stage
from tests.llm.support import (
    make_edge_case_documents,
    create_typed_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, get_final_plan, rows


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_tree(leaves: list[str]) -> list[list[str]]:
    layers = [leaves]
    while len(layers[-1]) > 1:
        layers.append(
            [digest(*layers[-1][i : i + 2]) for i in range(0, len(layers[-1]), 2)]
        )
    return layers


def compute_proof_and_root(
    layers: list[list[str]], index: int, node: str
) -> tuple[list[str], str]:
    """Return the inclusion proof for the leaf at `index` and the root computed with `node` as that leaf."""
    siblings = []
    for layer in layers[:-1]:
        pair_indices = [
            i for i in (index - index % 2, index - index % 2 + 1) if i < len(layer)
        ]
        siblings += [layer[i] for i in pair_indices if i != index]
        index, node = index // 2, digest(
            *(node if i == index else layer[i] for i in pair_indices)
        )
    return siblings, node


def reference_verdicts(docs: list[dict]) -> list[tuple]:
    docs = sorted(
        docs,
        key=lambda doc: (
            doc["doc_id"] is not None,
            doc["doc_id"] or 0,
            reference_leaf_hash(doc),
        ),
    )
    langs = sorted(
        {doc["lang"] for doc in docs},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    partitions = [[doc for doc in docs if doc["lang"] == lang] for lang in langs]
    subtrees = [
        reference_tree([reference_leaf_hash(doc) for doc in partition])
        for partition in partitions
    ]
    top_tree = reference_tree([subtree[-1][0] for subtree in subtrees])
    verdicts = []
    for partition_index, (partition, subtree) in enumerate(zip(partitions, subtrees)):
        for leaf_index, doc in enumerate(partition):
            subtree_proof, computed_subroot = compute_proof_and_root(
                subtree, leaf_index, reference_leaf_hash(doc["presented"])
            )
            top_proof, computed_root = compute_proof_and_root(
                top_tree, partition_index, computed_subroot
            )
            roots = subtree[-1][0], top_tree[-1][0]
            verdicts.append(
                (
                    doc["doc_id"],
                    subtree[0][leaf_index],
                    *roots,
                    digest(*subtree_proof, *top_proof),
                    computed_root,
                    computed_root == roots[1],
                )
            )
    return verdicts


def with_presented_fields(docs, tamper_condition: str = "false"):
    text = when(expr(tamper_condition), concat_ws("", "text", lit("!"))).otherwise(
        col("text")
    )
    return docs.withColumn(
        "presented", struct(*queries.LEAF_FIELDS).withField("text", text)
    )


def create_documents_df(spark, records):
    return with_conflicting_columns(
        create_typed_df(spark, CORPUS_SCHEMAS["documents"], records)
    )


def build_test_manifest(docs, **options):
    leaf = merkle.leaf_digest(map(col, queries.LEAF_FIELDS))
    return merkle.build_manifest(docs, col("doc_id"), col("lang"), leaf, **options)


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_reference_across_tree_and_superblock_sizes(spark, levels):
    records = [
        (100 * size - i, "text", f"l{size}", "web", 4)
        for size in [*range(1, 11), 17]
        for i in range(size)
    ]
    docs = with_presented_fields(create_documents_df(spark, records))
    recomputed_root = merkle.folded_root(col("leaf"), col("siblings"), col("sides"))
    actual = collect_dicts(
        build_test_manifest(docs, levels=levels).withColumn("again", recomputed_root)
    )
    assert to_multiset(
        (
            row["key"],
            row["leaf"],
            row["subroot"],
            row["root"],
            digest(*row["siblings"]),
            row["again"],
            row["verified"],
        )
        for row in actual
    ) == to_multiset(reference_verdicts(collect_dicts(docs)))
    assert [row["sides"] for row in actual if row["key"] == 1_700] == ["----L" + "RLRR"]


def test_edge_case_rows_are_included_and_tampered_rows_fail_verification(spark):
    langs = [None, "", "é", "z", "￿", "🙂"]
    records = [
        (doc_id, text, langs[i // 3], None, i or None)
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    records += [
        (2**63 - 1, "-", "z", "1:a", -1),
        (None, None, "z", None, None),
        *[(7, "copy", "🙂", "web", 4)] * 40,
    ]
    docs = with_presented_fields(
        create_documents_df(spark, records), "doc_id IN (900, 905, 7)"
    )
    expected = reference_verdicts(collect_dicts(docs))
    assert {row[0] for row in expected if not row[-1]} == {900, 905, 7}
    assert rows(queries.manifest_verdicts(docs)) == to_multiset(expected)


def test_sample_manifest_matches_reference_and_cogroups_digests(spark, archive):
    docs = with_presented_fields(
        read_corpus(spark, archive, "documents"), "doc_id % 9 = 0"
    )
    verdicts = queries.manifest_verdicts(docs)
    assert rows(verdicts) == to_multiset(reference_verdicts(collect_dicts(docs)))
    plan = get_final_plan(verdicts)
    assert "FlatMapCoGroupsInPandas" in plan and "text#" not in plan


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    (row,) = collect_dicts(
        build_test_manifest(create_documents_df(spark, [(12, "é", "fr", None, 1)]))
    )
    assert (
        row["leaf"]
        == row["subroot"]
        == row["root"]
        == row["folded_root"]
        == digest("2:12-2:fr1:12:é")
    )
    assert (row["siblings"], row["sides"], row["verified"]) == ([], "", True)
    assert build_test_manifest(create_documents_df(spark, [])).isEmpty()


def test_audit_reports_row_status_and_rejects_forged_entries(spark, tmp_path):
    def make_record(doc_id: int | None, text: str = "text") -> tuple:
        return doc_id, text, "en" if doc_id else None, "web", 4

    build_test_manifest(
        create_documents_df(spark, map(make_record, [None, *range(1, 9), 1]))
    ).write.parquet(f"{tmp_path}/manifest")
    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    updated_docs = create_documents_df(
        spark,
        [
            *map(make_record, [None, 1, 1, 2, 2, 6, 7, 8, 8, 99]),
            make_record(3, "edited"),
            make_record(5, "edited"),
        ],
    )
    # Simulate forgery: give one entry the leaf hash of its edited row, and duplicate the last entry with altered sides.
    edited_leaf = reference_leaf_hash(
        dict(
            zip(
                ("doc_id", "text", "lang", "source", "n_chars"),
                make_record(5, "edited"),
            )
        )
    )
    forged = manifest.withColumn(
        "leaf", when(col("key") == 5, edited_leaf).otherwise(col("leaf"))
    )
    last_entry = manifest.where("key = 8")
    forged = forged.union(last_entry).union(
        last_entry.withColumn("sides", translate("sides", "-", "?"))
    )

    def get_statuses(docs, entries) -> dict:
        leaf = merkle.leaf_digest(map(col, queries.LEAF_FIELDS))
        return dict(
            merkle.audit_rows(
                docs, col("doc_id"), leaf, entries, manifest.first().root
            ).collect()
        )

    expected = {
        "intact": (None, 1, 6, 7),
        "altered": (2, 3, 8),
        "missing": (4,),
        "added": (5, 99),
    }
    assert get_statuses(updated_docs, forged) == {
        key: status for status, keys in expected.items() for key in keys
    }
    assert set(get_statuses(create_documents_df(spark, []), manifest).values()) == {
        "missing"
    }
    assert set(get_statuses(updated_docs, manifest.limit(0)).values()) == {"added"}


def test_coverage_detects_missing_entries_despite_forged_duplicates(spark):
    manifest = stage(
        build_test_manifest(
            create_documents_df(
                spark,
                [(i, "text", "en" if i < 5 else None, "web", 4) for i in range(6)],
            )
        )
    )
    root = manifest.first().root
    without_first = manifest.where("key != 0")
    # Simulate forgery: copy the missing entry's sibling under the missing key, at both its own and the vacant position.
    rekeyed_sibling = manifest.where("key = 1").withColumn("key", lit(0))
    moved_sibling = rekeyed_sibling.withColumn(
        "sides", overlay("sides", lit(merkle.RIGHT), 1)
    )
    assert merkle.compute_manifest_coverage(manifest, root) == 1
    assert merkle.compute_manifest_coverage(
        without_first.union(rekeyed_sibling).union(moved_sibling), root
    ) == Fraction(15, 16)
    assert merkle.compute_manifest_coverage(
        manifest.where("part IS NOT NULL"), root
    ) == Fraction(1, 2)
    assert merkle.compute_manifest_coverage(manifest, digest("another root")) == 0


def test_numbering_duplicate_rows_is_distributed_across_tasks(spark):
    numbered, sizes = with_positions(
        spark.range(4_000).selectExpr("'hot' AS name", "1 AS value"), "name", ["value"]
    )
    assert rows(numbered, "position group_size") == to_multiset(
        (position, 4_000) for position in range(4_000)
    )
    assert rows(sizes) == {("hot", 4_000): 1}
    assert len(numbered.inputFiles()) > 8
