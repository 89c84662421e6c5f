"""Build a Merkle manifest for a dataset: a root hash that commits to every row, plus an inclusion proof per row.

Each part of the dataset has its own binary tree, and the roots of these trees (*subroots*) are the leaves of a
top-level tree. Each level hashes the nodes below it in pairs, hashing a trailing unpaired node by itself, until one
node remains. Digests are lowercase hex SHA-256 strings and are hashed as text.

A *superblock* is a range of ``2 ** levels`` consecutive nodes, forming a subtree that fits in one task. In the
bottom-up pass, superblock roots form the next tier until a tier fits in one superblock. In the top-down pass, each
superblock is cogrouped with its *parent proof*, the path from its root to the dataset root. A single step then rebuilds
the subtree, appends the parent proof to each node's local proof, and recomputes the root from the full proof. Only
digests are shuffled; leaf proofs never are.

A proof consists of ``siblings``, ordered bottom-up, and ``sides``, with one character per level: ``L`` for a left
sibling, ``R`` for a right sibling and ``-`` for no sibling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    forall,
    get,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.positions import with_positions
from tallyhouse.operators.relational import collect_bounded, union_all
from tallyhouse.scratch import stage
from tallyhouse.session import shuffle_partitions

LEFT, RIGHT, ALONE = "L", "R", "-"

_PROOF_FIELDS = "siblings array<string>, sides string, subroot string, root string, folded_root string"
# Positions are 64-bit integers in both the per-part trees and the top-level tree, which bounds the proof length.
_MAX_LEVELS = 128


def leaf_digest(fields: Iterable[Column]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null.

    This distinguishes empty strings from nulls. Values of any length are hashed in full by the task that reads them.
    """
    texts = (field.cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def folded_root(leaf: Column, siblings: Column, sides: Column) -> Column:
    """Recompute the root from a leaf and its proof. This is all a recipient needs to verify a row.

    Returns null if ``sides`` and ``siblings`` are inconsistent, since such proofs could make one leaf position count
    as several.
    """

    def hash_parent(acc: Column, side: Column) -> Column:
        node = acc["node"]
        sibling = get(siblings, acc["used"])
        children = concat_ws(
            "", when(side == LEFT, sibling), node, when(side == RIGHT, sibling)
        )
        return struct(
            sha2(children, 256).alias("node"),
            (acc["used"] + (side != ALONE).cast("int")).alias("used"),
        )

    initial = struct(leaf.alias("node"), lit(0).alias("used"))
    computed_root = aggregate(
        regexp_extract_all(sides, lit("."), 0), initial, hash_parent
    )["node"]
    is_well_formed = (
        regexp_count(sides, lit(f"[{LEFT}{RIGHT}]")) == size(siblings)
    ) & sides.rlike(r"\A[LR-]*\z")
    return when(
        is_well_formed & forall(siblings, lambda sibling: length(sibling) > 0),
        computed_root,
    )


def build_manifest(
    rows: DataFrame,
    key: Column,
    part: Column,
    leaf: Column,
    presented: Column | None = None,
    levels: int = 10,
) -> DataFrame:
    """Build a Merkle tree over each row's ``leaf`` and verify the row's ``presented`` digest against it.

    Returns one row per input row with ``key``, ``part``, ``position``, ``leaf``, the proof, ``subroot``, ``root``,
    ``folded_root`` (recomputed from the presented digest and the proof) and ``verified`` (whether the two roots match).
    ``presented`` defaults to ``leaf``.

    Leaves are sorted by ascending ``key`` within each ``part``. Parts are cast to string and sorted by their UTF-8
    bytes. Null keys and the null part sort first. Ties on key are broken by leaf digest, and each duplicate row gets
    its own leaf. A null leaf is treated as an empty string. Other columns are ignored, and empty input returns no rows.
    ``levels`` sets the superblock size and does not affect the result.
    """
    digests = {"digest": leaf, "presented": leaf if presented is None else presented}
    columns = (
        coalesce(digest, lit("")).alias(name) for name, digest in digests.items()
    )
    leaves = rows.select(key.alias("key"), part.cast("string").alias("tree"), *columns)
    # The presented digest usually equals the leaf. Null it in that case to avoid shuffling the same value twice.
    leaves = leaves.withColumn("presented", nullif("presented", "digest"))
    leaves, part_sizes = with_positions(leaves, "tree", ["key", "digest", "presented"])
    num_parts, max_part_size = part_sizes.agg(
        F.count("*"), zeroifnull(F.max("group_size"))
    ).first()

    # Cast keys to string because pandas converts integer columns with nulls to float, which rounds large values.
    part_tiers = _build_tiers(
        leaves.withColumn("key", col("key").cast("string")), max_part_size, levels
    )
    subroots = _compute_superblock_roots(part_tiers[-1], levels).selectExpr(
        "tree AS key", "'' AS tree", "digest", "presented"
    )
    top_tiers = _build_tiers(
        with_positions(subroots, "tree", ["key"])[0], num_parts, levels
    )

    empty_proofs = rows.sparkSession.createDataFrame(
        [], f"tree string, position long, {_PROOF_FIELDS}"
    ).limit(0)
    subroot_proofs = _descend(top_tiers, empty_proofs, levels).withColumns(
        {"tree": col("key"), "position": lit(0).cast("long"), "subroot": col("digest")}
    )
    return _descend(part_tiers, subroot_proofs, levels).select(
        col("key").cast(leaves.schema["key"].dataType),
        col("tree").alias("part"),
        "position",
        col("digest").alias("leaf"),
        *("siblings", "sides", "subroot", "root", "folded_root"),
        (col("folded_root") == col("root")).alias("verified"),
    )


def audit_rows(
    rows: DataFrame, key: Column, leaf: Column, manifest: DataFrame, root: str
) -> DataFrame:
    """Reconcile a table with a stored manifest and return a ``status`` per key. Only ``root`` is trusted.

    Manifest entries count only if their proofs verify against the root, and each leaf position counts once. A key is
    ``intact`` if its rows exactly match its entries, ``added`` if it has no entry, ``missing`` if it has no row, and
    ``altered`` otherwise, including when it has an extra duplicate row. Null keys and leaves are handled as in
    :func:`build_manifest`, and either table may be empty. Use :func:`compute_manifest_coverage` to detect rows that
    were deleted along with their manifest entries.
    """
    expected = (
        _filter_valid_proofs(root, manifest)
        .select("key", "leaf", "sides")
        .distinct()
        .withColumn("committed", lit(1))
    )
    actual = rows.select(
        key.alias("key"), coalesce(leaf, lit("")).alias("leaf"), lit(1).alias("present")
    )
    counts = (F.count(name).alias(name) for name in ("committed", "present"))
    leaf_counts = union_all([expected, actual]).groupBy("key", "leaf").agg(*counts)
    status = (
        when(every(col("committed") == col("present")), "intact")
        .when(F.sum("committed") == 0, "added")
        .when(F.sum("present") == 0, "missing")
        .otherwise("altered")
    )
    return leaf_counts.groupBy("key").agg(status.alias("status"))


def compute_manifest_coverage(manifest: DataFrame, root: str) -> Fraction:
    """Return the fraction of the tree under a trusted ``root`` that the manifest covers; 1 if no entry is missing.

    The root has weight 1, and each node with two children splits its weight equally between them. Leaf weights
    therefore sum to 1, so counting proofs by length is sufficient. If coverage is 1 and :func:`audit_rows` reports
    every key as intact, the table matches the committed dataset. Entries are validated and deduplicated as in
    :func:`audit_rows`. Returns 0 if there are no valid entries.
    """
    leaf_paths = (
        _filter_valid_proofs(root, manifest)
        .select("sides", size("siblings").alias("halvings"))
        .distinct()
    )
    length_counts = collect_bounded(
        leaf_paths.groupBy("halvings").count(), _MAX_LEVELS, "lengths of proofs"
    )
    return sum(
        (Fraction(count, 2**num_siblings) for num_siblings, count in length_counts),
        Fraction(0),
    )


def _filter_valid_proofs(root: str, manifest: DataFrame) -> DataFrame:
    return manifest.where(
        folded_root(col("leaf"), col("siblings"), col("sides")) == root
    )


def _build_tiers(nodes: DataFrame, max_tree_size: int, levels: int) -> list[DataFrame]:
    """Build tiers bottom-up, starting with ``nodes``, until the largest tree fits in one superblock."""
    tiers = [nodes]
    while max_tree_size > 1 << levels * len(tiers):
        tiers.append(stage(_compute_superblock_roots(tiers[-1], levels)))
    return tiers


def _group_by_block(rows: DataFrame, block: Column) -> GroupedData:
    # Rows are small but expensive to process, so set the partition count explicitly rather than by data size.
    num_partitions = shuffle_partitions(rows.sparkSession)
    return (
        rows.withColumn("block", block)
        .repartition(num_partitions, "tree", "block")
        .groupBy("tree", "block")
    )


def _compute_superblock_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """Reduce each superblock to its root to form the next tier. Single-node trees pass through unchanged."""

    def compute_root(block: pd.DataFrame) -> pd.DataFrame:
        (root,) = _build_subtree(block.sort_values("position"), levels)[-1]
        return block.head(1)[["tree", "block", "group_size"]].assign(digest=root)

    superblocks = _group_by_block(
        nodes.select("tree", "position", "group_size", "digest"),
        shiftright("position", levels),
    )
    return superblocks.applyInPandas(
        compute_root, "tree string, block long, group_size long, digest string"
    ).select(
        "tree",
        col("block").alias("position"),
        (shiftright(col("group_size") - 1, levels) + 1).alias("group_size"),
        "digest",
        *(lit(None).cast("string").alias(name) for name in ("key", "presented")),
    )


def _descend(tiers: Sequence[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """Propagate ``proofs`` of the top tier's roots downward and return the bottom tier's nodes with their proofs."""

    def build_proofs(block: pd.DataFrame, parent_proof: pd.DataFrame) -> pd.DataFrame:
        return _attach_proofs(block.sort_values("position"), parent_proof, levels)

    for nodes in reversed(tiers):
        cogrouped = _group_by_block(nodes, shiftright("position", levels)).cogroup(
            _group_by_block(proofs, col("position"))
        )
        proofs = cogrouped.applyInPandas(
            build_proofs,
            f"key string, tree string, position long, digest string, {_PROOF_FIELDS}",
        )
    return proofs


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _build_subtree(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """Build a sorted superblock's hash layers. A tree's superblocks all have equal height, even a partial last one."""
    layers = [block["digest"].tolist()]
    for _ in range(min(levels, (int(block["group_size"].iloc[0]) - 1).bit_length())):
        children = layers[-1]
        layers.append(
            [
                _sha256_hex("".join(children[i : i + 2]))
                for i in range(0, len(children), 2)
            ]
        )
    return layers


def _attach_proofs(
    block: pd.DataFrame, parent_proof: pd.DataFrame, levels: int
) -> pd.DataFrame:
    """Add proofs to a sorted superblock's nodes. ``parent_proof`` is its root's proof, empty for the dataset root."""
    *layers, (root,) = _build_subtree(block, levels)
    proofs, subroot = [([], "")], None
    for parent in parent_proof.itertuples():
        proofs, subroot, root = (
            [(list(parent.siblings), parent.sides)],
            parent.subroot,
            parent.root,
        )
    for layer in reversed(layers):
        proofs = [
            _extend_proof(layer, index, *proofs[index // 2])
            for index in range(len(layer))
        ]

    presented = block["presented"].where(block["presented"].notna(), block["digest"])
    return block[["key", "tree", "position", "digest"]].assign(
        siblings=pd.Series([siblings for siblings, _ in proofs], block.index, object),
        sides=[sides for _, sides in proofs],
        subroot=subroot,
        root=root,
        folded_root=[
            _compute_root_from_proof(node, *proof)
            for node, proof in zip(presented, proofs, strict=True)
        ],
    )


def _extend_proof(
    layer: Sequence[str], index: int, siblings: list[str], sides: str
) -> tuple[list[str], str]:
    """Derive a node's proof from its parent's proof."""
    if index ^ 1 == len(layer):
        return siblings, ALONE + sides
    return [layer[index ^ 1], *siblings], (LEFT if index % 2 else RIGHT) + sides


def _compute_root_from_proof(node: str, siblings: Sequence[str], sides: str) -> str:
    remaining = iter(siblings)
    for side in sides:
        sibling = "" if side == ALONE else next(remaining)
        node = _sha256_hex(sibling + node if side == LEFT else node + sibling)
    return node
