"""Find near-duplicate vectors using a forest of random-projection spill trees.

Each tree node splits its vectors by projecting them onto its own random direction, and vectors close to the split go
to both children. Vectors are compared exactly within each leaf. All splits pass through one *centre*, so the
probability of finding a pair depends only on its angle relative to that centre. This keeps dense clusters together,
whereas median splits would fragment them and miss most of their links.

The centre is the origin, unless the vectors share a direction and would all fall on one side of it. In that case it is
shifted toward their mean, which balances the leaves but widens the angles, requiring more trees. Vectors from several
topics form one cone per topic, and no centre lies inside them all, so the few principal *axes* that separate the cones
are also shrunk. This brings the cones together without increasing any pairwise distance. The cheapest shift and
shrinkage are estimated from a bounded sample. They affect only the projections, never the vectors being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    forall,
    format_string,
    lit,
    pmod,
    shiftright,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import lengths_to_offsets, group_offsets, rebatch_by_group
from tallyhouse.llm.tiles import CELL_KEY, partition_into_cells
from tallyhouse.llm.words import mix64
from tallyhouse.operators.blocks import contract_to_stars
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.scratch import materialize_and_count, stage

# Each node's direction is a slice of one shared random sequence, starting at one of this many offsets.
_NUM_DIRECTIONS = 1 << 18
# Candidate positions for the centre, as fractions of the distance from the origin to the mean.
_SHIFTS = (0, 0.5, 0.75, 0.9, 1)
# An axis is an outlier if its singular value exceeds this multiple of the median. Unstructured vectors have none.
_OUTLIER_THRESHOLD = 2.5
_COSINE_GRID = np.cos(np.linspace(math.pi, 0, 181))


class FittedForest(NamedTuple):
    """Fitted forest parameters. Each of the orthogonal ``axes`` is shrunk by a fraction equal to its squared norm."""

    depth: int
    trees: int
    centre: np.ndarray
    axes: np.ndarray | None = None

    def offsets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Centre and shrink unit vectors for splitting. No-op if their dimension differs from that of ``centre``."""
        if unit_vectors.shape[1] != len(self.centre):
            return unit_vectors
        return (
            unit_vectors
            - self.centre
            - (0 if self.axes is None else unit_vectors @ self.axes.T @ self.axes)
        )


@dataclass(frozen=True)
class ForestConfig:
    """Index settings. The depth and number of trees are derived from the number of vectors."""

    recall: float = 0.999
    """Probability of finding a neighbour exactly at the similarity threshold. Recall is higher for closer pairs."""
    min_trees: int = 8
    leaf_size: int = 256
    spill: float = 0.1
    """A vector goes to both children if its projection is within this many standard deviations of the split."""
    tile_size: int = 1_024
    """Leaves larger than two tiles of this size are split across tasks. Does not affect results."""
    trees_per_pass: int = 4
    """Number of trees shuffled at a time."""
    sample_size: int = 1_000
    """Approximate sample size for fitting the centre and axes, capped at twice this value. All vectors are indexed."""
    seed: int = 0

    def dimensions(
        self, n_vectors: int, cosines: float | np.ndarray
    ) -> tuple[int, int]:
        """Return the depth for the target leaf size and the number of trees for the target recall at ``cosines``."""
        depth = max(
            1,
            math.ceil(
                math.log(
                    self.leaf_size / max(n_vectors, 1), NormalDist().cdf(self.spill)
                )
            ),
        )
        separation_prob = _separation_probability(
            np.atleast_1d(cosines), self.spill, -self.spill
        )
        miss_prob = 1 - (1 - separation_prob) ** depth
        n_trees = self.min_trees
        while np.mean(miss_prob**n_trees) > 1 - self.recall and n_trees < 2**40:
            n_trees += 1 + n_trees // 32
        return depth, n_trees

    def fit(self, sample: pa.Array, n_vectors: int, threshold: float) -> FittedForest:
        """Fit for the target recall with the fewest comparisons, using the sample's most common vector dimension."""
        best = FittedForest(*self.dimensions(n_vectors, threshold), np.zeros(0))
        unit_vectors = _normalise_rows(
            max(
                (matrix for _, matrix in _group_by_dimension(sample)),
                key=len,
                default=np.ones((1, 1)),
            )
        )
        if len(unit_vectors) < 2:
            return best
        best_cost = math.inf
        for transform in _candidate_transforms(unit_vectors):
            centred = FittedForest(0, 0, *transform).offsets(unit_vectors)
            normalised = _normalise_rows(centred)
            squared_norms = np.maximum((centred**2).sum(axis=1), 1e-12)
            depth, n_trees = self.dimensions(
                n_vectors, 1 - (1 - threshold) / squared_norms
            )
            cosines = (normalised @ normalised.T)[np.triu_indices(len(normalised), 1)]
            shared_children = 2 * NormalDist().cdf(
                self.spill
            ) - _separation_probability(cosines, self.spill, self.spill)
            # An improvement of less than 10% may be sampling noise.
            if (cost := n_trees * np.mean(shared_children**depth)) < 0.9 * best_cost:
                best = FittedForest(depth, n_trees, *transform)
                best_cost = cost
        return best


def _candidate_transforms(
    unit_vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield candidate (centre, axes) pairs for a sample, simplest first."""
    mean = unit_vectors.mean(axis=0)
    yield from ((shift * mean, None) for shift in _SHIFTS)
    _, singular_values, axes = np.linalg.svd(unit_vectors - mean, full_matrices=False)
    if len(
        axes := axes[singular_values > _OUTLIER_THRESHOLD * np.median(singular_values)]
    ):
        yield from (
            (shift * (mean - mean @ axes.T @ axes), math.sqrt(shift) * axes)
            for shift in _SHIFTS[1:]
        )


def _separation_probability(
    cosines: np.ndarray, above: float, below: float
) -> np.ndarray:
    """Return the probability that one of two unit vectors projects ``above`` one bound and the other ``below`` another."""
    normal = NormalDist()
    step = 0.002
    grid = np.linspace(-8, 8, 1_601)
    projections = np.arange(above + step / 2, 8, step)
    z_scores = (below - _COSINE_GRID[:, None] * projections) / np.sqrt(
        np.maximum(1 - _COSINE_GRID[:, None] ** 2, 1e-12)
    )
    below_prob = np.interp(z_scores, grid, list(map(normal.cdf, grid)))
    return np.interp(
        cosines,
        _COSINE_GRID,
        2 * step * below_prob @ np.array(list(map(normal.pdf, projections))),
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``threshold``, and keep one per component.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row. An ``embedding`` that is null, empty
    or zero, or has a null or non-finite element, is never linked; nor are two of different dimensions. Rows with null
    or duplicate ids are treated like any other. Other columns are ignored, and empty input yields no rows.
    """
    hashed = vectors.select(
        "vec_id", _hash_vector(col("embedding")).alias("node"), "embedding"
    )
    aggs = (
        any_value("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    distinct_vectors, n_vectors = materialize_and_count(
        stage, hashed.filter("node IS NOT NULL").groupBy("node").agg(*aggs)
    )
    links = _links(distinct_vectors.drop("first_id"), n_vectors, threshold, forest)

    components = connected_components(links.selectExpr("node AS src", "parent AS dst"))
    nodes = with_component(distinct_vectors.drop("embedding"), "node", components)
    nodes = lookup_join(
        nodes,
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("partners").alias("partners")), "node", "left"
    )
    result = lookup_join(hashed.drop("embedding"), nodes, ["node"], "left").select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash for exact deduplication, or null if the vector has no defined direction."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    digest = format_string(
        "%016x%016x", xxhash64(vector), xxhash64(size(vector), vector)
    )
    return when(is_finite & exists(vector, lambda value: value != 0), unhex(digest))


def _links(
    distinct_vectors: DataFrame, n_vectors: int, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Return link summaries rather than all pairs: ``node``, a count of ``partners``, and a connected ``parent``."""
    sampled = distinct_vectors.filter(
        pmod(xxhash64("node"), lit(max(n_vectors, 1))) < forest.sample_size
    )
    sample = (
        sampled.orderBy("node")
        .limit(2 * forest.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    depth, n_trees, *_ = fitted = forest.fit(sample, n_vectors, threshold)

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return find_leaves(vectors, fitted, forest)

    def search_trees(first_tree: int) -> DataFrame:
        members = indexed.withColumn("bucket", explode("leaves"))
        tree = shiftright("bucket", depth + 1)
        members = members.filter(
            (tree >= first_tree) & (tree < first_tree + forest.trees_per_pass)
        )
        members = members.withColumn(
            "leaves", F.filter("leaves", lambda leaf: leaf < col("bucket"))
        )
        cells = partition_into_cells(members, col("node"), forest.tile_size)
        compare = partial(_compare_candidates, threshold=threshold)
        return stage(
            cells.mapInArrow(compare, "node binary, partners long, parent binary")
        )

    indexed = stage(
        distinct_vectors.withColumn(
            "leaves", arrow_udf(assign_leaves, "array<long>")("embedding")
        )
    )
    return union_all(map(search_trees, range(0, n_trees, forest.trees_per_pass)))


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) per dimension. Scaling rows by powers of two keeps their squares in float range."""
    lengths = vectors.value_lengths().to_numpy()
    for dim in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == dim)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        yield row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def find_leaves(
    vectors: pa.Array, fitted: FittedForest, forest: ForestConfig
) -> pa.Array:
    """Return each vector's leaf ids in ascending order. A node id packs its tree, a 1 bit, and the path from the root."""
    assignments = []
    for row_indices, matrix in _group_by_dimension(vectors):
        dim = matrix.shape[1]
        normalised = _normalise_rows(fitted.offsets(_normalise_rows(matrix))).astype(
            np.float32
        )
        sequence = np.random.default_rng(forest.seed).standard_normal(
            _NUM_DIRECTIONS + dim, np.float32
        )
        directions = np.lib.stride_tricks.sliding_window_view(sequence, dim)
        for tree in range(fitted.trees):
            rows = np.arange(len(normalised))
            nodes = np.full(len(normalised), 2 * tree + 1, np.uint64)
            for _ in range(fitted.depth):
                projections = np.einsum(
                    "ij,ij->i",
                    normalised[rows],
                    directions[mix64(nodes) % _NUM_DIRECTIONS],
                )
                left = projections <= forest.spill
                right = projections > -forest.spill
                rows = np.append(rows[left], rows[right])
                nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
            assignments.append((row_indices[rows], nodes.view(np.int64)))
    rows, leaves = map(np.concatenate, zip(*assignments))
    offsets = pa.array(lengths_to_offsets(np.bincount(rows)), pa.int32())
    return pa.ListArray.from_arrays(offsets, leaves[np.lexsort((leaves, rows))])


def _compare_candidates(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, CELL_KEY):
        for row_indices, matrix in _group_by_dimension(batch["embedding"]):
            rows = batch.drop_columns("embedding").take(row_indices)
            norms = np.linalg.norm(matrix, axis=1)
            for start, end in pairwise(group_offsets(rows, CELL_KEY)):
                cosines = matrix[start:end] @ matrix[start:end].T
                cosines /= np.outer(norms[start:end], norms[start:end])
                is_similar = np.triu(cosines >= threshold, 1)
                linked = np.flatnonzero(is_similar.any(axis=0) | is_similar.any(axis=1))
                if len(linked):
                    members = rows.take(start + linked)
                    yield _summarise_links(
                        members,
                        is_similar[np.ix_(linked, linked)]
                        & ~_duplicate_pair_mask(members),
                    )


def _duplicate_pair_mask(members: pa.RecordBatch) -> np.ndarray:
    """Flag pairs counted elsewhere. Each pair is counted in only one cell of its first shared leaf."""
    count = members.num_rows
    row = members["leaves"].value_parent_indices().to_numpy()
    earlier_leaves, leaf = np.unique(
        members["leaves"].flatten().to_numpy(), return_inverse=True
    )
    leaf_bitsets, seen_pairs = (
        np.zeros((n_rows, -(-count // 8)), np.uint8)
        for n_rows in (len(earlier_leaves), count)
    )
    np.bitwise_or.at(leaf_bitsets, (leaf, row // 8), (128 >> row % 8).astype(np.uint8))
    np.bitwise_or.at(seen_pairs, row, leaf_bitsets[leaf])
    tile = members["tile"].to_numpy()
    in_home_cell = members["at_home"].to_numpy(zero_copy_only=False)
    return np.unpackbits(seen_pairs, axis=1, count=count).view(bool) | (
        (tile[:, None] == tile) & ~in_home_cell
    )


def _summarise_links(members: pa.RecordBatch, links: np.ndarray) -> pa.RecordBatch:
    """Reduce links to a neighbour count per member, including exact duplicates, and one star graph per component."""
    neighbour_counts = np.einsum(
        "ij,j->i", links | links.T, members["copies"].to_numpy()
    )
    parents = np.arange(members.num_rows)
    for stars in contract_to_stars(
        [pa.record_batch(list(np.nonzero(links)), names=["node", "parent"])]
    ):
        parents[stars["node"].to_numpy()] = stars["parent"].to_numpy()
    summary = {
        "node": members["node"],
        "partners": neighbour_counts,
        "parent": members["node"].take(parents),
    }
    return pa.record_batch(summary).filter(neighbour_counts > 0)
