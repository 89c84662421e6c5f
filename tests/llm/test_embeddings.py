"""Tests for the random projection forest against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embeddings, queries
from tallyhouse.llm.embeddings import ForestConfig
from tests.llm.support import create_typed_df, with_conflicting_columns
from tests.support import (
    to_multiset,
    collect_dicts,
    find_components,
    rows,
    read_stored_rows,
)


def create_vectors_df(spark, records):
    return with_conflicting_columns(
        create_typed_df(spark, "vec_id long, embedding array<double>", records)
    )


def reference_links(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = find_components(np.argwhere(adjacency).tolist(), range(len(matrix)))
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


@pytest.mark.parametrize(
    "forest",
    [
        ForestConfig(),
        ForestConfig(leaf_size=16, tile_size=20, min_trees=12, trees_per_pass=12),
    ],
)
def test_clusters_chains_and_duplicates_match_brute_force(spark, forest):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(32) + 0.15 * rng.standard_normal((300, 32))
    angles = 0.2 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    matrix = np.concatenate(
        (
            rng.standard_normal((400, 32)),
            cluster,
            chain,
            [cluster[0]] * 200,
            [3 * chain[0]],
        )
    )
    actual = embeddings.find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(matrix.tolist())), forest=forest
    )
    assert rows(actual) == to_multiset(reference_links(matrix))


def test_deep_trees_find_pairs_at_the_threshold_and_none_below(spark):
    rng, n_pairs = np.random.default_rng(1), 2_000
    base, orthogonal = np.linalg.qr(rng.standard_normal((n_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(n_pairs) % 2, 0.950001, 0.949999)[:, None]
    matrix = np.concatenate(
        (base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal)
    )
    forest = ForestConfig(leaf_size=8, trees_per_pass=16)
    actual = collect_dicts(
        embeddings.find_near_duplicate_vectors(
            create_vectors_df(spark, enumerate(matrix.tolist())), forest=forest
        )
    )
    assert all(row["n_links"] <= row["vec_id"] % 2 for row in actual)
    assert sum(row["n_links"] for row in actual) >= 0.99 * n_pairs


def test_tree_depth_and_count_grow_with_table_size():
    (small_depth, small_n_trees), (large_depth, large_n_trees) = (
        ForestConfig().dimensions(count, 0.95) for count in (10**4, 10**10)
    )
    assert small_depth < large_depth < 32 and small_n_trees < large_n_trees < 32


def make_cone_vectors(count: int, mean_cosine: float) -> np.ndarray:
    """Generate unit vectors around the first axis. Corresponding rows of the two halves have cosine similarity 0.950001."""
    rng = np.random.default_rng(count)
    base, orthogonal = np.linalg.qr(rng.standard_normal((count // 2, 63, 2)))[
        0
    ].transpose(2, 0, 1)
    spread = (1 - mean_cosine) * rng.chisquare(63, (count // 2, 1)) / 63
    cosine = 1 - (1 - 0.950001) / spread
    directions = base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal
    return np.concatenate(
        [
            np.hstack((np.sqrt(1 - spread), np.sqrt(spread) * direction))
            for direction in directions
        ]
    )


def find_matrix_leaves(matrix: np.ndarray) -> pa.Array:
    vectors = pa.array(list(matrix))
    fitted_forest = ForestConfig().fit(
        vectors.take(np.arange(0, len(matrix), len(matrix) // 1_000)), len(matrix), 0.95
    )
    return embeddings.find_leaves(vectors, fitted_forest, ForestConfig())


def recall(leaves: pa.Array, pairs) -> float:
    return np.mean(
        [
            not set(leaves[left].as_py()).isdisjoint(leaves[right].as_py())
            for left, right in pairs
        ]
    )


def test_anisotropic_vectors_keep_small_leaves_and_high_recall():
    comparisons = []
    for count in (10_000, 40_000):
        leaves = find_matrix_leaves(make_cone_vectors(count, 0.75))
        _, sizes = np.unique(leaves.flatten(), return_counts=True)
        comparisons.append((sizes * (sizes - 1) // 2).sum())
        assert sizes.max() < 6 * ForestConfig().leaf_size
        assert recall(leaves, ((i, i + count // 2) for i in range(3_000))) >= 0.99
    assert comparisons[1] < 7 * comparisons[0] and comparisons[1] < 0.3 * math.comb(
        40_000, 2
    )


@pytest.mark.parametrize("others", [0, 4_000, 40_000])
def test_dense_cluster_on_mean_direction_keeps_high_recall(others):
    cluster = np.eye(64)[0] + 0.028 * np.random.default_rng(0).standard_normal(
        (2_000, 64)
    )
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    links = np.argwhere(np.triu(cluster @ cluster.T >= 0.95, 1))
    assert (
        recall(
            find_matrix_leaves(
                np.concatenate((cluster, make_cone_vectors(others, 0.75)))
            ),
            links[::500],
        )
        >= 0.99
    )


def test_centering_does_not_affect_cosine_similarity(spark):
    matrix = make_cone_vectors(3_000, 0.75)
    forest = ForestConfig(recall=1 - 1e-7, leaf_size=64, trees_per_pass=100)
    assert forest.fit(pa.array(list(matrix[:1_000])), len(matrix), 0.95).centre[0] > 0.4
    actual = embeddings.find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(matrix.tolist())), forest=forest
    )
    assert rows(actual) == to_multiset(reference_links(matrix))


def make_multi_cone_vectors(count: int, cones: int) -> np.ndarray:
    """Generate vectors with :func:`make_cone_vectors` and rotate each pair into one of ``cones`` directions."""
    matrix = make_cone_vectors(count, 0.75)
    cone_ids = np.tile(np.arange(count // 2) % cones, 2)
    for cone_id, rotation in enumerate(
        np.linalg.qr(np.random.default_rng(cones).standard_normal((cones, 64, 64)))[0]
    ):
        matrix[cone_ids == cone_id] = matrix[cone_ids == cone_id] @ rotation
    return matrix


@pytest.mark.parametrize("cones", [3, 12])
def test_large_multi_topic_forest_limits_comparisons_and_keeps_high_recall(cones):
    vectors = pa.array(list(make_multi_cone_vectors(6_000, cones)))
    fitted_forest = ForestConfig().fit(vectors[:1_000], 4_000_000, 0.95)
    leaves = embeddings.find_leaves(vectors, fitted_forest, ForestConfig())
    _, sizes = np.unique(leaves[1_000:3_000].flatten(), return_counts=True)
    assert len(fitted_forest.axes) == cones - 1
    assert (sizes * (sizes - 1) // 2).sum() < 0.05 * math.comb(2_000, 2)
    assert recall(leaves, ((i, i + 3_000) for i in range(1_000, 3_000))) >= 0.99


def test_axis_shrinkage_does_not_affect_cosine_similarity(spark):
    matrix = make_multi_cone_vectors(2_000, 2)
    forest = ForestConfig(recall=1 - 1e-7, leaf_size=8, trees_per_pass=1_000)
    assert (
        forest.fit(pa.array(list(matrix[:1_000])), len(matrix), 0.95).axes is not None
    )
    actual = embeddings.find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(matrix.tolist())), forest=forest
    )
    assert rows(actual) == to_multiset(reference_links(matrix))


def test_vectors_are_not_padded_to_the_longest_length():
    vectors = pa.array(
        [*np.random.default_rng(0).standard_normal((2_000, 8)), np.ones(100_000)]
    )
    tracemalloc.start()
    leaves = embeddings.find_leaves(
        vectors, embeddings.FittedForest(4, 8, np.zeros(0)), ForestConfig()
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(leaves) == len(vectors) and peak_bytes < 20 * vectors.nbytes


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    singletons = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1.0, 2.0, 0.0]),
        (21, [-1.0, -2.0]),
        (22, [1.0] * 3_000),
    ]
    linked = [
        (30, [1.0, 2.0]),
        (30, [1.0, 2.0]),
        (31, [1e300, 2e300]),
        (32, [1e-300, 2e-300]),
        (None, [1.0, 2.1]),
    ]
    assert rows(
        embeddings.find_near_duplicate_vectors(
            create_vectors_df(spark, singletons + linked)
        )
    ) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
        + [(vec_id, 4, 30, vec_id == 30) for vec_id, _ in linked]
    )


def test_query_matches_brute_force(spark, archive):
    records = sorted(
        read_stored_rows(archive, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = reference_links(np.array([row["embedding"] for row in records]))
    assert rows(queries.embedding_near_duplicates(spark, archive)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embeddings.find_near_duplicate_vectors(
        create_vectors_df(spark, [])
    ).isEmpty()
