"""Test the range join and nearest-neighbour search against brute-force pairwise dot products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if

from lateclock.llm.neighbours import Candidates, Quantised, nearest_neighbours
from lateclock.llm.range_join import choose_pivots, embedding_groups, assign_cells
from tests.llm.support import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 6,
    [None] + [1.0] * 5,
    [math.nan] * 6,
    [-math.inf] + [1.0] * 5,
]


def make_random_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate vectors with widely varying norms: 20% exact duplicates and 20% near-duplicates."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(count, dim)) * 10 ** rng.uniform(-1, 1, (count, 1))
    matrix[::5] = matrix[0]
    matrix[1::5] = matrix[1] * (1 + 0.002 * rng.normal(size=matrix[1::5].shape))
    return matrix.astype(np.float32).astype(float)


def reference_dot_products(matrix: np.ndarray) -> np.ndarray:
    return np.cumsum(matrix[:, None] * matrix, axis=2)[..., -1]


@pytest.mark.parametrize(
    "size, min_cosine, tiling",
    [
        (6, 0.9, {}),
        (6, 0.9, {"cell_rows": 10}),
        (6, 0.9, {"cell_rows": 10, "block_values": 120}),
        (3, 0.995, {"cell_rows": 1}),
        (3, 0.995, {"cell_rows": 10, "block_values": 180}),
        (6, 0.8, {"cell_rows": 10, "max_pivots": 3, "block_values": 240}),
    ],
)
def test_link_counts_and_groups_match_brute_force(spark, size, min_cosine, tiling):
    matrix = make_random_vectors(0, 500, size)
    dot_products = reference_dot_products(matrix)
    norms = np.sqrt(dot_products.diagonal())
    adjacency = dot_products / np.outer(norms, norms) >= min_cosine
    groups = reference_connected_components(range(500), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()) - 1, groups[i], groups[i] == i) for i in range(500)
    ]
    expected += [(i, 0, i, True) for i in range(500, 500 + len(INVALID_VECTORS))]
    vectors = with_conflicting_columns(embeddings(spark, [*matrix, *INVALID_VECTORS]))
    assert_rows_equal(embedding_groups(vectors, min_cosine, **tiling), expected)


def test_cosine_threshold_is_inclusive_and_exact(spark):
    vectors = embeddings(spark, [[3.0, 4.0], [0.0, 1.0]])
    assert embedding_groups(vectors, 0.8).filter("kept").count() == 1
    assert embedding_groups(vectors, math.nextafter(0.8, 1)).filter("kept").count() == 2


def test_grouping_separates_dimensions_and_counts_duplicate_rows(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [2.0, -0.0],
        [1.0, 0.0, 0.0],
        [5.0, 0.1, 0.0],
        [1.0, 0.0],
    ]
    expected = [(1, 2, 1, True)] * 2 + [
        (2, 2, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    actual = embedding_groups(embeddings(spark, vectors, [1, 1, 2, 3, 4, None]))
    assert_rows_equal(actual, [*expected, (None, 0, None, True)])


def test_clustered_vectors_probe_few_cells(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 64)).repeat(25, axis=0) + 0.05 * rng.normal(
        size=(1000, 64)
    )
    df = embeddings(spark, matrix).toDF("node", "embedding")
    assigned_df = assign_cells(df, choose_pivots(df, 200, 0.9), 0.9)
    assert assigned_df.agg(avg(F.size("visits"))).first()[0] < 5


def test_isotropic_vectors_are_replicated_to_half_of_the_regions(spark):
    df = embeddings(spark, np.random.default_rng(1).normal(size=(1000, 64)))
    df = df.toDF("node", "embedding")
    assigned_df = assign_cells(df, choose_pivots(df, 72, 0.9), 0.9, region_cells=8)
    assert assigned_df.agg(F.max(F.size("visits"))).first()[0] == 5


@pytest.mark.parametrize("noise", [0.05, 0.15])
def test_large_near_duplicate_cluster_fits_one_pivot_ball_without_replication(
    spark, noise
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 64))
    matrix[:1000] = matrix[0] + noise * matrix[:1000]
    df = embeddings(spark, matrix).toDF("node", "embedding")
    assigned_df = assign_cells(df, choose_pivots(df, 30, 0.9), 0.9).filter(
        "node < 1000"
    )
    ((home_cell, probes),) = assigned_df["home", "visits"].distinct().collect()
    assert home_cell.region % 2 == 1 and not probes
    groups = embedding_groups(embeddings(spark, matrix), cell_rows=100).groupBy(
        "n_links"
    )
    assert_rows_equal(groups.agg(count_if("kept")), [(999, 1), (0, 2000)])


@pytest.mark.parametrize("size", [1, 64, 1500])
def test_exact_dot_product_is_within_quantisation_bounds(size):
    matrix = make_random_vectors(2, 80, size)
    lower, upper = Quantised.of(matrix).product_bounds(Quantised.of(matrix))
    dot_products = matrix @ matrix.T
    norms = np.linalg.norm(matrix, axis=1)
    assert ((lower <= dot_products) & (dot_products <= upper)).all()
    assert (upper - lower < 0.06 * np.outer(norms, norms)).all()


@pytest.mark.parametrize("k, block_rows", [(20, 16_384), (3, 25), (1000, 100)])
def test_neighbours_match_brute_force_with_ties_broken_by_lowest_id(
    spark, k, block_rows
):
    matrix = make_random_vectors(3, 400, 6)
    expected = []
    for query_id, scores in list(enumerate(reference_dot_products(matrix)))[::7]:
        ranked = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)
        ]
    vectors = with_conflicting_columns(
        embeddings(spark, [*matrix, *INVALID_VECTORS, *INVALID_VECTORS])
    )
    actual = nearest_neighbours(
        vectors.filter("vec_id % 7 = 0"), vectors, k, block_rows
    )
    assert_rows_equal(actual, expected, tolerance=0)


@pytest.mark.parametrize(
    "k, size, spread", [(20, 16, 0), (5, 3, 30), (5000, 4, 1), (20, 1, 0)]
)
def test_search_returns_exact_top_k_across_candidate_chunks(k, size, spread):
    matrix = make_random_vectors(4, 12_000, size)
    matrix *= 10.0 ** np.random.default_rng(5).integers(
        -spread, spread + 1, (len(matrix), 1)
    )
    ids = np.arange(len(matrix))
    for result in Candidates(ids, matrix, k).search(ids[:40], matrix[:40]).to_pylist():
        scores = np.cumsum(matrix[result["query_id"]] * matrix, axis=1)[:, -1]
        ranked = np.argsort(-scores, kind="stable")
        top_k = ranked[ranked != result["query_id"]][:k]
        assert (result["vec_ids"], result["scores"]) == (
            top_k.tolist(),
            scores[top_k].tolist(),
        )


def test_neighbour_search_deduplicates_rows_and_ignores_mismatched_dimensions(spark):
    values = [
        [1.0, 0.0],
        [1.0, 0.0],
        [2.0, 1.0],
        [2.0, 1.0],
        [-1.0, 0.0],
        [9.0],
        [9.0, 9.0],
    ]
    vectors = embeddings(spark, values, [0, 0, 1, 1, 2, 3, None])
    actual = nearest_neighbours(vectors.filter("vec_id IN (0, 3)"), vectors)
    assert_rows_equal(actual, [(0, 1, 1, 2.0), (0, 2, 2, -1.0)])
