"""Tests for projected nearest-neighbour search, compared with brute-force k-NN."""

import math

import numpy as np
import pytest

from wagelens.llm import projected_search
from wagelens.llm.kd_tree import KdTree
from wagelens.llm.neighbours import IndexShape, NeighbourIndex, recall
from wagelens.llm.projected_search import (
    BlockIndex,
    chi_square_quantile,
    projection_matrix,
)
from wagelens.sources.tables import create_small_dataframe

SCHEMA = "vec_id long, embedding array<double>"
SMALL_BLOCKS = IndexShape(block_vectors=200, block_queries=16, sample_vectors=500)


def brute_force_knn(vectors, query_id):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    nearest = [idx for idx in np.argsort(distances, kind="stable") if idx != query_id][
        :10
    ]
    return [
        (query_id, rank, idx, pytest.approx(distances[idx]))
        for rank, idx in enumerate(nearest, 1)
    ]


def test_chi_square_quantile_matches_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_kd_tree_yields_all_points_in_distance_order(count):
    points = np.random.default_rng(1).integers(9, size=(count, 3)).astype(float)
    batches = list(KdTree(points).nearest_first(np.array([1.0, 2.0, 20.0])))
    assert sorted(idx for indices, _ in batches for idx in indices) == list(
        range(count)
    )
    distances = [
        distance for _, batch_distances in batches for distance in batch_distances
    ]
    assert distances == sorted(((points - [1, 2, 20]) ** 2).sum(axis=1))


def test_search_terminates_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(5000, 32)
    )
    points = vectors @ projection_matrix(32, 12, 1)
    verified_rows = []
    original_distances = projected_search.squared_distances

    def spy_squared_distances(table, rows, vector):
        verified_rows.extend(rows)
        return original_distances(table, rows, vector)

    monkeypatch.setattr(projected_search, "squared_distances", spy_squared_distances)
    index = BlockIndex(np.arange(5000), vectors, points)
    ids, _ = index.search(
        7, vectors[7], points[7], 10, chi_square_quantile(0.99, 12), math.inf
    )
    assert ids.tolist() == [row[2] for row in brute_force_knn(vectors, 7)]
    assert len(verified_rows) < 200


def test_recall_across_blocks_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 24))
    vectors[::3] = vectors[0]
    df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = NeighbourIndex(df, shape=SMALL_BLOCKS)
    queries_df = df.filter("vec_id % 25 = 0")
    exact_df = index.search(queries_df, confidence=1).cache()
    expected = [
        row
        for query_id in range(0, 1500, 25)
        for row in brute_force_knn(vectors, query_id)
    ]
    assert sorted(exact_df.collect()) == expected
    assert recall(index.search(queries_df), exact_df) >= 0.95
    assert recall(index.search(queries_df, confidence=0.001), exact_df) < 0.8
    exact_df.unpersist()


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    valid = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [1.0, 1.0]),
        (11, [1.0, -1.0]),
        (13, [4.0]),
    ]
    df = create_small_dataframe(
        spark, [*enumerate(invalid), (None, [1.0, 0.0]), *valid], SCHEMA
    )
    df = df.selectExpr("*", "'x' AS id", "'x' AS vector", "'x' AS cell", "'x' AS score")
    neighbours_df = NeighbourIndex(df).search(
        df.filter("vec_id IS NULL OR vec_id <= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (10, 1, 11, 1.0),
        (10, 2, 12, 1.0),
        (10, 3, 13, 3.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    queries_df = create_small_dataframe(spark, [(1, [1.0])], SCHEMA)
    assert NeighbourIndex(queries_df.limit(0)).search(queries_df).collect() == []
