"""Tests for index builds: fitting centroids on a sample and exact assignment using a centroid tree."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import check_cells, clustered, distances, numbered, points_frame
from vicinage.operators import cells, centre_tree
from vicinage.operators.centre_tree import CentreTree, nearest_centres_brute_force


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 200),
    st.integers(1, 4),
    st.sampled_from([1e-20, 1, 1e20]),
    st.booleans(),
)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    seed, num_centroids, dim, scale, has_offset
):
    rng = np.random.default_rng(seed)
    centroids, points = (
        scale * (rng.integers(-9, 9, (n, dim)) + 1e6 * has_offset)
        for n in (num_centroids, 50)
    )
    dist_matrix = np.array([distances("L2", point, centroids) for point in points])
    labels, errors = CentreTree(centroids).nearest(points)
    assert (labels.tolist(), errors.tolist()) == (
        dist_matrix.argmin(axis=1).tolist(),
        dist_matrix.min(axis=1).tolist(),
    )


def test_distance_computations_grow_sublinearly_with_centroid_count():
    def measure_cost_per_vector(num_vectors: int) -> float:
        points, centroids = np.split(
            clustered(2_000 + math.isqrt(num_vectors), 16, 300).astype(np.float64),
            [2_000],
        )
        tree = CentreTree(centroids)
        assert np.array_equal(
            tree.nearest(points), nearest_centres_brute_force(points, centroids)
        )
        return tree.distances / len(points)

    cost_1m, cost_16m, cost_256m = (
        measure_cost_per_vector(1 << exponent) for exponent in (20, 24, 28)
    )
    # Each step quadruples the number of centroids.
    assert cost_1m < 1_024 / 3 and cost_16m < 2 * cost_1m and cost_256m < 2 * cost_16m


def test_fitting_centroids_per_region_on_sample_builds_converged_index(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "_REGION_ROWS", 400)
    monkeypatch.setattr(cells, "_SAMPLE_PER_CELL", 16)
    monkeypatch.setattr(centre_tree, "_LEAST_FOR_TREE", 16)
    vectors_with_duplicates = np.vstack([clustered(4_000), np.ones((2_000, 8))])
    points = {
        "copies": numbered(vectors_with_duplicates),
        "angles": numbered(clustered(6_000), "COSINE"),
    }
    check_cells(
        cells.build_converged_partition(points_frame(spark, points)).cells, points
    )
