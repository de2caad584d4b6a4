"""Tests comparing approximate reports and the fitted projection with exact results."""

import math

import numpy as np
import pytest

from tests.brute_force import group_rows, load_points, select
from vicinage import Namespace
from vicinage.operators.projection import project
from vicinage.plans import deriving, profiling
from vicinage.plans.common_sql import usable_rows
from vicinage.plans.profiling_sql import EXACT_ATTRIBUTE_PROFILE


def test_attribute_profile_is_exact_except_for_distinct_counts(spark, sample_dir):
    profile = group_rows(
        profiling.attribute_profile(spark, sample_dir), "collection_name", "attr_name"
    )
    for exact in select(sample_dir, EXACT_ATTRIBUTE_PROFILE):
        distinct = pytest.approx(exact["distinct_values"], rel=0.05, abs=1)
        assert profile.pop((exact["collection_name"], exact["attr_name"])) == [
            exact | {"distinct_values": distinct}
        ]
    assert not profile


def test_quantiles_are_actual_distances_within_rank_tolerance(spark, sample_dir):
    points = load_points(sample_dir)
    quantiles = group_rows(profiling.distance_quantiles(spark, sample_dir), "scan_id")
    for scan in select(sample_dir, f"FROM {usable_rows('saved_scans')}"):
        if scan["collection_name"] in points:
            dists = np.array(
                [
                    distance
                    for distance, _ in points[scan["collection_name"]].ranking(
                        scan["vector"]
                    )
                ]
            )
            rows = sorted(
                quantiles.pop(scan["scan_id"]),
                key=lambda row: (row["radius"], row["pct"]),
            )
            assert [(row["pct"], row["vector_count"]) for row in rows] == [
                (pct, len(dists)) for pct in (1, 5, 25, 50)
            ]
            for row in rows:
                ranks = np.flatnonzero(dists == row["radius"]) + 1
                assert (
                    np.abs(ranks - len(dists) * row["pct"] / 100).min()
                    <= 1 + len(dists) / 1000
                )
    assert not quantiles


def test_projection_maximizes_explained_variance_and_applies_to_queries(
    spark, sample_dir, tmp_path, any_limits
):
    result = deriving.reduce_dimension(spark, sample_dir, str(tmp_path))
    reduced = group_rows(result.orderBy("record_key"), "collection_name")
    points = load_points(sample_dir, where="metric = 'L2'")
    namespace = Namespace(spark, str(tmp_path))
    models = group_rows(namespace.report("projections"), "collection_name")
    assert reduced.keys() == points.keys()
    for name, original in points.items():
        dim = math.ceil(original.matrix.shape[1] / 4)
        centred = original.matrix - original.matrix.mean(axis=0)
        vectors = np.array([row["reduced"] for row in reduced[name]])
        components = np.array(models[name][0]["directions"])
        assert [row["record_key"] for row in reduced[name]] == original.keys
        assert namespace.catalog[name].dim == dim
        np.testing.assert_allclose(components @ components.T, np.eye(dim), atol=1e-9)
        np.testing.assert_allclose(
            vectors, centred @ components.T, atol=1e-6 * np.abs(centred).max()
        )
        assert (vectors**2).sum() >= 0.999 * (
            np.linalg.svdvals(centred)[:dim] ** 2
        ).sum()

    query_rows = [("shop-photos", points["shop-photos"].matrix[0].tolist())]
    queries = spark.createDataFrame(
        query_rows, "collection_name string, vector array<float>"
    )
    projected = project(queries, namespace.report("projections")).first()
    assert projected.vector == pytest.approx(reduced["shop-photos"][0]["reduced"])
