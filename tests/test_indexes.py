"""Tests for approximate indexes: cell clustering and search recall against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    check_cells,
    distances,
    group_rows,
    load_points,
    recall_by_group,
    select,
)
from tests.comparing import assert_matches_sql
from tests.frames import frame, write_tables
from vicinage import Catalog, CollectionSpec, Namespace
from vicinage.jobs import tuning
from vicinage.jobs.indexes import CELL_PERCENT_PARAM, search
from vicinage.operators.cells import build_converged_partition
from vicinage.operators.index_search import EF_SEARCH_PARAM, with_budgets
from vicinage.plans import indexing, streams
from vicinage.plans.common_sql import (
    CURRENT_VECTORS,
    RADIUS_SCANS,
    REQUESTS,
    WRITTEN_VECTORS,
    number,
    request_hits,
    usable_rows,
)
from vicinage.plans.loading_sql import BULK_RELOAD
from vicinage.sources.inputs import InputTables

IS_HNSW = "index_type = 'HNSW'"
POINTS_SCHEMA = (
    "collection_name string, metric string, record_key string, vector array<float>"
)


@pytest.fixture(scope="module")
def points(sample_dir):
    return load_points(sample_dir, where=IS_HNSW)


@pytest.fixture(scope="module")
def requests(sample_dir):
    return select(sample_dir, f"FROM {REQUESTS}")


def test_clustering_converges_and_is_independent_of_partitioning(
    spark, sample_dir, points
):
    cells = indexing.index_build(spark, sample_dir)
    check_cells(cells, points)
    inputs = InputTables(spark, sample_dir)
    rebuilt = build_converged_partition(
        inputs.catalog.only(points).usable(inputs["vec_records"].repartition(7))
    ).cells
    columns = ["collection_name", "cell", "centre", "record_count"]
    assert sorted(rebuilt.select(*columns).collect()) == sorted(
        cells.select(*columns).collect()
    )


def test_cells_are_unchanged_when_centroids_exceed_broadcast_threshold(
    spark, sample_dir, request
):
    columns = ["collection_name", "cell", "centre", "record_count"]
    broadcast_cells = sorted(
        indexing.index_build(spark, sample_dir).select(*columns).collect()
    )
    request.getfixturevalue("tight_limits")
    assert (
        sorted(indexing.index_build(spark, sample_dir).select(*columns).collect())
        == broadcast_cells
    )


def test_centroid_is_mean_of_all_assigned_vectors(spark):
    rng = np.random.default_rng(5)
    clusters = [
        rng.normal(offset, 1, (5_000, 2)).astype(np.float32) for offset in (0, 1_000)
    ]
    rows = [
        ("c", "L2", str(key), vector)
        for key, vector in enumerate(np.concatenate(clusters).tolist())
    ]
    cells = (
        build_converged_partition(
            frame(spark, POINTS_SCHEMA, rows).repartition(5), lambda *_: 2
        )
        .cells.orderBy("cell")
        .collect()
    )
    assert [cell.centre for cell in cells] == np.mean(
        clusters, axis=1, dtype=np.float64
    ).astype(np.float32).tolist()


@pytest.mark.parametrize(("m", "cells"), [(4, 3), (12, 8), (128, 80)])
def test_min_probed_cells_scales_with_m(spark, m, cells):
    schema = "request_id long, collection_name string, metric string, vector array<float>, topk int, ef_search int"
    queries = frame(spark, schema, [(1, "c", "L2", [0.0], 1)])
    spec = CollectionSpec("c", 1, params={"M": m})
    assert (
        with_budgets(queries, Catalog(spark, [spec]), ["request_id"]).first().min_cells
        == cells
    )


def test_recall_for_each_metric(spark, sample_dir, points, requests, any_limits):
    recalls = recall_by_group(
        lambda request: request["metric"],
        indexing.knn_approx(spark, sample_dir),
        requests,
        points,
        10,
    )
    assert len(recalls) == 3
    assert min(recalls.values()) >= 0.9


def test_recall_for_unclustered_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    metrics = ["L2", "IP", "COSINE"]
    vectors = iter(rng.normal(size=(20_000, 48)).astype(np.float32).tolist())
    tables = {
        "vec_collections": [(metric, 48, "HNSW", metric, {}) for metric in metrics],
        "vec_records": [
            (metric, str(key), next(vectors), {})
            for metric in metrics
            for key in range(6_000)
        ],
        "knn_requests": [
            (request_id, None, metrics[request_id % 3], 10, next(vectors))
            for request_id in range(150)
        ],
    }
    data_dir = write_tables(spark, tmp_path, **tables)
    hits = indexing.knn_approx(spark, data_dir)
    requests = select(data_dir, f"FROM {REQUESTS}")
    assert (
        min(
            recall_by_group(
                lambda request: request["metric"],
                hits,
                requests,
                load_points(data_dir),
                10,
            ).values()
        )
        >= 0.9
    )


def test_flat_search_is_exact_and_recall_meets_target_for_each_ef_search(
    spark, sample_dir, requests
):
    def get_target_recall(request: dict) -> float:
        ef_search = request["ef_search"] if (request["ef_search"] or 0) > 0 else 100
        return (
            1.0
            if request["index_type"] == "FLAT"
            else 0.95 if ef_search >= 200 else 0.9 if ef_search >= 100 else 0.5
        )

    topk_requests = [request for request in requests if (request["topk"] or 0) > 0]
    recalls = recall_by_group(
        get_target_recall,
        indexing.knn_params(spark, sample_dir),
        topk_requests,
        load_points(sample_dir),
    )
    assert len(recalls) == 4
    assert all(recall >= target for target, recall in recalls.items())


def test_filtered_search_returns_full_top_k(spark, sample_dir, requests):
    predicate = f"""attrs['state'] = 'live' AND {number("attrs['price']")} < 30"""
    filtered_points = load_points(sample_dir, where=f"{IS_HNSW} AND {predicate}")
    hits = indexing.knn_filtered_approx(spark, sample_dir)
    assert (
        recall_by_group(lambda _: "all", hits, requests, filtered_points, 10)["all"]
        >= 0.9
    )


def test_radius_scans_have_high_recall_and_no_false_positives(
    spark, sample_dir, points
):
    hits_by_scan = group_rows(indexing.scan_radius_approx(spark, sample_dir), "scan_id")
    found_count = 0
    expected_count = 0
    for scan in select(sample_dir, f"FROM {RADIUS_SCANS}"):
        if scan["collection_name"] in points:
            ranking = points[scan["collection_name"]].ranking(scan["vector"])
            expected = {hit for hit in ranking if hit[0] <= scan["max_dist"]}
            matches = [
                (row["distance"], row["record_key"])
                for row in hits_by_scan.pop(scan["scan_id"], [])
            ]
            assert len(expected.intersection(matches)) == len(matches)
            assert len(expected) < 50 or len(matches) >= 0.8 * len(expected)
            found_count = found_count + len(matches)
            expected_count = expected_count + len(expected)
    assert not hits_by_scan
    assert found_count >= 0.95 * expected_count > 0


def test_search_after_writes_finds_new_vectors_and_excludes_stale_ones(
    spark, sample_dir, requests
):
    current = load_points(sample_dir, usable_rows(CURRENT_VECTORS), IS_HNSW)
    result = indexing.index_refresh_search(spark, sample_dir)
    assert recall_by_group(lambda _: "all", result, requests, current, 10)["all"] >= 0.9

    written_vectors = group_rows(
        select(sample_dir, f"FROM {WRITTEN_VECTORS}"), "collection_name", "record_key"
    )
    hits = group_rows(result, "request_id", "record_key")
    hit_flags = [
        (request["request_id"], key) in hits
        for request in requests
        if request["collection_name"] in current
        for _, key in current[request["collection_name"]].ranking(request["vector"])[
            :10
        ]
        if (request["collection_name"], key) in written_vectors
    ]
    assert np.mean(hit_flags) >= 0.85


def test_reported_recall_matches_brute_force_and_increases_with_ef_search(
    spark, sample_dir, points, requests, tmp_path
):
    rows = (
        indexing.recall_by_budget(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    trials_by_request = group_rows(rows, "request_id")
    for request in requests:
        if request["collection_name"] in points:
            ranking = points[request["collection_name"]].ranking(request["vector"])
            trials = trials_by_request.pop(request["request_id"])
            assert sorted(trial["ef_search"] for trial in trials) == [10, 50, 100, 200]
            for trial in trials:
                hits = [hit for hit in ranking if hit[1] in trial["found_keys"]]
                assert [key for _, key in hits] == trial["found_keys"]
                assert (len(hits), trial["true_cutoff"]) == (
                    len(ranking[:10]),
                    ranking[:10][-1][0],
                )
                assert trial["recall"] == np.mean(
                    [distance <= trial["true_cutoff"] for distance, _ in hits]
                )
    assert not trials_by_request
    mean_recalls = [
        np.mean([row["recall"] for row in group])
        for _, group in sorted(group_rows(rows, "ef_search").items())
    ]
    assert mean_recalls == sorted(mean_recalls)
    assert mean_recalls[2] >= 0.9 and mean_recalls[3] >= 0.95

    summary = Namespace(spark, str(tmp_path)).report(tuning.RECALL_SUMMARY)
    num_scored = (
        summary.where("collection_name = 'shop-photos' and ef_search = 50")
        .first()
        .records_scored
    )
    assert num_scored < 0.6 * len(points["shop-photos"].keys)


def test_tuned_parameters_are_saved_and_generalize_to_held_out_requests(
    spark, sample_dir, points, requests, tmp_path
):
    tuning_results = {
        row.collection_name: row
        for row in indexing.index_tune(spark, sample_dir, str(tmp_path)).collect()
    }
    namespace = Namespace(spark, str(tmp_path))
    assert tuning_results.keys() == namespace.indexed.keys()
    for name, result in tuning_results.items():
        params = namespace.catalog[name].params
        assert params[CELL_PERCENT_PARAM] == str(result.cell_percent)
        assert params[EF_SEARCH_PARAM] == str(result.ef_search)
        assert result.outcome != "no_requests" or (
            result.cell_percent,
            result.ef_search,
        ) == (100, 100)
        assert (
            (result.outcome == "no_requests")
            == (result.tuning_requests == 0)
            == (result.recall_error is None)
        )

    shop_result = tuning_results["shop-photos"]
    assert shop_result.outcome == "tuned"
    assert (
        shop_result.recall >= indexing.TARGET_RECALL
        and shop_result.held_out_recall >= 0.9
    )
    assert shop_result.distances_per_request < len(points["shop-photos"].keys) / 2
    default_ef_requests = InputTables(spark, sample_dir).requests.withColumns(
        {"topk": F.lit(10), "ef_search": F.lit(0)}
    )
    assert (
        recall_by_group(
            lambda _: "all",
            search(namespace, default_ef_requests),
            requests,
            points,
            10,
        )["all"]
        >= 0.93
    )


def test_streamed_vectors_are_assigned_to_nearest_cell_exactly_once(
    spark, sample_dir, points, tmp_path
):
    current = load_points(sample_dir, usable_rows(CURRENT_VECTORS), IS_HNSW)
    rows = (
        streams.stream_index_refresh(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    assert group_rows(rows, "collection_name").keys() == current.keys()
    for name, group in group_rows(rows, "collection_name").items():
        group.sort(key=lambda row: row["record_key"])
        assert [row["record_key"] for row in group] == current[name].keys
        assert [row["vector"] for row in group] == current[name].matrix.tolist()
        centroids = dict(sorted((row["cell"], row["centre"]) for row in group))
        vectors = current[name].in_cell_space()
        nearest = np.array(
            [distances("L2", centroid, vectors) for centroid in centroids.values()]
        ).argmin(axis=0)
        assert [row["cell"] for row in group] == np.array(list(centroids))[
            nearest
        ].tolist()
        training_size = (
            len(np.unique(points[name].matrix, axis=0)) if name in points else 0
        )
        assert training_size < 100 or math.sqrt(training_size) / 2 <= len(
            centroids
        ) <= 2 * math.sqrt(training_size)

    nonempty_cells = (
        Namespace(spark, str(tmp_path)).cells().where("record_count != 0").collect()
    )
    expected_counts = {
        cell: len(group)
        for cell, group in group_rows(rows, "collection_name", "cell").items()
    }
    assert {
        (row.collection_name, row.cell): row.record_count for row in nonempty_cells
    } == expected_counts


def test_maintenance_rebuilds_only_stale_indexes_and_preserves_exact_search(
    spark, sample_dir, tmp_path
):
    health = {
        row.collection_name: row
        for row in indexing.index_maintain(spark, sample_dir, str(tmp_path)).collect()
    }
    namespace = Namespace(spark, str(tmp_path))
    reloaded_sql = usable_rows(f"({BULK_RELOAD})")
    current = load_points(sample_dir, reloaded_sql, IS_HNSW)
    assert health.keys() == current.keys()
    assert all(
        row.record_count == len(current[name].keys) for name, row in health.items()
    )
    assert [
        name
        for name, row in health.items()
        if row.stale or row.cells_after != row.cells
    ] == ["empty"]
    check_cells(namespace.cells(["empty"]), {"empty": current["empty"]})

    hits = search(namespace, InputTables(spark, sample_dir).requests, exact=True)
    assert_matches_sql(
        hits, sample_dir, request_hits(f"(FROM {reloaded_sql} WHERE {IS_HNSW})")
    )
