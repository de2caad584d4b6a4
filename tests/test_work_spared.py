"""Tests for pruning and data skipping in searches and lookups."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import clustered, distances
from tests.frames import frame, physical_plan, rows_read
from tests.test_physical_plans import record_scans
from vicinage import Catalog, CollectionSpec, Namespace, SavedCollection, settings
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.indexes import build_indexes, rebuild_stale_indexes, search
from vicinage.jobs.scanning import scan_saved_records
from vicinage.operators.neighbours import Pruning, nearest, probe_for_nearest
from vicinage.operators.pruning import MAX_FILTER_VALUES, prune_to_groups
from vicinage.operators.routing import build_routing_table
from vicinage.sources.inputs import SCHEMAS

POINTS_SCHEMA = (
    "collection_name string, metric string, record_key string, vector array<float>"
)
REQUESTS_SCHEMA = "request_id long, collection_name string, metric string, vector array<float>, topk int, ef_search int"


def make_points(spark, matrix: np.ndarray, metric: str = "L2"):
    return frame(
        spark,
        POINTS_SCHEMA,
        [("c", metric, str(key), vector) for key, vector in enumerate(matrix.tolist())],
    )


def scored_fraction(probes_df, total_pairs: int) -> float:
    return probes_df.agg(F.sum("record_count")).first()[0] / total_pairs


VECTORS = clustered(6_000)


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> Namespace:
    """Build two indexed collections, split into many small files to simulate a much larger dataset."""
    catalog = Catalog(
        spark, [CollectionSpec(name, 8, "HNSW") for name in ("c", "unasked")]
    )
    rows = [
        (name, str(key), vector, {})
        for name in catalog
        for key, vector in enumerate(VECTORS.tolist())
    ]
    namespace = recreate_collections(
        Namespace(spark, str(tmp_path_factory.mktemp("indexed"))), catalog
    )
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 300)
    try:
        build_indexes(namespace, catalog, frame(spark, SCHEMAS["vec_records"], rows))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    return namespace


@pytest.mark.parametrize("exact", [False, True])
def test_every_search_strategy_pushes_down_collection_and_cell_filters(
    spark, indexed, any_limits, exact
):
    hits_df = search(
        indexed,
        frame(spark, REQUESTS_SCHEMA, [(1, "c", "L2", VECTORS[7].tolist(), 3, 20)]),
        exact,
    )
    (scan,) = record_scans(physical_plan(hits_df))
    pushed_filters = re.search("PushedFilters: (.*)", scan)[1]
    assert "EqualTo(collection_name,c)" in pushed_filters
    assert (
        len(
            re.search(r"(?:In|EqualTo)\(cell, ?\[?([\d,]+)", pushed_filters)[1].split(
                ","
            )
        )
        <= 8
    )
    assert hits_df.where("hit_rank = 1").first().record_key == "7"


def test_radius_scan_prunes_cells_without_losing_matches(indexed):
    collection = SavedCollection(indexed, "c")
    radius = (VECTORS[0], 4.0)
    expected = np.flatnonzero(distances("L2", VECTORS[0], VECTORS) <= 4)
    assert (
        sorted(int(key) for (key,) in collection.scan(radius=radius).collect())
        == expected.tolist()
    )
    assert rows_read(collection.scan(radius=radius)) <= len(VECTORS) / 4


def test_point_lookup_reads_one_file_of_indexed_collection(spark, indexed):
    assert 0 < rows_read(indexed.records(["c"], ["3210"])) <= 600
    matches_df = scan_saved_records(
        indexed, frame(spark, SCHEMAS["saved_scans"], [(1, "c", "32\\10")])
    )
    assert matches_df.select("scan_id", "record_key").collect() == [(1, "3210")]
    scans = record_scans(physical_plan(matches_df))
    assert scans and all("EqualTo(record_key,3210)" in scan for scan in scans)


def test_exact_indexed_search_scores_small_fraction_of_pairs(spark, indexed):
    requests_df = frame(
        spark,
        REQUESTS_SCHEMA,
        [(n, "c", "L2", (VECTORS[n] + 0.25).tolist(), 10) for n in range(50)],
    )
    members_df, cells_df = indexed.index(["c"])
    members_df = members_df.select("collection_name", "cell", "record_key", "vector")
    probes_df = probe_for_nearest(
        requests_df,
        members_df,
        build_routing_table(cells_df),
        ["request_id"],
        Pruning.exact(spark),
    )
    assert scored_fraction(probes_df, 50 * len(VECTORS)) < 0.06


def test_exact_self_join_scored_fraction_decreases_with_data_size(spark):
    def measure_fraction(count: int) -> float:
        records_df = make_points(spark, np.random.default_rng(0).random((count, 3)))
        pruning = Pruning(0, 128)
        queries_df = records_df.withColumnRenamed("record_key", "source").withColumn(
            "topk", F.lit(10)
        )
        return scored_fraction(
            probe_for_nearest(
                queries_df, *pruning.cells(records_df), ["source"], pruning
            ),
            count**2,
        )

    assert measure_fraction(16_000) < min(measure_fraction(2_000) / 4, 0.05)


def test_prunes_cells_when_count_exceeds_max_filter_values(spark, tmp_path):
    cells_df = spark.range(200_000).selectExpr(
        "if(id < 100000, 'c', 'unasked') collection_name", "int(id % 100000) cell"
    )
    cells_df.write.option("maxRecordsPerFile", 5_000).parquet(
        path := str(tmp_path / "cells")
    )
    requested_df = cells_df.where(
        "collection_name = 'c' and cell % 50000 between 10000 and 24999 and cell % 2 = 0"
    )
    pruned_df = prune_to_groups(spark.read.parquet(path), requested_df)
    assert (
        requested_df.count() > MAX_FILTER_VALUES
        and requested_df.subtract(pruned_df).isEmpty()
    )
    assert rows_read(pruned_df) == 30_000


@pytest.mark.parametrize("broadcast_queries", [100, 2])
def test_large_topk_preserves_pre_shuffle_limit_for_other_requests(
    spark, monkeypatch, broadcast_queries
):
    monkeypatch.setattr(
        settings,
        "BROADCAST_QUERIES",
        replace(settings.BROADCAST_QUERIES, default=broadcast_queries),
    )
    requests = [
        (n, "c", "L2", VECTORS[n].tolist(), topk)
        for n, topk in enumerate([10, 3, 1_500])
    ]
    hits_df = nearest(
        frame(spark, REQUESTS_SCHEMA, requests),
        make_points(spark, VECTORS),
        ["request_id"],
    )
    assert "row_number(), 10, Partial" in physical_plan(hits_df)
    assert sorted(hits_df.groupBy("request_id").count().collect()) == [
        (0, 10),
        (1, 3),
        (2, 1_500),
    ]


def test_drift_alone_makes_an_index_stale(spark, namespace):
    drifted, unchanged = (
        SavedCollection.create(namespace, name, 8, "HNSW")
        for name in ("moved", "still")
    )
    for collection in (drifted, unchanged):
        collection.bulk_load(VECTORS[:400])
    build_indexes(namespace)
    drifted.bulk_load(VECTORS[:200] + 50)
    drifted_stats, unchanged_stats = sorted(rebuild_stale_indexes(namespace).collect())
    assert (
        drifted_stats.stale and drifted_stats.record_count == drifted_stats.built_count
    )
    assert drifted_stats.mean_error_after < drifted_stats.mean_error / 10
    assert (
        not unchanged_stats.stale
        and unchanged_stats.mean_error_after
        == pytest.approx(unchanged_stats.mean_error)
    )
