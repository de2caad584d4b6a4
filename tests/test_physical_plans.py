"""Tests for physical plans: column pruning, predicate pushdown, shuffles and join strategies."""

import re

import numpy as np
import pytest

from tests.frames import physical_plan
from vicinage import Collection, CollectionSpec, SavedCollection
from vicinage.plans import all_plans, scanning, searching
from vicinage.sources.inputs import InputTables


def record_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and "record_key" in node
    ]


def test_single_search_uses_top_k_without_shuffle(spark, data_dir):
    plan = physical_plan(searching.knn_exact(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_key_prefix_is_pushed_down_and_vector_column_is_pruned(spark, data_dir):
    collection = Collection(
        CollectionSpec("any", 32), InputTables(spark, data_dir)["vec_records"]
    )
    (scan,) = record_scans(physical_plan(collection.scan("sku:1*7")))
    assert "StringStartsWith(record_key,sku:1)" in scan
    assert "ReadSchema: struct<record_key:string>" in scan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("scan_match", "vector|attrs"),
        ("scan_filter", "vector"),
        ("scan_radius", "attrs"),
    ],
)
def test_scans_prune_unused_columns_and_avoid_shuffles(spark, data_dir, name, unread):
    plan = physical_plan(all_plans()[name](spark, data_dir))
    (scan,) = record_scans(plan)
    assert not re.search(f"ReadSchema.*({unread})", scan)
    assert not re.search(r"\bExchange\b", plan)


def test_collection_filter_is_pushed_down(spark, data_dir):
    (scan,) = record_scans(physical_plan(scanning.scan_radius(spark, data_dir)))
    assert re.search(r"PushedFilters.*In\(collection_name", scan)


def test_index_search_reads_only_probed_cells_after_write(spark, namespace):
    collection = SavedCollection.create(namespace, "grid", 2, "HNSW")
    collection.bulk_load(np.indices((30, 30)).reshape(2, -1).T)
    collection.build_index()
    collection.bulk_load(np.ones((1, 2)))
    plan = physical_plan(collection.knn([5, 5], 3, ef_search=20))
    vector_scans = [scan for scan in record_scans(plan) if "vector" in scan]
    assert len(vector_scans) == 2
    assert all(
        re.search(r"PushedFilters.*In\(cell, \[\d+,\d+\]\)", scan)
        for scan in vector_scans
    )
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["knn_multi_vector", "knn_by_key"])
def test_searches_apply_partial_top_k_before_shuffle_and_avoid_cross_joins(
    spark, data_dir, name
):
    plan = physical_plan(all_plans()[name](spark, data_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
