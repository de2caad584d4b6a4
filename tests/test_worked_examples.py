"""Tests for plans on small one-dimensional datasets, with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.frames import write_tables
from vicinage.plans import all_plans

CATALOG = [
    (name, 1, "FLAT", "L2", {})
    for name in ("c", "lone", "outlet-photos", "shop-photos")
]


def make_record(
    key: str, position: float, collection: str = "c", **attrs: str
) -> tuple:
    return collection, key, [float(position)], attrs


def write(seq: int, key: str, field: str, value: str, day: int = 1) -> tuple:
    return seq, seq, "c", key, field, value, None, datetime(2025, 3, day)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan_name: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_tables(spark, tmp_path, vec_collections=CATALOG, **tables)
        return sorted(all_plans()[plan_name](spark, data_dir).collect())

    return run_plan


def test_knn_refresh_reports_added_removed_and_reranked_hits(run):
    records = [make_record("a", 1), make_record("b", 2), make_record("c", 3)]
    writes = [
        write(2, "a", "VECTOR", "[9]"),
        write(1, "a", "VECTOR", "[0]"),
        write(3, "new", "VECTOR", "[2.5]"),
    ]
    changes = run(
        "knn_refresh",
        vec_records=records,
        field_writes=writes,
        knn_requests=[(7, None, "c", 2, [0.0])],
    )
    assert changes == [(7, "a", 1, None), (7, "b", 2, 1), (7, "new", None, 2)]


def test_inner_product_ranks_large_norm_vectors_higher(run):
    records = [make_record(f"k{n:02d}", n) for n in range(1, 13)]
    requests = [(1, None, "c", 1, [1.0])]
    agreement = run("metric_agreement", vec_records=records, knn_requests=requests)
    assert agreement == [
        ("c", "COSINE", 1, 10, 1),
        ("c", "IP", 1, 8, 0.8),
        ("c", "L2", 1, 10, 1),
    ]


def test_as_of_lookup_returns_highest_sequence_write_at_lookup_time(run):
    writes = [write(5, "a", "x", "new", day=10), write(2, "a", "x", "late", day=12)]
    lookups = [(day, "c", "a", ["x"], datetime(2025, 3, day)) for day in (9, 10, 13)]
    tables = {
        "vec_records": [make_record("a", 0, x="stored")],
        "field_writes": writes,
        "lookup_requests": lookups,
    }
    assert [row[3:] for row in run("get_fields_as_of", **tables)] == [
        ("stored", None),
        ("new", 5),
        ("new", 5),
    ]


def test_lenient_import_preserves_attributes_and_uses_last_valid_line(run):
    lines = [
        (1, "c", "a", "[1]"),
        (2, "c", "a", "(x,,2)"),
        (3, "c", "a", "[inf]"),
        (4, "c", "new", "[0, 5]"),
    ]
    imported = run(
        "import_lenient_load",
        vec_records=[make_record("a", 9, x="kept"), make_record("b", 9)],
        vector_lines=lines,
    )
    assert imported == [("c", "a", 2, 2, [2], ["x=kept"]), ("c", "new", 4, 1, [0], [])]
