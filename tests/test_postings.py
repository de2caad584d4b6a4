"""Tests that scans using postings (inverted indexes) match a full scan while reading a fraction of the data."""

import pytest

from tests.conftest import configured
from tests.frames import file_traffic, frame, rows_read
from vicinage import Catalog, Collection, CollectionSpec, Namespace, SavedCollection
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.scanning import scan_saved_records
from vicinage.operators import postings
from vicinage.operators.scans import check_scans, run_scans
from vicinage.sources.inputs import SCHEMAS
from vicinage.sources.tables import ATTRIBUTE_POSTINGS, KEY_POSTINGS, TRIGRAM_COUNTS

RECORDS = 40_000
LONG_KEY = "x" * 300 + "abc"
LONG_NOTE = "n" * 100


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> SavedCollection:
    """Create a collection, build its postings, then apply further writes."""
    records = spark.range(RECORDS).selectExpr(
        "'c' as collection_name",
        "if(id < 3, string(id), left(md5(string(id)), 12)) as record_key",
        "transform(sequence(1, 64), place -> float(hash(id, place) / 2e9)) as vector",
        "map('owner', 'o' || id % 500, 'price', string(id % 1000), 'state', if(id % 2 = 0, 'live', 'sold')) as attrs",
    )
    namespace = Namespace(spark, str(tmp_path_factory.mktemp("posted")))
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 2_000}):
        collection = SavedCollection(
            recreate_collections(
                namespace, Catalog(spark, [CollectionSpec("c", 64)]), records
            ),
            "c",
        )
    collection.build_postings()
    writes = [
        ("1", "price", "500"),
        ("2", "price", "-0"),
        ("new-abc", "owner", "o7"),
        (LONG_KEY, "note", LONG_NOTE),
    ]
    collection.set_fields(
        frame(spark, "record_key string, field_name string, field_value string", writes)
    )
    return collection


def make_scans(spark, *scan_specs: tuple):
    rows = [
        (scan_id, "c", pattern, None, None, conditions)
        for scan_id, (pattern, conditions) in enumerate(scan_specs)
    ]
    return frame(spark, SCHEMAS["saved_scans"], rows)


def run_full_scan(collection: SavedCollection, scans) -> list:
    catalog = collection.namespace.catalog
    return sorted(
        run_scans(
            check_scans(scans, catalog), collection.namespace.records(), catalog
        ).collect()
    )


@pytest.mark.parametrize(
    "condition", [("owner", "=", "o7"), ("price", "<=", "2"), ("note", "=", LONG_NOTE)]
)
def test_selective_condition_is_pushed_down(spark, saved, condition):
    scans = make_scans(spark, (None, [condition]))
    namespace = saved.namespace
    matched_df = postings.select_by_conditions(
        check_scans(scans, namespace.catalog), namespace.table(ATTRIBUTE_POSTINGS)
    )
    assert sorted(matched_df.collect()) == run_full_scan(saved, scans) != []
    assert rows_read(matched_df) < RECORDS / 10


def test_conditions_exceeding_filter_branch_limit_are_still_pushed_down(spark, saved):
    conditions = [
        (f"extra{i}", "=", "x") for i in range(postings.MAX_FILTER_BRANCHES + 40)
    ]
    conditions += [("owner", "=", "o7"), ("price", "<=", "2")]
    scans = make_scans(spark, *((None, [condition]) for condition in conditions))
    namespace = saved.namespace
    matched_df = postings.select_by_conditions(
        check_scans(scans, namespace.catalog), namespace.table(ATTRIBUTE_POSTINGS)
    )
    assert sorted(matched_df.collect()) == run_full_scan(saved, scans) != []
    assert rows_read(matched_df) < RECORDS / 5


@pytest.mark.parametrize("pattern", ["*abc*", "*ff"])
def test_selective_pattern_reads_small_fraction_of_keys(spark, saved, pattern):
    scans = make_scans(spark, (pattern, None))
    namespace = saved.namespace
    trigram_scans = postings.with_rarest_trigram(
        check_scans(scans, namespace.catalog), namespace.table(TRIGRAM_COUNTS)
    )
    matched_df = postings.select_by_pattern(
        trigram_scans, namespace.table(KEY_POSTINGS)
    )
    assert sorted(matched_df.collect()) == run_full_scan(saved, scans) != []
    assert rows_read(matched_df) < RECORDS / 10


def test_batch_scans_push_down_prefixes_without_postings(spark, saved):
    catalog = saved.namespace.catalog
    scans = check_scans(make_scans(spark, ("00*", None), ("7f?a*", None)), catalog)
    assert (
        0
        < rows_read(run_scans(scans, saved.namespace.records(), catalog))
        < RECORDS / 5
    )


@pytest.mark.parametrize("filter_values", [postings.MAX_FILTER_VALUES, 1])
def test_mixed_scans_match_full_scan_regardless_of_filter_value_limit(
    spark, saved, monkeypatch, filter_values
):
    monkeypatch.setattr(postings, "MAX_FILTER_VALUES", filter_values)
    filters = [
        [],
        [("state", "!=", "live"), ("price", ">", "990")],
        [("price", ">=", "0"), ("price", "<", "1e0")],
    ]
    filters += [
        [("owner", "=", "o7")] * 2,
        [("price", "<", "x")],
        [("owner", "~", "o7")],
        [(None, "=", "o7")],
    ]
    scans = make_scans(
        spark,
        *(
            (pattern, conditions)
            for pattern in (None, "*abc*", "?", "2", "[")
            for conditions in filters
        ),
    )
    assert sorted(
        scan_saved_records(saved.namespace, scans, in_detail=False).collect()
    ) == run_full_scan(saved, scans)


def test_collection_scan_reads_postings_instead_of_records(spark, saved):
    unindexed = Collection(saved.spec, saved.records)
    options = {"pattern": "*a*", "conditions": [("price", "<", 5)]}
    with file_traffic(spark) as indexed_io:
        keys = sorted(saved.scan(**options).collect())
    with file_traffic(spark) as full_scan_io:
        assert keys == sorted(unindexed.scan(**options).collect()) != []
    assert indexed_io.read < full_scan_io.read / 3

    options |= {"radius": ([0.0] * 64, 25), "where": "attrs.state = 'live'"}
    assert (
        0
        < len(filtered_keys := sorted(saved.scan(**options).collect()))
        < len(keys) / 2
    )
    assert filtered_keys == sorted(unindexed.scan(**options).collect())
