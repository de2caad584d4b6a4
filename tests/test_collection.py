"""Tests for the single-collection API, using cases small enough to verify by hand."""

import itertools
import math

import numpy as np
import pytest

from tests.brute_force import distances
from tests.frames import frame
from vicinage import Collection, CollectionSpec, SavedCollection, numeric_attr

FIELDS_SCHEMA = "record_key string, field_name string, field_value string"
VECTORS_SCHEMA = "record_key string, vector array<float>"


def collect_keys(df) -> str:
    return " ".join(sorted(row.record_key for row in df.collect()))


def collect_hits(df) -> list[tuple]:
    return [(row.record_key, row.distance) for row in df.collect()]


def shop(spark, metric: str) -> Collection:
    records = [
        ("a", [1.0, 0.0], {"price": "10"}),
        ("b", [4.0, 3.0], {"price": "9"}),
        ("c", [0.0, 1.0], {"price": "7.5"}),
        ("d", [0.0, -1.0], {"price": "abc"}),
        ("e", [3.0, 0.0], {}),
        ("n", None, {"price": "20"}),
        ("s", [1.0], {}),
        ("z", [0.0, 0.0], {"price": "1"}),
    ]
    spec = CollectionSpec("shop", 2, metric=metric)
    return Collection(
        spec, frame(spark, f"{VECTORS_SCHEMA}, attrs map<string, string>", records)
    )


def test_lifecycle(namespace):
    assert namespace.drop("my-photos") == 0
    photos = SavedCollection.create(
        namespace, "my-photos", 2, "HNSW", "L2", {"ef_construct": 100, "M": 24}
    )
    SavedCollection.create(namespace, "My-Photos", 3)
    assert namespace.names().count() == 2
    assert namespace.names("my-photos").collect() == [("my-photos",)]
    settings = {"dim": "2", "index_type": "HNSW", "metric": "L2", "data_count": "0"}
    assert photos.describe() == {**settings, "ef_construct": "100", "M": "24"}
    with pytest.raises(ValueError, match="exists"):
        SavedCollection.create(namespace, "my-photos", 2)
    assert namespace.drop("my-photos") == 1
    with pytest.raises(KeyError):
        photos.count()
    assert (
        SavedCollection.create(namespace, "my-photos", 2).describe()["index_type"]
        == "FLAT"
    )


@pytest.mark.parametrize(
    "settings",
    [(0, "FLAT", "L2"), (None, "FLAT", "L2"), (2, "TREE", "L2"), (2, "FLAT", "l2")],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        CollectionSpec("name", *settings)


def test_record_round_trips_through_all_read_methods(spark, namespace):
    collection = SavedCollection.create(namespace, "one", 2)
    assert (
        collection.set_fields(
            frame(
                spark,
                FIELDS_SCHEMA,
                [("k1", "colour", "red"), ("k1", "VECTOR", "[1.0,2e0]")],
            )
        )
        == 2
    )
    keys = ["k1", "k9"]
    assert sorted(collection.get_records(keys).collect()) == [
        ("k1", "VECTOR", "[1,2]"),
        ("k1", "colour", "red"),
    ]
    fields = collection.get_fields(["k1"], ["colour", "VECTOR", "size"]).orderBy(
        "field_pos"
    )
    assert [row.field_value for row in fields.collect()] == ["red", "[1,2]", None]
    assert sorted(collection.get_vectors(keys).collect()) == [
        ("k1", "found", [1, 2]),
        ("k9", "no_record", None),
    ]
    assert collect_keys(collection.scan()) == "k1"
    assert collect_hits(collection.knn([1, 2], 10, ef_search=100)) == [("k1", 0)]


def test_all_setters_write_vectors(spark, namespace):
    collection = SavedCollection.create(namespace, "three", 2)
    collection.set_fields(frame(spark, FIELDS_SCHEMA, [("k1", "VECTOR", "[1,2]")]))
    collection.set_field(
        frame(spark, "record_key string, field_value string", [("k2", "[3,4]")]),
        "VECTOR",
    )
    collection.set_vectors(frame(spark, VECTORS_SCHEMA, [("k3", [5.0, 6.0])]))
    assert collect_hits(collection.knn([0, 0], 10)) == [
        ("k1", 5),
        ("k2", 25),
        ("k3", 61),
    ]


def test_upsert_keeps_latest_write_and_counts_only_new_fields(spark, namespace):
    collection = SavedCollection.create(namespace, "log", 2)
    attributes = [("k1", "a", "1", 1), ("k2", "c", "red", 3), ("k1", "a", "2", 4)]
    vectors = [("k1", "VECTOR", "[9,9]", 5), ("k1", "VECTOR", "[1,2]", 2)]
    writes = frame(spark, f"{FIELDS_SCHEMA}, seq bigint", attributes + vectors)
    assert [collection.set_fields(writes), collection.set_fields(writes)] == [3, 0]
    assert sorted(collection.records.collect()) == [
        ("k1", [9, 9], {"a": "2"}),
        ("k2", None, {"c": "red"}),
    ]
    assert collection.set_fields(writes.where("seq = 1")) == 0
    assert collection.get_fields("k1", ["a"]).first().field_value == "1"


@pytest.mark.parametrize(
    ("row", "message"),
    [
        (("k", "VECTOR", "[1]"), "wrong_dim"),
        (("k", "VECTOR", "[1, 2]"), "malformed"),
        (("k", "VECTOR", "[1,1e39]"), "not_finite"),
        ((None, "a", "1"), "no_key"),
        (("good", "a", "2"), "conflicting"),
    ],
)
def test_invalid_write_rejects_entire_batch(spark, namespace, row, message):
    collection = SavedCollection.create(namespace, "strict", 2)
    with pytest.raises(ValueError, match=message):
        collection.set_fields(frame(spark, FIELDS_SCHEMA, [("good", "a", "1"), row]))
    assert collection.count() == 0


def test_bulk_load_and_search_with_and_without_index(spark, namespace):
    rng = np.random.default_rng(42)
    matrix = rng.random((100, 32), np.float32)
    query = rng.random(32, np.float32)
    collection = SavedCollection.create(namespace, "matrix", 32, "HNSW")
    assert collection.bulk_load(matrix) == 100
    assert collection.describe()["data_count"] == "100"
    stored = collection.get_vectors(collection.scan()).collect()
    assert {int(row.record_key): row.vector for row in stored} == dict(
        enumerate(matrix.tolist())
    )

    scores = distances("L2", query, matrix)
    expected_hits = [(str(i), scores[i]) for i in np.argsort(scores)[:10]]
    assert collect_hits(collection.knn(query, 10)) == expected_hits
    collection.build_index()
    assert collect_hits(collection.knn(query, 10, ef_search=1000)) == expected_hits
    collection.set_vectors(frame(spark, VECTORS_SCHEMA, [("twin", query.tolist())]))
    assert collect_hits(collection.knn(query, 1, ef_search=1)) == [("twin", 0)]


def test_bulk_load_assigns_sequential_keys_to_rows_without_position(spark, namespace):
    collection = SavedCollection.create(namespace, "numbered", 1)
    assert (
        collection.bulk_load(
            spark.range(30, 0, -10).selectExpr("id", "array(id) as vector"),
            order_by=["id"],
        )
        == 3
    )
    assert sorted(collection.records.drop("attrs").collect()) == [
        ("0", [10]),
        ("1", [20]),
        ("2", [30]),
    ]


@pytest.mark.parametrize(
    ("metric", "keys", "scores"),
    [
        ("L2", "azcdeb", [0, 1, 2, 2, 4, 18]),
        ("IP", "beacdz", [-4, -3, -1, 0, 0, 0]),
        ("COSINE", "aebcd", [0, 0, 1 - 0.8, 1, 1]),
    ],
)
def test_knn_ranks_by_metric_and_breaks_ties_by_key(spark, metric, keys, scores):
    collection = shop(spark, metric)
    assert collect_hits(collection.knn([1, 0], 10)) == list(zip(keys, scores))
    queries = frame(
        spark, "query_id int, vector array<float>", [(1, [1.0, 0.0]), (2, None)]
    )
    assert collect_hits(collection.knn_join(queries, 10).orderBy("hit_rank")) == list(
        zip(keys, scores)
    )


def test_scan_returns_intersection_of_filters(spark):
    options = {
        "pattern": "[a-dn]",
        "radius": ([1, 0], 2),
        "where": numeric_attr("price") > 8,
    }
    matches = {"pattern": "abcdn", "radius": "acdz", "where": "abn"}
    for enabled in itertools.chain.from_iterable(
        itertools.combinations(options, count) for count in range(4)
    ):
        df = shop(spark, "L2").scan(**{name: options[name] for name in enabled})
        assert collect_keys(df).split() == sorted(
            set("abcdensz").intersection(*(matches[name] for name in enabled))
        )


def test_filter_is_applied_before_top_k(spark):
    assert collect_hits(
        shop(spark, "L2").knn([1, 0], 1, where="attrs.price = '9'")
    ) == [("b", 18)]
    assert shop(spark, "L2").knn([1, 0], 0).isEmpty()


@pytest.mark.parametrize(
    ("query", "k"),
    [
        ([1], 1),
        ([1, 0, 0], 1),
        ([math.nan, 0], 1),
        ([None, 1], 1),
        ([1e39, 0], 1),
        ([0, 0], 1),
        ([1, 0], -1),
    ],
)
def test_knn_rejects_invalid_arguments(spark, query, k):
    with pytest.raises(ValueError):
        shop(spark, "COSINE").knn(query, k)
