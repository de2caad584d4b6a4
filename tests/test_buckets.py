"""Check that write and lookup I/O scales with the buckets accessed, not with collection size."""

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest

from tests.brute_force import clustered
from tests.conftest import configured
from tests.frames import file_traffic, frame, rows_read
from vicinage import Catalog, CollectionSpec, Namespace, SavedCollection, settings
from vicinage.jobs import daily
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.writes import apply_writes
from vicinage.sources.inputs import SCHEMAS

RECORD_COUNT = 64_000


def folders(df) -> set[str]:
    return {str(Path(file).parent) for file in df.inputFiles()}


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Namespace:
    """Create a namespace with one 16 MB collection split into 64 buckets."""
    vector_expr = (
        "transform(sequence(1, 64), place -> float(hash(id, place))) as vector"
    )
    records = spark.range(RECORD_COUNT).selectExpr(
        "'c' collection_name", "string(id) record_key", vector_expr, "map() attrs"
    )
    with configured(spark, {settings.BUCKET_BYTES: 1 << 19}):
        namespace = Namespace(spark, str(tmp_path_factory.mktemp("large")))
        return recreate_collections(
            namespace, Catalog(spark, [CollectionSpec("c", 64)]), records
        )


def test_bulk_lookup_reads_only_matching_buckets(spark, large):
    keys = spark.read.parquet(*sorted(large.records().inputFiles())[:3]).select(
        "record_key"
    )
    with file_traffic(spark) as io_stats:
        match_count = (
            SavedCollection(large, "c")
            .get_vectors(keys)
            .where("size(vector) = 64")
            .count()
        )
    assert (
        match_count == keys.count() > 2_000
        and io_stats.read < large.folder.size_of("records") / 8
    )


def test_small_batches_access_only_affected_buckets_and_handle_late_writes(
    spark, large
):
    total_bytes = large.folder.size_of("records")
    base_dirs = folders(large.records())
    batch_stats = []
    with configured(spark, {settings.BUCKET_BYTES: 1 << 19}):
        for batch in range(40):
            rows = [
                (100 - batch, 0, "c", "0", "x", str(batch)),
                (200 + batch, 0, "c", str(batch), "y", "set"),
            ]
            with file_traffic(spark) as io_stats:
                apply_writes(large, frame(spark, SCHEMAS["field_writes"], rows))
            batch_stats.append(io_stats)
    assert all(
        total_bytes / 200 < stats.read < total_bytes / 20
        and 0 < stats.written < total_bytes / 200
        for stats in batch_stats
    )
    assert (
        len(base_dirs) == 64
        and base_dirs < folders(large.records())
        and len(folders(large.records(keys=["0"]))) == 2
    )
    assert len(large.report("rejected_writes").inputFiles()) == 1
    assert large.records(keys=["0"]).first().attrs == {"x": "0", "y": "set"}
    assert large.records().where("attrs.y = 'set'").count() == 40


def test_upserts_split_growing_delta_buckets_and_rewrite_only_affected_ones(
    spark, namespace, any_limits
):
    rng, expected = random.Random(0), {}
    namespace.create(CollectionSpec("c", 1))
    with configured(spark, {settings.BUCKET_BYTES: 5_000}):
        for value, size in enumerate([40, 3, 30, 1, 90, 2]):
            batch, previous_dirs = {
                str(key): [value] for key in rng.sample(range(150), size)
            }, folders(namespace.records())
            namespace.put_records(
                frame(
                    spark,
                    SCHEMAS["vec_records"],
                    [("c", *row, {}) for row in batch.items()],
                )
            )
            expected |= batch
    reloaded_df = Namespace(spark, namespace.folder.path).records()
    assert sorted(reloaded_df.select("record_key", "vector").collect()) == sorted(
        expected.items()
    )
    assert namespace.collections().first().data_count == len(expected)
    assert (
        len(previous_dirs) >= 12 and 1 <= len(previous_dirs - folders(reloaded_df)) <= 2
    )


def test_key_lookup_prunes_cells_when_records_are_clustered_by_cell(spark, namespace):
    collection = SavedCollection.create(namespace, "c", 8, "HNSW")
    vectors = clustered(6_000)
    with configured(
        spark,
        {settings.BUCKET_BYTES: 1 << 17, "spark.sql.files.maxRecordsPerFile": 300},
    ):
        collection.bulk_load(vectors)
        collection.set_field(
            frame(spark, "record_key string, field_value string", [("bare", "1")]), "x"
        )
        collection.build_index()
        collection.set_vectors(
            frame(spark, "record_key string, vector array<float>", [("5", [9.0] * 8)])
        )
    keys = frame(
        spark,
        "collection_name string, record_key string",
        [("c", key) for key in ("5", "77", "bare", "no")],
    )
    _, matched_df = namespace.look_up(keys)
    assert dict(matched_df.select("record_key", "vector").collect()) == {
        "5": [9] * 8,
        "77": list(vectors[77]),
        "bare": None,
    }
    assert rows_read(matched_df) <= 1_000


def test_failed_daily_run_resumes_after_last_completed_day(
    spark, namespace, monkeypatch
):
    namespace.create(CollectionSpec("c", 1))
    days = [datetime(2025, 3, day, 23, 50) for day in (8, 9, 10)]
    write_rows = [
        (seq, 0, "c", "k", "x", str(seq), None, day)
        for seq, day in zip((5, 9, 7), days)
    ]
    lookup_rows = [
        (lookup_id, "c", "k", None, day) for lookup_id, day in enumerate([*days, None])
    ]
    logs = frame(spark, SCHEMAS["field_writes"], write_rows), frame(
        spark, SCHEMAS["lookup_requests"], lookup_rows
    )
    monkeypatch.setattr(
        daily,
        "_answer",
        Mock(wraps=daily._answer, side_effect=[DEFAULT, OSError, DEFAULT, DEFAULT]),
    )
    with pytest.raises(OSError):
        daily.run_daily_batches(namespace, *logs)
    reopened_namespace = Namespace(spark, namespace.folder.path)
    assert reopened_namespace.records().first().attrs == {"x": "5"}
    results_df = daily.run_daily_batches(reopened_namespace, *logs, resume=True)
    assert sorted(results_df.select("lookup_id", "last_seq").collect()) == [
        (0, 5),
        (1, 9),
        (2, 9),
        (3, 9),
    ]


def test_lookup_scans_base_once_when_changed_keys_exceed_broadcast_threshold(
    spark, namespace
):
    def make_records(count: int, value: int):
        columns = (
            "'c' collection_name",
            "string(id) record_key",
            f"array({value}F) vector",
            "map() attrs",
        )
        return spark.range(count).selectExpr(*columns)

    recreate_collections(
        namespace, Catalog(spark, [CollectionSpec("c", 1)]), make_records(40_000, 0)
    )
    namespace.put_records(make_records(4_000, 1))
    with configured(spark, {settings.BROADCAST_BYTES: 60_000}):
        _, matched_df = namespace.look_up(
            make_records(5_000, 0).where("int(record_key) >= 3500")
        )
    assert sorted(matched_df.groupBy("vector").count().collect()) == [
        ([0], 1_000),
        ([1], 500),
    ]
    assert rows_read(matched_df) < 1.5 * 40_000
