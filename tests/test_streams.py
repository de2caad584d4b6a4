"""Streaming tests for duplicates, late data and crashes. Each ``deliver`` call adds a file and restarts the job."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.frames import frame
from vicinage import Catalog, CollectionSpec, Namespace, settings
from vicinage.jobs.collections import recreate_collections
from vicinage.sources.inputs import SCHEMAS
from vicinage.streaming import ingest, monitors, search
from vicinage.streaming.replay import replay, read_file_stream
from vicinage.streaming.sink import start

STORED_RECORDS = [("c", "a", [1.0], {}), ("c", "b", [2.0], {}), ("c", "far", [9.0], {})]


def write(seq: int, key: str, field: str, value: str, day: int = 9) -> tuple:
    """Build a field write whose write time falls in the session time zone's daylight saving gap."""
    return (
        seq,
        seq,
        "c",
        key,
        field,
        value,
        datetime(2025, 3, 9, 2, 10),
        datetime(2025, 3, day, 3, 5),
    )


def request(request_id: int, topk: int = 1) -> tuple:
    return request_id, None, "c", topk, [0.0]


class StreamHarness:
    def __init__(self, namespace: Namespace, folder):
        self.spark = namespace.spark
        self.path = namespace.folder.path
        self.folder = folder
        self.stored = frame(self.spark, SCHEMAS["vec_records"], STORED_RECORDS)
        self.scans = frame(
            self.spark, SCHEMAS["saved_scans"], [(1, "c", None, [0.0], 4.0)]
        )
        recreate_collections(
            namespace, Catalog(self.spark, [CollectionSpec("c", 1)]), self.stored
        )

    def deliver(
        self, job, namespace_factory=Namespace, **tables: list[tuple]
    ) -> Namespace:
        for table, rows in tables.items():
            frame(self.spark, SCHEMAS[table], rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(self.folder / table))
        streams = [
            read_file_stream(self.spark, SCHEMAS[table], str(self.folder / table))
            for table in tables
        ]
        job(namespace_factory(self.spark, self.path), *streams).trigger(
            availableNow=True
        ).start().awaitTermination()
        return Namespace(self.spark, self.path)


@pytest.fixture
def rig(namespace, tmp_path) -> StreamHarness:
    return StreamHarness(namespace, tmp_path)


def test_late_and_duplicate_writes_do_not_overwrite_newer_values(rig):
    invalid_write = write(6, "a", "VECTOR", "[1,2]")
    rig.deliver(
        ingest.upsert_stream,
        field_writes=[
            write(5, "a", "VECTOR", "[5]"),
            write(4, "a", "x", "new"),
            invalid_write,
        ],
    )
    late_writes = [
        write(1, "a", "VECTOR", "[0]"),
        write(2, "a", "x", "old"),
        write(3, "a", "y", "only"),
        invalid_write,
    ]
    namespace = rig.deliver(ingest.upsert_stream, field_writes=late_writes)
    record = namespace.records().where("record_key = 'a'")
    assert record.select("vector", "attrs").collect() == [
        ([5], {"x": "new", "y": "only"})
    ]
    assert namespace.report("rejected_writes").select("seq", "reason").collect() == [
        (6, "wrong_dim")
    ]


def test_requests_are_answered_exactly_once_despite_duplicates_and_crash_after_commit(
    rig,
):
    def open_crashing_namespace(spark, path) -> Namespace:
        namespace = Namespace(spark, path)
        original_write_text = namespace.folder.write_text

        def write_then_crash(name: str, text: str) -> None:
            original_write_text(name, text)
            raise InterruptedError

        namespace.folder.write_text = write_then_crash
        return namespace

    with pytest.raises(StreamingQueryException):
        rig.deliver(
            search.answer_stream,
            open_crashing_namespace,
            knn_requests=[request(1), request(2, topk=-1)],
        )
    namespace = rig.deliver(
        search.answer_stream, knn_requests=[request(1), request(2, topk=-1), request(3)]
    )
    assert sorted(namespace.report("hits").collect()) == [
        (1, 1, "a", 1),
        (3, 1, "a", 1),
    ]
    assert namespace.report("rejected_requests").select(
        "request_id", "reason"
    ).collect() == [(2, "bad_topk")]


def test_duplicate_write_alerts_once(rig):
    job = partial(search.alert_stream, scans=rig.scans)
    rig.deliver(
        job,
        field_writes=[write(2, "a", "VECTOR", "[2]"), write(3, "a", "VECTOR", "[3]")],
    )
    namespace = rig.deliver(
        job,
        field_writes=[write(2, "a", "VECTOR", "[2]"), write(1, "a", "VECTOR", "[1]")],
    )
    assert sorted(namespace.report("alerts").collect()) == [
        (1, 1, "a", 1),
        (1, 2, "a", 4),
    ]


def test_record_leaving_top_k_is_replaced_by_next_nearest(rig):
    job = partial(search.standing_search_stream, scans=rig.scans, k=2)
    evicting_writes = [write(2, "a", "VECTOR", "[20]")]
    late_and_new_writes = [
        write(1, "a", "VECTOR", "[0]"),
        write(3, "n", "VECTOR", "[1]"),
    ]
    for writes, expected_keys in [
        (evicting_writes, ["b", "far"]),
        (late_and_new_writes, ["n", "b"]),
    ]:
        hits = (
            rig.deliver(job, field_writes=writes)
            .report("standing_hits")
            .orderBy("hit_rank")
        )
        assert [hit.record_key for hit in hits.collect()] == expected_keys


def test_standing_query_added_between_runs_triggers_full_search(rig):
    rig.deliver(
        partial(search.standing_search_stream, scans=rig.scans.limit(0), k=1),
        field_writes=[],
    )
    job = partial(search.standing_search_stream, scans=rig.scans, k=1)
    hits = rig.deliver(job, field_writes=[write(1, "far", "VECTOR", "[8]")]).report(
        "standing_hits"
    )
    assert hits.select("scan_id", "record_key").collect() == [(1, "a")]


def test_replay_rejects_namespace_with_saved_progress(rig):
    namespace = rig.deliver(
        monitors.write_rate_stream, field_writes=[write(1, "a", "x", "1")]
    )
    with pytest.raises(ValueError, match="saved progress"):
        replay(namespace, monitors.write_rate_stream)


def test_live_searches_see_only_writes_up_to_their_batch(rig):
    rig.deliver(
        search.live_search_stream,
        field_writes=[write(1, "b", "VECTOR", "[0.5]")],
        knn_requests=[request(1)],
    )
    second_batch = {
        "field_writes": [write(2, "far", "VECTOR", "[0]")],
        "knn_requests": [request(1), request(2)],
    }
    hits = rig.deliver(search.live_search_stream, **second_batch).report("live_hits")
    assert sorted(hits.select("request_id", "record_key", "batch_id").collect()) == [
        (1, "b", 0),
        (2, "far", 1),
    ]


@pytest.mark.parametrize("bucket_bytes", [100, settings.BUCKET_BYTES.default])
def test_late_write_backdates_record_in_daily_counts(rig, monkeypatch, bucket_bytes):
    monkeypatch.setattr(
        settings, "BUCKET_BYTES", replace(settings.BUCKET_BYTES, default=bucket_bytes)
    )
    job = partial(monitors.record_count_stream, stored=rig.stored)
    rig.deliver(
        job,
        field_writes=[
            write(3, "new", "x", "1", day=12),
            write(4, "a", "x", "1", day=11),
        ],
    )
    counts = rig.deliver(job, field_writes=[write(1, "new", "x", "1", day=10)]).report(
        "record_counts"
    )
    assert sorted(counts.collect()) == [
        ("c", date(2025, 3, day), new_count, 4)
        for day, new_count in [(10, 1), (11, 0), (12, 0)]
    ]


def test_hourly_metrics_count_each_write_once_regardless_of_lateness(rig):
    rig.deliver(
        monitors.write_rate_stream, field_writes=[write(1, "a", "VECTOR", "[1]")]
    )
    second_batch = [
        write(1, "a", "VECTOR", "[1]"),
        write(2, "a", "VECTOR", "[x]", day=30),
    ]
    rates = rig.deliver(monitors.write_rate_stream, field_writes=second_batch).report(
        "write_rates"
    )
    assert rates.collect() == [("c", datetime(2025, 3, 9, 2), 2, 1, 1, 1)]


def test_backlog_runs_in_micro_batches_with_configured_rocksdb_state_partitions(
    spark, rig
):
    input_dir = str(rig.folder / "inbox")
    original_conf = spark.conf.getAll
    for seq in (1, 2, 1):
        frame(spark, SCHEMAS["field_writes"], [write(seq, "a", "x", "1")]).write.mode(
            "append"
        ).parquet(input_dir)
    spark.conf.set(settings.BATCH_BYTES.key, 1)
    spark.conf.set(settings.STATE_PARTITIONS.key, 3)
    try:
        writes = read_file_stream(spark, SCHEMAS["field_writes"], input_dir)
        query = start(
            spark,
            monitors.write_rate_stream(Namespace(spark, rig.path), writes).trigger(
                availableNow=True
            ),
        )
        query.awaitTermination()
    finally:
        spark.conf.unset(settings.BATCH_BYTES.key)
        spark.conf.unset(settings.STATE_PARTITIONS.key)
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    state = query.lastProgress.stateOperators[0]
    assert state.numShufflePartitions == 3 and "rocksdbPutCount" in state.customMetrics
    assert Namespace(spark, rig.path).report("write_rates").first().write_count == 2
    assert spark.conf.getAll == original_conf
