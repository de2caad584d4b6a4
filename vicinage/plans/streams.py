"""Replay the logs through the streaming jobs in out-of-order micro-batches, with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.indexes import HITS
from vicinage.jobs.writes import with_line_id
from vicinage.operators.cells import CELL, root_of_distinct_vectors
from vicinage.operators.history import to_microseconds
from vicinage.operators.skew import broadcast_or_salted_join
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.operators.validation import IS_VECTOR_WRITE
from vicinage.plans.common import NUM_NEIGHBOURS, open_namespace, with_sorted_attr_pairs
from vicinage.plans.indexing import create_indexed_namespace
from vicinage.sources.inputs import InputTables
from vicinage.streaming import monitors, search
from vicinage.streaming.ingest import import_stream, upsert_stream
from vicinage.streaming.replay import (
    NUM_DELIVERIES,
    Feed,
    assign_delivery_by_hash,
    replay,
)


def _build_writes_feed(inputs: InputTables, condition: str = "true") -> Feed:
    return Feed(inputs["field_writes"].where(condition), assign_delivery_by_hash("seq"))


def stream_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the write stream into the stored collections and return the final records."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    return with_sorted_attr_pairs(
        replay(namespace, upsert_stream, _build_writes_feed(inputs)).records()
    )


def stream_import_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest text files into empty collections as they arrive; return each record with its source line ID."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    lines_feed = Feed(
        inputs["vector_lines"], assign_delivery_by_hash("line_id"), "json"
    )
    return with_line_id(replay(namespace, import_stream, lines_feed).records()).select(
        *RECORD_KEYS, "line_id", "vector"
    )


def stream_index_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the indexes from the vector stream; return every indexed record with its cell and centroid."""
    inputs = InputTables(spark, data_dir)
    namespace = create_indexed_namespace(inputs, target, root_of_distinct_vectors)
    writes = namespace.catalog.attach(inputs["field_writes"].where(IS_VECTOR_WRITE))
    members, cells = replay(
        namespace, upsert_stream, Feed(writes, assign_delivery_by_hash("seq"))
    ).index()
    assignments = broadcast_or_salted_join(
        members.select(*RECORD_KEYS, "vector", "cell"),
        cells.select(*CELL, "centre"),
        CELL,
    )
    return assignments.select(*RECORD_KEYS, "vector", "cell", "centre")


def stream_knn(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process each streamed k-NN request exactly once and return all hits."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    requests_feed = Feed(inputs["knn_requests"], assign_delivery_by_hash("request_id"))
    return replay(namespace, search.answer_stream, requests_feed).report(
        HITS, search.HITS_SCHEMA
    )


def stream_scan_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit one alert for each streamed vector that falls within a saved scan's radius."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    job = partial(search.alert_stream, scans=inputs["saved_scans"])
    return replay(namespace, job, _build_writes_feed(inputs)).report(
        search.ALERTS, search.ALERTS_SCHEMA
    )


def stream_standing_knn(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each saved scan's ten nearest neighbours as vectors stream in, and return the final rankings."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    job = partial(
        search.standing_search_stream, scans=inputs["saved_scans"], k=NUM_NEIGHBOURS
    )
    return (
        replay(namespace, job, _build_writes_feed(inputs, IS_VECTOR_WRITE))
        .report(search.STANDING_HITS)
        .drop("collection_name")
    )


def stream_live_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process the request stream while the write stream updates the collections; return all hits.

    The log's time range is split into equal periods, and each delivery contains one period's writes and requests.
    Requests with a null timestamp go in the last delivery.
    """
    inputs = InputTables(spark, data_dir)
    writes = inputs["field_writes"]
    logged_at_us = to_microseconds("logged_at")
    start, end = (
        timestamp or 0
        for timestamp in writes.agg(F.min(logged_at_us), F.max(logged_at_us)).first()
    )
    bounds = [
        start + (end - start) * period // NUM_DELIVERIES
        for period in range(1, NUM_DELIVERIES)
    ]

    def build_period_feed(df: DataFrame, timestamp_col: str) -> Feed:
        return Feed(
            df,
            sum(
                F.coalesce(to_microseconds(timestamp_col) > bound, F.lit(True)).cast(
                    "int"
                )
                for bound in bounds
            ),
        )

    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    # Deliver a period's writes at once so all its requests see them, even if the requests span several micro-batches.
    feeds = build_period_feed(writes, "logged_at")._replace(
        in_steps=False
    ), build_period_feed(inputs["knn_requests"], "requested_at")
    hits = replay(namespace, search.live_search_stream, *feeds).report(
        search.LIVE_HITS, search.LIVE_HITS_SCHEMA
    )
    return hits.drop("batch_id")


def stream_record_count(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily new and cumulative record counts per collection from the write stream."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    job = partial(monitors.record_count_stream, stored=inputs["vec_records"])
    return replay(namespace, job, _build_writes_feed(inputs)).report(
        monitors.RECORD_COUNTS, monitors.RECORD_COUNTS_SCHEMA
    )


def stream_write_rates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the stream's total, vector, rejected and late-arriving writes per collection and hour."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    namespace = replay(
        namespace, monitors.write_rate_stream, _build_writes_feed(inputs)
    )
    return namespace.report(monitors.WRITE_RATES, monitors.WRITE_RATES_SCHEMA)
