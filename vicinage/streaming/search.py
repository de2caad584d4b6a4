"""Search jobs over streams of requests, writes, or both.

Deduplication uses no watermark, so duplicates are detected however late they arrive. The state store therefore retains
one ID per request or vector write indefinitely; ``sink.start`` keeps that state off-heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vicinage.jobs.indexes import HITS, admitted, search
from vicinage.jobs.writes import apply_writes
from vicinage.operators.neighbours import nearest, radius_search
from vicinage.operators.scans import SCAN_KEYS, radius_scans
from vicinage.operators.searches import REQUEST_KEYS, refresh_hits
from vicinage.operators.validation import IS_VECTOR_WRITE, accepted, check_writes
from vicinage.sources.namespace import Namespace
from vicinage.streaming.sink import build_namespace_writer

ALERTS = "alerts"
STANDING_HITS = "standing_hits"
LIVE_HITS = "live_hits"

HITS_SCHEMA = "request_id bigint, hit_rank int, record_key string, distance double"
LIVE_HITS_SCHEMA = f"{HITS_SCHEMA}, batch_id bigint"
ALERTS_SCHEMA = "scan_id bigint, seq bigint, record_key string, distance double"


def answer_stream(namespace: Namespace, requests: DataFrame) -> DataStreamWriter:
    """Append each request's hits to the ``hits`` report exactly once, and quarantine invalid requests."""

    def process_requests(batch_df: DataFrame, _: int) -> None:
        with admitted(namespace, namespace.catalog, batch_df) as valid_df:
            namespace.save_report(HITS, search(namespace, valid_df), append=True)

    return build_namespace_writer(
        requests.dropDuplicates(REQUEST_KEYS), namespace, "answers", process_requests
    )


def alert_stream(
    namespace: Namespace, writes: DataFrame, scans: DataFrame
) -> DataStreamWriter:
    """Append one row to the ``alerts`` report for each (vector write, scan) pair within the scan's radius."""
    catalog = namespace.catalog
    queries_df = radius_scans(scans, catalog)

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        matches_df = radius_search(
            queries_df,
            catalog.usable(accepted(check_writes(batch_df, catalog))),
            ["scan_id"],
            ["seq"],
        )
        namespace.save_report(
            ALERTS,
            matches_df.select("scan_id", "seq", "record_key", "distance"),
            append=True,
        )

    return build_namespace_writer(
        writes.where(IS_VECTOR_WRITE).dropDuplicates(["seq"]),
        namespace,
        "alerts",
        append_alerts,
    )


def standing_search_stream(
    namespace: Namespace, writes: DataFrame, scans: DataFrame, k: int
) -> DataStreamWriter:
    """Apply writes and maintain the ``k`` nearest neighbours of each scan's vector in the ``standing_hits`` report.

    Hits are updated incrementally from each batch, so all writes to the collections must go through this job.
    """
    catalog = namespace.catalog
    queries_df = catalog.usable(scans.select(*SCAN_KEYS, "vector")).withColumn(
        "topk", F.lit(k)
    )
    if namespace.progress("standing") < 0:
        namespace.save_report(
            STANDING_HITS,
            nearest(queries_df, catalog.usable(namespace.records()), SCAN_KEYS),
        )

    def update_hits(batch_df: DataFrame, _: int) -> None:
        changed_df = apply_writes(namespace, batch_df).where("moved")
        candidates_df = catalog.usable(changed_df)
        records_df = catalog.usable(namespace.records())
        hits_df = refresh_hits(
            queries_df,
            namespace.report(STANDING_HITS),
            changed_df,
            candidates_df,
            records_df,
            "scan_id",
        )
        namespace.save_report(STANDING_HITS, hits_df)

    return build_namespace_writer(writes, namespace, "standing", update_hits)


def live_search_stream(
    namespace: Namespace, writes: DataFrame, requests: DataFrame
) -> DataStreamWriter:
    """Apply writes and run search requests in one job, appending hits to ``live_hits`` with their ``batch_id``.

    Each batch applies its writes first, so a request sees all writes from the same or earlier batches and
    none from later ones. This also holds when a batch is retried after a crash.
    """
    combined_df = writes.select(F.struct("*").alias("write")).unionByName(
        requests.dropDuplicates(REQUEST_KEYS).select(F.struct("*").alias("request")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_writes(namespace, batch_df.where("write is not null").select("write.*"))
        with admitted(
            namespace,
            namespace.catalog,
            batch_df.where("request is not null").select("request.*"),
        ) as valid_df:
            hits_df = search(namespace, valid_df).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            namespace.save_report(LIVE_HITS, hits_df, append=True)

    return build_namespace_writer(combined_df, namespace, "live", process_batch)
