"""Streaming jobs that maintain write metrics in saved reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vicinage.operators.upserts import RECORD_KEYS
from vicinage.operators.validation import IS_VECTOR_WRITE, accepted, check_writes
from vicinage.session import checkpoint
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import FIRST_DAYS
from vicinage.streaming.sink import build_namespace_writer

WRITE_RATES = "write_rates"
RECORD_COUNTS = "record_counts"
_STORED_COUNTS = "stored_counts"

WRITE_RATES_SCHEMA = """collection_name string, hour_start timestamp_ntz, write_count bigint, vector_count bigint,
    rejected bigint, late_count bigint"""
RECORD_COUNTS_SCHEMA = (
    "collection_name string, log_day date, new_records bigint, data_count bigint"
)


def write_rate_stream(namespace: Namespace, writes: DataFrame) -> DataStreamWriter:
    """Maintain the ``write_rates`` report: total, vector, rejected and late write counts per collection and hour.

    Each write is counted once, in its event-time hour, however late it arrives, so state never expires.
    """
    hourly_keys = ["collection_name", "hour_start"]
    timestamped_df = writes.where("written_at is not null")
    events_df = (
        check_writes(timestamped_df, namespace.catalog)
        .where("reason is distinct from 'no_collection'")
        .selectExpr(
            "seq",
            "collection_name",
            # Avoid date_trunc: it converts through the session time zone, where DST can skip an hour.
            "cast(date(written_at) as timestamp_ntz) + make_dt_interval(0, hour(written_at)) as hour_start",
            f"reason is null and {IS_VECTOR_WRITE} as is_vector",
            "reason is not null as is_rejected",
            "logged_at > written_at + interval 1 hour as is_late",
        )
    )
    metrics_df = (
        events_df.dropDuplicates(["seq"])
        .groupBy(*hourly_keys)
        .agg(
            F.expr("count(*) as write_count"),
            F.expr("count_if(is_vector) as vector_count"),
            F.expr("count_if(is_rejected) as rejected"),
            F.expr("count_if(is_late) as late_count"),
        )
    )

    def upsert_metrics(updated_df: DataFrame, _: int) -> None:
        unchanged_df = namespace.report(WRITE_RATES, WRITE_RATES_SCHEMA).join(
            updated_df, hourly_keys, "left_anti"
        )
        namespace.save_report(
            WRITE_RATES, unchanged_df.unionByName(updated_df).hint("rebalance")
        )

    return build_namespace_writer(
        metrics_df, namespace, "write_rates", upsert_metrics
    ).outputMode("update")


def record_count_stream(
    namespace: Namespace, writes: DataFrame, stored: DataFrame
) -> DataStreamWriter:
    """Maintain the ``record_counts`` report: records added to the ``stored`` baseline, per collection and day.

    A record is counted on the day of its earliest valid write. If a late write has an earlier day, the record
    is reassigned to that day, so each batch applies deltas to the daily counts instead of recounting the keys.
    """
    catalog = namespace.catalog
    daily_keys = ["collection_name", "log_day"]
    if namespace.progress("record_counts") < 0:
        stored_keys_df = catalog.attach(stored).select(*RECORD_KEYS)
        with namespace.atomic():
            namespace.put_rows(FIRST_DAYS, stored_keys_df)
            namespace.save_report(
                _STORED_COUNTS, stored_keys_df.groupBy("collection_name").count()
            )

    def update_counts(batch_df: DataFrame, _: int) -> None:
        incoming_df, existing_df = namespace.look_up(
            batch_df.groupBy(*RECORD_KEYS).agg(F.expr("min(log_day) as log_day")),
            FIRST_DAYS,
        )
        # Baseline keys have a null log_day, so give them a sentinel date that precedes any write.
        previous_df = existing_df.selectExpr(
            *RECORD_KEYS, "coalesce(log_day, date '-9999-01-01') as earlier_guess"
        )
        updates_df = checkpoint(
            incoming_df.join(previous_df, RECORD_KEYS, "left").where(
                "earlier_guess is null or log_day < earlier_guess"
            )
        )
        namespace.put_rows(FIRST_DAYS, updates_df)

        deltas_expr = (
            "stack(2, log_day, 1L, earlier_guess, -1L) as (log_day, new_records)"
        )
        deltas_df = updates_df.selectExpr("collection_name", deltas_expr)
        daily_counts_df = (
            namespace.report(RECORD_COUNTS, RECORD_COUNTS_SCHEMA)
            .drop("data_count")
            .unionByName(deltas_df.where("log_day is not null"))
            .unionByName(batch_df.selectExpr(*daily_keys, "0L as new_records"))
            .groupBy(*daily_keys)
            .agg(F.expr("sum(new_records) as new_records"))
            .join(
                F.broadcast(namespace.report(_STORED_COUNTS)), "collection_name", "left"
            )
        )
        running_sum = F.sum("new_records").over(
            Window.partitionBy("collection_name").orderBy("log_day")
        )
        total_count = (F.coalesce("count", F.lit(0)) + running_sum).alias("data_count")
        namespace.save_report(
            RECORD_COUNTS,
            daily_counts_df.select(*daily_keys, "new_records", total_count),
        )

    valid_df = accepted(check_writes(writes, catalog)).selectExpr(
        *RECORD_KEYS, "date(logged_at) as log_day"
    )
    return build_namespace_writer(valid_df, namespace, "record_counts", update_counts)
