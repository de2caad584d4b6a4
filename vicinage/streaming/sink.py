"""Apply each micro-batch to a namespace exactly once."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vicinage import settings
from vicinage.session import SHUFFLE_PARTITIONS, checkpoint, cores, empty_dataframe
from vicinage.sources.namespace import Namespace

_START_LOCK = threading.Lock()

# Deduplication state never expires, so store it on disk and checkpoint only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_namespace_writer(
    stream_df: DataFrame,
    namespace: Namespace,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(df, batch_id)`` and checkpoints in the namespace under ``job_name``.

    A batch's changes are committed atomically with its ID, so a failed batch leaves no partial results and
    a committed batch that Spark retries after a crash is skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize every batch exactly once, even if skipped, because that commits the stream's state. The union
        # rebinds it to the namespace's session, since AQE is disabled in a stateful stream's own session.
        materialized_df = empty_dataframe(namespace.spark, batch_df.schema).union(
            checkpoint(batch_df)
        )
        if batch_id > namespace.progress(job_name):
            with namespace.atomic():
                process_batch(materialized_df, batch_id)
                namespace.set_progress(job_name, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_once)
    return writer.option(
        "checkpointLocation", namespace.folder / f"_streams/{job_name}"
    )


def _get_state_partition_count(spark: SparkSession) -> int:
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    return settings.STATE_PARTITIONS.get(spark) or (
        min(num_partitions, cores(spark)) if is_local else num_partitions
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with ``settings.STATE_PARTITIONS`` and a RocksDB state store, unless the session sets another.

    A streaming query copies the session config at startup, so the original values are restored right afterwards.
    """
    with _START_LOCK:
        original_conf = {
            key: spark.conf.get(key, None)
            for key in [*_STATE_STORE_CONFIG, SHUFFLE_PARTITIONS]
        }
        spark.conf.set(SHUFFLE_PARTITIONS, _get_state_partition_count(spark))
        for key, value in _STATE_STORE_CONFIG.items():
            spark.conf.set(key, original_conf[key] or value)
        try:
            return writer.start()
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
