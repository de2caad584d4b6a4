"""Replay stored tables through a streaming job, for backfills or recovery testing.

Rows are staged as files and moved into the stream's input folder in several deliveries. The job is restarted for
each delivery, so it must resume from its checkpoint alone.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vicinage import settings
from vicinage.session import new_temp_path
from vicinage.sources.files import Folder
from vicinage.sources.namespace import Namespace
from vicinage.sources.text_files import TEXT_OPTIONS
from vicinage.streaming.sink import start

NUM_DELIVERIES = 3


class Feed(NamedTuple):
    rows: DataFrame
    delivery: Column
    """Zero-based index of the delivery that each row belongs to."""
    file_format: str = "parquet"
    in_steps: bool = True
    """Whether a large delivery may be split across multiple micro-batches."""


def assign_delivery_by_hash(*columns: str) -> Column:
    """Assign rows to deliveries by hash to simulate out-of-order arrival."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_DELIVERIES))


def read_file_stream(
    spark: SparkSession,
    schema: StructType | str,
    path: str,
    file_format: str = "parquet",
    limit_batch_size: bool = True,
) -> DataFrame:
    """Stream Parquet or JSON Lines files from a folder. ``limit_batch_size`` caps the bytes read per trigger."""
    options = dict(TEXT_OPTIONS if file_format == "json" else {})
    if limit_batch_size:
        options["maxBytesPerTrigger"] = settings.BATCH_BYTES.get(spark)
    return (
        spark.readStream.schema(schema)
        .options(**options, recursiveFileLookup=True)
        .load(path, file_format)
    )


def replay(
    namespace: Namespace, job: Callable[..., DataStreamWriter], *feeds: Feed
) -> Namespace:
    """Run ``job(namespace, *streams)`` over all rows of the feeds, and return the updated namespace."""
    if namespace.folder.exists("_streams"):
        raise ValueError(
            "a stream has run in this namespace before, and a replay would mix with its saved progress"
        )
    spark = namespace.spark
    path = namespace.folder.path
    temp_dir = Folder(spark, new_temp_path(spark, "replay"))
    streams = []
    for feed_id, (df, delivery, file_format, limit_batch_size) in enumerate(feeds):
        df.withColumn("delivery", delivery).write.partitionBy("delivery").save(
            temp_dir / f"held/{feed_id}", file_format
        )
        temp_dir.make(f"inbox/{feed_id}")
        streams.append(
            read_file_stream(
                spark,
                df.schema,
                temp_dir / f"inbox/{feed_id}",
                file_format,
                limit_batch_size,
            )
        )

    for delivery in range(NUM_DELIVERIES):
        for feed_id in range(len(feeds)):
            if temp_dir.exists(f"held/{feed_id}/delivery={delivery}"):
                temp_dir.move(
                    f"held/{feed_id}/delivery={delivery}", f"inbox/{feed_id}/{delivery}"
                )
        start(
            spark, job(Namespace(spark, path), *streams).trigger(availableNow=True)
        ).awaitTermination()
    return Namespace(spark, path)
