"""Spark session setup and helpers for checkpointing intermediate results to a shared directory."""

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A namespace has one directory per collection; listing a hundred of them does not need a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming and k-means reuse more generated classes than fit in the default codegen cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any session you create yourself."""
    builder = SparkSession.builder.appName("vicinage").config(
        map=_DEFAULT_CONFIG | (conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def cores(spark: SparkSession) -> int:
    """Return the number of cores to plan for.

    With dynamic allocation few executors may be running, so the shuffle partition count is used as a lower bound.
    """
    parallelism = spark.sparkContext.defaultParallelism
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        max(parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))
        if uses_dynamic_allocation
        else parallelism
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vicinage-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute small aggregate metrics in the same pass."""
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_df = df.observe("totals", *metric_columns)
    checkpointed_df = checkpoint(observed_df)
    # An Observation would wait for a listener event, which a busy application may drop. The metrics are missing
    # only if the optimizer determined that the DataFrame is empty.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("totals")
    return checkpointed_df, (
        json.loads(metrics.get().json())
        if metrics.isDefined()
        else checkpointed_df.agg(*metric_columns).first().asDict()
    )


def drop_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Drop a checkpoint's plan size estimate, whose digit count would multiply with every join in a long loop."""
    spark = checkpointed_df.sparkSession
    jdf = checkpointed_df._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().logical().rdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
