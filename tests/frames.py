"""Helpers for building and inspecting small DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinage.sources.inputs import SCHEMAS


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers. Missing trailing values become null."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_tables(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            frame(spark, SCHEMAS[table], rows).toArrow(), folder / f"{table}.parquet"
        )
    return str(folder)


def _walk_plan(plan) -> Iterator:
    yield plan
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    matching_nodes = (
        node
        for node in _walk_plan(execution.executedPlan())
        if node.getClass().getSimpleName() == operator
    )
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def rows_read(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows scanned from Parquet files."""
    return _sum_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def rows_shuffled(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of shuffle records written."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


@contextmanager
def file_traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure the block's file I/O, including checkpoints. ``read`` and ``written`` hold the byte counts after exit."""

    def get_counter(name: str) -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong(name)
        )

    metrics = SimpleNamespace(
        read=-get_counter("bytesRead"), written=-get_counter("bytesWritten")
    )
    # Hadoop does not count vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        yield metrics
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    metrics.read += get_counter("bytesRead")
    metrics.written += get_counter("bytesWritten")


@contextmanager
def shuffle_traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle writes across all jobs in the block. ``written`` holds the byte count after exit."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace(written=-get_shuffle_write_bytes())
    yield metrics
    metrics.written += get_shuffle_write_bytes()


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
