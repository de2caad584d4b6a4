"""Row numbers and running aggregates for groups too large for one task.

A standard window function sends each group to a single task. Here the rows are range-partitioned instead, each
partition is processed independently, and a few summary rows per partition propagate a group's total to the next.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinage.operators.skew import broadcast_or_salted_join
from vicinage.session import checkpoint


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


def _range_partition(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort the rows. Checkpointing pins the sampled bounds so all readers see the same partitions."""
    partitioned = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return checkpoint(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Assign consecutive row numbers within each group, starting from 0."""
    partitioned = _range_partition(df, [*group_cols, *order_by])
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_stats = partitioned.groupBy("_range", *group_cols).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    offset = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) - F.col(
        "_first"
    )
    offsets = partition_stats.select("_range", *group_cols, offset.alias("_shift"))
    with_offsets = broadcast_or_salted_join(
        partitioned, offsets, ["_range", *group_cols]
    )
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    agg: MergeableAggregate,
    value: Column,
    output_col: str,
    include_current: bool = True,
) -> DataFrame:
    """Add the running aggregate of ``value`` within each group. ``order_by`` should order the rows without ties."""
    partitioned = _range_partition(df, [*group_cols, *order_by]).withColumn(
        "_group", F.struct(*group_cols or [F.lit(0)])
    )

    # Only a partition's first and last groups can span partitions, so each needs at most two summary rows.
    totals = partitioned.groupBy("_range", "_group").agg(
        agg.aggregate(value).alias("_total")
    )
    group_total = F.struct("_group", "_total")
    boundary_totals = totals.groupBy("_range").agg(
        F.array_distinct(F.array(F.min(group_total), F.max(group_total))).alias(
            "_edges"
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = boundary_totals.select("_range", F.inline("_edges")).select(
        "_range",
        "_group",
        agg.aggregate(F.col("_total")).over(preceding_window).alias("_carried"),
    )

    frame_end = Window.currentRow if include_current else -1
    running_window = (
        Window.partitionBy("_range", "_group")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    running_total = agg.combine(
        agg.aggregate(value).over(running_window), F.col("_carried")
    )
    return partitioned.join(
        F.broadcast(prefix_totals), ["_range", "_group"], "left"
    ).select(*df.columns, running_total.alias(output_col))
