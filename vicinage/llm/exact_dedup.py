"""Exact deduplication with separate handling of heavy hitters, using only DataFrame operations.

A Misra-Gries sketch finds candidate frequent digests, and an exact count verifies them and picks the document to keep
for each. This small table is broadcast, so the largest duplicate groups are resolved without a shuffle. Only the
remaining, infrequent digests are shuffled.

Texts of any length are compared by SHA-256 digest, and a null text is treated as empty. Each duplicate group keeps its
largest ``doc_id``; null ids rank last.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinage.llm.texts import text_or_empty
from vicinage.session import checkpoint, checkpoint_with_metrics

HEAVY_HITTER_FRACTION = 1e-4

# The sketch reports every item whose relative frequency exceeds 5.25 / num_counters.
_COUNTERS_PER_HITTER = 6

# Sketches are merged in two stages, so that no task receives one from every partition.
_MERGE_GROUPS = 256


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _misra_gries(items: DataFrame, num_counters: int) -> DataFrame:
    """Return at most ``num_counters`` values of ``item``, including all frequent ones.

    Spark's ``approx_top_k`` state is a mergeable Misra-Gries sketch: when its counters are full it decrements them
    all and frees those that reach zero (Anderson et al., "A High-Performance Algorithm for Identifying Frequent
    Items in Data Streams", 2017). Each task sketches its own rows, so only the sketches are shuffled.
    """
    grouped = items.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(item, {num_counters}) as summary")
    )
    # A global aggregate would fail on a partition without a sketch, so group by a constant key instead.
    single_group = sketches.groupBy(F.expr(f"group div {_MERGE_GROUPS}"))
    merged = single_group.agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters}) as summary")
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {num_counters}))"
    ).select("item")


def find_heavy_hitters(
    digests: DataFrame, row_count: int, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicated ``digest`` in over ``heavy_share * row_count`` rows.

    There are fewer than ``1 / heavy_share`` such digests, so the result is always safe to broadcast.
    """
    if not 1e-5 <= heavy_share <= 1:
        raise ValueError("heavy_share must lie between 0.00001 and 1")
    items = digests.withColumn("item", F.xxhash64("digest"))
    candidates = _misra_gries(items, math.ceil(_COUNTERS_PER_HITTER / heavy_share))
    groups = items.join(F.broadcast(candidates), "item", "left_semi").groupBy("digest")
    group_stats = groups.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return checkpoint(
        group_stats.where(F.col("group_size") > max(1.0, heavy_share * row_count))
    )


def _digests_and_heavy_hitters(
    docs: DataFrame, heavy_share: float
) -> tuple[DataFrame, DataFrame]:
    digests, metrics = checkpoint_with_metrics(
        docs.select("doc_id", _digest()), rows=F.count("*")
    )
    return digests, F.broadcast(
        find_heavy_hitters(digests, metrics["rows"], heavy_share)
    )


def exact_duplicate_groups(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return one row per input row: ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``digest``.

    Identical rows each count towards ``group_size`` and all get the same result. Other columns are ignored, and empty
    input returns no rows. ``heavy_share`` only affects how the work is split; it never changes the result.
    """
    digests, heavy_hitters = _digests_and_heavy_hitters(docs, heavy_share)
    digest_window = Window.partitionBy("digest")
    group_stats = {
        "keep_id": F.max("doc_id").over(digest_window),
        "group_size": F.count("*").over(digest_window),
    }
    frequent = digests.join(heavy_hitters, "digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        group_stats
    )
    combined = frequent.unionByName(infrequent)
    return combined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id as kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return exactly one row per distinct text, even if the row to keep is itself duplicated.

    All columns are preserved, whatever their names.
    """
    _, heavy_hitters = _digests_and_heavy_hitters(docs, heavy_share)
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", _digest())
    candidates = hashed.join(heavy_hitters, "digest", "left").where(
        "group_size is null or doc_id <=> keep_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    return (
        candidates.select("row", row_number.alias("place"))
        .where("place = 1")
        .select("row.*")
    )
