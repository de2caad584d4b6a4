"""Skew-resistant joins and rankings for data in which one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from vicinage import settings
from vicinage.operators.bloom import BloomFilter
from vicinage.session import cores, checkpoint_with_metrics, drop_size_estimate

# Maximum number of keys to salt. Every other key holds under 1/10,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000

# Largest per-group limit that Spark applies before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
MAP_SIDE_LIMIT = 1_000


def _bytes_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0) + 8L"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{value}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _bytes_sql(f"map_entries({value})", ArrayType(entry_type), depth)
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(data_type.elementType, NumericType):
        return f"coalesce(array_size({value}), 0) * {4 if data_type.elementType == FloatType() else 8}L + 8L"
    element_sql = _bytes_sql(f"item{depth}", data_type.elementType, depth + 1)
    return f"coalesce(aggregate({value}, 8L, (total{depth}, item{depth}) -> total{depth} + {element_sql}), 8L)"


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for each row's size in bytes: the size of its values plus one word per value."""
    return F.expr(
        " + ".join(_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema)
    )


def total_bytes(df: DataFrame) -> Column:
    return F.coalesce(F.sum(row_bytes(df)), F.lit(0))


def measure_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's size in bytes. Unlike optimizer estimates, this stays accurate after filters and joins."""
    return df.agg(total_bytes(df)).first()[0]


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_with_metrics(df, size=total_bytes(df))
    return checkpointed, metrics["size"]


def checkpoint_for_iteration(df: DataFrame) -> tuple[DataFrame, int]:
    """Run ``checkpoint_with_size`` and drop the size estimate, so planning stays cheap across iterative joins."""
    checkpointed, size = checkpoint_with_size(df)
    return drop_size_estimate(checkpointed), size


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    Measurement is skipped if ``size``, a previously measured upper bound, is already within the threshold.
    """
    threshold = settings.BROADCAST_BYTES.get(df.sparkSession)
    return (size is not None and size <= threshold) or measure_bytes(df) <= threshold


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, size: int | None = None
) -> DataFrame:
    """Keep rows whose key is in ``keys``, without a shuffle.

    Key sets too large to broadcast use a Bloom filter, so the result may include a few false positives.
    """
    if fits_broadcast(keys, size):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return BloomFilter(keys, keys.count()).possible(df)


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str = "left_semi",
    size: int | None = None,
    is_even: bool = False,
) -> DataFrame:
    """Keep rows whose key is in ``keys``, or is not in ``keys`` for ``left_anti``.

    A small key set is broadcast to avoid a shuffle. Otherwise a Bloom filter is broadcast and only the rows that pass
    it are shuffled, with hot keys salted. Set ``is_even`` to skip hot key detection when rows are evenly distributed
    across keys.
    """
    if fits_broadcast(keys, size):
        return df.join(F.broadcast(keys), keys.columns, how)
    keys, metrics = checkpoint_with_metrics(keys.distinct(), rows=F.count("*"))
    bloom = BloomFilter(keys, metrics["rows"])
    candidates = bloom.possible(df)
    joined = (
        candidates.join(keys, keys.columns, how)
        if is_even
        else salted_join(candidates, keys, keys.columns, how)
    )
    return joined if how == "left_semi" else joined.unionByName(bloom.impossible(df))


def row_hash_sql(df: DataFrame) -> str:
    """Return SQL for a deterministic row hash to use as a salt. Unlike a random salt, it is stable on task retry."""
    return f"hash({', '.join(f'`{name}`' for name, dtype in df.dtypes if 'map<' not in dtype)})"


def uniform_sql(*keys: str) -> str:
    """Return SQL for a uniform value between 0 and 1 that depends only on the keys, so it is stable on task retry."""
    return f"((pmod(xxhash64({', '.join(keys)}), 1L << 52) + 0.5D) / (1L << 52))"


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    many_to_many: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` and replicating their rows in ``other``.

    Set ``many_to_many`` if a key can be hot on both sides. Spark sizes tasks by their input, which then does not
    predict the output size, so keys are salted at a much lower threshold and partition coalescing is prevented.
    """
    spark = df.sparkSession
    rows_per_task = settings.HOT_KEY_ROWS.get(spark)
    if many_to_many:
        rows_per_task = math.isqrt(rows_per_task)
    key_hash = F.xxhash64(*on)
    hot_keys = F.broadcast(
        df.groupBy(key_hash.alias("_key_hash"))
        .agg(F.expr(f"cast(ceil(count(*) / {rows_per_task}) as int) as _salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = side.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop(
            "_key_hash", "_salts"
        )

    left = add_salt(df, f"if(_salts is null, 0, pmod({row_hash_sql(df)}, _salts))")
    right = add_salt(other, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    if many_to_many:
        num_partitions = 4 * cores(spark)
        left, right = (
            side.repartition(num_partitions, *on, "_salt").hint("merge")
            for side in (left, right)
        )
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Broadcast ``other`` if it is small (see ``fits_broadcast``), else use ``salted_join``."""
    if fits_broadcast(other, size):
        return df.join(F.broadcast(other), list(on), how)
    return salted_join(df, other, on, how)


def sparse_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Run an inner or left join in which few rows of ``df`` have a match.

    At most the matching rows of ``df`` and a few Bloom filter false positives are shuffled.
    """
    if fits_broadcast(other, size):
        return df.join(F.broadcast(other), list(on), how)
    bloom = BloomFilter(other.select(*on), other.count())
    joined = salted_join(bloom.possible(df), other, on, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(bloom.impossible(df), allowMissingColumns=True)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str = "_rank",
    num_salts: int = 1_024,
) -> DataFrame:
    """Return the top ``limit`` rows per group with a one-based rank, without sending a whole large group to one task.

    Spark applies a small limit before the shuffle. For a larger limit, each group is first split into ``num_salts``
    salted subgroups.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        # Spark sorts fastest when the leading sort key has high cardinality, which a collection name does not.
        row_number = F.row_number().over(
            Window.partitionBy("_lead", *partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")

    df = df.drop(rank_col).withColumn("_lead", F.xxhash64(*group_cols))
    if limit > MAP_SIDE_LIMIT and num_salts > 1:
        df = rank_and_limit(
            df, *group_cols, F.expr(f"pmod({row_hash_sql(df)}, {num_salts})")
        )
    return rank_and_limit(df, *group_cols).drop("_lead")
