"""Block join: co-locate size-bounded blocks of two tables and run a matcher to select row pairs from them.

A row-level join of queries with records would emit the cross product of each collection. Here Spark moves only blocks,
and the matcher, a NumPy function, returns only the qualifying pairs. There are two join strategies:

* broadcast: one side is known to be small and is broadcast, so the other is scanned without a shuffle;
* tiled: both sides are hash-partitioned into tiles, and the number of tiles per group scales with the group's size.
"""

import ctypes
import logging
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinage import settings
from vicinage.operators.pruning import prune_to_groups
from vicinage.operators.skew import row_bytes, row_hash_sql, salted_join, total_bytes
from vicinage.session import (
    SHUFFLE_PARTITIONS,
    checkpoint,
    cores,
    empty_dataframe,
    checkpoint_with_metrics,
)

_log = logging.getLogger(__name__)

# Yields (left row indices, right row indices, *computed columns), all of equal length.
Matcher = Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[tuple]]
_BlockFunction = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]

_MAX_BROADCAST_GROUPS = 500_000
_OUTPUT_BYTES = 1 << 20
_FINEST_CUT = 8

# In a broadcast join, the streamed side is batched at this fraction of the tile size. A broadcast left side produces
# results for every batch, so batches are then at least this multiple of its size, capped at one full tile.
_STEP_SHARE, _STEP_PER_LEFT = 1 / 4, 2
_TASKS_PER_CORE = 6


@dataclass(frozen=True)
class Prepared:
    """A materialized side of a block join, with its size metrics."""

    frame: DataFrame
    totals: dict
    """The row count (``rows``), the ``size`` in bytes, and any additional requested aggregates."""
    small: pa.Table | None
    """The collected rows, if they are small enough to broadcast."""

    @property
    def schema(self) -> StructType:
        return self.frame.schema

    def between(self, column: str, low: int, high: int) -> "Prepared":
        """Filter ``column`` to ``[low, high]`` and set its total to ``high``. Other totals carry over as bounds."""
        in_range = (pc.field(column) >= low) & (pc.field(column) <= high)
        small = None if self.small is None else self.small.filter(in_range)
        return Prepared(
            self.frame.where(F.col(column).between(low, high)),
            self.totals | {column: high},
            small,
        )


JoinSide = DataFrame | Prepared


def as_dataframe(side: JoinSide) -> DataFrame:
    return side.frame if isinstance(side, Prepared) else side


def prepare(
    df: DataFrame, max_rows: float = math.inf, **aggregates: Column
) -> Prepared:
    """Checkpoint a side expected to be small. Collect it for broadcast if within the size limit and ``max_rows``."""
    checkpointed, totals = checkpoint_with_metrics(
        df, rows=F.count("*"), size=total_bytes(df), **aggregates
    )
    can_broadcast = totals["rows"] <= max_rows and totals[
        "size"
    ] <= settings.BROADCAST_BYTES.get(df.sparkSession)
    _log.debug(
        "%s rows, %s bytes: %s",
        totals["rows"],
        totals["size"],
        "broadcast" if can_broadcast else "shuffle",
    )
    return Prepared(
        checkpointed, totals, checkpointed.toArrow() if can_broadcast else None
    )


def _mean_row_bytes(block: pa.RecordBatch, columns: Sequence[str]) -> float:
    """Return the mean row size in bytes, counting only the given columns."""
    return sum(block[name].nbytes for name in columns) / block.num_rows


def _build_block_function(
    left: StructType,
    right: StructType,
    matcher: Matcher,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    computed_ddl: str,
) -> tuple[_BlockFunction, StructType]:
    """Return a function that converts the matcher's pairs into output rows, along with the output schema."""
    fields = [left[name] for name in left_columns] + [
        right[name] for name in right_columns
    ]
    schema = StructType(
        fields + (StructType.fromDDL(computed_ddl).fields if computed_ddl else [])
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def match_blocks(
        left_block: pa.RecordBatch, right_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        # A matcher may select a wide row any number of times, so materialize its pairs in size-bounded batches.
        batch_size = 1 + int(
            _OUTPUT_BYTES
            / (
                1
                + _mean_row_bytes(left_block, left_columns)
                + _mean_row_bytes(right_block, right_columns)
            )
        )
        for matches in matcher(left_block, right_block):
            for start in range(0, len(matches[0]), batch_size):
                left_indices, right_indices, *values = (
                    column[start : start + batch_size] for column in matches
                )
                columns = [left_block[name].take(left_indices) for name in left_columns]
                columns += [
                    right_block[name].take(right_indices) for name in right_columns
                ]
                yield pa.RecordBatch.from_arrays(columns + values, schema=arrow_schema)

    return match_blocks, schema


def join_blocks(
    left: JoinSide,
    right: JoinSide,
    on: list[str],
    matcher: Matcher,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    computed_ddl: str = "",
    right_rows: str | None = None,
    right_stretch: int = 1,
) -> DataFrame:
    """Run ``matcher`` over blocks that cover each left-right row pair with equal join keys (``on``) exactly once.

    The result has the selected columns of both sides, followed by the computed columns declared in ``computed_ddl``.
    ``right_rows`` optionally names a left column holding the group's right-side row count, which avoids counting it.
    When the right side is counted, blocks of narrow rows may hold ``right_stretch`` times the usual number of rows,
    within the same byte limit.
    """
    match_fn, schema = _build_block_function(
        left.schema, right.schema, matcher, left_columns, right_columns, computed_ddl
    )
    tile_bytes = settings.TILE_BYTES.get(as_dataframe(left).sparkSession)
    batch_bytes = int(_STEP_SHARE * tile_bytes)
    if isinstance(right, Prepared) and right.small is not None:
        return _broadcast_block_join(
            _prune_to_side_groups(as_dataframe(left), right, on),
            right.small,
            on,
            match_fn,
            schema,
            batch_bytes,
        )
    right = as_dataframe(right)
    if isinstance(left, Prepared):
        right = _prune_to_side_groups(right, left, on)
        if left.small is not None:
            batch_bytes = min(
                max(batch_bytes, _STEP_PER_LEFT * left.small.nbytes), tile_bytes
            )
            return _broadcast_block_join(
                right,
                left.small,
                on,
                lambda block, small: match_fn(small, block),
                schema,
                batch_bytes,
            )
    left = as_dataframe(left)
    return _tiled_block_join(
        left,
        right,
        _count_blocks(left, right, on, right_rows, right_stretch),
        on,
        match_fn,
        schema,
    )


def join_tiles(
    left: DataFrame,
    right: DataFrame | None,
    on: list[str],
    matcher: Matcher,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    computed_ddl: str = "",
) -> DataFrame:
    """Like ``join_blocks``, for inputs already partitioned into many size-bounded tiles by a ``tile`` column.

    If ``right`` is None, each tile is self-joined: its rows are passed to the matcher as both blocks.
    """
    other = left if right is None else right
    on = [*on, "tile"]
    match_fn, schema = _build_block_function(
        left.schema, other.schema, matcher, left_columns, right_columns, computed_ddl
    )
    tagged = (
        left.withColumn("_is_left", F.lit(None).cast("boolean"))
        if right is None
        else _union_sides(left, right)
    )
    tiles = tagged.withColumn("_tile", F.xxhash64(*on))
    return _match_tiles(tiles, left.columns, other.columns, on, match_fn, schema)


def _prune_to_side_groups(df: DataFrame, side: Prepared, on: list[str]) -> DataFrame:
    """Prune ``df`` so that its scan skips collections, and cells within them, that are absent from ``side``."""
    return prune_to_groups(df, side.frame.select(on), side.small)


def _group_row_indices(batch: pa.RecordBatch, on: list[str]) -> dict[tuple, np.ndarray]:
    """Map each join key to its row indices."""
    codes = np.stack(
        [batch[name].dictionary_encode().indices.to_numpy() for name in on]
    )
    order = np.lexsort(codes)
    starts = np.flatnonzero(np.diff(codes[:, order], prepend=-1).any(axis=0))
    keys = zip(*(batch[name].take(order[starts]).to_pylist() for name in on))
    return dict(zip(keys, np.split(order, starts[1:])))


def _rows(batch: pa.RecordBatch, sorted_indices: np.ndarray) -> pa.RecordBatch:
    """Select rows by index, using a zero-copy slice if they are contiguous, as they are in sorted files."""
    first = sorted_indices[0]
    count = len(sorted_indices)
    return (
        batch.slice(first, count)
        if sorted_indices[-1] - first == count - 1
        else batch.take(sorted_indices)
    )


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, so that the rows are not held in memory twice."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def _release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches into larger ones, flushing whenever the buffer reaches ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            pending.append(batch)
            pending_bytes += batch.get_total_buffer_size()
        if pending and pending_bytes >= target_bytes:
            yield _drain_batches(pending)
            pending_bytes = 0
    if pending:
        yield _drain_batches(pending)


def _split_sides(
    batches: Iterable[pa.RecordBatch], left_columns: list[str], right_columns: list[str]
) -> tuple[pa.RecordBatch, ...]:
    """Split a tile into its left and right rows. If ``_is_left`` is null (a self-join), both sides share one batch."""
    left_batches, right_batches = [], []
    for batch in batches:
        if (is_left := batch["_is_left"]).null_count:
            left_batches.append(batch.select(left_columns))
        else:
            left_batches.append(batch.select(left_columns).filter(is_left))
            right_batches.append(batch.select(right_columns).filter(pc.invert(is_left)))
    left_block = _drain_batches(left_batches)
    return left_block, _drain_batches(right_batches) if right_batches else left_block


def _match_groups(
    a: pa.RecordBatch, b: pa.RecordBatch, on: list[str], match_fn: _BlockFunction
) -> Iterator[pa.RecordBatch]:
    a_groups = _group_row_indices(a, on)
    b_groups = _group_row_indices(b, on)
    matched = (
        match_fn(_rows(a, rows), _rows(b, b_groups[key]))
        for key, rows in a_groups.items()
        if key in b_groups
    )
    return _coalesce_batches(chain.from_iterable(matched), _OUTPUT_BYTES)


def _broadcast_block_join(
    large: DataFrame,
    small: pa.Table,
    on: list[str],
    match_fn: _BlockFunction,
    schema: StructType,
    batch_bytes: int,
) -> DataFrame:
    spark = large.sparkSession
    if not small.num_rows:
        return empty_dataframe(spark, schema)
    broadcast_block = spark.sparkContext.broadcast(
        pa.concat_batches(small.to_batches())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, batch_bytes):
            yield from _match_groups(batch, broadcast_block.value, on, match_fn)
            del batch
        _release_memory()

    return large.mapInArrow(match_partition, schema)


def effective_row_bytes(side: DataFrame, row_multiplier: int = 1) -> Column:
    """Return the bytes each row counts toward a block's size. A per-row minimum also caps the block's row count."""
    spark = side.sparkSession
    min_row_bytes = settings.TILE_BYTES.get(spark) // (
        row_multiplier * settings.TILE_ROWS.get(spark)
    )
    return F.greatest(row_bytes(side), F.lit(min_row_bytes))


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    left = left.withColumn("_is_left", F.lit(True))
    right = right.withColumn("_is_left", F.lit(False))
    return left.unionByName(right, allowMissingColumns=True)


def _count_blocks(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    right_rows: str | None,
    row_multiplier: int,
) -> DataFrame:
    """Compute the number of left and right blocks per group. Groups missing from either side are dropped."""
    spark = left.sparkSession
    tile_bytes = settings.TILE_BYTES.get(spark)

    def add_sizes(side: DataFrame, name: str, multiplier: int = 1) -> DataFrame:
        return side.withColumns(
            {"_group": F.xxhash64(*on), name: effective_row_bytes(side, multiplier)}
        )

    def block_count(size_sql: str, name: str) -> Column:
        return F.expr(f"int(ceil({size_sql} / {tile_bytes})) as {name}")

    left_blocks = block_count("sum(_left)", "_left_blocks")
    if right_rows:
        right_blocks = block_count(f"max(_left * {right_rows})", "_right_blocks")
        return add_sizes(left, "_left").groupBy("_group").agg(left_blocks, right_blocks)

    sizes = add_sizes(left, "_left").unionByName(
        add_sizes(right, "_right", row_multiplier), allowMissingColumns=True
    )
    max_blocks = block_count(f"sum(_left) * {_FINEST_CUT}", "_finest")
    counts = (
        sizes.groupBy("_group")
        .agg(left_blocks, block_count("sum(_right)", "_right_blocks"), max_blocks)
        .dropna()
    )
    # A skewed group may dominate the work yet have fewer tiles than cores, so split it further for parallelism.
    min_blocks_sql = f"least(_finest, int(ceil({cores(spark)} / _right_blocks)))"
    return counts.selectExpr(
        "_group",
        f"greatest(_left_blocks, {min_blocks_sql}) as _left_blocks",
        "_right_blocks",
    )


def _tiled_block_join(
    left: DataFrame,
    right: DataFrame,
    counts: DataFrame,
    on: list[str],
    match_fn: _BlockFunction,
    schema: StructType,
) -> DataFrame:
    spark = left.sparkSession

    def add_hashes(side: DataFrame) -> DataFrame:
        return side.withColumns(
            {"_group": F.xxhash64(*on), "_hash": F.expr(row_hash_sql(side))}
        )

    tagged = _union_sides(add_hashes(left), add_hashes(right))
    local_counts = counts.limit(_MAX_BROADCAST_GROUPS + 1).toArrow()
    if local_counts.num_rows <= _MAX_BROADCAST_GROUPS:
        tagged = tagged.join(F.broadcast(spark.createDataFrame(local_counts)), "_group")
    else:
        tagged = salted_join(tagged, checkpoint(counts), ["_group"])

    # Tiles form a grid. Each row is hashed to one block on its own side and replicated to every tile of that block.
    tile_sql = """explode(if(_is_left,
        sequence(pmod(_hash, _left_blocks), 1L * _left_blocks * _right_blocks - 1, _left_blocks),
        sequence(1L * _left_blocks * pmod(_hash, _right_blocks), _left_blocks * (pmod(_hash, _right_blocks) + 1L) - 1)
    ))"""
    # A single numeric tile key lets Spark use radix sort. If keys collide across groups, the task separates the groups.
    tiles = tagged.withColumn("_tile", F.expr(tile_sql)).withColumn(
        "_tile", F.expr("_group ^ _tile")
    )
    num_tiles = (
        local_counts["_left_blocks"].to_numpy().astype(np.int64)
        * local_counts["_right_blocks"].to_numpy()
    )
    return _match_tiles(
        tiles,
        left.columns,
        right.columns,
        on,
        match_fn,
        schema,
        int(num_tiles[num_tiles > 1].sum()),
    )


def _match_tiles(
    tiles: DataFrame,
    left_columns: list[str],
    right_columns: list[str],
    on: list[str],
    match_fn: _BlockFunction,
    schema: StructType,
    num_full_tiles: float = math.inf,
) -> DataFrame:
    spark = tiles.sparkSession

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _split_sides(batches, left_columns, right_columns)
        is_large = sum(side.nbytes for side in sides) > _OUTPUT_BYTES
        yield from _match_groups(*sides, on, match_fn)
        del sides
        if is_large:
            _release_memory()

    tiles = tiles.select(
        *dict.fromkeys(["_tile", "_is_left", *left_columns, *right_columns])
    )
    # A full tile costs far more than its size suggests, so use enough partitions to balance the load across cores.
    num_partitions = min(_TASKS_PER_CORE * cores(spark), 2 * num_full_tiles)
    if num_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
        tiles = tiles.repartition(num_partitions, "_tile")
    return tiles.groupBy("_tile").applyInArrow(match_tile, schema)
