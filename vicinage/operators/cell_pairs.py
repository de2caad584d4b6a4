"""Plan the join of two large tables by routing whole query cells to the record cells that they need.

Each side is ordered by cell and split into no more blocks than plain tiling would use, and a cell is sent only to the
tiles that contain a matching cell. A row is therefore never replicated more often than with plain tiling, and far less
often when the bounds prune most cell pairs. Routing operates on cell IDs, never on vectors.

Cells are routed in *parts*. Queries are bucketed by search radius, so that a few outliers do not cause their whole cell
to be replicated everywhere. Under IP, records are bucketed by descending norm, so that low-norm vectors fill their own
blocks, which the Cauchy-Schwarz bound then prunes before the shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.functions.distance import IP, dot
from vicinage.operators.blocks import (
    Prepared,
    join_blocks,
    prepare,
    effective_row_bytes,
)
from vicinage.operators.bounds import find_candidate_cells, least_distances
from vicinage.operators.cells import CELL
from vicinage.operators.k_means import in_cell_space
from vicinage.operators.scoring import (
    LEAST_FOR_PATCHES,
    ip_distance_lower_bound,
    lengths,
    run_starts,
    steps,
    to_matrix,
)
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    row_hash_sql,
)
from vicinage.session import checkpoint

_PART_KEYS = ["collection_name", "part"]
_ROUTING_COLUMNS = ["cell", "seed_cell", "radius", "centre_distance", "squared_length"]

# Enough half-octave bands to cover the square of any float.
_NUM_BANDS = 2_048
_BOUNDS_PER_BATCH = 1 << 17

# A top-k search prunes most pairs in a large tile, which leaves row replication as its main cost. It therefore uses
# blocks with more rows: they target half the usual bytes, and the usual row count times half this factor.
_BLOCK_SIZE_FACTOR = 8


def _log_band_sql(value_sql: str, bands_per_octave: int) -> str:
    return f"floor(least(greatest({bands_per_octave} * log2(abs({value_sql})) + {_NUM_BANDS // 2}, 0), {_NUM_BANDS - 1}))"


def _with_record_part(members: DataFrame) -> DataFrame:
    squared_length = F.when(
        F.col("metric") == IP, dot(F.col("vector"), F.col("vector"))
    )
    part_sql = f"({_NUM_BANDS} - {_log_band_sql('squared_length', 2)}) * (1L << 32) + pmod(cell, 1L << 32)"
    return members.withColumn("squared_length", squared_length).withColumn(
        "part", F.expr(part_sql)
    )


def _with_query_part(queries: DataFrame, base_id_sql: str) -> DataFrame:
    scaled_radius = F.when(
        F.col("metric") == IP,
        F.try_divide(F.col("radius") ** 2, dot(F.col("vector"), F.col("vector"))),
    )
    with_radius = queries.withColumn("_reach", scaled_radius.otherwise(F.col("radius")))
    return with_radius.withColumn(
        "part", F.expr(f"{base_id_sql} * {_NUM_BANDS} + {_log_band_sql('_reach', 1)}")
    ).drop("_reach")


def _iter_required_parts(
    queries: pa.RecordBatch, parts: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a representative row index for each query part, with the indices of the record parts that it needs.

    A bounding ball around the whole part prunes most cells at once. Per-query bounds then filter the remaining few.
    """
    metric = queries["metric"][0].as_py()
    points = in_cell_space(queries)
    query_radii = queries["radius"].to_numpy()
    centres = to_matrix(parts["centre"])
    radii = parts["radius"].to_numpy()
    part_ids = queries["part"].to_numpy()
    seed_cells, max_norms = (
        column.to_numpy(zero_copy_only=False)
        for column in (queries["seed_cell"], parts["longest"])
    )
    order = np.argsort(part_ids, kind="stable")
    for rows in np.split(order, run_starts(part_ids[order])[1:]):
        is_required = np.isin(parts["cell"].to_numpy(), np.unique(seed_cells[rows]))
        candidates = find_candidate_cells(
            metric, points[rows], query_radii[rows], centres, radii
        )
        if metric == IP:
            candidates = candidates[
                ip_distance_lower_bound(
                    lengths(points[rows]).max(), max_norms[candidates]
                )
                <= query_radii[rows].max()
            ]
        for batch_rows in (
            (
                rows[batch]
                for batch in steps(len(rows), 8 + _BOUNDS_PER_BATCH // len(candidates))
            )
            if len(candidates)
            else ()
        ):
            lower_bounds = least_distances(
                metric, points[batch_rows], centres[candidates], radii[candidates]
            )
            if metric == IP:
                lower_bounds = np.maximum(
                    lower_bounds,
                    ip_distance_lower_bound(
                        lengths(points[batch_rows])[:, None], max_norms[candidates]
                    ),
                )
            is_required[candidates] |= (
                lower_bounds <= query_radii[batch_rows, None]
            ).any(axis=0)
        yield rows[0], np.flatnonzero(is_required)


def _match_parts(queries: pa.RecordBatch, parts: pa.RecordBatch) -> Iterator[tuple]:
    """Yield enough (query part, record part) pairs to determine which blocks each part must be joined with.

    The full set of pairs is quadratic in the number of parts. One match per block range is enough.
    """
    # Parts are contiguous, so the sum of the first and last block uniquely identifies a block range.
    query_ranges = queries["first"].to_numpy() + queries["last"].to_numpy()
    record_ranges = parts["record_first"].to_numpy() + parts["record_last"].to_numpy()
    seen_by_range = defaultdict(lambda: np.zeros(parts.num_rows, bool))
    for row, required in _iter_required_parts(queries, parts):
        should_emit = ~seen_by_range[query_ranges[row]][required]
        should_emit[np.unique(record_ranges[required], return_index=True)[1]] = True
        seen_by_range[query_ranges[row]][required] = True
        yield np.full(should_emit.sum(), row), required[should_emit]


def _block_ranges(spans: DataFrame, part_sql: str = "part") -> DataFrame:
    """Return the ``first`` and ``last`` block spanned by each ``part``."""
    range_aggs = (
        "min(_span.start div _span.step) as first",
        "max((_span.start + _span.size - 1) div _span.step) as last",
    )
    return spans.groupBy("collection_name", F.expr(part_sql).alias("part")).agg(
        *map(F.expr, range_aggs)
    )


def _find_required_blocks(
    queries: DataFrame,
    members: DataFrame,
    cells: Prepared,
    query_ranges: DataFrame,
    record_ranges: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate record blocks for each query part, and the query blocks that need each record part."""
    query_cols = ["part", "first", "last"]
    record_cols = ["record_part", "record_first", "record_last"]
    extents = F.expr("sqrt(max(centre_distance)) as radius"), F.expr(
        "sqrt(max(squared_length)) as longest"
    )
    parts = members.groupBy(*CELL, "part").agg(*extents).join(record_ranges, _PART_KEYS)
    parts = parts.withColumnsRenamed(dict(zip(query_cols, record_cols)))
    prepared_parts = prepare(parts.join(cells.frame.select(*CELL, "centre"), CELL))
    with_ranges = broadcast_or_salted_join(
        queries.select(*_PART_KEYS, "metric", "vector", "radius", "seed_cell"),
        query_ranges,
        _PART_KEYS,
    )
    rebalanced = with_ranges.hint(
        "rebalance", "collection_name", "first"
    ).sortWithinPartitions(*_PART_KEYS)
    pairs = join_blocks(
        rebalanced,
        prepared_parts,
        ["collection_name"],
        _match_parts,
        ["collection_name", *query_cols],
        record_cols,
    )
    unpivot_sql = "stack(2, true, part, record_first, record_last, false, record_part, first, last)"
    ranges = pairs.selectExpr(
        "collection_name", f"{unpivot_sql} as (is_query, part, low, high)"
    )
    blocks = checkpoint(
        ranges.selectExpr(
            "is_query", *_PART_KEYS, "explode(sequence(low, high)) as block"
        ).distinct()
    )
    return blocks.where("is_query").drop("is_query"), blocks.where("not is_query").drop(
        "is_query"
    )


def _compute_part_spans(df: DataFrame, is_topk: bool) -> DataFrame:
    """Compute each part's offset and size when its collection is ordered by part and split into blocks of ``step``."""
    payload = df.drop("part", *_ROUTING_COLUMNS)
    row_bytes = effective_row_bytes(payload)
    if is_topk and settings.TILE_ROWS.get(df.sparkSession) >= LEAST_FOR_PATCHES:
        row_bytes = F.least(
            row_bytes, 2 * effective_row_bytes(payload, _BLOCK_SIZE_FACTOR)
        )
    sizes = df.groupBy(*_PART_KEYS).agg(F.sum(row_bytes).alias("size"))
    window = Window.partitionBy("collection_name")
    total_bytes = F.sum("size").over(window)
    offset = F.sum("size").over(window.orderBy("part")) - F.col("size")
    block_bytes = F.ceil(
        total_bytes / F.ceil(total_bytes / settings.TILE_BYTES.get(df.sparkSession))
    )
    return checkpoint(
        sizes.select(
            *_PART_KEYS,
            F.struct("size", offset.alias("start"), block_bytes.alias("step")).alias(
                "_span"
            ),
        )
    )


def _replicate_to_blocks(
    df: DataFrame, spans: DataFrame, required_blocks: DataFrame
) -> DataFrame:
    """Assign each row a ``_block`` and replicate it for every ``_other`` block that its part must be joined with."""
    routes = (
        required_blocks.groupBy(*_PART_KEYS)
        .agg(F.collect_set("block").alias("_others"))
        .join(spans, _PART_KEYS)
    )
    routes, size = checkpoint_with_size(routes)
    df = df.drop(*_ROUTING_COLUMNS)
    block_sql = f"(_span.start + pmod(xxhash64({row_hash_sql(df)}), _span.size)) div _span.step as _block"
    assigned = broadcast_or_salted_join(df, routes, _PART_KEYS, size=size).selectExpr(
        *df.drop("part").columns, block_sql, "_others"
    )
    return assigned.withColumn("_other", F.explode("_others")).drop("_others")


def _with_tile_id(
    df: DataFrame, first_block: Column, second_block: Column
) -> DataFrame:
    return df.withColumn("tile", F.shiftleft(first_block, 32) + second_block).drop(
        "_block", "_other"
    )


def assign_tiles(
    queries: DataFrame, members: DataFrame, cells: Prepared
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and members per ``tile``, pairing each query exactly once with every record in its ``radius``.

    Queries must have the ``cell`` that they lie in or near, and a ``seed_cell``, which is joined in full unless null.
    """
    queries, members = _with_query_part(
        queries, "pmod(cell, 1L << 32)"
    ), _with_record_part(members)
    members = members.drop("metric")
    query_spans, record_spans = (
        _compute_part_spans(side, "topk" in queries.columns)
        for side in (queries, members)
    )
    query_routes, record_routes = _find_required_blocks(
        queries, members, cells, _block_ranges(query_spans), _block_ranges(record_spans)
    )
    block = F.col("_block")
    other_block = F.col("_other")
    routed_queries = _replicate_to_blocks(queries, query_spans, query_routes)
    routed_members = _replicate_to_blocks(members, record_spans, record_routes)
    return _with_tile_id(routed_queries, block, other_block), _with_tile_id(
        routed_members, other_block, block
    )


def assign_self_join_tiles(points: DataFrame, cells: Prepared) -> DataFrame:
    """Self-join variant of ``assign_tiles``. Two blocks share one tile, regardless of which needs the other.

    ``is_second`` marks the rows of the later block. A block joined with itself is sent once, with ``is_second`` null.
    """
    members = _with_record_part(points)
    queries = _with_query_part(members, "part")
    spans = _compute_part_spans(queries, "topk" in queries.columns)
    block = F.col("_block")
    other_block = F.col("_other")
    record_part_sql = f"part div {_NUM_BANDS}"
    query_routes, record_routes = _find_required_blocks(
        queries,
        members,
        cells,
        _block_ranges(spans),
        _block_ranges(spans, record_part_sql),
    )
    part_mapping = spans.selectExpr(
        "collection_name", f"{record_part_sql} as part", "part as query_part"
    )
    record_routes = record_routes.join(part_mapping, _PART_KEYS).select(
        "collection_name", "query_part", "block"
    )
    replicated = _replicate_to_blocks(queries, spans, query_routes.union(record_routes))
    flagged = replicated.withColumn(
        "is_second", F.when(block != other_block, block > other_block)
    )
    return _with_tile_id(
        flagged, F.least(block, other_block), F.greatest(block, other_block)
    )
