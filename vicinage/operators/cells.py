"""Partition each collection into cells by fitting k-means centres and assigning every vector to the nearest one.

Cells make up an approximate index, and let an exact join of two large tables prune most pairs.
They always use Euclidean distance; under COSINE the vectors are normalised to unit length first.
``points`` are DataFrames with ``collection_name``, ``record_key``, ``metric`` and a usable ``vector``.
All collections are trained together, which is why this does not use one MLlib model per collection.

Centres are fitted on a sample of 64 vectors per cell, with a minimum of 12,288. The fit has two levels: a few coarse
centres (hubs) split the sample into regions of about that many vectors, and one task fits each region's share of the
centres. Every vector is then assigned exactly, using a tree of the centres (see ``centre_tree``). Before an index is
saved, the sums from one such pass show whether the centres have converged on the full data. Further passes refine them
only if they have not.
"""

import logging
import math
from collections.abc import Callable
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage.catalog import in_collections, with_collection_value
from vicinage.operators.blocks import Prepared, join_blocks, prepare
from vicinage.operators.centre_blocks import nearest_by_block
from vicinage.operators.k_means import (
    BLOCK_SUMS_SCHEMA,
    CELL_SUMS_SCHEMA,
    UNIFORM_SEED_FRACTION,
    FITTED_CENTRES_SCHEMA,
    fit_centres,
    match_sums,
    merge_sums,
)
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    top_per_group,
    uniform_sql,
)
from vicinage.session import checkpoint, cores

_log = logging.getLogger(__name__)

CELL = ["collection_name", "cell"]
CELL_COLUMNS = [*CELL, "centre", "record_count", "squared_error", "radius"]

_SAMPLE_PER_CELL = 64
_SAMPLE_PER_HUB = 32
_REGION_ROWS = 12_288
_FITTED_PER_TASK = 4_096
_CELLS_PER_MERGE = 256
# Centres have converged once moving them to their cell means would reduce the total error by less than this fraction.
_SETTLED_GAIN = 0.08
# A cell is oversized at this multiple of the average size.
_SWOLLEN = 4

# (collection name, vector count, distinct vector count) -> target cell count
CellCount = Callable[[str, int, int], int]


class Partition(NamedTuple):
    members: DataFrame
    """The points, with their ``cell`` and their squared ``centre_distance``."""
    cells: DataFrame
    """One row per cell: its ``centre``, ``record_count``, ``squared_error`` and ``radius``."""

    def narrowed_to(self, members: DataFrame) -> "Partition":
        """Restrict the partition to the given members, keeping the centres and recomputing the cell statistics."""
        return Partition(
            members,
            self.cells.select(*CELL, "centre").join(compute_cell_stats(members), CELL),
        )


def root_of_vectors(_name: str, vectors: int, _distinct: int) -> int:
    return math.isqrt(vectors - 1) + 1


def root_of_distinct_vectors(name: str, vectors: int, distinct: int) -> int:
    """Derive the cell count from the distinct vector count, since centres cannot separate duplicates."""
    return root_of_vectors(name, min(vectors, distinct), distinct)


def _number_cells(centres: DataFrame) -> Prepared:
    """Assign cell IDs in ``place`` order and collect the unconverged collections as ``moving``."""
    cell_id = (
        F.row_number().over(
            Window.partitionBy("collection_name").orderBy("place", "centre")
        )
        - 1
    )
    unconverged = F.expr("collect_set(if(is_settled, null, collection_name))")
    return prepare(
        centres.withColumn("cell", cell_id).drop("place"), moving=unconverged
    )


def sample_by_collection(
    rows: DataFrame, fractions: dict[str, float], *keys: str
) -> DataFrame:
    """Sample the given fraction of each collection's rows deterministically, by hashing the keys."""
    with_fraction = with_collection_value(rows, "_share", "double", fractions)
    return with_fraction.where(f"{uniform_sql(*keys)} < _share").drop("_share")


def _fit_centres(sample: DataFrame, num_tasks: int) -> Prepared:
    # Repartition explicitly: Spark would size the tasks by bytes, which is a poor proxy for the cost of fitting.
    repartitioned = sample.repartition(
        min(max(num_tasks, 1), 4 * cores(sample.sparkSession)),
        "collection_name",
        "region",
    )
    centres = repartitioned.groupBy("collection_name", "region").applyInArrow(
        fit_centres, FITTED_CENTRES_SCHEMA
    )
    return _number_cells(centres.withColumn("is_settled", F.lit(False)))


def _assign_regions(sample: DataFrame, region_counts: dict[str, int]) -> DataFrame:
    """Assign each vector to the ``region`` of its nearest hub, and split the ``quota`` in proportion to region size."""
    sample = checkpoint(sample)
    sizes = sample.groupBy("collection_name").count().collect()
    hub_sample = sample_by_collection(
        sample,
        {name: _SAMPLE_PER_HUB * region_counts[name] / size for name, size in sizes},
        "'hubs'",
        "hash",
    )
    hubs = _fit_centres(
        with_collection_value(hub_sample, "quota", "bigint", region_counts).withColumn(
            "weight", F.lit(1)
        ),
        len(region_counts),
    )
    assigned = checkpoint(assign_cells(sample.drop("region"), hubs))

    window = Window.partitionBy("collection_name")
    totals = {"total": F.sum("count").over(window), "hubs": F.count("*").over(window)}
    counts, size = checkpoint_with_size(
        assigned.groupBy(*CELL).count().withColumns(totals)
    )
    with_counts = broadcast_or_salted_join(assigned, counts, CELL, size=size)
    # Downsample oversized regions so that each still fits in one task.
    downsampled = with_counts.where(
        f"{uniform_sql('cell', 'hash')} * count < {_SWOLLEN * _REGION_ROWS}"
    )
    quota_sql = "1 + (quota - hubs) * count div total as quota"
    return downsampled.selectExpr(
        "collection_name",
        "metric",
        "vector",
        "hash",
        "weight",
        "cell as region",
        quota_sql,
    )


def _fit_centres_on_sample(
    points: DataFrame, cell_count: CellCount
) -> tuple[Prepared, dict[str, int]]:
    """Fit centres on a deterministic sample and return them with each collection's target cell count."""
    distinct = F.approx_count_distinct(F.xxhash64("vector"), 0.1)
    sizes = points.groupBy("collection_name").agg(F.count("*"), distinct).collect()
    target_counts = {
        name: max(1, cell_count(name, num_vectors, distinct))
        for name, num_vectors, distinct in sizes
    }
    sample_sizes = {
        name: min(
            num_vectors, max(_REGION_ROWS, _SAMPLE_PER_CELL * target_counts[name])
        )
        for name, num_vectors, _ in sizes
    }
    region_counts = {
        name: min(math.ceil(sample_sizes[name] / _REGION_ROWS), target_counts[name])
        for name in sample_sizes
    }

    sample = sample_by_collection(
        points,
        {name: sample_sizes[name] / num_vectors for name, num_vectors, _ in sizes},
        "record_key",
        "vector",
    )
    grouped = sample.groupBy(
        "collection_name", "metric", F.xxhash64("vector").alias("hash")
    )
    weighted = grouped.agg(
        F.expr("first(vector) as vector"),
        F.expr("count(*) as weight"),
        F.lit(0).alias("region"),
    )
    sample = with_collection_value(weighted, "quota", "bigint", target_counts)
    if sum(region_counts.values()) > len(region_counts):
        sample = _assign_regions(sample, region_counts)
    return (
        _fit_centres(sample, math.ceil(sum(sample_sizes.values()) / _FITTED_PER_TASK)),
        target_counts,
    )


def assign_cells(points: DataFrame, centres: Prepared) -> DataFrame:
    """Add each point's nearest ``cell`` (the lowest ID on a tie) and its ``centre_distance``."""
    nearest = nearest_by_block(points, centres)
    if centres.small is not None:
        return nearest
    # Each probed block of centres yields one candidate. The key alone would not distinguish versions of a record.
    dedup_keys = [
        name for name, dtype in points.dtypes if not dtype.startswith(("array", "map"))
    ]
    return top_per_group(nearest, dedup_keys, ["centre_distance", "cell"], 1).drop(
        "_rank"
    )


def _compute_cell_sums(points: DataFrame, centres: Prepared, number: int) -> DataFrame:
    """Compute the ``CELL_SUMS_SCHEMA`` aggregates for every non-empty cell."""
    join_keys = ["collection_name"]
    columns = ["collection_name", "metric", "vector"]
    if centres.small is None:
        assigned = assign_cells(points.select(*columns, "record_key"), centres)
        join_keys = CELL
        columns = [*columns, "cell"]
        points = checkpoint(assigned.select(*columns))
    with_draw = points.selectExpr(
        *columns, f"-ln({uniform_sql(str(number), 'vector')}) as draw"
    )
    partial_sums = join_blocks(
        with_draw,
        centres,
        join_keys,
        match_sums,
        ["collection_name"],
        ["cell", "centre"],
        BLOCK_SUMS_SCHEMA,
    )
    return partial_sums.groupBy(
        "collection_name", F.expr(f"cell div {_CELLS_PER_MERGE}")
    ).applyInArrow(merge_sums, CELL_SUMS_SCHEMA)


def _refine_centres(
    points: DataFrame, centres: Prepared, target_counts: dict[str, int], number: int
) -> Prepared:
    """Run one k-means iteration over all points. Converged collections keep their centres and get cell statistics."""
    cells = with_collection_value(
        _compute_cell_sums(points, centres, number), "wanted", "bigint", target_counts
    )
    window = Window.partitionBy("collection_name")
    num_cells = F.count("*").over(window)
    split_rank = F.row_number().over(
        window.orderBy(F.desc("can_split"), F.expr("-float(squared_error)"), "centre")
    )
    needs_more_cells = num_cells < UNIFORM_SEED_FRACTION * F.col("wanted")
    cells = cells.withColumn(
        "splits",
        F.col("can_split")
        & needs_more_cells
        & (split_rank <= F.col("wanted") - num_cells),
    )

    is_within_tolerance = F.sum("gain").over(window) <= _SETTLED_GAIN * F.sum(
        "squared_error"
    ).over(window)
    is_converged = is_within_tolerance & ~F.max("splits").over(window)
    new_centres_sql = "case when is_settled then array(centre) when splits then array(rest, stray) else array(mean) end"
    output_cols = [
        "collection_name",
        "cell as place",
        "record_count",
        "squared_error",
        "radius",
        "is_settled",
    ]
    return _number_cells(
        cells.withColumn("is_settled", is_converged).selectExpr(
            *output_cols, f"explode({new_centres_sql}) as centre"
        )
    )


def build_approx_partition(points: DataFrame, cell_count: CellCount) -> Partition:
    """Build cells from centres fitted on a sample, without refinement, for use within one job."""
    centres, _ = _fit_centres_on_sample(points, cell_count)
    members = checkpoint(assign_cells(points, centres))
    return Partition(
        members,
        centres.frame.select(*CELL, "centre").join(compute_cell_stats(members), CELL),
    )


def with_overflow_cells(partition: Partition) -> Partition:
    """Trim oversized cells to about the average size, moving the excess to cells with the same centre and a negative ID.

    Near-duplicates add almost no k-means error, so any number of them can end up in one cell.
    """
    avg_size = F.avg("record_count").over(Window.partitionBy("collection_name"))
    cells, size = checkpoint_with_size(
        partition.cells.withColumn("_excess", F.floor(F.col("record_count") / avg_size))
    )
    oversized = cells.where(f"_excess >= {_SWOLLEN}")
    members = broadcast_or_salted_join(
        partition.members, oversized.select(*CELL, "_excess"), CELL, "left", size
    )
    members = members.withColumn(
        "cell", F.expr("if(pmod(xxhash64(record_key), _excess) > 0, ~cell, cell)")
    )
    cells = cells.withColumn(
        "record_count",
        F.expr(f"record_count div if(_excess >= {_SWOLLEN}, _excess, 1)"),
    )
    return Partition(
        members.drop("_excess"),
        cells.union(oversized.withColumn("cell", F.expr("~cell"))).drop("_excess"),
    )


def compute_cell_stats(members: DataFrame) -> DataFrame:
    return members.groupBy(*CELL).agg(
        F.expr("count(*) as record_count"),
        F.expr("sum(centre_distance) as squared_error"),
        F.expr("sqrt(max(centre_distance)) as radius"),
    )


def build_converged_partition(
    points: DataFrame, cell_count: CellCount = root_of_vectors
) -> Partition:
    """Build cells for a persisted index: non-empty, consecutively numbered, and with centres close to the cell means.

    Each collection is refined until it converges. One iteration is usually enough, and any that does not converge
    reduces the error by a fixed fraction. The cells are deterministic; the members are assigned lazily.
    """
    (centres, target_counts), active_points, converged = (
        _fit_centres_on_sample(points, cell_count),
        points,
        [],
    )
    for iteration in count(1):
        centres = _refine_centres(active_points, centres, target_counts, iteration)
        if not (unconverged_names := centres.totals["moving"]):
            break
        _log.info(
            "centres not settled after %d passes: %s", iteration, unconverged_names
        )
        converged.append(centres.frame.where("is_settled"))
        active_points = points.where(in_collections(unconverged_names))
    if converged:
        centres = prepare(reduce(DataFrame.unionByName, converged, centres.frame))
    return Partition(assign_cells(points, centres), centres.frame.select(*CELL_COLUMNS))
