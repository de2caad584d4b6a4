"""Find each vector's nearest centre when there are too many centres to broadcast.

This distributes the two levels of ``centre_tree`` across the cluster. A few centres are broadcast as hubs. Every centre
is assigned to the branch of its nearest hub, and the branches are packed into tile-sized blocks. Hubs are also centres,
so the distance to the nearest hub bounds a vector's search radius, and the vector is shuffled only to blocks with a
branch within that radius. The result is exact. Clustered vectors are sent to just over one block on average, and no
vector is sent to the same block twice.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.functions.distance import L2
from vicinage.operators.blocks import (
    Prepared,
    JoinSide,
    join_blocks,
    prepare,
    effective_row_bytes,
)
from vicinage.operators.bounds import least_distances
from vicinage.operators.centre_tree import nearest_centres_brute_force
from vicinage.operators.k_means import in_cell_space, match_centre
from vicinage.operators.scoring import run_starts, steps, to_matrix
from vicinage.session import checkpoint

_COLLECTION = ["collection_name"]
_BLOCK = ["collection_name", "_block"]

# For c centres, use this multiple of sqrt(c) as hubs, unless they would exceed half the broadcast limit.
_HUBS_PER_ROOT = 16
_BOUNDS_PER_BATCH = 1 << 21


def _find_candidate_centres(
    points: DataFrame, centres: JoinSide, join_keys: list[str], columns: list[str]
) -> DataFrame:
    return join_blocks(
        points,
        centres,
        join_keys,
        match_centre,
        columns,
        ["cell"],
        "centre_distance double",
    )


def _hubs(centres: Prepared) -> Prepared:
    """Select every n-th centre as a hub. Nearby cells have nearby IDs, so the hubs follow the centres' distribution."""
    broadcast_limit = settings.BROADCAST_BYTES.get(centres.frame.sparkSession)
    window = Window.partitionBy("collection_name")
    min_stride = math.ceil(2 * centres.totals["size"] / max(broadcast_limit, 1))
    stride = F.greatest(
        F.ceil(F.sqrt(F.count("*").over(window)) / _HUBS_PER_ROOT), F.lit(min_stride)
    )
    is_hub = (F.row_number().over(window.orderBy("cell")) - 1) % stride == 0
    return prepare(
        centres.frame.withColumn("is_hub", is_hub)
        .where("is_hub")
        .select(*_COLLECTION, "cell", "centre")
    )


def _assign_centre_blocks(
    centres: DataFrame, hubs: Prepared
) -> tuple[DataFrame, Prepared]:
    """Return the centres with their ``_block``, and the hub ``centre`` and ``radius`` of each branch in each block."""
    as_points = centres.selectExpr(
        "collection_name", "cell as member", "centre as vector", f"'{L2}' as metric"
    )
    members = _find_candidate_centres(
        as_points, hubs, _COLLECTION, ["collection_name", "member", "vector"]
    )
    members = members.toDF("collection_name", "cell", "centre", "hub", "hub_distance")
    rows_per_block = F.greatest(
        F.floor(
            settings.TILE_BYTES.get(centres.sparkSession) / effective_row_bytes(members)
        ),
        F.lit(1),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("collection_name").orderBy("hub", "cell")
        )
        - 1
    )
    members = checkpoint(
        members.withColumn("_block", F.floor(row_index / rows_per_block))
    )

    branch_radii = members.groupBy(*_BLOCK, "hub").agg(
        F.expr("sqrt(max(hub_distance)) as radius")
    )
    branches = branch_radii.join(
        F.broadcast(hubs.frame.withColumnRenamed("cell", "hub")), [*_COLLECTION, "hub"]
    )
    return members.select(*_BLOCK, "cell", "centre"), prepare(branches)


def _match_blocks(points: pa.RecordBatch, branches: pa.RecordBatch) -> Iterator[tuple]:
    """Pair each point with one branch from every block that may contain its nearest centre."""
    order = np.argsort(branches["_block"].to_numpy())
    block_starts = run_starts(branches["_block"].to_numpy()[order])
    matrix = in_cell_space(points)
    hubs = to_matrix(branches["centre"].take(order))
    radii = branches["radius"].to_numpy()[order]
    for batch in steps(len(matrix), 1 + _BOUNDS_PER_BATCH // len(hubs)):
        nearest_hubs, upper_bounds = nearest_centres_brute_force(matrix[batch], hubs)
        is_candidate = (
            least_distances(L2, matrix[batch], hubs, radii) <= upper_bounds[:, None]
        )
        is_candidate[np.arange(len(nearest_hubs)), nearest_hubs] = True
        row, block = np.nonzero(
            np.logical_or.reduceat(is_candidate, block_starts, axis=1)
        )
        yield row + batch.start, order[block_starts[block]]


def nearest_by_block(points: DataFrame, centres: Prepared) -> DataFrame:
    """Return each point's nearest ``cell`` and its ``centre_distance`` in every candidate block.

    Broadcast centres form a single block. If even the hubs are too large to broadcast, every block is probed.
    """
    if centres.small is not None or (hubs := _hubs(centres)).small is None:
        return _find_candidate_centres(points, centres, _COLLECTION, points.columns)
    blocks, branches = _assign_centre_blocks(centres.frame, hubs)
    routed_points = join_blocks(
        points, branches, _COLLECTION, _match_blocks, points.columns, ["_block"]
    )
    return _find_candidate_centres(routed_points, blocks, _BLOCK, points.columns)
