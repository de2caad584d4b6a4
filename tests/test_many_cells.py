"""Tests that indexes with too many centroids to broadcast return the same results without scanning every block."""

import numpy as np
import pytest

from tests.brute_force import check_cells, clustered, numbered, points_frame
from tests.conftest import configured
from tests.frames import frame
from vicinage.operators.blocks import prepare
from vicinage.operators.cells import assign_cells, build_converged_partition
from vicinage.operators.centre_blocks import nearest_by_block
from vicinage.operators.k_means import _order_by_proximity
from vicinage.operators.routing import route_by_budget, route_to_seed
from vicinage.settings import BROADCAST_BYTES, TILE_ROWS

CENTRES, BLOCKS = 2_048, 16
LIMITS = {BROADCAST_BYTES: 120_000, TILE_ROWS: CENTRES // BLOCKS}


def collections(num_points: int) -> dict[str, tuple[str, np.ndarray, np.ndarray]]:
    """Generate test datasets as (metric, points, centroids) tuples, keyed by name."""
    rng = np.random.default_rng(0)
    num_rows = num_points + CENTRES
    cosine_vectors = clustered(num_rows, 16, 100)
    cosine_vectors[num_points:] /= np.linalg.norm(
        cosine_vectors[num_points:], axis=1, keepdims=True
    )
    vectors = {
        "clustered": ("L2", clustered(num_rows, 16, 100)),
        "angles": ("COSINE", cosine_vectors),
        "even": ("IP", rng.random((num_rows, 16))),
        "ties": ("L2", rng.integers(0, 2, (num_rows, 10))),
    }
    datasets = {}
    for name, (metric, matrix) in vectors.items():
        points, centroids = np.split(
            matrix.astype(np.float32).astype(np.float64), [num_points]
        )
        datasets[name] = metric, points, centroids[_order_by_proximity(centroids)]
    return datasets


def make_points_and_cells(
    spark, metric: str, points: np.ndarray, centroids: np.ndarray
):
    point_rows = [
        ("c", row_id, metric, vector) for row_id, vector in enumerate(points.tolist())
    ]
    cell_rows = [
        ("c", cell, centroid, 1 + cell % 9, 0.1)
        for cell, centroid in enumerate(centroids.tolist())
    ]
    cell_schema = "collection_name string, cell int, centre array<float>, record_count bigint, squared_error double"
    points_df = frame(
        spark,
        "collection_name string, row int, metric string, vector array<float>",
        point_rows,
    )
    return points_df, frame(spark, cell_schema, cell_rows)


@pytest.mark.parametrize(
    "name, most_visits",
    [("clustered", 2), ("angles", 2), ("even", BLOCKS), ("ties", BLOCKS)],
)
def test_assigns_nearest_centroid_with_bounded_block_visits(spark, name, most_visits):
    metric, points, centroids = collections(600)[name]
    points_df, cells = make_points_and_cells(spark, metric, points, centroids)
    with configured(spark, LIMITS):
        cells = prepare(cells)
        assert cells.small is None
        block_visits = nearest_by_block(points_df, cells).count()
        assignments = sorted(
            assign_cells(points_df, cells).select("row", "cell").collect()
        )
    if metric == "COSINE":
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert assignments == [
        (i, ((centroids - point) ** 2).sum(axis=1).argmin())
        for i, point in enumerate(points)
    ]
    assert block_visits <= most_visits * len(points)


def test_blockwise_index_build_handles_duplicates_and_single_vector_collections(spark):
    points = {
        "copies": numbered(np.vstack([clustered(1_000), np.ones((500, 8))])),
        "angles": numbered(clustered(1_500), "COSINE"),
        "single": numbered(np.ones((1, 3))),
    }
    with configured(spark, {BROADCAST_BYTES: 4_000, TILE_ROWS: 16}):
        index = build_converged_partition(points_frame(spark, points))
        assert prepare(index.cells).small is None and index.members.count() == 3_001
    check_cells(index.cells, points)


def broadcast_and_shuffle_probes(
    spark, name: str, *budget_exprs: str
) -> tuple[set, set]:
    """Return two sets of (query, cell) probes: one with cells broadcast, one with cells shuffled in blocks."""
    queries, cells = make_points_and_cells(spark, *collections(100)[name])

    def collect_probes() -> set:
        return set(
            route_by_budget(queries.selectExpr("*", *budget_exprs), prepare(cells))
            .select("row", "cell")
            .collect()
        )

    with configured(spark, LIMITS):
        shuffle_probes = collect_probes()
    return collect_probes(), shuffle_probes


@pytest.mark.parametrize("name", ["clustered", "even"])
def test_cell_and_record_budgets_apply_globally_across_blocks(spark, name):
    budget_exprs = (
        "1 + row % 7 as min_cells",
        "row as min_records",
        "0.1D as missed_share",
        "1 as max_cells",
    )
    broadcast_probes, shuffle_probes = broadcast_and_shuffle_probes(
        spark, name, *budget_exprs
    )
    assert shuffle_probes == broadcast_probes


@pytest.mark.parametrize("name", ["clustered", "even"])
def test_blockwise_routing_retains_cells_likely_to_contain_neighbours(spark, name):
    broadcast_probes, shuffle_probes = broadcast_and_shuffle_probes(
        spark, name, "2 as min_cells", "1 as min_records", "0.02D as missed_share"
    )
    assert len(broadcast_probes - shuffle_probes) <= 0.01 * len(
        broadcast_probes
    ) and len(shuffle_probes) <= 1.5 * len(broadcast_probes)


def test_selects_one_seed_cell_per_query_across_blocks(spark):
    queries, cells = make_points_and_cells(spark, *collections(100)["clustered"])
    # For some queries, topk exceeds the largest cell's record count. Every fifth cell is an overflow cell.
    queries = queries.selectExpr("*", "1L + row % 12 as topk")
    cells = cells.selectExpr("* except (cell)", "if(cell % 5 = 0, ~cell, cell) as cell")

    def collect_seeds() -> list:
        return sorted(
            route_to_seed(queries, prepare(cells), ["row"])
            .select("row", "cell")
            .collect()
        )

    with configured(spark, LIMITS):
        shuffle_seeds = collect_seeds()
    assert shuffle_seeds == collect_seeds() and [
        row for row, cell in shuffle_seeds if cell >= 0
    ] == list(range(100))
