"""Tests for Python worker memory usage in block joins."""

import tracemalloc
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.brute_force import clustered
from tests.conftest import configured
from vicinage import settings
from vicinage.functions.distance import METRICS
from vicinage.operators import blocks, centre_tree, k_means, routing, scoring


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak bytes allocated by NumPy and Python while ``func`` runs, excluding earlier allocations."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_wide_batch(
    metric: str, num_rows: int = 16_384, **constants: float
) -> pa.RecordBatch:
    columns = {
        "record_key": np.arange(num_rows).astype(str),
        "vector": scoring.to_vectors(clustered(num_rows, 384)),
    }
    constants = constants | {"metric": metric, "collection_name": "c"}
    return pa.record_batch(
        columns
        | {name: pa.repeat(value, num_rows) for name, value in constants.items()}
    )


def test_coalescing_releases_input_batches():
    baseline_bytes = pa.total_allocated_bytes()
    batches = (pa.record_batch({"value": pa.repeat(1.0, 1 << 16)}) for _ in range(16))
    for merged in blocks._coalesce_batches(batches, 4 << 20):
        assert pa.total_allocated_bytes() - baseline_bytes < 1.5 * merged.nbytes


def test_self_join_sides_share_tile_buffer(spark):
    def check_shared_buffer(left, right):
        yield [0], [0], np.array(
            [left["id"].buffers()[1].address == right["id"].buffers()[1].address]
        )

    df = spark.range(30_000).selectExpr("'c' as name", "0 as tile", "id")
    assert blocks.join_tiles(
        df, None, ["name"], check_shared_buffer, [], [], "is_shared boolean"
    ).collect() == [(True,)]


def test_broadcast_join_batches_stay_well_below_tile_size(spark):
    def measure_batch(left, _):
        yield [0], [0], np.array([left.nbytes]), np.array([left.num_rows])

    large_df, small_df = (
        spark.range(0, count, 1, 1).selectExpr("'c' as name", "id")
        for count in (400_000, 1)
    )
    with configured(spark, {settings.TILE_BYTES: 2 << 20}):
        stats = blocks.join_blocks(
            large_df,
            blocks.prepare(small_df),
            ["name"],
            measure_batch,
            [],
            [],
            "size long, rows long",
        )
    stats = stats.collect()
    assert (
        sum(batch.rows for batch in stats) == 400_000
        and max(batch.size for batch in stats) < 1 << 20
    )


@pytest.mark.parametrize("metric", METRICS)
def test_search_avoids_float64_copy_of_block(metric):
    block = make_wide_batch(metric, topk=10)
    assert (
        measure_peak_bytes(lambda: deque(scoring.match_nearest(block[:50], block), 0))
        < 1.5 * block["vector"].nbytes
    )


@pytest.mark.parametrize("metric", ["L2", "COSINE"])
def test_splitting_block_into_patches_avoids_float64_copy(metric):
    block = make_wide_batch(metric, topk=4, max_dist=0.005)
    records = block[: scoring.LEAST_FOR_PATCHES]
    assert (
        measure_peak_bytes(lambda: deque(scoring.match_nearest(block, records), 0))
        < 2.5 * block["vector"].nbytes
    )


def test_high_fan_out_rows_are_copied_in_small_batches():
    def match_all_cells(left, right):
        yield tuple(np.indices((left.num_rows, right.num_rows)).reshape(2, -1))

    queries = make_wide_batch("L2", 100)
    cells = pa.record_batch({"cell": np.arange(200)})
    schemas = (from_arrow_schema(side.schema) for side in (queries, cells))
    match_fn, _ = blocks._build_block_function(
        *schemas, match_all_cells, ["record_key", "vector"], ["cell"], ""
    )
    batches = list(match_fn(queries, cells))
    probes = pa.Table.from_batches(batches)
    assert (
        probes.num_rows
        == probes.group_by(["record_key", "cell"]).aggregate([]).num_rows
        == 100 * 200
    )
    assert max(batch.nbytes for batch in batches) < 2 << 20


def test_nearest_centres_memory_is_bounded_by_vector_hub_pairs():
    points, centres = np.split(clustered(41_600, 16, 300).astype(np.float64), [40_000])
    assert (
        measure_peak_bytes(lambda: centre_tree.nearest_centres(points, centres))
        < 3.5 * 40_000 * 40 * 8
    )


def test_fit_centres_keeps_single_float64_copy_of_sample():
    block = make_wide_batch("COSINE", weight=1, quota=16, region=0)
    sample = pa.table(block).append_column("hash", pa.array(np.arange(block.num_rows)))
    assert (
        measure_peak_bytes(lambda: k_means.fit_centres(sample))
        < 3.75 * block["vector"].nbytes
    )


def test_cell_routing_converts_queries_to_float64_in_chunks():
    queries = make_wide_batch(
        "COSINE", min_cells=20, min_records=200, missed_share=0.01
    )
    cell_stats = {"record_count": [9] * 512, "squared_error": [1.0] * 512}
    cells = pa.record_batch({"centre": queries["vector"][:512], **cell_stats})
    assert (
        measure_peak_bytes(lambda: deque(routing._match_budget(queries, cells), 0))
        < queries["vector"].nbytes
    )
