"""Tests for large exact k-NN joins: cell-pair routing, scoring each pair once, and norm-based pruning for IP."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    clustered,
    distances,
    numbered,
    points_frame,
    recall_by_group,
)
from tests.conftest import configured
from vicinage import settings
from vicinage.functions.distance import METRICS
from vicinage.operators import cell_pairs, scoring
from vicinage.operators.both_ways import BidirectionalScorer, match_both_ways
from vicinage.operators.neighbours import (
    Pruning,
    nearest,
    tiles_for_nearest,
    tiles_for_self_join,
)
from vicinage.operators.scoring import Scorer, to_vectors, scoring_order

TILE_ROWS = 128
RNG = np.random.default_rng(0)
VECTORS_WITH_TIES = np.vstack(
    [clustered(1_200), clustered(300).round(), np.tile(clustered(1), (300, 1))]
)
VARYING_NORM_VECTORS = RNG.normal(size=(40_000, 32)) * RNG.lognormal(0, 1, (40_000, 1))
DISTRIBUTIONS = {
    "clustered": numbered(clustered(2_560)),
    "even": numbered(RNG.random((2_560, 32))),
    "uneven lengths": numbered(VARYING_NORM_VECTORS[:2_560, :8], "IP"),
}


@pytest.fixture(autouse=True)
def small_tiles(spark):
    with configured(
        spark,
        {
            settings.TILE_ROWS: TILE_ROWS,
            settings.DIRECT_ROWS: 64,
            settings.JOIN_CELL_ROWS: 64,
        },
    ):
        yield


def as_requests(points):
    return points.withColumn(
        "request_id", F.concat("collection_name", "record_key")
    ).drop("record_key")


def test_join_matches_brute_force_for_each_metric(spark):
    records = {metric: numbered(VECTORS_WITH_TIES, metric) for metric in METRICS}
    query_vectors = np.vstack(
        [
            VECTORS_WITH_TIES[::9],
            VECTORS_WITH_TIES[::7] + 0.3,
            RNG.normal(0, 50, (20, 8)),
        ]
    )
    requests = as_requests(
        points_frame(
            spark, {metric: numbered(query_vectors, metric) for metric in METRICS}
        )
    )
    requests = requests.withColumn(
        "topk", F.expr("array(1, 10, 150)[pmod(hash(request_id), 3)]")
    )
    hits = nearest(requests, points_frame(spark, records), ["request_id"])
    recalls = recall_by_group(
        lambda request: request["metric"], hits, requests.toArrow().to_pylist(), records
    )
    assert recalls == dict.fromkeys(METRICS, 1)


def test_row_replication_never_exceeds_unpruned_tiling(spark):
    records = points_frame(spark, DISTRIBUTIONS)
    pruning = Pruning.exact(spark)
    num_blocks = math.ceil(2_560 / TILE_ROWS)
    members, cells = pruning.cells(records)
    requests = as_requests(records).withColumn("topk", F.lit(10))
    query_tiles, record_tiles = tiles_for_nearest(
        requests, members, cells, ["request_id"], pruning
    )
    self_join_tiles = tiles_for_self_join(
        members, cells, ["collection_name", "record_key"], 11, pruning
    )

    def compute_mean_replication(df, key: str) -> np.ndarray:
        replica_counts = df.groupBy("collection_name", key).count().toPandas()
        assert replica_counts["count"].max() <= num_blocks
        return (
            replica_counts.groupby("collection_name")["count"]
            .sum()[list(DISTRIBUTIONS)]
            .to_numpy()
            / 2_560
        )

    join_ratios = (
        compute_mean_replication(query_tiles, "request_id")
        + compute_mean_replication(record_tiles, "record_key")
    ) / (2 * num_blocks)
    self_join_ratios = compute_mean_replication(self_join_tiles, "record_key") / (
        2 * num_blocks
    )
    assert (join_ratios <= [0.12, 1, 0.95]).all() and (
        self_join_ratios <= [0.06, 0.5, 0.5]
    ).all()


@pytest.mark.parametrize(
    ("split", "pairs"), [(4_000, 4_000 * 3_999 / 2), (1_500, 1_500 * 2_500)]
)
def test_bidirectional_scorer_scores_each_pair_once(split, pairs):
    scorer = BidirectionalScorer("L2", RNG.random((4_000, 8)), split)
    candidate_batches = list(
        scorer.mutual_shortlists(11, np.full(4_000, np.inf), np.ones(4_000, bool))
    )
    assert (
        np.bincount(
            np.concatenate(
                [query_indices for query_indices, _, _ in candidate_batches]
            ),
            minlength=4_000,
        ).min()
        >= 10
    )
    assert pairs <= scorer.scored < 1.05 * pairs


def test_inner_product_search_prunes_low_norm_vectors():
    records = VARYING_NORM_VECTORS[
        scoring_order("IP", to_vectors(VARYING_NORM_VECTORS))
    ]
    scorer = Scorer("IP", queries := RNG.normal(size=(50, 32)), records)
    rows, _, actual_distances = map(
        np.concatenate, zip(*scorer.shortlists(np.full(50, 10), np.full(50, np.inf)))
    )
    for row, query in enumerate(queries):
        assert (
            np.sort(actual_distances[rows == row])[:10].tolist()
            == np.sort(distances("IP", query, records))[:10].tolist()
        )
    assert scorer.scored < 0.1 * len(queries) * len(records)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("two_blocks", [False, True])
def test_self_join_prunes_pairs_within_large_tile(monkeypatch, metric, two_blocks):
    count = 12_000
    scorers = []
    original_init = Scorer.__init__
    points = numbered(
        VARYING_NORM_VECTORS[:count, :8] if metric == "IP" else clustered(count), metric
    )
    is_second = np.arange(count) % 2 == 1
    columns = {
        "record_key": points.keys,
        "vector": to_vectors(points.matrix),
        "max_dist": np.full(count, 1e9),
    }
    columns["is_second"] = is_second if two_blocks else pa.nulls(count, pa.bool_())
    tile = pa.record_batch(columns | {"metric": [metric] * count, "topk": [6] * count})
    monkeypatch.setattr(
        Scorer,
        "__init__",
        lambda self, *args: scorers.append(self) or original_init(self, *args),
    )
    rows, _, actual_distances, _ = map(
        np.concatenate, zip(*match_both_ways(tile, tile))
    )

    for row in range(0, count, 301):
        candidate_mask = (
            is_second != is_second[row] if two_blocks else np.arange(count) != row
        )
        expected = np.sort(
            distances(metric, points.matrix[row], points.matrix[candidate_mask])
        )
        assert (
            np.sort(actual_distances[rows == row])[:5].tolist() == expected[:5].tolist()
        )
    assert sum(scorer.scored for scorer in scorers) < 0.6 * count**2 / (
        4 if two_blocks else 2
    )


@pytest.mark.parametrize("metric", METRICS)
def test_route_count_scales_with_parts_times_blocks_not_part_pairs(metric):
    count, rng = 400, np.random.default_rng(0)
    part_ids = np.arange(count)
    vectors = to_vectors(rng.random((count, 4)))
    block_ids, ones = part_ids // 100, np.ones(count)
    query_columns = {
        "metric": [metric] * count,
        "vector": vectors,
        "radius": 9 * ones,
        "seed_cell": part_ids,
        "part": part_ids,
    }
    record_columns = {
        "centre": vectors,
        "radius": ones,
        "longest": ones,
        "cell": part_ids,
    }
    query_parts = pa.record_batch(
        query_columns | {"first": block_ids, "last": block_ids}
    )
    record_parts = pa.record_batch(
        record_columns | {"record_first": block_ids, "record_last": block_ids}
    )
    query_indices, record_indices = map(
        np.concatenate, zip(*cell_pairs._match_parts(query_parts, record_parts))
    )
    assert (
        len(set(zip(query_indices, block_ids[record_indices])))
        == len(set(zip(block_ids[query_indices], record_indices)))
        == 4 * count
    )
    assert len(query_indices) <= 8 * count


def test_overlapping_clusters_need_far_fewer_matmuls_than_cluster_pairs(monkeypatch):
    count = 32 * 512
    matmul_calls = []
    original_within_reach = scoring._DistanceBounds.within_reach
    points = numbered(np.random.default_rng(0).normal(size=(count, 8)))
    columns = {
        "record_key": points.keys,
        "vector": to_vectors(points.matrix),
        "max_dist": np.full(count, np.inf),
    }
    tile = pa.record_batch(columns | {"metric": ["L2"] * count, "topk": [5] * count})
    monkeypatch.setattr(
        scoring._DistanceBounds,
        "within_reach",
        lambda *args: matmul_calls.append(1) or original_within_reach(*args),
    )
    rows, _, actual_distances, _ = map(
        np.concatenate, zip(*scoring.match_nearest(tile, tile))
    )

    for row in range(0, count, 301):
        assert (
            actual_distances[rows == row].tolist()
            == np.sort(distances("L2", points.matrix[row], points.matrix))[:5].tolist()
        )
    assert len(matmul_calls) < 32**2 / 4
