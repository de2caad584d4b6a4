"""Check the block scorer and cell bounds against brute-force scoring, including numerical edge cases."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import distances
from vicinage.functions.distance import METRICS
from vicinage.operators import scoring
from vicinage.operators.routing import least_distances


@pytest.fixture(autouse=True, scope="module")
def small_steps():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "_QUERY_STEP", 7)
        patch.setattr(scoring, "_RECORD_STEP", 50)
        yield


@st.composite
def clouds(draw) -> tuple[str, np.ndarray, np.ndarray, np.random.Generator]:
    """Generate queries and records with duplicates, ties, outliers and offsets much larger than their spread."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    points = rng.normal(
        size=(draw(st.integers(1, 150)) + 20, draw(st.sampled_from([1, 2, 7, 40])))
    )
    if draw(st.booleans()):
        points = np.round(2 * points)
    points = (points + draw(st.sampled_from([0, 0, 30, 1e5]))) * draw(
        st.sampled_from([1, 1, 1e-30, 1e-42, 1e9, 1e30])
    )
    points[rng.integers(len(points), size=len(points) // 3)] = points[-1]
    points[rng.integers(len(points))] = draw(st.sampled_from([1.0, 9e14, -3e38]))
    points = points.astype(np.float32)
    points[~points.any(axis=1)] = 1
    return draw(st.sampled_from(METRICS)), points[:20], points[20:], rng


def blocks(
    metric: str,
    queries: np.ndarray,
    records: np.ndarray,
    query_cols: dict,
    stored: dict,
) -> list[pa.RecordBatch]:
    query_cols = {
        "vector": scoring.to_vectors(queries),
        "metric": [metric] * len(queries),
        **query_cols,
    }
    return [
        pa.record_batch(query_cols),
        pa.record_batch({"vector": scoring.to_vectors(records), **stored}),
    ]


def flatten_pairs(batches) -> list[tuple]:
    return sorted(
        pair
        for columns in batches
        for pair in zip(*(column.tolist() for column in columns))
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(clouds(), st.booleans(), st.booleans())
def test_nearest_neighbours_match_brute_force(dataset, one_per_owner, as_of):
    metric, queries, records, rng = dataset
    keys = [str(key) for key in rng.permutation(len(records))]
    owners = rng.zipf(1.5, len(records))
    topk = rng.choice([1, 2, 10, 500], len(queries))
    query_times = rng.integers(4, size=len(queries))
    valid_from = rng.integers(-2, 4, size=len(records))
    query_cols = {"topk": topk, **({"as_of": query_times} if as_of else {})}
    record_cols = {
        "record_key": keys,
        "owner": owners,
        "valid_from": valid_from,
        "valid_until": valid_from + 3,
    }

    expected = []
    for row, query in enumerate(queries):
        hits = {}
        for distance, _, column in sorted(
            zip(distances(metric, query, records), keys, range(len(keys)))
        ):
            if (
                not as_of
                or valid_from[column] <= query_times[row] < valid_from[column] + 3
            ):
                hits.setdefault(
                    owners[column] if one_per_owner else column,
                    (row, column, distance, len(hits) + 1),
                )
        expected += list(hits.values())[: topk[row]]
    batches = blocks(metric, queries, records, query_cols, record_cols)
    assert flatten_pairs(
        scoring.match_nearest(*batches, "owner" if one_per_owner else None)
    ) == sorted(expected)


def reachability_matrix(
    pairs: list[tuple], num_queries: int, num_records: int
) -> np.ndarray:
    reachable = np.eye(num_queries + num_records)
    for row, column, *_ in pairs:
        reachable[row, num_queries + column] = reachable[num_queries + column, row] = 1
    for _ in range(8):
        reachable = np.sign(reachable @ reachable)
    return reachable


@settings(deadline=None, derandomize=True, max_examples=200)
@given(clouds())
def test_radius_pairs_and_links_include_boundary_records(dataset):
    metric, queries, records, rng = dataset
    scores = np.array([distances(metric, query, records) for query in queries])
    candidate_radii = (
        [*rng.choice(row, 4), np.nextafter(row[0], -np.inf), 0, -np.inf]
        for row in scores
    )
    radii = np.array([rng.choice(values) for values in candidate_radii])
    expected = [
        (row, column, scores[row, column])
        for row, column in zip(*np.nonzero(scores <= radii[:, None]))
    ]
    batches = blocks(metric, queries, records, {"max_dist": radii}, {})
    assert flatten_pairs(scoring.match_within(*batches)) == expected
    links = flatten_pairs(scoring.match_links(*batches))
    assert np.array_equal(
        reachability_matrix(links, *scores.shape),
        reachability_matrix(expected, *scores.shape),
    )


def test_dense_cluster_yields_far_fewer_links_than_pairs():
    cluster = (
        np.random.default_rng(0).normal(scale=0.01, size=(400, 4)).astype(np.float32)
    )
    batches = blocks(
        "L2", cluster, cluster[:50], {"max_dist": np.ones(len(cluster))}, {}
    )
    assert len(flatten_pairs(scoring.match_links(*batches))) < 1.5 * len(cluster)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(clouds())
def test_cell_lower_bound_never_exceeds_record_distance(dataset):
    metric, queries, records, rng = dataset
    normalize = scoring.unit_rows if metric == "COSINE" else np.asarray
    query_vectors = normalize(queries.astype(np.float64))
    record_vectors = normalize(records.astype(np.float64))
    centroids = rng.choice(record_vectors, 12).astype(np.float32).astype(np.float64)
    squared_dists = np.array(
        [distances("L2", centroid, record_vectors) for centroid in centroids]
    )
    cell_ids = squared_dists.argmin(axis=0)
    radii = np.sqrt(
        [
            squared_dists[cell, cell_ids == cell].max(initial=0)
            for cell in range(len(centroids))
        ]
    )
    bounds = least_distances(metric, query_vectors, centroids, radii)
    assert all(
        (distances(metric, query, records) >= bound[cell_ids]).all()
        for query, bound in zip(queries, bounds)
    )


@settings(deadline=None, derandomize=True, max_examples=200)
@given(clouds(), st.sampled_from([None, "owner"]))
def test_patch_pruning_preserves_all_hits_including_boundary_records(
    dataset, dedup_col
):
    metric, queries, records, rng = dataset
    radii = np.array(
        [
            rng.choice(np.sort(distances(metric, query, records))[:12])
            for query in queries
        ]
    )
    record_cols = {
        "record_key": rng.permutation(len(records)).astype(str),
        "owner": rng.zipf(1.5, len(records)),
    }
    batches = blocks(
        metric,
        queries,
        records,
        {"topk": rng.choice([1, 10], len(queries)), "max_dist": radii},
        record_cols,
    )
    expected = flatten_pairs(scoring.match_nearest(*batches, dedup_col))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "LEAST_FOR_PATCHES", 1)
        patch.setattr(scoring, "_PATCH_ROWS", 5)
        assert flatten_pairs(scoring.match_nearest(*batches, dedup_col)) == expected


def test_distance_thresholds_use_bounded_memory_with_many_small_owner_groups():
    rng = np.random.default_rng(0)
    queries = rng.random((128, 4))
    records = rng.random((8_192, 4))
    owners = np.sort(np.append(np.zeros(1_000, int), rng.integers(1, 5_000, 7_192)))
    scorer = scoring.Scorer("L2", queries, records)
    columns = slice(0, len(records))
    lower_bounds = scorer._screen.product(slice(0, len(queries)), columns)
    tracemalloc.start()
    thresholds = scorer._far_enough(
        lower_bounds,
        np.arange(len(queries)),
        columns,
        np.full(len(queries), 10),
        owners,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < lower_bounds.nbytes / 4
    for query, threshold in zip(queries, thresholds):
        assert 10 <= len(set(owners[distances("L2", query, records) <= threshold])) < 30
