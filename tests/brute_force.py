"""Validate approximate results against brute-force searches in NumPy."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import connect_duckdb
from tests.frames import frame
from vicinage.plans.common_sql import SEARCHABLE_RECORDS
from vicinage.session import checkpoint


def distances(metric: str, query: np.ndarray, records: np.ndarray) -> np.ndarray:
    query = np.asarray(query, np.float64)
    records = np.asarray(records, np.float64)

    def ordered_sum(terms: np.ndarray) -> np.ndarray:
        return np.cumsum(terms, axis=-1)[..., -1]

    if metric == "L2":
        return ordered_sum((records - query) ** 2)
    if metric == "IP":
        return -ordered_sum(records * query)
    return np.clip(
        1
        - ordered_sum(records * query)
        / np.sqrt(ordered_sum(records * records) * ordered_sum(query * query)),
        0,
        2,
    )


def select(data_dir: str, sql: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def group_rows(rows: DataFrame | Iterable[dict], *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows:
        groups[
            (
                tuple(row[name] for name in columns)
                if len(columns) > 1
                else row[columns[0]]
            )
        ].append(row)
    return groups


class Points(NamedTuple):
    """The valid vectors of one collection, sorted by key."""

    keys: list[str]
    matrix: np.ndarray
    metric: str

    def ranking(self, query: list[float]) -> list[tuple[float, str]]:
        scores = distances(self.metric, query, self.matrix)
        order = np.argsort(scores, kind="stable")
        return list(zip(scores[order].tolist(), (self.keys[i] for i in order)))

    def in_cell_space(self) -> np.ndarray:
        return self.matrix / (
            np.linalg.norm(self.matrix, axis=1, keepdims=True)
            if self.metric == "COSINE"
            else 1
        )


def numbered(matrix: np.ndarray, metric: str = "L2") -> Points:
    return Points(
        [f"{row:06d}" for row in range(len(matrix))],
        matrix.astype(np.float32).astype(np.float64),
        metric,
    )


def points_frame(spark: SparkSession, points: dict[str, Points]) -> DataFrame:
    rows = [
        (name, collection.metric, *row)
        for name, collection in points.items()
        for row in zip(collection.keys, collection.matrix.tolist())
    ]
    schema = (
        "collection_name string, metric string, record_key string, vector array<float>"
    )
    return checkpoint(frame(spark, schema, rows))


def clustered(count: int, dim: int = 8, num_clusters: int = 30) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 5, (num_clusters, dim))
    return (
        centroids[rng.integers(num_clusters, size=count)]
        + rng.normal(0, 0.5, (count, dim))
    ).astype(np.float32)


def load_points(
    data_dir: str, records_sql: str = SEARCHABLE_RECORDS, where: str = "true"
) -> dict[str, Points]:
    rows = select(
        data_dir,
        f"SELECT collection_name, record_key, vector, metric FROM {records_sql} WHERE {where} ORDER BY 2",
    )
    return {
        name: Points(
            [row["record_key"] for row in group],
            np.array([row["vector"] for row in group]),
            group[0]["metric"],
        )
        for name, group in group_rows(rows, "collection_name").items()
    }


def check_hits(
    hits: list[dict],
    ranking: list[tuple[float, str]],
    k: int,
    key_col: str = "record_key",
) -> list[bool]:
    """Assert that hits are complete and sorted, with correct distances. Flag those within the exact ``k``-th distance."""
    hits, exact_top_k = sorted(hits, key=lambda hit: hit["hit_rank"]), ranking[:k]
    actual = [(hit["distance"], hit[key_col]) for hit in hits]
    assert [hit["hit_rank"] for hit in hits] == list(range(1, len(exact_top_k) + 1))
    assert actual == sorted(set(actual))
    assert set(actual) <= set(ranking)
    return [distance <= exact_top_k[-1][0] for distance, _ in actual]


def recall_by_group(
    group_fn,
    result_df: DataFrame,
    requests: list[dict],
    points: dict[str, Points],
    k: int | None = None,
) -> dict:
    """Validate each request's hits and return the recall grouped by ``group_fn(request)``."""
    hits = group_rows(result_df, "request_id")
    matches = defaultdict(list)
    for request in requests:
        if request["collection_name"] in points:
            ranking = points[request["collection_name"]].ranking(request["vector"])
            matches[group_fn(request)] += check_hits(
                hits.pop(request["request_id"]), ranking, k or request["topk"]
            )
    assert not hits
    return {name: np.mean(flags) for name, flags in matches.items()}


def check_graph(
    edges_df: DataFrame,
    points: dict[str, Points],
    k: Mapping[str, int],
    stride: int = 1,
) -> dict[str, float]:
    """Assert that all neighbour lists are complete. Return recall per collection, sampling every ``stride``-th record."""
    neighbours = group_rows(edges_df, "collection_name", "record_key")
    matches = defaultdict(list)
    for name, collection in points.items():
        for i, (key, vector) in enumerate(zip(collection.keys, collection.matrix)):
            hits = neighbours.pop((name, key), [])
            assert len(hits) == min(k[name], len(collection.keys) - 1)
            if hits and i % stride == 0:
                exact_neighbours = [
                    entry for entry in collection.ranking(vector) if entry[1] != key
                ]
                matches[name] += check_hits(
                    hits, exact_neighbours, k[name], "neighbour_key"
                )
    assert not neighbours
    return {name: np.mean(flags) for name, flags in matches.items()}


def check_cells(result_df: DataFrame, points: dict[str, Points]) -> None:
    """Assert that each collection's cells form a near-converged k-means clustering with about sqrt(n) clusters."""
    cells_by_collection = group_rows(result_df, "collection_name")
    assert cells_by_collection.keys() == points.keys()
    for name, cells in cells_by_collection.items():
        cells.sort(key=lambda cell: cell["cell"])
        vectors, centroids = points[name].in_cell_space(), np.array(
            [cell["centre"] for cell in cells]
        )
        max_cells = math.ceil(math.sqrt(len(vectors)))
        assert [cell["cell"] for cell in cells] == list(range(len(cells)))
        assert (
            min(max_cells, len(np.unique(vectors, axis=0))) / 2
            <= len(cells)
            <= max_cells
        )

        squared_errors = np.array(
            [distances("L2", centroid, vectors) for centroid in centroids]
        )
        labels = squared_errors.argmin(axis=0)
        updated_inertia = 0.0
        for cell in cells:
            member_mask = labels == cell["cell"]
            assert cell["record_count"] == member_mask.sum() > 0
            assert cell["squared_error"] == pytest.approx(
                squared_errors[cell["cell"], member_mask].sum(), rel=1e-6
            )
            updated_inertia += (
                (vectors[member_mask] - vectors[member_mask].mean(axis=0)) ** 2
            ).sum()
        assert updated_inertia >= 0.9 * squared_errors.min(axis=0).sum() - 1e-9
