import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import frame, physical_plan
from tests.llm.corpora import (
    sort_rows,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import clustering, queries
from vicinage.llm.clustering import cluster_vectors, quantize_vectors

VECTORS = "id long, vector array<long>"
EMBEDDINGS = "vec_id long, embedding array<float>"
LONGEST = 2**63 - 1


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(
    rows: list[tuple], num_clusters: int, num_iterations: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run k-means using Python's arbitrary-precision integers and return the assignments and centroids."""
    shuffled_rows = sorted(
        rows, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled_rows[:num_clusters]]
    matrix = np.array([vector for _, vector in rows], object)
    for iteration in range(num_iterations + 1):
        distances = np.array(
            [
                ((matrix - np.array(centroid, object)) ** 2).sum(axis=1)
                for centroid in centroids
            ]
        )
        distances = np.minimum(distances, LONGEST)
        labels = distances.argmin(axis=0)
        for cluster in set(labels) if iteration < num_iterations else ():
            members = matrix[labels == cluster]
            centroids[cluster] = (members.sum(axis=0) // len(members)).tolist()
    return (
        sort_rows(
            zip((row[0] for row in rows), labels.tolist(), distances.min(axis=0))
        ),
        centroids,
    )


def test_quantization_drops_invalid_vectors_and_rounds_down(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 2.0, 3.0],
    ]
    df = with_conflicting_columns(
        frame(
            spark,
            EMBEDDINGS,
            enumerate([[-0.001, 0.999], [3e38, -3e38], *invalid_vectors]),
        )
    )
    assert collect_sorted_tuples(
        quantize_vectors(df, "vec_id", "embedding", 2, 256)
    ) == [(0, [-1, 255]), (1, [LONGEST, -LONGEST - 1])]


@pytest.mark.parametrize(
    "extremes",
    [[], [(500, [2**31, 0, 0]), (501, [LONGEST] * 3), (502, [-LONGEST, 5, LONGEST])]],
)
def test_ties_duplicates_and_empty_clusters_match_reference(spark, extremes):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-4, 3) for _ in range(3)]) for n in range(200)]
    rows += [(n, [1, 1, 1]) for n in range(200, 320)]
    rows += [rows[0], (1, [9, 9, 9]), (None, [0, -7, 0]), *extremes]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS, [*rows, (900, None), (901, [1, None, 1])])
    )
    result = cluster_vectors(
        vectors_df.withColumns({"cluster": F.lit("x"), "distance": F.lit("y")}),
        9,
        3,
        seed=4,
    )
    members, centroids = reference_k_means(rows, 9, 3, 4)
    assert (collect_sorted_tuples(result.members), result.centroids) == (
        members,
        centroids,
    )
    assert result.inertias == [
        min(sum(d for _, label, d in members if label == n), LONGEST) for n in range(9)
    ]
    assert result.inertia == min(sum(distance for *_, distance in members), LONGEST)


def test_fewer_vectors_than_clusters_and_mismatched_dimensions(spark):
    result = cluster_vectors(
        frame(spark, VECTORS, [(None, [5]), (1, [2]), (2, [2])]), 40, 2
    )
    assert (collect_sorted_tuples(result.members), result.centroids) == (
        [(1, 0, 0), (2, 0, 0), (None, 2, 0)],
        [[2], [2], [5]],
    )
    with pytest.raises(ValueError, match="differ in length"):
        cluster_vectors(frame(spark, VECTORS, [(1, [1]), (2, [1, 2])]), 2, 1)


def test_each_distance_is_computed_once_in_jvm(spark):
    vectors_df = spark.range(9).selectExpr("array(id, id) as vector")
    plan = physical_plan(
        vectors_df.select(
            clustering._nearest_centroid([[0, 0], [5, 5], [9, 9]], may_overflow=False)
        )
    )
    assert (
        plan.count("zip_with") == 3 and "Python" not in plan and "Exchange" not in plan
    )


def test_query_on_empty_table(spark, tmp_path):
    frame(spark, EMBEDDINGS, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.embedding_clusters(spark, str(tmp_path))
    assert result_df.isEmpty() and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


def test_query_matches_reference(spark, data_dir):
    embeddings = run_reference_sql(data_dir, "SELECT vec_id, embedding FROM embeddings")
    members, centroids = reference_k_means(
        [(n, [math.floor(256 * x) for x in vector]) for n, vector in embeddings],
        40,
        5,
        2,
    )
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(40)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*member, inertias[member[1]], sum(inertias), digests[member[1]])
        for member in members
    ]
    assert collect_sorted_tuples(
        queries.embedding_clusters(spark, data_dir)
    ) == sort_rows(expected)
