"""Cluster embeddings with Lloyd's k-means in integer arithmetic, without running Python on the executors.

Centroids are embedded in the query plan as array literals. ``zip_with`` and ``aggregate`` compute the distance to each,
``array_min`` over (distance, cluster) structs picks the nearest, and one generated sum per dimension updates the
centroids. Each iteration therefore shuffles one row per cluster and task, regardless of cluster size, and the driver
holds only the centroids. Integer sums are order-independent, so the result does not depend on partitioning.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.session import checkpoint, cores, empty_dataframe, checkpoint_with_metrics

_ASSIGNMENTS_SCHEMA = "id long, cluster int, distance long"
_MAX_LONG = (1 << 63) - 1

Centroids = list[list[int]]


class Clustering(NamedTuple):
    members: DataFrame
    """Each vector's ``id``, assigned ``cluster`` and squared ``distance`` to that cluster's centroid."""
    centroids: Centroids
    inertias: list[int]
    """The sum of squared distances within each cluster."""

    @property
    def inertia(self) -> int:
        return min(sum(self.inertias), _MAX_LONG)


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, dim: int, scale: int
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component x quantized to floor(``scale`` * x) and clamped to 64 bits.

    Drops vectors that are null, do not have exactly ``dim`` components, or contain a null or non-finite value.
    """
    typed = df.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    valid = typed.where(
        f"size(vector) = {dim} and forall(vector, x -> abs(x) < double('inf'))"
    )
    quantize_expr = f"floor(greatest(least({scale} * x, {_MAX_LONG}D), -{_MAX_LONG}D))"
    return valid.selectExpr("id", f"transform(vector, x -> {quantize_expr}) as vector")


def _nearest_centroid(centroids: Centroids, may_overflow: bool) -> Column:
    """Return the nearest centroid's ``distance`` and ``cluster``, using a Spark generator to evaluate them once."""

    def build_distance_expr(centroid: list[int]) -> str:
        literal = f"array({', '.join(f'{component}L' for component in centroid)})"
        if not may_overflow:
            return f"aggregate(zip_with(vector, {literal}, (x, c) -> x - c), 0L, (total, d) -> total + d * d)"
        differences = f"zip_with(vector, {literal}, (x, c) -> try_subtract(x, c))"
        return f"coalesce(aggregate({differences}, 0L, (total, d) -> try_add(total, try_multiply(d, d))), {_MAX_LONG}L)"

    candidates = (
        f"struct({build_distance_expr(centroid)} as distance, {i} as cluster)"
        for i, centroid in enumerate(centroids)
    )
    return F.expr(f"inline(array(array_min(array({', '.join(candidates)}))))")


def _init_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> Centroids:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [
        row.vector
        for row in vectors.orderBy(sort_key.asc_nulls_last(), "vector").take(
            num_clusters
        )
    ]


def _update_centroids(
    vectors: DataFrame, centroids: Centroids, may_overflow: bool
) -> Centroids:
    sum_type = "decimal(20)" if may_overflow else "bigint"
    sum_exprs = (
        F.expr(f"sum(cast(vector[{i}] as {sum_type}))")
        for i in range(len(centroids[0]))
    )
    totals = (
        vectors.select("vector", _nearest_centroid(centroids, may_overflow))
        .groupBy("cluster")
        .agg(F.count("*"), *sum_exprs)
    )
    means = {
        cluster: [int(total) // count for total in sums]
        for cluster, count, *sums in totals.collect()
    }
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def cluster_vectors(
    vectors: DataFrame, num_clusters: int, num_rounds: int, seed: int = 0
) -> Clustering:
    """Run k-means on rows with an integer ``id`` and an integer ``vector``. All vectors must have the same length.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order. Each of the
    ``num_rounds`` iterations assigns every vector to its nearest centroid and updates each centroid to
    floor(sum / count) of its vectors; an empty cluster keeps its centroid. A final assignment step follows. Ties go to
    the lower cluster index.

    Vectors that are null or contain a null are dropped. All other rows count, including duplicates, and null ids sort
    last during initialization. Distances and inertias saturate at the 64-bit limit. With fewer than ``num_clusters``
    vectors there is one cluster per vector, and empty input returns no clusters. Other columns are ignored.
    """
    if num_clusters < 1 or num_rounds < 0:
        raise ValueError("clusters must be at least 1, and rounds at least 0")
    spark = vectors.sparkSession
    typed = vectors.selectExpr(
        "cast(id as long) as id", "cast(vector as array<long>) as vector"
    )
    vectors, metrics = checkpoint_with_metrics(
        typed.where("size(array_compact(vector)) = array_size(vector)"),
        rows=F.count("*"),
        least_dim=F.min(F.size("vector")),
        dim=F.max(F.size("vector")),
        low=F.expr("coalesce(min(array_min(vector)), 0)"),
        high=F.expr("coalesce(max(array_max(vector)), 0)"),
    )
    if not metrics["rows"]:
        return Clustering(empty_dataframe(spark, _ASSIGNMENTS_SCHEMA), [], [])
    if metrics["least_dim"] != metrics["dim"]:
        raise ValueError("the vectors differ in length")
    # The work is CPU-heavy relative to the input size, so repartition even a small table across all cores.
    if vectors._jdf.rdd().getNumPartitions() < cores(spark):
        vectors = checkpoint(vectors.repartition(cores(spark)))
    max_abs_value = max(metrics["high"], -metrics["low"])
    may_overflow = max_abs_value > min(
        math.isqrt(_MAX_LONG // max(metrics["dim"], 1)) // 2,
        _MAX_LONG // metrics["rows"],
    )

    centroids = _init_centroids(vectors, num_clusters, seed)
    for _ in range(num_rounds):
        centroids = _update_centroids(vectors, centroids, may_overflow)
    assignments = checkpoint(
        vectors.select("id", _nearest_centroid(centroids, may_overflow)).select(
            "id", "cluster", "distance"
        )
    )
    inertias = dict(
        assignments.groupBy("cluster")
        .agg(F.expr("sum(cast(distance as decimal(20)))"))
        .collect()
    )
    return Clustering(
        assignments,
        centroids,
        [min(int(inertias.get(i, 0)), _MAX_LONG) for i in range(len(centroids))],
    )
