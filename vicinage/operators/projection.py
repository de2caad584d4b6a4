"""Principal component analysis for all collections at once.

Each task computes a partial scatter matrix for a collection, and only the ``dim`` by ``dim`` aggregate is decomposed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vicinage.operators.blocks import join_blocks, prepare
from vicinage.operators.neighbours import COLLECTION_KEYS
from vicinage.operators.scoring import to_matrix, to_vectors
from vicinage.operators.vector_sums import mean_vectors


def reduced_dim(dim: int, reduction_factor: int) -> int:
    return math.ceil(dim / reduction_factor)


def _match_scatter(records: pa.RecordBatch, means: pa.RecordBatch) -> Iterator[tuple]:
    centred = to_matrix(records["vector"]) - to_matrix(means["mean"])
    zero_indices = np.zeros(centred.shape[1], np.int64)
    yield zero_indices, zero_indices, np.arange(
        len(zero_indices), dtype=np.int32
    ), to_vectors(centred.T @ centred)


def fit_projections(records: DataFrame, reduction_factor: int) -> DataFrame:
    """Fit PCA on valid vectors: per collection, the ``mean`` and top ``dim / reduction_factor`` orthonormal ``directions``."""
    vectors = records.select("collection_name", "vector")
    means = prepare(
        mean_vectors(vectors, COLLECTION_KEYS).select("collection_name", "mean")
    )
    partial_scatters = join_blocks(
        vectors,
        means,
        COLLECTION_KEYS,
        _match_scatter,
        COLLECTION_KEYS,
        [],
        "axis int, vector array<double>",
    )

    def compute_components(scatter_rows: pa.Table) -> pa.Table:
        scatter = to_matrix(scatter_rows.sort_by("axis")["mean"].combine_chunks())
        components = np.linalg.eigh(scatter).eigenvectors.T[::-1][
            : reduced_dim(len(scatter), reduction_factor)
        ]
        components_array = pa.ListArray.from_arrays(
            [0, len(components)], to_vectors(components)
        )
        return pa.table(
            {
                "collection_name": scatter_rows["collection_name"][:1],
                "directions": components_array,
            }
        )

    # The mean of the partial matrices is proportional to their sum, so it has the same eigenvectors.
    components = (
        mean_vectors(partial_scatters, [*COLLECTION_KEYS, "axis"])
        .groupBy("collection_name")
        .applyInArrow(
            compute_components,
            "collection_name string, directions array<array<double>>",
        )
    )
    return means.frame.join(components, "collection_name")


def _match_projection(rows: pa.RecordBatch, model: pa.RecordBatch) -> Iterator[tuple]:
    projected = (to_matrix(rows["vector"]) - to_matrix(model["mean"])) @ to_matrix(
        model["directions"].flatten()
    ).T
    yield np.arange(len(projected)), np.zeros(len(projected), np.int64), to_vectors(
        projected.astype(np.float32)
    )


def project(rows: DataFrame, projections: DataFrame) -> DataFrame:
    """Replace the ``vector`` of each record or query with its PCA projection. Vectors must be valid."""
    passthrough_cols = [name for name in rows.columns if name != "vector"]
    return join_blocks(
        rows,
        prepare(projections),
        COLLECTION_KEYS,
        _match_projection,
        passthrough_cols,
        [],
        "vector array<float>",
    )
