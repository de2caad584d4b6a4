"""Executor-side k-means steps: fit a bounded sample, assign a block of points, and aggregate per-cell statistics."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vicinage.functions.distance import COSINE
from vicinage.operators.centre_tree import update_centres, nearest_centres
from vicinage.operators.scoring import (
    run_starts,
    squared_lengths,
    steps,
    to_matrix,
    to_vectors,
)

# Partial aggregates per block and cell. ``stray`` is one of their vectors, sampled in proportion to its squared error.
BLOCK_SUMS_SCHEMA = """record_count bigint, squared_error double, radius double, total array<double>, stray array<double>,
    stray_odds double"""

# ``gain`` is the error reduction from moving ``centre`` to ``mean``. ``rest`` is the mean excluding ``stray``.
CELL_SUMS_SCHEMA = """collection_name string, cell int, centre array<float>, record_count bigint, squared_error double,
    radius double, gain double, can_split boolean, mean array<float>, rest array<float>, stray array<float>"""

FITTED_CENTRES_SCHEMA = "collection_name string, place bigint, centre array<float>"

# Fraction of seeds sampled uniformly. The rest are weighted by error, which gives outliers their own cells.
UNIFORM_SEED_FRACTION = 0.75
_SAMPLE_ITERATIONS = 4
_ROWS_PER_BATCH = 1_024

# A cell whose radius is below this fraction of its centre's norm is a single point up to floating-point rounding.
_ROUNDING_TOLERANCE = 1e-6


def in_cell_space(points: pa.RecordBatch) -> np.ndarray:
    """Return a block's vectors as a matrix, L2-normalised if the metric is cosine."""
    matrix = to_matrix(points["vector"])
    if points["metric"][0].as_py() == COSINE:
        matrix /= np.sqrt(squared_lengths(matrix))[:, None]
    return matrix


def _init_centres(
    matrix: np.ndarray, weights: np.ndarray, num_centres: int
) -> np.ndarray:
    """Seed centres from the first rows, then sample more by error (Arthur and Vassilvitskii, "k-means++", 2007)."""
    seed_indices = list(
        range(min(math.ceil(UNIFORM_SEED_FRACTION * num_centres), len(matrix)))
    )
    rng = np.random.default_rng(0)
    _, errors = nearest_centres(matrix, matrix[seed_indices])
    while len(seed_indices) < num_centres and errors.any():
        cumulative_weights = np.cumsum(weights * errors)
        seed_indices.append(
            np.searchsorted(
                cumulative_weights, (1 - rng.random()) * cumulative_weights[-1]
            )
        )
        for chunk in steps(len(matrix), _ROWS_PER_BATCH):
            errors[chunk] = np.minimum(
                errors[chunk], squared_lengths(matrix[chunk] - matrix[seed_indices[-1]])
            )
    return matrix[seed_indices]


def _order_by_proximity(centres: np.ndarray) -> list[int]:
    """Return centre indices in greedy nearest-neighbour order, so that nearby cells get nearby IDs."""
    distances = squared_lengths(centres) - 2 * centres @ centres.T
    tour = [int(centres[:, 0].argmin())]
    while len(tour) < len(centres):
        distances[:, tour[-1]] = np.inf
        tour.append(int(distances[tour[-1]].argmin()))
    return tour


def fit_centres(sample: pa.Table) -> pa.Table:
    """Fit at most ``quota`` centres to the distinct vectors of one ``region``. Each has a ``weight`` and a ``hash``."""
    points = pa.concat_batches(sample.sort_by("hash").to_batches())
    matrix = in_cell_space(points)
    weights = points["weight"].to_numpy()
    centres = _init_centres(matrix, weights, points["quota"][0].as_py())
    for _ in range(_SAMPLE_ITERATIONS):
        centres = update_centres(matrix, weights, centres)
    columns = {
        "collection_name": pa.repeat(points["collection_name"][0], len(centres)),
        "place": (points["region"][0].as_py() << 32) + np.arange(len(centres)),
        "centre": to_vectors(centres[_order_by_proximity(centres)].astype(np.float32)),
    }
    return pa.table(columns)


def _nearest_centres(
    matrix: np.ndarray, centres: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    cell_order = np.argsort(centres["cell"].to_numpy())
    assignments, errors = nearest_centres(
        matrix, to_matrix(centres["centre"].take(cell_order))
    )
    return cell_order[assignments], errors


def match_centre(points: pa.RecordBatch, centres: pa.RecordBatch) -> Iterator[tuple]:
    """Assign each point to its nearest centre and compute the squared distance between them."""
    yield np.arange(points.num_rows), *_nearest_centres(in_cell_space(points), centres)


def match_sums(points: pa.RecordBatch, centres: pa.RecordBatch) -> Iterator[tuple]:
    """Compute one ``BLOCK_SUMS_SCHEMA`` row per non-empty cell. Points need an exponentially distributed ``draw``."""
    matrix = in_cell_space(points)
    assignments, errors = _nearest_centres(matrix, centres)
    sampling_keys = errors / points["draw"].to_numpy()
    order = np.lexsort((-sampling_keys, assignments))
    starts = run_starts(assignments[order])
    sampled_indices = order[starts]
    errors = errors[order]
    counts_and_errors = np.diff(starts, append=len(order)), np.add.reduceat(
        errors, starts
    )
    vectors = to_vectors(np.add.reduceat(matrix[order], starts)), to_vectors(
        matrix[sampled_indices]
    )
    yield sampled_indices, assignments[sampled_indices], *counts_and_errors, np.sqrt(
        np.maximum.reduceat(errors, starts)
    ), *vectors, sampling_keys[sampled_indices]


def _merge_sums(sums: pa.RecordBatch) -> pa.RecordBatch:
    sums = sums.sort_by([("cell", "ascending"), ("stray_odds", "descending")])
    starts = run_starts(sums["cell"].to_numpy())
    columns = dict(zip(sums.schema.names, sums.take(starts).columns))
    for name, ufunc in {
        "record_count": np.add,
        "squared_error": np.add,
        "radius": np.maximum,
    }.items():
        columns[name] = ufunc.reduceat(sums[name].to_numpy(), starts)
    columns["total"] = to_vectors(np.add.reduceat(to_matrix(sums["total"]), starts))
    return pa.record_batch(columns, sums.schema)


def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge any number of partial aggregates into ``CELL_SUMS_SCHEMA`` rows for a few cells of one collection."""
    sums = _merge_sums(next(batches))
    for batch in batches:
        sums = _merge_sums(pa.concat_batches([sums, batch]))
    counts = sums["record_count"].to_numpy()
    centres, totals, sampled_vectors = (
        to_matrix(sums[name]) for name in ("centre", "total", "stray")
    )
    means = totals / counts[:, None]
    leave_one_out_means = (totals - sampled_vectors) / np.maximum(counts - 1, 1)[
        :, None
    ]

    passthrough_cols = (
        "collection_name",
        "cell",
        "centre",
        "record_count",
        "squared_error",
        "radius",
    )
    columns = {name: sums[name] for name in passthrough_cols}
    columns["gain"] = counts * (
        squared_lengths(means - centres)
        - squared_lengths(means - means.astype(np.float32))
    )
    columns["can_split"] = (counts > 1) & (
        sums["radius"].to_numpy()
        > _ROUNDING_TOLERANCE * np.sqrt(squared_lengths(centres))
    )
    for name, matrix in {
        "mean": means,
        "rest": leave_one_out_means,
        "stray": sampled_vectors,
    }.items():
        columns[name] = to_vectors(matrix.astype(np.float32))
    yield pa.record_batch(columns)
