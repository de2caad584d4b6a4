"""Lower bounds on the distance from a query to any record in a cell, using only the cell centres and radii.

``points`` are query vectors in the same space as the cells, so they are normalized to unit length for COSINE.
"""

import numpy as np

from vicinage.functions.distance import COSINE, IP, L2
from vicinage.operators.scoring import lengths, squared_lengths


def least_distances(
    metric: str,
    points: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    reach: float = 1.0,
) -> np.ndarray:
    """Return a lower bound on the distance from each query to each cell's records, allowing for rounding error."""
    tolerance = 8 * (points.shape[1] + 8) * np.finfo(np.float64).eps
    point_sq_norms = squared_lengths(points)[:, None]
    centre_sq_norms = squared_lengths(centres)
    dots = points @ centres.T
    margin = tolerance * (point_sq_norms + centre_sq_norms + radii**2)
    if metric == IP:
        # The largest inner products occur at a cell's boundary, so the radius is scaled down less for this metric.
        return -dots - np.sqrt(reach * point_sq_norms) * radii - margin

    # A cell's records lie within its radius, and on its side of the bisecting hyperplane with any other centre.
    sq_dists = point_sq_norms + centre_sq_norms - 2 * dots
    sq_lower = np.maximum(sq_dists - margin, 0)
    sq_upper = sq_dists + margin
    nearest, inverse = np.unique(sq_upper.argmin(axis=1), return_inverse=True)
    centre_sq_dists = (1 + tolerance) * (
        centre_sq_norms[nearest, None] + centre_sq_norms
    ) - 2 * centres[nearest] @ centres.T
    dist_to_plane = (sq_lower - sq_upper.min(axis=1, keepdims=True)) / (
        2 * np.sqrt(centre_sq_dists) + 1e-100
    )[inverse]
    dist_to_centre = np.sqrt(sq_lower)
    lower_bounds = np.minimum(
        np.maximum(np.maximum(dist_to_plane, dist_to_centre - radii), 0) / reach,
        dist_to_centre,
    )
    return (
        lower_bounds**2 / 2 - tolerance
        if metric == COSINE
        else lower_bounds**2 * (1 - tolerance)
    )


def find_candidate_cells(
    metric: str,
    points: np.ndarray,
    limits: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return the cells that may intersect a bounding ball around the search ranges of all the points.

    IP has no such bound, so all cells are returned.
    """
    if metric == IP:
        return np.arange(len(centres))
    centroid = points.mean(axis=0, keepdims=True)
    sq_search_radii = np.maximum(2 * limits + 1e-10 if metric == COSINE else limits, 0)
    bounding_radius = (1 + 1e-9) * (
        lengths(points - centroid) + np.sqrt(sq_search_radii)
    ).max()
    return np.flatnonzero(
        np.sqrt(least_distances(L2, centroid, centres, radii)[0]) <= bounding_radius
    )
