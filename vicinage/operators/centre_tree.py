"""Find each vector's nearest centre without computing its distance to every centre.

The c centres are grouped under about sqrt(c) hubs. A vector is compared with the hubs and with the branch of the
nearest one. Any other branch is searched only if its lower bound is within the best distance so far, so the result
matches a brute-force search exactly. With c = sqrt(n), each vector needs a small multiple of n^(1/4) distances.
"""

import math

import numpy as np

from vicinage.functions.distance import L2
from vicinage.operators.bounds import least_distances
from vicinage.operators.scoring import Scorer, rank_within_groups, run_starts, steps

# Computing bounds takes ten times the memory of the result, so each batch is computed in smaller chunks.
_BOUNDS_PER_STEP = 1 << 21
_BOUNDS_PER_PIECE = 1 << 16
_AXES_PER_STEP = 32

# A bound costs as much as a dozen matrix product entries, so a tree needs this many centres and vectors to be faster.
_LEAST_FOR_TREE = 1_024

# If more than this fraction of the centres remain after pruning, as with uniform high-dimensional data, a single
# matrix product is faster.
_WIDE_SHARE = 1 / 3


def nearest_centres_brute_force(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre (the lowest on a tie) and the squared distance to it."""
    labels = np.empty(len(points), np.int64)
    min_distances = np.empty(len(points))
    scorer = Scorer(L2, points, centres)
    for row, column, distance in scorer.shortlists(
        np.ones(len(points), np.int64), np.full(len(points), np.inf)
    ):
        pairs, ranks = rank_within_groups(row, distance, column)
        best = pairs[ranks == 0]
        labels[row[best]], min_distances[row[best]] = column[best], distance[best]
    return labels, min_distances


def update_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run one weighted k-means iteration, dropping centres with no assigned points."""
    labels, _ = nearest_centres_brute_force(points, centres)
    order = np.argsort(labels, kind="stable")
    starts, weights = run_starts(labels[order]), weights[order, None]
    weighted_sums = [
        np.add.reduceat(points[order, dims] * weights, starts)
        for dims in steps(points.shape[1], _AXES_PER_STEP)
    ]
    return np.hstack(weighted_sums) / np.add.reduceat(weights, starts)


class CentreTree:
    """Two-level search tree. ``distances`` counts the point-to-hub and point-to-centre distances computed."""

    def __init__(self, centres: np.ndarray):
        self._centres, self.distances = centres, 0
        hubs = update_centres(
            centres, np.ones(len(centres)), centres[:: math.isqrt(len(centres))]
        )
        labels, hub_distances = nearest_centres_brute_force(centres, hubs)
        order = np.argsort(labels, kind="stable")
        starts = run_starts(labels[order])
        self._hubs = hubs[labels[order[starts]]]
        self._radii = np.sqrt(np.maximum.reduceat(hub_distances[order], starts))
        self._branches = np.split(order, starts[1:])
        self._sizes = np.diff(starts, append=len(order))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search the tree, returning the same result as ``nearest_centres_brute_force``."""
        batches = steps(len(points), 1 + _BOUNDS_PER_STEP // len(self._hubs))
        labels, min_distances = zip(
            *(self._descend(points[batch]) for batch in batches)
        )
        return np.concatenate(labels), np.concatenate(min_distances)

    def _descend(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = np.zeros(len(points), np.int64)
        min_distances = np.full(len(points), np.inf)

        def search_branch(mask: np.ndarray, branch: np.ndarray) -> None:
            if len(rows := np.flatnonzero(mask)):
                indices, distances = nearest_centres_brute_force(
                    points[rows], self._centres[branch]
                )
                is_better = (distances < min_distances[rows]) | (
                    (distances == min_distances[rows])
                    & (branch[indices] < labels[rows])
                )
                labels[rows[is_better]], min_distances[rows[is_better]] = (
                    branch[indices[is_better]],
                    distances[is_better],
                )
                self.distances += len(rows) * len(branch)

        lower_bounds = np.empty((len(points), len(self._hubs)))
        for chunk in steps(len(points), 1 + _BOUNDS_PER_PIECE // len(self._hubs)):
            lower_bounds[chunk] = least_distances(
                L2, points[chunk], self._hubs, self._radii
            )
        self.distances += lower_bounds.size
        is_nearest_branch = lower_bounds.argmin(axis=1)[:, None] == np.arange(
            len(self._hubs)
        )
        for mask, branch in zip(is_nearest_branch.T, self._branches):
            search_branch(mask, branch)

        is_candidate = ~is_nearest_branch & (lower_bounds <= min_distances[:, None])
        use_brute_force = is_candidate @ self._sizes > _WIDE_SHARE * len(self._centres)
        search_branch(use_brute_force, np.arange(len(self._centres)))
        for mask, lower_bound, branch in zip(
            is_candidate.T, lower_bounds.T, self._branches
        ):
            search_branch(
                mask & ~use_brute_force & (lower_bound <= min_distances), branch
            )
        return labels, min_distances


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``nearest_centres_brute_force``, using a tree when that is faster."""
    if min(len(points), len(centres)) < _LEAST_FOR_TREE:
        return nearest_centres_brute_force(points, centres)
    return CentreTree(centres).nearest(points)
