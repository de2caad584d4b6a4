"""Matchers for the block join: score one block of queries against one block of records.

A matrix product prefilters the pairs. It is fast but inexact, so it is set up to give a lower bound with a known error
margin, and is only used for pruning. The few remaining candidates are rescored term by term in float64. The result is
therefore the same as scoring every pair exactly, regardless of how rows are assigned to blocks.

For IP, records are bucketed by descending norm. An inner product never exceeds the product of the norms, so a query
stops at the first bucket whose norms are too small to affect its result. For the other metrics, large blocks are
clustered into patches of nearby records, and a query skips the patches beyond its current distance threshold.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vicinage.functions.distance import COSINE, IP, L2

# Queries and records per matrix product, sized to keep the score matrix to a few megabytes.
_QUERY_STEP, _RECORD_STEP = 128, 8_192
_ELEMENTS_PER_STEP = 1 << 16

# Below this group size, finding the group's nearest record costs more than keeping all its records as candidates.
_LARGE_GROUP = 32

# Patch pruning is worthwhile with at least this many rows on both sides, unless topk is close to the patch size.
LEAST_FOR_PATCHES = 4_096
_PATCH_ROWS = 512
_LONGEST_FOR_PATCHES = 128

# Approximate total number of hits requested by the queries that share one pass over the patches.
_HITS_PER_SWEEP = 1 << 15


def steps(total: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, total)) for start in range(0, total, step))


def as_matrix_view(vectors: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of a column of equal-dimension vectors."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-dimension vectors to a float64 matrix."""
    return as_matrix_view(vectors).astype(np.float64)


def _as_float64(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float64, copy=False)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_lengths(matrix))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / lengths(matrix)[:, None]


def ip_distance_lower_bound(
    query_norms: np.ndarray, record_norms: np.ndarray
) -> np.ndarray:
    """Return the Cauchy-Schwarz lower bound on IP distance for the given norms, allowing for rounding error."""
    return -(1 + 1e-9) * query_norms * record_norms


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, but several times faster on a sparse matrix."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _sum_in_order(terms: np.ndarray) -> np.ndarray:
    return np.add.accumulate(terms, axis=1, out=terms)[:, -1]


def _iter_product_batches(
    buckets: Iterable[tuple], thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield each bucket's candidate queries in batches that fit one matrix product.

    ``thresholds`` is read again for every bucket, so in-place updates by the caller take effect.
    """
    for columns, lower_bounds in buckets:
        candidates = np.flatnonzero(lower_bounds <= thresholds)
        for batch in steps(
            len(candidates),
            _QUERY_STEP * _RECORD_STEP // (columns.stop - columns.start),
        ):
            yield candidates[batch], columns


class _DistanceBounds:
    """Bounds on distances: ``lower <= distance <= lower + query_margin + record_margin``.

    The squared distance is ``|q|^2 + |v|^2 - 2 * dot(q, v)``, and the cosine distance is half the squared distance
    between the unit vectors. Two extra columns include the squared norms, minus the worst-case rounding error, in a
    single matrix product.
    """

    def __init__(
        self, metric: str, queries: np.ndarray, records: np.ndarray, dtype: type
    ):
        dim, precision = queries.shape[1], np.finfo(dtype)
        rel_error = (dim + 8) * float(precision.eps)
        abs_error = (dim + 8) * (
            4 * float(np.finfo(np.float64).eps)
            if metric == COSINE
            else float(precision.tiny)
        )

        def scale(matrix: np.ndarray) -> np.ndarray:
            return (
                unit_rows(matrix) * np.sqrt(0.5)
                if metric == COSINE
                else _as_float64(matrix)
            )

        # Rounding error grows with the vector norms, so centre the data where the metric allows it.
        origin = (
            0.0
            if metric == IP
            else np.sort(scale(records[:31]), axis=0)[min(len(records), 31) // 2]
        )

        def augment(
            matrix: np.ndarray, factor: float, norm_column: int
        ) -> tuple[np.ndarray, np.ndarray]:
            augmented = np.ones((len(matrix), dim + 2), dtype)
            errors = np.empty(len(matrix))
            for batch in steps(len(matrix), 1 + _ELEMENTS_PER_STEP // dim):
                vectors = scale(matrix[batch]) - origin
                squared_norms = squared_lengths(vectors)
                errors[batch] = rel_error * squared_norms + abs_error
                augmented[batch, :dim] = factor * vectors
                augmented[batch, norm_column] = (
                    0.0 if metric == IP else squared_norms
                ) - errors[batch]
            return augmented, 2 * errors

        self._left, self.query_margin = augment(
            queries, -1.0 if metric == IP else -2.0, dim
        )
        self._right, self.record_margin = augment(records, 1.0, dim + 1)
        self._reused = np.empty(_QUERY_STEP * _RECORD_STEP, dtype)
        self._largest = float(precision.max)

    def within_reach(
        self, rows: np.ndarray, columns: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and lower bounds of the queries that may have a record within their threshold."""
        right = self._right[columns]
        lower = np.matmul(
            self._left[rows],
            right.T,
            out=self._reused[: len(rows) * len(right)].reshape(len(rows), -1),
        )
        active = np.flatnonzero(lower.min(axis=1) <= thresholds)
        # Copying the active rows is only worthwhile if it lets later steps skip a substantial share of the rows.
        return (
            (active, lower[active])
            if len(active) < 0.7 * len(rows)
            else (np.arange(len(rows)), lower)
        )

    def product(self, rows: slice, columns: slice) -> np.ndarray:
        """Return the lower bounds for all combinations of the given queries and records."""
        return self._left[rows] @ self._right[columns].T

    def paired(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the lower bound for each (query, record) pair."""
        return np.einsum(
            "ij,ij->i", self._left.take(rows, axis=0), self._right.take(columns, axis=0)
        )

    def at_most(self, lower: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the finite bounds that are within their query's threshold."""
        return (
            lower
            <= np.clip(thresholds, -self._largest, self._largest).astype(lower.dtype)[
                :, None
            ]
        )


class Scorer:
    """Finds nearby pairs between two matrices for one metric, and counts the evaluated pairs in ``scored``.

    The matrices may be float32. To avoid a full copy, only the rows in use are cast to float64.
    """

    def __init__(self, metric: str, queries: np.ndarray, records: np.ndarray):
        self.metric = metric
        self.queries = queries
        self.records = records
        self.scored = 0
        self._lengths = (lengths(queries), lengths(records)) if metric == IP else None
        # float32 is twice as fast as float64, so use it unless squares overflow or it leaves too many candidates.
        max_abs = max(queries.max(), -queries.min(), records.max(), -records.min())
        self._dtype = np.float32 if float(max_abs) < 1e15 else np.float64
        self._screen = _DistanceBounds(metric, queries, records, self._dtype)

    @classmethod
    def of(cls, queries: pa.RecordBatch, records: pa.RecordBatch) -> "Scorer":
        return cls(
            queries["metric"][0].as_py(),
            as_matrix_view(queries["vector"]),
            as_matrix_view(records["vector"]),
        )

    def _sharpen(self) -> None:
        if self._dtype is np.float32:
            self._dtype = np.float64
            self._screen = _DistanceBounds(
                self.metric, self.queries, self.records, self._dtype
            )

    def _buckets(self) -> Iterator[slice]:
        """Yield record buckets. For IP they start small, since the few largest-norm records often resolve a query."""
        start = 0
        size = _RECORD_STEP // 16 if self.metric == IP else _RECORD_STEP
        while start < len(self.records):
            yield slice(start, min(start + size, len(self.records)))
            start = start + size
            size = min(2 * size, _RECORD_STEP)

    def _within_reach(
        self, rows: np.ndarray, columns: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.arange(len(rows))
        if self.metric == IP:
            query_norms, record_norms = self._lengths
            candidates = candidates[
                ip_distance_lower_bound(query_norms[rows], record_norms[columns].max())
                <= thresholds
            ]
            if not len(candidates):
                return candidates, np.empty((0, 0))
        self.scored += len(candidates) * (columns.stop - columns.start)
        active, lower = self._screen.within_reach(
            rows[candidates], columns, thresholds[candidates]
        )
        return candidates[active], lower

    def near_pairs(
        self, rows: np.ndarray, columns: np.ndarray, max_dist: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Filter (query, record) pairs to those within the query's ``max_dist`` and return them with their distances."""
        is_candidate = np.empty(len(rows), bool)
        for batch in steps(len(rows), 1 + _ELEMENTS_PER_STEP // self.queries.shape[1]):
            is_candidate[batch] = (
                self._screen.paired(rows[batch], columns[batch])
                <= max_dist[rows[batch]]
            )
        self.scored += len(rows)
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        distances = self.exact(rows, columns)
        in_range = distances <= max_dist[rows]
        return rows[in_range], columns[in_range], distances[in_range]

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the exact distance for each (query, record) pair."""
        distances = np.empty(len(rows))
        for batch in steps(len(rows), 1 + _ELEMENTS_PER_STEP // self.queries.shape[1]):
            q = _as_float64(self.queries.take(rows[batch], axis=0))
            v = _as_float64(self.records.take(columns[batch], axis=0))
            if self.metric == L2:
                distances[batch] = _sum_in_order(np.square(v - q))
            elif self.metric == IP:
                distances[batch] = 0.0 - _sum_in_order(v * q)
            else:
                cosine = _sum_in_order(v * q) / np.sqrt(
                    _sum_in_order(v * v) * _sum_in_order(q * q)
                )
                distances[batch] = np.clip(1.0 - cosine, 0.0, 2.0)
        return distances

    def shortlists(
        self,
        topk: np.ndarray,
        max_dist: np.ndarray,
        groups: np.ndarray | None = None,
        mask_fn: Callable | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate pairs and distances that include each query's ``topk`` nearest within ``max_dist``.

        If ``groups`` is given (sorted ascending), only the nearest record of each group counts towards ``topk``.
        ``mask_fn(scores, rows, columns)`` excludes records from a query by setting their scores to infinity.
        """
        for rows, buckets in self._visits(topk, max_dist):
            thresholds, pair_batches = max_dist[rows], []
            for candidates, columns in _iter_product_batches(buckets, thresholds):
                active, lower = self._within_reach(
                    rows[candidates], columns, thresholds[candidates]
                )
                if not len(active := candidates[active]):
                    continue
                if mask_fn:
                    mask_fn(lower, rows[active], columns)
                k = topk[rows[active]]
                thresholds[active] = np.minimum(
                    thresholds[active],
                    self._far_enough(lower, rows[active], columns, k, groups),
                )
                row, column = nonzero_indices(
                    self._screen.at_most(lower, thresholds[active])
                )
                pair_batches.append(
                    (active[row], column + columns.start, lower[row, column])
                )
                if len(row) > 8 * k.sum() + _RECORD_STEP:
                    self._sharpen()
            if pair_batches:
                row, column, lower = map(np.concatenate, zip(*pair_batches))
                is_candidate = lower <= thresholds[row]
                row = rows[row[is_candidate]]
                column = column[is_candidate]
                distance = self.exact(row, column)
                in_range = distance <= max_dist[row]
                yield row[in_range], column[in_range], distance[in_range]

    def _visits(self, topk: np.ndarray, max_dist: np.ndarray) -> Iterator[tuple]:
        """Yield query batches, each with the record buckets to scan and their distance lower bounds."""
        for rows in self._runs(np.argsort(topk, kind="stable")):
            yield rows, [(columns, -np.inf) for columns in self._buckets()]

    def _far_enough(
        self,
        lower: np.ndarray,
        rows: np.ndarray,
        columns: slice,
        k: np.ndarray,
        groups: np.ndarray | None,
    ) -> np.ndarray:
        """Return an upper bound on the distance of each query's ``k``-th hit, without sorting the hits.

        The records are split into segments, never within a group. Each segment has at least one record within its
        upper bound, so the k-th smallest upper bound covers k hits. A large group gets its own segment, and records
        that cannot be the nearest in that group are masked in ``lower`` in place.
        """
        width = lower.shape[1]
        starts = np.arange(0, width, max(1, width // (4 * int(k.max()) - 3)))
        large_groups = []
        if groups is not None:
            boundaries = np.append(run_starts(groups[columns]), width)
            large_groups = np.stack([boundaries[:-1], boundaries[1:]], axis=1)[
                np.diff(boundaries) >= _LARGE_GROUP
            ]
            starts = np.union1d(
                boundaries[np.searchsorted(boundaries, starts)], large_groups
            )
            starts = starts[starts < width]
        upper = (
            np.minimum.reduceat(lower, starts, axis=1)
            + self._screen.query_margin[rows, None]
        )
        upper += np.maximum.reduceat(self._screen.record_margin[columns], starts)
        for start, stop in large_groups:
            segment = lower[:, start:stop]
            np.putmask(
                segment,
                ~self._screen.at_most(segment, upper[:, starts.searchsorted(start)]),
                np.inf,
            )
        upper.sort(axis=1)
        kth_upper = upper[np.arange(len(rows)), np.minimum(k, len(starts)) - 1]
        return np.where(k <= len(starts), kth_upper, np.inf)

    def masks(
        self, max_dist: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield exact masks of the pairs within ``max_dist``, as (query rows, first record index, boolean matrix)."""
        for query_batch in self._runs(np.arange(len(self.queries))):
            for columns in self._buckets():
                bounds = self._screen
                active, lower = self._within_reach(
                    query_batch, columns, max_dist[query_batch]
                )
                if not len(active):
                    continue
                rows = query_batch[active]
                thresholds = max_dist[query_batch[active]]
                in_range = bounds.at_most(lower, thresholds)
                margins = (
                    bounds.query_margin[rows] + bounds.record_margin[columns].max()
                )
                row, column = nonzero_indices(
                    in_range & ~bounds.at_most(lower, thresholds - 2 * margins)
                )
                in_range[row, column] = (
                    self.exact(rows[row], column + columns.start) <= thresholds[row]
                )
                if len(row) > _RECORD_STEP:
                    self._sharpen()
                yield rows, columns.start, in_range

    def _runs(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split query rows into batches.

        Batches are larger when there are few records, as long as a copy of their vectors is no larger than a score
        matrix.
        """
        batch_size = _QUERY_STEP * max(1, _RECORD_STEP // max(self.records.shape))
        return (rows[batch] for batch in steps(len(rows), batch_size))


def _assign_patches(
    points: np.ndarray, scale: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Cluster rows into patches of about ``_PATCH_ROWS`` with k-means and return each row's label.

    Cluster quality only affects performance, not correctness.
    """

    def assign_clusters(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        half_sq_norms = squared_lengths(centroids) / 2
        batches = steps(len(rows), 512)
        return np.concatenate(
            [
                (scale(rows[batch]) @ centroids.T - half_sq_norms).argmax(axis=1)
                for batch in batches
            ]
        )

    sample = scale(points[:: max(1, _PATCH_ROWS // 32)])
    centroids = scale(points[::_PATCH_ROWS])
    for _ in range(3):
        order = np.argsort(labels := assign_clusters(sample, centroids))
        starts = run_starts(labels[order])
        centroids = (
            np.add.reduceat(sample[order], starts)
            / np.diff(starts, append=len(order))[:, None]
        )
    return assign_clusters(points, centroids)


class PatchScorer(Scorer):
    """Scorer for L2 and COSINE whose ``shortlists`` prunes record patches (clusters) beyond a query's threshold.

    Queries are clustered too. A patch's records are projected onto the axis from a query cluster's centroid to the
    patch's centroid. The gap from a query's projection to the smallest record projection is a lower bound on its
    distance to every record in the patch. High-dimensional vectors vary little along any single axis, so this prunes
    far more than a bounding sphere would. Few queries in a cluster need any given patch, so several query clusters
    are scored against it in one matrix product.
    """

    def __init__(self, metric: str, queries: np.ndarray, records: np.ndarray):
        self._scaled = unit_rows if metric == COSINE else _as_float64
        self._order = np.argsort(
            labels := _assign_patches(records, self._scaled), kind="stable"
        )
        super().__init__(metric, queries, records[self._order])
        self._slices = list(self._cut(labels[self._order]))
        self._centres = np.empty((len(self._slices), records.shape[1]))
        self._longest = np.empty(len(self._slices))
        for patch_id, patch in enumerate(self._slices):
            points = self._scaled(self.records[patch])
            self._centres[patch_id], self._longest[patch_id] = (
                points.mean(axis=0),
                lengths(points).max(),
            )

    @staticmethod
    def pays(queries: pa.RecordBatch, records: pa.RecordBatch) -> bool:
        if (
            min(queries.num_rows, records.num_rows) < LEAST_FOR_PATCHES
            or "max_dist" not in queries.schema.names
        ):
            return False
        return (
            queries["metric"][0].as_py() != IP
            and pc.max(queries["topk"]).as_py() <= _LONGEST_FOR_PATCHES
        )

    @staticmethod
    def _cut(sorted_labels: np.ndarray) -> Iterator[slice]:
        """Split runs of equal labels into slices small enough that any two fit in one matrix product."""
        starts = run_starts(sorted_labels).tolist()
        max_rows = math.isqrt(_QUERY_STEP * _RECORD_STEP)
        for start, stop in zip(starts, [*starts[1:], len(sorted_labels)]):
            yield from (
                slice(start + batch.start, start + batch.stop)
                for batch in steps(stop - start, max_rows)
            )

    def _visits(self, topk: np.ndarray, max_dist: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(
            labels := _assign_patches(self.queries, self._scaled), kind="stable"
        )
        clusters = [order[cluster_slice] for cluster_slice in self._cut(labels[order])]
        centroids = np.array(
            [self._scaled(self.queries[rows]).mean(axis=0) for rows in clusters]
        )
        min_proj = np.empty((len(clusters), len(self._slices)))
        for patch_id, patch in enumerate(self._slices):
            min_proj[:, patch_id] = (
                self._scaled(self.records[patch])
                @ (self._centres[patch_id] - centroids).T
            ).min(axis=0)
        for batch in steps(
            len(clusters),
            1 + min(_HITS_PER_SWEEP // int(topk.max()), _RECORD_STEP) // _PATCH_ROWS,
        ):
            lower, nearest_patch = map(
                np.hstack,
                zip(
                    *map(
                        self._floors, clusters[batch], centroids[batch], min_proj[batch]
                    )
                ),
            )
            yield np.concatenate(clusters[batch]), self._sweep(lower, nearest_patch)

    def _floors(
        self, rows: np.ndarray, centroid: np.ndarray, min_proj: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance lower bound per (patch, query) for a query cluster, and the patch to scan first."""
        points = self._scaled(self.queries[rows])
        directions = self._centres - centroid
        centroid_distances = lengths(directions)
        tolerance = 8 * (points.shape[1] + 8) * 2.0**-52
        min_proj = min_proj - tolerance * (self._longest + lengths(points).max()) ** 2
        gaps = np.maximum(min_proj[:, None] - directions @ points.T, 0) / (
            centroid_distances[:, None] + 1e-100
        )
        lower = (
            gaps**2 / 2 - tolerance
            if self.metric == COSINE
            else gaps**2 * (1 - tolerance)
        )
        return lower, np.full(len(rows), centroid_distances.argmin())

    def _sweep(
        self, lower: np.ndarray, nearest_patch: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query's nearest patch first, to tighten its threshold, and then the remaining patches.

        A NaN lower bound fails every threshold comparison, so the query skips that patch.
        """
        for patch_id in np.unique(nearest_patch):
            yield self._slices[patch_id], np.where(
                nearest_patch == patch_id, lower[patch_id], np.nan
            )
        lower[nearest_patch, np.arange(len(nearest_patch))] = np.nan
        yield from zip(self._slices, lower)

    def shortlists(
        self,
        topk: np.ndarray,
        max_dist: np.ndarray,
        groups: np.ndarray | None = None,
        mask_fn: Callable | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        def mask_by_original_index(
            scores: np.ndarray, rows: np.ndarray, columns: slice
        ) -> None:
            mask_fn(scores, rows, self._order[columns])

        groups = None if groups is None else groups[self._order]
        for row, column, distance in super().shortlists(
            topk, max_dist, groups, mask_fn and mask_by_original_index
        ):
            yield row, self._order[column], distance


def rank_within_groups(
    groups: np.ndarray, *order: np.ndarray | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sorted by group and ``order``, and each row's zero-based rank within its group."""
    table = pa.table(
        {str(index): column for index, column in enumerate([groups, *order])}
    )
    rows = (
        pc.sort_indices(table, [(name, "ascending") for name in table.column_names])
        .to_numpy()
        .astype(np.int64)
    )
    starts = run_starts(groups[rows])
    return rows, np.arange(len(rows)) - np.repeat(
        starts, np.diff(starts, append=len(rows))
    )


def _factorize_rows(*columns: pa.Array) -> np.ndarray:
    """Encode each row as an integer. Rows that are equal in all columns get the same code."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_list(column.type):
            elements = column.flatten().to_numpy()
            row_type = pa.binary(elements.nbytes // len(column))
            column = pa.Array.from_buffers(
                row_type, len(column), [None, pa.py_buffer(elements)]
            )
        combined = codes * len(column) + column.dictionary_encode().indices.to_numpy()
        codes = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return codes


def rank_duplicates(records: pa.RecordBatch, dedup_cols: list[str]) -> np.ndarray:
    """For each record, count its duplicates that have a lower key and therefore win the tie-break."""
    codes = _factorize_rows(*(records[name] for name in dedup_cols))
    duplicate_rows = np.flatnonzero(np.bincount(codes)[codes] > 1)
    rows, duplicate_ranks = rank_within_groups(
        codes[duplicate_rows], records["record_key"].take(duplicate_rows)
    )
    ranks = np.zeros(len(codes), np.int64)
    ranks[duplicate_rows[rows]] = duplicate_ranks
    return ranks


def _select_topk_candidates(
    records: pa.RecordBatch, dedup_cols: list[str], one_per: str | None, topk: int
) -> tuple[np.ndarray, ...]:
    """Drop duplicates that cannot be in any query's ``topk``.

    Return the remaining row indices, grouped by ``one_per`` if given, and their duplicate ranks.
    """
    rows = np.arange(records.num_rows)
    if one_per:
        rows = rows[rank_duplicates(records, [*dedup_cols, one_per]) == 0]
        rows = rows[np.argsort(_factorize_rows(records[one_per])[rows], kind="stable")]
        records = records.take(rows)
    ranks = rank_duplicates(records, dedup_cols)
    return rows[ranks < topk], ranks[ranks < topk]


def scoring_order(metric: str, vectors: pa.Array) -> np.ndarray:
    """Return record indices in the preferred scoring order: descending norm for IP, input order otherwise."""
    return (
        np.argsort(-squared_lengths(as_matrix_view(vectors)))
        if metric == IP
        else np.arange(len(vectors))
    )


def match_nearest(
    queries: pa.RecordBatch, records: pa.RecordBatch, one_per: str | None = None
) -> Iterator[tuple]:
    """Yield each query's ``topk`` nearest records in the block, with their distance and rank within the block."""
    topk = queries["topk"].to_numpy().astype(np.int64)
    has_radius = "max_dist" in queries.schema.names
    has_as_of = "as_of" in queries.schema.names
    max_dist = (
        queries["max_dist"].to_numpy() if has_radius else np.full(len(topk), np.inf)
    )
    dedup_cols = ["vector", "valid_from", "valid_until"] if has_as_of else ["vector"]
    candidates, duplicate_ranks = _select_topk_candidates(
        records, dedup_cols, one_per, topk.max()
    )
    sort_by_norm = queries["metric"][0].as_py() == IP and not one_per
    if sort_by_norm:
        order = scoring_order(IP, records["vector"].take(candidates))
        candidates, duplicate_ranks = candidates[order], duplicate_ranks[order]
    if one_per or sort_by_norm or len(candidates) < records.num_rows:
        records = records.take(candidates)
    keys = records["record_key"]
    groups = _factorize_rows(records[one_per]) if one_per else None

    def mask_ineligible(scores: np.ndarray, rows: np.ndarray, columns: slice) -> None:
        scores[:, duplicate_ranks[columns] >= topk[rows].max()] = np.inf
        if has_as_of:
            as_of = queries["as_of"].to_numpy()[rows, None]
            valid_from, valid_until = (
                records[name].to_numpy()[columns]
                for name in ("valid_from", "valid_until")
            )
            scores[(as_of < valid_from) | (as_of >= valid_until)] = np.inf

    scorer = (PatchScorer if PatchScorer.pays(queries, records) else Scorer).of(
        queries, records
    )
    for row, column, distance in scorer.shortlists(
        topk, max_dist, groups, mask_ineligible
    ):
        if one_per:
            pairs, ranks = rank_within_groups(
                row * len(candidates) + groups[column], distance, keys.take(column)
            )
            row, column, distance = (
                values[pairs[ranks == 0]] for values in (row, column, distance)
            )
        pairs, ranks = rank_within_groups(row, distance, keys.take(column))
        in_topk = ranks < topk[row[pairs]]
        pairs = pairs[in_topk]
        yield row[pairs], candidates[column[pairs]], distance[pairs], ranks[
            in_topk
        ].astype(np.int32) + 1


def match_last_hit(
    queries: pa.RecordBatch, records: pa.RecordBatch, matcher: Callable = match_nearest
) -> Iterator[tuple]:
    """Yield one row per query with the distance of its ``topk``-th hit in the block, or infinity if it has fewer."""
    topk = queries["topk"].to_numpy()
    radii = np.full(queries.num_rows, np.inf)
    for row, _, distance, rank in matcher(queries, records):
        is_last = rank == topk[row]
        radii[row[is_last]] = distance[is_last]
    yield np.arange(len(radii)), np.zeros(len(radii), np.int64), radii


def match_admitted(queries: pa.RecordBatch, records: pa.RecordBatch) -> Iterator[tuple]:
    """Run ``match_nearest`` for each query on only the records whose ``scan_ids`` contain its ``scan_id``."""
    scan_ids = records["scan_ids"].flatten().to_numpy()
    parent_rows = pc.list_parent_indices(records["scan_ids"]).to_numpy()
    order = np.argsort(scan_ids, kind="stable")
    unique_ids, starts = np.unique(scan_ids[order], return_index=True)
    rows_by_scan_id = dict(
        zip(unique_ids.tolist(), np.split(parent_rows[order], starts[1:]))
    )
    records = records.drop_columns("scan_ids")
    for query_index, scan_id in enumerate(queries["scan_id"].to_pylist()):
        if (rows := rows_by_scan_id.get(scan_id)) is not None:
            for row, column, *values in match_nearest(
                queries.slice(query_index, 1), records.take(rows)
            ):
                yield row + query_index, rows[column], *values


def match_within(queries: pa.RecordBatch, records: pa.RecordBatch) -> Iterator[tuple]:
    """Yield all pairs within their query's ``max_dist``, with their distances."""
    order = scoring_order(queries["metric"][0].as_py(), records["vector"])
    scorer = Scorer.of(queries, records.select(["vector"]).take(order))
    for rows, first_column, in_range in scorer.masks(queries["max_dist"].to_numpy()):
        row, column = nonzero_indices(in_range)
        row, column = rows[row], column + first_column
        yield row, order[column], scorer.exact(row, column)


def match_links(queries: pa.RecordBatch, records: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a subset of the pairs within ``max_dist`` that preserves their connected components.

    Each query keeps its first match as its anchor. Queries that share an anchor are therefore connected, as are all
    the records they match. One edge is enough to link two such sets, so a dense cluster produces a roughly linear
    rather than quadratic number of pairs.
    """
    component_ids = np.arange(records.num_rows)
    for rows, first_column, in_range in Scorer.of(queries, records).masks(
        queries["max_dist"].to_numpy()
    ):
        anchors = in_range.argmax(axis=1) + first_column
        matched = np.flatnonzero(in_range.any(axis=1))
        matched = matched[np.argsort(anchors[matched], kind="stable")]
        yield rows[matched], anchors[matched]

        starts = run_starts(anchors[matched])
        group_bitmaps = np.bitwise_or.reduceat(
            np.packbits(in_range[matched], axis=1), starts, axis=0
        )
        group, column = nonzero_indices(np.unpackbits(group_bitmaps, axis=1).view(bool))
        representative = matched[starts[group]]
        column = column + first_column
        unique_edges = np.unique(
            group * records.num_rows + component_ids[column], return_index=True
        )[1]
        yield rows[representative[unique_edges]], column[unique_edges]
        np.minimum.at(component_ids, column, anchors[representative])
