"""Self-join matcher. Distances are symmetric, so one matrix product yields the nearest neighbours of both sides.

In a large tile, most pairs exceed both rows' distance limits. Each direction is then searched separately to prune them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vicinage.functions.distance import IP
from vicinage.operators.scoring import (
    LEAST_FOR_PATCHES,
    PatchScorer,
    Scorer,
    as_matrix_view,
    rank_within_groups,
    match_nearest,
    rank_duplicates,
    steps,
    nonzero_indices,
)

_ROW_STEP, _COLUMN_STEP = 128, 8_192

# Candidate pairs are buffered so that distance limits can tighten before exact scoring. Flush above this many pairs.
_MAX_PENDING = 1 << 22


class BidirectionalScorer(Scorer):
    """Finds close pairs in one matrix: between the first ``split`` rows and the rest, or among all if none remain."""

    def __init__(self, metric: str, points: np.ndarray, split: int):
        super().__init__(metric, points, points)
        self._split = split

    def mutual_shortlists(
        self, topk: int, max_dist: np.ndarray, is_eligible: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate (query rows, record rows, distances) covering each row's ``topk`` nearest, except itself."""
        num_rows, limits, pending = len(self.records), max_dist.copy(), []
        batches = list(steps(self._split, _ROW_STEP))
        # Row batches go round-robin into topk buckets. Once each has a row within some distance, that bounds the top k.
        buckets = np.full((min(topk, len(batches) + 1), num_rows), np.inf)
        for i, batch in enumerate(batches):
            rows, offset = np.arange(batch.start, batch.stop), (
                self._split if self._split < num_rows else batch.start
            )
            for columns in (
                slice(offset + s.start, offset + s.stop)
                for s in steps(num_rows - offset, _COLUMN_STEP)
            ):
                screen = self._screen
                bucket = buckets[i % len(buckets), columns]
                lower_bounds = screen.product(batch, columns)
                self.scored += lower_bounds.size
                limits[batch] = np.minimum(
                    limits[batch],
                    self._far_enough(
                        lower_bounds, rows, columns, np.full(1, topk), None
                    ),
                )
                margins = (
                    screen.query_margin[batch].max() + screen.record_margin[columns]
                )
                np.minimum(bucket, lower_bounds.min(axis=0) + margins, out=bucket)
                limits[columns] = np.minimum(
                    limits[columns], buckets[:, columns].max(axis=0)
                )

                reverse_mask = screen.at_most(lower_bounds.T, limits[columns]).T
                row, column = nonzero_indices(
                    screen.at_most(lower_bounds, limits[batch]) | reverse_mask
                )
                if len(row) > lower_bounds.size // 4:
                    self._sharpen()
                a, b = row + batch.start, column + columns.start
                is_valid = (a < b) & (is_eligible[a] | is_eligible[b])
                pending.append(
                    (
                        a[is_valid],
                        b[is_valid],
                        lower_bounds[row[is_valid], column[is_valid]],
                    )
                )
            if (
                batch is batches[-1]
                or sum(len(a) for a, _, _ in pending) > _MAX_PENDING
            ):
                a, b, lower_bounds = map(np.concatenate, zip(*pending))
                is_candidate, pending = (
                    lower_bounds <= np.maximum(limits[a], limits[b]),
                    [],
                )
                a, b = a[is_candidate], b[is_candidate]
                query_rows = np.append(a, b)
                record_rows = np.append(b, a)
                distance = np.tile(self.exact(a, b), 2)
                is_match = is_eligible[record_rows] & (distance <= limits[query_rows])
                yield query_rows[is_match], record_rows[is_match], distance[is_match]


def _match_bidirectional(points: pa.RecordBatch, split: int) -> Iterator[tuple]:
    """Run ``match_nearest`` both ways between the first ``split`` rows and the rest, or among all if none remain."""
    first = slice(0, split)
    second = slice(split, points.num_rows)
    for query_slice, record_slice in (
        [(first, second), (second, first)]
        if split < points.num_rows
        else [(first, first)]
    ):
        for row, column, distance, rank in match_nearest(
            points[query_slice], points[record_slice]
        ):
            row, column = row + query_slice.start, column + record_slice.start
            yield tuple(
                values[row != column] for values in (row, column, distance, rank)
            )


def match_both_ways(points: pa.RecordBatch, _: pa.RecordBatch) -> Iterator[tuple]:
    """Self-join version of ``match_nearest`` for a tile whose rows share the same ``topk``.

    Self-matches count toward ``topk`` but are not returned. Only pairs with different ``is_second`` values are
    compared, unless that column is null.
    """
    is_second = points["is_second"].fill_null(False).to_numpy(zero_copy_only=False)
    if not (points["is_second"].null_count or is_second.any()):
        return
    order = np.argsort(is_second, kind="stable")
    topk = points["topk"][0].as_py()
    points, metric, split = (
        points.take(order),
        points["metric"][0].as_py(),
        int((~is_second).sum()),
    )
    if split >= LEAST_FOR_PATCHES and (
        metric == IP or PatchScorer.pays(points, points)
    ):
        yield from (
            (order[row], order[column], *values)
            for row, column, *values in _match_bidirectional(points, split)
        )
        return
    scorer = BidirectionalScorer(metric, as_matrix_view(points["vector"]), split)
    is_eligible = rank_duplicates(points, ["vector"]) < topk
    for query_rows, record_rows, distance in scorer.mutual_shortlists(
        topk, points["max_dist"].to_numpy(), is_eligible
    ):
        pairs, ranks = rank_within_groups(
            query_rows, distance, points["record_key"].take(record_rows)
        )
        pairs = pairs[ranks < topk]
        ranks = ranks[ranks < topk]
        yield order[query_rows[pairs]], order[record_rows[pairs]], distance[
            pairs
        ], ranks.astype(np.int32) + 1
