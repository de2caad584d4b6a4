"""Select the cells to probe for each query.

Routing returns *probes*: one copy of the query row per selected ``cell``, with that cell's ``record_count``.
If there are too many cells to broadcast, each block of cells is ranked independently. Seed selection and budgets are
then applied to the candidates from all blocks, so the records scored per query do not grow with the number of blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage.functions.distance import IP
from vicinage.operators.blocks import Matcher, Prepared, JoinSide, join_blocks, prepare
from vicinage.operators.bounds import least_distances
from vicinage.operators.cells import CELL
from vicinage.operators.k_means import in_cell_space
from vicinage.operators.scoring import squared_lengths, steps, to_matrix
from vicinage.operators.skew import top_per_group

_SCORES_PER_BATCH = 1 << 17
_BUDGET_COLUMNS = ["min_cells", "min_records", "missed_share"]

# Decay rate of a cell's probability of containing a neighbour, per standard deviation from the best cell's score.
# IP decays more slowly because large inner products are not bounded by a hyperplane between the centres.
_FALL_OFF, _IP_FALL_OFF = 4.0, 1.8
_LEAST_DEVIATION, _MOST_DEVIATIONS = 1e-100, 100


def build_routing_table(cells: DataFrame) -> Prepared:
    return prepare(cells.where("record_count > 0"))


def _is_one_block(cells: JoinSide) -> bool:
    return isinstance(cells, Prepared) and cells.small is not None


def _route(
    queries: DataFrame,
    cells: JoinSide,
    matcher: Matcher,
    leave_out: Sequence[str] = (),
    computed: str = "",
) -> DataFrame:
    query_cols = [name for name in queries.columns if name not in leave_out]
    return join_blocks(
        queries,
        cells,
        ["collection_name"],
        matcher,
        query_cols,
        ["cell", "record_count"],
        computed,
    )


def join_probed_cells(
    probes: JoinSide,
    members: DataFrame,
    matcher: Matcher,
    probe_cols: Sequence[str],
    member_cols: Sequence[str],
    computed: str = "",
) -> DataFrame:
    """Block-join probes with the members of their cells."""
    return join_blocks(
        probes,
        members,
        CELL,
        matcher,
        probe_cols,
        member_cols,
        computed,
        right_rows="record_count",
    )


def _score_in_batches(
    score_fn: Callable, queries: pa.RecordBatch, cells: pa.RecordBatch, *columns: str
) -> Iterator[tuple]:
    """Yield the slice and the result of ``score_fn(metric, points, centres, *columns)`` for each batch of queries."""
    metric = queries["metric"][0].as_py()
    centres = to_matrix(cells["centre"])
    values = [cells[name].to_numpy() for name in columns]
    for batch in steps(queries.num_rows, 8 + _SCORES_PER_BATCH // len(centres)):
        yield batch, score_fn(metric, in_cell_space(queries[batch]), centres, *values)


def _score_cells(
    metric: str,
    points: np.ndarray,
    centres: np.ndarray,
    counts: np.ndarray,
    errors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a score and its standard deviation per query and cell. Lower scores mean neighbours are more likely.

    The deviation estimates the spread of a cell's records relative to the query, from the cell's mean squared error.
    With clustered data, most cells score many deviations worse than the best one; with uniform data, very few do.
    """
    variances = errors / (counts * points.shape[1])
    if metric == IP:
        stddevs = np.sqrt(np.outer(squared_lengths(points), variances))
        scores = -points @ centres.T - np.sqrt(2 * np.log(counts)) * stddevs
    else:
        scores = (
            squared_lengths(points)[:, None]
            + squared_lengths(centres)
            - 2 * points @ centres.T
        )
        stddevs = 2 * np.sqrt(np.maximum(scores, 0) * variances)
    return scores, stddevs


def _relative_probabilities(
    metric: str, scores: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Estimate each cell's probability of containing a neighbour, relative to the query's best cell."""
    z_scores = (scores - scores.min(axis=1, keepdims=True)) / (
        stddevs + _LEAST_DEVIATION
    )
    decay_rate = _IP_FALL_OFF if metric == IP else _FALL_OFF
    # Zero-deviation cells get probability 0. Otherwise a zero vector under IP, where all cells tie, would probe them all.
    return (stddevs > 0) * np.exp(-decay_rate * np.minimum(z_scores, _MOST_DEVIATIONS))


def _match_budget(
    queries: pa.RecordBatch, cells: pa.RecordBatch, with_likely: bool = False
) -> Iterator[tuple]:
    """Select the best-scoring cells, using probabilities to decide how many. ``with_likely`` adds the most probable ones."""
    counts = cells["record_count"].to_numpy()
    min_cells, min_records, missed_share = (
        np.array(queries[name]) for name in _BUDGET_COLUMNS
    )
    min_cumulative_counts = np.cumsum(np.sort(counts))
    for batch, (scores, stddevs) in _score_in_batches(
        _score_cells, queries, cells, "record_count", "squared_error"
    ):
        probs = _relative_probabilities(queries["metric"][0].as_py(), scores, stddevs)
        cumulative_probs = (sorted_probs := np.sort(probs, axis=1)).cumsum(axis=1)
        num_required = (
            cumulative_probs > missed_share[batch, None] * cumulative_probs[:, -1:]
        ).sum(axis=1)
        if "max_cells" in queries.schema.names:
            num_required = np.minimum(
                num_required, queries["max_cells"].to_numpy()[batch]
            )
        min_cells[batch] = np.maximum(min_cells[batch], num_required)
        cells_for_min_records = (
            np.searchsorted(min_cumulative_counts, min_records[batch].max()) + 1
        )
        max_probes = min(
            len(counts), max(min_cells[batch].max(), cells_for_min_records)
        )
        top_cells = np.argpartition(scores, max_probes - 1, axis=1)[:, :max_probes]
        top_cells = np.take_along_axis(
            top_cells,
            np.take_along_axis(scores, top_cells, axis=1).argsort(axis=1),
            axis=1,
        )
        records_before = np.cumsum(counts[top_cells], axis=1) - counts[top_cells]
        query_idx, rank = np.nonzero(
            (np.arange(max_probes) < min_cells[batch, None])
            | (records_before < min_records[batch, None])
        )
        cell_idx = top_cells[query_idx, rank]
        if with_likely:
            is_candidate = (num_required[:, None] > 0) & (
                probs
                >= np.take_along_axis(sorted_probs, -num_required[:, None], axis=1)
            )
            is_candidate[query_idx, cell_idx] = True
            query_idx, cell_idx = np.nonzero(is_candidate)
        yield query_idx + batch.start, cell_idx, scores[query_idx, cell_idx], stddevs[
            query_idx, cell_idx
        ]


def _apply_budget(candidates: DataFrame, query_keys: Sequence[str]) -> DataFrame:
    """Apply the ``_match_budget`` selection rule to each query's candidate cells from all blocks."""
    query_window = Window.partitionBy(*query_keys)
    score_window, prob_window = (
        query_window.orderBy(column, "cell").rowsBetween(Window.unboundedPreceding, 0)
        for column in ("_score", "_chance")
    )
    z_score = f"least((_score - _best) / (_deviation + {_LEAST_DEVIATION}), {_MOST_DEVIATIONS})"
    prob = F.expr(
        f"if(_deviation > 0, exp(-if(metric = '{IP}', {_IP_FALL_OFF}D, {_FALL_OFF}D) * {z_score}), 0)"
    )
    cumulative_prob, total_prob = (
        F.sum("_chance").over(window) for window in (prob_window, query_window)
    )
    candidates = candidates.withColumn(
        "_best", F.min("_score").over(query_window)
    ).withColumn("_chance", prob)
    candidates = candidates.withColumn(
        "_is_needed", cumulative_prob > F.col("missed_share") * total_prob
    )

    num_required = F.count_if("_is_needed").over(query_window)
    if "max_cells" in candidates.columns:
        num_required = F.least(num_required, "max_cells")
    needs_more_cells = F.row_number().over(score_window) <= F.greatest(
        "min_cells", num_required
    )
    needs_more_records = F.sum("record_count").over(score_window) - F.col(
        "record_count"
    ) < F.col("min_records")
    return candidates.withColumn(
        "_is_kept", needs_more_cells | needs_more_records
    ).where("_is_kept")


def route_by_budget(
    queries: DataFrame, cells: JoinSide, leave_out: Sequence[str] = ()
) -> DataFrame:
    """Route each query to its best-scoring cells.

    Selects at least ``min_cells`` cells with at least ``min_records`` records in total, such that the expected fraction
    of missed neighbours is at most ``missed_share``. The optional ``max_cells`` caps only this last requirement.
    """
    excluded_cols = [*_BUDGET_COLUMNS, "max_cells", "effort", *leave_out]
    score_schema = "_score double, _deviation double"
    output_cols = [
        *(name for name in queries.columns if name not in excluded_cols),
        "cell",
        "record_count",
    ]
    if _is_one_block(cells):
        return _route(
            queries, cells, _match_budget, excluded_cols, score_schema
        ).select(output_cols)
    # Split the allowed miss rate evenly between per-block candidate selection and the final merge.
    queries = queries.withColumns(
        {
            "missed_share": F.col("missed_share") / 2,
            "_vector_hash": F.xxhash64("vector"),
        }
    )
    query_keys = [
        name for name, dtype in queries.dtypes if not dtype.startswith(("array", "map"))
    ]
    unused_cols = [name for name in leave_out if name not in query_keys]
    candidates = _route(
        queries,
        cells,
        partial(_match_budget, with_likely=True),
        unused_cols,
        score_schema,
    )
    return _apply_budget(candidates, query_keys).select(output_cols)


def _match_seed(queries: pa.RecordBatch, cells: pa.RecordBatch) -> Iterator[tuple]:
    counts = cells["record_count"].to_numpy() * (cells["cell"].to_numpy() >= 0)
    topk = queries["topk"].to_numpy()
    for batch, (scores, _) in _score_in_batches(
        _score_cells, queries, cells, "record_count", "squared_error"
    ):
        scores[counts < np.minimum(topk[batch, None], counts.max())] = np.inf
        yield np.arange(batch.start, batch.stop), scores.argmin(axis=1), scores.min(
            axis=1
        )


def route_to_seed(
    queries: DataFrame, cells: JoinSide, query_keys: Sequence[str]
) -> DataFrame:
    """Route each query to the best cell with at least ``topk`` records, or else the largest, excluding overflow cells."""
    candidates = _route(queries, cells, _match_seed, computed="_score double")
    if not _is_one_block(cells):
        available_hits = F.expr("least(if(cell < 0, 0, record_count), topk)")
        candidates = top_per_group(
            candidates, query_keys, [available_hits.desc(), "_score", "cell"], 1
        )
    return candidates.drop("_score", "_rank")


def _match_radius(
    queries: pa.RecordBatch, cells: pa.RecordBatch, reach: float, radius: str
) -> Iterator[tuple]:
    for batch, lower_bounds in _score_in_batches(
        partial(least_distances, reach=reach), queries, cells, "radius"
    ):
        should_probe = lower_bounds <= queries[radius].to_numpy()[batch, None]
        if "seed_cell" in queries.schema.names:
            should_probe |= (
                queries["seed_cell"].to_numpy()[batch, None] == cells["cell"].to_numpy()
            )
        if "first_turn" in queries.schema.names:
            should_probe &= (
                queries["first_turn"].to_numpy()[batch, None]
                <= cells["turn"].to_numpy()
            )
        query_idx, cell_idx = np.nonzero(should_probe)
        yield query_idx + batch.start, cell_idx


def route_by_radius(
    queries: DataFrame, cells: JoinSide, reach: float = 1.0, radius: str = "max_dist"
) -> DataFrame:
    """Route each query to every cell that may contain a record within its ``radius``, plus its ``seed_cell`` if any.

    A ``reach`` below 1 skips cells that overlap only the outer part of the radius. In a self-join, cells may have
    a ``turn`` and queries a ``first_turn``; cells with ``turn < first_turn`` are skipped.
    """
    return _route(
        queries,
        cells,
        partial(_match_radius, reach=reach, radius=radius),
        ["seed_cell", "first_turn"],
    )
