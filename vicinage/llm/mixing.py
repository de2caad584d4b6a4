"""Mix a corpus to target weights by iterative proportional fitting, or raking (Deming and Stephan, 1940).

Spark sums the tokens per cell, that is, per combination of margin values such as source, language and topic. Raking
then scales the cells one margin at a time until all margins meet their targets, which gives each cell a sampling
probability. A second pass samples the documents, with no shuffle as long as the cells can be broadcast.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.llm.texts import deterministic_uniform, word_count
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    fits_broadcast,
    total_bytes,
)
from vicinage.session import checkpoint, checkpoint_with_metrics, drop_size_estimate

# Rake up to this many cells on the driver, where iterations need no Spark jobs. Above it, rake on the cluster.
MAX_CELLS = 1_000_000

# The convergence tolerance for each share, and the iteration limit. With conflicting targets, raking stops early once
# the probabilities change too slowly to close the gap within that many iterations.
_TOLERANCE, _PATIENCE = 1e-7, 1_000

_NOTABLE_MISS = 1e-4

_PLAN_COLUMNS = ["doc_id", "tokens", "probability", "sampled"]

# Clip the weights, which would otherwise grow or shrink without bound when targets conflict.
_MAX_WEIGHT = 1e30


@dataclass(frozen=True, eq=False)
class Margin:
    """Relative target ``weights`` for the values of a column, compared as strings.

    Nulls and values without a weight form a default category that keeps its share of the tokens. Weights for absent
    values are ignored. A value with too few tokens is kept in full, and its shortfall is redistributed to the others.

    Without ``weights``, all non-null values have equal weight, regardless of cardinality.
    """

    name: str
    value: Column
    weights: Mapping[str, float] | None = None

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def category(self) -> Column:
        """Return the value's 1-based position in ``weights``, or 0. Without weights: "=" + value, or "" for null."""
        if self.weights is None:
            return F.coalesce(
                F.concat(F.lit("="), self.value.cast("string")), F.lit("")
            )
        values = F.lit(list(self.weights)).cast("array<string>")
        return F.coalesce(F.array_position(values, self.value.cast("string")), F.lit(0))

    def numbered(
        self, categories: pa.ChunkedArray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer category ids, with 0 for the default category, and the available tokens per id."""
        if self.weights is None:
            ranks = pc.rank(categories, tiebreaker="dense").cast(pa.int64())
            categories = pc.if_else(pc.equal(categories, ""), 0, ranks)
        category_ids = categories.to_numpy()
        return category_ids, np.bincount(
            category_ids, tokens, len(self.weights or {}) + 1
        )

    def targets(self, available: np.ndarray, keep_share: float) -> np.ndarray:
        """Return the target token count for each category."""
        base_weights = (
            1.0
            if self.weights is None
            else np.array(list(self.weights.values()), float)
        )
        weights = np.where(available[1:] > 0, base_weights, 0)
        allocated = np.zeros(len(weights))
        remaining = keep_share * available[1:].sum()
        is_fixed = weights == 0
        while not is_fixed.all():
            allocated[~is_fixed] = (
                remaining * weights[~is_fixed] / weights[~is_fixed].sum()
            )
            if not (is_capped := allocated > available[1:]).any():
                break
            allocated[is_capped] = available[1:][is_capped]
            remaining = remaining - allocated[is_capped].sum()
            is_fixed = is_fixed | is_capped
        return np.concatenate([[keep_share * available[0]], allocated])


def _sum_tokens_by_cell(
    docs: DataFrame, cell: Sequence[Column], tokens: Column | None
) -> DataFrame:
    rows = docs.select(
        *cell,
        F.greatest(word_count() if tokens is None else tokens, F.lit(0)).alias(
            "tokens"
        ),
    )
    return rows.groupBy(rows.columns[:-1]).agg(F.expr("double(sum(tokens)) as tokens"))


def tempered_margin(
    docs: DataFrame,
    margin: Margin,
    within: Margin,
    keep_share: float,
    tokens: Column | None = None,
    power: float = 0.5,
) -> Margin:
    """Return ``margin`` reweighted to favour its rarer values, subject to the targets of another margin.

    The token budget of each value of ``within`` is split in proportion to weight * available tokens ** ``power``.
    This keeps the two margins consistent even when one is nested in the other, such as topics within languages.
    Both margins must have explicit weights.
    """
    if margin.weights is None or within.weights is None:
        raise ValueError("both margins must list their values")
    available = np.zeros((len(within.weights) + 1, len(margin.weights) + 1))
    for row in _sum_tokens_by_cell(
        docs,
        [within.category().alias("outer"), margin.category().alias("inner")],
        tokens,
    ).collect():
        available[row.outer, row.inner] = row.tokens

    def with_weights(weights: np.ndarray) -> Margin:
        return Margin(
            margin.name, margin.value, dict(zip(margin.weights, weights.tolist()))
        )

    base_weights = np.array(list(margin.weights.values()))
    allocated = np.zeros(len(margin.weights))
    for token_counts, target in zip(
        available, within.targets(available.sum(axis=1), keep_share)
    ):
        share = np.clip(
            (target - keep_share * token_counts[0]) / max(token_counts[1:].sum(), 1),
            0,
            1,
        )
        allocated += with_weights(base_weights * token_counts[1:] ** power).targets(
            token_counts, share
        )[1:]
    return with_weights(allocated)


def _is_over(misses: Sequence[float], moved: float) -> bool:
    return max(misses) < _TOLERANCE or _PATIENCE * moved < max(misses)


def rake(
    categories: Sequence[np.ndarray],
    tokens: np.ndarray,
    targets: list[np.ndarray],
    start: float,
) -> tuple[np.ndarray, list[float]]:
    """Return each cell's probability (``start`` times one factor per margin, capped at 1) and each margin's error.

    Categories that the last margin keeps in full get exactly 1, which scaling alone would only approach. If the
    targets cannot all be met, the last margin takes priority.
    """
    available = np.bincount(categories[-1], tokens, len(targets[-1]))
    is_saturated = ((available > 0) & (targets[-1] >= available))[categories[-1]]
    weights = np.full(len(tokens), float(start))

    def sum_expected_tokens(margin: int) -> np.ndarray:
        return np.bincount(
            categories[margin], tokens * np.minimum(weights, 1), len(targets[margin])
        )

    def compute_error(margin: int) -> float:
        return float(
            np.abs(sum_expected_tokens(margin) - targets[margin]).max()
            / max(targets[margin].sum(), 1)
        )

    for _ in range(_PATIENCE):
        previous, errors = weights, []
        for margin, (category, target) in enumerate(zip(categories, targets)):
            errors.append(compute_error(margin))
            sums = sum_expected_tokens(margin)
            weights = (
                weights
                * np.divide(target, sums, out=np.ones(len(target)), where=sums > 0)[
                    category
                ]
            )
            weights = weights.clip((weights > 0) / _MAX_WEIGHT, _MAX_WEIGHT)
        weights[is_saturated & (weights > 0)] = _MAX_WEIGHT
        # A weight decreasing towards 1 counts as progress, even though its capped probability has not changed yet.
        decrease = (previous - weights) / np.maximum(previous, 1)
        increase = np.minimum(weights, 1) - np.minimum(previous, 1)
        if _is_over(
            errors,
            tokens @ np.maximum(decrease, increase) / max(start * tokens.sum(), 1),
        ):
            break
    return np.minimum(weights, 1), [
        compute_error(margin) for margin in range(len(targets))
    ]


def _rake_locally(
    cells: DataFrame, margins: Mapping[str, Margin], keep_share: float
) -> tuple[DataFrame, list[float]]:
    """Rake on the driver, replacing ``tokens`` with ``probability``. ``margins`` maps each key column to its margin."""
    table = cells.toArrow().sort_by([(key, "ascending") for key in margins])
    tokens = table["tokens"].to_numpy()
    categories, available = zip(
        *(margin.numbered(table[key], tokens) for key, margin in margins.items())
    )
    targets = [
        margin.targets(token_counts, keep_share)
        for margin, token_counts in zip(margins.values(), available)
    ]
    probabilities, errors = rake(categories, tokens, targets, keep_share)
    raked = {key: table[key] for key in margins} | {"probability": probabilities}
    return cells.sparkSession.createDataFrame(pa.table(raked)), errors


def _target_table(
    cells: DataFrame, key: str, margin: Margin, keep_share: float
) -> DataFrame:
    """Return ``Margin.targets`` as a ``target`` per ``key``. Categories are collected only if weights are explicit."""
    sums = checkpoint(cells.groupBy(key).agg(F.sum("tokens").alias("tokens")))
    if margin.weights is not None:
        table = sums.toArrow()
        category_ids, available = margin.numbered(
            table[key], table["tokens"].to_numpy()
        )
        targets = pa.table(
            {
                key: category_ids,
                "target": margin.targets(available, keep_share)[category_ids],
            }
        )
        return cells.sparkSession.createDataFrame(targets)

    # Water-filling: raise the shared cap until the larger categories cover the shortfall of the smaller ones.
    is_default = F.col(key) == ""
    tokens = F.col("tokens")
    cap = 0.0
    while True:
        remaining = keep_share * F.sum(tokens) - F.sum(
            F.when(tokens <= cap, tokens).otherwise(0)
        )
        next_cap = (
            sums.where(~is_default)
            .agg(F.try_divide(remaining, F.count_if(tokens > cap)))
            .first()[0]
        )
        if next_cap is None or next_cap <= cap:
            break
        cap = next_cap
    target = F.when(is_default, keep_share * tokens).otherwise(
        F.least(tokens, F.lit(cap))
    )
    return sums.select(key, target.alias("target"))


def _rake_distributed(
    cells: DataFrame, margins: Mapping[str, Margin], keep_share: float
) -> tuple[DataFrame, list[float]]:
    """Run the ``rake`` algorithm as Spark aggregations and joins, for any number of cells."""
    targets = {
        key: _target_table(cells, key, margin, keep_share)
        for key, margin in margins.items()
    }
    cells, last_key = (
        cells.withColumn("weight", F.lit(float(keep_share))),
        list(margins)[-1],
    )
    aggregations = F.expr("sum(tokens) as available"), F.expr(
        "sum(tokens * least(weight, 1)) as reached"
    )
    error = F.expr("max(abs(reached - target)) / greatest(sum(target), 1)")
    step = "greatest((before - weight) / greatest(before, 1), least(weight, 1) - least(before, 1))"
    progress = F.expr(
        f"sum(tokens * {step}) / greatest({keep_share}D * sum(tokens), 1)"
    )
    scaled = f"least(greatest(weight * factor, {1 / _MAX_WEIGHT}D), {_MAX_WEIGHT}D)"
    weight = f"case when weight * factor = 0 then 0D when is_whole then {_MAX_WEIGHT}D else {scaled} end as weight"

    def aggregate_margin(key: str) -> DataFrame:
        return cells.groupBy(key).agg(*aggregations).join(targets[key], key)

    for _ in range(_PATIENCE):
        cells, errors = cells.withColumn("before", F.col("weight")), []
        for key in margins:
            sums = aggregate_margin(key)
            sums, metrics = checkpoint_with_metrics(
                sums, miss=error, size=total_bytes(sums)
            )
            errors.append(metrics["miss"])
            is_saturated = f"{key == last_key} and available > 0 and target >= available as is_whole"
            factors = sums.selectExpr(
                key, "if(reached > 0, target / reached, 1) as factor", is_saturated
            )
            joined = broadcast_or_salted_join(
                cells, factors, [key], size=metrics["size"]
            )
            cells, metrics = checkpoint_with_metrics(
                joined.selectExpr(*margins, "tokens", "before", weight), moved=progress
            )
            cells = drop_size_estimate(cells)
        if _is_over(errors, metrics["moved"]):
            break
    errors = [aggregate_margin(key).agg(error).first()[0] for key in margins]
    return cells.selectExpr(*margins, "least(weight, 1) as probability"), errors


def _margins_by_key(margins: Sequence[Margin]) -> dict[str, Margin]:
    return {f"category_{index}": margin for index, margin in enumerate(margins)}


def _cell_key_columns(margins: Sequence[Margin]) -> list[Column]:
    return [
        margin.category().alias(key) for key, margin in _margins_by_key(margins).items()
    ]


@dataclass(frozen=True, eq=False)
class Mixture:
    """Calibrated per-cell probabilities for sampling the documents used in calibration.

    The random draw depends only on ``seed`` and ``doc_id``, so duplicate and null ids share a draw. Documents in the
    same cell have the same probability regardless of length. Empty input returns no rows.
    """

    margins: Sequence[Margin]
    cells: DataFrame
    unmet: dict[str, float]
    """The largest deviation of any value's share from its target, per margin. Near 0 unless the targets conflict."""

    def _drawn(
        self, docs: DataFrame, columns: Sequence[Column], seed: int
    ) -> DataFrame:
        draw = deterministic_uniform(F.lit(seed), "doc_id").alias("draw")
        rows = docs.select(
            F.struct(*columns).alias("row"), *_cell_key_columns(self.margins), draw
        )
        joined = rows.join(self.cells, list(_margins_by_key(self.margins)))
        return joined.selectExpr("row", "probability", "draw < probability as sampled")

    def plan(
        self, docs: DataFrame, tokens: Column | None = None, seed: int = 0
    ) -> DataFrame:
        """Return ``doc_id``, each margin's value, ``tokens``, ``probability`` and ``sampled`` for every input row.

        Other columns are ignored. Raises ``ValueError`` if margin names collide with each other or these four columns.
        """
        names = [*_PLAN_COLUMNS, *(margin.name.lower() for margin in self.margins)]
        if len(set(names)) < len(names):
            raise ValueError(
                f"each margin needs a name of its own, and none of {_PLAN_COLUMNS}"
            )
        values = (margin.value.alias(margin.name) for margin in self.margins)
        columns = [
            F.col("doc_id"),
            *values,
            (word_count() if tokens is None else tokens).alias("tokens"),
        ]
        return self._drawn(docs, columns, seed).select(
            "row.*", "probability", "sampled"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows that ``plan`` marks as sampled, preserving all input columns regardless of name."""
        return self._drawn(docs, [F.col("*")], seed).where("sampled").select("row.*")


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    keep_share: float,
    tokens: Column | None = None,
) -> Mixture:
    """Fit sampling probabilities that keep ``keep_share`` of the tokens and match the margins in expectation.

    Sampling is without replacement. ``tokens`` defaults to the word count of the full text; null counts as 0, and such
    a document is sampled like the rest of its cell. Conflicting targets trigger a warning, and their errors are
    reported in ``unmet``.
    """
    if not margins:
        raise ValueError("give at least one margin")
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    cell_tokens = _sum_tokens_by_cell(docs, _cell_key_columns(margins), tokens)
    cells, metrics = checkpoint_with_metrics(
        cell_tokens, rows=F.count("*"), size=total_bytes(cell_tokens)
    )
    rake_fn = _rake_locally if metrics["rows"] <= MAX_CELLS else _rake_distributed
    raked, errors = rake_fn(cells, _margins_by_key(margins), keep_share)
    if max(errors) > _NOTABLE_MISS:
        warnings.warn(
            f"the target weights cannot all be met; one share is off by {max(errors):.4f}",
            stacklevel=2,
        )
    # Adaptive query execution splits the skewed partitions that large cells cause in a sort-merge join.
    raked = raked.hint(
        "broadcast" if fits_broadcast(raked, metrics["size"]) else "merge"
    )
    return Mixture(
        margins, raked, {margin.name: error for margin, error in zip(margins, errors)}
    )


def sampling_plan(
    docs: DataFrame,
    margins: Sequence[Margin],
    keep_share: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run ``calibrate`` and ``Mixture.plan`` in one call."""
    return calibrate(docs, margins, keep_share, tokens).plan(docs, tokens, seed)


def mix(
    docs: DataFrame,
    margins: Sequence[Margin],
    keep_share: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run ``calibrate`` and ``Mixture.sample`` in one call."""
    return calibrate(docs, margins, keep_share, tokens).sample(docs, seed)
