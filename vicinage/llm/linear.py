"""Sparse logistic regression on term features, with support for soft labels.

Spark draws a bounded, stratified sample with one example per duplicate group. Every term in the sample may get a
positive or negative weight. Its L1 penalty is the noise level expected for a term of that frequency (Belloni, Chen,
Chernozhukov and Hansen, "Sparse Models and Methods for Optimal Instruments", 2012), so most weights stay at zero.

Training builds an inverted index once, then uses an active-set method. Spark scores all terms against the residuals
and adds those that exceed their penalty, until none remain. The selected positive terms are then refitted with a small
penalty to reduce shrinkage. Posting lists are collected to the driver only for terms with a nonzero weight and at most
``max_terms`` candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.llm.simhash import near_duplicate_groups
from vicinage.llm.terms import STEM_LENGTHS, iter_indexed_terms, build_inverted_index
from vicinage.llm.texts import (
    ddl_to_arrow_schema,
    text_bytes,
    text_hash,
    deterministic_uniform,
)
from vicinage.session import checkpoint, cores

_CANDIDATE_TERMS_SCHEMA = (
    "term string, excess double, penalty double, holders array<int>"
)

# These penalties keep a weight finite when its term separates the examples perfectly.
_L2_PENALTY, _FINAL_PENALTY = 0.001, 0.5

# Convergence thresholds: the minimum loss reduction per update, and the minimum relative excess over a term's penalty.
_LEAST_GAIN, _LEAST_EXCESS = 1e-6, 0.005

# Relative penalty increase per character below the longest stem length; a whole word gets half an increment more than
# its own stem. Among equivalent terms, this favours "moron*" over "mor*" or "moron".
_EXTRA_PENALTY = 0.02


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))


@dataclass(frozen=True)
class TermClassifier:
    """A linear model with nonzero term ``weights`` in descending order. Features are term presence, not counts."""

    intercept: float
    weights: dict[str, float]


def _sampling_fractions(stratum_sizes: np.ndarray, sample_size: int) -> np.ndarray:
    """Return each stratum's sampling fraction under square-root allocation, capped at 1."""
    sorted_sizes = np.sort(stratum_sizes)
    scales = (sample_size - sorted_sizes.cumsum() + sorted_sizes) / np.sqrt(
        sorted_sizes
    )[::-1].cumsum()[::-1]
    return np.minimum(scales.max(initial=0) / np.sqrt(stratum_sizes), 1).round(12)


def _drawn(
    docs: DataFrame, targets: DataFrame, strata: pa.Table, sample_size: int
) -> DataFrame:
    fractions = _sampling_fractions(strata["count"].to_numpy(), sample_size)
    plan = pa.table(
        {
            "stratum": strata["stratum"],
            "chance": fractions,
            "weight": fractions.min(initial=1) / fractions,
        }
    )
    sort_key = deterministic_uniform(F.lit("examples"), "doc_id") / F.col("chance")
    eligible = targets.join(
        F.broadcast(docs.sparkSession.createDataFrame(plan)), "stratum"
    ).where(sort_key < 1)
    texts = docs.select("doc_id", "text").join(
        F.broadcast(eligible.orderBy(sort_key).limit(sample_size)), "doc_id"
    )
    with_row_ids = texts.withColumns(
        {"row": F.monotonically_increasing_id(), "text_hash": text_hash()}
    )
    return checkpoint(with_row_ids).coalesce(2 * cores(docs.sparkSession))


def sample_examples(
    docs: DataFrame, targets: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, each with a zero-based ``number``, ``target`` and ``weight``.

    ``targets`` maps each ``doc_id`` to its ``target`` and ``stratum``. Rare strata are oversampled, and their examples
    get proportionally smaller weights, below 1. Exact and near duplicates are removed within the sample only, and the
    sample grows if over half of it is duplicates. A repeated id counts once, with its mean target.
    """
    aggregations = F.expr("round(avg(target), 9) as target"), F.expr(
        "max(stratum) as stratum"
    )
    targets = checkpoint(
        targets.select("doc_id", "target", "stratum")
        .dropna()
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    strata = targets.groupBy("stratum").count().toArrow()
    for attempt in count():
        sampled = _drawn(docs, targets, strata, sample_size := max_examples << attempt)
        canonical_ids = (
            near_duplicate_groups(sampled)
            .where("doc_id = component_id")
            .select("doc_id")
            .distinct()
        )
        deduped = (
            sampled.groupBy("doc_id")
            .agg(F.min_by("row", "text_hash").alias("row"))
            .join(canonical_ids, "doc_id")
        )
        row_ids = (
            deduped.orderBy(F.xxhash64("doc_id")).limit(max_examples).toArrow()["row"]
        )
        if (
            2 * len(row_ids) >= max_examples
            or sample_size >= strata["count"].to_numpy().sum()
        ):
            break
    row_numbers = docs.sparkSession.createDataFrame(
        pa.table({"row": row_ids, "number": np.arange(len(row_ids))})
    )
    return sampled.join(F.broadcast(row_numbers), "row").select(
        "number", "doc_id", text_bytes(), "target", "weight"
    )


def fit_weights(
    postings: list[np.ndarray],
    sample_weights: np.ndarray,
    targets: np.ndarray,
    penalties: Iterable[float],
    initial_weights: Sequence[float],
    offsets: np.ndarray | float = 0.0,
) -> list[float]:
    """Fit by coordinate descent (Friedman, Hastie and Tibshirani, 2010). Return feature weights, then the intercept.

    ``postings`` holds the row indices of each feature, and ``initial_weights`` has the same layout as the result.
    A Newton step clipped to 1 always lowers the loss, so no iteration limit is needed.
    """
    columns, penalties = [*postings, np.arange(len(sample_weights))], [*penalties, 0]
    weights = np.array(initial_weights, float)
    logits = np.zeros(len(sample_weights)) + offsets
    for rows, weight in zip(columns, weights):
        logits[rows] += weight

    def optimize_coordinate(column: int) -> bool:
        """Optimize one weight and return whether the loss improved."""
        rows = columns[column]
        row_weights = sample_weights[rows]
        target_sum = sample_weights[rows] @ targets[rows]
        for iteration in count():
            probabilities = sigmoid(logits[rows])
            weight = weights[column]
            curvature = (
                row_weights @ (probabilities * (1 - probabilities)) + _L2_PENALTY
            )
            proposal = (
                weight
                - (row_weights @ probabilities - target_sum + _L2_PENALTY * weight)
                / curvature
            )
            step = min(
                max(
                    np.sign(proposal)
                    * max(abs(proposal) - penalties[column] / curvature, 0)
                    - weight,
                    -1,
                ),
                1,
            )
            weights[column] += step
            logits[rows] += step
            if not curvature * step**2 >= _LEAST_GAIN:
                return iteration > 0

    def run_full_pass() -> bool:
        """Optimize all weights except those held at 0 by their L1 penalty, and return whether the loss improved."""
        improved = False
        residuals = sample_weights * (targets - sigmoid(logits))
        for column, rows in enumerate(columns):
            if weights[column] or abs(residuals.take(rows).sum()) > penalties[column]:
                improved |= optimize_coordinate(column)
                residuals[rows] = sample_weights[rows] * (
                    targets[rows] - sigmoid(logits[rows])
                )
        return improved

    while run_full_pass():
        while sum(map(optimize_coordinate, np.flatnonzero(weights))):
            pass
    return weights.tolist()


def _merge_duplicate_rows(
    postings: list[np.ndarray], weights: np.ndarray, targets: np.ndarray
) -> tuple:
    """Return the three inputs with identical feature rows merged. This saves work, as most rows have no features."""
    hashes = np.random.default_rng(0).integers(1 << 62, size=len(postings))
    signatures = np.zeros(len(weights), np.int64)
    for rows, feature_hash in zip(postings, hashes):
        signatures[rows] ^= feature_hash
    _, first_indices, groups = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    totals = np.bincount(groups, weights)
    is_first = first_indices[groups] == np.arange(len(weights))
    groups = groups.astype(np.int32)
    return (
        [groups[rows[is_first[rows]]] for rows in postings],
        totals,
        np.bincount(groups, weights * targets) / totals,
    )


def _find_candidate_terms(
    index: DataFrame, weights: np.ndarray, residuals: np.ndarray, noise: float
) -> DataFrame:
    """Return each ``term`` whose absolute residual sum exceeds its ``penalty``, with its ``excess`` and postings."""
    schema = ddl_to_arrow_schema(_CANDIDATE_TERMS_SCHEMA)

    def screen_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, rows, term_ids in (
            chunk for batch in batches for chunk in iter_indexed_terms(batch)
        ):
            is_stem = pc.ends_with(terms, "*").to_numpy(False)
            increments = (
                np.maximum(
                    max(STEM_LENGTHS) - pc.utf8_length(terms).to_numpy() + is_stem, 0
                )
                + ~is_stem / 2
            )
            penalties = (1 + noise * np.sqrt(np.bincount(term_ids, weights[rows]))) * (
                1 + _EXTRA_PENALTY * increments
            )
            excesses = np.abs(np.bincount(term_ids, residuals[rows])) / penalties - 1
            if (mask := excesses > _LEAST_EXCESS).any():
                offsets = np.cumulative_sum(
                    np.bincount(term_ids)[mask], dtype=np.int32, include_initial=True
                )
                rows_by_term = rows[mask[term_ids]][
                    np.argsort(term_ids[mask[term_ids]], kind="stable")
                ]
                postings = pa.ListArray.from_arrays(
                    offsets, rows_by_term.astype(np.int32)
                )
                yield pa.record_batch(
                    [terms.filter(mask), excesses[mask], penalties[mask], postings],
                    schema=schema,
                )

    return index.mapInArrow(screen_terms, _CANDIDATE_TERMS_SCHEMA)


def fit_terms(
    examples: DataFrame, max_terms: int, num_stddevs: float, hidden: Sequence[str] = ()
) -> TermClassifier:
    """Fit a classifier to the output of ``sample_examples``, ignoring words that match any ``hidden`` term.

    A term's penalty is 1 (one example, to avoid memorizing individual texts) plus ``num_stddevs`` standard deviations
    of the target sum over a random sample as large as its frequency. Each iteration adds up to ``max_terms`` terms,
    until convergence. If no term is predictive, the model predicts the mean target; with no examples it predicts 0.1.
    """
    if max_terms < 1:
        raise ValueError("max_terms must be at least 1")
    labels = examples.select("number", "weight", "target").toArrow().sort_by("number")
    sample_weights = labels["weight"].to_numpy()
    targets = labels["target"].to_numpy()
    mean = (sample_weights @ targets + 0.1) / (sample_weights.sum() + 1)
    noise = num_stddevs * np.sqrt(
        sample_weights**2 @ (targets - mean) ** 2 / (sample_weights.sum() + 1)
    )
    index, model = checkpoint(build_inverted_index(examples, hidden)), TermClassifier(
        float(np.log(mean / (1 - mean))), {}
    )
    postings, penalties = {}, {}

    def refit(term_penalties: dict[str, float]) -> TermClassifier:
        initial_weights = [
            *(model.weights.get(term, 0) for term in term_penalties),
            model.intercept,
        ]
        merged = _merge_duplicate_rows(
            [postings[term] for term in term_penalties], sample_weights, targets
        )
        *weights, intercept = fit_weights(
            *merged, term_penalties.values(), initial_weights
        )
        ranked = sorted(zip(weights, term_penalties), reverse=True)
        return TermClassifier(
            intercept, {term: weight for weight, term in ranked if weight}
        )

    while True:
        logits = np.full(len(sample_weights), model.intercept)
        for term, weight in model.weights.items():
            logits[postings[term]] += weight
        candidates = _find_candidate_terms(
            index, sample_weights, sample_weights * (targets - sigmoid(logits)), noise
        )
        top_candidates = (
            candidates.orderBy(F.desc("excess"), "term").limit(max_terms).toArrow()
        )
        if not (terms := top_candidates["term"].to_pylist()):
            break
        postings = {term: postings[term].copy() for term in model.weights}
        postings |= {
            term: rows.values.to_numpy()
            for term, rows in zip(terms, top_candidates["holders"])
        }
        penalties |= zip(terms, top_candidates["penalty"].to_pylist())
        model = refit({term: penalties[term] for term in postings})
    # Negative weights keep their full penalty. Otherwise boilerplate seen only with label 0 could mask positive terms.
    relaxed = {
        term: _FINAL_PENALTY if weight > 0 else penalties[term]
        for term, weight in model.weights.items()
    }
    return refit(relaxed) if relaxed else model


def fit_classifier(
    docs: DataFrame,
    targets: DataFrame,
    max_examples: int,
    max_terms: int,
    num_stddevs: float = 2.0,
) -> TermClassifier:
    """Run ``fit_terms`` on up to ``max_examples`` documents, stratified by label. ``target`` ranges from 0 to 1."""
    matched = targets.select("doc_id", "target").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    examples = sample_examples(
        docs,
        matched.withColumn("stratum", F.round("target").cast("long")),
        max_examples,
    )
    return fit_terms(examples, max_terms, num_stddevs)
