"""Score toxicity using weak supervision.

Labeling functions (voters) based on lexicons and regexes vote on every document. A generative label model uses the
votes to estimate each voter's accuracy and the correlations between voters, and assigns each document a posterior
label. The final score comes from a linear classifier over a text's terms and votes, trained on those posteriors.

Term weights are fitted first, with the votes and lexicon terms masked, so that they capture abuse that no voter
covers. Vote weights are then fitted on the residual, which preserves each voter's signal even if it rarely fires.

Manual labels are optional. When provided, they anchor the label model and are used to mine additional lexicons, which
extend coverage to languages and slang that the built-in voters miss.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.llm.label_model import MAX_VOTERS, LabelModel, fit_label_model
from vicinage.llm.linear import (
    TermClassifier,
    sample_examples,
    fit_classifier,
    fit_terms,
    fit_weights,
    sigmoid,
)
from vicinage.llm.terms import is_subsumed, find_term_hits
from vicinage.llm.texts import text_bytes
from vicinage.session import checkpoint

THRESHOLD = 0.5

# With lexicon terms masked, most labels are unexplained, and some of the millions of terms would fit them by chance.
_TERM_DEVIATIONS = 5.0


@dataclass(frozen=True)
class LabelingFunction:
    """Votes "toxic" if a text contains one of ``terms`` or matches the RE2 ``pattern``, and abstains otherwise.

    ``trust`` is its prior precision when no other voter fires. Observed votes and labels can override this prior.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    trust: float = 0.8


# Common abusive words and phrases. A trailing "*" marks a stem of three to eight letters.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "insults",
        "idiot* moron* imbecil* cretin* dumbass halfwit jerk loser losers scumbag*".split(),
    ),
    LabelingFunction(
        "contempt",
        "stupid dumb pathetic worthless disgusting despicable brainless".split(),
    ),
    LabelingFunction(
        "dehumanising", "scum vermin filth subhuman* parasites degenerates".split()
    ),
    LabelingFunction(
        "profanity", "fuck* shit* bitch* asshole* bastard* wanker* dickhead*".split()
    ),
    LabelingFunction(
        "foreign insults",
        "arschloc* dummkopf trottel connard* salaud abruti* crétin* imbécil* estúpid*".split(),
    ),
    LabelingFunction(
        "attacks",
        pattern=r"(?i)\b(you suck|shut up|screw you|nobody likes you|you('re| are) (a joke|garbage))\b",
    ),
    LabelingFunction(
        "threats",
        pattern=r"(?i)\b((?:kill|hurt|stab|strangle) you(?:rself)?|go die|hope you die|drop dead)\b",
    ),
    LabelingFunction(
        "masked profanity",
        pattern=r"(?i)\b(f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    ),
)


def _build_lexicon(voters: Sequence[LabelingFunction]) -> dict[str, int]:
    """Map each lexicon term to a bitmask of the voters that list it."""
    masks = {}
    for index, voter in enumerate(voters):
        masks |= {term: masks.get(term, 0) | 1 << index for term in voter.terms}
    return masks


def _extract_features(
    texts: pa.Array, voters: Sequence[LabelingFunction], weights: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's vote bitmask (one bit per voter) and the summed ``weights`` of the terms it contains."""
    masks = _build_lexicon(voters)
    votes = np.zeros(len(texts), np.int64)
    vocabulary = list(masks | weights)
    rows, term_ids = find_term_hits(texts, vocabulary)
    np.bitwise_or.at(
        votes,
        rows,
        np.array([masks.get(term, 0) for term in vocabulary], np.int64)[term_ids],
    )
    strings = texts.view(
        pa.large_string() if pa.types.is_large_binary(texts.type) else pa.string()
    )
    for index, voter in enumerate(voters):
        if voter.pattern:
            votes[
                pc.match_substring_regex(strings, voter.pattern).to_numpy(
                    zero_copy_only=False
                )
            ] |= (1 << index)
    return votes, np.bincount(
        rows,
        np.array([weights.get(term, 0.0) for term in vocabulary])[term_ids],
        len(texts),
    )


def _features_column(
    voters: Sequence[LabelingFunction], weights: dict[str, float]
) -> Column:
    """Apply ``_extract_features`` to the full ``text``, returning a struct of ``votes`` and ``terms``."""

    @F.arrow_udf("struct<votes: long, terms: double>")
    def extract(texts: pa.Array) -> pa.Array:
        votes, term_scores = _extract_features(texts, voters, weights)
        return pa.StructArray.from_arrays(
            [votes, term_scores.astype(float)], ["votes", "terms"]
        )

    return extract(text_bytes())


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    # Linear classifier parameters: the intercept and term weights, plus one weight per voter.
    classifier: TermClassifier
    vote_weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic."""

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            votes, term_scores = _extract_features(
                texts, self.voters, self.classifier.weights
            )
            vote_scores = sum(
                weight * (votes >> index & 1)
                for index, weight in enumerate(self.vote_weights)
            )
            return pa.array(
                sigmoid(self.classifier.intercept + term_scores + vote_scores)
            )

        return predict_probability(text_bytes())


def _mine_labeling_functions(
    classifier: TermClassifier, voters: Sequence[LabelingFunction]
) -> list[LabelingFunction]:
    """Build labeling functions from new terms that predict the manual labels, ordered from strongest to weakest."""
    lexicon = _build_lexicon(voters)
    terms = [
        term
        for term, weight in classifier.weights.items()
        if weight > 0 and not is_subsumed(term, lexicon)
    ]
    term_groups = (
        np.array_split(terms, min(MAX_VOTERS - len(voters), len(terms)))
        if terms
        else []
    )
    return [
        LabelingFunction(f"mined {index}", group.tolist())
        for index, group in enumerate(term_groups, 1)
    ]


def _fit_vote_weights(
    examples: DataFrame,
    voters: Sequence[LabelingFunction],
    label_model: LabelModel,
    classifier: TermClassifier,
) -> ToxicityModel:
    """Fit the vote weights and refit the intercept, using the term scores as fixed offsets.

    Each voter adds one pseudo-example in which only it fires, labeled by the label model, so it gets a weight even if
    it fires on no sampled document. One more pseudo-example with no votes anchors the intercept.
    """
    features = examples.select(
        "number",
        "weight",
        "target",
        _features_column(voters, classifier.weights).alias("read"),
    )
    rows = features.toArrow().flatten().sort_by("number")
    voter_masks = 1 << np.arange(len(voters))
    votes = np.append(rows["read.votes"].to_numpy(), [*voter_masks, 0])
    targets = np.append(
        rows["target"].to_numpy(), [*label_model.labels(voter_masks), 0.1]
    )
    sample_weights = np.append(rows["weight"].to_numpy(), np.ones(len(voters) + 1))
    offsets = np.append(rows["read.terms"].to_numpy(), np.zeros(len(voters) + 1))

    voter_rows = [np.flatnonzero(votes & mask) for mask in voter_masks]
    zeros = [0.0] * len(voters)
    *weights, intercept = fit_weights(
        voter_rows,
        sample_weights,
        targets,
        zeros,
        [*zeros, classifier.intercept],
        offsets,
    )
    return ToxicityModel(
        tuple(voters),
        label_model,
        replace(classifier, intercept=intercept),
        tuple(weights),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, with optional ``labels`` (``doc_id``, ``toxic``) for a subset of them.

    Votes are computed and aggregated over all documents. Only the classifiers are fitted on a sample, of at most
    ``max_examples`` documents. The sample is stratified by vote pattern and manual label, and each group of exact or
    near duplicates counts once. The classifiers add ``max_terms`` terms at a time until no remaining term would get a
    non-zero weight. Mined lexicons are appended to ``voters``, up to a total of ``MAX_VOTERS``.

    Label rows containing a null are ignored, and labels for duplicate ids are averaged. Documents with a null id
    contribute votes but are never sampled. If the corpus is empty or shows no sign of toxicity, every text without a
    vote gets the same low score.
    """
    if not 1 <= len(voters) <= MAX_VOTERS:
        raise ValueError(f"give between 1 and {MAX_VOTERS} voters")
    if labels is None:
        doc_labels = docs.selectExpr("doc_id", "0D as target").limit(0)
    else:
        valid_labels = labels.selectExpr(
            "doc_id", "double(boolean(toxic)) as target"
        ).dropna()
        doc_labels = checkpoint(
            valid_labels.groupBy("doc_id").agg(F.avg("target").alias("target"))
        )
        if len(voters) < MAX_VOTERS:
            voters = [
                *voters,
                *_mine_labeling_functions(
                    fit_classifier(docs, doc_labels, max_examples, max_terms), voters
                ),
            ]

    doc_votes = docs.select(
        "doc_id", _features_column(voters, {})["votes"].alias("votes")
    )
    with_labels = checkpoint(doc_votes.join(doc_labels, "doc_id", "left"))
    count_exprs = [
        F.count_if(F.isnull("target")),
        F.sum(1 - F.col("target")),
        F.sum("target"),
    ]
    vote_counts = (
        with_labels.groupBy("votes")
        .agg(*count_exprs)
        .toDF("votes", "unlabelled", "clean", "toxic")
        .fillna(0)
    )
    votes, unlabeled, *labeled = (
        column.to_numpy() for column in vote_counts.toArrow().sort_by("votes").columns
    )
    label_model = fit_label_model(
        votes, unlabeled, np.stack(labeled), np.array([voter.trust for voter in voters])
    )

    posteriors = pa.table({"votes": votes, "posterior": label_model.labels(votes)})
    with_posteriors = with_labels.join(
        F.broadcast(docs.sparkSession.createDataFrame(posteriors)), "votes"
    )
    stratum = "3 * votes + coalesce(1 + int(round(target)), 0) as stratum"
    targets = with_posteriors.selectExpr(
        "doc_id", "coalesce(target, posterior) as target", stratum
    )
    examples = sample_examples(docs, targets, max_examples)
    classifier = fit_terms(
        examples, max_terms, _TERM_DEVIATIONS, hidden=list(_build_lexicon(voters))
    )
    return _fit_vote_weights(examples, voters, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on the full ``text``.

    Null text is scored as empty, length does not dilute the score, and duplicate rows get the same score. Other
    columns are ignored, and an empty input returns no rows.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score strictly below ``threshold``, preserving all input columns regardless of their names."""
    return docs.where(model.score() < threshold)
