"""A generative label model that estimates the probability of a latent label from noisy voters (labelling functions).

Each voter fires or abstains, at a rate that depends on the label and on one other voter. These dependencies form the
maximum mutual information tree (Chow and Liu, 1968), so correlated voters are not double-counted. The rates and the
tree are estimated by expectation maximisation (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016).

The model needs only the document count for each combination of votes. There are at most ``2 ** MAX_VOTERS``
combinations, regardless of corpus size.
"""

import warnings
from dataclasses import dataclass, replace

import numpy as np

MAX_VOTERS = 20

_SMOOTHING = 0.1
_TOLERANCE = 1e-5
_MAX_STEPS = 10_000

# Weight of a voter's prior accuracy, as an equivalent number of labelled documents on which only that voter fires.
_PRIOR_PSEUDOCOUNT = 10

# Smoothing can make EM oscillate between near-equal trees, so a tree is frozen once EM switches to it this many times.
_MAX_ROUNDS = 3

# Candidate caps on the total weight of the unlabelled documents, relative to the labelled ones.
_UNLABELLED_WEIGHTS = (1, 1 / 4, 1 / 16, 1 / 64)


def _bits(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return np.stack(
        [(votes >> voter & 1).astype(np.uint8) for voter in range(num_voters)], axis=1
    )


def _pair_counts(bits: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return weighted pairwise counts, indexed by (label, voter, other voter, vote, other vote)."""
    both_fired = np.zeros((2, bits.shape[1], bits.shape[1]))
    for start in range(0, len(bits), 1 << 16):
        chunk = slice(start, start + (1 << 16))
        both_fired += (bits[chunk].T * label_weights[:, None, chunk]) @ bits[chunk]
    fired = np.diagonal(both_fired, axis1=1, axis2=2)
    a_fired = fired[:, :, None]
    b_fired = fired[:, None, :]
    total = label_weights.sum(axis=1)[:, None, None]
    counts = np.array(
        [
            [total - a_fired - b_fired + both_fired, b_fired - both_fired],
            [a_fired - both_fired, both_fired],
        ]
    )
    return np.maximum(counts, 0).transpose(2, 3, 4, 0, 1)


def _dependency_tree(counts: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the Chow-Liu tree, or -1 where the gain does not exceed the BIC penalty."""
    counts = counts + 1e-12
    total = counts.sum(axis=(3, 4), keepdims=True)
    expected_counts = (
        counts.sum(axis=4, keepdims=True) * counts.sum(axis=3, keepdims=True) / total
    )
    gain = (counts * np.log(counts / expected_counts)).sum(axis=(0, 3, 4)) - np.log(
        total[:, 0, 0].sum() + 2
    )
    parents = np.full(len(gain), -1)
    in_tree = np.arange(len(gain)) == 0
    while not in_tree.all():
        voter, parent = np.unravel_index(
            np.where(np.outer(~in_tree, in_tree), gain, -np.inf).argmax(), gain.shape
        )
        parents[voter], in_tree[voter] = parent if gain[voter, parent] > 0 else -1, True
    return parents


@dataclass(frozen=True, eq=False)
class LabelModel:
    # The fraction of documents with label 1.
    prior: float
    # Each voter's parent in the dependency tree, or -1 if it has none.
    parents: np.ndarray
    # The probability that a voter fires, indexed by (label, voter, parent's vote).
    rates: np.ndarray
    # The probability of label 1 given that a voter fires.
    accuracies: np.ndarray
    # The pairwise correlation between voters that the label does not explain.
    correlations: np.ndarray
    # The probability of label 1 given that a voter is the only one to fire; see ``_single_vote_accuracies``.
    lone_accuracies: np.ndarray | None = None
    # False if EM reached the iteration limit without converging.
    converged: bool = True

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each vote combination, encoded as a bitmask with one bit per voter."""
        bits = _bits(votes, len(self.parents))
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            clean_rates, toxic_rates = self.rates[:, voter]
            log_likelihood_ratios = np.log(
                [(1 - toxic_rates) / (1 - clean_rates), toxic_rates / clean_rates]
            )
            log_odds += log_likelihood_ratios[
                bits[:, voter], bits[:, parent] if parent >= 0 else 0
            ]
        return np.exp(-np.logaddexp(0, -log_odds))

    def labels(self, votes: np.ndarray) -> np.ndarray:
        """Return soft training labels: the ``posterior``, or the single-vote accuracy where only one voter fires."""
        voter = _bits(votes, len(self.parents)).argmax(axis=1)
        return np.where(
            np.bitwise_count(votes) == 1,
            self.lone_accuracies[voter],
            self.posterior(votes),
        )


def _estimate_parameters(
    bits: np.ndarray, label_weights: np.ndarray, parents: np.ndarray | None
) -> LabelModel:
    """Run the M-step on each vote combination's per-label weights. Also learn the tree if ``parents`` is None."""
    counts = _pair_counts(bits, label_weights)
    voters = np.arange(bits.shape[1])
    totals = label_weights.sum(axis=1, keepdims=True)
    fired = counts[:, voters, voters, 1, 1]
    marginal_rates = (fired + _SMOOTHING) / (totals + 2 * _SMOOTHING)

    if parents is None:
        parents = _dependency_tree(counts)
    joint_counts = np.where(parents[:, None, None] >= 0, counts[:, voters, parents], 0)
    rates = (joint_counts[:, :, 1] + marginal_rates[:, :, None]) / (
        joint_counts.sum(axis=2) + 1
    )

    covariance = (
        counts[..., 1, 1]
        - fired[:, :, None] * fired[:, None, :] / (totals[:, :, None] + 1e-12)
    ).sum(axis=0)
    std = np.sqrt(np.maximum(np.diagonal(covariance), 1e-9))
    return LabelModel(
        prior=float((totals[1, 0] + _SMOOTHING) / (totals.sum() + 10 * _SMOOTHING)),
        parents=parents,
        rates=rates.clip(1e-12, 1 - 1e-12),
        accuracies=(fired[1] + _SMOOTHING) / (fired.sum(axis=0) + 2 * _SMOOTHING),
        correlations=covariance / np.outer(std, std),
    )


def _run_em(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    labelled: np.ndarray,
    prior_accuracies: np.ndarray,
) -> LabelModel:
    """Alternate between estimating the model and the posteriors until the posteriors converge."""
    bits = _bits(votes, len(prior_accuracies))
    posterior = np.zeros(len(votes))
    for voter, accuracy in enumerate(prior_accuracies):
        posterior = np.maximum(posterior, accuracy * bits[:, voter])
    tree_history, frozen_tree = [], None
    for _ in range(_MAX_STEPS):
        model = _estimate_parameters(
            bits,
            labelled + unlabelled * np.stack([1 - posterior, posterior]),
            frozen_tree,
        )
        if (tree := model.parents.tolist()) not in tree_history[-1:]:
            tree_history.append(tree)
        if tree_history.count(tree) >= _MAX_ROUNDS:
            frozen_tree = model.parents
        previous = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous) @ unlabelled <= _TOLERANCE * unlabelled.sum():
            return model
    warnings.warn(
        f"the label model was still moving after {_MAX_STEPS} steps", stacklevel=3
    )
    return replace(model, converged=False)


def _single_vote_accuracies(
    model: LabelModel,
    votes: np.ndarray,
    unlabelled: np.ndarray,
    labelled: np.ndarray,
    prior_accuracies: np.ndarray,
) -> np.ndarray:
    """Estimate each voter's accuracy when no other voter fires, combining its prior, the labels and the model.

    The model treats a single vote as a false positive because the other voters abstain, though that voter may be the
    only one to cover that kind of abuse. The model's weight is therefore capped by how often the voter fires alone and
    by how often it fires with others.
    """
    bits = _bits(votes, len(prior_accuracies))
    is_single_vote = np.bitwise_count(votes) == 1
    clean_counts, toxic_counts = (labelled * is_single_vote) @ bits
    model_weight = np.minimum(
        (unlabelled * is_single_vote) @ bits,
        ((unlabelled + labelled.sum(axis=0)) * ~is_single_vote) @ bits,
    )
    expected_correct = (
        _PRIOR_PSEUDOCOUNT * prior_accuracies
        + toxic_counts
        + model_weight * model.posterior(1 << np.arange(len(prior_accuracies)))
    )
    return expected_correct / (
        _PRIOR_PSEUDOCOUNT + clean_counts + toxic_counts + model_weight
    )


def fit_label_model(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    labelled: np.ndarray,
    prior_accuracies: np.ndarray,
) -> LabelModel:
    """Fit the model to combinations of ``votes``, given their ``unlabelled`` and ``labelled`` document counts.

    ``labelled`` has one row for label 0 and one for label 1, and may be all zero. ``prior_accuracies`` is an initial
    estimate of each voter's accuracy.

    Votes alone cannot distinguish a noisy voter from the only one that covers some language. Labels can, but a large
    unlabelled corpus would outweigh them. The unlabelled documents therefore get the largest candidate weight whose
    log loss on the labelled documents is close to the minimum (Nigam et al., "Text Classification from Labeled and
    Unlabeled Documents using EM", 2000).
    """
    scales = {
        min(1, weight * labelled.sum() / max(unlabelled.sum(), 1)) or 1
        for weight in _UNLABELLED_WEIGHTS
    }
    models = [
        _run_em(votes, scale * unlabelled, labelled, prior_accuracies)
        for scale in sorted(scales, reverse=True)
    ]
    posteriors = (model.posterior(votes) for model in models)
    losses = [
        -(labelled * np.log(np.stack([1 - posterior, posterior]) + 1e-4)).sum()
        for posterior in posteriors
    ]
    model = next(
        model for model, loss in zip(models, losses) if loss <= min(losses) + 2
    )
    return replace(
        model,
        lone_accuracies=_single_vote_accuracies(
            model, votes, unlabelled, labelled, prior_accuracies
        ),
    )
