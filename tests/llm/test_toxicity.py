"""The abusive texts and slang in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.frames import frame
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries, recipe
from vicinage.llm.label_model import fit_label_model
from vicinage.llm.linear import sample_examples, fit_classifier
from vicinage.llm.terms import (
    iter_indexed_terms,
    is_subsumed,
    get_stems,
    find_term_hits,
    build_inverted_index,
)
from vicinage.llm.toxicity import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def test_terms_match_words_and_stems_case_insensitively():
    texts = pa.array(
        [
            text.encode()
            for text in ["You IDIOTS,really", "", "«ÉCLAIR» idiom", "idiot idiot"]
        ]
    )
    rows, terms = find_term_hits(texts, ["idiot*", "éclair", "really", "idiot"])
    assert list(zip(rows, terms)) == [(0, 0), (0, 2), (2, 1), (3, 0), (3, 3)]
    assert (
        is_subsumed("idiots", {"idio*"})
        and is_subsumed("idiot*", {"idio*"})
        and not is_subsumed("idio*", {"idio"})
    )


def test_inverted_index_lists_each_term_once_with_all_postings(spark):
    texts = [f"{random_text(n, n)} é{random_text(n, 1)} idiots" for n in range(60)] + [
        "",
        " ",
    ]
    df = frame(
        spark,
        "number long, text binary",
        [(n, text.upper().encode()) for n, text in enumerate(texts)],
    )
    index_chunks = [
        chunk
        for batch in build_inverted_index(df, ["idio*"]).toArrow().to_batches()
        for chunk in iter_indexed_terms(batch)
    ]
    postings = [
        (terms[term_idx].as_py(), doc_id)
        for terms, doc_ids, term_indices in index_chunks
        for doc_id, term_idx in zip(doc_ids, term_indices)
    ]
    words = [
        (word, n)
        for n, text in enumerate(texts)
        for word in text.split()
        if word != "idiots"
    ]
    assert sorted(postings) == sorted(
        {(term, n) for word, n in words for term in (word, *get_stems(word))}
    )
    assert sum(len(terms) for terms, _, _ in index_chunks) == len(dict(postings))


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = [(0.01, 0.7), (0.02, 0.5), (0.05, 0.6), (0.01, 0.4), (0.2, 0.2), (0.1, 0.3)]
    lf_votes = [
        rng.random(len(y_true)) < np.where(y_true, toxic_rate, clean_rate)
        for clean_rate, toxic_rate in rates
    ]
    lf_votes.append(lf_votes[5] & (rng.random(len(y_true)) < 0.9))
    vote_masks = sum(
        votes.astype(np.int64) << lf_idx for lf_idx, votes in enumerate(lf_votes)
    )
    unique_masks, counts = np.unique(vote_masks, return_counts=True)

    model = fit_label_model(
        unique_masks, counts, np.zeros((2, len(unique_masks))), np.full(7, 0.8)
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[votes].mean() for votes in lf_votes], abs=0.02
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    single_vote_prob, correlated_votes_prob = model.posterior(
        np.array([0b0100000, 0b1100000])
    )
    assert correlated_votes_prob == pytest.approx(single_vote_prob, abs=0.02)


@pytest.mark.filterwarnings("error:the label model was still moving")
def test_label_model_converges_when_two_dependency_trees_nearly_tie():
    rng = np.random.default_rng(303)
    y_true = rng.random(300) < 0.15
    lf_votes = rng.random((20, 300)) < np.where(
        y_true, rng.random((20, 1)) / 2, rng.random((20, 1)) / 50
    )
    vote_masks = (1 << np.arange(20)) @ lf_votes
    unique_masks, counts = np.unique(vote_masks, return_counts=True)

    model = fit_label_model(
        unique_masks, counts, np.zeros((2, len(unique_masks))), np.full(20, 0.8)
    )
    assert np.mean((model.posterior(vote_masks) >= 0.5) == y_true) >= 0.95


def test_classifier_generalises_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(0)
    toxic_terms = [
        "idiots",
        "pathetic",
        "scum",
        "shut up",
        "sh*t",
        "grobnik",
        "grobnik",
    ]
    rows = [
        (
            n,
            f"{random_text(n, 30)} {' '.join(rng.sample(toxic_terms, 4 * (n % 6 == 0)))}",
        )
        for n in range(900)
    ]
    model = fit_toxicity(documents(spark, rows), max_examples=600)
    unseen_docs = documents(
        spark, [(1, f"{random_text(-1, 30)} GROBNIK!"), (2, random_text(-2, 30))]
    )
    (_, toxic_score), (_, clean_score) = collect_sorted_tuples(
        score_toxicity(unseen_docs, model)
    )
    assert toxic_score > 10 * clean_score


def reference_labels(
    votes: np.ndarray, parents: np.ndarray, prior_accuracy: float
) -> np.ndarray:
    """Compute soft labels by per-document EM. The trailing rows are synthetic: one one-hot row per labeling function."""
    num_lfs = votes.shape[1]
    is_single_vote = votes.sum(axis=1) == 1
    is_document = np.arange(len(votes)) < len(votes) - num_lfs
    posterior = prior_accuracy * votes.any(axis=1)
    for _ in range(300):
        prior = (posterior @ is_document + 0.1) / (is_document.sum() + 1)
        joint = np.outer([1 - prior, prior], np.ones(len(votes)))
        for label, mass in enumerate(
            [(1 - posterior) * is_document, posterior * is_document]
        ):
            for vote, parent in zip(votes.T, parents):
                rate = (mass @ vote + 0.1) / (mass.sum() + 0.2)
                if parent >= 0:
                    same_parent_vote = votes[:, parent, None] == votes[:, parent]
                    rate = (same_parent_vote @ (mass * vote) + rate) / (
                        same_parent_vote @ mass + 1
                    )
                joint[label] *= np.where(vote, rate, 1 - rate)
        posterior = joint[1] / joint.sum(axis=0)
    support = np.minimum(
        votes[is_single_vote & is_document].sum(axis=0),
        votes[~is_single_vote].sum(axis=0),
    )
    return np.where(
        is_single_vote,
        votes
        @ ((10 * prior_accuracy + support * posterior[-num_lfs:]) / (10 + support)),
        posterior,
    )


def reference_fit(
    features: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Fit dense logistic regression by accelerated proximal gradient descent. Return the weights, intercept last."""
    matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(penalties, 0)
    weights = lookahead = np.zeros(matrix.shape[1])
    step_size = 4 / np.linalg.norm(matrix, 2) ** 2
    for step in range(10_000):
        unthresholded = lookahead - step_size * (
            (1 / (1 + np.exp(-matrix @ lookahead - offsets)) - targets) @ matrix
            + 0.001 * lookahead
        )
        prev_weights = weights
        weights = np.sign(unthresholded) * np.maximum(
            np.abs(unthresholded) - step_size * penalties, 0
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def test_scores_match_reference_label_model_and_dense_fit(spark):
    rng = random.Random(0)
    toxic_terms = ["zwerk", "xulp", "wompf", "yarx"]
    filler = sorted(set(random_text(0, 50).split()))
    rates = dict(
        zip(toxic_terms, [(0.02, 0.7), (0.02, 0.6), (0.2, 0.5), (0, 0.5)]),
        grobnik=(0, 0.45),
        thanks=(0.9, 0),
    )
    signal_words_by_doc = (
        [word for word, rate in rates.items() if rng.random() < rate[n % 3 == 0]]
        for n in range(400)
    )
    texts = [
        [*rng.sample(filler, 8), *signal_words] for signal_words in signal_words_by_doc
    ]
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    model = fit_toxicity(
        docs,
        voters=[LabelingFunction(word, [word]) for word in toxic_terms],
        max_terms=3,
    )

    votes = np.vstack(
        [
            [[word in words for word in toxic_terms] for words in texts],
            np.eye(4, dtype=bool),
        ]
    )
    labels = reference_labels(votes, model.label_model.parents, 0.8)
    terms_by_doc = [
        {
            term
            for word in words
            if word not in toxic_terms
            for term in (word, *get_stems(word))
        }
        for words in texts
    ]
    terms = sorted(set().union(*terms_by_doc))
    targets = labels[:400]
    matrix = np.array(
        [[term in doc_terms for term in terms] for doc_terms in terms_by_doc]
    )
    variance = ((targets - (targets.sum() + 0.1) / 401) ** 2).sum() / 401
    length_deficit = np.array(
        [max(8 - len(term.rstrip("*")), 0) + 0.5 * ("*" not in term) for term in terms]
    )
    penalties = (1 + 5 * np.sqrt(variance * matrix.sum(axis=0))) * (
        1 + 0.02 * length_deficit
    )
    lasso_weights = reference_fit(matrix, targets, penalties, np.zeros(400))[:-1]
    logits = (
        matrix
        @ reference_fit(
            matrix * (lasso_weights != 0),
            targets,
            np.where(lasso_weights > 0, 0.5, penalties),
            np.zeros(400),
        )[:-1]
    )
    vote_features = np.vstack([votes, np.zeros(4)])
    *weights, intercept = reference_fit(
        vote_features,
        np.append(labels, 0.1),
        np.zeros(4),
        np.append(logits, np.zeros(5)),
    )

    scores = [row.score for row in sorted(score_toxicity(docs, model).collect())]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-logits - vote_features[:400] @ weights - intercept)), abs=0.005
    )
    assert (
        model.classifier.weights["grobnik*"] > 0 > model.classifier.weights["thanks*"]
    )


def test_each_labeling_function_flags_documents_outside_the_training_sample(
    spark, data_dir
):
    toxic_phrases = [
        "what a halfwit",
        "despicable",
        "they are vermin",
        "wanker",
        "du Trottel",
        "shut up",
        "drop dead",
        "sh*t",
    ]
    toxic_docs = documents(
        spark,
        [
            (-1 - n, f"{random_text(n, 200)} {phrase}.")
            for n, phrase in enumerate(toxic_phrases)
        ],
    )
    docs = recipe.read_table(spark, data_dir, "documents")
    # Rows with a null ID contribute votes but are never sampled as training examples.
    null_id_docs = toxic_docs.withColumn("doc_id", F.lit(None).cast("long"))
    for corpus, labels in [
        (docs.union(null_id_docs), recipe.read_table(spark, data_dir, "labels")),
        (docs, None),
    ]:
        model = fit_toxicity(corpus, labels, max_examples=300)
        assert (
            len(toxic_phrases) == len(LABELING_FUNCTIONS)
            and drop_toxic(toxic_docs, model).isEmpty()
        )


def test_rare_strata_are_fully_sampled_and_downweighted(spark):
    docs = documents(spark, [(n, random_text(n, 20)) for n in range(3_000)])
    targets = docs.selectExpr(
        "doc_id", "0D as target", "int(doc_id < 3) + int(doc_id < 300) as stratum"
    )
    sampled_df = sample_examples(docs, targets, 400)
    weights = dict(sampled_df.select("doc_id", "weight").collect())
    assert (
        350 < len(weights) <= 400
        and {0, 1, 2} <= weights.keys()
        and max(weights.values()) == 1
    )
    rare_weight_fraction = sum(
        weight for doc_id, weight in weights.items() if doc_id < 300
    ) / sum(weights.values())
    assert rare_weight_fraction == pytest.approx(0.1, abs=0.02)


def test_learns_unknown_slang_from_labels(spark):
    rng, rows = random.Random(0), []
    for n in range(1200):
        toxic_terms = {
            0: rng.sample(["idiot", "stupid", "scum"], 2),
            1: [f"zwerk{random_text(n, 1)}"],
        }.get(n % 12, [])
        rows.append((1000 + n, " ".join([random_text(n, 40), *toxic_terms])))
    # Many near-duplicates of one toxic document must not cause its benign words to score as toxic.
    rows += [
        (3000 + 12 * n, f"{n} {random_text(5, 200)} stupid scum") for n in range(150)
    ]
    labels = [
        (doc_id, int((doc_id - 1000) % 12 < 2 or doc_id >= 3000))
        for doc_id, _ in rng.sample(rows, 500)
    ]
    labels += [labels[0], (None, 1), (1002, None), (77, 1)]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*rows, (1, f"{random_text(7, 50_000)} zwerkig"), *edge_case_documents()],
        )
    )

    model = fit_toxicity(
        docs, with_conflicting_columns(frame(spark, "doc_id long, toxic int", labels))
    )
    scores = collect_sorted_tuples(score_toxicity(docs, model))
    toxic_ids = {1} | {
        doc_id for doc_id, _ in rows if (doc_id - 1000) % 12 < 2 or doc_id >= 3000
    }
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == toxic_ids
    assert dict(scores)[901] == dict(scores)[902]
    assert (
        drop_toxic(
            documents(spark, [(1, "a student of sculpture and idioms")]), model
        ).count()
        == 1
    )

    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.dtypes == docs.dtypes and filtered_docs.count() == len(
        scores
    ) - len(toxic_ids)


def test_heavily_duplicated_long_text_does_not_mask_other_toxic_documents(spark):
    rng = random.Random(0)
    toxic_terms = ["idiot", "pathetic", "vermin", "bastard", "stupid"]
    long_text = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(5_000)
    )
    rows = [
        (n, f"{random_text(n, 30)} {toxic_terms[n // 10 % 5] * (n % 10 == 0)}")
        for n in range(600)
    ]
    rows += [(n, f"{long_text} stupid {n % 2 * n}") for n in range(600, 900)]
    toxic_ids = {n for n, _ in rows if n % 10 == 0 or n >= 600}
    docs = documents(spark, rows)
    labels = [(n, int(n in toxic_ids)) for n, _ in rows if n % 7]
    model = fit_toxicity(docs, frame(spark, "doc_id long, toxic int", labels))
    assert {
        doc_id
        for doc_id, score in collect_sorted_tuples(score_toxicity(docs, model))
        if score >= 0.5
    } == toxic_ids


def test_classifier_weights_do_not_depend_on_max_terms_per_step(spark):
    slang = ["zwerk", "grobnik", "xulp", "wompf", "yarx"]
    docs = documents(
        spark,
        [(n, f"{random_text(n, 10)} {slang[n % 5] * (n < 40)}") for n in range(400)],
    )
    targets = frame(
        spark, "doc_id long, target double", [(n, float(n < 40)) for n in range(400)]
    )
    stepwise_model, single_step_model = (
        fit_classifier(docs, targets, 400, max_terms) for max_terms in (2, 2_000)
    )
    assert len(stepwise_model.weights) == len(slang)
    assert stepwise_model.weights == pytest.approx(single_step_model.weights, abs=0.1)


def test_training_deduplicates_near_duplicates_and_repeated_rows(spark):
    rows = [(n, f"{random_text(0, 3_000)} {n % 2 * n}") for n in range(60)] + [
        (60, random_text(60, 20))
    ] * 30
    targets = frame(spark, "doc_id long, target double", [(n, 0.0) for n in range(61)])
    mean = 0.1 / (2 + 1)
    assert fit_classifier(
        documents(spark, rows), targets, 10, 10
    ).intercept == pytest.approx(np.log(mean / (1 - mean)))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(n, random_text(n, 20)) for n in range(50)]]
)
def test_drops_no_rows_from_non_toxic_corpus(spark, rows):
    docs = documents(spark, rows)
    assert drop_toxic(
        docs, fit_toxicity(docs, frame(spark, "doc_id long, toxic int", []))
    ).count() == len(rows)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, data_dir)
    labels = dict(run_reference_sql(data_dir, "SELECT doc_id, toxic FROM labels"))
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores.where("held_out").collect()
        if row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.when(recipe.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_df = recipe.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(scores)
