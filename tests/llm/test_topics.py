import random
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm.topics import fit_topics, word_buckets


def test_separates_synthetic_topics_regardless_of_partitioning(spark):
    rng = random.Random(0)
    common_words = random_text(0, 300).split()
    vocabularies = [
        [f"{name}{word}" for word in random_text(1, 60).split()]
        for name in ("sport", "law", "food")
    ]
    rows = [
        (
            n,
            " ".join(
                rng.choices(common_words, k=40) + rng.choices(vocabularies[n % 3], k=15)
            ),
        )
        for n in range(600)
    ]
    duplicates = [(1_000 + n, rows[0][1].upper()) for n in range(300)]
    docs = with_conflicting_columns(
        documents(spark, rows + duplicates + edge_case_documents())
    )
    model = fit_topics(docs, word_buckets(), 8)
    assignments = dict(docs.select("doc_id", model.topic(word_buckets())).collect())

    contingency = Counter((assignments[n], n % 3) for n, _ in rows)
    assert sum(
        max(contingency[topic, label] for label in range(3)) for topic in range(8)
    ) >= 0.98 * len(rows)
    assert {assignments[n] for n, _ in duplicates} == {assignments[0]}
    assert [assignments[n] for n in (901, 902, 903)] == [None] * 3 and assignments[
        904
    ] in range(8)
    assert np.array_equal(
        model.affinities, fit_topics(docs.repartition(7), word_buckets(), 8).affinities
    )


def test_word_buckets_ignore_case_punctuation_order_duplicates_and_suffixes(spark):
    texts = [
        "a bc évaluation",
        "\n\tévaluations (BC), a a!",
        "a b c évaluation",
        None,
        "?",
    ]
    buckets = dict(
        documents(spark, list(enumerate(texts)))
        .coalesce(1)
        .select("doc_id", word_buckets())
        .collect()
    )
    assert buckets[0] == buckets[1] and [len(buckets[n]) for n in range(5)] == [
        6,
        6,
        8,
        0,
        0,
    ]


def test_corpus_without_words_has_one_topic(spark):
    model = fit_topics(documents(spark, [(1, None), (2, "?!")]), word_buckets(), 5)
    assert collect_sorted_tuples(
        documents(spark, [(1, "any word")]).select(model.topic(word_buckets()))
    ) == [(0,)]
