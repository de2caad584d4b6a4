import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.frames import frame
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_documents,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import mixing, queries, recipe
from vicinage.llm.mixing import (
    Margin,
    calibrate,
    mix,
    rake,
    sampling_plan,
    tempered_margin,
)


def token_shares(plan, column: str, weight_col: str = "probability") -> dict:
    tokens = Counter()
    for row in plan:
        tokens[row[column]] += row.tokens * row[weight_col]
    return {value: count / tokens.total() for value, count in tokens.items()}


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    tokens = np.array([400.0, 100, 100, 100])
    raked_tokens = (
        tokens
        * rake([rows, columns], tokens, [np.array([60.0, 60])] * 2, start=120 / 700)[0]
    )
    assert raked_tokens == pytest.approx([40, 20, 20, 40], rel=1e-5)


def test_sampling_probabilities_match_reference_implementation(spark):
    rng = random.Random(0)
    margin_weights = [
        {"en": 0.5, "de": 0.3, "fr": 0.2},
        {"web": 0.4, "news": 0.35, "books": 0.25},
        {"1": 0.5, "2": 0.5},
    ]
    rows = [
        (
            n,
            "word " * rng.randint(1, 30),
            *(
                rng.choices(list(weights), [4, 2, 1][: len(weights)])[0]
                for weights in margin_weights
            ),
        )
        for n in range(300)
    ]
    tokens = [len(row[1].split()) for row in rows]
    token_budget, factors = 0.4 * sum(tokens), [0.4] * len(rows)
    for column, weights in 400 * list(enumerate(margin_weights, 2)):
        totals = Counter()
        for row, count, factor in zip(rows, tokens, factors):
            totals[row[column]] += count * min(factor, 1)
        factors = [
            factor * token_budget * weights[row[column]] / totals[row[column]]
            for row, factor in zip(rows, factors)
        ]

    docs = frame(spark, "doc_id long, text string, a string, b string, c string", rows)
    plan = sampling_plan(
        docs,
        [
            Margin(name, F.col(name), weights)
            for name, weights in zip("abc", margin_weights)
        ],
        0.4,
    )
    assert [row.probability for row in sorted(plan.collect())] == pytest.approx(
        np.minimum(factors, 1), abs=1e-5
    )
    assert max(factors) > 1


@pytest.mark.parametrize("max_cells", [mixing.MAX_CELLS, 1])
def test_conflicting_targets_stop_raking_early_and_warn(spark, monkeypatch, max_cells):
    docs = documents(
        spark, [(1, "word " * 100, "en", "web"), (2, "word " * 100, "de", "news")]
    )
    margin_weights = {"lang": {"en": 8, "de": 2}, "source": {"web": 3, "news": 7}}
    margins = [
        Margin(name, F.col(name), weights) for name, weights in margin_weights.items()
    ]
    monkeypatch.setattr(mixing, "MAX_CELLS", max_cells)
    monkeypatch.setattr(
        mixing, "_is_over", stop_check_spy := Mock(wraps=mixing._is_over)
    )
    with pytest.warns(UserWarning, match="cannot all be met"):
        mixture = calibrate(docs, margins, 0.5)
    assert [
        row.probability for row in sorted(mixture.plan(docs).collect())
    ] == pytest.approx([0.3, 0.7])
    assert (
        mixture.unmet == pytest.approx({"lang": 0.5, "source": 0})
        and stop_check_spy.call_count == 2
    )


def test_margin_targets_handle_undersized_missing_and_unlisted_categories():
    margin = Margin(
        "source", None, {"small": 2, "large": 1, "absent": 5, "unwanted": 0}
    )
    assert margin.targets(np.array([40.0, 10, 170, 0, 20]), 0.5) == pytest.approx(
        [20, 10, 90, 0, 0]
    )


def test_sample_of_skewed_corpus_matches_all_three_margins(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "news", "books"], [7, 2, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                rng.choices(["goal ", "word "], [1, 3])[0] * rng.randint(1, 9),
                lang,
                source,
            )
        )
    docs = documents(spark, rows)
    margins = [
        Margin("source", F.col("source"), {"web": 1, "news": 1, "books": 1}),
        Margin("lang", F.col("lang"), {"en": 1, "de": 1}),
        Margin(
            "topic",
            F.expr("if(text like 'goal%', 'sport', 'general')"),
            {"sport": 0.1, "general": 0.9},
        ),
    ]
    plan = sampling_plan(docs, margins, keep_share=0.22).toArrow().to_pandas()
    assert plan.probability.max() == 1
    assert (plan.tokens * plan.probability).sum() == pytest.approx(
        0.22 * plan.tokens.sum(), rel=1e-5
    )
    for margin in margins:
        target_shares = {
            value: weight / sum(margin.weights.values())
            for value, weight in margin.weights.items()
        }
        for weight, tolerance in [(plan.probability, 1e-5), (plan.sampled, 0.02)]:
            tokens = (plan.tokens * weight).groupby(plan[margin.name]).sum()
            assert dict(tokens / tokens.sum()) == pytest.approx(
                target_shares, abs=tolerance
            )


def test_each_source_gets_a_target_at_high_cardinality(spark):
    rows = [(n, "word " * 100, "en", f"large{n // 2}") for n in range(2_000)]
    rows += [(n, "word " * 2, "en", f"small{n}") for n in range(2_000, 6_000)]
    docs = documents(spark, [*rows, (6_000, "word " * 10, "en", None)])
    probabilities = dict(
        sampling_plan(docs, recipe.margins(docs), 0.5)
        .select("doc_id", "probability")
        .collect()
    )
    assert {probabilities[n] for n in range(2_000, 6_000)} == {1}
    assert [probabilities[n] for n in range(2_000)] == pytest.approx([0.48] * 2_000)
    assert probabilities[6_000] == pytest.approx(0.5)


def test_distributed_raking_matches_driver_raking(spark, monkeypatch, any_limits):
    word_counts = {
        "web": (60, 50),
        "news": (30, 30),
        "": (25, 20),
        "tiny": (1, 2),
        None: (10, 9),
    }
    cells = [
        (source, *cell)
        for source, counts in word_counts.items()
        for cell in zip(["en", "de"], counts)
    ]
    docs = documents(
        spark,
        [
            (n, "word " * count, lang, source)
            for n, (source, lang, count) in enumerate(cells)
        ],
    )
    margins = [
        Margin("lang", F.col("lang"), {"en": 2, "de": 3}),
        Margin("source", F.col("source")),
    ]
    expected = dict(
        sampling_plan(docs, margins, 0.3).select("doc_id", "probability").collect()
    )

    monkeypatch.setattr("vicinage.llm.mixing.MAX_CELLS", 4)
    monkeypatch.delattr("vicinage.llm.mixing.rake")
    plan = sampling_plan(docs, margins, 0.3).collect()
    assert {row.doc_id: row.probability for row in plan} == pytest.approx(expected)
    assert token_shares(plan, "lang") == pytest.approx({"en": 0.4, "de": 0.6})
    assert {row.probability for row in plan if row.source == "tiny"} == {1}


@pytest.mark.filterwarnings("ignore:the target weights")
def test_mix_matches_sampling_plan_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(n, "a b c", "en", "web") for n in range(50)] + edge_case_documents(),
        )
    )
    plan = sampling_plan(docs, recipe.margins(docs), 0.5).collect()
    assert len(plan) == 60 and all(0 <= row.probability <= 1 for row in plan)
    mixed = mix(docs.repartition(7), recipe.margins(docs), 0.5)
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted_tuples(mixed.select("doc_id", "cell")) == sort_rows(
        (row.doc_id, "cell") for row in plan if row.sampled
    )


def test_empty_table_and_empty_texts(spark):
    empty_docs = documents(spark, [])
    blank_docs = documents(spark, [(1, None), (2, "")])
    assert mix(empty_docs, recipe.margins(empty_docs), 0.5).isEmpty()
    assert {
        row.probability
        for row in sampling_plan(blank_docs, recipe.margins(blank_docs), 0.5).collect()
    } == {0.5}


def test_plan_rejects_margin_name_that_collides_with_output_column(spark):
    docs = documents(spark, [(1, "word", "en")])
    mixture = calibrate(docs, [Margin("Tokens", F.col("lang"))], 1)
    assert collect_sorted_tuples(mixture.sample(docs)) == collect_sorted_tuples(docs)
    with pytest.raises(ValueError, match="name of its own"):
        mixture.plan(docs)


def test_tempered_topic_margin_is_consistent_with_parent_language_margin(spark):
    cells = [
        ("en", "a", 900),
        ("en", "b", 100),
        ("en", None, 100),
        ("de", "c", 400),
        ("de", "d", 100),
    ]
    docs = documents(
        spark,
        [
            (n, "word " * word_count, lang, topic)
            for n, (lang, topic, word_count) in enumerate(cells)
        ],
    )
    languages = Margin("lang", F.col("lang"), {"en": 1, "de": 1})
    topics = tempered_margin(
        docs,
        Margin("topic", F.col("source"), dict.fromkeys("abcde", 1)),
        languages,
        0.15,
    )
    assert topics.weights == pytest.approx(
        {"a": 78.75, "b": 26.25, "c": 80, "d": 40, "e": 0}
    )
    assert max(calibrate(docs, [topics, languages], 0.15).unmet.values()) < 1e-7


@pytest.mark.filterwarnings("error:the target weights")
def test_query_meets_recipe_targets(spark, data_dir):
    plan = queries.source_mix(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(recipe.tokenizer_path())
    texts = dict(
        run_reference_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    assert all(
        row.tokens
        == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False)) + 1
        for row in plan
    )
    assert (
        max(token_shares(plan, "topic").values()) < 0.3 and plan[0].unmet_share < 1e-4
    )
    assert token_shares(plan, "lang") == pytest.approx(
        recipe.LANGUAGE_WEIGHTS, abs=1e-4
    )
    assert list(token_shares(plan, "source").values()) == pytest.approx(
        [0.05] * 20, abs=1e-4
    )
