import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import configured
from tests.frames import rows_shuffled
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries, queries_sql, substrings
from vicinage.llm.substrings import (
    ReferenceBlock,
    duplicate_spans,
    remove_duplicate_spans,
)
from vicinage.settings import BROADCAST_BYTES, HOT_KEY_ROWS


def reference_span_removal(rows, window_size: int) -> list[tuple]:
    tokenized_docs = [(row[0], (row[1] or "").encode().split()) for row in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(
                b" ".join(words[start : start + window_size]), doc_id
            )
    results = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window[b" ".join(words[start : start + window_size])]
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        cleaned_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), cleaned_text.decode())
        )
    return sort_rows(results)


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=30))
def test_factors_are_maximal_matches(source, text):
    matches = {
        (a, b)
        for a in range(len(text))
        for b in range(a + 1, len(text) + 1)
        if text[a:b] in source
    }
    maximal_matches = sorted(
        (a, b) for a, b in matches if not {(a - 1, b), (a, b + 1)} & matches
    )
    assert list(ReferenceBlock(list(source)).factors(list(text))) == maximal_matches


def test_finds_match_across_factor_boundary():
    # A plain greedy parse would give "abc" and "de", both too short for a window of four.
    assert list(ReferenceBlock(list("abc-bcde")).factors(list("abcde"))) == [
        (0, 3),
        (1, 5),
    ]


@pytest.mark.parametrize("min_words, block_windows", [(1, 3), (7, 4)])
def test_repetitive_texts_match_brute_force(
    spark, tight_limits, min_words, block_windows
):
    rng = random.Random(min_words)
    rows = [
        (doc_id - 20, " ".join(rng.choices("aab", k=rng.randint(0, 25))))
        for doc_id in range(60)
    ]
    cleaned = remove_duplicate_spans(
        documents(spark, rows).repartition(6), min_words, block_windows
    )
    assert collect_sorted_tuples(cleaned) == reference_span_removal(rows, min_words)


def test_duplicate_passages_and_edge_cases_match_brute_force(spark):
    shared_passage = random_text(0, 80)
    words = random_text(1, 1500).split()
    rows = [
        (n, f"{random_text(n, n)} {shared_passage}\n{random_text(-n, 30)}")
        for n in range(10, 50)
    ]
    rows += [
        (50, " ".join(words)),
        (51, "\t".join(words[:49])),
        (52, "\n".join(words[100:150])),
    ]
    rows += [
        (53, " ".join([*words[:700], "changed", *words[701:]])),
        (54, " ".join(words).upper()),
    ]
    rows += [
        (55, f"{random_text(55, 60)} " * 3),
        (56, "same " * 2000),
        (57, "same " * 50),
        (950, random_text(904, 3000)),
    ]
    rows += edge_case_documents()
    cleaned = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows)).repartition(4)
    )
    assert collect_sorted_tuples(cleaned) == reference_span_removal(rows, 50)


def test_shared_passage_yields_one_span_per_duplicate(spark):
    rows = [(n, f"start{n} {random_text(0, 60)} end{n}") for n in range(300)]
    spans = duplicate_spans(documents(spark, rows).repartition(4)).collect()
    assert sorted((span.doc_id, span.start, span.end) for span in spans) == [
        (n, 1, 61) for n in range(1, 300)
    ]
    assert all(span.source_id < span.doc_id for span in spans)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hot_key_windows_are_not_sorted_in_a_single_task(
    spark, monkeypatch, broadcast_bytes
):
    rows = [
        (n, f"{random_text(1 + n // 2, 55)} middle{n} {random_text(0, 52)}")
        for n in range(200)
    ]
    original_sort = substrings._sorted_sources
    max_group_sizes = []

    def sort_spy(windows):
        max_group_sizes.append(
            windows.groupBy("window").count().agg({"count": "max"}).first()[0]
        )
        return original_sort(windows)

    monkeypatch.setattr(substrings, "_sorted_sources", sort_spy)
    limits = {
        HOT_KEY_ROWS: 64,
        BROADCAST_BYTES: broadcast_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    }
    with configured(spark, limits):
        assert collect_sorted_tuples(
            remove_duplicate_spans(documents(spark, rows))
        ) == reference_span_removal(rows, 50)
    assert max_group_sizes == [2]


def test_unaffected_documents_are_not_shuffled_when_broadcast_is_disabled(
    spark, tight_limits
):
    rows = [(n, random_text(n, 60)) for n in range(2_000)] + [
        (2_000 + n, random_text(n, 55)) for n in range(10)
    ]
    docs = documents(spark, rows)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned = remove_duplicate_spans(docs)
        blocks = substrings._blocks(substrings._select_texts(docs), 50, 512)
        assert 20 <= rows_shuffled(cleaned) < 100 and 40 <= rows_shuffled(blocks) < 100
    assert collect_sorted_tuples(cleaned) == reference_span_removal(rows, 50)


def test_empty_table(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, data_dir):
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, data_dir)
    ) == run_reference_sql(data_dir, queries_sql.REPEATED_PASSAGES)
