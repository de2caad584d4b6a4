import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import frame
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import lexical_search, queries, queries_sql
from vicinage.llm.lexical_search import NormBuckets, ranked_search

QUERIES_SCHEMA = "query_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(docs: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (row[0], Counter(terms)) for row in docs if (terms := extract_terms(row[1]))
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(t for _, counts in doc_term_counts for t in counts)
    terms_by_query, hits = defaultdict(list), []
    for query_id, text in set(query_rows):
        terms_by_query[query_id] += extract_terms(text)

    def score_document(terms: list[str], counts: Counter) -> int:
        length_norm = 75 + 25 * counts.total() * len(doc_term_counts) // total_terms
        idf = {
            t: math.floor(
                1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[t] + 1))
            )
            for t in terms
        }
        return sum(
            idf[term]
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in terms
        )

    for query_id, terms in terms_by_query.items():
        ranking = sorted(
            (-score_document(terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranking, 1)
            if neg_score
        ]
    return sort_rows(hits)


def indexed(matrix: np.ndarray, ranks: np.ndarray) -> NormBuckets:
    rows, terms = np.nonzero(matrix)
    return NormBuckets(ranks, np.bincount(rows), terms, matrix[rows, terms])


@settings(deadline=None, derandomize=True, max_examples=200)
@given(st.integers(0, 2**32), st.sampled_from([2, 10**6]), st.sampled_from([1, 3, 500]))
def test_pruning_preserves_all_hits_and_ties(seed, max_weight, k):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(max_weight + 1, size=(120, 12)) * (
        rng.random((120, 12)) < rng.random((120, 1))
    )
    matrix[rng.integers(120, size=40)] = matrix[0]
    matrix = matrix[matrix.any(axis=1)]
    ranks = rng.permutation(len(matrix))
    terms = rng.permutation(14)[: rng.integers(14)]
    weights = rng.integers(max_weight + 1, size=len(terms))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical_search, "_LEAST_BUCKET", 4)
        rows, scores = indexed(matrix, ranks).search(terms, weights, k)
    exact_scores = np.pad(matrix, [(0, 0), (0, 2)])[:, terms] @ weights
    expected = [
        row for row in np.lexsort((ranks, -exact_scores))[:k] if exact_scores[row]
    ]
    assert (rows.tolist(), scores.tolist()) == (
        expected,
        exact_scores[expected].tolist(),
    )


def test_search_skips_low_norm_buckets_and_scores_few_candidates():
    rng = np.random.default_rng(0)
    matrix = 1 + (
        rng.random((40_000, 16)) ** 3 * rng.lognormal(8, 1, (40_000, 1))
    ).astype(np.int64)
    index = indexed(matrix, np.arange(len(matrix)))
    index.search(np.arange(8), rng.integers(1, 1000, 8), 10)
    assert index.visited < len(matrix) / 20 and index.scored < index.visited / 5


def test_edge_case_documents_and_queries_match_reference(spark, any_limits):
    rng = random.Random(0)
    doc_rows = [(n, random_text(n, rng.randint(1, 80))) for n in range(150)] + [
        (n, random_text(3, 20)) for n in range(200, 270)
    ]
    doc_rows += [(300, "C++/c#_X9\x00É é"), (301, "?!"), *edge_case_documents()]
    query_rows = [(n, random_text(n, 12).upper()) for n in range(8)] + [
        (8, None),
        (9, ""),
        (10, "unheard"),
        (11, "c É x9 x9 İ"),
    ]
    query_rows += [
        query_rows[0],
        (1, "cödé text"),
        (None, random_text(906, 70)),
        (12, random_text(904, 3_000)),
    ]
    docs = with_conflicting_columns(documents(spark, doc_rows))
    queries_df = with_conflicting_columns(frame(spark, QUERIES_SCHEMA, query_rows))
    assert collect_sorted_tuples(
        ranked_search(docs.repartition(3), queries_df, 5)
    ) == reference_search(doc_rows, query_rows, 5)


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_documents_or_queries_return_no_rows(spark, rows, asked):
    assert ranked_search(
        documents(spark, rows), frame(spark, QUERIES_SCHEMA, asked), 3
    ).isEmpty()


def test_query_matches_sql(spark, data_dir):
    assert collect_sorted_tuples(
        queries.ranked_documents(spark, data_dir)
    ) == run_reference_sql(data_dir, queries_sql.RANKED_DOCUMENTS)
