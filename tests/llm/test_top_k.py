import math
import random

import pytest

from tests.frames import frame, physical_plan
from tests.llm.corpora import (
    sort_rows,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries, queries_sql
from vicinage.llm.top_k import quantize, top_k

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"


def reference_top_k(
    query_rows, candidate_rows, k: int, exclude_self: bool
) -> list[tuple]:
    hits = []
    for query_id, terms, weights in query_rows:
        query_weights, scores = dict(zip(terms, weights)), []
        for candidate_id, *entries in candidate_rows:
            score = sum(
                query_weights.get(term, 0) * weight for term, weight in zip(*entries)
            )
            if candidate_id != query_id or not exclude_self:
                scores.append((-max(min(score, 2**63 - 1), -(2**63)), candidate_id))
        hits += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(hits)


@pytest.mark.parametrize(
    "scale, k, exclude_self", [(1, 5, True), (10**6, 500, False), (10**12, 3, True)]
)
def test_matches_brute_force_with_ties_and_large_weights(spark, scale, k, exclude_self):
    rng, rows = random.Random(k), [(-1, [], [])]
    for vec_id in range(300):
        terms = [
            *rng.sample(range(3), rng.randint(0, 3)),
            *rng.sample(range(10, 60), 3),
        ]
        rows.append((vec_id, terms, [scale * rng.randint(-2, 2) for _ in terms]))
    edge_cases = [rows[5], (None, [0], [9]), (400, None, None)]
    query_df, candidate_df = (
        with_conflicting_columns(frame(spark, SPARSE_SCHEMA, input_rows + edge_cases))
        for input_rows in (rows[:20], rows)
    )
    hits = top_k(
        query_df, candidate_df, k, exclude_self, block_rows=16 if exclude_self else 1000
    )
    assert collect_sorted_tuples(hits) == reference_top_k(
        rows[:20], rows, k, exclude_self
    )
    assert "Cartesian" not in physical_plan(hits) and "Broadcast" not in physical_plan(
        hits
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, 0.001, -0.001],
        [],
        [3e38],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    embeddings = with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<float>", enumerate(vectors))
    )
    expected = [(0, [0, 2], [128, -1]), (1, [], []), (2, [0], [2**63 - 1])]
    assert (
        collect_sorted_tuples(quantize(embeddings, "vec_id", "embedding", 256))
        == expected
    )


def test_empty_queries_or_candidates(spark):
    single_row_df = frame(spark, SPARSE_SCHEMA, [(1, [0], [1])])
    empty_df = frame(spark, SPARSE_SCHEMA, [])
    assert (
        top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k(empty_df, single_row_df, 3).isEmpty()
        and top_k(single_row_df, single_row_df, 3, True).isEmpty()
    )


def test_query_matches_sql(spark, data_dir):
    assert collect_sorted_tuples(
        queries.top_inner_products(spark, data_dir)
    ) == run_reference_sql(data_dir, queries_sql.TOP_INNER_PRODUCTS)
