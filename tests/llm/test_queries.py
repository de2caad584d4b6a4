"""Test the queries on edge-case and empty tables. The PII and toxic text samples are synthetic."""

import hashlib
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.frames import frame
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from vicinage.llm import queries

pytestmark = pytest.mark.filterwarnings("ignore:the target weights")

DOCS = [
    *edge_case_documents(),
    (1, "ask kim@example.org"),
    (1, "ask kim@example.org"),
    (None, "192.0.2.1 you idiot"),
]
PAGES = [
    (1, "http://a.org/", "<p>"),
    (1, "http://a.org/", "<p>"),
    (2, None, None),
    (3, "", ""),
    (4, "b", "<p>"),
]
VECTORS = [
    (0, [0.5] * 64),
    (1, [0.5] * 64),
    (2, [-1.0] * 64),
    (3, None),
    (4, [math.nan] * 64),
    (50, [None] * 64),
]
TABLES = {
    "documents": (DOCUMENTS_SCHEMA, DOCS),
    "labels": ("doc_id long, toxic int", [(901, 0), (None, 1), (906, None), (77, 1)]),
    "pages": ("page_id long, url string, html string", PAGES),
    "benchmark": (
        "item_id long, text string",
        [(1, random_text(907, 9)), (2, None), (3, "")],
    ),
    "embeddings": ("vec_id long, embedding array<float>", VECTORS),
}

PER_ROW_QUERIES = "personal_data toxicity_scores exact_copies near_copies repeated_passages source_mix".split()
PACKING_QUERIES = ["packed_sequences", "best_fit_sequences"]
OTHER_QUERIES = "url_verdicts archive_round_trip top_inner_products ranked_documents embedding_clusters".split()


def run_all_queries(spark, data_dir, tables: dict) -> dict[str, list]:
    for name, (schema, rows) in tables.items():
        with_conflicting_columns(frame(spark, schema, rows)).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    names = PER_ROW_QUERIES + PACKING_QUERIES + OTHER_QUERIES
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                names,
                pool.map(
                    lambda name: getattr(queries, name)(spark, str(data_dir)).collect(),
                    names,
                ),
            )
        )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    return run_all_queries(spark, tmp_path_factory.mktemp("odd"), TABLES)


@pytest.mark.parametrize("name", PER_ROW_QUERIES + PACKING_QUERIES)
def test_queries_preserve_document_count_per_id(results, name):
    doc_counts = Counter(
        row.doc_id for row in results[name] if name in PER_ROW_QUERIES or row.start == 0
    )
    assert doc_counts == Counter(row[0] for row in DOCS)


def test_pii_spans_match_source_rows_with_null_and_duplicate_ids(results):
    rows = results["personal_data"]
    actual = Counter(
        (row.doc_id, row.n_email, row.n_ip, row.spans) for row in rows if row.spans
    )
    assert actual == {(1, 1, 0, "email:4:19"): 2, (None, 0, 1, "ip:0:9"): 1}
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        and row.n_card == 0
        for row in rows
    )


def test_document_with_null_id_is_scored_and_not_held_out(results):
    rows = results["toxicity_scores"]
    assert [(row.doc_id, row.held_out) for row in rows if row.predicted] == [
        (None, False)
    ]
    assert all(row.converged and row.held_out is not None for row in rows)


def test_edge_case_pages_benchmark_items_and_embeddings(results):
    assert Counter(
        (row.page_id, row.rule) for row in results["url_verdicts"] if row.host
    ) == {(1, "org/"): 2}
    assert {row.page_id: row.refers_to for row in results["archive_round_trip"]} == {
        1: None,
        2: None,
        3: 2,
        4: 1,
    }
    assert sorted(row[:3] for row in results["top_inner_products"]) == [
        (0, 1, 1),
        (0, 2, 2),
    ]
    assert {row.item_id for row in results["ranked_documents"]} == {1}
    assert sorted(
        (row.vec_id, row.distance) for row in results["embedding_clusters"]
    ) == [(0, 0), (1, 0), (2, 0)]


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    assert not any(
        run_all_queries(
            spark,
            tmp_path,
            {name: (schema, []) for name, (schema, _) in TABLES.items()},
        ).values()
    )
