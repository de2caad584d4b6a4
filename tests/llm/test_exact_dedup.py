import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.frames import physical_plan
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_documents,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries, queries_sql
from vicinage.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
)

ROWS = [(n, "same" if n % 3 == 0 else f"text {n % 150}") for n in range(400)] + [
    (400, "Same"),
    (401, "same "),
]
ROWS += edge_case_documents()


def group_ids_by_text(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return groups


def expected_keep_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("heavy_share", [1e-4, 0.1, 1])
def test_groups_are_independent_of_heavy_hitter_threshold(spark, heavy_share):
    groups_df = exact_duplicate_groups(
        with_conflicting_columns(documents(spark, ROWS)).repartition(5), heavy_share
    )
    assert collect_sorted_tuples(groups_df) == sort_rows(
        (
            doc_id,
            expected_keep_id(ids),
            len(ids),
            doc_id == expected_keep_id(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in group_ids_by_text(ROWS).items()
        for doc_id in ids
    )
    assert "Python" not in physical_plan(groups_df)


def test_finds_all_heavy_hitters_with_few_counters(spark):
    skewed_key = F.expr(
        "case when id % 3 = 0 then -1 when id % 17 = 1 then -2 when id % 97 = 2 then -3 else id end"
    )
    digests_df = spark.range(0, 60_000, 1, 7).select(
        F.col("id").alias("doc_id"), skewed_key.cast("string").alias("digest")
    )
    counts = Counter(digests_df.toArrow()["digest"].to_pylist())
    heavy_hitters_df = find_heavy_hitters(digests_df, 60_000, heavy_share=0.02)
    assert collect_sorted_tuples(heavy_hitters_df) == [
        ("-1", 59_997, counts["-1"]),
        ("-2", 59_977, counts["-2"]),
    ]


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs, heavy_share=0.1)
    assert deduped_df.dtypes == docs.dtypes
    actual = sort_rows(
        (row.doc_id, row.text or "", row.digest) for row in deduped_df.collect()
    )
    assert actual == sort_rows(
        (expected_keep_id(ids), text, "digest")
        for text, ids in group_ids_by_text(ROWS).items()
    )


def test_empty_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        groups_df = exact_duplicate_groups(
            documents(spark, [(1, "a"), (2, "a")]).repartition(9)
        )
        assert collect_sorted_tuples(groups_df.drop("digest")) == [
            (1, 2, 2, False),
            (2, 2, 2, True),
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_empty_table(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, data_dir):
    assert collect_sorted_tuples(
        queries.exact_copies(spark, data_dir)
    ) == run_reference_sql(data_dir, queries_sql.EXACT_COPIES)
