import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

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
from tests.llm.test_components import reference_components
from vicinage.llm import queries
from vicinage.llm.simhash import (
    hamming_ball_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    ]
    group_ids = {}
    for group in reference_components(
        edges + [(value, value) for value in fingerprints]
    ):
        doc_ids = [
            row[0]
            for row, value in zip(rows, fingerprints)
            if value in group and row[0] is not None
        ]
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [(row[0], value, group_ids[value]) for row, value in zip(rows, fingerprints)]


def chained_near_duplicates() -> list[tuple]:
    """Build documents that each differ from the previous one by one word, so that groups form transitively."""
    words, rows = random_text(1, 600).split(), []
    for step in range(40):
        words[step * 13] = f"edit{step}"
        rows.append((100 - step, " ".join(words)))
    return rows


ROWS = [
    *chained_near_duplicates(),
    (1, "one"),
    (2, "ONE\n"),
    (3, "two words"),
    (4, "a b a b a b"),
    *edge_case_documents(),
]
ROWS += [(200 + n, "a third of the rows are this text") for n in range(25)]


def test_groups_match_brute_force(spark, any_limits):
    actual = collect_sorted_tuples(
        near_duplicate_groups(with_conflicting_columns(documents(spark, ROWS)))
    )
    expected = reference_groups(ROWS)
    assert sort_rows(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == sort_rows(expected)
    assert (
        len({value for _, value, _ in expected})
        > len({group for *_, group in expected}) + 3
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_hamming_ball_edges_yield_same_components_as_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [0, 1, 5, 9, 17, 23, 31, 32, 40, 47, 55, 62, 63]
    bases = [rng.getrandbits(64) for _ in range(12)]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for base in bases * 5
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = hamming_ball_edges(
        frame(spark, "fingerprint long", signed_rows), max_distance
    )
    edges = [(a % 2**64, b % 2**64) for a, b in collect_sorted_tuples(edges_df)]
    assert len(edges) == len(set(edges)) and all(
        (a ^ b).bit_count() <= max_distance for a, b in edges
    )
    assert reference_components(edges) == reference_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )


def test_deduplication_keeps_lowest_doc_id_per_group(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (doc_id, "fingerprint")
        for doc_id, _, group in reference_groups(ROWS)
        if doc_id == group
    ]
    assert collect_sorted_tuples(
        deduplicated.select("doc_id", "fingerprint")
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_groups(
        run_reference_sql(data_dir, "SELECT doc_id, text FROM documents")
    )
    expected_hex = sort_rows(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
    assert collect_sorted_tuples(queries.near_copies(spark, data_dir)) == expected_hex
