import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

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
from vicinage.llm import queries, recipe
from vicinage.llm.best_fit import (
    PieceInventory,
    tokenize_and_split,
    place_pieces,
    plan_sequences,
)
from vicinage.llm.packing import assemble_sequences
from vicinage.llm.tokenizing import pack_token_ids


def reference_pieces(rows: list[tuple], end_id: int, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(recipe.tokenizer_path())
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        chunks = (
            token_ids[start : start + capacity]
            for start in range(0, len(token_ids), capacity)
        )
        pieces += [
            (doc_id, i, i * capacity, len(chunk), pack_token_ids(chunk))
            for i, chunk in enumerate(chunks)
        ]
    return sort_rows(pieces)


def check_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that sequences have consecutive IDs and no gaps or overflow."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return list(end_offsets.values())


def count_planned_sequences(counts: dict[int, int], capacity: int) -> int:
    return sum(pattern.sequences for pattern in plan_sequences(counts, capacity))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(1, 12), max_size=14), st.lists(st.integers(0, 30), max_size=6)
)
def test_inventory_finds_complement_iff_one_remains(lengths, gaps):
    remaining, inventory = Counter(lengths), PieceInventory(Counter(lengths), 30)
    for gap in gaps:
        sizes = [
            size
            for size in range(4)
            if gap in map(sum, combinations(remaining.elements(), size))
        ]
        complement = inventory.take_complement(gap)
        assert (complement is None) == (not sizes)
        if sizes:
            assert (sum(complement), len(complement)) == (gap, sizes[0]) and Counter(
                complement
            ) <= remaining
            remaining -= Counter(complement)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 3, 7, 10**12])))
def test_plan_packs_each_piece_once_with_bounded_pattern_count(counts):
    patterns = plan_sequences(counts, 40)
    packed_counts = Counter()
    for gap, lengths, num_sequences in patterns:
        assert 0 <= gap == 40 - sum(lengths.elements()) < 40 and num_sequences > 0
        packed_counts += Counter(
            {length: count * num_sequences for length, count in lengths.items()}
        )
    assert packed_counts == counts and len(patterns) <= 6 * len(counts)


def test_exact_complements_outperform_plain_best_fit():
    # Plain best fit would pair the 40-token pieces and need 1,167 sequences.
    assert count_planned_sequences({40: 1_000, 30: 2_000}, 100) == 1_000


def test_short_pieces_fill_gaps_before_starting_new_sequences():
    assert count_planned_sequences({60: 1_000, 25: 1_000}, 100) == 1_000


def test_large_corpus_sequence_count_is_near_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    counts = {
        length: count * 1_000_003 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_planned_sequences(counts, 2048)
        <= 1.0001 * 1_000_003 * lengths.sum() / 2048
    )


def test_edge_case_packing_is_independent_of_partitioning(
    spark, monkeypatch, any_limits
):
    monkeypatch.setattr("vicinage.llm.best_fit._PIECES_PER_PART", 20)
    rows = (
        [(n, random_text(n, n)) for n in range(120)]
        + [(n, "the same") for n in range(200, 270)]
        + edge_case_documents()
    )
    docs = with_conflicting_columns(documents(spark, rows))
    pieces_df = tokenize_and_split(
        docs, recipe.tokenizer_path(), end_id=7, capacity=128, by_word=True
    ).checkpoint()
    packed_df = place_pieces(pieces_df, 128)
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == reference_pieces(rows, 7, 128)
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        place_pieces(pieces_df.repartition(5), 128)
    )
    token_counts = [
        row.tokens
        for row in assemble_sequences(packed_df, 0, 128).select("tokens").collect()
    ]
    assert sorted(token_counts) == sorted(
        check_sequence_lengths(packed_df.collect(), 128)
    )


def test_preserves_extra_columns(spark):
    schema = (
        "length int, first string, number map<string, int>, hash int, offset string"
    )
    pieces_df = with_conflicting_columns(
        frame(spark, schema, [(3, "a", {"b": 1}), (3, "a", {"b": 1}), (4,)])
    )
    packed_df = place_pieces(pieces_df, 10)
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_tuples(pieces_df.drop("offset"))
    assert check_sequence_lengths(packed_df.collect(), 10) == [10]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(frame(spark, "length long", [(None,), (0,), (11,), (10,)]), 10)


def test_empty_table(spark):
    assert place_pieces(
        tokenize_and_split(documents(spark, []), recipe.tokenizer_path(), 0)
    ).isEmpty()


def test_query_packs_each_token_once_in_minimum_sequences(spark, data_dir):
    result_df = queries.best_fit_sequences(spark, data_dir)
    expected = reference_pieces(
        run_reference_sql(data_dir, "SELECT doc_id, text FROM documents"), 0, 2048
    )
    assert collect_sorted_tuples(result_df.drop("sequence_id", "offset")) == sort_rows(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    token_counts = check_sequence_lengths(result_df.collect(), 2048)
    assert len(token_counts) == math.ceil(sum(token_counts) / 2048)
