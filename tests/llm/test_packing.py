import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.frames import frame, physical_plan
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from vicinage.llm import queries, recipe
from vicinage.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from vicinage.llm.tokenizing import CachedWordEncoder, pack_token_ids


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(tokenizer_path) -> CachedWordEncoder:
    return CachedWordEncoder(Path(tokenizer_path).read_text("utf-8"))


def check_fill_ratio(pieces, capacity: int) -> float:
    """Assert that every sequence is contiguous and within capacity, and return the overall fill ratio."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return sum(end_offsets.values()) / capacity / len(end_offsets)


@pytest.mark.parametrize(
    ("capacity", "sizes"),
    [(12, range(1, 13)), (40, range(15, 30)), (2048, range(1, 1500))],
)
@pytest.mark.parametrize("options", [{}, {"may_cut": False}])
def test_each_placement_minimises_the_sum_of_squares(capacity, sizes, options):
    rng = random.Random(0)
    packer = SumOfSquaresPacker(capacity, **options)
    fill_levels = Counter()

    def sum_of_squares(placement: dict) -> int:
        level_counts = Counter((fill_levels + Counter(placement)).values())
        return sum(
            count**2 for level, count in level_counts.items() if 0 < level < capacity
        )

    for size in rng.choices(sizes, k=300):
        gaps = {
            sequence: capacity - level
            for sequence, level in fill_levels.items()
            if level < capacity
        }
        candidates = [{sequence: size} for sequence, gap in gaps.items() if size <= gap]
        if packer.may_cut and not candidates:
            candidates = [
                {a: gaps[a], b: size - gaps[a]}
                for a, b in permutations(gaps, 2)
                if size <= gaps[a] + gaps[b]
            ]
        candidates.append({len(fill_levels): size})
        pieces = list(packer.place(size))
        chosen = {sequence: length for _, length, sequence, _ in pieces}
        assert chosen in candidates and sum_of_squares(chosen) == min(
            map(sum_of_squares, candidates)
        )
        assert all(offset == fill_levels[sequence] for *_, sequence, offset in pieces)
        fill_levels.update(chosen)


def test_splitting_fills_gaps_too_small_for_whole_documents():
    no_split_packer = SumOfSquaresPacker(100, may_cut=False)
    split_packer = SumOfSquaresPacker(100)
    assert (
        all(len(list(no_split_packer.place(51))) == 1 for _ in range(1000))
        and no_split_packer.sequences == 1000
    )
    assert (
        sum(length for _ in range(1000) for _, length, _, _ in split_packer.place(51))
        == 51_000
    )
    assert split_packer.sequences <= 1.02 * 510 + 2


EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\u00a0\u0301'sSΣİÉßÿñ.,!<%1",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, encode, texts):
    assert list(word_encoder.encode(pa.array(texts))) == [
        pack_token_ids(encode(text)) for text in texts
    ]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        CachedWordEncoder(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
        )


@pytest.mark.parametrize("by_word", [True, False])
def test_packed_pieces_reconstruct_every_document(
    spark, tokenizer_path, encode, by_word
):
    rows = [(n, random_text(n, n)) for n in range(150)] + edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    pieces = pack_documents(
        docs, tokenizer_path, end_id=7, capacity=128, by_word=by_word
    ).collect()
    rebuilt = []
    for piece in pieces:
        if not piece.start:
            rebuilt.append([piece.doc_id, piece.doc_tokens, b""])
        assert (piece.start * 4, piece.length * 4) == (
            len(rebuilt[-1][2]),
            len(piece.ids),
        )
        rebuilt[-1][2] += piece.ids
    expected = ((row[0], [*encode(row[1]), 7]) for row in rows)
    assert Counter(map(tuple, rebuilt)) == Counter(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )
    assert check_fill_ratio(pieces, 128) > 0.98


def test_partition_packing_is_order_independent_and_does_not_shuffle(spark):
    rows = [(n, random_text(n, 7 * n)) for n in range(80)]
    packed, packed_reversed = (
        recipe.pack(documents(spark, input_rows).coalesce(1))
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(packed) == collect_sorted_tuples(packed_reversed)
    assert "Exchange" not in physical_plan(packed)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(0, 1, [6, 7]), (0, 0, [5]), (1, 0, [8, 9])]
    rows = [
        (sequence, offset, len(ids), pack_token_ids(ids))
        for sequence, offset, ids in pieces
    ]
    sequences = assemble_sequences(
        frame(spark, "sequence_id long, offset long, length long, ids binary", rows),
        300,
        5,
    )
    assert collect_sorted_tuples(sequences) == [
        (0, 3, [0, 1], pack_token_ids([5, 6, 7, 300, 300])),
        (1, 2, [0], pack_token_ids([8, 9])),
    ]


def test_assembly_handles_duplicates_tied_offsets_and_nulls(spark):
    rows = [(0, 0, pack_token_ids([5]))] * 2 + [
        (1, 0, pack_token_ids([9])),
        (1, 0, pack_token_ids([7, 8])),
    ]
    rows += [
        (None, 0, pack_token_ids([1])),
        (0, None, pack_token_ids([1])),
        (2, 0, None),
    ]
    pieces = with_conflicting_columns(
        frame(spark, "sequence_id long, offset long, ids binary", rows)
    )
    assert collect_sorted_tuples(assemble_sequences(pieces, 0, 2)) == [
        (0, 1, [0], pack_token_ids([5])),
        (1, 3, [0, 0], pack_token_ids([7, 8, 9])),
    ]


def test_empty_table(spark):
    pieces = recipe.pack(documents(spark, []))
    assert pieces.isEmpty() and assemble_sequences(pieces, 0).isEmpty()


def test_query_packs_every_token_once_with_high_fill_ratio(spark, data_dir, encode):
    token_ids = {
        doc_id: [*encode(text), 1]
        for doc_id, text in run_reference_sql(
            data_dir, "SELECT doc_id, text FROM documents"
        )
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(
                token_ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
            )
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert check_fill_ratio(pieces, 2048) > 0.98
