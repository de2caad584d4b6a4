"""Vectorized term extraction. A text's terms are its lowercased words and their stems, written as ``idio*``.

Stems are plain word prefixes, so they match inflections and compounds in any language.
"""

import string
import zlib
from collections.abc import Container, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.llm.texts import ddl_to_arrow_schema, batch_of, split_batches, text_slices

STEM_LENGTHS = range(3, 9)

_TEXT_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = "part int, words string, sizes array<int>, holders array<int>"
_INDEX_PARTS, _INDEX_STEP_BYTES = 2_048, 1 << 17

NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


def get_stems(word: str) -> list[str]:
    return [
        f"{word[:stem_length]}*"
        for stem_length in STEM_LENGTHS
        if stem_length <= len(word)
    ]


def is_subsumed(term: str, other_terms: Container[str]) -> bool:
    """Return whether every text containing ``term`` must also contain one of ``other_terms``."""
    return term in other_terms or any(
        stem in other_terms for stem in get_stems(term.removesuffix("*"))
    )


def _tokenize(
    texts: pa.Array, excluded_terms: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize UTF-8 texts into a word dictionary plus the row index and dictionary index of each occurrence.

    An empty string is a placeholder for no word. Words matching any of ``excluded_terms`` are replaced with it.
    """
    normalized = [
        text.as_py().translate(NORMALIZATION_TABLE).decode(errors="replace")
        for text in texts
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))
    encoded = pc.list_flatten(tokens).dictionary_encode()
    words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _UNICODE_PUNCTUATION).cast(
        pa.string()
    )
    for form in _iter_term_forms(words) if excluded_terms else ():
        words = pc.if_else(pc.is_in(form, pa.array(excluded_terms)), "", words)
    return words, pc.list_parent_indices(tokens).to_numpy(), encoded.indices.to_numpy()


def _iter_term_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)


def _distinct_hits(
    rows: np.ndarray, word_ids: np.ndarray, word_to_term: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, term id) pairs. ``word_to_term`` maps each word id to a term id or null."""
    term_ids = word_to_term.fill_null(-1).to_numpy()[word_ids]
    is_match = term_ids >= 0
    pairs = np.sort(rows[is_match] << 32 | term_ids[is_match])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def find_term_hits(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Match texts against a vocabulary, returning the row index and vocabulary index of each hit, sorted by row."""
    vocab_array = pa.array(vocabulary, pa.string())
    hits = [np.empty((2, 0), np.int64)]
    for row_slice in text_slices(texts, _TEXT_BATCH_BYTES):
        words, rows, word_ids = _tokenize(texts[row_slice])
        for form in _iter_term_forms(words):
            if (word_to_term := pc.index_in(form, vocab_array)).null_count < len(
                word_to_term
            ):
                hit_rows, term_ids = _distinct_hits(rows, word_ids, word_to_term)
                hits.append(np.stack([hit_rows + row_slice.start, term_ids]))
    hit_rows, term_ids = np.concatenate(hits, axis=1)
    order = np.lexsort((term_ids, hit_rows))
    return hit_rows[order], term_ids[order]


def build_inverted_index(
    texts: DataFrame, excluded_terms: Sequence[str] = ()
) -> DataFrame:
    """Build an inverted word index over a bounded sample of rows with ``number`` and ``text`` columns.

    Words are partitioned by prefix, so each index row has the complete posting lists for its terms; see
    ``iter_indexed_terms``.
    """
    schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, rows, word_ids = _tokenize(batch["text"], excluded_terms)
            prefixes = (
                pc.utf8_slice_codeunits(words, 0, min(STEM_LENGTHS))
                .cast(pa.binary())
                .dictionary_encode()
            )
            hashes = np.fromiter(
                map(zlib.crc32, prefixes.dictionary.to_pylist()), np.int64
            )
            partitions = hashes[prefixes.indices.to_numpy()] % _INDEX_PARTS
            order = np.argsort(partitions)
            ranks, postings = _distinct_hits(
                np.argsort(order)[word_ids], rows, batch["number"]
            )
            offsets = np.searchsorted(ranks, np.arange(len(words) + 1))
            chunks = []
            for partition, start, count in zip(
                *np.unique(partitions[order], return_index=True, return_counts=True)
            ):
                chunk_words = words.take(order[start : start + count])
                bounds = offsets[start : start + count + 1]
                arrays = np.diff(bounds), postings[bounds[0] : bounds[-1]]
                chunks.append(
                    (
                        partition,
                        " ".join(chunk_words.to_numpy(False)),
                        *(a.astype(np.int32) for a in arrays),
                    )
                )
            yield batch_of(chunks, schema)

    by_partition = (
        texts.select("number", "text")
        .mapInArrow(build_postings, _INDEX_SCHEMA)
        .groupBy("part")
    )
    return by_partition.agg(
        F.expr("collect_list(struct(words, sizes, holders)) as chunks")
    ).selectExpr(
        "array_join(chunks.words, ' ') as words",
        "flatten(chunks.sizes) as sizes",
        "flatten(chunks.holders) as holders",
    )


def iter_indexed_terms(
    index: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield chunks of terms from ``build_inverted_index`` output, with the row number and term id of each posting."""
    for rows in text_slices(index["words"], _INDEX_STEP_BYTES):
        sizes, postings = (
            index[name][rows].flatten().to_numpy().astype(np.int64)
            for name in ("sizes", "holders")
        )
        word_ids = np.repeat(np.arange(len(sizes)), sizes)
        for form in _iter_term_forms(
            pc.split_pattern(index["words"][rows], " ").flatten().cast(pa.string())
        ):
            encoded = form.dictionary_encode()
            if len(encoded.dictionary):
                yield encoded.dictionary, *_distinct_hits(
                    postings, word_ids, encoded.indices
                )
