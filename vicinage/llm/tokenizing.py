"""Tokenize text into token ids, packed as little-endian unsigned 32-bit integers in a byte string."""

import os
import string
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vicinage.llm.texts import text_slices, text_or_empty

ID_BYTES = 4

# About 200 MB in each Python worker.
_MAX_CACHED_WORDS = 1_390_000

# Longer words rarely repeat, and caching them would leave memory usage unbounded.
_MAX_CACHED_WORD_LENGTH = 40

_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_VALIDATION_TEXT = f"The quick-witted Fox's 12 dens,\n\tÉté... {_LETTERS} {' a'.join(string.punctuation)} end."


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes full texts using a ``tokenizers`` definition, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (pack_token_ids(self._ids(text.as_py())) for text in texts)


class CachedWordEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster by caching the token ids of each distinct word.

    Requires an uncased word tokenizer that drops whitespace, lowercases A-Z, and splits trailing punctuation from
    letters. Raises ``ValueError`` if word-by-word and full-text encoding differ on a validation text.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._subwords = self._tokenizer.model.tokenize
        self._known = {}
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        sample = pa.array([_VALIDATION_TEXT])
        if list(self.encode(sample)) != list(super().encode(sample)):
            raise ValueError("this tokenizer cannot be applied word by word")

    def _spelling(self, letter: str) -> str:
        """Return the letter after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _learn(self, word: str) -> bytes:
        # Normalization and pre-tokenization dominate runtime. For letter-only words they reduce to a character mapping.
        if word.strip(_LETTERS):
            ids = pack_token_ids(self._ids(word))
        else:
            ids = pack_token_ids(
                [token.id for token in self._subwords(word.translate(self._spellings))]
            )
        if len(self._known) >= _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(_MAX_CACHED_WORDS // 8):
                self._known.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        get_cached = self._known.get
        ids = [
            get_cached(word) or self._learn(word)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.large_binary()).take(encoded.indices)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary

        # Look up "Word," as "word" and ",", which shrinks the vocabulary by a third.
        is_splittable = pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:]]*$")
        bases = pc.if_else(
            is_splittable,
            pc.ascii_lower(pc.ascii_rtrim(words, string.punctuation)),
            words,
        )
        suffixes = pc.if_else(is_splittable, pc.utf8_ltrim(words, _LETTERS), "")
        ids = pc.binary_join_element_wise(
            self._look_up(bases),
            self._look_up(suffixes),
            pa.scalar(b"", pa.large_binary()),
        )

        _, offsets, data = ids.take(encoded.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(encoded) + 1)[
            word_lists.offsets.to_numpy()
        ].tolist()
        return (data[start:end].to_pybytes() for start, end in pairwise(bounds))


def sanitized_text() -> Column:
    """Return the full ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


class SharedEncoder:
    """Reads a tokenizer file on the driver and broadcasts it to tasks. ``by_word`` selects ``CachedWordEncoder``."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, by_word: bool = False):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text("utf-8")}
        )
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = (CachedWordEncoder if self._by_word else Encoder)(
                worker_state["definition"]
            )
        for batch_slice in text_slices(texts):
            yield from worker_state["encoder"].encode(texts[batch_slice])

    def token_count(self) -> Column:
        """Return the number of tokens in the full ``text``, or 0 if it is null."""

        @F.arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(ids) // ID_BYTES for ids in self.encode(texts)], pa.int64()
            )

        return count_tokens(sanitized_text())
