"""Remove passages that already occur in an earlier document, using relative Lempel-Ziv parsing.

A document is factored greedily against reference blocks from documents with smaller ids, and factors of at least
``min_words`` words are duplicate spans (Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes",
2010). An index selects the blocks, so a document is only parsed against those that can produce a long factor:

1. Each window of ``min_words`` words has an anchor (a minimizer), the minimum hash of its shorter n-grams. Equal
   windows have equal anchors, and adjacent windows usually share one, so finding repeated anchors is a small shuffle.
2. Only the text around anchors shared by multiple documents is split into blocks and indexed by window.
3. Each block is paired with one earlier block per window rather than every match, so even a passage repeated in a
   third of the corpus costs only one pair per copy.
4. Parsing compares the actual words; hashes are only used to select candidate pairs.

Texts with no shared anchor are never shuffled: a broadcast key list or Bloom filter excludes them from the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.llm.texts import (
    DOCUMENT_KEYS,
    ddl_to_arrow_schema,
    batch_of,
    iter_rows,
    split_batches,
    text_bytes,
    text_hash,
    deterministic_uniform,
)
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    filter_by_keys,
    salted_join,
    sparse_join,
)
from vicinage.session import checkpoint

_ANCHORS = "doc_id long, text_hash long, anchors array<long>, bounds array<int>"
_BLOCKS = (
    "doc_id long, text_hash long, start int, words binary, windows array<long>,"
    " sources array<struct<source_id long, source_start int>>"
)
_SPANS = "doc_id long, text_hash long, start long, end long, source_id long"
_CLEANED = "doc_id long, n_words long, n_removed long, text binary"

_SOURCE = ["source_id", "source_start"]

# Expected number of occurrences in the block sample for a window right at the hot-key threshold.
_DRAWS_PER_HOT_WINDOW = 32


class ReferenceBlock:
    """A suffix automaton over a block's words that matches any contiguous word sequence in one step per word."""

    def __init__(self, words: list[bytes]):
        transitions = [{}]
        links = [-1]
        lengths = [0]
        last = 0
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word], state = last, links[state]
            if state < 0:
                continue
            links[last] = next_state = transitions[state][word]
            if lengths[next_state] > lengths[state] + 1:
                transitions.append(transitions[next_state].copy())
                links.append(links[next_state])
                lengths.append(lengths[state] + 1)
                links[last] = links[next_state] = last + 1
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word], state = last + 1, links[state]
        self.moves = transitions
        self.links = links
        self.lengths = lengths

    def factors(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) of each greedy factor of ``words``, extended for as long as it matches this block.

        A plain parse would miss a match that straddles two factors, so each factor is also extended backwards across
        the boundary for as many words as still match.
        """
        transitions = self.moves
        state = 0
        match_length = 0
        for position, word in enumerate(words):
            if match_length and word not in transitions[state]:
                yield position - match_length, position
                while state and word not in transitions[state]:
                    state = self.links[state]
                match_length = self.lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
        if match_length:
            yield len(words) - match_length, len(words)


def _multipliers(count: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def _window_hashes(words: list[bytes], multipliers: np.ndarray) -> np.ndarray:
    """Hash every sliding window of ``len(multipliers)`` words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.convolve(hashes, multipliers, "valid").view(np.int64)


def _merge_ranges(ranges: list[dict], limit: int) -> list[list[int]]:
    """Clip sorted ranges to ``limit`` and merge those that are adjacent or overlap."""
    merged = []
    for start, end in (bounds.values() for bounds in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], min(end, limit))
        elif start < limit:
            merged.append([start, min(end, limit)])
    return merged


def _find_candidate_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ``ranges`` of windows whose anchor also occurs in another document."""
    schema = ddl_to_arrow_schema(_ANCHORS)
    multipliers = _multipliers(max(min_words // 3, 1))

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = []
            for doc_id, digest, text in iter_rows(batch):
                if len(words := text.split()) >= min_words:
                    ngram_hashes = _window_hashes(words, multipliers)
                    minimizers = sliding_window_view(
                        ngram_hashes, len(words) - min_words + 1
                    ).min(axis=0)
                    bounds = np.flatnonzero(
                        np.concatenate(
                            [[True], minimizers[1:] != minimizers[:-1], [True]]
                        )
                    )
                    rows.append(
                        (
                            doc_id,
                            digest,
                            minimizers[bounds[:-1]],
                            bounds.astype(np.int32),
                        )
                    )
            yield batch_of(rows, schema)

    doc_anchors = checkpoint(texts.mapInArrow(compute_anchors, _ANCHORS))
    zipped = "arrays_zip(anchors, slice(bounds, 1, size(anchors)), slice(bounds, 2, size(anchors)))"
    anchors = doc_anchors.selectExpr(
        *DOCUMENT_KEYS, f"inline({zipped}) as (anchor, start, end)"
    )
    anchor_flags = anchors.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) as is_shared")
    )
    shared_anchors, size = checkpoint_with_size(
        anchor_flags.where("is_shared").select("anchor")
    )
    candidates = sparse_join(anchors, shared_anchors, ["anchor"], size=size)
    # Merge adjacent ranges by dropping their shared bounds, so a fully duplicated document becomes a single range.
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    ranges = F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
    )
    return candidates.groupBy(*DOCUMENT_KEYS).agg(ranges.alias("ranges"))


def _index_blocks(blocks: list[tuple]) -> list[tuple]:
    """Deduplicate windows within a batch of blocks, so that a frequent window is shuffled once per batch.

    Each block keeps the windows not found in an earlier document of the batch, and lists ``sources`` for the rest.
    """
    blocks.sort(key=lambda block: block[:3])
    doc_ids, _, starts, _, windows = zip(*blocks)
    sizes = [len(hashes) for hashes in windows]
    _, first_indices, inverse = np.unique(
        np.concatenate(windows), return_index=True, return_inverse=True
    )
    first_blocks = np.repeat(np.arange(len(blocks)), sizes)[first_indices][inverse]
    doc_offsets = np.searchsorted(doc_ids, doc_ids)
    indexed = []
    for block, doc_offset, source_blocks in zip(
        blocks, doc_offsets, np.split(first_blocks, np.cumsum(sizes)[:-1])
    ):
        sources = [
            (doc_ids[i], starts[i])
            for i in set(source_blocks[source_blocks < doc_offset].tolist())
        ]
        indexed.append((*block[:4], block[4][source_blocks >= doc_offset], sources))
    return indexed


def _blocks(texts: DataFrame, min_words: int, block_windows: int) -> DataFrame:
    """Split candidate text into overlapping blocks so that each window is fully contained in one block."""
    schema = ddl_to_arrow_schema(_BLOCKS)
    multipliers = _multipliers(min_words)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            blocks = []
            for doc_id, digest, text, ranges in iter_rows(batch):
                words = text.split()
                for range_start, range_end in _merge_ranges(
                    ranges, len(words) - min_words + 1
                ):
                    for start in range(range_start, range_end, block_windows):
                        block = words[
                            start : min(start + block_windows, range_end)
                            + min_words
                            - 1
                        ]
                        blocks.append(
                            (
                                doc_id,
                                digest,
                                start,
                                b" ".join(block),
                                _window_hashes(block, multipliers),
                            )
                        )
            if blocks:
                yield batch_of(_index_blocks(blocks), schema)

    candidates, size = checkpoint_with_size(_find_candidate_windows(texts, min_words))
    candidate_texts = sparse_join(texts, candidates, DOCUMENT_KEYS, size=size).select(
        *DOCUMENT_KEYS, "text", "ranges"
    )
    return candidate_texts.mapInArrow(split_into_blocks, _BLOCKS)


def _explode_windows(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "doc_id", "start", "explode(array_distinct(windows)) as window"
    )


def _find_hot_windows(blocks: DataFrame) -> DataFrame:
    """Find windows too frequent for one task. Sampling is enough, as this only affects the execution strategy."""
    hot_key_threshold = settings.HOT_KEY_ROWS.get(blocks.sparkSession)
    sample_threshold = min(_DRAWS_PER_HOT_WINDOW, hot_key_threshold)
    sample = blocks.where(
        deterministic_uniform("doc_id", "start") < sample_threshold / hot_key_threshold
    )
    return (
        _explode_windows(sample)
        .groupBy("window")
        .count()
        .where(F.col("count") > sample_threshold)
        .select("window")
    )


def _sorted_sources(windows: DataFrame) -> DataFrame:
    """Pair each row with the earliest block containing its window, using a single shuffle."""
    window_spec = (
        Window.partitionBy("window")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earliest = [
        F.first(column).over(window_spec).alias(name)
        for column, name in zip(["doc_id", "start"], _SOURCE)
    ]
    return windows.select("doc_id", "start", *earliest)


def _joined_sources(windows: DataFrame) -> DataFrame:
    """Like ``_sorted_sources``, for hot windows: find the earliest block by partial aggregation, then join it back."""
    first_blocks = windows.groupBy("window").agg(
        F.expr("min(struct(doc_id, start)) as holder")
    )
    earliest, size = checkpoint_with_size(
        first_blocks.select("window", "holder.*").toDF("window", *_SOURCE)
    )
    return broadcast_or_salted_join(windows, earliest, ["window"], size=size).drop(
        "window"
    )


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with earlier blocks that together cover all of its windows found in any earlier document.

    Each window is already reduced to one document per batch. Windows that occur in very many batches are handled
    separately, so their rows are never shuffled to a single task.
    """
    windows, (hot_keys, size) = _explode_windows(blocks), checkpoint_with_size(
        _find_hot_windows(blocks)
    )
    if size:
        cold_windows, hot_windows = (
            filter_by_keys(windows, hot_keys, how, size)
            for how in ("left_anti", "left_semi")
        )
        across_batches = _sorted_sources(cold_windows).unionByName(
            _joined_sources(hot_windows)
        )
    else:
        across_batches = _sorted_sources(windows)
    within_batches = blocks.select("doc_id", "start", F.inline("sources"))
    return (
        across_batches.where("source_id < doc_id")
        .unionByName(within_batches)
        .distinct()
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_hash(), text_bytes())


def duplicate_spans(
    docs: DataFrame, min_words: int = 50, block_windows: int = 512
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id, ``source_id``.

    ``start`` and ``end`` are word offsets. Spans may overlap; together they cover exactly the duplicated words.
    ``block_windows`` only controls how the work is split. Rows with the same id are never each other's sources, and
    ``text_hash`` distinguishes their spans. Rows with a null id have no spans and are never used as sources.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be at least 1")
    schema = ddl_to_arrow_schema(_SPANS)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for doc_id, digest, offset, block, source_id, source in iter_rows(batch):
                words = block.split()
                factors = (
                    [(0, len(words))]
                    if block == source
                    else ReferenceBlock(source.split()).factors(words)
                )
                long_factors = (
                    (start, end) for start, end in factors if end - start >= min_words
                )
                spans += [
                    (doc_id, digest, offset + start, offset + end, source_id)
                    for start, end in long_factors
                ]
            yield batch_of(spans, schema)

    blocks = checkpoint(
        _blocks(_select_texts(docs).dropna(subset="doc_id"), min_words, block_windows)
    )
    sources = blocks.select("doc_id", "start", "words").toDF(*_SOURCE, "source_words")
    pairs = salted_join(
        checkpoint(_candidate_block_pairs(blocks)), sources, _SOURCE
    ).join(blocks, ["doc_id", "start"])
    return pairs.select(
        *DOCUMENT_KEYS, "start", "words", "source_id", "source_words"
    ).mapInArrow(find_spans, _SPANS)


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, block_windows: int = 512
) -> DataFrame:
    """Remove duplicate spans, returning ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each input row.

    ``text`` is the remaining words joined by spaces. Spans are detected on the original input, so a passage is kept
    only in the first document that contains it, including any repeats within that document. Long texts are not
    truncated, and null or empty texts have no words. Duplicate rows get the same result, and rows with a null id keep
    every word. Other columns are ignored, and empty input returns no rows.
    """
    schema = ddl_to_arrow_schema(_CLEANED)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = []
            for doc_id, text, spans in iter_rows(batch):
                words, kept_words, position = text.split(), [], 0
                for start, end in _merge_ranges(spans or [], len(words)):
                    kept_words += words[position:start]
                    position = end
                kept_words += words[position:]
                rows.append(
                    (
                        doc_id,
                        len(words),
                        len(words) - len(kept_words),
                        b" ".join(kept_words),
                    )
                )
            yield batch_of(rows, schema)

    by_document = duplicate_spans(docs, min_words, block_windows).groupBy(
        *DOCUMENT_KEYS
    )
    spans, size = checkpoint_with_size(
        by_document.agg(F.expr("sort_array(collect_set(struct(start, end))) as spans"))
    )
    with_spans = sparse_join(
        _select_texts(docs), spans, DOCUMENT_KEYS, "left", size
    ).select("doc_id", "text", "spans")
    return with_spans.mapInArrow(remove_spans, _CLEANED).withColumn(
        "text", F.col("text").cast("string")
    )
