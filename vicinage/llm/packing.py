"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm counts the open sequences at each fill level and places each document to minimize the sum of the squared
counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps many gap sizes available,
so later documents can fit exactly. A document that fits in no open sequence may also be split across two of them; the
same objective chooses between those splits and a new sequence. The algorithm is online: each task packs its documents
as it tokenizes them, with no token buffering and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.llm.texts import ddl_to_arrow_schema, batch_of, split_batches
from vicinage.llm.tokenizing import (
    ID_BYTES,
    SharedEncoder,
    pack_token_ids,
    sanitized_text,
)

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_INFEASIBLE_COST = np.iinfo(np.int64).max


class SumOfSquaresPacker:
    """Assigns documents to sequences of ``capacity`` tokens, numbered from 0."""

    def __init__(self, capacity: int, may_cut: bool = True):
        self.capacity, self.may_cut = capacity, may_cut
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open = defaultdict(list)
        self.sequences = 0

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` more tokens, or 0 for a new sequence. Ties go to the fullest."""
        max_level = self.capacity - size
        removal_cost = 1 - 2 * self.levels[: max_level + 1]
        insertion_cost = 1 + 2 * self.levels[size:]
        # Empty and full sequences do not contribute to the objective.
        removal_cost[0] = insertion_cost[max_level] = 0
        cost = np.where(
            removal_cost <= 0, removal_cost + insertion_cost, _INFEASIBLE_COST
        )
        return max_level - int(cost[::-1].argmin())

    def best_cut(self, size: int) -> list[int] | None:
        """Return the head and tail fill levels for splitting tokens that fit in no open sequence.

        The head fills its sequence. Returns ``None`` if no split is both feasible and cheaper than a new sequence.
        """
        tails = np.flatnonzero(self.levels > 0)[::-1]
        if not len(tails) or tails[-1] + size <= self.capacity:
            return None
        tails = tails[tails + tails[-1] + size <= 2 * self.capacity]
        heads = tails[:, None]
        ends = heads + tails + size - self.capacity
        tail_counts = self.levels[tails] - (heads == tails)
        insertion_cost = np.where(
            ends == self.capacity,
            0,
            1 + 2 * (self.levels.take(ends, mode="clip") - (ends == heads)),
        )
        cost = 2 - 2 * (self.levels[heads] + tail_counts) + insertion_cost
        cost[(tail_counts == 0) | (ends > self.capacity)] = _INFEASIBLE_COST
        if cost.min(initial=_INFEASIBLE_COST) >= 1 + 2 * self.levels[size]:
            return None
        return tails[list(divmod(cost.argmin(), len(tails)))].tolist()

    def _put(self, level: int, size: int) -> int:
        if level:
            sequence_id = self.open[level].pop()
            self.levels[level] -= 1
        else:
            sequence_id, self.sequences = self.sequences, self.sequences + 1
        if level + size < self.capacity:
            self.open[level + size].append(sequence_id)
            self.levels[level + size] += 1
        return sequence_id

    def place(self, num_tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Place one document, yielding (start, length, sequence id, offset) per piece. Full sequences come first."""
        num_full, remainder = divmod(num_tokens, self.capacity)
        levels, start = [0] * num_full, 0
        if remainder:
            levels += (self.may_cut and self.best_cut(remainder)) or [
                self.best_level(remainder)
            ]
        for level in levels:
            size = min(num_tokens - start, self.capacity - level)
            yield start, size, self._put(level, size), level
            start += size


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    may_cut: bool = True,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``start``, ``length`` and ``ids`` within the document of ``doc_tokens`` ids, and its
    ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive; offsets have no gaps.

    If ``may_cut`` is false, only documents longer than a sequence are split, at the cost of more padding.
    ``by_word`` gives the same ids several times faster, but needs an uncased word tokenizer; see ``CachedWordEncoder``.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, by_word)
    schema = ddl_to_arrow_schema(PIECES_SCHEMA)
    end_bytes = pack_token_ids([end_id])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, may_cut)
        for batch in split_batches(batches):
            encoded = encoder.encode(batch["text"])
            pieces = []
            for doc_id, partition_id, ids in zip(
                batch["doc_id"].to_pylist(), batch["part"].to_pylist(), encoded
            ):
                ids += end_bytes
                num_tokens = len(ids) // ID_BYTES
                for start, length, sequence_id, offset in packer.place(num_tokens):
                    piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            length,
                            num_tokens,
                            (partition_id << 32) + sequence_id,
                            offset,
                            piece,
                        )
                    )
            yield batch_of(pieces, schema)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    # Sort by hash: packing works best in random order, and task retries must be deterministic.
    ordered = texts.sortWithinPartitions(F.xxhash64("doc_id", "text"))
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its count of ``tokens``, piece ``offsets`` and concatenated ``ids``.

    The ids are padded to ``capacity`` unless their count is a power of two, which is already a valid batch shape. They
    are never truncated. Pieces are deduplicated, and those with a null sequence id, offset or ids are dropped. Ties on
    offset are ordered by ids. Other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = F.expr("sort_array(collect_set(struct(offset, ids))) as pieces")
    sequences = (
        pieces.select("sequence_id", "offset", "ids")
        .dropna()
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    with_ids = sequences.withColumn(
        "ids",
        F.expr("aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"),
    )
    with_counts = with_ids.withColumn("tokens", F.expr(f"length(ids) div {ID_BYTES}"))
    padded_size = f"{ID_BYTES} * int(if(bit_count(tokens) = 1, tokens, greatest(tokens, {capacity})))"
    padded_ids = f"rpad(ids, {padded_size}, X'{pack_token_ids([pad_id]).hex()}') as ids"
    return with_counts.selectExpr(
        "sequence_id", "tokens", "pieces.offset as offsets", padded_ids
    )
