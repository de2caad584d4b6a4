"""Pack whole documents into as few training sequences as possible, using exact-fit and then best-fit bin packing.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Pieces of equal length are interchangeable, so a global packing plan needs only the histogram of piece lengths,
which Spark computes. The sizes of the histogram and the plan are bounded by the sequence length, not the corpus size:

1. A subset-sum index tracks every total that one, two or three of the remaining pieces can add up to.
2. The longest piece starts a sequence, and the remaining gap is looked up in the index. A combination that fills the
   gap exactly is applied in bulk, as many times as the counts allow.
3. The remaining pieces are placed by best-fit decreasing.

Spark then numbers the pieces of each length and joins them with the plan's placements.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage.llm.texts import ddl_to_arrow_schema, batch_of, split_batches
from vicinage.llm.tokenizing import (
    ID_BYTES,
    SharedEncoder,
    pack_token_ids,
    sanitized_text,
)
from vicinage.operators.skew import broadcast_or_salted_join, checkpoint_with_size
from vicinage.session import SHUFFLE_PARTITIONS, checkpoint

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pieces of a given length numbered in [``first``, ``stop``) fill consecutive sequences, ``each`` per sequence.
_PLACEMENTS_SCHEMA = "length long, first long, stop long, each long, first_sequence long, first_offset long"

_MAX_COMBINED_PIECES = 3

# Lengths are skewed (one may cover a third of the corpus), so pieces are numbered in salted partitions. These set the
# approximate maximum partition size and keep partitions small enough that each task gets several.
_PIECES_PER_PART, _PARTS_PER_TASK = 100_000, 4


class PackingPattern(NamedTuple):
    """A layout used by ``sequences`` sequences: piece counts by length (``lengths``) and unused space (``gap``)."""

    gap: int
    lengths: Counter
    sequences: int


class PieceInventory:
    """Remaining piece counts, with a subset-sum index over combinations of one, two and three pieces."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINED_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces, or remove them if ``count`` is negative. A combination uses at most three of any length."""
        indexed_count = min(self.counts[length], _MAX_COMBINED_PIECES)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_COMBINED_PIECES) - indexed_count
        sizes = range(1, _MAX_COMBINED_PIECES + 1)
        for _ in range(abs(delta)):
            for size in reversed(sizes) if delta > 0 else sizes:
                self._ways[size, length:] += (
                    np.sign(delta) * self._ways[size - 1, :-length]
                )

    def longest(self, limit: int) -> int:
        """Return the longest available length that does not exceed ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove the fewest pieces (at most three) that sum to ``gap``. Return their lengths, or None if impossible."""
        size = next(
            (size for size in range(_MAX_COMBINED_PIECES + 1) if self._ways[size, gap]),
            None,
        )
        return None if size is None else self._take_sum(gap, size)

    def _take_sum(self, total: int, size: int) -> list[int]:
        """Remove ``size`` pieces that sum to ``total`` and return their lengths.

        Pieces of similar length are preferred, which saves the short ones for gaps that nothing else fits.
        """
        if not size:
            return []
        lengths = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self._ways[size - 1, total::-1] > 0)
        )
        for length in lengths[
            np.argsort(np.abs(size * lengths - total), kind="stable")
        ].tolist():
            self.add(length, -1)
            if self._ways[size - 1, total - length]:
                return [length, *self._take_sum(total - length, size - 1)]
            self.add(length, 1)
        raise AssertionError("the index lists a sum that the stock cannot make")


def _find_exact_patterns(
    inventory: PieceInventory, capacity: int, min_length: int
) -> tuple[list[PackingPattern], Counter]:
    """Build exact-fit patterns starting from each piece of at least ``min_length``.

    Returns the patterns and the counts, by length, of the starting pieces for which no exact fit was found.
    """
    patterns, residuals = [], Counter()
    while (max_length := inventory.longest(capacity)) >= min_length:
        selected, complement = [], None
        # Keep adding the longest piece that fits until at most three pieces can fill the gap.
        while complement is None and (
            length := inventory.longest(capacity - sum(selected))
        ):
            inventory.add(length, -1)
            selected.append(length)
            complement = inventory.take_complement(capacity - sum(selected))
        lengths = Counter(selected + (complement or []))
        if complement is None:
            for length, count in lengths.items():
                inventory.add(length, count)
            residuals[max_length] = int(inventory.counts[max_length])
            inventory.add(max_length, -residuals[max_length])
            continue
        repeats = int(
            min(inventory.counts[length] // count for length, count in lengths.items())
        )
        for length, count in lengths.items():
            inventory.add(length, -repeats * count)
        patterns.append(PackingPattern(0, lengths, 1 + repeats))
    return patterns, residuals


def _place_best_fit(patterns: list[PackingPattern], length: int, count: int) -> int:
    """Place pieces of one length by best fit into ``patterns``, sorted by gap. Return the number left unplaced."""
    while count and (
        index := bisect_left(patterns, length, key=lambda pattern: pattern.gap)
    ) < len(patterns):
        gap, lengths, num_sequences = best_pattern = patterns.pop(index)
        per_sequence = min(gap // length, count)
        num_filled = min(num_sequences, count // per_sequence)
        count -= num_filled * per_sequence
        extended_pattern = PackingPattern(
            gap - per_sequence * length,
            lengths + Counter({length: per_sequence}),
            num_filled,
        )
        for pattern in (
            extended_pattern,
            best_pattern._replace(sequences=num_sequences - num_filled),
        ):
            if pattern.sequences:
                insort(patterns, pattern, key=lambda pattern: pattern.gap)
    return count


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that contain exactly the given number of pieces of each length.

    Every piece longer than half the capacity needs a separate sequence, so these are packed first. Those without an
    exact fit have their gaps filled by best fit before the remaining short pieces are packed together.
    """
    inventory = PieceInventory(counts, capacity)
    long_patterns, residuals = _find_exact_patterns(
        inventory, capacity, capacity // 2 + 1
    )
    best_fit_patterns = [
        PackingPattern(capacity - length, Counter([length]), count)
        for length, count in residuals.items()
    ]
    for length in np.flatnonzero(inventory.counts)[::-1].tolist():
        available = int(inventory.counts[length])
        inventory.add(
            length, _place_best_fit(best_fit_patterns, length, available) - available
        )

    short_patterns, residuals = _find_exact_patterns(inventory, capacity, 1)
    best_fit_patterns.append(PackingPattern(capacity, Counter(), residuals.total()))
    for length, count in residuals.items():
        _place_best_fit(best_fit_patterns, length, count)
    return (
        long_patterns
        + short_patterns
        + [pattern for pattern in best_fit_patterns if pattern.lengths]
    )


def _places(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield the packing plan as rows matching ``_PLACEMENTS_SCHEMA``."""
    placed, sequence_id = Counter(), 0
    for _, lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            yield length, placed[length], placed[
                length
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            placed[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def _number_within_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based row ``number`` within each ``length``, in an order determined by ``hash``."""
    num_tasks = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    rows_per_part = min(
        1 + sum(counts.values()) // (_PARTS_PER_TASK * num_tasks), _PIECES_PER_PART
    )
    parts_by_length = [
        -(-counts.get(length, 0) // rows_per_part)
        for length in range(max(counts, default=0) + 1)
    ]
    salted = df.withColumn(
        "part",
        F.expr(
            f"pmod(hash, from_json('{parts_by_length}', 'array<bigint>')[int(length)])"
        ),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_count.alias("shift"))
    )
    offsets, size = checkpoint_with_size(offsets)
    row_index = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("hash")) - 1
    )
    return broadcast_or_salted_join(
        salted, offsets, ["length", "part"], size=size
    ).withColumn("number", F.col("shift") + row_index)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, assigning each a zero-based ``sequence_id`` and ``offset``. Both are contiguous.

    Existing columns with those two names are replaced; all others are preserved, whatever their names. Rows of equal
    length are ordered by a row hash, so the result does not depend on partitioning. Every row is placed, including
    duplicates, and empty input returns no rows. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_columns = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in pieces.dtypes
        if "map<" not in dtype
    )
    columns = (
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.xxhash64(*hashable_columns).alias("hash"),
    )
    hashed = checkpoint(pieces.select(*columns))
    counts = dict(
        hashed.groupBy(F.expr(f"if(length between 1 and {capacity}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    placements = batch_of(
        list(_places(plan_sequences(counts, capacity))),
        ddl_to_arrow_schema(_PLACEMENTS_SCHEMA),
    )
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_batches([placements]))
    )
    return (
        _number_within_length(hashed, counts)
        .join(placements, "length")
        .where("number >= first and number < stop")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) div each as sequence_id",
            "first_offset + (number - first) % each * length as offset",
        )
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, ``length`` and ``ids``.
    ``by_word`` produces the same ids several times faster, but only supports uncased word tokenizers; see
    ``CachedWordEncoder``.

    Texts are never truncated, and a null or empty text yields only ``end_id``. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, by_word)
    schema = ddl_to_arrow_schema(PIECES_SCHEMA)
    end_token = pack_token_ids([end_id])
    bytes_per_piece = capacity * ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += end_token
                for piece_index, byte_offset in enumerate(
                    range(0, len(ids), bytes_per_piece)
                ):
                    piece = ids[byte_offset : byte_offset + bytes_per_piece]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            piece_index * capacity,
                            len(piece) // ID_BYTES,
                            piece,
                        )
                    )
            yield batch_of(pieces, schema)

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )
