"""A Bloom filter built from DataFrame operations, used to drop non-matching rows before a join's shuffle.

The filter is a table of eight-word blocks. A key's hash selects one block and sets one bit in each of its words (Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It is built by an aggregation with a
map-side combine and probed with a broadcast join. Each key takes two bytes, regardless of its length.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.session import checkpoint

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 1)

# This load gives a false positive rate of about 0.1%. The rate rises once the filter reaches its size limit.
_KEYS_PER_BLOCK = 32


class BloomFilter:
    """A Bloom filter sized for about ``count`` keys. Probed DataFrames must have the same key columns and types."""

    def __init__(self, keys: DataFrame, count: int):
        max_blocks = settings.FILTER_BYTES.get(keys.sparkSession) // _BLOCK_BYTES
        self._on = keys.columns
        self._block_count = max(1, min(math.ceil(count / _KEYS_PER_BLOCK), max_blocks))
        block_id, masks = self._places(keys)
        words = (F.bit_or(mask).alias(f"_word{i}") for i, mask in enumerate(masks))
        self._blocks = F.broadcast(
            checkpoint(keys.groupBy(block_id.alias("_block")).agg(*words))
        )

    def _places(self, df: DataFrame) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(*(df[name] for name in self._on))
        positions = (
            F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63)
            for i in range(_WORDS_PER_BLOCK)
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
            for position in positions
        ]
        return F.pmod(key_hash, F.lit(self._block_count)), masks

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        block_id, masks = self._places(df)
        bit_checks = (
            self._blocks[f"_word{i}"].bitwiseAND(mask) != 0
            for i, mask in enumerate(masks)
        )
        return df.join(
            self._blocks,
            reduce(and_, bit_checks, block_id == self._blocks["_block"]),
            how,
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives, without a shuffle."""
        return self._join(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the complement of ``possible``."""
        return self._join(df, "left_anti")
