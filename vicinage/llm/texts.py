"""Shared helpers for reading a document's ``text`` in the corpus operators. Null text is always treated as empty.

Words are delimited by ASCII whitespace, exactly as in ``bytes.split``.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows with the same id but different texts.
DOCUMENT_KEYS = ["doc_id", "text_hash"]

_WHITESPACE_PATTERN = re.compile(rb"\s")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Lazily convert a batch's rows to tuples of Python values."""
    return zip(*((value.as_py() for value in column) for column in batch.columns))


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)) or [[]] * len(schema), schema=schema)


def text_slices(texts: pa.Array, max_bytes: int = 8 << 20) -> list[slice]:
    """Return row slices of about ``max_bytes`` of text each, to bound a task's memory use beyond its input batch."""
    byte_offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64, include_initial=True
    )[:-1]
    bounds = [
        *np.unique(byte_offsets // max_bytes, return_index=True)[1].tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def iter_word_chunks(text: bytes, max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Yield a text's words in order, in chunks of about ``max_bytes``."""
    start = 0
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + max_bytes)
        stop = whitespace.end() if whitespace else len(text)
        yield text[start:stop].split()
        start = stop
