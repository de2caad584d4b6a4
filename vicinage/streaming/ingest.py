"""Streaming ingestion into collections and their indexes.

No watermark is used: records store the sequence number of each field's latest write, so arbitrarily late writes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vicinage.jobs.writes import apply_writes, import_lines
from vicinage.sources.namespace import Namespace
from vicinage.streaming.sink import build_namespace_writer


def upsert_stream(namespace: Namespace, writes: DataFrame) -> DataStreamWriter:
    """Upsert each micro-batch of field writes into the collections, and quarantine each invalid write once."""
    return build_namespace_writer(
        writes,
        namespace,
        "upsert",
        lambda batch_df, _: apply_writes(namespace, batch_df),
    )


def import_stream(namespace: Namespace, lines: DataFrame) -> DataStreamWriter:
    """Load each micro-batch of text lines into the collections, and quarantine each invalid line once."""
    return build_namespace_writer(
        lines,
        namespace,
        "import",
        lambda batch_df, _: import_lines(namespace, batch_df),
    )
