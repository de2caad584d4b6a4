"""Batch lookups of records by key.

Lookups have ``collection_name`` and ``record_key``; their other columns are passed through. Each record is fetched
and formatted once regardless of how many lookups request it, and hot keys are salted across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.functions.attributes import sorted_pairs
from vicinage.functions.vector_text import VECTOR_FIELD, canonical_text
from vicinage.operators.skew import checkpoint_with_size, filter_by_keys, salted_join
from vicinage.operators.upserts import RECORD_KEYS

_MAX_PUSHDOWN_KEYS = 1_000


def collect_pushdown_keys(df: DataFrame, row_count: int) -> list[str] | None:
    """Collect the distinct record keys for Parquet predicate pushdown, or return None if ``row_count`` is too large."""
    return (
        df.select("record_key").toArrow()[0].drop_null().unique().to_pylist()
        if row_count <= _MAX_PUSHDOWN_KEYS
        else None
    )


def _select_requested_records(
    lookups: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed lookups and the records that match their keys."""
    lookups, size = checkpoint_with_size(lookups)
    return lookups, filter_by_keys(
        records, lookups.select(*RECORD_KEYS), size=size, is_even=True
    )


def _with_field_map(records: DataFrame) -> DataFrame:
    """Combine each record's attributes and its vector, formatted as canonical text, into one map."""
    fields = f"if(_text is null, attrs, map_concat(attrs, map('{VECTOR_FIELD}', _text))) as _fields"
    return records.withColumn("_text", canonical_text("vector")).selectExpr(
        *RECORD_KEYS, fields
    )


def _fetch_fields(lookups: DataFrame, records: DataFrame, how: str) -> DataFrame:
    lookups, records = _select_requested_records(lookups, records)
    return salted_join(lookups, _with_field_map(records), RECORD_KEYS, how)


def all_fields(records: DataFrame) -> DataFrame:
    """Return one row per key and field. Reading all keys needs no join, so this is a single scan."""
    return _with_field_map(records).select(
        *RECORD_KEYS, F.explode("_fields").alias("field_name", "field_value")
    )


def get_records(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per lookup and record field: ``field_name`` and ``field_value``. Missing keys produce no rows."""
    fields = F.explode("_fields").alias("field_name", "field_value")
    return _fetch_fields(lookups, records, "inner").select(*lookups.columns, fields)


def get_fields(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Explode ``field_names`` into rows of ``field_pos``, ``field_name`` and ``field_value`` (null if absent)."""
    passthrough_cols = [name for name in lookups.columns if name != "field_names"]
    requested_fields = _fetch_fields(lookups, records, "left").select(
        *passthrough_cols,
        "_fields",
        F.posexplode("field_names").alias("field_pos", "field_name"),
    )
    return requested_fields.withColumn(
        "field_value", F.expr("_fields[field_name]")
    ).drop("_fields")


def get_vectors(lookups: DataFrame, records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each lookup with its ``vector`` and a ``status`` of found, no_vector, no_record or no_collection."""
    lookups, records = _select_requested_records(lookups, records)
    stored = records.selectExpr(*RECORD_KEYS, "vector", "true as _stored")
    joined = catalog.attach(
        salted_join(lookups, stored, RECORD_KEYS, "left"), "dim", keep_unlisted=True
    )
    status = """case when dim is null then 'no_collection' when _stored is null then 'no_record'
        when vector is null then 'no_vector' else 'found' end as status"""
    return joined.select(*lookups.columns, F.expr(status), "vector")


def get_states(
    lookups: DataFrame, requested_records: DataFrame, source: str
) -> DataFrame:
    """Return each lookup with a ``found`` flag and its ``vector`` and ``attr_pairs`` from ``requested_records``.

    ``last_seq`` is the highest sequence number among the record's writes from ``source``.
    """
    last_seq = F.expr(
        f"array_max(map_values(map_filter(field_seqs, (name, seq) -> startswith(name, '{source}:'))))"
    )
    states = requested_records.select(
        *RECORD_KEYS,
        "vector",
        sorted_pairs("attrs").alias("_pairs"),
        last_seq.alias("last_seq"),
    )
    return salted_join(lookups, states, RECORD_KEYS, "left").selectExpr(
        *lookups.columns,
        "_pairs is not null as found",
        "vector",
        "coalesce(_pairs, array()) as attr_pairs",
        "last_seq",
    )
