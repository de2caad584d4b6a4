"""Validate incoming rows against the catalog.

Every check adds a ``reason`` column: the row's first validation error, or null. Checks never raise or drop rows,
so one invalid row cannot fail its batch and every row can be accounted for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.functions.vector_text import (
    VECTOR_FIELD,
    parse_float_tokens,
    tokenize_lenient,
    parse_strict,
)
from vicinage.functions.vectors import is_valid, vector_validation_error

IS_VECTOR_WRITE = f"field_name = '{VECTOR_FIELD}'"


def accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.where("reason is null").drop("reason")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows like ``distinct``, with support for map columns."""
    if not any(dtype.startswith("map") for _, dtype in df.dtypes):
        return df.distinct()
    row_hash = F.sha2(F.to_json(F.struct("*")), 256)
    return (
        df.withColumn("_content", row_hash)
        .dropDuplicates(["_content"])
        .drop("_content")
    )


def rejected(checked_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Return the rejected rows with the columns of ``input_df`` plus ``reason``. Only exact duplicates are removed."""
    return distinct_rows(
        checked_df.where("reason is not null").select(*input_df.columns, "reason")
    )


def _with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add an expensive column via a generator, so the optimizer cannot inline it into every filter that uses it."""
    return df.withColumn(name, F.explode(F.array(parsed)))


def _first_rejection_reason(**null_reasons: str) -> Column:
    cases = " ".join(
        f"when {column} is null then '{reason}'"
        for column, reason in null_reasons.items()
    )
    return F.expr(f"case when dim is null then 'no_collection' {cases} end")


def _vector_text_error() -> Column:
    return F.when(F.col("vector").isNull(), "malformed").otherwise(
        vector_validation_error()
    )


def check_writes(writes: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate field writes, and add the parsed ``vector`` for writes to the vector field."""
    is_vector = F.expr(IS_VECTOR_WRITE)
    df = catalog.attach(writes, "dim", keep_unlisted=True)
    df = _with_parsed(
        df, "vector", F.when(is_vector, parse_strict(F.col("field_value")))
    )
    missing_reason = _first_rejection_reason(
        record_key="no_key", field_name="no_field", field_value="no_value"
    )
    return df.withColumn(
        "reason", F.coalesce(missing_reason, F.when(is_vector, _vector_text_error()))
    ).drop("dim")


def _with_loose_vector(df: DataFrame) -> DataFrame:
    df = _with_parsed(df, "_tokens", tokenize_lenient(F.col("vector_text")))
    df = _with_parsed(df, "vector", parse_float_tokens(F.col("_tokens")))
    return df.withColumn(
        "skipped", F.expr("array_size(_tokens) - array_size(vector)")
    ).drop("_tokens")


def check_lines(lines: DataFrame, catalog: Catalog, lenient: bool = False) -> DataFrame:
    """Validate each line's key and ``vector_text``, and add the parsed ``vector``.

    Parsing is strict by default. ``lenient`` mode ignores non-float tokens and counts them in ``skipped``.
    """
    df = catalog.attach(lines, "dim", keep_unlisted=True)
    df = (
        _with_loose_vector(df)
        if lenient
        else _with_parsed(df, "vector", parse_strict(F.col("vector_text")))
    )
    missing_reason = _first_rejection_reason(record_key="no_key", vector_text="no_text")
    return df.withColumn(
        "reason", F.coalesce(missing_reason, _vector_text_error())
    ).drop("dim")


def check_vectors(df: DataFrame, catalog: Catalog, key_col: str) -> DataFrame:
    """Validate rows with a ``vector`` to be stored under the key in ``key_col``."""
    reason = F.coalesce(
        _first_rejection_reason(**{key_col: "no_key"}), vector_validation_error()
    )
    return (
        catalog.attach(df, "dim", keep_unlisted=True)
        .withColumn("reason", reason)
        .drop("dim")
    )


def check_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate nearest-neighbour requests and add their ``metric``. A ``topk`` of 0 is valid and yields no hits."""
    topk_error = F.expr("if(topk >= 0, null, 'bad_topk')")
    reason = F.coalesce(
        _first_rejection_reason(), vector_validation_error(for_search=True), topk_error
    )
    return (
        catalog.attach(requests, "dim", "metric", keep_unlisted=True)
        .withColumn("reason", reason)
        .drop("dim")
    )


def decode_leniently(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse each ``vector_text``, skipping non-float tokens.

    Adds the parsed ``vector``, the number of ``skipped`` tokens, and a ``fits`` flag for whether the vector is
    valid for its collection.
    """
    df = _with_loose_vector(catalog.attach(lines, "dim", keep_unlisted=True))
    return df.select(
        *lines.columns, "vector", "skipped", is_valid().eqNullSafe(True).alias("fits")
    )
