"""Compare Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return a == b or (
            len(a) == len(b)
            and all(_values_match(x, y, tolerance) for x, y in zip(a, b))
        )
    return a == b


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        field
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    return list(
        zip(
            *table.sort_by([(key.name, "ascending") for key in sort_keys])
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-12
) -> None:
    """Assert that the schema and rows match the result of ``sql`` on the tables in ``data_dir``, ignoring row order."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows > 0
