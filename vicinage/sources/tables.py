"""Schemas and file layouts of the tables that a namespace can store for each collection."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Parquet skips pages using min/max statistics, so tables that are read selectively use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

# Co-locate consecutive cells so that each cell spans only a few files.
_CELL_GROUP_EXPR = "cell div 16"

_KEY_COLUMNS = {"collection_name": "string", "record_key": "string"}


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    columns: Mapping[str, str]
    order: tuple[str, ...] = ("record_key",)
    """Sort order within each file, which enables data skipping for filters on these columns."""
    run: str = "0"
    """Clustering expression. Rows with the same value are written to the same files."""
    options: Mapping[str, str] = field(default_factory=dict)
    is_unique: bool = True
    """Whether each key has at most one row."""

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with nulls."""
        exprs = dict.fromkeys(self.columns, "null") | {
            name: name for name in df.columns
        }
        return df.selectExpr(
            *(
                f"cast({exprs[name]} as {dtype}) as {name}"
                for name, dtype in self.columns.items()
            )
        )


RECORDS = Table(
    "records",
    {
        **_KEY_COLUMNS,
        "vector": "array<float>",
        "attrs": "map<string, string>",
        "field_seqs": "map<string, bigint>",
        "cell": "int",
        "centre_distance": "double",
    },
    order=("cell", "record_key"),
    run=_CELL_GROUP_EXPR,
)

# Files sorted by cell span the whole key range, so key lookups rely on Bloom filters to skip row groups.
RECORDS_IN_CELLS = replace(
    RECORDS,
    options={
        "parquet.bloom.filter.enabled#record_key": "true",
        "parquet.bloom.filter.fpp#record_key": "0.0001",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number#record_key": "9",
    },
)

CELLS = Table(
    "cells",
    {
        "collection_name": "string",
        "cell": "int",
        "centre": "array<float>",
        "record_count": "bigint",
        "squared_error": "double",
        "radius": "double",
        "built_count": "bigint",
        "built_error": "double",
    },
    order=("cell",),
)

# Key-to-cell lookup table for records that are clustered by cell.
KEY_CELLS = Table("key_cells", {**_KEY_COLUMNS, "cell": "int"})

CODEBOOKS = Table(
    "codebooks",
    {"collection_name": "string", "codewords": "array<array<array<float>>>"},
    order=(),
)
CODES = Table(
    "codes",
    {**_KEY_COLUMNS, "cell": "int", "code": "binary"},
    ("cell", "record_key"),
    _CELL_GROUP_EXPR,
)

ATTRIBUTE_POSTINGS = Table(
    "attribute_postings",
    {**_KEY_COLUMNS, "attr": "string", "text": "string", "number": "double"},
    order=("attr", "number", "text"),
    run="attr",
    options=_SMALL_PAGE_OPTIONS,
    is_unique=False,
)
KEY_POSTINGS = Table(
    "key_postings",
    {**_KEY_COLUMNS, "trigram": "int"},
    order=("trigram", "record_key"),
    run="trigram",
    options=_SMALL_PAGE_OPTIONS,
    is_unique=False,
)
TRIGRAM_COUNTS = Table(
    "trigram_counts",
    {"collection_name": "string", "trigram": "int", "count": "bigint"},
    order=("trigram",),
)

LINKS = Table(
    "links",
    {
        **_KEY_COLUMNS,
        "vector_hash": "bigint",
        "links": "array<struct<distance: double, key: string>>",
    },
)
STANDING_MATCHES = Table(
    "standing_matches", {**_KEY_COLUMNS, "scan_id": "bigint"}, is_unique=False
)
FIRST_DAYS = Table("first_days", {**_KEY_COLUMNS, "log_day": "date"})

TABLES = (
    RECORDS,
    CELLS,
    KEY_CELLS,
    CODEBOOKS,
    CODES,
    ATTRIBUTE_POSTINGS,
    KEY_POSTINGS,
    TRIGRAM_COUNTS,
    LINKS,
    STANDING_MATCHES,
    FIRST_DAYS,
)
