"""Collection settings, and the catalog that applies them to DataFrames spanning multiple collections."""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.functions.distance import COSINE, L2, METRICS
from vicinage.functions.vectors import is_usable, is_valid

# FLAT requires exact search. HNSW allows approximate search, backed by a cell-based (IVF) index rather than a graph.
FLAT, HNSW = "FLAT", "HNSW"
INDEX_TYPES = (FLAT, HNSW)

# Limits the catalog size, and therefore every collected or broadcast DataFrame with one row per collection.
MAX_COLLECTIONS = 100_000

# Up to this many collections, look values up in a map literal to avoid the extra Spark job of a broadcast join.
_MAX_INLINED = 128

_SETTING_TYPES = {
    "dim": "int",
    "index_type": "string",
    "metric": "string",
    "folder": "string",
}


@dataclass(frozen=True)
class CollectionSpec:
    """Settings for one collection. ``params`` accepts arbitrary keys and stores the values as strings."""

    name: str
    dim: int
    index_type: str = FLAT
    metric: str = L2
    params: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not isinstance(self.dim, int) or self.dim < 1:
            raise ValueError(
                f"dim must be a whole number of at least 1, not {self.dim!r}"
            )
        if self.index_type not in INDEX_TYPES:
            raise ValueError(
                f"index_type must be one of {INDEX_TYPES}, not {self.index_type!r}"
            )
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")
        params = {
            name: str(value)
            for name, value in (self.params or {}).items()
            if value is not None
        }
        object.__setattr__(self, "params", params)

    @property
    def folder(self) -> str:
        """A filesystem-safe directory name, with a hash suffix to avoid collisions between similar names."""
        slug = re.sub(r"[^a-z0-9]+", "-", self.name.lower())[:40]
        return f"{slug}_{hashlib.sha256(self.name.encode()).hexdigest()[:12]}"

    def whole_param(self, name: str, default: int) -> int:
        """Parse a parameter as a positive integer capped at 999,999,999. Return ``default`` if missing or invalid."""
        match = re.fullmatch(r"0*([1-9][0-9]*)", self.params.get(name, ""))
        return min(int(match[1][:10]), 999_999_999) if match else default

    def checked_query(self, vector: Sequence[float]) -> list[float]:
        """Return the query vector as floats. Raises ``ValueError`` if it is invalid for this collection."""
        with np.errstate(over="ignore"):
            query = np.asarray(vector, dtype=np.float32)
        if query.shape != (self.dim,):
            raise ValueError(f"the query must have {self.dim} elements")
        if not np.isfinite(query).all():
            raise ValueError("the query's elements must be finite")
        if self.metric == COSINE and not query.any():
            raise ValueError("a zero query has no cosine distance")
        return query.tolist()


class Catalog(Mapping[str, CollectionSpec]):
    """An immutable mapping of collection names to specs. Input DataFrames need a ``collection_name`` column."""

    def __init__(self, spark: SparkSession, specs: Iterable[CollectionSpec]):
        self.spark = spark
        self._specs = {spec.name: spec for spec in specs}
        if len(self._specs) > MAX_COLLECTIONS:
            raise ValueError(f"a catalog holds at most {MAX_COLLECTIONS} collections")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Catalog":
        settings_df = df.select(
            "collection_name", "dim", "index_type", "metric", "params"
        )
        return cls(
            df.sparkSession,
            (CollectionSpec(*row) for row in settings_df.take(MAX_COLLECTIONS + 1)),
        )

    def __getitem__(self, name: str) -> CollectionSpec:
        return self._specs[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)

    def where(self, predicate: Callable[[CollectionSpec], bool]) -> "Catalog":
        return Catalog(self.spark, filter(predicate, self.values()))

    def only(self, names: Iterable[str]) -> "Catalog":
        """Return a catalog of the named collections. Raises ``KeyError`` for an unknown name."""
        return Catalog(self.spark, (self[name] for name in names))

    @cached_property
    def frame(self) -> DataFrame:
        """A DataFrame with one row per collection, containing its name and settings."""
        specs = self.values()
        columns = {
            "collection_name": pa.array([spec.name for spec in specs], pa.string()),
            "dim": pa.array([spec.dim for spec in specs], pa.int32()),
            "index_type": pa.array([spec.index_type for spec in specs], pa.string()),
            "metric": pa.array([spec.metric for spec in specs], pa.string()),
            "params": pa.array(
                [spec.params for spec in specs], pa.map_(pa.string(), pa.string())
            ),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def attach(
        self, df: DataFrame, *settings: str, keep_unlisted: bool = False
    ) -> DataFrame:
        """Add settings as columns. Rows of unknown collections are dropped, or get nulls if ``keep_unlisted``."""
        if not keep_unlisted:
            df = df.where(in_collections(self))
        for setting in settings:
            values = {name: getattr(spec, setting) for name, spec in self.items()}
            df = with_collection_value(df, setting, _SETTING_TYPES[setting], values)
        return df

    def listed(self, df: DataFrame) -> DataFrame:
        """Filter to records in this catalog's collections and set invalid vectors to null."""
        return (
            self.attach(df, "dim")
            .withColumn("vector", F.when(is_valid(), F.col("vector")))
            .drop("dim")
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Filter to rows in this catalog's collections that have a valid vector."""
        return self.attach(df, "dim").where(is_valid()).drop("dim")

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to this catalog's rows whose vector is usable as a search candidate or query, and add ``metric``."""
        return self.attach(df, "dim", "metric").where(is_usable()).drop("dim")


def in_collections(names: Iterable[str]) -> Column:
    """Build a ``collection_name IN (...)`` predicate that can be pushed down to the scan."""
    return isin_expr("collection_name", names)


def isin_sql(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate, avoiding ``isin``'s JVM call per value. Hex-encoded strings need no escaping."""
    literals = ", ".join(
        f"string(X'{v.encode().hex()}')" if isinstance(v, str) else str(v)
        for v in values
    )
    return f"{column} in ({literals})" if literals else "false"


def isin_expr(column: str, values: Iterable[str | int]) -> Column:
    return F.expr(isin_sql(column, values))


def with_collection_value(
    df: DataFrame, column: str, data_type: str, values: Mapping[str, object]
) -> DataFrame:
    """Add a column from a ``{collection name: value}`` mapping; it is null for other collections."""
    if len(values) <= _MAX_INLINED:
        lookup_map = F.from_json(F.lit(json.dumps(values)), f"map<string, {data_type}>")
        return df.withColumn(column, F.try_element_at(lookup_map, "collection_name"))
    table = pa.table({"collection_name": list(values), column: list(values.values())})
    joined_df = df.drop(column).join(
        F.broadcast(df.sparkSession.createDataFrame(table)), "collection_name", "left"
    )
    return joined_df.withColumn(column, F.col(column).cast(data_type)).select(
        *dict.fromkeys([*df.columns, column])
    )
