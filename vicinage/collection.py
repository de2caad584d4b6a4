"""Method-based API for working with a single collection."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vicinage.catalog import FLAT, Catalog, CollectionSpec, isin_expr
from vicinage.functions.attributes import (
    Conditions,
    conditions_column,
    passes_conditions,
    with_numeric_operands,
)
from vicinage.functions.distance import L2, distance
from vicinage.functions.patterns import matches
from vicinage.functions.vectors import is_usable
from vicinage.jobs.compression import compress, search_codes
from vicinage.jobs.filtered_search import search_within_keys
from vicinage.jobs.indexes import build_indexes
from vicinage.jobs.links import current_neighbours
from vicinage.jobs.scanning import build_postings, execute_validated_scans
from vicinage.jobs.writes import upsert
from vicinage.operators import lookups
from vicinage.operators.index_search import nearest_approx
from vicinage.operators.neighbours import nearest
from vicinage.operators.ordering import number_rows
from vicinage.operators.routing import route_by_radius, build_routing_table
from vicinage.operators.scans import check_scans
from vicinage.operators.scoring import to_vectors
from vicinage.operators.upserts import (
    FIELD_KEYS,
    RECORD_KEYS,
    build_field_patches,
    build_vector_patches,
)
from vicinage.operators.validation import accepted, check_vectors, check_writes
from vicinage.session import checkpoint
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import CODES, KEY_POSTINGS

Keys = DataFrame | Sequence[str]
Predicate = Column | str | None
Radius = tuple[Sequence[float], float] | None


def _validate_k(k: int) -> int:
    if k < 0:
        raise ValueError("k must not be negative")
    return k


class Collection:
    """Scans, searches and lookups over any DataFrame with ``record_key``, ``vector`` and, optionally, ``attrs``.

    The DataFrame does not need to be saved first. Vectors that do not match the spec are treated as missing.
    """

    def __init__(self, spec: CollectionSpec, records: DataFrame):
        self.spec = spec
        self._catalog = Catalog(records.sparkSession, [spec])
        if "attrs" not in records.columns:
            records = records.withColumn(
                "attrs", F.expr("cast(map() as map<string, string>)")
            )
        self._records = records

    @staticmethod
    def from_parquet(
        spark: SparkSession, path: str, spec: CollectionSpec, key: str, vector: str
    ) -> "Collection":
        """Read a collection from Parquet, given the ``key`` column's name and type and the ``vector`` column's name."""
        df = spark.read.schema(f"{key}, {vector} array<float>").parquet(path)
        return Collection(spec, df.toDF("record_key", "vector"))

    @property
    def records(self) -> DataFrame:
        return self._records.select(
            F.col("record_key").cast("string"),
            F.col("vector").cast("array<float>"),
            "attrs",
        )

    def count(self) -> int:
        """Return the number of records, including those without a vector."""
        return self.records.count()

    def score(self, query: Sequence[float], where: Predicate = None) -> DataFrame:
        """Return the searchable records with their ``distance`` from the query."""
        query_vector = F.lit(np.array(self.spec.checked_query(query), np.float32))
        records = self.records if where is None else self.records.where(where)
        usable_records = records.where(is_usable(self.spec.dim, self.spec.metric))
        return usable_records.withColumn(
            "distance", distance(self.spec.metric, F.col("vector"), query_vector)
        )

    def scan(
        self,
        pattern: str | None = None,
        radius: Radius = None,
        where: Predicate = None,
        conditions: Conditions = (),
    ) -> DataFrame:
        """Return the keys that match all given filters, in a single pass without a shuffle.

        :param pattern: a wildcard pattern for the key.
        :param radius: a query vector and the maximum distance from it, inclusive.
        :param where: a Spark predicate on the record, such as ``numeric_attr("price") < 30``.
        :param conditions: attribute filters such as ``("price", "<", 30)``. Unlike ``where``, these can use postings.
        """
        if radius is not None:
            query, max_dist = radius
            if np.isnan(max_dist):
                raise ValueError("the radius must be a number")
            records = self.score(query, where).where(
                F.col("distance") <= float(max_dist)
            )
        else:
            records = self.records if where is None else self.records.where(where)
        if pattern is not None:
            records = records.where(matches(F.col("record_key"), pattern))
        if conditions:
            records = records.where(
                passes_conditions(with_numeric_operands(conditions_column(conditions)))
            )
        return records.select("record_key")

    def knn(self, query: Sequence[float], k: int, where: Predicate = None) -> DataFrame:
        """Return ``hit_rank``, ``record_key`` and ``distance`` of the exact ``k`` nearest records.

        Ties are broken by key. Each task computes a local top ``k``, so only those rows leave the executors.
        """
        sort_cols = ["distance", "record_key"]
        hits = (
            self.score(query, where)
            .select(*sort_cols)
            .orderBy(*sort_cols)
            .limit(_validate_k(k))
        )
        rank = F.row_number().over(
            Window.partitionBy(F.isnull("record_key")).orderBy(*sort_cols)
        )
        return hits.select(rank.alias("hit_rank"), "record_key", "distance")

    def knn_join(
        self, queries: DataFrame, k: int, where: Predicate = None
    ) -> DataFrame:
        """Run ``knn`` for each row of ``query_id`` and ``vector``. Queries with an unusable vector return no hits."""
        records = self._named(
            self.records if where is None else self.records.where(where)
        )
        return nearest(
            self._usable_queries(queries),
            self._catalog.usable(records),
            ["query_id"],
            _validate_k(k),
        )

    def get_records(self, keys: Keys) -> DataFrame:
        """Return ``field_name`` and ``field_value`` for every field; the vector is returned as text in field VECTOR."""
        return lookups.get_records(*self._look_up(keys)).drop("collection_name")

    def get_vectors(self, keys: Keys) -> DataFrame:
        """Return each key's ``vector``, or null with the reason in ``status``."""
        return lookups.get_vectors(*self._look_up(keys), self._catalog).drop(
            "collection_name"
        )

    def get_fields(self, keys: Keys, fields: Sequence[str]) -> DataFrame:
        """Return the requested fields for each key, null where missing; ``field_pos`` gives the request order."""
        keys_df, records = self._look_up(keys)
        requests = keys_df.withColumn(
            "field_names", F.lit(list(fields)).cast("array<string>")
        )
        return lookups.get_fields(requests, records).drop("collection_name")

    def _named(self, df: DataFrame) -> DataFrame:
        column_types = {
            "record_key": "string",
            "vector": "array<float>",
            "field_value": "string",
        }
        cast_cols = {
            name: F.col(name).cast(dtype)
            for name, dtype in column_types.items()
            if name in df.columns
        }
        return df.withColumns({"collection_name": F.lit(self.spec.name), **cast_cols})

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return self._catalog.usable(self._named(queries))

    def _records_with(self, keys: list[str]) -> DataFrame:
        return self.records.where(isin_expr("record_key", keys))

    def _look_up(self, keys: Keys) -> tuple[DataFrame, DataFrame]:
        """Return the lookup keys and the records to join them to. A list of keys is also pushed down as a filter."""
        if isinstance(keys, DataFrame):
            records = self.records
        else:
            key_list = [keys] if isinstance(keys, str) else [str(key) for key in keys]
            records = self._records_with(key_list)
            keys = records.sparkSession.createDataFrame(
                pa.table({"record_key": pa.array(key_list, pa.string())})
            )
        return self._named(keys), self._catalog.listed(self._named(records))


class SavedCollection(Collection):
    """A collection stored in a namespace, with support for writes and indexing.

    Writes return the number of newly added fields. If any row is invalid, the write raises and changes nothing;
    the functions in ``vicinage.jobs`` quarantine such rows instead. Rows that set the same field must have the same
    value, unless a ``seq`` column orders them.
    """

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace.catalog[name], namespace.records([]))
        self.namespace = namespace

    @classmethod
    def create(
        cls,
        namespace: Namespace,
        name: str,
        dim: int,
        index_type: str = FLAT,
        metric: str = L2,
        params: dict[str, object] | None = None,
    ) -> "SavedCollection":
        namespace.create(CollectionSpec(name, dim, index_type, metric, params or {}))
        return cls(namespace, name)

    @property
    def records(self) -> DataFrame:
        return self.namespace.records([self.spec.name]).select(
            "record_key", "vector", "attrs"
        )

    def describe(self) -> dict[str, str]:
        """Return the collection's settings, parameters and ``data_count`` as strings."""
        return {
            row.property: row.property_value
            for row in self.namespace.describe([self.spec.name]).collect()
        }

    def set_vectors(self, df: DataFrame) -> int:
        """Upsert the ``vector`` of each ``record_key``, leaving attributes unchanged."""
        validated_df = check_vectors(self._named(df), self._catalog, "record_key")
        return self._write(
            build_vector_patches(
                self._all_valid(validated_df, RECORD_KEYS, "vector"), "seq"
            )
        )

    def set_field(self, df: DataFrame, field: str) -> int:
        """Set one field of each ``record_key`` to its ``field_value``."""
        return self.set_fields(df.withColumn("field_name", F.lit(field)))

    def set_fields(self, df: DataFrame) -> int:
        """Upsert rows of ``record_key``, ``field_name`` and ``field_value``. The VECTOR field takes vector text."""
        validated_df = check_writes(self._named(df), self._catalog)
        return self._write(
            build_field_patches(
                self._all_valid(validated_df, FIELD_KEYS, "field_value")
            )
        )

    def bulk_load(
        self, matrix: DataFrame | np.ndarray, order_by: Sequence[str] = ()
    ) -> int:
        """Store each row of a matrix, keyed by its zero-based row number.

        ``matrix`` is a NumPy array, or a DataFrame with ``vector`` and either ``pos`` or the ``order_by`` columns.
        """
        if isinstance(matrix, np.ndarray):
            table = pa.table(
                {
                    "pos": np.arange(len(matrix)),
                    "vector": to_vectors(matrix.astype(np.float32)),
                }
            )
            matrix = self.namespace.spark.createDataFrame(table)
        elif order_by:
            matrix = number_rows(
                self._named(matrix), ["collection_name"], order_by, "pos"
            )
        return self.set_vectors(matrix.selectExpr("pos as record_key", "vector"))

    def build_index(self) -> None:
        """Build the approximate index of an HNSW collection. Searches are exact until it is built."""
        if self.spec.index_type == FLAT:
            raise ValueError("a FLAT collection is always searched exactly")
        build_indexes(self.namespace, [self.spec.name])

    def compress(self) -> None:
        """Quantize the vectors of an HNSW collection. Later searches use the codes and do not require clustering."""
        if self.spec.index_type == FLAT:
            raise ValueError("a FLAT collection is always searched exactly")
        compress(self.namespace, [self.spec.name])

    def build_postings(self) -> None:
        """Build inverted indexes on keys and attributes, so pattern and condition scans can skip reading records."""
        build_postings(self.namespace, [self.spec.name])

    def neighbours(self) -> DataFrame:
        """Return ``M`` near neighbours per record: ``record_key``, ``hit_rank``, ``neighbour_key`` and ``distance``.

        The first call builds and saves the graph using ``ef_construct``. Later calls update it incrementally
        to reflect writes.
        """
        return current_neighbours(self.namespace, [self.spec.name]).drop(
            "collection_name"
        )

    def scan(
        self,
        pattern: str | None = None,
        radius: Radius = None,
        where: Predicate = None,
        conditions: Conditions = (),
    ) -> DataFrame:
        """Return the keys that match all given filters.

        With an index, a radius scan reads only the cells it overlaps. Otherwise, pattern and condition filters use
        postings if available.
        """
        full_scan = super().scan(pattern, radius, where, conditions)
        use_cells = radius is not None and self.spec.name in self.namespace.indexed
        use_postings = (
            pattern is not None or conditions
        ) and self.spec.name in self.namespace.having(KEY_POSTINGS)
        if not (use_cells or use_postings):
            return full_scan
        options = pa.table(
            {
                "scan_id": [0],
                "key_pattern": pa.array([pattern], pa.string()),
                "vector": pa.array(
                    [radius and self.spec.checked_query(radius[0])],
                    pa.list_(pa.float32()),
                ),
                "max_dist": pa.array([radius and float(radius[1])], pa.float64()),
            }
        )
        scans = self._named(self.namespace.spark.createDataFrame(options))
        scans = scans.withColumn("conditions", conditions_column(conditions))
        if use_cells:
            members, cells = self.namespace.index([self.spec.name])
            probes = route_by_radius(
                self._catalog.usable(scans), build_routing_table(cells)
            )
            cell_filter = isin_expr(
                "cell", sorted(row.cell for row in probes.select("cell").collect())
            )
            return Collection(self.spec, members.where(cell_filter)).scan(
                pattern, radius, where, conditions
            )
        keys = execute_validated_scans(
            self.namespace, check_scans(scans, self._catalog), in_detail=False
        ).select("record_key")
        return (
            keys
            if where is None
            else self._look_up(keys)[1].where(where).select("record_key")
        )

    def knn(
        self,
        query: Sequence[float],
        k: int,
        where: Predicate = None,
        ef_search: int | None = None,
        among: Keys | None = None,
    ) -> DataFrame:
        """Return the ``k`` nearest records. With an index or codes, search is approximate and tuned by ``ef_search``.

        ``among`` restricts the search to the given keys, such as the result of a ``scan``. For a small key set, only
        those records are read and the search is exact.
        """
        if (
            among is None
            and self.spec.name not in self.namespace.indexed
            and not self._is_compressed
        ):
            return super().knn(query, k, where)
        queries = pa.table(
            {"query_id": [0], "vector": [self.spec.checked_query(query)]}
        )
        hits = self.knn_join(
            self.namespace.spark.createDataFrame(queries), k, where, ef_search, among
        )
        return hits.drop("query_id").orderBy("hit_rank").limit(k)

    def knn_join(
        self,
        queries: DataFrame,
        k: int,
        where: Predicate = None,
        ef_search: int | None = None,
        among: Keys | None = None,
    ) -> DataFrame:
        search_params = {
            "topk": F.lit(_validate_k(k)),
            "ef_search": F.lit(ef_search).cast("int"),
        }
        requests = self._usable_queries(queries).withColumns(search_params)
        indexed = self.namespace.indexed
        # Codes do not store attributes, so resolve the predicate to its matching keys first.
        if among is not None or (where is not None and self._is_compressed):
            return search_within_keys(
                self.namespace, requests, self._passing_keys(among, where), ["query_id"]
            )
        if self._is_compressed:
            return search_codes(self.namespace, requests, ["query_id"]).drop("scored")
        if self.spec.name not in indexed:
            return super().knn_join(queries, k, where)
        return nearest_approx(
            requests,
            self.namespace.index([self.spec.name]),
            indexed,
            ["query_id"],
            where,
        )

    @property
    def _is_compressed(self) -> bool:
        return self.spec.name in self.namespace.having(CODES)

    def _passing_keys(self, among: Keys | None, where: Predicate) -> DataFrame:
        if where is None:
            return (
                self._named(among)
                if isinstance(among, DataFrame)
                else self._look_up(among)[0]
            )
        return self._named(
            (self.records if among is None else self._look_up(among)[1]).where(where)
        )

    def _records_with(self, keys: list[str]) -> DataFrame:
        return self.namespace.records([self.spec.name], keys).select(
            "record_key", "vector", "attrs"
        )

    def _look_up(self, keys: Keys) -> tuple[DataFrame, DataFrame]:
        return (
            self.namespace.look_up(self._named(keys))
            if isinstance(keys, DataFrame)
            else super()._look_up(keys)
        )

    @staticmethod
    def _all_valid(df: DataFrame, key_cols: list[str], value_col: str) -> DataFrame:
        df = checkpoint(df if "seq" in df.columns else df.withColumn("seq", F.lit(0)))
        invalid_row = df.where("reason is not null or seq is null").first()
        if invalid_row:
            raise ValueError(
                f"invalid write to {invalid_row.record_key!r}: {invalid_row.reason or 'no_seq'}"
            )
        conflict_flags = df.groupBy(*key_cols, "seq").agg(
            F.expr(f"min({value_col}) != max({value_col}) as differ")
        )
        conflict = conflict_flags.where("differ").first()
        if conflict:
            raise ValueError(
                f"conflicting writes to {conflict.record_key!r}; order them with a seq column"
            )
        return accepted(df)

    def _write(self, patches: DataFrame) -> int:
        return upsert(self.namespace, patches).agg(F.sum("added")).first()[0] or 0
