"""Input tables and their explicit schemas. Schemas are never inferred from the files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vicinage.catalog import Catalog

SCHEMAS = {
    "vec_collections": "collection_name string, dim int, index_type string, metric string, params map<string, string>",
    "vec_records": "collection_name string, record_key string, vector array<float>, attrs map<string, string>",
    "field_writes": """seq bigint, call_id bigint, collection_name string, record_key string, field_name string,
        field_value string, written_at timestamp_ntz, logged_at timestamp_ntz""",
    "matrix_rows": "load_id bigint, collection_name string, pos bigint, vector array<float>",
    "vector_lines": "line_id bigint, collection_name string, record_key string, vector_text string",
    "knn_requests": """request_id bigint, session_id bigint, collection_name string, topk int, vector array<float>,
        ef_search int, requested_at timestamp_ntz""",
    "lookup_requests": """lookup_id bigint, collection_name string, record_key string, field_names array<string>,
        requested_at timestamp_ntz""",
    "saved_scans": """scan_id bigint, collection_name string, key_pattern string, vector array<float>, max_dist double,
        conditions array<struct<attr: string, op: string, operand: string>>""",
    "catalog_commands": """command_id bigint, verb string, collection_name string, dim int, index_type string,
        metric string, params map<string, string>, name_pattern string""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# A second namespace with uniformly distributed vectors that form no clusters.
SCHEMAS |= {
    "even_collections": SCHEMAS["vec_collections"],
    "even_records": SCHEMAS["vec_records"],
    "even_requests": SCHEMAS["knn_requests"],
}


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read Parquet files using the given table's schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


class InputTables:
    """A directory of input tables, each stored as a ``<table>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, table, self.path(table))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_frame(self["vec_collections"])

    @cached_property
    def records(self) -> DataFrame:
        """Stored records of the catalog's collections, with invalid vectors set to null."""
        return self.catalog.listed(self["vec_records"])

    @cached_property
    def searchable(self) -> DataFrame:
        """Stored records that are eligible for search."""
        return self.catalog.usable(self["vec_records"])

    @cached_property
    def requests(self) -> DataFrame:
        """Nearest-neighbour requests with a usable vector, deduplicated by ``request_id``."""
        return self.catalog.usable(self["knn_requests"]).dropDuplicates(["request_id"])

    def lookups(self, *extra_columns: str) -> DataFrame:
        """Return the distinct lookups with their ID, collection, key and ``extra_columns``."""
        return (
            self["lookup_requests"]
            .select("lookup_id", "collection_name", "record_key", *extra_columns)
            .distinct()
        )
