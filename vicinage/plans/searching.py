"""Exact nearest-neighbour and radius searches for query vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.collection import Collection
from vicinage.functions.distance import IP
from vicinage.functions.vectors import is_valid
from vicinage.jobs.indexes import HITS, admitted
from vicinage.operators import searches
from vicinage.operators.graphs import more_like_this
from vicinage.operators.history import nearest_as_of
from vicinage.operators.neighbours import nearest, radius_search
from vicinage.operators.scans import nearest_filtered
from vicinage.operators.searches import REQUEST_KEYS
from vicinage.operators.skew import filter_by_keys
from vicinage.operators.upserts import RECORD_KEYS, build_vector_patches
from vicinage.operators.validation import IS_VECTOR_WRITE, accepted, check_writes
from vicinage.plans.common import EMBEDDINGS, NUM_NEIGHBOURS, open_namespace
from vicinage.session import checkpoint
from vicinage.sources.inputs import InputTables

# A query within this distance of a stored record is treated as a near-duplicate.
NEAR_DUPLICATE_RADIUS = 0.05


def _valid_vector_writes(inputs: InputTables) -> DataFrame:
    return accepted(
        check_writes(inputs["field_writes"].where(IS_VECTOR_WRITE), inputs.catalog)
    )


def nearest_embeddings(
    spark: SparkSession, path: str, query: Sequence[float], k: int
) -> DataFrame:
    """Return the ``k`` nearest rows in an embeddings file. Raises for an invalid query or a negative ``k``."""
    return Collection.from_parquet(
        spark, path, EMBEDDINGS, key="vec_id bigint", vector="embedding"
    ).knn(query, k)


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of the first valid embedding, reading the file directly."""
    inputs = InputTables(spark, data_dir)
    valid_embeddings = (
        inputs["embeddings"]
        .selectExpr("vec_id", "embedding as vector")
        .where(is_valid(EMBEDDINGS.dim))
    )
    first_row = valid_embeddings.orderBy("vec_id").first()
    # With no valid embeddings the result is empty for any query, so use a zero vector as a placeholder.
    query = first_row.vector if first_row else [0.0] * EMBEDDINGS.dim
    return nearest_embeddings(spark, inputs.path("embeddings"), query, NUM_NEIGHBOURS)


def knn_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run an exact k-NN search with each request's ``topk``; save the hits and quarantine invalid requests."""
    inputs = InputTables(spark, data_dir)
    namespace = open_namespace(spark, target)
    with admitted(namespace, inputs.catalog, inputs["knn_requests"]) as requests:
        return namespace.save_report(
            HITS, nearest(requests, inputs.searchable, REQUEST_KEYS)
        )


def knn_with_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hits enriched with label, title and price for display."""
    inputs = InputTables(spark, data_dir)
    return searches.nearest_with_attributes(
        inputs.requests, inputs.searchable, ["label", "title", "price"]
    )


def knn_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved scan's ten nearest neighbours, pre-filtered by its key pattern and conditions."""
    inputs = InputTables(spark, data_dir)
    return nearest_filtered(
        inputs["saved_scans"], inputs["vec_records"], inputs.catalog, NUM_NEIGHBOURS
    )


def knn_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each requested record, excluding the record itself."""
    inputs = InputTables(spark, data_dir)
    return more_like_this(inputs.lookups(), inputs.searchable, NUM_NEIGHBOURS).drop(
        *RECORD_KEYS
    )


def knn_across_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's hits across all collections with the same dimension and metric."""
    inputs = InputTables(spark, data_dir)
    return searches.nearest_across_collections(inputs.requests, inputs.searchable)


def knn_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hits deduplicated by owner, so one owner's near-duplicates cannot dominate."""
    inputs = InputTables(spark, data_dir)
    hits = searches.nearest_distinct(
        inputs.requests, inputs.searchable, "owner", "owner_name"
    )
    return hits.select("request_id", "hit_rank", "owner_name", "record_key", "distance")


def knn_multi_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten records nearest to any of a session's query vectors, per session and collection."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.requests.where("session_id is not null")
    return searches.nearest_to_any(
        requests, inputs.searchable, ["session_id", "collection_name"], NUM_NEIGHBOURS
    )


def knn_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per record to identify records that dominate results or are never returned."""
    inputs = InputTables(spark, data_dir)
    return searches.count_hits(inputs.requests, inputs.searchable)


def knn_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hits as of its request time, using vectors reconstructed from the write log."""
    inputs = InputTables(spark, data_dir)
    return nearest_as_of(
        inputs.requests,
        _valid_vector_writes(inputs),
        inputs["vec_records"],
        inputs.catalog,
    )


def knn_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each request's hits, refresh them with the vector writes, and return added, removed or re-ranked hits."""
    inputs = InputTables(spark, data_dir)
    namespace = open_namespace(spark, target)
    requests = checkpoint(inputs.requests)
    old_hits = namespace.save_report(
        HITS, nearest(requests, inputs.searchable, [*REQUEST_KEYS, "collection_name"])
    )

    updates = checkpoint(
        build_vector_patches(_valid_vector_writes(inputs), "seq").select(
            *RECORD_KEYS, "vector"
        )
    )
    searchable_updates = inputs.catalog.usable(updates)
    records = filter_by_keys(
        inputs.searchable.drop("attrs"), updates.select(*RECORD_KEYS), "left_anti"
    ).unionByName(searchable_updates)
    new_hits = namespace.save_report(
        HITS,
        searches.refresh_hits(
            requests, old_hits, updates, searchable_updates, records, "request_id"
        ),
    )
    return searches.diff_rankings(old_hits, new_hits, "request_id")


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicates and near-duplicates of each request's vector, for L2 and COSINE collections only."""
    inputs = InputTables(spark, data_dir)
    queries = inputs.requests.where(F.col("metric") != IP).withColumn(
        "max_dist", F.lit(NEAR_DUPLICATE_RADIUS)
    )
    return radius_search(queries, inputs.searchable, REQUEST_KEYS)
