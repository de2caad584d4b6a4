"""Build approximate indexes, search them, and measure and tune their recall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.catalog import FLAT, Catalog
from vicinage.functions.attributes import attr, numeric_attr
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.compression import compress, compression_errors, search_codes
from vicinage.jobs.indexes import (
    HITS,
    admitted,
    answer_filtered_requests,
    answer_requests,
    approximate_collections,
    build_indexes,
    rebuild_stale_indexes,
    search,
)
from vicinage.jobs.loads import load_matrices
from vicinage.jobs.scanning import build_postings, matching_keys
from vicinage.jobs.tuning import measure_recall, tune_indexes
from vicinage.jobs.writes import apply_writes
from vicinage.operators.cells import CellCount
from vicinage.operators.index_search import (
    DEFAULT_EF_SEARCH,
    nearest_approx,
    radius_search_indexed,
)
from vicinage.operators.scans import radius_scans
from vicinage.operators.searches import REQUEST_KEYS
from vicinage.operators.validation import IS_VECTOR_WRITE
from vicinage.plans.common import NUM_NEIGHBOURS, open_namespace
from vicinage.sources.inputs import InputTables
from vicinage.sources.namespace import Namespace

TARGET_RECALL = 0.95


def create_indexed_namespace(
    inputs: InputTables, target: str | None, cell_count: CellCount | None = None
) -> Namespace:
    """Save the HNSW collections and build their indexes."""
    catalog = approximate_collections(inputs.catalog)
    namespace = recreate_collections(open_namespace(inputs.spark, target), catalog)
    build_indexes(namespace, catalog, inputs["vec_records"], cell_count)
    return namespace


def create_full_namespace(inputs: InputTables, target: str | None) -> Namespace:
    """Save all collections and build indexes for the HNSW ones."""
    namespace = create_indexed_namespace(inputs, target)
    return recreate_collections(
        namespace,
        inputs.catalog.where(lambda spec: spec.index_type == FLAT),
        inputs["vec_records"],
    )


def _requests_with_defaults(inputs: InputTables) -> DataFrame:
    return inputs.requests.withColumns(
        {"topk": F.lit(NUM_NEIGHBOURS), "ef_search": F.lit(DEFAULT_EF_SEARCH)}
    )


def index_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index each HNSW collection; return the centroid, record count and squared error of each non-empty cell."""
    cells = (
        create_indexed_namespace(InputTables(spark, data_dir), target)
        .cells()
        .where("record_count > 0")
    )
    return cells.select(
        "collection_name", "cell", "centre", "record_count", "squared_error"
    )


def knn_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index the HNSW collections, then save and return ten approximate nearest neighbours per request on them."""
    inputs = InputTables(spark, data_dir)
    namespace = create_indexed_namespace(inputs, target)
    return namespace.save_report(
        HITS, search(namespace, _requests_with_defaults(inputs))
    )


def knn_params(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run each request by index type: exact search for FLAT, index search with its ``ef_search`` for HNSW."""
    inputs = InputTables(spark, data_dir)
    return answer_requests(
        create_full_namespace(inputs, target), inputs["knn_requests"]
    )


def knn_filtered_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find ten approximate neighbours per request among live records priced under 30, using the unfiltered index."""
    inputs = InputTables(spark, data_dir)
    namespace = create_indexed_namespace(inputs, target)
    predicate = (attr("state") == "live") & (numeric_attr("price") < 30)
    return nearest_approx(
        _requests_with_defaults(inputs),
        namespace.index(),
        namespace.indexed,
        REQUEST_KEYS,
        predicate,
    )


def scan_radius_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Search the index for records within each saved scan's radius; a few near the boundary may be missed."""
    inputs = InputTables(spark, data_dir)
    namespace = create_indexed_namespace(inputs, target)
    scans = radius_scans(inputs["saved_scans"], namespace.indexed)
    return radius_search_indexed(scans, namespace.index(), ["scan_id"], exact=False)


def index_refresh_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index the collections, upsert the write log's vectors without a rebuild, and search the updated indexes."""
    inputs = InputTables(spark, data_dir)
    namespace = create_indexed_namespace(inputs, target)
    apply_writes(
        namespace,
        namespace.catalog.attach(inputs["field_writes"].where(IS_VECTOR_WRITE)),
    )
    return search(namespace, _requests_with_defaults(inputs))


def knn_exact_indexed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run exact search for requests on HNSW collections, using the index to prune cells that cannot contain a hit."""
    inputs = InputTables(spark, data_dir)
    return search(create_indexed_namespace(inputs, target), inputs.requests, exact=True)


def index_maintain(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bulk-load into indexed collections, rebuild any indexes that became stale, and report on every index."""
    inputs = InputTables(spark, data_dir)
    namespace = create_indexed_namespace(inputs, target)
    load_matrices(namespace, namespace.catalog.attach(inputs["matrix_rows"]))
    return rebuild_stale_indexes(namespace)


def recall_by_budget(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Measure each request's recall against exact search at ``ef_search`` values of 10, 50, 100 and 200."""
    inputs = InputTables(spark, data_dir)
    return measure_recall(
        create_indexed_namespace(inputs, target),
        inputs.requests,
        (10, 50, 100, 200),
        NUM_NEIGHBOURS,
    )


def index_tune(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Tune and save each HNSW collection's cell count and ``ef_search`` for 95% recall on its own requests."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target),
        approximate_collections(inputs.catalog),
        inputs["vec_records"],
    )
    return tune_indexes(namespace, inputs.requests, TARGET_RECALL, NUM_NEIGHBOURS)


def index_compress(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quantize HNSW collections to one byte per four dimensions; return each code with its quantization error."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target),
        approximate_collections(inputs.catalog),
        inputs["vec_records"],
    )
    compress(namespace)
    return compression_errors(namespace)


def search_compressed(
    catalog: Catalog, records: DataFrame, requests: DataFrame, target: str | None
) -> DataFrame:
    """Save and compress the records at ``target``, quarantine invalid requests, and save the hits of valid ones."""
    namespace = recreate_collections(
        open_namespace(catalog.spark, target), catalog, records
    )
    compress(namespace, catalog)
    with admitted(namespace, catalog, requests) as valid_requests:
        return namespace.save_report(
            HITS, search_codes(namespace, valid_requests, REQUEST_KEYS)
        )


def compress_then_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Search collections without cluster structure by quantized codes, comparing only a subset of the full vectors."""
    inputs = InputTables(spark, data_dir)
    catalog = Catalog.from_frame(inputs["even_collections"])
    return search_compressed(
        catalog, inputs["even_records"], inputs["even_requests"], target
    )


def knn_filtered_compressed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Search live records priced under 30 in collections without cluster structure, and save the hits.

    Posting lists pre-filter the records and quantized codes select candidates; only those are reranked by full vector.
    """
    inputs = InputTables(spark, data_dir)
    catalog = Catalog.from_frame(inputs["even_collections"])
    namespace = recreate_collections(
        open_namespace(spark, target), catalog, inputs["even_records"]
    )
    compress(namespace)
    build_postings(namespace)
    filtered_keys = matching_keys(
        namespace, conditions=[("state", "=", "live"), ("price", "<", 30)]
    )
    return answer_filtered_requests(namespace, inputs["even_requests"], filtered_keys)
