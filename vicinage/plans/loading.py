"""Bulk loads of matrices and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.jobs import loads
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.indexes import HITS, search
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.plans.common import (
    EMBEDDINGS,
    NUM_NEIGHBOURS,
    open_namespace,
    with_sorted_attr_pairs,
)
from vicinage.sources.inputs import InputTables
from vicinage.sources.namespace import Namespace


def _bulk_load_namespace(inputs: InputTables, target: str | None) -> Namespace:
    namespace = recreate_collections(
        open_namespace(inputs.spark, target), inputs.catalog
    )
    loads.load_matrices(namespace, inputs["matrix_rows"])
    return namespace


def bulk_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the matrices into empty collections, keyed by row number, and return the stored records."""
    return (
        _bulk_load_namespace(InputTables(spark, data_dir), target)
        .records()
        .select(*RECORD_KEYS, "vector")
    )


def bulk_load_verify(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the matrices, reconcile source rows with stored records, drop the collections, and return the counts."""
    inputs = InputTables(spark, data_dir)
    namespace = _bulk_load_namespace(inputs, target)
    verification_report = namespace.save_report(
        "verification", loads.verify_loads(namespace, inputs["matrix_rows"])
    )
    namespace.drop(*inputs.catalog)
    return verification_report


def bulk_load_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the matrices, then save and return each request's ten nearest neighbours."""
    inputs = InputTables(spark, data_dir)
    namespace = _bulk_load_namespace(inputs, target)
    requests = inputs.requests.withColumn("topk", F.lit(NUM_NEIGHBOURS))
    return namespace.save_report(HITS, search(namespace, requests, exact=True))


def bulk_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the matrices into populated collections; return every record marked as inserted, replaced or kept."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    loaded = loads.load_matrices(namespace, inputs["matrix_rows"])
    outcomes = loaded.selectExpr(
        *RECORD_KEYS, "if(stored is null, 'inserted', 'replaced') as outcome"
    )
    return (
        with_sorted_attr_pairs(namespace.records())
        .join(outcomes, RECORD_KEYS, "left")
        .fillna("kept", ["outcome"])
    )


def bulk_load_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Interrupt a series of loads halfway, resume from persisted state only, and return the load ledger."""
    inputs = InputTables(spark, data_dir)
    matrix_rows = inputs["matrix_rows"]
    initial_namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    median_load_id = (
        matrix_rows.select("load_id")
        .distinct()
        .agg(F.percentile_approx("load_id", 0.5))
        .first()[0]
    )
    loads.resume_loads(initial_namespace, matrix_rows, up_to=median_load_id)
    resumed_namespace = Namespace(spark, initial_namespace.folder.path)
    loads.resume_loads(resumed_namespace, matrix_rows)
    return loads.ledger(resumed_namespace)


def bulk_load_numbered(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload each collection's vectors with sequential keys; return them with their source and new keys."""
    inputs = InputTables(spark, data_dir)
    namespace = open_namespace(spark, target)
    loads.load_with_sequential_keys(namespace, inputs.catalog, inputs["vec_records"])
    mapped_records = namespace.records().join(
        namespace.report(loads.KEY_MAPPING), RECORD_KEYS
    )
    return mapped_records.select(
        "collection_name", "source_key", "record_key", "vector"
    )


def collection_from_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a collection from the embeddings, with labels and document metadata as attributes."""
    inputs = InputTables(spark, data_dir)
    attrs_expr = "map('label', string(label), 'lang', lang, 'source', source, 'n_chars', string(n_chars))"
    records = (
        inputs["embeddings"]
        .join(inputs["documents"], F.expr("vec_id = doc_id"), "left")
        .select(
            F.lit(EMBEDDINGS.name).alias("collection_name"),
            F.expr("string(vec_id) as record_key"),
            F.expr("embedding as vector"),
            F.expr(
                f"map_filter({attrs_expr}, (name, text) -> text is not null) as attrs"
            ),
        )
    )
    namespace = recreate_collections(
        open_namespace(spark, target), Catalog(spark, [EMBEDDINGS])
    )
    loads.load_records(namespace, records)
    return with_sorted_attr_pairs(namespace.records([EMBEDDINGS.name])).drop(
        "collection_name"
    )
