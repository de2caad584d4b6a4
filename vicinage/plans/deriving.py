"""Derive collections from existing collections."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.jobs import collections
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.plans.common import OUTLET, SHOP, open_namespace, with_sorted_attr_pairs
from vicinage.session import empty_dataframe
from vicinage.sources.inputs import InputTables


def collection_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the outlet photos into the shop collection field by field; return the shop records with their origin.

    The result is empty if either collection is missing or their dimensions differ.
    """
    inputs = InputTables(spark, data_dir)
    catalog = inputs.catalog.where(lambda spec: spec.name in (OUTLET, SHOP))
    if len(catalog) < 2 or catalog[OUTLET].dim != catalog[SHOP].dim:
        return empty_dataframe(
            spark,
            "record_key string, vector array<float>, attr_pairs array<string>, origin string",
        )
    namespace = collections.recreate_collections(
        open_namespace(spark, target), catalog, inputs["vec_records"]
    )
    merged = collections.merge_collection(namespace, OUTLET, SHOP)
    origins = merged.selectExpr(
        "record_key", "if(stored is null, 'source', 'both') as origin"
    )
    records = with_sorted_attr_pairs(namespace.records([SHOP])).drop("collection_name")
    return records.join(origins, "record_key", "left").fillna("target", ["origin"])


def migrate_metric(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the cosine collections as inner-product collections of unit vectors, and return the copies."""
    inputs = InputTables(spark, data_dir)
    namespace = open_namespace(spark, target)
    collections.copy_as_inner_product(namespace, inputs.catalog, inputs["vec_records"])
    return with_sorted_attr_pairs(namespace.records())


def owner_centroids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each owner's centroid in new collections to make owners searchable, and return the centroids."""
    inputs = InputTables(spark, data_dir)
    namespace = open_namespace(spark, target)
    collections.save_centroids(
        namespace, inputs.catalog, inputs["vec_records"], "owner"
    )
    return namespace.records().selectExpr(
        "collection_name",
        "record_key as owner_name",
        "bigint(attrs.record_count) as record_count",
        "vector",
    )


def reduce_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reduce each L2 collection to a quarter of its dimension with PCA; return the projected vectors."""
    inputs = InputTables(spark, data_dir)
    namespace = open_namespace(spark, target)
    collections.save_reduced(namespace, inputs.catalog, inputs["vec_records"], shrink=4)
    return namespace.records().selectExpr(*RECORD_KEYS, "vector as reduced")
