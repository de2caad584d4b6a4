"""Create, describe, list and drop collections."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.functions.attributes import sorted_pairs
from vicinage.jobs.collections import run_script, recreate_collections
from vicinage.operators import commands
from vicinage.plans.common import open_namespace
from vicinage.sources.inputs import InputTables


def collection_describe(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save all collections and return their settings, parameters and record counts as string key-value pairs."""
    inputs = InputTables(spark, data_dir)
    return recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    ).describe()


def collection_lifecycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the script on a saved catalog; return the outcome and resulting collection count of each CREATE and DROP."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    initial_catalog = namespace.catalog
    return commands.build_replies(
        run_script(namespace, inputs["catalog_commands"]), initial_catalog
    )


def collection_list_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the script on a saved catalog; return the collection names each LIST matches at its point in the script."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    initial_catalog = namespace.catalog
    return commands.build_listings(
        run_script(namespace, inputs["catalog_commands"]), initial_catalog
    )


def collection_drop_recreate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the script on populated collections; return the settings and record counts of the resulting collections."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    run_script(namespace, inputs["catalog_commands"])
    return namespace.collections().select(
        "collection_name",
        "dim",
        "index_type",
        "metric",
        sorted_pairs("params").alias("param_pairs"),
        "data_count",
    )
