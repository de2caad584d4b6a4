"""Constants and helpers shared by the plans."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from vicinage.catalog import CollectionSpec
from vicinage.functions.attributes import sorted_pairs
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import new_temp_path
from vicinage.sources.files import Folder
from vicinage.sources.namespace import Namespace

# Default number of neighbours to return when the request does not specify one.
NUM_NEIGHBOURS = 10

EMBEDDINGS = CollectionSpec("embeddings", dim=64)
OUTLET, SHOP = "outlet-photos", "shop-photos"


def new_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a new output path for a run: the first unused ``run-<n>`` under ``target`` if given, else a temp path."""
    if not target:
        return new_temp_path(spark, "output")
    folder = Folder(spark, target)
    return folder / next(
        name
        for run_number in count(1)
        if not folder.exists(name := f"run-{run_number}")
    )


def open_namespace(spark: SparkSession, target: str | None) -> Namespace:
    """Open the namespace for a run, clearing its quarantines so they hold only this run's rejected rows."""
    namespace = Namespace(spark, target or new_temp_path(spark, "output"))
    namespace.clear_quarantines()
    return namespace


def with_sorted_attr_pairs(records: DataFrame) -> DataFrame:
    """Return records with their attributes as sorted ``name=value`` strings, so that they can be compared."""
    return records.select(
        *RECORD_KEYS, "vector", sorted_pairs("attrs").alias("attr_pairs")
    )
