"""Data profiling reports for collections."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.operators import profiles
from vicinage.plans.common import NUM_NEIGHBOURS
from vicinage.sources.inputs import InputTables


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per collection, with unsearchable records broken down by reason."""
    inputs = InputTables(spark, data_dir)
    return profiles.count_searchable(inputs["vec_records"], inputs.catalog)


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's attributes, including how many values support numeric filters."""
    inputs = InputTables(spark, data_dir)
    return profiles.profile_attributes(inputs.records)


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radii around each saved scan's vector that select 1, 5, 25 and 50 percent of its collection."""
    inputs = InputTables(spark, data_dir)
    queries = inputs.catalog.usable(inputs["saved_scans"])
    return profiles.compute_distance_quantiles(
        queries, inputs.searchable, "scan_id", percents=(1, 5, 25, 50)
    )


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid record's L2, IP and cosine distance from its collection's first vector."""
    inputs = InputTables(spark, data_dir)
    return profiles.score_against_first(inputs.catalog.valid(inputs["vec_records"]))


def metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the top-10 overlap between each collection's configured metric and each of the three metrics."""
    inputs = InputTables(spark, data_dir)
    return profiles.metric_agreement(inputs.requests, inputs.searchable, NUM_NEIGHBOURS)
