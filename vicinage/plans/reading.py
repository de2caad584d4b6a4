"""Batch point lookups by record key."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.daily import run_daily_batches
from vicinage.operators import lookups
from vicinage.operators.history import fields_as_of
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.operators.validation import accepted, check_writes
from vicinage.plans.common import open_namespace
from vicinage.sources.inputs import InputTables


def get_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fields of each requested record, with the vector formatted as text."""
    inputs = InputTables(spark, data_dir)
    return lookups.get_records(inputs.lookups(), inputs.records).drop(*RECORD_KEYS)


def get_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested record's vector, or a status explaining why it is missing."""
    inputs = InputTables(spark, data_dir)
    return lookups.get_vectors(inputs.lookups(), inputs.records, inputs.catalog).drop(
        *RECORD_KEYS
    )


def get_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's fields in the requested order, with null for a missing record or field."""
    inputs = InputTables(spark, data_dir)
    return lookups.get_fields(
        inputs.catalog.attach(inputs.lookups("field_names")), inputs.records
    ).drop(*RECORD_KEYS)


def get_fields_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's fields as of its request time, reconstructed from the write log."""
    inputs = InputTables(spark, data_dir)
    timestamped_lookups = inputs.catalog.attach(
        inputs.lookups("field_names", "requested_at")
    ).where("requested_at is not null")
    return fields_as_of(
        timestamped_lookups,
        accepted(check_writes(inputs["field_writes"], inputs.catalog)),
        inputs.records,
    )


def write_then_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each day's writes into the stored collections, then run that day's lookups."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    return run_daily_batches(
        namespace, inputs["field_writes"], inputs["lookup_requests"]
    ).drop("answered_on")
