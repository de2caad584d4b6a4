"""Apply, validate and analyse a log of field writes."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.jobs.collections import verify_catalog, recreate_collections
from vicinage.jobs.indexes import answer_requests
from vicinage.jobs.writes import REJECTED_WRITES, apply_writes, tag_matches
from vicinage.operators.lookups import all_fields
from vicinage.operators.upserts import (
    FIELD_KEYS,
    RECORD_KEYS,
    compact_log,
    count_replies,
    compute_net_changes,
)
from vicinage.operators.validation import (
    IS_VECTOR_WRITE,
    accepted,
    check_writes,
    rejected,
)
from vicinage.plans.common import open_namespace, with_sorted_attr_pairs
from vicinage.sources.inputs import InputTables


def upsert_fields(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the log's vector and attribute writes into the stored collections and return all resulting records."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    apply_writes(namespace, inputs["field_writes"])
    return with_sorted_attr_pairs(namespace.records())


def upsert_vectors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert only the vector writes and return the affected records, labelled inserted, filled or replaced."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    upserted_df = apply_writes(namespace, inputs["field_writes"].where(IS_VECTOR_WRITE))
    outcome = "case when stored is null then 'inserted' when stored.had_vector then 'replaced' else 'filled' end"
    return with_sorted_attr_pairs(namespace.records()).join(
        upserted_df.selectExpr(*RECORD_KEYS, f"{outcome} as outcome"), RECORD_KEYS
    )


def tag_scan_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Set ``segment`` on every record that matches a saved scan and return those records' updated attributes."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    tagged_df = tag_matches(namespace, inputs["saved_scans"], "segment")
    return with_sorted_attr_pairs(
        namespace.records().join(tagged_df, RECORD_KEYS, "left_semi")
    ).drop("vector")


def write_then_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Populate empty collections from the log, then save and return the exact k-NN results for the requests."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    apply_writes(namespace, inputs["field_writes"])
    return answer_requests(namespace, inputs["knn_requests"], exact=True)


def write_read_back(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full collection lifecycle: create, write, read back every field, and drop."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    verify_catalog(namespace, inputs.catalog)
    apply_writes(namespace, inputs["field_writes"])
    fields_df = namespace.save_report(
        "fields", all_fields(namespace.records(inputs.catalog))
    )
    namespace.drop(*inputs.catalog)
    return fields_df


def write_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added fields (the call's reply), overwritten fields and rejected writes for each write call."""
    inputs = InputTables(spark, data_dir)
    return count_replies(
        check_writes(inputs["field_writes"], inputs.catalog), inputs.records
    )


def write_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the log without applying it; quarantine each invalid write in full and return it with its reason."""
    inputs = InputTables(spark, data_dir)
    writes_df = inputs["field_writes"]
    rejected_df = rejected(check_writes(writes_df, inputs.catalog), writes_df)
    return (
        open_namespace(spark, target)
        .save_report(REJECTED_WRITES, rejected_df)
        .select("seq", *FIELD_KEYS, "reason")
    )


def write_log_compact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save an equivalent, compacted log that contains only the latest valid write for each field."""
    inputs = InputTables(spark, data_dir)
    compacted_df = compact_log(
        accepted(check_writes(inputs["field_writes"], inputs.catalog))
    )
    report_df = open_namespace(spark, target).save_report("compacted_log", compacted_df)
    return report_df.select(*FIELD_KEYS, "seq", "field_value", "superseded")


def upsert_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the net changes that the log would make, with old and new values, without modifying the records."""
    inputs = InputTables(spark, data_dir)
    changes_df = compute_net_changes(
        accepted(check_writes(inputs["field_writes"], inputs.catalog)), inputs.records
    )
    return open_namespace(spark, target).save_report("changes", changes_df)
