"""Select records by key pattern, radius and attribute filter."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.functions.attributes import sorted_pairs
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.scanning import (
    MATCHES,
    build_postings,
    refresh_matches,
    report_invalid_scans,
    save_standing_matches,
    scan_saved_records,
)
from vicinage.jobs.transfer import export_keys
from vicinage.jobs.writes import apply_writes
from vicinage.operators.neighbours import radius_search
from vicinage.operators.scans import (
    SCAN_KEYS,
    check_scans,
    compute_facets,
    radius_scans,
    run_scans,
)
from vicinage.plans.common import open_namespace, new_output_folder
from vicinage.plans.indexing import create_full_namespace
from vicinage.sources.inputs import InputTables


def _run_scans_with_option(inputs: InputTables, option: str) -> DataFrame:
    scans = check_scans(
        inputs["saved_scans"].select(*SCAN_KEYS, option).where(f"{option} is not null"),
        inputs.catalog,
    )
    return run_scans(scans, inputs["vec_records"], inputs.catalog).drop(
        "collection_name"
    )


def scan_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the record keys to one directory per collection and return them."""
    inputs = InputTables(spark, data_dir)
    return export_keys(
        inputs.catalog, inputs["vec_records"], new_output_folder(spark, target)
    )


def scan_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that match each saved scan's wildcard pattern."""
    return _run_scans_with_option(InputTables(spark, data_dir), "key_pattern")


def scan_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of records whose attributes satisfy each saved scan's conditions."""
    return _run_scans_with_option(InputTables(spark, data_dir), "conditions")


def scan_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records within each saved scan's radius, with their distances."""
    inputs = InputTables(spark, data_dir)
    return radius_search(
        radius_scans(inputs["saved_scans"], inputs.catalog),
        inputs.searchable,
        ["scan_id"],
    )


def scan_combined(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the keys that satisfy all filters of each saved scan, and report invalid scans."""
    inputs = InputTables(spark, data_dir)
    scans = report_invalid_scans(
        open_namespace(spark, target), inputs["saved_scans"], inputs.catalog
    )
    return run_scans(scans, inputs["vec_records"], inputs.catalog).drop(
        "collection_name"
    )


def scan_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and price range per label for each saved scan."""
    inputs = InputTables(spark, data_dir)
    scans = check_scans(inputs["saved_scans"], inputs.catalog)
    return compute_facets(
        run_scans(scans, inputs["vec_records"], inputs.catalog, in_detail=True),
        "label",
        "price",
    )


def write_then_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the write log to indexed collections, then persist and return the saved scans' matches."""
    inputs = InputTables(spark, data_dir)
    namespace = create_full_namespace(inputs, target)
    apply_writes(namespace, inputs["field_writes"])
    matches = scan_saved_records(namespace, inputs["saved_scans"]).withColumn(
        "attr_pairs", sorted_pairs("attrs")
    )
    return namespace.save_report(
        MATCHES, matches.select("scan_id", "record_key", "distance", "attr_pairs")
    )


def scan_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save scan matches using key and attribute indexes, apply the write log, and return added or removed matches."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    build_postings(namespace)
    save_standing_matches(namespace, inputs["saved_scans"])
    with namespace.atomic():
        return refresh_matches(
            namespace, apply_writes(namespace, inputs["field_writes"])
        )
