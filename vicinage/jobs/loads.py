"""Bulk load matrices given as rows of ``load_id``, ``collection_name``, ``pos`` and ``vector``.

Each row's record key is its position as a decimal string. Positions restart with every load, so loads into the same
collection target the same keys, and the highest ``load_id`` takes precedence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage.catalog import Catalog, with_collection_value
from vicinage.functions.vectors import is_close
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.writes import quarantine_rejected, upsert
from vicinage.operators.ordering import number_rows
from vicinage.operators.skew import filter_by_keys, salted_join
from vicinage.operators.upserts import RECORD_KEYS, as_patches, build_vector_patches
from vicinage.operators.validation import accepted, check_vectors
from vicinage.sources.namespace import Namespace

LOAD = ["load_id", "collection_name"]
LEDGER = "ledger"
REJECTED_ROWS = "rejected_rows"
REJECTED_RECORDS = "rejected_records"
KEY_MAPPING = "key_mapping"

_LEDGER_SCHEMA = """load_id bigint, collection_name string, added bigint, overwritten bigint, rejected bigint,
    data_count bigint, collection_id string"""
_TOLERANCE = 1e-6


def _validate_matrix_rows(rows: DataFrame, catalog: Catalog) -> DataFrame:
    return check_vectors(rows, catalog, "pos").withColumn(
        "record_key", F.col("pos").cast("string")
    )


def _ledger(
    validated: DataFrame, merged: DataFrame, collections_before: DataFrame
) -> DataFrame:
    """Build ledger entries. A new record counts as added by its first load and as overwritten by every later one."""
    rows = validated.selectExpr(
        *LOAD, "record_key", "reason is null as valid"
    ).distinct()
    first_loads = (
        rows.where("valid").groupBy(*RECORD_KEYS).agg(F.expr("min(load_id) as load_id"))
    )
    inserts = first_loads.join(
        merged.where("stored is null"), RECORD_KEYS, "left_semi"
    ).selectExpr(*LOAD, "true as added")
    load_counts = (
        rows.drop("record_key")
        .unionByName(inserts, allowMissingColumns=True)
        .groupBy(*LOAD)
        .agg(
            F.expr("count(added) as added"),
            F.expr("count_if(valid) - count(added) as overwritten"),
            F.expr("count_if(not valid) as rejected"),
        )
    )
    initial_counts = F.broadcast(
        collections_before.selectExpr("collection_name", "data_count as at_start")
    )
    cumulative_added = F.sum("added").over(
        Window.partitionBy("collection_name").orderBy("load_id")
    )
    return load_counts.join(initial_counts, "collection_name", "left").select(
        *load_counts.columns, (F.col("at_start") + cumulative_added).alias("data_count")
    )


def load_matrices(namespace: Namespace, rows: DataFrame) -> DataFrame:
    """Upsert matrix rows as vectors, preserving existing attributes. Returns the loaded records.

    Invalid rows are quarantined, and each load is recorded in the ``ledger``.
    """
    validated = _validate_matrix_rows(rows, namespace.catalog)
    collections_before = namespace.collections()
    with quarantine_rejected(namespace, REJECTED_ROWS, validated, rows):
        merged = upsert(namespace, build_vector_patches(accepted(validated), "load_id"))
        entries = _ledger(validated, merged, collections_before)
        entries = with_collection_value(
            entries, "collection_id", "string", namespace.collection_ids
        )
        namespace.save_report(LEDGER, entries, append=True)
    return merged


def ledger(namespace: Namespace) -> DataFrame:
    """Return each completed load's ``added``, ``overwritten`` and ``rejected`` counts and resulting ``data_count``.

    A load no longer counts as completed once its collection has been dropped or recreated.
    """
    entries = with_collection_value(
        namespace.report(LEDGER, _LEDGER_SCHEMA),
        "_id",
        "string",
        namespace.collection_ids,
    )
    return (
        entries.where("collection_id <=> _id").drop("collection_id", "_id").distinct()
    )


def resume_loads(
    namespace: Namespace,
    rows: DataFrame,
    up_to: int | None = None,
    loads_per_step: int = 100,
) -> None:
    """Apply loads missing from the ledger in ``load_id`` order, up to and including ``up_to``.

    Each batch commits its records and ledger entries atomically, so the job can be stopped at any point.
    """
    if up_to is not None:
        rows = rows.where(F.col("load_id") <= up_to)
    while True:
        pending = filter_by_keys(rows, ledger(namespace).select(*LOAD), "left_anti")
        load_ids = [
            row.load_id
            for row in pending.select("load_id")
            .distinct()
            .orderBy("load_id")
            .take(loads_per_step)
        ]
        if load_ids:
            load_matrices(
                namespace,
                pending.where(F.col("load_id").between(load_ids[0], load_ids[-1])),
            )
        if len(load_ids) < loads_per_step:
            return


def verify_loads(namespace: Namespace, rows: DataFrame) -> DataFrame:
    """Reconcile loaded matrices with the stored vectors, counting ``matching`` and ``differing`` rows per load."""
    validated = _validate_matrix_rows(
        rows.dropDuplicates([*LOAD, "pos"]), namespace.catalog
    )
    stored = namespace.records().selectExpr(*RECORD_KEYS, "vector as stored")
    is_match = F.when(
        F.col("reason").isNull(),
        is_close(F.col("vector"), F.col("stored"), _TOLERANCE).eqNullSafe(True),
    )
    comparison = (
        salted_join(validated, stored, RECORD_KEYS, "left")
        .withColumn("same", is_match)
        .groupBy(*LOAD)
        .agg(
            F.expr("count(*) as matrix_size"),
            F.expr("count(reason) as rejected"),
            F.expr("count_if(same) as matching"),
            F.expr("count_if(not same) as differing"),
        )
    )
    loaded_counts = ledger(namespace).groupBy(*LOAD).agg(F.expr("sum(added) as loaded"))
    collection_counts = namespace.describe().where("property = 'data_count'")
    return (
        comparison.join(loaded_counts, LOAD, "left")
        .join(
            collection_counts.selectExpr(
                "collection_name", "bigint(property_value) as data_count"
            ),
            "collection_name",
            "left",
        )
        .select(
            *LOAD,
            "matrix_size",
            "rejected",
            "loaded",
            "matching",
            "differing",
            "data_count"
        )
    )


def load_with_sequential_keys(
    target: Namespace, catalog: Catalog, records: DataFrame
) -> None:
    """Load each collection's valid vectors into a new collection, keyed 0, 1, 2, ... in source key order.

    The ``key_mapping`` report maps each new key to its ``source_key``.
    """
    vectors = catalog.valid(records).selectExpr(
        "collection_name", "record_key as source_key", "vector"
    )
    rekeyed = number_rows(
        vectors, ["collection_name"], ["source_key"], "pos"
    ).selectExpr(
        "collection_name",
        "source_key",
        "string(pos) as record_key",
        "vector",
        "map() as attrs",
    )
    with target.meanwhile(
        lambda: target.save_report(KEY_MAPPING, rekeyed.drop("vector", "attrs"))
    ):
        recreate_collections(target, catalog).replace_records(rekeyed, catalog)


def load_records(namespace: Namespace, records: DataFrame) -> None:
    """Upsert records, which must have unique keys. Records without a valid vector are quarantined."""
    validated = check_vectors(records, namespace.catalog, "record_key")
    with quarantine_rejected(namespace, REJECTED_RECORDS, validated, records):
        upsert(
            namespace,
            as_patches(accepted(validated).select(*RECORD_KEYS, "vector", "attrs")),
        )
