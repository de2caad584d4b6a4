"""Export collections to portable text files and restore them. Nothing is overwritten: output paths must not exist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.catalog import Catalog, in_collections
from vicinage.functions.vector_text import canonical_text, parse_strict
from vicinage.functions.vectors import is_valid
from vicinage.jobs.collections import recreate_collections
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint
from vicinage.sources.namespace import Namespace, partition_by_collection
from vicinage.sources.text_files import TEXT_OPTIONS, read_text, write_text

_VECTORS = "collection_name string, record_key string, vector_text string"
# Attributes are written as map entries because JSON readers limit the length of field names.
_RECORDS = f"""{_VECTORS}, attrs array<struct<key: string, value: string>>,
    field_seqs array<struct<key: string, value: bigint>>"""
_COLLECTIONS = """collection_name string, dim int, index_type string, metric string, params map<string, string>,
    data_count bigint, vector_count bigint"""

LEFT_BEHIND = "left_behind"
RETIREMENT = "retirement"


def _catalog_with_counts(catalog: Catalog, records: DataFrame) -> DataFrame:
    counts = records.groupBy("collection_name").agg(
        F.expr("count(*) as data_count"), F.expr("count(vector) as vector_count")
    )
    return catalog.frame.join(counts, "collection_name", "left").fillna(
        0, ["data_count", "vector_count"]
    )


def export_keys(catalog: Catalog, records: DataFrame, path: str) -> DataFrame:
    """Write all keys as Parquet, partitioned by collection, and read them back."""
    keys = records.select(*RECORD_KEYS)
    partition_by_collection(keys, catalog).parquet(path)
    return catalog.spark.read.schema(keys.schema).parquet(path).select(*RECORD_KEYS)


def export_vectors(catalog: Catalog, records: DataFrame, path: str) -> None:
    """Write ``vectors`` (key and canonical text) partitioned by collection, and a ``summary`` of skipped records."""
    serialized = catalog.valid(records).select(
        *RECORD_KEYS, canonical_text("vector").alias("vector_text")
    )
    partition_by_collection(serialized, catalog).options(**TEXT_OPTIONS).json(
        f"{path}/vectors"
    )
    flagged = catalog.attach(records, "dim", keep_unlisted=True).withColumn(
        "valid", is_valid()
    )
    count_exprs = F.expr("count_if(valid) as exported"), F.expr(
        "count_if(valid is not true) as left_out"
    )
    write_text(flagged.groupBy("collection_name").agg(*count_exprs), f"{path}/summary")


def read_exported_vectors(spark: SparkSession, path: str) -> DataFrame:
    return read_text(spark, _VECTORS, f"{path}/vectors")


def back_up(catalog: Catalog, records: DataFrame, path: str) -> None:
    """Write all ``records``, then the ``collections`` with their counts, which marks the backup as complete.

    Per-field sequence numbers are included, so stale, late-arriving writes are still ignored after a restore.
    """
    records = catalog.listed(records)
    entry_cols = [
        F.map_entries(name).alias(name)
        for name in ("attrs", "field_seqs")
        if name in records.columns
    ]
    write_text(
        records.select(
            *RECORD_KEYS, canonical_text("vector").alias("vector_text"), *entry_cols
        ),
        f"{path}/records",
    )
    write_text(_catalog_with_counts(catalog, records), f"{path}/collections")


def _read_backup_records(spark: SparkSession, path: str) -> DataFrame:
    map_cols = (
        F.map_from_entries(name).alias(name) for name in ("attrs", "field_seqs")
    )
    vector = parse_strict(F.col("vector_text")).alias("vector")
    return read_text(spark, _RECORDS, f"{path}/records").select(
        *RECORD_KEYS, vector, *map_cols
    )


def restore(namespace: Namespace, path: str) -> None:
    """Recreate collections from a backup. Raises and rolls back if the backup is missing records or vectors."""
    expected = read_text(namespace.spark, _COLLECTIONS, f"{path}/collections")
    catalog = Catalog.from_frame(expected)
    records = _read_backup_records(namespace.spark, path)
    with namespace.atomic():
        recreate_collections(namespace, catalog, records)
        restored = _catalog_with_counts(catalog, namespace.records(catalog))
        mismatch = expected.join(
            restored, ["collection_name", "data_count", "vector_count"], "left_anti"
        ).first()
        if mismatch:
            raise ValueError(
                f"the backup's records of {mismatch.collection_name!r} do not match its counts"
            )


def archive_and_drop(
    namespace: Namespace, pattern: str, archive_path: str
) -> DataFrame:
    """Back up the collections whose names match a wildcard pattern to ``archive_path``, then drop them.

    The archive is read back, and nothing is dropped unless it matches every archived collection's ``data_count``.
    Returns that count for all collections, plus ``archived_records``, ``archived_fields`` and ``left_bytes`` (storage
    still in use) for the ``retired`` ones. The ``left_behind`` report lists their orphaned directories for a retention
    job to expire.
    """
    spark = namespace.spark
    collection_counts = namespace.collections().select("collection_name", "data_count")
    to_archive = namespace.catalog.only(
        row.collection_name for row in namespace.names(pattern).collect()
    )
    back_up(to_archive, namespace.records(to_archive), archive_path)
    archived_counts = (
        to_archive.listed(_read_backup_records(spark, archive_path))
        .groupBy("collection_name")
        .agg(
            F.expr("count(*) as archived_records"),
            F.expr("sum(size(attrs) + int(vector is not null)) as archived_fields"),
        )
    )
    comparison = collection_counts.withColumn(
        "retired", in_collections(to_archive)
    ).join(archived_counts, "collection_name", "left")
    comparison = checkpoint(comparison)
    if mismatch := comparison.where(
        "retired and coalesce(archived_records, 0) != data_count"
    ).first():
        raise RuntimeError(
            f"the archive of {mismatch.collection_name!r} does not hold its {mismatch.data_count} records"
        )

    namespace.drop(*to_archive)
    orphaned_dirs = spark.createDataFrame(
        namespace.left_behind(to_archive),
        "collection_name string, folder string, bytes bigint",
    )
    sizes = (
        namespace.save_report(LEFT_BEHIND, orphaned_dirs)
        .groupBy("collection_name")
        .agg(F.expr("sum(bytes) as left_bytes"))
    )
    metric_exprs = [
        f"if(retired, coalesce({name}, 0), null) as {name}"
        for name in [*archived_counts.columns[1:], "left_bytes"]
    ]
    report = comparison.join(sizes, "collection_name", "left").selectExpr(
        *collection_counts.columns, "retired", *metric_exprs
    )
    return namespace.save_report(RETIREMENT, report)
