"""Import, export, back up and archive vectors as text."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.functions.attributes import sorted_pairs
from vicinage.jobs import transfer
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.writes import apply_writes, import_lines, with_line_id
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.operators.validation import accepted, decode_leniently
from vicinage.plans.common import (
    open_namespace,
    new_output_folder,
    with_sorted_attr_pairs,
)
from vicinage.plans.indexing import create_full_namespace
from vicinage.session import new_temp_path
from vicinage.sources.inputs import SCHEMAS, InputTables
from vicinage.sources.namespace import Namespace
from vicinage.sources.text_files import read_text, write_text


def _read_text_lines(inputs: InputTables, files: str | None = None) -> DataFrame:
    """Read lines from text ``files``. If omitted, stage ``vector_lines`` as temporary text files and read those."""
    if files is None:
        write_text(
            inputs["vector_lines"], files := new_temp_path(inputs.spark, "lines")
        )
    return read_text(inputs.spark, SCHEMAS["vector_lines"], files)


def import_vector_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import text files into empty collections; return each line's status: loaded, superseded or a rejection reason."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(open_namespace(spark, target), inputs.catalog)
    checked_lines = import_lines(namespace, _read_text_lines(inputs))
    loaded_lines = with_line_id(namespace.records()).selectExpr(
        "line_id", "'loaded' as status"
    )
    return checked_lines.join(loaded_lines, "line_id", "left").selectExpr(
        "line_id",
        "coalesce(reason, status, 'superseded') as status",
        "if(reason is null, vector, null) as vector",
    )


def import_vector_text_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line leniently; return its vector, skipped token count, and whether it is valid for its collection."""
    inputs = InputTables(spark, data_dir)
    return decode_leniently(inputs["vector_lines"], inputs.catalog).select(
        "line_id", "vector", "skipped", "fits"
    )


def import_lenient_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Leniently import text ``files`` into populated, indexed collections, and look up the upserted records by key."""
    inputs = InputTables(spark, data_dir)
    namespace = create_full_namespace(inputs, target)
    valid_lines = accepted(
        import_lines(namespace, _read_text_lines(inputs, files), lenient=True)
    )
    lines, records = namespace.look_up(
        valid_lines.select(*RECORD_KEYS, "line_id", "skipped")
    )
    upserted_records = with_line_id(records).join(lines, [*RECORD_KEYS, "line_id"])
    return upserted_records.select(
        *RECORD_KEYS,
        "line_id",
        "skipped",
        "vector",
        sorted_pairs("attrs").alias("attr_pairs"),
    )


def export_vector_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export every valid vector as canonical text, one directory per collection, and return the exported rows."""
    inputs = InputTables(spark, data_dir)
    output_dir = new_output_folder(spark, target)
    transfer.export_vectors(inputs.catalog, inputs["vec_records"], output_dir)
    return transfer.read_exported_vectors(spark, output_dir)


def backup_restore(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Back up all collections as text, restore them using only the backup, and return the restored records."""
    inputs = InputTables(spark, data_dir)
    output_dir = new_output_folder(spark, target)
    transfer.back_up(inputs.catalog, inputs["vec_records"], f"{output_dir}/backup")
    namespace = Namespace(spark, f"{output_dir}/restored")
    transfer.restore(namespace, f"{output_dir}/backup")
    config_cols = ["dim", "index_type", "metric"]
    restored_records = namespace.catalog.attach(
        with_sorted_attr_pairs(namespace.records()), *config_cols
    )
    return restored_records.select(*RECORD_KEYS, *config_cols, "vector", "attr_pairs")


def collection_retire(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pattern: str = "trial*",
    archive: str | None = None,
) -> DataFrame:
    """Apply the write log, then archive and drop matching collections; return counts and remaining bytes for each."""
    inputs = InputTables(spark, data_dir)
    namespace = recreate_collections(
        open_namespace(spark, target), inputs.catalog, inputs["vec_records"]
    )
    apply_writes(namespace, inputs["field_writes"])
    return transfer.archive_and_drop(
        namespace,
        pattern,
        archive or new_output_folder(spark, namespace.folder / "archives"),
    )
