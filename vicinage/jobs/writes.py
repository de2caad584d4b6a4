"""Write to stored collections. All write paths share the same merge step, which also maintains the indexes."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.operators.blocks import prepare
from vicinage.operators.cells import CELL, assign_cells, compute_cell_stats
from vicinage.operators.scans import check_scans, run_scans
from vicinage.operators.upserts import (
    RECORD_KEYS,
    apply_patches,
    build_attribute_patches,
    build_field_patches,
    build_vector_patches,
)
from vicinage.operators.validation import accepted, check_lines, check_writes, rejected
from vicinage.session import checkpoint, checkpoint_with_metrics
from vicinage.sources.namespace import Namespace

REJECTED_WRITES = "rejected_writes"
REJECTED_LINES = "rejected_lines"

# Write sources. Records track their latest sequence numbers separately for each source.
LOG_SOURCE, LINES_SOURCE = "log", "lines"


def quarantine_rejected(
    namespace: Namespace, report_name: str, validated: DataFrame, input_df: DataFrame
) -> AbstractContextManager:
    """Append rejected rows to a report concurrently with the ``with`` block. Resubmitted rows are deduplicated."""
    return namespace.meanwhile(
        lambda: namespace.quarantine(report_name, rejected(validated, input_df))
    )


def _upsert_indexed(namespace: Namespace, merged: DataFrame, indexed: Catalog) -> None:
    """Save records, reassigning changed vectors to cells, and update ``indexed`` cell stats. Centroids are unchanged."""
    cells = namespace.cells(indexed)
    moved = merged.where("moved")
    assignments = assign_cells(
        indexed.usable(moved.select(*RECORD_KEYS, "vector")),
        prepare(cells.select(*CELL, "centre")),
    )
    assignments = checkpoint(
        assignments.select(*RECORD_KEYS, "cell", "centre_distance")
    )
    unmoved = merged.where("not moved").select(
        "*", "stored.cell", "stored.centre_distance"
    )

    old_assignments = moved.select("collection_name", "stored.*").where(
        "cell is not null"
    )
    deltas = compute_cell_stats(assignments).unionByName(
        old_assignments.selectExpr(
            *CELL,
            "-1L as record_count",
            "-centre_distance as squared_error",
            "0D as radius",
        )
    )
    # Radii never shrink here. An overestimated radius slows down search but does not affect recall.
    updated_cells = (
        cells.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*CELL)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("centre", "built_count", "built_error")
            ),
            F.expr("sum(record_count) as record_count"),
            F.expr("greatest(sum(squared_error), 0D) as squared_error"),
            F.expr("max(radius) as radius"),
        )
    )
    with namespace.meanwhile(lambda: namespace.replace_cells(updated_cells, indexed)):
        namespace.put_records(
            moved.join(assignments, RECORD_KEYS, "left").unionByName(unmoved),
            F.isnull("stored"),
        )


def _merge_patches(
    namespace: Namespace, patches: DataFrame, stored: DataFrame
) -> DataFrame:
    merged, metrics = checkpoint_with_metrics(
        apply_patches(stored, patches), touched=F.collect_set("collection_name")
    )
    if indexed := namespace.indexed.where(lambda spec: spec.name in metrics["touched"]):
        _upsert_indexed(namespace, merged, indexed)
    else:
        namespace.put_records(merged, F.isnull("stored"))
    return merged


def upsert(namespace: Namespace, patches: DataFrame) -> DataFrame:
    """Merge patches into their collections and return the patched records as ``apply_patches`` does.

    Only the patched records are written. Other records stay in their existing files: a small batch of patches skips
    reading most of them, and they are not shuffled unless the patch keys are too many to broadcast.
    """
    if namespace.is_empty():
        return _merge_patches(namespace, patches, namespace.records())
    return _merge_patches(namespace, *namespace.look_up(patches))


def _drop_parsed_text(validated: DataFrame, text_col: str) -> DataFrame:
    """Null out the raw text of successfully parsed vectors, since only quarantined rows still need it."""
    return validated.withColumn(
        text_col, F.expr(f"if(reason is null and vector is not null, null, {text_col})")
    )


def apply_writes(namespace: Namespace, writes: DataFrame) -> DataFrame:
    """Apply a log of field writes and quarantine the invalid ones. Returns the written records.

    The highest ``seq`` per field wins, even across calls, so a log can be applied out of order, in batches or replayed.
    """
    validated, stored = namespace.look_up(
        _drop_parsed_text(check_writes(writes, namespace.catalog), "field_value")
    )
    with quarantine_rejected(namespace, REJECTED_WRITES, validated, writes):
        return _merge_patches(
            namespace, build_field_patches(accepted(validated), LOG_SOURCE), stored
        )


def import_lines(
    namespace: Namespace, lines: DataFrame, lenient: bool = False
) -> DataFrame:
    """Upsert vectors from text lines and quarantine the invalid ones. Returns the validated lines without their text.

    The highest ``line_id`` per record wins, even across calls. A ``lenient`` import skips tokens that are not floats.
    """
    validated, stored = namespace.look_up(
        _drop_parsed_text(check_lines(lines, namespace.catalog, lenient), "vector_text")
    )
    with quarantine_rejected(namespace, REJECTED_LINES, validated, lines):
        _merge_patches(
            namespace,
            build_vector_patches(accepted(validated), "line_id", LINES_SOURCE),
            stored,
        )
    return validated.drop("vector_text")


def with_line_id(records: DataFrame) -> DataFrame:
    """Return the records written by a line import, each with the latest ``line_id`` that set its vector."""
    return records.withColumn(
        "line_id", F.expr(f"field_seqs['{LINES_SOURCE}:VECTOR']")
    ).where("line_id is not null")


def tag_matches(namespace: Namespace, scans: DataFrame, attribute: str) -> DataFrame:
    """Set ``attribute`` on each matched record to its highest matching ``scan_id``. Returns the updated records."""
    matches = run_scans(
        check_scans(scans, namespace.catalog), namespace.records(), namespace.catalog
    )
    max_scan_ids = matches.groupBy(*RECORD_KEYS).agg(F.expr("max(scan_id) as scan_id"))
    return upsert(
        namespace, build_attribute_patches(max_scan_ids, attribute, F.col("scan_id"))
    )
