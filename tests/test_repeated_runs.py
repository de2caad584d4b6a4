"""Tests for job outputs (quarantined rows, exports, backups, counts, archives), including reruns on the same target."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.frames import frame, physical_plan, write_tables
from vicinage import Catalog, CollectionSpec, Namespace
from vicinage.cli import main
from vicinage.jobs import transfer
from vicinage.jobs.collections import recreate_collections
from vicinage.jobs.writes import apply_writes
from vicinage.plans import all_plans
from vicinage.sources.inputs import SCHEMAS

SPECS = [
    CollectionSpec("c", 1),
    CollectionSpec("trial-1", 1, params={"M": 8}),
    CollectionSpec("trial-empty", 1),
]
RECORDS = [
    ("c", "a", [1.0], {}),
    ("trial-1", "a", [1.0], {"x": "1"}),
    ("trial-1", "b", None, {}),
]


def write_tables_with_bad_row(
    spark, folder: Path, vector: list[float], vector_text: str
) -> str:
    """Write input tables whose row with id 5 is invalid because of the given vector or its text form."""
    return write_tables(
        spark,
        folder,
        vec_collections=[("c", 1, "FLAT", "L2", {})],
        vec_records=[("c", vector_text, [1.0], {})],
        field_writes=[(5, 5, "c", "a", "VECTOR", vector_text)],
        matrix_rows=[(5, "c", 5, vector)],
        vector_lines=[(5, "c", "a", vector_text)],
        knn_requests=[(5, None, "c", 1, vector)],
        saved_scans=[
            (5, "c", None, vector, 1.0),
            (6, "c", "["),
            (7, "gone"),
            (8, "c", "*"),
        ],
        embeddings=[(5, vector * 64, 0)],
        documents=[],
    )


@pytest.fixture(scope="module")
def two_inputs(spark, tmp_path_factory) -> list[str]:
    invalid_cases = [([1.0, 2.0], "[1,2]"), ([float("inf")], "[1e99]")]
    return [
        write_tables_with_bad_row(spark, tmp_path_factory.mktemp("input"), *case)
        for case in invalid_cases
    ]


def writes(spark, *rows: tuple):
    return frame(
        spark, SCHEMAS["field_writes"], [(seq, seq, *rest) for seq, *rest in rows]
    )


@pytest.mark.parametrize(
    ("plan", "report"),
    [
        ("bulk_load", "rejected_rows"),
        ("upsert_fields", "rejected_writes"),
        ("write_then_search", "rejected_writes"),
        ("write_read_back", "rejected_writes"),
        ("knn_join", "rejected_requests"),
        ("import_vector_text", "rejected_lines"),
        ("collection_from_tables", "rejected_records"),
    ],
)
def test_rerun_overwrites_previous_rejected_rows(
    spark, two_inputs, tmp_path, plan, report
):
    for input_dir, reason in zip(two_inputs, ["wrong_dim", "not_finite"]):
        all_plans()[plan](spark, input_dir, str(tmp_path))
        (row,) = Namespace(spark, str(tmp_path)).report(report).collect()
        assert row.reason == reason
        assert any(
            row.asDict().get(column)
            for column in ("vector", "field_value", "vector_text")
        )


def test_invalid_scans_are_reported(spark, two_inputs, tmp_path):
    all_plans()["scan_combined"](spark, two_inputs[0], str(tmp_path))
    invalid_scans = (
        Namespace(spark, str(tmp_path)).report("broken_scans").drop("collection_name")
    )
    assert sorted(invalid_scans.collect()) == [
        (5, "unusable_radius"),
        (6, "malformed_pattern"),
        (7, "no_collection"),
    ]


@pytest.mark.parametrize(
    "plan", ["scan_keys", "export_vector_text", "backup_restore", "write_then_scan"]
)
def test_export_can_be_rerun_on_same_target(spark, two_inputs, tmp_path, plan):
    first_df, second_df = (
        all_plans()[plan](spark, input_dir, str(tmp_path)).select("record_key")
        for input_dir in two_inputs
    )
    assert (first_df.collect(), second_df.collect()) == ([("[1,2]",)], [("[1e99]",)])


def test_distinct_rejected_rows_with_same_id_are_kept_until_collections_are_recreated(
    spark, namespace
):
    recreate_collections(namespace, Catalog(spark, SPECS))
    for vector_text in ("[1,2]", "[x]", "[1,2]"):
        apply_writes(namespace, writes(spark, (5, "c", "a", "VECTOR", vector_text)))
    assert sorted(namespace.report("rejected_writes").select("reason").collect()) == [
        ("malformed",),
        ("wrong_dim",),
    ]
    assert (
        recreate_collections(namespace, Catalog(spark, SPECS))
        .report("rejected_writes", "seq bigint")
        .isEmpty()
    )


def test_late_write_does_not_overwrite_newer_value_after_restore(
    spark, namespace, tmp_path
):
    apply_writes(
        recreate_collections(namespace, Catalog(spark, SPECS)),
        writes(spark, (9, "c", "a", "x", "new")),
    )
    transfer.back_up(namespace.catalog, namespace.records(), str(tmp_path / "backup"))
    restored = Namespace(spark, str(tmp_path / "restored"))
    transfer.restore(restored, str(tmp_path / "backup"))
    apply_writes(
        restored, writes(spark, (1, "c", "a", "x", "old"), (2, "c", "a", "y", "only"))
    )
    assert restored.records().select("attrs").collect() == [
        ({"x": "new", "y": "only"},)
    ]


def test_describe_reports_updated_counts_without_scanning_records(spark, namespace):
    recreate_collections(
        namespace, Catalog(spark, SPECS), frame(spark, SCHEMAS["vec_records"], RECORDS)
    )
    for _ in range(2):
        apply_writes(
            namespace, writes(spark, (1, "c", "a", "x", "1"), (2, "c", "new", "x", "1"))
        )
    namespace.put_records(
        frame(
            spark,
            SCHEMAS["vec_records"],
            [("c", "new", None, {}), ("c", "put", None, {})],
        )
    )
    counts = (
        Namespace(spark, namespace.folder.path)
        .describe()
        .where("property = 'data_count'")
        .drop("property")
    )
    assert dict(counts.collect()) == {"c": "3", "trial-1": "2", "trial-empty": "0"}
    assert "parquet" not in physical_plan(counts)


def test_archive_and_drop_verifies_archive_first_and_reports_orphaned_files(
    spark, namespace, tmp_path, monkeypatch
):
    recreate_collections(
        namespace, Catalog(spark, SPECS), frame(spark, SCHEMAS["vec_records"], RECORDS)
    )
    reopened = Namespace(spark, namespace.folder.path)
    back_up = transfer.back_up
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="does not hold its 2 records"
    ):
        patch.setattr(
            transfer,
            "back_up",
            lambda catalog, records, path: back_up(catalog, records.limit(1), path),
        )
        transfer.archive_and_drop(reopened, "trial*", str(tmp_path / "short"))
    assert len(reopened.catalog) == 3

    summary_rows = sorted(
        transfer.archive_and_drop(
            reopened, "trial*", str(tmp_path / "archive")
        ).collect()
    )
    ((name, folder, size),) = reopened.report(transfer.LEFT_BEHIND).collect()
    assert name == "trial-1" and size > 0 and Path(urlparse(folder).path).is_dir()
    assert [row[1:] for row in summary_rows] == [
        (1, False, None, None, None),
        (2, True, 2, 2, size),
        (0, True, 0, 0, 0),
    ]
    assert reopened.records().count() == 1
    transfer.restore(reopened, str(tmp_path / "archive"))
    assert (
        dict(reopened.catalog) == {spec.name: spec for spec in SPECS}
        and reopened.records().count() == 3
    )


def test_drop_command_lists_orphaned_folders(spark, namespace, capsys):
    recreate_collections(
        namespace, Catalog(spark, SPECS), frame(spark, SCHEMAS["vec_records"], RECORDS)
    )
    main(["drop", namespace.folder.path, "c"])
    orphan_line, summary_line = capsys.readouterr().out.splitlines()
    assert (
        orphan_line.startswith("left behind: ")
        and SPECS[0].folder in orphan_line
        and summary_line == "dropped 1"
    )
