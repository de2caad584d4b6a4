"""Tests for persisted namespaces: atomic commits, drops, backups and resumable loads."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_matches_sql
from tests.frames import frame
from vicinage import Catalog, CollectionSpec, Namespace
from vicinage.jobs import loads, transfer
from vicinage.jobs.collections import merge_collection, recreate_collections
from vicinage.jobs.writes import REJECTED_WRITES, apply_writes
from vicinage.plans import loading, loading_sql, writing, writing_sql
from vicinage.plans.common import with_sorted_attr_pairs
from vicinage.session import get_checkpoint_dir
from vicinage.sources.inputs import SCHEMAS, InputTables

A = CollectionSpec("a", 1, params={"M": 8})
B = CollectionSpec("A", 1, "HNSW", "IP")


def put(namespace: Namespace, *rows: tuple) -> None:
    records = [(name, key, [float(value)], {}) for name, key, value in rows]
    namespace.put_records(frame(namespace.spark, SCHEMAS["vec_records"], records))


def stored(namespace: Namespace) -> list[tuple]:
    return sorted(
        namespace.records()
        .selectExpr("collection_name", "record_key", "vector[0]")
        .collect()
    )


def reopen_namespace(namespace: Namespace) -> Namespace:
    return Namespace(namespace.spark, namespace.folder.path)


def list_parquet_files(namespace: Namespace, spec: CollectionSpec) -> list[Path]:
    return list(
        Path(urlparse(namespace.folder.path).path).glob(
            f"*/*/folder={spec.folder}/*.parquet"
        )
    )


def test_later_writes_override_and_are_merged(namespace):
    namespace.create(A, B)
    put(namespace, ("a", "x", 0), ("a", "y", 0), ("A", "x", 0), ("unlisted", "x", 0))
    snapshot_df = namespace.records()
    for value in (1, 2, 3, 4):
        put(namespace, ("a", "x", value))
        assert stored(reopen_namespace(namespace)) == [
            ("A", "x", 0),
            ("a", "x", value),
            ("a", "y", 0),
        ]
        assert len(namespace.unused_folders()) == value - 1
    assert snapshot_df.where("vector[0] = 0").count() == 3


def test_small_writes_do_not_rewrite_large_files_until_compaction(namespace):
    namespace.create(A)
    put(namespace, *(("a", str(key), key) for key in range(50_000)))
    base_files = set(namespace.records().inputFiles())
    for value in (-1, -2):
        put(namespace, ("a", "0", value))
    assert base_files < set(namespace.records().inputFiles())

    namespace.compact()
    records = reopen_namespace(namespace).records()
    assert len({Path(file).parent for file in records.inputFiles()}) == 1
    assert records.count() == namespace.collections().first().data_count == 50_000
    assert records.where("record_key = '0'").first().vector == [-2]


def test_failed_transaction_is_rolled_back(namespace):
    namespace.create(A)
    put(namespace, ("a", "x", 1))
    with pytest.raises(InterruptedError), namespace.atomic():
        namespace.drop("a")
        namespace.create(B)
        put(namespace, ("A", "x", 2))
        raise InterruptedError
    namespace.set_progress("job", 0)
    assert stored(namespace) == stored(reopen_namespace(namespace)) == [("a", "x", 1)]
    assert list(reopen_namespace(namespace).catalog.values()) == [A]


def test_concurrent_writer_is_rejected(namespace):
    stale_writer = reopen_namespace(namespace)
    namespace.create(A)
    with pytest.raises(FileExistsError):
        stale_writer.create(B)
    assert list(reopen_namespace(namespace).catalog) == ["a"]


def test_drop_deletes_only_collection_files_written_by_current_run(namespace):
    namespace.create(A, B)
    put(namespace, ("a", "x", 1), ("A", "x", 2))
    namespace.drop("a")
    namespace.create(A)
    assert not list_parquet_files(namespace, A)
    assert stored(namespace) == [("A", "x", 2)]

    reopened = reopen_namespace(namespace)
    reopened.drop("A")
    assert [urlparse(folder).path for folder in reopened.unused_folders()] == [
        str(list_parquet_files(namespace, B)[0].parent)
    ]


def test_large_catalog_is_joined_instead_of_inlined(spark):
    catalog = Catalog(spark, (CollectionSpec(f"c{dim}", dim) for dim in range(1, 300)))
    names = ["c2", "c3", "c0", None]
    df = frame(
        spark,
        "vector array<float>, collection_name string",
        [([1.0, 2.0], name) for name in names],
    )
    assert catalog.usable(df).collect() == [([1, 2], "c2", "L2")]
    assert [
        row.dim for row in catalog.attach(df, "dim", keep_unlisted=True).collect()
    ] == [2, 3, None, None]


def test_merge_rejects_dimension_mismatch(namespace):
    namespace.create(A, CollectionSpec("wide", 2))
    with pytest.raises(ValueError, match="dimension"):
        merge_collection(namespace, "a", "wide")


def test_export_partitions_by_collection_and_counts_skipped_records(spark, tmp_path):
    rows = [
        ("a", "x", [0.5], {}),
        ("a", "y", [1.0, 2.0], {}),
        ("A", "x", [2.0], {}),
        ("unlisted", "x", [1.0], {}),
    ]
    transfer.export_vectors(
        Catalog(spark, [A, B]),
        frame(spark, SCHEMAS["vec_records"], rows),
        str(tmp_path),
    )
    assert {path.name for path in tmp_path.glob("vectors/folder=*")} == {
        f"folder={A.folder}",
        f"folder={B.folder}",
    }
    summary = spark.read.json(str(tmp_path / "summary")).select(
        "collection_name", "exported", "left_out"
    )
    assert sorted(summary.collect()) == [("A", 1, 0), ("a", 1, 1), ("unlisted", 0, 1)]


def test_restore_preserves_empty_collections_and_rejects_incomplete_backup(
    spark, namespace, tmp_path
):
    backup_dir = tmp_path / "backup"
    long_attr_name = "n" * 60_000
    records = frame(
        spark,
        SCHEMAS["vec_records"],
        [("a", "x", [1.0], {long_attr_name: "\r\n"}), ("a", "", None, {})],
    ).coalesce(1)
    transfer.back_up(Catalog(spark, [A, B]), records, str(backup_dir))
    transfer.restore(namespace, str(backup_dir))
    assert dict(namespace.catalog) == {"a": A, "A": B}
    assert sorted(namespace.records().select(*records.columns).collect()) == sorted(
        records.collect()
    )

    # Simulate a backup with a missing record.
    for subdir, line_count in {"records": 1, "collections": 2}.items():
        spark.read.text(str(backup_dir / subdir)).limit(line_count).write.text(
            str(tmp_path / "short" / subdir)
        )
    with pytest.raises(ValueError, match="counts"):
        transfer.restore(namespace, str(tmp_path / "short"))
    assert reopen_namespace(namespace).records().count() == 2


def test_compacted_log_matches_full_log_and_replay_is_idempotent(
    spark, sample_dir, namespace, tmp_path
):
    inputs = InputTables(spark, sample_dir)
    writing.write_log_compact(spark, sample_dir, str(tmp_path / "log"))
    recreate_collections(namespace, inputs.catalog, inputs["vec_records"])
    compacted_log = (
        Namespace(spark, str(tmp_path / "log"))
        .report("compacted_log")
        .drop("superseded")
    )
    for log in (
        compacted_log,
        inputs["field_writes"].where("seq < 900"),
        inputs["field_writes"],
    ):
        apply_writes(namespace, log)
        assert_matches_sql(
            with_sorted_attr_pairs(namespace.records()),
            sample_dir,
            writing_sql.UPSERT_FIELDS,
        )
    rejected_df = namespace.report(REJECTED_WRITES).select(
        "seq", "collection_name", "record_key", "field_name", "reason"
    )
    assert_matches_sql(rejected_df, sample_dir, writing_sql.WRITE_REJECTS)


def test_loads_resume_after_crash_between_record_and_ledger_writes(
    spark, sample_dir, namespace, monkeypatch
):
    inputs = InputTables(spark, sample_dir)
    recreate_collections(namespace, inputs.catalog, inputs["vec_records"])
    loads.resume_loads(namespace, inputs["matrix_rows"], up_to=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "_ledger", Mock(side_effect=InterruptedError))
        loads.resume_loads(namespace, inputs["matrix_rows"])
    for _ in range(2):
        loads.resume_loads(
            reopen_namespace(namespace), inputs["matrix_rows"], loads_per_step=3
        )

    reopened = reopen_namespace(namespace)
    assert_matches_sql(loads.ledger(reopened), sample_dir, loading_sql.BULK_LOAD_RESUME)
    expected_sql = f"SELECT * EXCLUDE outcome FROM ({loading_sql.BULK_RELOAD})"
    assert_matches_sql(
        with_sorted_attr_pairs(reopened.records()), sample_dir, expected_sql
    )


def test_load_can_be_rerun_on_same_target(spark, sample_dir, tmp_path):
    loading.bulk_load(spark, sample_dir, str(tmp_path))
    counts = loading.bulk_load_verify(spark, sample_dir, str(tmp_path))
    assert_matches_sql(counts, sample_dir, loading_sql.BULK_LOAD_VERIFY)


def test_cluster_requires_explicit_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
