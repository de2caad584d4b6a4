"""End-to-end CLI tests, from an empty directory to search results."""

import itertools

import pytest

from tests.comparing import assert_matches_sql
from vicinage.cli import main
from vicinage.plans import profiling_sql, writing_sql


@pytest.fixture
def result_of(spark, tmp_path):
    output_paths = (str(tmp_path / f"output{i}") for i in itertools.count())

    def run_cli(*args: str):
        output_path = next(output_paths)
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


def test_create_upsert_backup_restore_and_search(
    result_of, sample_dir, tmp_path, capsys
):
    source_dir, backup_dir, restored_dir = (
        str(tmp_path / name) for name in ("first", "backup", "second")
    )
    main(
        [
            "create",
            source_dir,
            "grid",
            "--dim",
            "2",
            "--index-type",
            "HNSW",
            "--param",
            "M",
            "24",
        ]
    )
    main(["upsert", source_dir, f"{sample_dir}/field_writes.parquet"])
    main(["backup", source_dir, backup_dir])
    main(["restore", restored_dir, backup_dir])
    assert ("grid", "M", "24") in result_of("describe", restored_dir).collect()

    grid_filter = "request_id IN (SELECT request_id FROM knn_requests WHERE collection_name = 'grid')"
    hits = result_of("search", restored_dir, f"{sample_dir}/knn_requests.parquet")
    assert_matches_sql(
        hits, sample_dir, f"FROM ({writing_sql.WRITE_THEN_SEARCH}) WHERE {grid_filter}"
    )

    vector = (
        result_of("get", restored_dir, "grid", "k0", "--field", "VECTOR")
        .first()
        .field_value
    )
    assert result_of(
        "scan", restored_dir, "grid", "--pattern", "?0", "--radius", vector, "0"
    ).collect() == [("k0",)]
    main(["drop", restored_dir, "grid", "missing"])
    assert capsys.readouterr().out.endswith("dropped 1\n")
    assert result_of("list", restored_dir).isEmpty()


def test_days_postings_compress_and_link_commands(result_of, sample_dir, tmp_path):
    namespace_dir = str(tmp_path / "place")
    tables = ["saved_scans", "knn_requests", "field_writes", "lookup_requests"]
    scans, requests, *logs = (f"{sample_dir}/{table}.parquet" for table in tables)
    main(
        [
            "create",
            namespace_dir,
            "grid",
            "--dim",
            "2",
            "--index-type",
            "HNSW",
            "--param",
            "M",
            "1",
        ]
    )
    assert not result_of("days", namespace_dir, *logs).where("found").isEmpty()

    read_commands = [
        ("scans", namespace_dir, scans),
        ("search", namespace_dir, requests),
        ("find", namespace_dir, requests, "--pattern", "?0"),
    ]
    baseline = [sorted(result_of(*command).collect()) for command in read_commands]
    assert {hit.record_key for hit in baseline[-1]} == {"k0"}
    main(["postings", namespace_dir])
    main(["compress", namespace_dir])
    assert (
        all(baseline)
        and [sorted(result_of(*command).collect()) for command in read_commands]
        == baseline
    )
    assert {row.hit_rank for row in result_of("link", namespace_dir).collect()} == {1}


def test_nearest_searches_parquet_file(result_of, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    hits = result_of("nearest", path, str([0.5] * 64), "--dim", "64", "-k", "2")
    assert hits.collect() == [(1, "10", 16), (2, "11", 16)]
    with pytest.raises(ValueError, match="64 elements"):
        result_of("nearest", path, "[1]", "--dim", "64")


def test_run_executes_plan(result_of, sample_dir):
    assert_matches_sql(
        result_of("run", "record_count", sample_dir),
        sample_dir,
        profiling_sql.RECORD_COUNT,
    )
    with pytest.raises(SystemExit):
        main(["run", "record_count", sample_dir, "--target", "anywhere"])
