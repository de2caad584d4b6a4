"""Tests for product quantization: codebook training and the reduction in search cost."""

import numpy as np
import pytest

from tests.brute_force import (
    distances,
    group_rows,
    load_points,
    recall_by_group,
    select,
)
from tests.conftest import configured
from tests.frames import frame, shuffle_traffic
from vicinage import Catalog, CollectionSpec, SavedCollection, settings
from vicinage.functions.distance import METRICS
from vicinage.operators.codes import shortlists
from vicinage.plans import indexing
from vicinage.plans.common_sql import REQUESTS
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import CODEBOOKS, CODES


@pytest.mark.parametrize("tables", ["sample_dir", "even_dir"])
def test_subvectors_map_to_nearest_codeword_in_converged_codebook(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    encoded = group_rows(indexing.index_compress(spark, data_dir), "collection_name")
    points = load_points(data_dir, where="index_type = 'HNSW'")
    assert encoded.keys() == points.keys()
    for name, rows in encoded.items():
        rows.sort(key=lambda row: row["record_key"].encode())
        assert [row["record_key"] for row in rows] == points[name].keys
        vectors, inertia = (
            points[name].in_cell_space().astype(np.float32).astype(np.float64),
            0.0,
        )
        codes, decoded, errors = (
            np.array([row[key] for row in rows])
            for key in ("code", "decoded", "squared_error")
        )
        assert errors == pytest.approx(((vectors - decoded) ** 2).sum(axis=1), rel=1e-6)
        for subspace, subcodes in enumerate(codes.T):
            subvectors, quantized = (
                matrix[:, 4 * subspace : 4 * subspace + 4]
                for matrix in (vectors, decoded)
            )
            used_codes, first_idx, labels = np.unique(
                subcodes, return_index=True, return_inverse=True
            )
            assert (quantized == quantized[first_idx][labels]).all() and len(
                np.unique(quantized, axis=0)
            ) == len(used_codes)
            assert (
                used_codes[-1] <= 255
                and len(used_codes) >= min(256, len(np.unique(subvectors, axis=0))) / 2
            )
            dist_matrix = np.array(
                [
                    distances("L2", codeword, subvectors)
                    for codeword in quantized[first_idx]
                ]
            )
            assert (
                dist_matrix[labels, np.arange(len(subvectors))]
                == dist_matrix.min(axis=0)
            ).all()
            inertia += sum(
                subvectors[subcodes == code].var(axis=0).sum()
                * (subcodes == code).sum()
                for code in used_codes
            )
        assert inertia >= 0.9 * errors.sum() - 1e-9


def test_search_on_uniform_vectors_has_high_recall_and_reranks_few_candidates(
    spark, even_dir, tmp_path
):
    hits = indexing.compress_then_search(spark, even_dir, str(tmp_path))
    points = load_points(even_dir)
    requests = select(even_dir, f"SELECT * FROM {REQUESTS} WHERE topk > 0")
    recalls = recall_by_group(lambda request: request["metric"], hits, requests, points)
    assert recalls.keys() == set(METRICS) and min(recalls.values()) >= 0.95

    num_scored = dict(hits.select("request_id", "scored").distinct().collect())
    scored_ratios = [
        num_scored[r["request_id"]] / len(points[r["collection_name"]].keys)
        for r in requests
    ]
    assert np.mean(scored_ratios) < 0.1
    assert all(
        ratio <= 0.25 or num_scored[r["request_id"]] == 10 * r["topk"]
        for ratio, r in zip(scored_ratios, requests)
    )
    namespace = Namespace(spark, str(tmp_path))
    assert (
        namespace.folder.size_of(CODES.name) < namespace.folder.size_of("records") / 8
    )


def test_new_writes_are_encoded_with_saved_codebooks_with_and_without_index(
    spark, namespace, any_limits
):
    collection = SavedCollection.create(namespace, "c", 6, "HNSW")
    vectors = np.random.default_rng(0).random((600, 6)).astype(np.float32)
    collection.bulk_load(vectors)
    collection.compress()
    codebook_files = namespace.table(CODEBOOKS).inputFiles()
    query = vectors[0].tolist()
    collection.set_vectors(
        frame(
            spark,
            "record_key string, vector array<float>",
            [("0", [9.0] * 6), ("new", query)],
        )
    )
    neighbour_keys = [str(i) for i in np.argsort(distances("L2", query, vectors))[1:3]]

    assert [hit.record_key for hit in collection.knn(query, 3).collect()] == [
        "new",
        *neighbour_keys,
    ]
    assert [
        hit.record_key
        for hit in collection.knn(query, 2, where="record_key != 'new'").collect()
    ] == neighbour_keys
    collection.build_index()
    assert [hit.record_key for hit in collection.knn(query, 3).collect()] == [
        "new",
        *neighbour_keys,
    ]
    assert namespace.table(CODEBOOKS).inputFiles() == codebook_files


def test_flat_and_empty_collections_are_not_compressed(namespace):
    with pytest.raises(ValueError, match="FLAT"):
        SavedCollection.create(namespace, "flat", 2).compress()
    empty = SavedCollection.create(namespace, "empty", 2, "HNSW")
    empty.compress()
    assert not namespace.having(CODES) and empty.knn([0, 0], 3).isEmpty()


def test_multi_block_shortlists_limit_shuffle_and_stay_complete_with_overly_tight_bounds(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    num_records = 40_000
    code_rows = [("c", str(key), rng.bytes(4)) for key in range(num_records)]
    codes = frame(
        spark, "collection_name string, record_key string, code binary", code_rows
    )
    codebooks = frame(
        spark, CODEBOOKS.schema, [("c", rng.random((4, 256, 4)).tolist())]
    )
    schema = "request_id long, collection_name string, metric string, vector array<float>, topk int, ef_search int"
    queries = frame(
        spark, schema, [(i, "c", "L2", rng.random(16).tolist(), 10) for i in range(100)]
    )
    catalog = Catalog(spark, [CollectionSpec("c", 16, "HNSW")])

    def collect_shortlists(tile_rows: int) -> tuple[list, int]:
        limits = {settings.TILE_ROWS: tile_rows, settings.BROADCAST_QUERIES: 0}
        with configured(spark, limits), shuffle_traffic(spark) as shuffle_metrics:
            rows = shortlists(
                queries, codes, codebooks, catalog, {"c": num_records}, ["request_id"]
            ).collect()
        return sorted(rows), shuffle_metrics.written

    monkeypatch.setattr("vicinage.operators.blocks._FINEST_CUT", 1)
    (expected, single_block_shuffle), (actual, multi_block_shuffle) = (
        collect_shortlists(2 * num_records),
        collect_shortlists(256),
    )
    assert actual == expected and multi_block_shuffle < 3 * single_block_shuffle
    monkeypatch.setattr("vicinage.operators.codes._DEVIATIONS", 0)
    assert collect_shortlists(256)[0] == expected
