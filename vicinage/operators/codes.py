"""Compress and search vectors with product quantisation (Jégou, Douze and Schmid, 2011).

A vector is split into four-element *subvectors*, each encoded as the one-byte index of the nearest of 256 *codewords*
for its position. Unlike cells, this does not require clustered data. A search estimates distances from the codes alone,
which are a sixteenth of the size of the vectors, and compares full vectors only for each query's shortlist. Under
COSINE, vectors are normalised to unit length before encoding.

If every block of a large collection returned a full shortlist per query, the candidate count would grow with queries
times records. A sample of the codes therefore first gives each query a distance *bound*, and blocks return only the
candidates estimated within it. All codes are still searched, and the rare query whose bound is too tight is retried
without one.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.catalog import Catalog, with_collection_value
from vicinage.functions.distance import COSINE, L2, distance_by_metric
from vicinage.functions.vectors import is_usable, l2_normalize
from vicinage.operators.blocks import Prepared, join_blocks, prepare
from vicinage.operators.cells import build_converged_partition, sample_by_collection
from vicinage.operators.centre_tree import nearest_centres_brute_force
from vicinage.operators.index_search import with_budgets
from vicinage.operators.k_means import in_cell_space
from vicinage.operators.neighbours import (
    COLLECTION_KEYS,
    NEAREST_FIRST,
    POINT_COLUMNS,
    split_by_topk,
    rank_hits,
    topk_aggregates,
    unique,
)
from vicinage.operators.routing import (
    route_by_budget,
    build_routing_table,
    join_probed_cells,
)
from vicinage.operators.scoring import (
    squared_lengths,
    steps,
    to_matrix,
    to_vectors,
    nonzero_indices,
)
from vicinage.operators.skew import fits_broadcast, salted_join
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint

PIECE, CODEWORDS = 4, 256

# Minimum candidates per requested hit, and the maximum fraction of a collection to shortlist beyond that minimum.
_CANDIDATES_PER_HIT, _GREATEST_SHARE = 10, 0.25

# Use distance lookup tables for up to this many queries. For more, one matrix product computes the same sums faster.
_SMALL_QUERY_COUNT = 8
_QUERY_STEP, _CODE_STEP = 64, 32_768

# Compression ratio: a tile holds this many times more codes than vectors.
_CODES_PER_VECTOR = 16

# Collections with more than this many tiles' worth of rows get bounds, estimated from this fraction of their codes.
# A bound is set this many standard deviations past the sample rank at which the shortlist is expected to end.
_UNBOUNDED_TILES = 4
_SAMPLE_SHARE = 1 / 8
_DEVIATIONS = 3


def decoded_vector() -> Column:
    """Return the ``vector`` that a code represents, normalised under COSINE."""
    return F.when(F.col("metric") == COSINE, l2_normalize(F.col("vector"))).otherwise(
        F.col("vector")
    )


def code_indices() -> Column:
    """Return the bytes of ``code`` as an array of codeword indices."""
    return F.expr(
        "transform(regexp_extract_all(hex(code), '..', 0), byte -> int(conv(byte, 16, 10)))"
    )


def fit_codebooks(points: DataFrame) -> DataFrame:
    """Fit codebooks, returning one row per collection with its ``codewords`` ordered by position and index.

    The subvectors at each position are clustered as a separate collection, with all positions sharing the same passes.
    """
    vectors = points.select(
        *RECORD_KEYS, F.explode(F.array(decoded_vector())).alias("whole")
    )
    subvectors = vectors.selectExpr(
        "*", f"explode(sequence(0, int((size(whole) - 1) div {PIECE}))) as position"
    ).selectExpr(
        "concat(position, '/', collection_name) as collection_name",
        "record_key",
        f"'{L2}' as metric",
        f"slice(whole, {PIECE} * position + 1, {PIECE}) as vector",
    )
    cells = build_converged_partition(subvectors, lambda *_: CODEWORDS).cells
    name_parts = F.split("collection_name", "/", 2)
    subcodebooks = cells.groupBy("collection_name").agg(
        F.expr("sort_array(collect_list(struct(cell, centre))).centre words")
    )
    by_position = subcodebooks.select(
        name_parts[1].alias("collection_name"),
        name_parts[0].cast("int").alias("position"),
        "words",
    )
    codewords = F.expr(
        "sort_array(collect_list(struct(position, words))).words as codewords"
    )
    return by_position.groupBy("collection_name").agg(codewords)


def _unpack_codewords(codebook: pa.ListScalar) -> list[np.ndarray]:
    return [to_matrix(subcodebook.values) for subcodebook in codebook.values]


def _split_subvectors(matrix: np.ndarray) -> list[np.ndarray]:
    return [matrix[:, dims] for dims in steps(matrix.shape[1], PIECE)]


def _code_matrix(codes: pa.Array, num_subvectors: int) -> np.ndarray:
    fixed_width = codes.cast(pa.binary(num_subvectors))
    indices = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * num_subvectors,
        fixed_width.offset * num_subvectors,
    )
    return indices.reshape(-1, num_subvectors)


def _decode_vectors(codes: np.ndarray, codewords: list[np.ndarray]) -> np.ndarray:
    return np.hstack(
        [subcodebook[indices] for subcodebook, indices in zip(codewords, codes.T)]
    )


def _match_code(points: pa.RecordBatch, codebook: pa.RecordBatch) -> Iterator[tuple]:
    subvectors = _split_subvectors(
        in_cell_space(points).astype(np.float32).astype(np.float64)
    )
    indices = [
        nearest_centres_brute_force(subvector, subcodebook)[0]
        for subvector, subcodebook in zip(
            subvectors, _unpack_codewords(codebook["codewords"][0])
        )
    ]
    buffer = pa.py_buffer(np.stack(indices, axis=1).astype(np.uint8).tobytes())
    codes = pa.Array.from_buffers(
        pa.binary(len(subvectors)), points.num_rows, [None, buffer]
    )
    yield np.arange(points.num_rows), np.zeros(points.num_rows, np.int64), codes.cast(
        pa.binary()
    )


def _match_decoded(rows: pa.RecordBatch, codebook: pa.RecordBatch) -> Iterator[tuple]:
    codewords = _unpack_codewords(codebook["codewords"][0])
    for batch in steps(rows.num_rows, _CODE_STEP):
        vectors = _decode_vectors(
            _code_matrix(rows["code"][batch], len(codewords)), codewords
        ).astype(np.float32)
        yield np.arange(batch.start, batch.stop), np.zeros(
            len(vectors), np.int64
        ), to_vectors(vectors)


def encode(records: DataFrame, codebooks: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each record's key, ``cell`` and ``code``. The code is null if the vector is not usable."""
    records = catalog.attach(
        records.select(*RECORD_KEYS, "cell", "vector"), "dim", "metric"
    )
    output_cols = [*RECORD_KEYS, "cell"]
    usable = records.where(is_usable())
    unusable = records.where(~is_usable()).select(*output_cols)
    encoded = join_blocks(
        usable,
        prepare(codebooks),
        COLLECTION_KEYS,
        _match_code,
        output_cols,
        [],
        "code binary",
    )
    return encoded.unionByName(unusable, allowMissingColumns=True)


def decode(codes: DataFrame, codebooks: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``code``, concatenating its codewords into the ``decoded`` vector."""
    encoded = codes.where("code is not null")
    decoded_schema = "decoded array<float>"
    return join_blocks(
        encoded,
        prepare(codebooks),
        COLLECTION_KEYS,
        _match_decoded,
        codes.columns,
        [],
        decoded_schema,
    )


def _estimate_distances(
    metric: str, queries: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute scores that preserve distance order. They are additive over dimensions, so subvector scores can be summed."""
    return (
        squared_lengths(vectors) - 2 * queries @ vectors.T
        if metric == L2
        else -queries @ vectors.T
    )


def _match_estimated(
    queries: pa.RecordBatch, records: pa.RecordBatch, codebooks: Broadcast
) -> Iterator[tuple]:
    """Yield each query's ``topk`` records in the block, within its optional ``bound``, with their estimated distances."""
    codewords = codebooks.value[queries["collection_name"][0].as_py()]
    metric = queries["metric"][0].as_py()
    points = in_cell_space(queries)
    topk = queries["topk"].to_numpy()
    codes = _code_matrix(records["code"], len(codewords))
    topk_order = np.argsort(topk)
    query_batches = [topk_order[batch] for batch in steps(len(topk), _QUERY_STEP)]
    thresholds = np.full(len(topk), np.inf)
    if "bound" in queries.schema.names:
        thresholds = np.nextafter(queries["bound"].fill_null(np.inf).to_numpy(), np.inf)
    for code_batch in steps(len(codes), _CODE_STEP):
        decoded = (
            None
            if len(points) <= _SMALL_QUERY_COUNT
            else _decode_vectors(codes[code_batch], codewords)
        )
        for rows in query_batches:
            if decoded is None:
                lookup_tables = (
                    _estimate_distances(metric, *pair)
                    for pair in zip(_split_subvectors(points[rows]), codewords)
                )
                estimates = sum(
                    table[:, indices]
                    for table, indices in zip(lookup_tables, codes[code_batch].T)
                )
            else:
                estimates = _estimate_distances(metric, points[rows], decoded)
            is_candidate = estimates < thresholds[rows, None]
            if np.count_nonzero(is_candidate) < topk[rows].sum():
                row, column = nonzero_indices(is_candidate)
                yield rows[row], column + code_batch.start, estimates[row, column]
                continue
            max_k = min(topk[rows].max(), estimates.shape[1])
            top_indices = np.argpartition(estimates, max_k - 1, axis=1)[:, :max_k]
            top_indices = np.take_along_axis(
                top_indices,
                np.take_along_axis(estimates, top_indices, axis=1).argsort(axis=1),
                axis=1,
            )
            top_estimates = np.take_along_axis(estimates, top_indices, axis=1)
            row, rank = np.nonzero(
                (np.arange(max_k) < topk[rows, None])
                & (top_estimates < thresholds[rows, None])
            )
            yield rows[row], top_indices[row, rank] + code_batch.start, top_estimates[
                row, rank
            ]
            is_kth = rank == topk[rows[row]] - 1
            thresholds[rows[row[is_kth]]] = top_estimates[row, rank][is_kth]


def _broadcast_in_batches(
    codebooks: DataFrame, catalog: Catalog
) -> Iterator[tuple[Catalog, Broadcast]]:
    """Broadcast codebooks in batches of collections that fit the size limit. The dimension bounds each codebook's size."""
    batches, remaining_bytes = [], 0
    for name, spec in catalog.items():
        if (remaining_bytes := remaining_bytes - 8 * CODEWORDS * spec.dim) < 0:
            batches.append([])
            remaining_bytes = (
                settings.BROADCAST_BYTES.get(catalog.spark) - 8 * CODEWORDS * spec.dim
            )
        batches[-1].append(name)
    for batch_catalog in map(catalog.only, batches):
        table = batch_catalog.attach(codebooks).toArrow()
        batch_codebooks = dict(
            zip(
                table["collection_name"].to_pylist(),
                map(_unpack_codewords, table["codewords"]),
            )
        )
        yield batch_catalog, catalog.spark.sparkContext.broadcast(batch_codebooks)


def _rank_within_bounds(
    rank_candidates: Callable[[Prepared, DataFrame], DataFrame],
    queries: DataFrame,
    codes: DataFrame,
    large_collections: Sequence[str],
    id_cols: Sequence[str],
) -> DataFrame:
    """Return the keys ranked by ``rank_candidates``, pruning most other candidates in ``large_collections`` early."""
    max_broadcast_queries = settings.BROADCAST_QUERIES.get(queries.sparkSession)
    output_cols = unique(*id_cols, *RECORD_KEYS)
    expected_rank = f"topk * {_SAMPLE_SHARE}D"
    cutoff_rank = F.expr(
        f"least(topk, greatest(1, ceil({expected_rank} + {_DEVIATIONS} * sqrt({expected_rank}))))"
    )
    sample = sample_by_collection(
        codes, dict.fromkeys(large_collections, _SAMPLE_SHARE), "'bound'", "record_key"
    )
    cutoffs = rank_candidates(
        prepare(queries.withColumn("topk", cutoff_rank), max_broadcast_queries), sample
    ).where("hit_rank = topk")
    bounded_queries = queries.join(
        cutoffs.select(*id_cols, F.col("distance").alias("bound")),
        list(id_cols),
        "left",
    )

    hits = rank_candidates(prepare(bounded_queries, max_broadcast_queries), codes)
    hits = checkpoint(hits.select(*output_cols, F.expr("hit_rank = topk as is_last")))
    incomplete_queries = queries.join(hits.where("is_last"), list(id_cols), "left_anti")
    retry_queries = prepare(incomplete_queries, max_broadcast_queries)
    if not retry_queries.totals["rows"]:
        return hits.select(output_cols)
    retry_ids = retry_queries.frame.select(*id_cols)
    complete_hits = hits.join(
        retry_ids if retry_queries.small is None else F.broadcast(retry_ids),
        list(id_cols),
        "left_anti",
    )
    return complete_hits.select(output_cols).union(
        rank_candidates(retry_queries, codes).select(output_cols)
    )


def shortlists(
    queries: DataFrame,
    codes: DataFrame,
    codebooks: DataFrame,
    catalog: Catalog,
    collection_sizes: Mapping[str, int],
    id_cols: Sequence[str],
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return each query's ``id_cols`` with the keys of its nearest records by estimated distance.

    A shortlist has ten records per hit, or ``ef_search`` if that is larger. Beyond that it grows with the logarithm of
    the collection size, since neighbours become harder to distinguish, up to a quarter of the collection. If the
    ``cells`` of an index are given, each query scans only the codes in its most promising cells.
    """
    query_cols = unique(*id_cols, *COLLECTION_KEYS, "topk")
    min_size_sql = f"{_CANDIDATES_PER_HIT}L * topk"
    target_size_sql = f"greatest({min_size_sql}, effort) * greatest(log2(_size) / 8, 1)"
    shortlist_size = F.expr(
        f"least(_size, greatest({min_size_sql}, floor(least({target_size_sql}, {_GREATEST_SHARE}D * _size))))"
    )

    def search(
        query_group: Prepared, batch_catalog: Catalog, batch_codebooks: Broadcast
    ) -> DataFrame:
        match_args = (
            partial(_match_estimated, codebooks=batch_codebooks),
            query_cols,
            ["record_key"],
            "distance double",
        )

        def rank_candidates(
            prepared_queries: Prepared, candidate_codes: DataFrame
        ) -> DataFrame:
            if cells is None:
                hits = join_blocks(
                    prepared_queries,
                    candidate_codes,
                    COLLECTION_KEYS,
                    *match_args,
                    right_stretch=_CODES_PER_VECTOR,
                )
            else:
                hits = join_probed_cells(prepared_queries, candidate_codes, *match_args)
            return rank_hits(hits, id_cols, query_group.totals["topk"])

        encoded = batch_catalog.attach(codes).where("code is not null")
        tile_rows = settings.TILE_ROWS.get(catalog.spark)
        if cells is None and (
            large_collections := [
                name
                for name in batch_catalog
                if collection_sizes.get(name, 0) > _UNBOUNDED_TILES * tile_rows
            ]
        ):
            return _rank_within_bounds(
                rank_candidates, query_group.frame, encoded, large_collections, id_cols
            )
        return rank_candidates(query_group, encoded).select(
            unique(*id_cols, *RECORD_KEYS)
        )

    results = []
    for batch_catalog, batch_codebooks in _broadcast_in_batches(codebooks, catalog):
        batch_queries = with_collection_value(
            with_budgets(queries, batch_catalog, id_cols),
            "_size",
            "bigint",
            collection_sizes,
        )
        batch_queries = batch_queries.where("_size > 0").withColumn(
            "topk", shortlist_size
        )
        batch_queries = (
            batch_queries.select(unique(*query_cols, *POINT_COLUMNS))
            if cells is None
            else route_by_budget(batch_queries, build_routing_table(cells))
        )
        prepared = prepare(
            batch_queries,
            settings.BROADCAST_QUERIES.get(catalog.spark),
            **topk_aggregates(),
        )
        results += [
            search(query_group, batch_catalog, batch_codebooks)
            for query_group in split_by_topk(prepared)
        ]
    return reduce(DataFrame.union, results)


def rerank(
    candidates: DataFrame,
    queries: DataFrame,
    records: DataFrame,
    id_cols: Sequence[str],
) -> DataFrame:
    """Return each query's ``topk`` candidates by exact distance, with the number of candidates ``scored``."""
    candidate_vectors = salted_join(
        candidates, records.selectExpr(*RECORD_KEYS, "vector as stored"), RECORD_KEYS
    )
    query_vectors = queries.select(*id_cols, "metric", "vector", "topk")
    # Candidates now carry full vectors. Broadcast the queries if possible to avoid a shuffle, and never use a sort-merge join.
    query_vectors = query_vectors.hint(
        "broadcast" if fits_broadcast(query_vectors) else "shuffle_hash"
    )
    pairs = candidate_vectors.select(*id_cols, "record_key", "stored").join(
        query_vectors, list(id_cols)
    )
    distance = distance_by_metric(F.col("metric"), F.col("stored"), F.col("vector"))
    window = Window.partitionBy(*id_cols)
    window_cols = {
        "hit_rank": F.row_number().over(window.orderBy(*NEAREST_FIRST)),
        "scored": F.count("*").over(window),
    }
    ranked = pairs.select(
        *id_cols, "topk", "record_key", distance.alias("distance")
    ).withColumns(window_cols)
    return ranked.where("hit_rank <= topk").select(
        *id_cols, "hit_rank", "record_key", "distance", "scored"
    )
