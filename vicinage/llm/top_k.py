"""Exact top-k inner product search using term-at-a-time scoring.

Queries and candidates are sparse vectors, hash-partitioned into bounded blocks. Each pair of blocks is processed by
one task, which builds an inverted index of the candidates. For each term, the weighted postings are scatter-added into
the dense score arrays of the queries containing it. A partial sort selects each query's top k within the block, and
Spark merges the results across blocks. Neither side is broadcast, so both can scale with the data.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.operators.skew import top_per_group
from vicinage.session import cores, checkpoint_with_metrics

_HITS_SCHEMA = "query_id long, id long, score long"

# Small enough for a batch of scores to stay in the CPU cache while all terms are accumulated.
_SCORES_PER_BATCH = 1 << 18

_LONG = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors into sparse integer vectors (``id``, ``terms``, ``weights``).

    Terms and weights are the indices and values of each non-zero floor(scale * x), clamped to the 64-bit range.
    Vectors that are null or contain a null or non-finite element are dropped.
    """
    dense = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = dense.where("forall(vector, x -> abs(x) < double('inf'))")
    weight = f"floor(greatest(least({scale} * x, {_LONG.max}D), {_LONG.min}D))"
    entries = f"filter(transform(vector, (x, i) -> struct(bigint(i) as term, {weight} as weight)), e -> e.weight != 0)"
    sparse = finite.selectExpr("id", f"{entries} as entries")
    return sparse.selectExpr("id", "entries.term as terms", "entries.weight as weights")


def _build_postings(
    vectors: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index mapping each term to its row indices and weights."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    rows = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    posting_lists = zip(
        np.split(rows[order], starts[1:]),
        np.split(weights[order].astype(dtype), starts[1:]),
    )
    return dict(zip(unique_terms.tolist(), posting_lists))


def _choose_score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type that can accumulate scores without overflow."""
    bound = max(pc.max(pc.list_value_length(queries["terms"])).as_py(), 1)
    for vectors in (queries, candidates):
        weights = pc.list_flatten(vectors["weights"]).to_numpy()
        bound *= max(int(weights.max(initial=1)), -int(weights.min(initial=0)))
    return np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest scores, breaking ties by lowest column index."""
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates, dtype = candidates.sort_by("id"), _choose_score_dtype(
            queries, candidates
        )
        ids = candidates["id"].to_numpy()
        postings = _build_postings(candidates, dtype)
        for term, (rows, weights) in postings.items():
            # Densify long posting lists once, so each query needs a vector addition instead of a scatter.
            if 8 * len(rows) > len(ids):
                postings[term] = None, np.zeros(len(ids), dtype)
                postings[term][1][rows] = weights

        batch_size = max(_SCORES_PER_BATCH // len(ids), 1)
        for batch in (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            scores = np.zeros((len(batch), len(ids)), dtype)
            for term, (query_rows, query_weights) in _build_postings(
                batch, dtype
            ).items():
                if term in postings:
                    rows, weights = postings[term]
                    scores[
                        query_rows if rows is None else np.ix_(query_rows, rows)
                    ] += np.outer(query_weights, weights)
            if dtype is object:
                scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            query_rows, hit_rows = _select_top_k(scores, k)
            hits.append(
                np.stack(
                    [
                        batch["id"].to_numpy()[query_rows],
                        ids[hit_rows],
                        scores[query_rows, hit_rows],
                    ]
                )
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "id", "score"])


def _deduplicate_and_count_blocks(
    vectors: DataFrame, block_rows: int, block_postings: int
) -> tuple[DataFrame, int]:
    """Return the vectors deduplicated by id, and the number of blocks they require."""
    typed = vectors.selectExpr(
        "cast(id as long)", "cast(terms as array<long>)", "cast(weights as array<long>)"
    )
    deduplicated = (
        typed.dropna()
        .groupBy("id")
        .agg(F.max(F.struct("terms", "weights")).alias("vector"))
    )
    result, metrics = checkpoint_with_metrics(
        deduplicated.select("id", "vector.*"),
        rows=F.count("*"),
        postings=F.coalesce(F.sum(F.size("terms")), F.lit(0)),
    )
    return result, max(
        1,
        math.ceil(metrics["rows"] / block_rows),
        math.ceil(metrics["postings"] / block_postings),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 32_768,
    block_postings: int = 2_000_000,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an integer ``id``, distinct integer ``terms`` and integer ``weights`` of the same length. Every
    candidate is ranked, scoring 0 if it shares no terms with the query; ``exclude_self`` excludes the candidate with
    the query's id. Ties are broken by lowest id, and scores are clamped to the 64-bit range. Rows with a null in any
    of the three columns are dropped, and duplicate ids keep only their lexicographically greatest vector. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries, query_blocks = _deduplicate_and_count_blocks(
        queries, block_rows, block_postings
    )
    candidates, candidate_blocks = _deduplicate_and_count_blocks(
        candidates, block_rows, block_postings
    )
    candidate_blocks = max(candidate_blocks, math.ceil(cores(spark) / query_blocks))

    # Set the partition count explicitly: Spark sizes partitions by bytes, a poor proxy for compute cost here.
    num_partitions = min(2 * query_blocks * candidate_blocks, 16 * cores(spark))

    def assign_tiles(
        vectors: DataFrame, num_blocks: int, num_replicas: int, tile_expr: str
    ) -> DataFrame:
        replicated = vectors.selectExpr(
            "*",
            f"pmod(xxhash64(id), {num_blocks}) as own",
            f"explode(sequence(0L, {num_replicas - 1})) other",
        )
        return replicated.selectExpr(
            "id", "terms", "weights", f"{tile_expr} as tile"
        ).repartition(num_partitions, "tile")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_block(tile_queries, tile_candidates, k + exclude_self)

    query_tiles = assign_tiles(
        queries, query_blocks, candidate_blocks, f"own * {candidate_blocks} + other"
    ).groupBy("tile")
    candidate_tiles = assign_tiles(
        candidates, candidate_blocks, query_blocks, f"other * {candidate_blocks} + own"
    ).groupBy("tile")
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(search_tile, _HITS_SCHEMA)
    if exclude_self:
        hits = hits.where("id != query_id")
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return top_hits.select("query_id", "rank", "id", "score")
