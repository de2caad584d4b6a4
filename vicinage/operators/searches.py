"""Exact search variants built on the nearest-neighbour join.

``requests`` must be unique on ``request_id``. Both ``requests`` and ``records`` must have valid vectors (see
``Catalog.usable``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage.functions.attributes import attr
from vicinage.operators.neighbours import NEAREST_FIRST, nearest
from vicinage.operators.skew import filter_by_keys, top_per_group
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint

REQUEST_KEYS = ["request_id"]


def nearest_with_attributes(
    requests: DataFrame, records: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return hits with one column per named attribute, carried through the search to avoid a second join."""
    return nearest(
        requests,
        records.withColumns({name: attr(name) for name in names}),
        REQUEST_KEYS,
        carry=names,
    )


def nearest_across_collections(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Rank hits across all collections with the same dimension and metric as the request's collection."""
    pool_key = F.expr("concat(metric, '/', size(vector))")
    pooled_records = records.withColumns(
        {"collection_name": pool_key, "record_key": F.struct(*RECORD_KEYS)}
    )
    hits = nearest(
        requests.withColumn("collection_name", pool_key), pooled_records, REQUEST_KEYS
    )
    return hits.select("request_id", "hit_rank", "record_key.*", "distance")


def nearest_distinct(
    requests: DataFrame, records: DataFrame, attribute: str, output_col: str
) -> DataFrame:
    """Return hits with at most one record per value of ``attribute``, which is included as ``output_col``.

    Records without the attribute are excluded.
    """
    eligible_records = records.withColumn(output_col, attr(attribute)).dropna(
        subset=output_col
    )
    return nearest(
        requests, eligible_records, REQUEST_KEYS, carry=[output_col], one_per=output_col
    )


def nearest_to_any(
    requests: DataFrame, records: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` records nearest to any request in each group, with the nearest ``request_id`` (lowest on ties).

    Each such record is also in the top ``k`` of its nearest request, so merging the per-request results is exact.
    """
    hits = nearest(requests, records, [*REQUEST_KEYS, *group_cols], k)
    best = hits.groupBy(*group_cols, "record_key").agg(
        F.expr("min(struct(distance, request_id)) as best")
    )
    ranked = top_per_group(
        best.select(*group_cols, "record_key", "best.*"),
        group_cols,
        NEAREST_FIRST,
        k,
        "hit_rank",
    )
    return ranked.select(
        *group_cols, "hit_rank", "record_key", "distance", "request_id"
    )


def count_hits(requests: DataFrame, records: DataFrame) -> DataFrame:
    """For every record, count the requests that return it and those that rank it first, and find its ``best_rank``."""
    hits = nearest(requests, records, [*REQUEST_KEYS, "collection_name"]).select(
        *RECORD_KEYS, "hit_rank"
    )
    return (
        hits.unionByName(records.select(*RECORD_KEYS), allowMissingColumns=True)
        .groupBy(*RECORD_KEYS)
        .agg(
            F.expr("count(hit_rank) as hit_count"),
            F.expr("count_if(hit_rank = 1) as first_count"),
            F.expr("min(hit_rank) as best_rank"),
        )
    )


def refresh_hits(
    queries: DataFrame,
    hits: DataFrame,
    changed_keys: DataFrame,
    upserted: DataFrame,
    records: DataFrame,
    query_id: str,
) -> DataFrame:
    """Incrementally refresh hits after writes, so that they match a full search for each query's ``topk``.

    ``changed_keys`` holds the keys of the written records, ``upserted`` the written records that now have a valid
    vector, and ``records`` all records with a valid vector.

    A query's cutoff (the ``horizon`` column) is its previous last hit, or infinity if it had fewer than ``topk``.
    Any unchanged record that was not a hit lies beyond the cutoff, so the previous hits and the upserted records are
    the only candidates within it. Only queries with too few such candidates, or with no previous hits, rescan their
    whole collection.
    """
    id_cols = [query_id, "collection_name"]
    hits = hits.join(queries.select(query_id, "topk"), query_id)
    cutoff_sql = "if(hit_rank = topk, struct(distance, record_key), struct(double('inf') as distance, record_key))"
    cutoffs = hits.where("hit_rank in (1, topk)").selectExpr(
        *id_cols, "topk", f"{cutoff_sql} as horizon"
    )
    candidates = filter_by_keys(
        hits, changed_keys.select(*RECORD_KEYS), "left_anti"
    ).unionByName(nearest(queries, upserted, [*id_cols, "topk"]))

    # Each window partition holds at most 2 * topk candidate rows, plus two cutoff rows.
    query_window = Window.partitionBy(query_id)
    is_resolved = F.expr("horizon.distance = double('inf')") | (
        F.count("record_key").over(query_window) >= F.col("topk")
    )
    rank = F.row_number().over(
        query_window.orderBy(F.asc_nulls_last("distance"), "record_key")
    )
    resolved = checkpoint(
        candidates.unionByName(cutoffs, allowMissingColumns=True)
        .withColumn("horizon", F.min("horizon").over(query_window))
        .where("record_key is null or struct(distance, record_key) <= horizon")
        .withColumns({"is_settled": is_resolved, "hit_rank": rank})
        .where("is_settled")
    )
    recomputed = nearest(
        queries.join(resolved, query_id, "left_anti"), records, id_cols
    )
    return recomputed.unionByName(
        resolved.where("record_key is not null and hit_rank <= topk").select(
            recomputed.columns
        )
    )


def diff_rankings(old: DataFrame, new: DataFrame, query_id: str) -> DataFrame:
    """Return the hits added (null ``old_rank``), removed (null ``new_rank``) or reranked between two results."""
    join_keys = [query_id, "record_key"]
    ranks = old.selectExpr(*join_keys, "hit_rank as old_rank").join(
        new.selectExpr(*join_keys, "hit_rank as new_rank"), join_keys, "full"
    )
    return ranks.where("old_rank is distinct from new_rank")
