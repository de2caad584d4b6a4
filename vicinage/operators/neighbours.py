"""Similarity joins between a table of queries and the records of their collections.

Both sides have ``collection_name``, ``metric`` and a usable ``vector`` (see ``Catalog.usable``), and records have a
``record_key`` that breaks ties. The join strategy for each collection depends on the input sizes:

* A small query set is broadcast, and the records are scanned once, without a shuffle.
* If a collection has few query-record pairs, or one side is small, the two sides are joined in tiles.
* Otherwise both sides are partitioned into cells, and only cell pairs that can contain a match are joined (see
  ``cell_pairs``). A nearest-neighbour query first searches one cell to bound its search radius (following Lu, Shen,
  Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012). A self-join scores each pair
  once and uses the result in both directions.

All three strategies return the same exact result.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.catalog import in_collections
from vicinage.functions.distance import IP
from vicinage.functions.vectors import fingerprint, is_zero
from vicinage.operators.blocks import (
    Matcher,
    Prepared,
    JoinSide,
    join_blocks,
    join_tiles,
    prepare,
)
from vicinage.operators.both_ways import match_both_ways
from vicinage.operators.cell_pairs import assign_tiles, assign_self_join_tiles
from vicinage.operators.cells import (
    assign_cells,
    build_approx_partition,
    with_overflow_cells,
)
from vicinage.operators.routing import (
    route_by_radius,
    route_to_seed,
    build_routing_table,
    join_probed_cells,
)
from vicinage.operators.scoring import match_last_hit, match_nearest, match_within
from vicinage.operators.skew import (
    MAP_SIDE_LIMIT,
    filter_by_keys,
    salted_join,
    top_per_group,
)
from vicinage.session import checkpoint, cores

_log = logging.getLogger(__name__)

COLLECTION_KEYS = ["collection_name"]
POINT_COLUMNS = ["collection_name", "metric", "vector"]
HIT_VALUES_SCHEMA = "distance double, hit_rank int"
NEAREST_FIRST = ["distance", "record_key"]

_CORES_PER_MERGE = 32
_ZERO_IP_QUERY_THRESHOLD = 256

# Partitioning into cells costs as much per record as scoring thousands of pairs. It never pays off when one side is
# smaller than ``direct_rows`` by this factor, regardless of the size of the other side.
_SMALL_SIDE_THRESHOLD = 4


@dataclass(frozen=True)
class Pruning:
    """The size threshold for cell pruning, and the target cell size."""

    direct_rows: int
    cell_rows: int

    @classmethod
    def exact(cls, spark: SparkSession) -> "Pruning":
        return cls(settings.DIRECT_ROWS.get(spark), settings.JOIN_CELL_ROWS.get(spark))

    def cell_count(self, _name: str, vector_count: int, _distinct_count: int) -> int:
        return min(vector_count // self.cell_rows, math.isqrt(vector_count))

    def cells(self, records: DataFrame) -> tuple[DataFrame, Prepared]:
        """Return the records with their assigned ``cell``, and the routing table for those cells."""
        members, cells = with_overflow_cells(
            build_approx_partition(records, self.cell_count)
        )
        return members, build_routing_table(cells)


class Workload(NamedTuple):
    direct: tuple[JoinSide, DataFrame]
    """Queries and records to search by brute force."""
    crowded: tuple[DataFrame, DataFrame] | None
    """Queries and records of collections where both sides are too large for brute force."""
    indifferent: DataFrame | None
    """Zero-vector inner-product queries, if there are many. All records tie for them, so none can be pruned."""
    max_topk: int | None


def _count_large_collections(df: DataFrame, threshold: int) -> dict[str, int]:
    return dict(
        df.groupBy("collection_name").count().where(f"count > {threshold}").collect()
    )


def _is_zero_ip_query(queries: DataFrame) -> Column:
    return F.lit("topk" in queries.columns) & (F.col("metric") == IP) & is_zero()


def topk_aggregates() -> dict[str, Column]:
    """Return the aggregates required by ``split_by_topk``."""
    return {
        "topk": F.max("topk"),
        "usual_topk": F.expr(f"max(if(topk <= {MAP_SIDE_LIMIT}, topk, null))"),
    }


def split_by_topk(queries: Prepared) -> list[Prepared]:
    """Split off queries with a very large ``topk``, which would disable Spark's map-side limit for the whole batch."""
    usual_topk = queries.totals["usual_topk"]
    max_topk = queries.totals["topk"]
    if usual_topk in (None, max_topk):
        return [queries]
    large_k = queries.between("topk", usual_topk + 1, max_topk)
    if large_k.small is None:
        # On their own these queries may be small enough to broadcast, which avoids a second shuffle of the records.
        large_k = replace(
            large_k,
            small=prepare(
                large_k.frame,
                settings.BROADCAST_QUERIES.get(large_k.frame.sparkSession),
            ).small,
        )
    return [queries.between("topk", 0, usual_topk), large_k]


def _prepare_queries(queries: DataFrame, direct_rows: int) -> Prepared:
    aggregates = topk_aggregates() if "topk" in queries.columns else {}
    broadcast_limit = min(
        direct_rows, settings.BROADCAST_QUERIES.get(queries.sparkSession)
    )
    return prepare(
        queries,
        broadcast_limit,
        indifferent=F.count_if(_is_zero_ip_query(queries)),
        **aggregates,
    )


def plan_workload(queries: JoinSide, records: DataFrame, direct_rows: int) -> Workload:
    """Choose each collection's strategy: use cells above ``direct_rows`` squared pairs, unless one side is small."""
    query_side = (
        queries
        if isinstance(queries, Prepared)
        else _prepare_queries(queries, direct_rows)
    )
    queries = query_side.frame
    totals = query_side.totals
    zero_ip_queries = None
    large_collections = []

    if totals["indifferent"] > min(direct_rows, _ZERO_IP_QUERY_THRESHOLD):
        is_zero_ip = _is_zero_ip_query(queries)
        queries, zero_ip_queries = queries.where(~is_zero_ip), queries.where(is_zero_ip)
        query_side = queries if query_side.small is None else prepare(queries)
    small_side_limit = direct_rows // _SMALL_SIDE_THRESHOLD
    if totals["rows"] > small_side_limit and (
        query_counts := _count_large_collections(queries, small_side_limit)
    ):
        record_counts = _count_large_collections(
            records.where(in_collections(query_counts)), small_side_limit
        )
        large_collections = [
            name
            for name, count in record_counts.items()
            if count * query_counts[name] > direct_rows**2
        ]
    if not large_collections:
        return Workload(
            (query_side, records.drop("metric")),
            None,
            zero_ip_queries,
            totals.get("topk"),
        )

    _log.info("searching through cells: %s", large_collections)
    is_large = in_collections(large_collections)
    direct = queries.where(~is_large), records.where(~is_large).drop("metric")
    return Workload(
        direct,
        (queries.where(is_large), records.where(is_large)),
        zero_ip_queries,
        totals.get("topk"),
    )


def unique(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))


def drop_excess_duplicates(
    records: DataFrame, group_cols: Sequence[str], max_copies: int, threshold: int
) -> DataFrame:
    """Keep the ``max_copies`` lowest keys per duplicated vector, since only those can be hits.

    The records are returned unchanged unless some vector has more copies than both ``max_copies`` and ``threshold``.
    """
    dedup_keys = [*fingerprint(), "collection_name", *group_cols]
    fingerprinted = records.withColumns(fingerprint())
    if (
        fingerprinted.groupBy(*dedup_keys)
        .count()
        .where(f"count > {max(max_copies, threshold)}")
        .isEmpty()
    ):
        return records
    return checkpoint(
        top_per_group(fingerprinted, dedup_keys, ["record_key"], max_copies).select(
            *records.columns
        )
    )


def rank_hits(
    candidates: DataFrame, id_cols: Sequence[str], max_topk: int | None
) -> DataFrame:
    """Rank each query's candidates by distance, then key, and keep the first ``topk``.

    Each block has already applied a local top-k, so one task can merge a query's candidates from dozens of cores.
    """
    num_salts = cores(candidates.sparkSession) // _CORES_PER_MERGE
    return top_per_group(
        candidates, id_cols, NEAREST_FIRST, max_topk or 0, "hit_rank", num_salts
    ).where("hit_rank <= topk")


def with_search_radius(
    queries: DataFrame,
    members: DataFrame,
    cells: JoinSide,
    id_cols: Sequence[str],
    pruning: Pruning,
    matcher: Matcher = match_nearest,
) -> DataFrame:
    """Search one ``seed_cell`` per query and add the distance to its k-th hit there as the search ``radius``.

    A query that has a ``max_dist`` accepts any ``topk`` records within it. Otherwise ``max_dist`` is set to the radius.
    """
    seed_probes = _prepare_queries(
        route_to_seed(queries, cells, id_cols), pruning.direct_rows
    )
    last_hit_matcher = partial(match_last_hit, matcher=matcher)
    members = members.drop("metric", "centre_distance")
    radii = join_probed_cells(
        seed_probes,
        members,
        last_hit_matcher,
        queries.columns,
        ["cell"],
        "last_hit double",
    )
    radius = (
        "if(last_hit <= max_dist, double('-inf'), max_dist)"
        if "max_dist" in queries.columns
        else "last_hit"
    )
    seeded = top_per_group(radii, id_cols, ["last_hit", "cell"], 1).selectExpr(
        *queries.columns, "cell as seed_cell", f"{radius} as radius"
    )
    return (
        seeded
        if "max_dist" in queries.columns
        else seeded.withColumn("max_dist", F.col("radius"))
    )


def probe_for_nearest(
    queries: DataFrame,
    members: DataFrame,
    cells: JoinSide,
    id_cols: Sequence[str],
    pruning: Pruning,
) -> DataFrame:
    """Route each query individually to every cell within its radius. This minimises reads for small query sets."""
    return route_by_radius(
        with_search_radius(queries, members, cells, id_cols, pruning),
        cells,
        radius="radius",
    ).drop("radius")


def tiles_for_nearest(
    queries: DataFrame,
    members: DataFrame,
    cells: Prepared,
    id_cols: Sequence[str],
    pruning: Pruning,
    matcher: Matcher = match_nearest,
) -> tuple[DataFrame, DataFrame]:
    """Assign the queries and cell members to tiles for a nearest-neighbour join."""
    bounded_queries = checkpoint(
        with_search_radius(queries, members, cells, id_cols, pruning, matcher)
    )
    return assign_tiles(
        bounded_queries.withColumn("cell", F.col("seed_cell")), members, cells
    )


def tiles_for_self_join(
    members: DataFrame,
    cells: Prepared,
    id_cols: Sequence[str],
    topk: int,
    pruning: Pruning,
    skip_zero_ip: bool = False,
) -> DataFrame:
    """Assign the cell members to tiles for a ``topk`` nearest-neighbour self-join."""
    queries = members.withColumnRenamed("cell", "home").withColumn(
        "topk", F.lit(topk).cast("long")
    )
    bounded_queries = with_search_radius(
        queries, members, cells, id_cols, pruning
    ).withColumnRenamed("home", "cell")
    if skip_zero_ip:
        radius = F.when(_is_zero_ip_query(bounded_queries), -math.inf).otherwise(
            F.col("radius")
        )
        bounded_queries = bounded_queries.withColumns(
            {"radius": radius, "max_dist": radius}
        )
    return assign_self_join_tiles(checkpoint(bounded_queries), cells)


def nearest(
    queries: DataFrame,
    records: DataFrame | None,
    id_cols: Sequence[str],
    k: int | None = None,
    *,
    carry: Sequence[str] = (),
    any_within: float | None = None,
    one_per: str | None = None,
    as_of: bool = False,
    skip_key: str | None = None,
) -> DataFrame:
    """Return each query's nearest records: ``id_cols``, 1-based ``hit_rank``, ``record_key``, ``distance``, ``carry``.

    :param records: ``None`` for a self-join, in which case the queries must also have the record columns.
    :param id_cols: the columns that identify a query.
    :param k: the number of neighbours; defaults to each query's own ``topk``.
    :param carry: record columns to pass through to the output.
    :param any_within: a maximum distance; if at least ``k`` records are within it, any ``k`` of them may be returned.
    :param one_per: a non-null record column to deduplicate on; only the nearest record per value is kept.
    :param as_of: match only records with ``valid_from <= as_of < valid_until`` (non-null BIGINT columns).
    :param skip_key: a column in ``id_cols`` holding a record key to exclude from the query's results.
    """
    pruning = Pruning.exact(queries.sparkSession)
    query_cols = unique(*id_cols, "topk")
    matcher = partial(match_nearest, one_per=one_per)
    as_of_cols, validity_cols = (
        (["as_of"], ["valid_from", "valid_until"]) if as_of else ([], [])
    )
    constraint_cols = [one_per, *validity_cols] if one_per else validity_cols
    record_cols = unique("record_key", *carry, *constraint_cols)

    is_symmetric = (
        records is None
        and bool(k and skip_key)
        and not constraint_cols
        and any_within is None
    )
    records = (queries if records is None else records).select(
        unique(*POINT_COLUMNS, *record_cols, *(id_cols if is_symmetric else ()))
    )
    query_only_cols = set(records.columns) - {*POINT_COLUMNS, *record_cols}

    if k is not None:
        queries = queries.withColumn("topk", F.lit(k))
    queries = queries.where("topk > 0").select(
        unique(*query_cols, *POINT_COLUMNS, *as_of_cols)
    )
    if skip_key:
        queries = queries.withColumn("topk", F.expr("topk + 1L"))
    if any_within is not None:
        queries = queries.withColumn("max_dist", F.lit(float(any_within)))

    def search_with_pruning(workload: Workload) -> Iterator[DataFrame]:
        large_queries, large_records = workload.crowded
        deduplicated = drop_excess_duplicates(
            large_records, constraint_cols, workload.max_topk, pruning.cell_rows
        )
        members, cells = pruning.cells(deduplicated)
        if is_symmetric:
            tiles = tiles_for_self_join(
                members,
                cells,
                id_cols,
                workload.max_topk,
                pruning,
                workload.indifferent is not None,
            )
            yield join_tiles(
                tiles,
                None,
                COLLECTION_KEYS,
                match_both_ways,
                query_cols,
                record_cols,
                HIT_VALUES_SCHEMA,
            )
            if deduplicated is large_records:
                return
            # Dropped duplicates can never be hits, but they still need to run as queries.
            large_queries = filter_by_keys(
                large_queries, deduplicated.select(*id_cols), "left_anti"
            )
        tiled_sides = tiles_for_nearest(
            large_queries,
            members.drop(*query_only_cols),
            cells,
            id_cols,
            pruning,
            matcher,
        )
        yield join_tiles(
            *tiled_sides,
            COLLECTION_KEYS,
            matcher,
            query_cols,
            record_cols,
            HIT_VALUES_SCHEMA,
        )

    def search(workload: Workload) -> DataFrame:
        def select_top_hits(
            candidates: DataFrame, query_id_cols: Sequence[str]
        ) -> DataFrame:
            if one_per:
                candidates = top_per_group(
                    candidates, [*query_id_cols, one_per], NEAREST_FIRST, 1, "hit_rank"
                )
            return rank_hits(candidates, query_id_cols, workload.max_topk)

        direct = workload.direct[0], workload.direct[1].drop(*query_only_cols)
        hits = join_blocks(
            *direct,
            COLLECTION_KEYS,
            matcher,
            query_cols,
            record_cols,
            HIT_VALUES_SCHEMA,
        )
        if workload.crowded:
            hits = reduce(DataFrame.unionByName, search_with_pruning(workload), hits)
        if workload.indifferent is not None:
            dedup_keys = ["collection_name", "topk", *as_of_cols]
            distinct_queries = prepare(workload.indifferent.dropDuplicates(dedup_keys))
            shared_hits = select_top_hits(
                join_blocks(
                    distinct_queries,
                    records,
                    COLLECTION_KEYS,
                    matcher,
                    dedup_keys,
                    record_cols,
                    HIT_VALUES_SCHEMA,
                ),
                dedup_keys,
            )
            hits = hits.unionByName(
                salted_join(workload.indifferent, shared_hits, dedup_keys).select(
                    hits.columns
                )
            )

        if skip_key:
            hits = hits.where(f"record_key != {skip_key}").withColumn(
                "topk", F.expr("topk - 1")
            )
        return select_top_hits(hits, id_cols).select(
            *id_cols, "hit_rank", "record_key", "distance", *carry
        )

    batches = split_by_topk(_prepare_queries(queries, pruning.direct_rows))
    return reduce(
        DataFrame.union,
        (
            search(plan_workload(batch, records, pruning.direct_rows))
            for batch in batches
        ),
    )


def radius_search(
    queries: DataFrame,
    records: DataFrame,
    id_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return records at most ``max_dist`` from each query: ``id_cols``, ``record_key``, ``carry`` and ``distance``."""
    pruning = Pruning.exact(queries.sparkSession)
    join_args = match_within, id_cols, ["record_key", *carry], "distance double"
    queries = queries.select(unique(*id_cols, *POINT_COLUMNS, "max_dist"))
    records = records.select(*POINT_COLUMNS, "record_key", *carry)

    workload = plan_workload(queries, records, pruning.direct_rows)
    matches = join_blocks(*workload.direct, COLLECTION_KEYS, *join_args)
    if workload.crowded:
        queries, records = workload.crowded
        members, cells = pruning.cells(records)
        routing_cols = {
            "radius": F.col("max_dist"),
            "seed_cell": F.lit(None).cast("int"),
        }
        assigned_queries = checkpoint(assign_cells(queries, cells)).withColumns(
            routing_cols
        )
        matches = matches.unionByName(
            join_tiles(
                *assign_tiles(assigned_queries, members, cells),
                COLLECTION_KEYS,
                *join_args,
            )
        )
    return matches
