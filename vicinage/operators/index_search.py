"""Search the persisted cells of an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

An approximate query scores only the records in its most promising cells. Scoring is exact, so every returned
distance is correct and only the choice of neighbours is approximate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage import settings
from vicinage.catalog import Catalog, with_collection_value
from vicinage.operators.blocks import Prepared, prepare
from vicinage.operators.cells import CELL, Partition
from vicinage.operators.neighbours import (
    HIT_VALUES_SCHEMA,
    POINT_COLUMNS,
    Pruning,
    split_by_topk,
    probe_for_nearest,
    rank_hits,
    topk_aggregates,
    unique,
    drop_excess_duplicates,
)
from vicinage.operators.routing import (
    route_by_budget,
    route_by_radius,
    build_routing_table,
    join_probed_cells,
)
from vicinage.operators.scoring import match_nearest, match_within

DEFAULT_EF_SEARCH = 100
# Collection parameter that overrides the default; set by index tuning.
EF_SEARCH_PARAM = "index.ef_search"

# A query probes one cell per ten units of ef_search at the default M, and this scales with M. It probes more if the
# remaining cells are expected to hold over this fraction of its neighbours; doubling the default ef_search halves it.
DEFAULT_M, _MISSED_SHARE = 16, 0.025
_EFFORT_PER_CELL = 10
_RECORDS_PER_HIT = 6

_RADIUS_REACH = 0.7

_MEMBER_COLUMNS = [*CELL, "record_key", "vector"]


def _prepare_probes(probes: DataFrame) -> Prepared:
    return prepare(probes, largest_cell=F.max("record_count"), **topk_aggregates())


def with_budgets(
    queries: DataFrame, catalog: Catalog, id_cols: Sequence[str]
) -> DataFrame:
    """Derive a routing budget from ``topk`` and ``ef_search``. A null or non-positive ``ef_search`` uses the default."""
    ef_search_defaults = {
        name: spec.whole_param(EF_SEARCH_PARAM, DEFAULT_EF_SEARCH)
        for name, spec in catalog.items()
    }
    m_by_collection = {
        name: spec.whole_param("M", DEFAULT_M) for name, spec in catalog.items()
    }
    queries = with_collection_value(
        catalog.attach(queries.where("topk > 0")), "_default", "int", ef_search_defaults
    )
    ef_search = "bigint(if(ef_search > 0, ef_search, _default))"
    return with_collection_value(queries, "_m", "int", m_by_collection).selectExpr(
        *unique(*id_cols, *POINT_COLUMNS, "topk"),
        f"{ef_search} as effort",
        f"greatest(2, ceil({ef_search} * _m / {DEFAULT_M * _EFFORT_PER_CELL})) as min_cells",
        f"{_MISSED_SHARE * DEFAULT_EF_SEARCH}D / {ef_search} as missed_share",
        f"greatest({_RECORDS_PER_HIT}L * topk, {ef_search}) as min_records",
    )


def choose_cells(
    queries: DataFrame, cells: DataFrame, catalog: Catalog, id_cols: Sequence[str]
) -> Prepared:
    """Select the cells to probe. They cover ``topk`` records if available; a higher ``ef_search`` only adds cells."""
    return _prepare_probes(
        route_by_budget(
            with_budgets(queries, catalog, id_cols), build_routing_table(cells)
        )
    )


def search_cells(
    probes: Prepared, members: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return each query's nearest records in its probed cells: ``id_cols``, ``hit_rank``, ``record_key``, ``distance``."""
    members, direct_rows = members.select(_MEMBER_COLUMNS), settings.DIRECT_ROWS.get(
        members.sparkSession
    )
    if probes.small is None and probes.totals["largest_cell"] > direct_rows:
        members = drop_excess_duplicates(
            members, [], probes.totals["topk"], direct_rows
        )

    def search(batch: Prepared) -> DataFrame:
        candidates = join_probed_cells(
            batch,
            members,
            match_nearest,
            [*id_cols, "topk"],
            ["record_key"],
            HIT_VALUES_SCHEMA,
        )
        return rank_hits(candidates, id_cols, batch.totals["topk"]).select(
            *id_cols, "hit_rank", "record_key", "distance"
        )

    return reduce(DataFrame.union, map(search, split_by_topk(probes)))


def nearest_approx(
    queries: DataFrame,
    index: Partition,
    catalog: Catalog,
    id_cols: Sequence[str],
    predicate: Column | str | None = None,
) -> DataFrame:
    """Return each query's ``topk`` approximate nearest neighbours, with search breadth set by its ``ef_search``.

    If ``predicate`` is given, records are pre-filtered. Cells are then selected by their count of matching records,
    so a selective filter widens the search instead of returning fewer results.
    """
    members, cells = (
        index
        if predicate is None
        else index.narrowed_to(index.members.where(predicate))
    )
    return search_cells(
        choose_cells(queries, cells, catalog, id_cols), members, id_cols
    )


def nearest_exact(
    queries: DataFrame, index: Partition, id_cols: Sequence[str]
) -> DataFrame:
    """Return each query's exact ``topk`` nearest neighbours, reading only the cells that can contain one."""
    members = index.members.select(_MEMBER_COLUMNS)
    pruning = Pruning.exact(queries.sparkSession)
    queries = queries.where("topk > 0").select(unique(*id_cols, *POINT_COLUMNS, "topk"))
    probes = probe_for_nearest(
        queries, members, build_routing_table(index.cells), id_cols, pruning
    )
    return search_cells(_prepare_probes(probes), members, id_cols)


def radius_search_indexed(
    queries: DataFrame,
    index: Partition,
    id_cols: Sequence[str],
    carry: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return the records within each query's ``max_dist``, reading only the cells that can contain one.

    If ``exact`` is false, cells that overlap only the outer edge of the search radius are also pruned.
    """
    queries = queries.select(unique(*id_cols, *POINT_COLUMNS, "max_dist"))
    members = index.members.select(*_MEMBER_COLUMNS, *carry)
    probes = prepare(
        route_by_radius(
            queries, build_routing_table(index.cells), 1.0 if exact else _RADIUS_REACH
        )
    )
    return join_probed_cells(
        probes,
        members,
        match_within,
        id_cols,
        ["record_key", *carry],
        "distance double",
    )
