"""Build pushdown filters from a table of requested groups, such as the cells of each collection."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinage.catalog import isin_sql

# Size limits for a single filter, which is sent to every task and evaluated against each row group.
MAX_FILTER_VALUES = 10_000
MAX_FILTER_BRANCHES = 256
_MAX_GAPS = 64

_LOWEST, _HIGHEST = -(1 << 31), (1 << 31) - 1


def _in_list_sql(groups: pa.Table) -> str:
    key_cols = groups.column_names
    if len(key_cols) == 2 and 0 < len(groups[0].unique()) <= MAX_FILTER_BRANCHES:
        grouped_ids = (
            groups.sort_by(key_cols[1])
            .group_by(key_cols[0], use_threads=False)
            .aggregate([(key_cols[1], "list")])
            .to_pydict()
        )
        branches = (
            f"{isin_sql(key_cols[0], [name])} and {isin_sql(key_cols[1], ids)}"
            for name, ids in zip(*grouped_ids.values())
        )
        return " or ".join(branches)
    return " and ".join(
        isin_sql(name, groups[name].unique().to_pylist()) for name in key_cols
    )


def _in_ranges_sql(groups: DataFrame) -> str:
    """Build a range predicate that covers the requested IDs and excludes the largest gaps between them."""
    name_col, id_col = groups.columns
    with_sentinels = groups.union(groups.select(name_col, F.lit(_LOWEST))).distinct()
    next_id = F.lead(id_col, 1, _HIGHEST).over(
        Window.partitionBy(name_col).orderBy(id_col)
    )
    gaps = with_sentinels.select(
        name_col, F.col(id_col).cast("long").alias("low"), next_id.alias("high")
    ).where("high - low > 1")
    gap_predicates = defaultdict(list)
    for name, low, high in gaps.orderBy(F.expr("low - high"), name_col, "low").take(
        _MAX_GAPS
    ):
        gap_predicates[name].append(f"({id_col} <= {low} or {id_col} >= {high})")
    branches = [
        f"(not {isin_sql(name_col, [name])} or {' and '.join(predicates)})"
        for name, predicates in gap_predicates.items()
    ]
    return " and ".join(branches) or "true"


def prune_to_groups(
    df: DataFrame, groups: DataFrame, collected_groups: pa.Table | None = None
) -> DataFrame:
    """Filter ``df`` to a superset of the rows in ``groups``, which are keyed by name and an optional 32-bit ID.

    Uses IN lists for a small number of groups and range predicates otherwise. Pass ``collected_groups`` if the groups
    are already on the driver and known to be small enough to broadcast.
    """
    key_cols = groups.columns
    if collected_groups is None:
        distinct_groups = groups.distinct().limit(MAX_FILTER_VALUES + 1).toArrow()
    else:
        distinct_groups = collected_groups.group_by(key_cols).aggregate([])
    if distinct_groups.num_rows <= MAX_FILTER_VALUES:
        return df.where(_in_list_sql(distinct_groups))
    if len(key_cols) == 2:
        df = prune_to_groups(df, groups.select(key_cols[0]), collected_groups).where(
            _in_ranges_sql(groups)
        )
    return (
        df
        if collected_groups is None
        else df.join(F.broadcast(groups), key_cols, "left_semi").select(*df.columns)
    )
