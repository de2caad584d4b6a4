"""Run a table of scans, each of which selects records of one collection.

A scan has a ``scan_id``, a ``collection_name`` and up to three options, all of which a record must pass:
a ``key_pattern``; a radius, ``vector`` with ``max_dist``; and ``conditions`` on attributes. An option is not given
if it is null or its columns are left out, and record columns that no option needs are not read.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog, isin_sql
from vicinage.functions.attributes import (
    attr,
    numeric_attr,
    passes_conditions,
    with_numeric_operands,
)
from vicinage.functions.patterns import matches_translated, translate_column
from vicinage.functions.vectors import is_usable
from vicinage.operators.blocks import join_blocks, prepare
from vicinage.operators.neighbours import (
    COLLECTION_KEYS,
    HIT_VALUES_SCHEMA,
    POINT_COLUMNS,
    rank_hits,
    radius_search,
)
from vicinage.operators.pruning import MAX_FILTER_BRANCHES
from vicinage.operators.scoring import match_admitted
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    measure_bytes,
    checkpoint_with_size,
)
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.operators.validation import accepted
from vicinage.session import checkpoint

SCAN_KEYS = ["scan_id", "collection_name"]
_HAS_MAX_DIST = "max_dist is not null and not isnan(max_dist)"

# A record is tested against about this many scans at once, and sent on once with the ids of those that it passes.
_SCANS_PER_GROUP = 1_024

# The patterns' literal beginnings are cut to the first of these lengths at which they are few enough for one filter.
_PREFIX_LENGTHS = (64, 8, 4, 2, 0)


def radius_scans(scans: DataFrame, catalog: Catalog) -> DataFrame:
    """The scans whose radius can be used, as queries for ``within``."""
    return catalog.usable(
        scans.where(_HAS_MAX_DIST).select(*SCAN_KEYS, "vector", "max_dist")
    )


def check_scans(scans: DataFrame, catalog: Catalog) -> DataFrame:
    """Prepare the scans' options for matching, and add the ``reason`` why a scan can select nothing."""
    checked = catalog.attach(scans, "dim", "metric", keep_unlisted=True)
    reason = F.when(F.col("dim").isNull(), "no_collection")
    if "key_pattern" in scans.columns:
        checked = checked.withColumn("_pattern", translate_column("key_pattern"))
        reason = reason.when(
            F.expr("key_pattern is not null and _pattern.regex is null"),
            "malformed_pattern",
        )
    if "conditions" in scans.columns:
        checked = checked.withColumn(
            "_conditions", with_numeric_operands(F.col("conditions"))
        )
    if "max_dist" in scans.columns:
        usable = is_usable() & F.expr(_HAS_MAX_DIST)
        reason = reason.when(
            F.expr("vector is not null or max_dist is not null") & ~usable,
            "unusable_radius",
        )
    return checkpoint(checked.withColumn("reason", reason).drop("dim"))


def passes_pattern(pattern: Column) -> Column:
    return pattern["regex"].isNull() | matches_translated(F.col("record_key"), pattern)


def _build_predicates(scans: DataFrame) -> dict[str, Callable[[Column], Column]]:
    """For each prepared option that the scans have, whether a record passes it."""
    tests = {"_pattern": passes_pattern, "_conditions": passes_conditions}
    return {option: test for option, test in tests.items() if option in scans.columns}


def single_key() -> Column:
    """The one key that a checked scan can select, if its pattern has no wildcard."""
    return F.when(
        F.col("key_pattern").rlike(r"(?s)\A(?:\\.|[^*?\[\\])*+\z"),
        F.col("_pattern.prefix"),
    )


def _build_pushdown_filter(scans: DataFrame) -> str:
    """A filter that reaches the files: the scans' collections, and in each the beginnings that their patterns allow."""
    prefix = "coalesce(_pattern.prefix, '')" if "_pattern" in scans.columns else "''"
    for length in _PREFIX_LENGTHS:
        starts = scans.selectExpr(
            "collection_name", f"left({prefix}, {length})"
        ).distinct()
        if len(wanted := starts.take(MAX_FILTER_BRANCHES + 1)) <= MAX_FILTER_BRANCHES:
            whole = {name for name, start in wanted if not start}
            parts = (
                f"{isin_sql('collection_name', [name])} and startswith(record_key, string(X'{start.encode().hex()}'))"
                for name, start in wanted
                if name not in whole
            )
            return " or ".join([isin_sql("collection_name", sorted(whole)), *parts])
    return "true"


def _build_scan_filter(scans: DataFrame) -> Callable[..., DataFrame]:
    """A function that gives records once per scan whose pattern and conditions they pass."""
    tests = {
        option: test(F.col(option)) for option, test in _build_predicates(scans).items()
    }
    size = measure_bytes(scans.select(*SCAN_KEYS, *tests))

    def passing(
        records: DataFrame, on: list[str], which_scans: str = "true"
    ) -> DataFrame:
        paired = broadcast_or_salted_join(
            records, scans.where(which_scans).select(*SCAN_KEYS, *tests), on, size=size
        )
        return reduce(DataFrame.where, tests.values(), paired).drop(*tests)

    return passing


def run_scans(
    checked: DataFrame,
    records: DataFrame,
    catalog: Catalog,
    in_detail: bool = False,
    near: Callable | None = None,
) -> DataFrame:
    """``scan_id``, ``collection_name`` and ``record_key`` of what each checked scan selects.

    :param in_detail: also return the ``attrs``, and the ``distance`` where there is a radius.
    :param near: a faster way than searching ``records`` to get what ``within`` gives for (scans, carried columns).
    """
    scans = accepted(checked)
    passing = _build_scan_filter(scans)
    attrs = ["attrs"] if in_detail or "_conditions" in scans.columns else []
    if "max_dist" not in scans.columns:
        selected = passing(
            records.select(*RECORD_KEYS, *attrs).where(_build_pushdown_filter(scans)),
            COLLECTION_KEYS,
        )
    else:
        named = records.select(*RECORD_KEYS, *attrs).where(
            _build_pushdown_filter(scans.where("max_dist is null"))
        )
        anywhere = passing(named, COLLECTION_KEYS, "max_dist is null")
        radii = scans.where("max_dist is not null")
        found = (
            near(radii, attrs)
            if near
            else radius_search(radii, catalog.usable(records), SCAN_KEYS, attrs)
        )
        selected = anywhere.unionByName(
            passing(found, SCAN_KEYS), allowMissingColumns=True
        )
    return selected if in_detail else selected.select(*SCAN_KEYS, "record_key")


def compute_facets(selected: DataFrame, by: str, measure: str) -> DataFrame:
    """Per scan and value of the attribute ``by``: the ``record_count`` and the range of a numeric attribute."""
    values = selected.select(
        "scan_id", attr(by).alias(by), numeric_attr(measure).alias("_number")
    )
    return values.groupBy("scan_id", by).agg(
        F.count("*").alias("record_count"),
        F.min("_number").alias(f"min_{measure}"),
        F.max("_number").alias(f"max_{measure}"),
    )


def nearest_filtered(
    scans: DataFrame, records: DataFrame, catalog: Catalog, k: int
) -> DataFrame:
    """The ``k`` records nearest to each scan's vector among those that pass its pattern and conditions."""
    scans = catalog.usable(accepted(check_scans(scans.drop("max_dist"), catalog)))
    groups = max(math.ceil(scans.count() / _SCANS_PER_GROUP), 1)
    tests = _build_predicates(scans)
    on = [*COLLECTION_KEYS, "scan_group"]
    scans = scans.withColumn("scan_group", F.expr(f"pmod(hash(scan_id), {groups})"))
    lists, size = checkpoint_with_size(
        scans.groupBy(on).agg(
            F.collect_list(F.struct("scan_id", *tests)).alias("scans")
        )
    )

    def passes(scan: Column) -> Column:
        return reduce(
            lambda so_far, option: so_far & tests[option](scan[option]),
            tests,
            F.lit(True),
        )

    tested = broadcast_or_salted_join(
        catalog.usable(records), lists, COLLECTION_KEYS, size=size
    )
    # Behind a generator, the tests are not run a second time for the filter.
    passed = F.explode(F.array(F.filter("scans", passes)["scan_id"])).alias("scan_ids")
    admitted = tested.select(*on, "record_key", "vector", passed).where(
        "size(scan_ids) > 0"
    )
    queries = prepare(
        scans.select("scan_id", "scan_group", *POINT_COLUMNS, F.lit(k).alias("topk"))
    )
    found = join_blocks(
        queries,
        admitted,
        on,
        match_admitted,
        ["scan_id", "topk"],
        ["record_key"],
        HIT_VALUES_SCHEMA,
    )
    return rank_hits(found, ["scan_id"], k).select(
        "scan_id", "hit_rank", "record_key", "distance"
    )
