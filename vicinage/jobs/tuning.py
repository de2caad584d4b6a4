"""Measure approximate search recall on real requests and use it to tune index parameters."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog, in_collections
from vicinage.jobs.indexes import (
    CELL_PERCENT_PARAM,
    approximate_collections,
    save_index,
    unindexed_records,
)
from vicinage.operators.cells import (
    CELL,
    Partition,
    root_of_vectors,
    build_converged_partition,
)
from vicinage.operators.index_search import (
    DEFAULT_EF_SEARCH,
    EF_SEARCH_PARAM,
    choose_cells,
    search_cells,
    with_budgets,
)
from vicinage.operators.neighbours import nearest
from vicinage.operators.routing import route_by_budget, build_routing_table
from vicinage.operators.searches import REQUEST_KEYS
from vicinage.operators.skew import salted_join, top_per_group
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint, cores
from vicinage.sources.namespace import Namespace

RECALLS = "recalls"
RECALL_SUMMARY = "recall_summary"
TRIALS = "tuning_trials"
TUNING = "tuning"

_CELL_PERCENTS = (50, 100, 200)
_EF_SEARCH_VALUES = (20, 30, 40, 60, 100, 150, 250, 400)
_HOLDOUT_INTERVAL = 4
# Prior standard deviation of per-request recall, weighted as one extra observation. Without it, a small sample
# in which every request happens to succeed would have zero standard error.
_TYPICAL_DEVIATION = 0.1


def _explode_ef_search(
    requests: DataFrame, ef_search_values: Sequence[int], k: int
) -> DataFrame:
    return requests.withColumn("topk", F.lit(k)).withColumn(
        "ef_search", F.explode(F.lit(list(ef_search_values)))
    )


def measure_recall(
    namespace: Namespace, requests: DataFrame, ef_search_values: Sequence[int], k: int
) -> DataFrame:
    """Compute recall per request and ``ef_search``: the fraction of ``found_keys`` within the exact ``true_cutoff``.

    Also saves ``recall_summary``: the mean recall and mean number of records scored per collection and ``ef_search``.
    """
    catalog = namespace.indexed
    index = namespace.index()
    requests = checkpoint(catalog.attach(requests))
    ground_truth = nearest(
        requests, catalog.attach(index.members, "metric"), REQUEST_KEYS, k
    )
    cutoffs = ground_truth.groupBy(*REQUEST_KEYS).agg(
        F.expr("max(distance) as true_cutoff")
    )

    trial_keys = [*REQUEST_KEYS, "ef_search"]
    probes = choose_cells(
        _explode_ef_search(requests, ef_search_values, k),
        index.cells,
        catalog,
        trial_keys,
    )
    recalls = (
        search_cells(probes, index.members, trial_keys)
        .join(cutoffs, REQUEST_KEYS)
        .groupBy(*trial_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hit_rank, record_key))).record_key as found_keys"
            ),
            F.expr("max(true_cutoff) as true_cutoff"),
            F.expr("count_if(distance <= true_cutoff) / count(*) as recall"),
        )
    )
    with namespace.atomic():
        recalls = namespace.save_report(RECALLS, recalls)
        scored_counts = probes.frame.groupBy("collection_name", *trial_keys).agg(
            F.expr("sum(record_count) as scored")
        )
        summary = (
            scored_counts.join(recalls, trial_keys)
            .groupBy("collection_name", "ef_search")
            .agg(
                F.expr("count(*) as request_count"),
                F.expr("avg(recall) as recall"),
                F.expr("avg(scored) as records_scored"),
            )
        )
        namespace.save_report(RECALL_SUMMARY, summary)
    return recalls


def _explode_layouts(df: DataFrame) -> DataFrame:
    """Replicate each row per candidate cell percentage, renaming its collection to ``<percent>/<name>``."""
    layout_names = F.array(
        *(
            F.concat(F.lit(f"{percent}/"), "collection_name")
            for percent in _CELL_PERCENTS
        )
    )
    return df.withColumn("collection_name", F.explode(layout_names))


def _parse_layout_name(df: DataFrame) -> DataFrame:
    parts = F.split("collection_name", "/", 2)
    return df.withColumns(
        {"cell_percent": parts[0].cast("int"), "collection_name": parts[1]}
    )


def _run_trials(
    requests: DataFrame,
    ground_truth: DataFrame,
    layouts: Partition,
    catalog: Catalog,
    k: int,
) -> DataFrame:
    """Compute recall and search cost per collection, layout and ``ef_search``.

    A true neighbour is found if and only if its cell is probed, so the trials do not need to score any records.
    """
    specs = (
        replace(spec, name=f"{percent}/{spec.name}")
        for spec in catalog.values()
        for percent in _CELL_PERCENTS
    )
    # Each request explodes into dozens of trials, so repartition across all cores even if the input is small.
    repartitioned = requests.repartition(cores(catalog.spark), *REQUEST_KEYS)
    trials = _explode_ef_search(_explode_layouts(repartitioned), _EF_SEARCH_VALUES, k)
    budgets = with_budgets(
        trials, Catalog(catalog.spark, specs), [*REQUEST_KEYS, "ef_search"]
    )
    probes = route_by_budget(
        budgets, build_routing_table(layouts.cells), leave_out=["vector", "metric"]
    )
    neighbour_cells = salted_join(
        _explode_layouts(ground_truth),
        layouts.members.select(*RECORD_KEYS, "cell"),
        RECORD_KEYS,
    )
    neighbours_per_cell = neighbour_cells.groupBy(*REQUEST_KEYS, *CELL).agg(
        F.expr("count(*) as found")
    )
    sizes = layouts.cells.groupBy("collection_name").agg(
        F.expr("count(*) as cells"), F.expr(f"least(sum(record_count), {k}) as wanted")
    )
    per_request = (
        probes.join(neighbours_per_cell, [*REQUEST_KEYS, *CELL], "left")
        .groupBy("collection_name", "ef_search", *REQUEST_KEYS)
        .agg(
            F.expr("coalesce(sum(found), 0) as found"),
            F.expr("sum(record_count) as scored"),
        )
        .join(F.broadcast(sizes), "collection_name")
        .withColumn(
            "held_out", F.expr(f"pmod(xxhash64(request_id), {_HOLDOUT_INTERVAL}) = 0")
        )
    )
    variance = "var_pop(found / wanted) filter (where not held_out)"
    tuning_count = "nullif(count_if(not held_out), 0)"
    return _parse_layout_name(
        per_request.groupBy("collection_name", "cells", "ef_search").agg(
            F.expr("count_if(not held_out) as tuning_requests"),
            F.expr("avg(found / wanted) filter (where not held_out) as recall"),
            F.expr(
                f"sqrt(({variance} + {_TYPICAL_DEVIATION**2}D / {tuning_count}) / {tuning_count}) as recall_error"
            ),
            F.expr("count_if(held_out) as held_out_requests"),
            F.expr("avg(found / wanted) filter (where held_out) as held_out_recall"),
            F.expr("avg(scored + cells) as distances_per_request"),
        )
    )


def _select_best_params(
    trials: DataFrame, catalog: Catalog, target_recall: float
) -> DataFrame:
    outcome_expr = f"""case when tuning_requests = 0 then 'no_requests'
        when recall - recall_error >= {target_recall} then 'tuned'
        when recall >= {target_recall} then 'uncertain' else 'target_missed' end"""
    penalty_expr = f"""case outcome when 'tuned' then 0
        when 'no_requests' then int(cell_percent != 100 or ef_search != {DEFAULT_EF_SEARCH})
        else 2 - recall + int(ef_search < {DEFAULT_EF_SEARCH}) end"""
    sort_order = [
        F.expr(penalty_expr),
        "distances_per_request",
        "ef_search",
        "cell_percent",
    ]
    best_trials = top_per_group(
        trials.withColumn("outcome", F.expr(outcome_expr)),
        ["collection_name"],
        sort_order,
        1,
    )
    defaults = {
        "outcome": "no_requests",
        "cell_percent": 100,
        "ef_search": DEFAULT_EF_SEARCH,
        "tuning_requests": 0,
        "held_out_requests": 0,
    }
    best_params = catalog.frame.join(best_trials, "collection_name", "left").fillna(
        defaults
    )
    metric_cols = "recall", "recall_error", "held_out_recall", "distances_per_request"
    return best_params.select("collection_name", *defaults, *metric_cols)


def tune_indexes(
    namespace: Namespace, requests: DataFrame, target_recall: float, k: int
) -> DataFrame:
    """Tune each HNSW collection's cell count and default ``ef_search`` to reach ``target_recall`` at the lowest cost.

    Cost is the number of distance computations per request, to centroids and records. A configuration qualifies if
    its recall minus one standard error reaches the target on a 75% tuning split of the requests; the other 25% is
    held out for validation. The selected indexes and parameters are saved. Returns one row per collection, whose
    ``outcome`` is "tuned", "uncertain" (target met by less than ``recall_error``), "target_missed" or "no_requests"
    (defaults kept). "uncertain" and "target_missed" use the highest recall at or above the default ``ef_search``.
    """
    catalog = approximate_collections(namespace.catalog)
    records = unindexed_records(namespace, catalog)
    points = catalog.usable(records)
    requests = checkpoint(catalog.attach(requests))

    def get_layout_cell_count(
        layout_name: str, vector_count: int, distinct_count: int
    ) -> int:
        return (
            root_of_vectors(layout_name, vector_count, distinct_count)
            * int(layout_name.partition("/")[0])
            // 100
        )

    layouts = build_converged_partition(
        _explode_layouts(points.select(*RECORD_KEYS, "metric", "vector")),
        get_layout_cell_count,
    )
    layouts = layouts._replace(
        members=checkpoint(layouts.members.drop("metric", "vector"))
    )
    ground_truth = checkpoint(
        nearest(requests, points, [*REQUEST_KEYS, "collection_name"], k).select(
            *REQUEST_KEYS, *RECORD_KEYS
        )
    )
    with namespace.atomic():
        trials = namespace.save_report(
            TRIALS, _run_trials(requests, ground_truth, layouts, catalog, k)
        )
        best_params = namespace.save_report(
            TUNING, _select_best_params(trials, catalog, target_recall)
        )
        param_rows = best_params.select(
            "collection_name", "cell_percent", "ef_search"
        ).collect()
        for name, percent, ef_search in param_rows:
            namespace.set_params(
                name, {CELL_PERCENT_PARAM: percent, EF_SEARCH_PARAM: ef_search}
            )
        is_selected = in_collections(
            f"{percent}/{name}" for name, percent, _ in param_rows
        )
        members, cells = (
            _parse_layout_name(df.where(is_selected)).drop("cell_percent")
            for df in layouts
        )
        members = records.join(
            members.select(*RECORD_KEYS, "cell", "centre_distance"), RECORD_KEYS
        )
        save_index(namespace, catalog, records, Partition(members, cells))
    return best_params
