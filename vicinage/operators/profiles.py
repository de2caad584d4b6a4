"""Profiling reports for inspecting collections and choosing a suitable search radius or metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog
from vicinage.functions.attributes import parse_number
from vicinage.functions.distance import METRICS, distance
from vicinage.functions.vectors import is_zero, vector_validation_error
from vicinage.operators.neighbours import nearest, radius_search
from vicinage.operators.skew import broadcast_or_salted_join
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint

_VECTOR_STATES = ("no_vector", "wrong_dim", "not_finite", "zero_cosine", "searchable")

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000


def describe(collections: DataFrame) -> DataFrame:
    """Unpivot each collection's settings, ``data_count`` and parameters into ``property``/``property_value`` rows."""
    built_in = "map('dim', string(dim), 'index_type', index_type, 'metric', metric, 'data_count', string(data_count))"
    properties = f"map_zip_with({built_in}, params, (name, setting, param) -> coalesce(setting, param))"
    return collections.selectExpr(
        "collection_name", f"explode({properties}) as (property, property_value)"
    )


def count_searchable(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Count records per collection by vector validation state, including collections missing from the catalog."""
    states = catalog.attach(records, "dim", "metric", keep_unlisted=True).select(
        "collection_name",
        "dim",
        F.coalesce(vector_validation_error(for_search=True), F.lit("searchable")).alias(
            "state"
        ),
    )
    with_empty = states.unionByName(
        catalog.frame.select("collection_name", "dim"), allowMissingColumns=True
    )
    return with_empty.groupBy("collection_name").agg(
        F.expr("count(dim) > 0 as listed"),
        F.expr("count(state) as data_count"),
        *(
            F.expr(f"if(count(dim) > 0, count_if(state = '{state}'), null) as {state}")
            for state in _VECTOR_STATES
        ),
    )


def profile_attributes(records: DataFrame) -> DataFrame:
    """Compute record count, numeric count, numeric range and approximate cardinality per collection and attribute."""
    values = records.selectExpr(
        "collection_name", "explode(attrs) as (attr_name, text)"
    ).select(
        "collection_name",
        "attr_name",
        parse_number(F.col("text")).alias("number"),
        F.xxhash64("text").alias("text_hash"),
    )
    return values.groupBy("collection_name", "attr_name").agg(
        F.expr("count(*) as record_count"),
        F.expr("count(number) as number_count"),
        F.expr("min(number) as min_number"),
        F.expr("max(number) as max_number"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(text_hash, {_SKETCH_BITS})) as distinct_values"
        ),
    )


def compute_distance_quantiles(
    queries: DataFrame, records: DataFrame, query_id: str, percents: Sequence[int]
) -> DataFrame:
    """For each query, estimate the ``radius`` covering ``pct`` percent of its collection's ``vector_count`` records.

    Distances are aggregated map-side into a quantile sketch, so they are never shuffled.
    """
    distances = radius_search(
        queries.withColumn("max_dist", F.lit(float("inf"))), records, [query_id]
    )
    radii = F.percentile_approx(
        "distance", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantiles = distances.groupBy(query_id).agg(
        F.expr("count(*) as vector_count"), radii.alias("radius")
    )
    exploded = quantiles.withColumn("pct", F.lit(list(percents))).select(
        query_id, "vector_count", F.inline(F.arrays_zip("pct", "radius"))
    )
    return exploded.select(query_id, "pct", "vector_count", "radius")


def score_against_first(records: DataFrame) -> DataFrame:
    """Compute all three distance metrics between each valid record and the lowest-keyed vector in its collection."""
    probes = checkpoint(
        records.groupBy("collection_name").agg(
            F.expr("min_by(vector, record_key) as probe")
        )
    )
    vector_pair = F.col("vector"), F.col("probe")
    scores = [
        distance(metric, *vector_pair).alias(f"{metric.lower()}_distance")
        for metric in METRICS
    ]
    return broadcast_or_salted_join(
        records.select(*RECORD_KEYS, "vector"), probes, ["collection_name"]
    ).select(*RECORD_KEYS, *scores)


def metric_agreement(requests: DataFrame, records: DataFrame, k: int) -> DataFrame:
    """Compute recall@k per collection and ``tried_metric``, using the collection's configured metric as ground truth.

    Zero vectors are excluded from both requests and records, so that all metrics rank the same records.
    """

    def explode_by_metric(df: DataFrame) -> DataFrame:
        df = df.where(~is_zero()).withColumnsRenamed(
            {"collection_name": "home", "metric": "own"}
        )
        exploded = df.withColumn("metric", F.explode(F.lit(list(METRICS))))
        return exploded.withColumn(
            "collection_name", F.concat_ws("/", "metric", "home")
        )

    hits = nearest(
        explode_by_metric(requests),
        explode_by_metric(records),
        ["request_id", "home", "own", "metric"],
        k,
    )
    baseline_hits = (
        hits.groupBy("request_id", "home", "record_key")
        .agg(
            F.expr("collect_list(metric) as finders"),
            F.expr("min(if(metric = own, hit_rank, null)) as own_rank"),
        )
        .where("own_rank is not null")
        .select(F.col("home").alias("collection_name"), "finders", "own_rank")
        .withColumn("tried_metric", F.explode(F.lit(list(METRICS))))
    )
    return baseline_hits.groupBy("collection_name", "tried_metric").agg(
        F.expr("count_if(own_rank = 1) as request_count"),
        F.expr("count_if(array_contains(finders, tried_metric)) as shared_hits"),
        F.expr(
            "count_if(array_contains(finders, tried_metric)) / count(*) as agreement"
        ),
    )
