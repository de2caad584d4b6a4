"""Build approximate nearest neighbour indexes and run search requests against stored collections."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import HNSW, Catalog
from vicinage.functions.vectors import is_usable
from vicinage.jobs.compression import search_codes
from vicinage.jobs.filtered_search import search_within_keys
from vicinage.jobs.writes import quarantine_rejected
from vicinage.operators.cells import (
    CellCount,
    Partition,
    root_of_vectors,
    build_converged_partition,
)
from vicinage.operators.index_search import nearest_approx, nearest_exact
from vicinage.operators.neighbours import nearest
from vicinage.operators.searches import REQUEST_KEYS
from vicinage.operators.validation import accepted, check_requests
from vicinage.session import checkpoint
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import CODES

HITS = "hits"
REJECTED_REQUESTS = "rejected_requests"
INDEX_HEALTH = "index_health"

# Collection parameter that scales the default cell count (the square root of the collection size). Set by index tuning.
CELL_PERCENT_PARAM = "index.cell_percent"

# An index is stale once its record count or mean squared distance to the centroids has grown by these factors.
_STALE_GROWTH, _STALE_DRIFT = 2.0, 1.5


def approximate_collections(catalog: Catalog) -> Catalog:
    return catalog.where(lambda spec: spec.index_type == HNSW)


def save_index(
    namespace: Namespace, catalog: Catalog, records: DataFrame, index: Partition
) -> None:
    """Rewrite the collections' ``records`` clustered by index cell, and save the cells.

    A collection without usable vectors gets one empty cell, so that vectors written later can be assigned to it.
    """
    unusable_records = catalog.listed(
        catalog.attach(records, "dim", "metric").where(~is_usable())
    )
    placeholder_cells = catalog.frame.join(
        index.cells, "collection_name", "left_anti"
    ).selectExpr(
        "collection_name",
        "0 as cell",
        "array_repeat(0F, dim) as centre",
        "0L as record_count",
        "0D as squared_error",
        "0D as radius",
    )
    build_stats = {
        "built_count": F.col("record_count"),
        "built_error": F.col("squared_error"),
    }
    cells = index.cells.unionByName(placeholder_cells).withColumns(build_stats)
    with namespace.meanwhile(lambda: namespace.replace_cells(cells, catalog)):
        namespace.replace_records(
            index.members.unionByName(unusable_records, allowMissingColumns=True),
            catalog,
            in_cells=True,
        )


def unindexed_records(namespace: Namespace, names: Iterable[str]) -> DataFrame:
    return namespace.records(names).drop("cell", "centre_distance")


def build_indexes(
    namespace: Namespace,
    names: Iterable[str] | None = None,
    records: DataFrame | None = None,
    cell_count: CellCount | None = None,
) -> None:
    """Build or rebuild the indexes of the named collections (default: all HNSW collections).

    If provided, ``records`` replaces the stored records, which loads and indexes the collections in a single write.
    Later writes keep an index correct; ``rebuild_stale_indexes`` keeps it efficient.
    """
    catalog = (
        approximate_collections(namespace.catalog)
        if names is None
        else namespace.catalog.only(names)
    )
    if records is None:
        records = unindexed_records(namespace, catalog)

    def get_configured_cell_count(
        name: str, vector_count: int, distinct_count: int
    ) -> int:
        return (
            root_of_vectors(name, vector_count, distinct_count)
            * catalog[name].whole_param(CELL_PERCENT_PARAM, 100)
            // 100
        )

    save_index(
        namespace,
        catalog,
        records,
        build_converged_partition(
            catalog.usable(records), cell_count or get_configured_cell_count
        ),
    )


def index_health(namespace: Namespace) -> DataFrame:
    """Return each index's cell count, current and build-time record count and mean error, and ``stale`` flag."""
    health = (
        namespace.cells()
        .groupBy("collection_name")
        .agg(
            F.expr("count(*) as cells"),
            F.expr("sum(built_count) as built_count"),
            F.expr("sum(record_count) as record_count"),
            F.expr(
                "try_divide(sum(built_error), sum(built_count)) as built_mean_error"
            ),
            F.expr("try_divide(sum(squared_error), sum(record_count)) as mean_error"),
        )
    )
    stale_condition = f"record_count > {_STALE_GROWTH} * built_count or mean_error > {_STALE_DRIFT} * built_mean_error"
    return health.withColumn("stale", F.expr(f"({stale_condition}) is true"))


def rebuild_stale_indexes(namespace: Namespace) -> DataFrame:
    """Rebuild stale indexes. Returns the pre-rebuild ``index_health`` with ``cells_after`` and ``mean_error_after``."""
    with namespace.atomic():
        health_before = checkpoint(index_health(namespace))
        stale_names = [
            row.collection_name for row in health_before.where("stale").collect()
        ]
        if stale_names:
            build_indexes(namespace, stale_names)
        health_after = index_health(namespace).select(
            "collection_name", "cells", "mean_error"
        )
        health_after = health_after.toDF(
            "collection_name", "cells_after", "mean_error_after"
        )
        return namespace.save_report(
            INDEX_HEALTH, health_before.join(health_after, "collection_name")
        )


def search(namespace: Namespace, requests: DataFrame, exact: bool = False) -> DataFrame:
    """Return hits for valid requests: exact unless the collection has an index or codes and ``exact`` is false."""
    quantized = [] if exact else namespace.having(CODES)
    indexed = namespace.indexed.where(lambda spec: spec.name not in quantized)
    unindexed = namespace.catalog.where(
        lambda spec: spec.name not in indexed and spec.name not in quantized
    )
    hits = (
        [search_codes(namespace, requests, REQUEST_KEYS).drop("scored")]
        if quantized
        else []
    )
    if indexed and exact:
        hits.append(nearest_exact(requests, namespace.index(), REQUEST_KEYS))
    elif indexed:
        hits.append(
            nearest_approx(requests, namespace.index(indexed), indexed, REQUEST_KEYS)
        )
    if unindexed or not hits:
        hits.append(
            nearest(
                unindexed.attach(requests),
                unindexed.usable(namespace.records(unindexed)),
                REQUEST_KEYS,
            )
        )
    return reduce(DataFrame.unionByName, hits)


@contextmanager
def admitted(
    namespace: Namespace, catalog: Catalog, requests: DataFrame
) -> Iterator[DataFrame]:
    """Yield the deduplicated valid requests and quarantine the invalid ones."""
    validated = check_requests(requests, catalog)
    with quarantine_rejected(namespace, REJECTED_REQUESTS, validated, requests):
        yield accepted(validated).dropDuplicates(REQUEST_KEYS)


def answer_requests(
    namespace: Namespace, requests: DataFrame, exact: bool = False
) -> DataFrame:
    """Run search requests against the stored collections and save the ``hits`` report."""
    with admitted(namespace, namespace.catalog, requests) as valid_requests:
        return namespace.save_report(HITS, search(namespace, valid_requests, exact))


def answer_filtered_requests(
    namespace: Namespace, requests: DataFrame, keys: DataFrame
) -> DataFrame:
    """Run search requests against only the stored records matching ``keys`` and save the ``hits`` report."""
    with admitted(namespace, namespace.catalog, requests) as valid_requests:
        return namespace.save_report(
            HITS, search_within_keys(namespace, valid_requests, keys, REQUEST_KEYS)
        )
