"""Search saved collections within a subset of their records, such as the results of a scan.

Records are pre-filtered rather than post-filtered, so a selective filter never drops hits from the top k. Small key
sets are fetched and searched exactly. Large ones use the collection's codes or cells, restricted to those keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from vicinage import settings
from vicinage.catalog import Catalog
from vicinage.jobs.compression import search_codes
from vicinage.jobs.scanning import SELECTIVITY_THRESHOLD
from vicinage.operators.index_search import nearest_approx
from vicinage.operators.neighbours import nearest
from vicinage.operators.skew import filter_by_keys
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import CELLS, CODES


def _collections_over_key_limit(
    namespace: Namespace, counts: dict[str, int]
) -> Catalog:
    """Return the collections with too many selected records to fetch by key or search by brute force."""
    totals = namespace.record_counts(counts)
    limit = settings.DIRECT_ROWS.get(namespace.spark)
    return namespace.catalog.only(
        name
        for name in counts
        if counts[name] > min(SELECTIVITY_THRESHOLD * totals[name], limit)
    )


def search_within_keys(
    namespace: Namespace, queries: DataFrame, keys: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Find each query's ``topk`` near neighbours among the ``keys`` of its collection, using its ``ef_search``.

    Returns ``id_cols``, ``hit_rank``, ``record_key`` and the exact ``distance``. Keys are deduplicated. Keys that are
    null, unknown or without a usable vector are ignored, and a query on a collection without keys returns no hits.
    """
    keys = checkpoint(
        namespace.catalog.attach(keys).select(*RECORD_KEYS).dropna().distinct()
    )
    counts = dict(keys.groupBy("collection_name").count().collect())
    over_limit = _collections_over_key_limit(namespace, counts)
    compressed = namespace.having(CODES, over_limit)
    indexed = namespace.having(CELLS, over_limit).where(
        lambda spec: spec.name not in compressed
    )
    brute_force = namespace.catalog.only(
        name for name in counts if name not in compressed and name not in indexed
    )

    hits = (
        [
            search_codes(
                namespace, compressed.attach(queries), id_cols, compressed.attach(keys)
            ).drop("scored")
        ]
        if compressed
        else []
    )
    if indexed:
        index = namespace.index(indexed)
        filtered_index = index.narrowed_to(
            filter_by_keys(index.members, indexed.attach(keys), is_even=True)
        )
        hits.append(nearest_approx(queries, filtered_index, indexed, id_cols))
    if brute_force or not hits:
        _, records = namespace.look_up(brute_force.attach(keys))
        hits.append(
            nearest(brute_force.attach(queries), brute_force.usable(records), id_cols)
        )
    return reduce(DataFrame.unionByName, hits)
