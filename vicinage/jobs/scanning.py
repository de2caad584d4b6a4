"""Run scans over stored collections, reading only the data each needs, and maintain their matches incrementally."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.catalog import Catalog, in_collections, with_collection_value
from vicinage.functions.attributes import Conditions, conditions_column
from vicinage.operators.index_search import radius_search_indexed
from vicinage.operators.neighbours import radius_search
from vicinage.operators.postings import (
    select_by_conditions,
    select_by_pattern,
    with_rarest_trigram,
)
from vicinage.operators.scans import SCAN_KEYS, check_scans, run_scans, single_key
from vicinage.operators.skew import broadcast_or_salted_join, filter_by_keys
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import checkpoint
from vicinage.sources.namespace import Namespace
from vicinage.sources.tables import (
    ATTRIBUTE_POSTINGS,
    KEY_POSTINGS,
    STANDING_MATCHES,
    TRIGRAM_COUNTS,
)

BROKEN_SCANS, MATCHES = "broken_scans", "matches"
STANDING_SCANS = "standing_scans"
MATCH_COUNTS = "match_counts"
MATCH_CHANGES = "match_changes"

# Up to this fraction of a collection, looking up candidates from the postings is cheaper than a full scan.
SELECTIVITY_THRESHOLD = 0.05


def report_invalid_scans(
    namespace: Namespace, scans: DataFrame, catalog: Catalog
) -> DataFrame:
    """Validate the scans and save the invalid ones, with their reason, to the ``broken_scans`` report."""
    validated = check_scans(scans, catalog)
    namespace.save_report(
        BROKEN_SCANS, validated.select(*SCAN_KEYS, "reason").where("reason is not null")
    )
    return validated


def build_postings(namespace: Namespace, names: Iterable[str] | None = None) -> None:
    """Build key and attribute inverted indexes for the named collections (default: all). Later writes maintain them."""
    catalog = namespace.catalog if names is None else namespace.catalog.only(names)
    with namespace.meanwhile(lambda: namespace.derive(ATTRIBUTE_POSTINGS, catalog)):
        namespace.derive(KEY_POSTINGS, catalog)
        counts = (
            namespace.table(KEY_POSTINGS, catalog)
            .groupBy("collection_name", "trigram")
            .count()
        )
        namespace.replace_table(TRIGRAM_COUNTS, counts, catalog)


def _route_by_postings(
    namespace: Namespace, scans: DataFrame, in_detail: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the scans with a ``route`` column, and each scan's candidate keys from the postings.

    For the "postings" route the candidates are the final result. For "lookup" they are few enough to fetch and filter.
    """
    with_postings = namespace.having(KEY_POSTINGS)
    sizes = namespace.collections().select("collection_name", "data_count")
    scans_with_sizes = scans.join(F.broadcast(sizes), "collection_name")
    scans = with_rarest_trigram(
        scans_with_sizes, namespace.table(TRIGRAM_COUNTS, with_postings)
    )
    has_conditions = F.expr("array_size(conditions) > 0").eqNullSafe(True)
    max_candidates = SELECTIVITY_THRESHOLD * F.col("data_count")
    use_key_postings = F.col("trigram").isNotNull() & (
        ~has_conditions | (F.col("holders") <= max_candidates)
    )
    source = (
        F.when(~in_collections(with_postings), None)
        .when(use_key_postings, "keys")
        .when(has_conditions, "attributes")
    )
    scans = checkpoint(scans.withColumn("source", source))

    pattern_matches = select_by_pattern(
        scans.where("source = 'keys'"), namespace.table(KEY_POSTINGS, with_postings)
    )
    attribute_scans = scans.where("source = 'attributes'")
    attribute_postings = namespace.table(ATTRIBUTE_POSTINGS, with_postings)
    candidates = checkpoint(
        pattern_matches.union(select_by_conditions(attribute_scans, attribute_postings))
    )

    is_index_only = (
        F.lit(not in_detail)
        & F.isnull("max_dist")
        & (~has_conditions | F.expr("source = 'attributes'"))
    )
    route = (
        F.when(F.isnull("source"), None)
        .when(is_index_only, "postings")
        .when(F.zeroifnull("count") <= max_candidates, "lookup")
    )
    scans_with_counts = scans.join(
        candidates.groupBy("scan_id").count(), "scan_id", "left"
    )
    return checkpoint(scans_with_counts.withColumn("route", route)), candidates


def execute_validated_scans(
    namespace: Namespace, validated: DataFrame, in_detail: bool = True
) -> DataFrame:
    """Return all matches for each validated scan, including ``distance`` and ``attrs`` if ``in_detail`` is true.

    Every route returns complete results. Single-key scans use a point lookup, and radius scans on indexed collections
    read only the cells that intersect the radius. Patterns and conditions use postings where available. A collection
    is read in full only if one of the remaining scans references it.
    """
    catalog = namespace.catalog
    indexed = namespace.indexed
    results = []
    validated = validated.where("reason is null")
    lookup_scans, remaining_scans = validated.where(
        single_key().isNotNull()
    ), validated.where(single_key().isNull())
    lookup_keys = lookup_scans.select(
        "collection_name", single_key().alias("record_key")
    )

    if namespace.having(KEY_POSTINGS):
        use_vector_index = in_collections(indexed) & F.col("max_dist").isNotNull()
        routed, candidates = _route_by_postings(
            namespace, remaining_scans.where(~use_vector_index), in_detail
        )
        index_only_scans, selective_scans = (
            routed.where(F.col("route") == route) for route in ("postings", "lookup")
        )
        if not in_detail:
            results.append(
                filter_by_keys(candidates, index_only_scans.select("scan_id"))
            )
        lookup_keys = lookup_keys.union(
            filter_by_keys(candidates, selective_scans.select("scan_id")).select(
                *RECORD_KEYS
            )
        )
        lookup_scans = lookup_scans.union(selective_scans.select(validated.columns))
        remaining_scans = remaining_scans.where(use_vector_index).union(
            routed.where("route is null").select(validated.columns)
        )

    def search_within_radius(
        radius_scans: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        unindexed = catalog.where(lambda spec: spec.name not in indexed)
        matches = radius_search(
            unindexed.attach(radius_scans),
            unindexed.usable(namespace.records(unindexed)),
            SCAN_KEYS,
            passthrough_cols,
        )
        return matches.unionByName(
            radius_search_indexed(
                indexed.attach(radius_scans),
                namespace.index(),
                SCAN_KEYS,
                passthrough_cols,
            )
        )

    full_scan_collections = [
        row[0]
        for row in remaining_scans.where("max_dist is null")
        .select("collection_name")
        .distinct()
        .collect()
    ]
    results.append(
        run_scans(
            remaining_scans,
            namespace.records(full_scan_collections),
            catalog,
            in_detail,
            search_within_radius,
        )
    )
    results.append(
        run_scans(lookup_scans, namespace.look_up(lookup_keys)[1], catalog, in_detail)
    )
    return reduce(DataFrame.unionByName, results)


def scan_saved_records(
    namespace: Namespace, scans: DataFrame, in_detail: bool = True
) -> DataFrame:
    """Validate the scans, report the invalid ones, and run the rest with ``execute_validated_scans``."""
    return execute_validated_scans(
        namespace, report_invalid_scans(namespace, scans, namespace.catalog), in_detail
    )


def matching_keys(
    namespace: Namespace, pattern: str | None = None, conditions: Conditions = ()
) -> DataFrame:
    """Return the keys in all collections that match the pattern and conditions, using postings where available."""
    catalog = namespace.catalog
    scan_ids = {name: scan_id for scan_id, name in enumerate(catalog)}
    scan_columns = {
        "key_pattern": F.lit(pattern).cast("string"),
        "vector": F.lit(None).cast("array<float>"),
        "max_dist": F.lit(None).cast("double"),
        "conditions": conditions_column(conditions),
    }
    scans = with_collection_value(
        catalog.frame.select("collection_name"), "scan_id", "bigint", scan_ids
    )
    return execute_validated_scans(
        namespace,
        check_scans(scans.withColumns(scan_columns), catalog),
        in_detail=False,
    ).select(*RECORD_KEYS)


def save_standing_matches(namespace: Namespace, scans: DataFrame) -> None:
    """Save the scans, their matches and each scan's ``match_count`` for incremental updates by ``refresh_matches``."""
    with namespace.meanwhile(lambda: namespace.save_report(STANDING_SCANS, scans)):
        namespace.replace_table(
            STANDING_MATCHES, scan_saved_records(namespace, scans, in_detail=False)
        )
        counts = (
            standing_matches(namespace)
            .groupBy("scan_id")
            .agg(F.expr("count(*) as match_count"))
        )
        namespace.save_report(MATCH_COUNTS, counts)


def standing_matches(namespace: Namespace) -> DataFrame:
    return (
        namespace.table(STANDING_MATCHES)
        .where("scan_id is not null")
        .select(*SCAN_KEYS, "record_key")
    )


def refresh_matches(namespace: Namespace, written_records: DataFrame) -> DataFrame:
    """Incrementally update the standing matches using only the ``written_records`` returned by a write.

    Saves and returns one row per scan and record that entered or left the match set (``change``), with the scan's new
    ``match_count``. Call this after every write, within the same ``namespace.atomic()`` block.
    """
    match_keys = [*SCAN_KEYS, "record_key"]
    scans = check_scans(namespace.report(STANDING_SCANS), namespace.catalog)
    written_keys, old_matches = namespace.look_up(
        written_records.select(*RECORD_KEYS), STANDING_MATCHES
    )
    new_matches = checkpoint(run_scans(scans, written_records, namespace.catalog))
    deltas = new_matches.selectExpr(*match_keys, "1 as step").union(
        old_matches.dropna().selectExpr(*match_keys, "-1")
    )
    changes = checkpoint(
        deltas.groupBy(*match_keys).agg(F.expr("sum(step) as step")).where("step != 0")
    )

    # A record with no matches gets a tombstone row (null scan_id) that supersedes its previous matches.
    with namespace.meanwhile(
        lambda: namespace.put_rows(
            STANDING_MATCHES, written_keys.join(new_matches, RECORD_KEYS, "left")
        )
    ):
        grouped_counts = (
            namespace.report(MATCH_COUNTS)
            .union(changes.select("scan_id", "step"))
            .groupBy("scan_id")
        )
        counts = namespace.save_report(
            MATCH_COUNTS, grouped_counts.agg(F.expr("sum(match_count) as match_count"))
        )
        change_expr = "if(step > 0, 'entered', 'left') as change"
        report = broadcast_or_salted_join(changes, counts, ["scan_id"]).selectExpr(
            "scan_id", "record_key", change_expr, "match_count"
        )
        return namespace.save_report(MATCH_CHANGES, report)
