"""DuckDB reference queries for the plans that link records."""

from vicinage.plans.common_sql import SEARCHABLE_RECORDS, distance, rank_by_distance

_POINTS = f"(SELECT collection_name, record_key, dim, metric, vector, attrs['label'] AS label FROM {SEARCHABLE_RECORDS})"
_NON_IP_POINTS = f"(FROM {_POINTS} WHERE metric <> 'IP')"


def _others(points: str) -> str:
    return rank_by_distance(
        points, points, "collection_name, record_key", "r.record_key <> q.record_key"
    )


def _connected_components_cte(nodes: str, edges: str) -> str:
    """Define the ``lowest`` CTE: the minimum key in each node's connected component. ``edges`` must be symmetric."""
    return f"""reached(collection_name, record_key, root) AS (
        SELECT collection_name, record_key, record_key FROM {nodes}
        UNION
        SELECT collection_name, hit_key, root FROM reached JOIN {edges} USING (collection_name, record_key)
        WHERE root < hit_key
    ), lowest AS (SELECT collection_name, record_key, min(root) AS root FROM reached GROUP BY ALL)"""


_NEAR_DUPLICATES = f"""(SELECT collection_name, record_key, hit_key, hit_rank, distance
    FROM {_others(_NON_IP_POINTS)} WHERE distance <= 0.005)"""

KNN_GRAPH = f"""
SELECT collection_name, record_key, hit_rank, hit_key AS neighbour_key, distance
FROM {_others(_POINTS)} WHERE hit_rank <= 10"""

MUTUAL_NEAREST = f"""
SELECT o.record_key AS outlet_key, s.record_key AS shop_key, {distance("metric", "o.vector", "s.vector")} AS distance
FROM {_POINTS} o JOIN {_POINTS} s USING (dim, metric)
WHERE o.collection_name = 'outlet-photos' AND s.collection_name = 'shop-photos'
QUALIFY row_number() OVER (PARTITION BY outlet_key ORDER BY distance, shop_key) = 1
    AND row_number() OVER (PARTITION BY shop_key ORDER BY distance, outlet_key) = 1"""

KNN_OUTLIERS = f"""
SELECT collection_name,
    row_number() OVER (PARTITION BY collection_name ORDER BY distance DESC, record_key)::INT AS outlier_rank,
    record_key, distance AS tenth_distance
FROM {_others(_NON_IP_POINTS)} WHERE hit_rank = 10 QUALIFY outlier_rank <= 20"""

KNN_CLASSIFY = f"""WITH tallies AS (
    SELECT h.collection_name, h.record_key, v.label, count(*) AS votes, min(hit_rank) AS nearest
    FROM {rank_by_distance(_POINTS, _POINTS, "collection_name, record_key", "q.label IS NULL AND r.label IS NOT NULL")} h
    JOIN {_POINTS} v ON v.collection_name = h.collection_name AND v.record_key = hit_key
    WHERE hit_rank <= 10 GROUP BY ALL)
SELECT collection_name, record_key, first(t.label ORDER BY t.votes DESC, nearest) AS predicted_label,
    coalesce(max(t.votes), 0)::INT AS votes, coalesce(sum(t.votes), 0)::INT AS voters
FROM {_POINTS} p LEFT JOIN tallies t USING (collection_name, record_key) WHERE p.label IS NULL
GROUP BY collection_name, record_key"""

LABEL_SPREAD = f"""WITH RECURSIVE links AS MATERIALIZED (
    SELECT collection_name, record_key, hit_key, hit_rank FROM {_others(_POINTS)} WHERE hit_rank <= 5
), labelled(collection_name, record_key, label, label_round) USING KEY (collection_name, record_key) AS (
    SELECT collection_name, record_key, label, 0 FROM {_POINTS} WHERE label IS NOT NULL
    UNION ALL
    SELECT collection_name, record_key, first(label ORDER BY votes DESC, nearest), max(latest) + 1
    FROM (
        SELECT l.collection_name, l.record_key, label, count(*) AS votes, min(hit_rank) AS nearest,
            max(label_round) AS latest
        FROM (FROM links ANTI JOIN recurring.labelled USING (collection_name, record_key)) l
        JOIN recurring.labelled v ON v.collection_name = l.collection_name AND v.record_key = hit_key GROUP BY ALL)
    GROUP BY collection_name, record_key)
SELECT collection_name, record_key, labelled.label, label_round
FROM {_POINTS} LEFT JOIN labelled USING (collection_name, record_key)"""

RADIUS_SELF_JOIN = f"""
SELECT collection_name, record_key AS key_a, hit_key AS key_b, distance
FROM {_NEAR_DUPLICATES} WHERE record_key < hit_key"""

RADIUS_COMPONENTS = f"""WITH RECURSIVE links AS MATERIALIZED {_NEAR_DUPLICATES},
{_connected_components_cte(_NON_IP_POINTS, "links")}
SELECT collection_name, record_key, root AS family_key,
    count(*) OVER (PARTITION BY collection_name, root) AS family_size
FROM lowest"""

DENSITY_CLUSTERS = f"""WITH RECURSIVE near AS MATERIALIZED {_NEAR_DUPLICATES},
cores AS (SELECT collection_name, record_key FROM near GROUP BY ALL HAVING count(*) >= 3),
to_cores AS (FROM near n SEMI JOIN cores c ON c.collection_name = n.collection_name AND c.record_key = hit_key),
{_connected_components_cte("cores", "to_cores")},
borders AS (
    SELECT n.collection_name, n.record_key, arg_min(root, hit_rank) AS root
    FROM near n JOIN lowest c ON c.collection_name = n.collection_name AND c.record_key = hit_key GROUP BY ALL)
SELECT collection_name, record_key,
    CASE WHEN lowest.root IS NOT NULL THEN 'core' WHEN borders.root IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
    coalesce(lowest.root, borders.root) AS cluster_key
FROM {_NON_IP_POINTS} LEFT JOIN lowest USING (collection_name, record_key)
LEFT JOIN borders USING (collection_name, record_key)"""

KNN_GRAPH_CLUSTERS = f"""WITH RECURSIVE lists AS MATERIALIZED ({KNN_GRAPH}), links AS MATERIALIZED (
    SELECT collection_name, record_key, neighbour_key AS hit_key FROM lists
    INTERSECT SELECT collection_name, neighbour_key, record_key FROM lists
), {_connected_components_cte(_POINTS, "links")}
SELECT collection_name, record_key, root AS cluster_key,
    count(*) OVER (PARTITION BY collection_name, root) AS cluster_size
FROM lowest"""

_LABELLED_POINTS = f"(FROM {_POINTS} WHERE label IS NOT NULL)"

SEARCH_QUALITY = f"""WITH judged AS (
    SELECT h.collection_name, h.record_key, hit_rank, h.label = n.label AS relevant
    FROM {_others(_LABELLED_POINTS)} h JOIN {_LABELLED_POINTS} n ON n.collection_name = h.collection_name AND n.record_key = hit_key
    WHERE hit_rank <= 10
), queries AS (
    SELECT collection_name, record_key, label, count(hit_rank) AS hits, count(*) FILTER (relevant) AS relevant_hits,
        min(hit_rank) FILTER (relevant) AS first_rank
    FROM {_LABELLED_POINTS} LEFT JOIN judged USING (collection_name, record_key) GROUP BY ALL)
SELECT collection_name, label, count(*) AS query_count, sum(hits)::BIGINT AS hit_count,
    sum(relevant_hits)::BIGINT AS relevant_count, relevant_count / nullif(hit_count, 0) AS hit_precision,
    avg(coalesce(1 / first_rank, 0)) AS mean_reciprocal_rank
FROM queries GROUP BY collection_name, label"""
