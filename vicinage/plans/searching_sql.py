"""DuckDB reference queries for the exact search plans."""

from vicinage.plans.common_sql import (
    CURRENT_VECTORS,
    LOOKUPS,
    REQUESTS,
    SCANS,
    SEARCHABLE_RECORDS,
    matches_conditions,
    distance,
    is_finite,
    rank_by_distance,
    request_hits,
    request_hits_as_of,
    usable,
    usable_rows,
)

_ALL_PAIRS = rank_by_distance(REQUESTS, SEARCHABLE_RECORDS, "request_id")
_PAIRS_WITH_ATTRS = f"{_ALL_PAIRS} h JOIN vec_records r ON r.collection_name = h.collection_name AND record_key = hit_key"

KNN_EXACT = f"""WITH counting AS (FROM embeddings WHERE len(embedding) = 64 AND {is_finite("embedding")})
SELECT row_number() OVER (ORDER BY distance, record_key)::INT AS hit_rank, record_key, distance
FROM (SELECT vec_id::VARCHAR AS record_key, {distance("'L2'", "embedding", "query")} AS distance
    FROM counting, (SELECT arg_min(embedding, vec_id) AS query FROM counting))
QUALIFY hit_rank <= 10"""

KNN_JOIN = request_hits(SEARCHABLE_RECORDS)

KNN_WITH_FIELDS = f"""
SELECT request_id, hit_rank, record_key, distance,
    attrs['label'] AS label, attrs['title'] AS title, attrs['price'] AS price
FROM {_PAIRS_WITH_ATTRS} WHERE hit_rank <= topk"""

_SCAN_PREDICATE = f"(key_pattern IS NULL OR regexp_full_match(record_key, regex)) AND {matches_conditions('conditions', 'attrs')}"

KNN_FILTERED = f"""
SELECT scan_id, hit_rank, hit_key AS record_key, distance
FROM {rank_by_distance(f"(FROM {SCANS} WHERE {usable('vector')})", SEARCHABLE_RECORDS, "scan_id", _SCAN_PREDICATE)} WHERE hit_rank <= 10"""

_LOOKUP_RECORDS = (
    f"(FROM {LOOKUPS} JOIN {SEARCHABLE_RECORDS} USING (collection_name, record_key))"
)

KNN_BY_KEY = f"""
SELECT lookup_id, hit_rank, hit_key AS neighbour_key, distance
FROM {rank_by_distance(_LOOKUP_RECORDS, SEARCHABLE_RECORDS, "lookup_id", "r.record_key <> q.record_key")} WHERE hit_rank <= 10"""

KNN_ACROSS_COLLECTIONS = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY distance, collection_name, record_key)::INT AS hit_rank,
    collection_name, record_key, distance
FROM (SELECT request_id, topk, r.collection_name, record_key, {distance("metric", "r.vector", "q.vector")} AS distance
    FROM {REQUESTS} q JOIN {SEARCHABLE_RECORDS} r USING (dim, metric))
QUALIFY hit_rank <= topk"""

KNN_DISTINCT_OWNERS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, record_key)::INT AS hit_rank,
    owner_name, record_key, distance
FROM (SELECT request_id, topk, attrs['owner'] AS owner_name, record_key, distance FROM {_PAIRS_WITH_ATTRS}
    WHERE owner_name IS NOT NULL QUALIFY hit_rank = min(hit_rank) OVER (PARTITION BY request_id, owner_name))
QUALIFY hit_rank <= topk"""

KNN_MULTI_VECTOR = f"""
SELECT session_id, collection_name,
    row_number() OVER (PARTITION BY session_id, collection_name ORDER BY distance, record_key)::INT AS hit_rank,
    record_key, distance, request_id
FROM (SELECT session_id, collection_name, hit_key AS record_key, distance, request_id FROM {_ALL_PAIRS}
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, collection_name, hit_key ORDER BY distance, request_id) = 1)
QUALIFY hit_rank <= 10"""

KNN_HIT_COUNTS = f"""
SELECT r.collection_name, record_key, count(hit_rank) AS hit_count, count(*) FILTER (hit_rank = 1) AS first_count,
    min(hit_rank) AS best_rank
FROM {SEARCHABLE_RECORDS} r LEFT JOIN (FROM {_ALL_PAIRS} WHERE hit_rank <= topk) h
    ON r.collection_name = h.collection_name AND record_key = hit_key
GROUP BY ALL"""

KNN_AS_OF = request_hits_as_of(
    f"(FROM {REQUESTS} WHERE requested_at IS NOT NULL)", "requested_at"
)

KNN_REFRESH = f"""
SELECT request_id, record_key, o.hit_rank AS old_rank, n.hit_rank AS new_rank
FROM ({KNN_JOIN}) o FULL JOIN ({request_hits(usable_rows(CURRENT_VECTORS))}) n USING (request_id, record_key)
WHERE o.hit_rank IS DISTINCT FROM n.hit_rank"""

RADIUS_JOIN = f"""
SELECT request_id, hit_key AS record_key, distance FROM {_ALL_PAIRS} WHERE metric <> 'IP' AND distance <= 0.05"""
