"""Expected results of the writing plans, as DuckDB SQL queries."""

from vicinage.plans.common_sql import (
    CHECKED_WRITES,
    CURRENT_RECORDS,
    LATEST_WRITES,
    RECORDS,
    SCAN_MATCHED_RECORDS,
    VALID_WRITES,
    WRITTEN_VECTORS,
    format_vector,
    pairs,
    request_hits,
    usable_rows,
)

UPSERT_FIELDS = f"SELECT collection_name, record_key, vector, {pairs('attrs')} AS attr_pairs FROM {CURRENT_RECORDS}"

UPSERT_VECTORS = f"""
SELECT collection_name, record_key, w.vector, {pairs("attrs")} AS attr_pairs,
    CASE WHEN attrs IS NULL THEN 'inserted' WHEN r.vector IS NULL THEN 'filled' ELSE 'replaced' END AS outcome
FROM {WRITTEN_VECTORS} w LEFT JOIN {RECORDS} r USING (collection_name, record_key)"""

TAG_SCAN_MATCHES = f"""
SELECT collection_name, record_key, {pairs("map_concat(attrs, MAP {'segment': scan_id::VARCHAR})")} AS attr_pairs
FROM {SCAN_MATCHED_RECORDS} QUALIFY scan_id = max(scan_id) OVER (PARTITION BY collection_name, record_key)"""

WRITE_THEN_SEARCH = request_hits(usable_rows(WRITTEN_VECTORS))

WRITE_READ_BACK = f"""
SELECT collection_name, record_key, field_name, coalesce({format_vector("vector")}, field_value) AS field_value
FROM {LATEST_WRITES}"""

WRITE_COUNT = f"""WITH marked AS (
    SELECT call_id, reason, if(field_name = 'VECTOR', r.vector IS NULL, attrs[field_name] IS NULL)
        AND seq = min(seq) OVER (PARTITION BY collection_name, record_key, field_name, reason) AS adds
    FROM {CHECKED_WRITES} LEFT JOIN {RECORDS} r USING (collection_name, record_key))
SELECT call_id, count(*) FILTER (reason IS NULL AND adds) AS added,
    count(*) FILTER (reason IS NULL AND NOT adds) AS overwritten, count(reason) AS rejected
FROM marked GROUP BY call_id"""

WRITE_REJECTS = f"""
SELECT seq, collection_name, record_key, field_name, reason FROM {CHECKED_WRITES} WHERE reason IS NOT NULL"""

WRITE_LOG_COMPACT = f"""
SELECT collection_name, record_key, field_name, max(seq) AS seq, arg_max(field_value, seq) AS field_value,
    count(*) - 1 AS superseded
FROM {VALID_WRITES} GROUP BY collection_name, record_key, field_name"""

UPSERT_CHANGES = f"""FROM (
    SELECT collection_name, record_key, field_name, seq,
        if(field_name = 'VECTOR', {format_vector("r.vector")}, attrs[field_name]) AS old_value,
        coalesce({format_vector("w.vector")}, field_value) AS new_value
    FROM {LATEST_WRITES} w LEFT JOIN {RECORDS} r USING (collection_name, record_key))
WHERE old_value IS DISTINCT FROM new_value"""
