"""DuckDB reference queries for the scan plans."""

from vicinage.plans.common_sql import (
    CURRENT_RECORDS,
    RADIUS_SCANS,
    RECORDS,
    SCAN_MATCHED_RECORDS,
    SCANS,
    SEARCHABLE_RECORDS,
    matches_conditions,
    number,
    pairs,
    rank_by_distance,
    select_scan_matches,
)

SCAN_KEYS = f"SELECT collection_name, record_key FROM {RECORDS}"

SCAN_MATCH = f"""
SELECT scan_id, record_key FROM {SCANS} JOIN vec_records USING (collection_name)
WHERE key_pattern IS NOT NULL AND regexp_full_match(record_key, regex)"""

SCAN_FILTER = f"""
SELECT scan_id, record_key FROM {SCANS} JOIN vec_records USING (collection_name)
WHERE conditions IS NOT NULL AND {matches_conditions("conditions", "attrs")}"""

SCAN_RADIUS = f"""
SELECT scan_id, hit_key AS record_key, distance FROM {rank_by_distance(RADIUS_SCANS, SEARCHABLE_RECORDS, "scan_id")}
WHERE distance <= max_dist"""

SCAN_COMBINED = f"SELECT scan_id, record_key FROM {SCAN_MATCHED_RECORDS}"

SCAN_FACETS = f"""
SELECT scan_id, attrs['label'] AS label, count(*) AS record_count,
    min({number("attrs['price']")}) AS min_price, max({number("attrs['price']")}) AS max_price
FROM {SCAN_MATCHED_RECORDS} GROUP BY ALL"""

WRITE_THEN_SCAN = f"""
SELECT scan_id, record_key, distance, {pairs("attrs")} AS attr_pairs FROM {select_scan_matches(CURRENT_RECORDS)}"""

SCAN_REFRESH = f"""
WITH earlier AS (SELECT scan_id, record_key FROM {SCAN_MATCHED_RECORDS}),
later AS (SELECT scan_id, record_key FROM {select_scan_matches(CURRENT_RECORDS)}),
changes AS (
    SELECT *, 'entered' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later))
SELECT *, (SELECT count(*) FROM later WHERE scan_id = changes.scan_id) AS match_count FROM changes"""
