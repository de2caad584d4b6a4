"""DuckDB reference queries for the final results of the streaming plans."""

from vicinage.plans.common_sql import (
    CHECKED_LINES,
    CHECKED_WRITES,
    CURRENT_VECTORS,
    RADIUS_SCANS,
    REQUESTS,
    VALID_WRITES,
    distance,
    rank_by_distance,
    request_hits_as_of,
    usable_rows,
)
from vicinage.plans.searching_sql import KNN_JOIN
from vicinage.plans.writing_sql import UPSERT_FIELDS

STREAM_UPSERT = UPSERT_FIELDS

STREAM_IMPORT_TEXT = f"""
SELECT collection_name, record_key, max(line_id) AS line_id, arg_max(vector, line_id) AS vector
FROM {CHECKED_LINES} WHERE reason IS NULL GROUP BY collection_name, record_key"""

STREAM_KNN = KNN_JOIN

STREAM_SCAN_ALERTS = f"""
SELECT scan_id, seq, record_key, {distance("s.metric", "w.vector", "s.vector")} AS distance
FROM {RADIUS_SCANS} s JOIN {usable_rows(VALID_WRITES)} w USING (collection_name) WHERE distance <= max_dist"""

STREAM_STANDING_KNN = f"""
SELECT scan_id, hit_rank, hit_key AS record_key, distance
FROM {rank_by_distance(usable_rows("saved_scans"), usable_rows(CURRENT_VECTORS), "scan_id")} WHERE hit_rank <= 10"""

# The log's time range is split into three periods; a request sees all writes up to the end of its period.
_REQUESTS_BY_PERIOD = f"""(
    SELECT q.*, CASE WHEN requested_at <= one_third THEN one_third WHEN requested_at <= two_thirds THEN two_thirds
        ELSE 'infinity' END AS period_end
    FROM {REQUESTS} q, (
        SELECT make_timestamp(low + span // 3) AS one_third, make_timestamp(low + span * 2 // 3) AS two_thirds
        FROM (SELECT epoch_us(min(logged_at)) AS low, epoch_us(max(logged_at)) - low AS span FROM field_writes)))"""

STREAM_LIVE_SEARCH = request_hits_as_of(_REQUESTS_BY_PERIOD, "period_end")

STREAM_RECORD_COUNT = f"""WITH writes AS (
    SELECT collection_name, record_key, logged_at::DATE AS log_day FROM {VALID_WRITES}
), births AS (
    SELECT collection_name, record_key, min(log_day) AS log_day
    FROM writes ANTI JOIN vec_records USING (collection_name, record_key) GROUP BY ALL
), daily AS (
    SELECT collection_name, log_day, count(record_key) AS new_records
    FROM (SELECT DISTINCT collection_name, log_day FROM writes)
    LEFT JOIN births USING (collection_name, log_day) GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM vec_records r WHERE r.collection_name = daily.collection_name)
    + sum(new_records) OVER (PARTITION BY collection_name ORDER BY log_day))::BIGINT AS data_count
FROM daily"""

STREAM_WRITE_RATES = f"""
SELECT collection_name, date_trunc('hour', written_at) AS hour_start, count(*) AS write_count,
    count(*) FILTER (reason IS NULL AND field_name = 'VECTOR') AS vector_count, count(reason) AS rejected,
    count(*) FILTER (logged_at > written_at + INTERVAL 1 HOUR) AS late_count
FROM {CHECKED_WRITES} WHERE written_at IS NOT NULL AND reason IS DISTINCT FROM 'no_collection' GROUP BY ALL"""
