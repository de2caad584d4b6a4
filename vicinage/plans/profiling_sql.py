"""The results of the profiling plans, in DuckDB SQL."""

from vicinage.plans.common_sql import (
    RECORDS,
    REQUESTS,
    SEARCHABLE_RECORDS,
    distance,
    is_finite,
    is_non_zero,
    number,
    rank_by_distance,
)

_STATE_COUNTS = ", ".join(
    f"if(listed, count(*) FILTER (state = '{state}'), NULL) AS {state}"
    for state in ("no_vector", "wrong_dim", "not_finite", "zero_cosine", "searchable")
)

RECORD_COUNT = f"""WITH states AS (
    SELECT collection_name, dim IS NOT NULL AS listed, CASE WHEN record_key IS NULL THEN NULL
        WHEN vector IS NULL THEN 'no_vector' WHEN len(vector) <> dim THEN 'wrong_dim'
        WHEN NOT {is_finite("vector")} THEN 'not_finite'
        WHEN metric = 'COSINE' AND NOT {is_non_zero("vector")} THEN 'zero_cosine' ELSE 'searchable' END AS state
    FROM vec_records FULL JOIN vec_collections USING (collection_name))
SELECT collection_name, listed, count(state) AS data_count, {_STATE_COUNTS} FROM states GROUP BY collection_name, listed"""

# The plan only estimates distinct_values.
EXACT_ATTRIBUTE_PROFILE = f"""
SELECT collection_name, attr_name, count(*) AS record_count, count({number("text")}) AS number_count,
    min({number("text")}) AS min_number, max({number("text")}) AS max_number, count(DISTINCT text) AS distinct_values
FROM (SELECT collection_name, unnest(map_keys(attrs)) AS attr_name, unnest(map_values(attrs)) AS text FROM {RECORDS})
GROUP BY ALL"""

SCORE_METRICS = f"""
SELECT collection_name, record_key, {distance("'L2'", "vector", "probe")} AS l2_distance,
    {distance("'IP'", "vector", "probe")} AS ip_distance, {distance("'COSINE'", "vector", "probe")} AS cosine_distance
FROM (SELECT *, first(vector) OVER (PARTITION BY collection_name ORDER BY record_key) AS probe
    FROM {RECORDS} WHERE vector IS NOT NULL)"""

_REQUESTS_BY_METRIC = f"""(SELECT request_id, collection_name, vector, q.metric AS own, unnest(['L2', 'IP', 'COSINE']) AS metric
    FROM {REQUESTS} q WHERE {is_non_zero("vector")})"""
_NON_ZERO_RECORDS = f"(FROM {SEARCHABLE_RECORDS} WHERE {is_non_zero('vector')})"

METRIC_AGREEMENT = f"""WITH hits AS (
    FROM {rank_by_distance(_REQUESTS_BY_METRIC, _NON_ZERO_RECORDS, "request_id, metric")} WHERE hit_rank <= 10)
SELECT t.collection_name, t.metric AS tried_metric, count(DISTINCT request_id) AS request_count,
    count(o.hit_rank) AS shared_hits, count(o.hit_rank) / count(*) AS agreement
FROM hits t LEFT JOIN (FROM hits WHERE metric = own) o USING (request_id, hit_key) GROUP BY ALL"""
