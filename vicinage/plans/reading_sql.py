"""DuckDB reference queries for the lookup plans."""

from vicinage.plans.common_sql import (
    LOOKUPS,
    RECORDS,
    VALID_WRITES,
    format_vector,
    pairs,
)

_LOOKUP_RECORDS = (
    f"(FROM {RECORDS} SEMI JOIN lookup_requests USING (collection_name, record_key))"
)

_RECORD_FIELDS = f"""(
    SELECT collection_name, record_key, unnest(map_keys(attrs)) AS field_name, unnest(map_values(attrs)) AS field_value
    FROM {_LOOKUP_RECORDS}
    UNION ALL
    SELECT collection_name, record_key, 'VECTOR', {format_vector("vector")}
    FROM {_LOOKUP_RECORDS} WHERE vector IS NOT NULL)"""

_REQUESTED_FIELDS = f"""(FROM (
    SELECT lookup_id, collection_name, record_key, requested_at,
        (generate_subscripts(field_names, 1) - 1)::INT AS field_pos, unnest(field_names) AS field_name
    FROM {LOOKUPS} JOIN vec_collections USING (collection_name))
    LEFT JOIN {_RECORD_FIELDS} USING (collection_name, record_key, field_name))"""

GET_RECORDS = f"""
SELECT lookup_id, field_name, field_value FROM {LOOKUPS} JOIN {_RECORD_FIELDS} USING (collection_name, record_key)"""

GET_VECTORS = f"""
SELECT lookup_id, CASE WHEN dim IS NULL THEN 'no_collection' WHEN attrs IS NULL THEN 'no_record'
    WHEN vector IS NULL THEN 'no_vector' ELSE 'found' END AS status, vector
FROM {LOOKUPS} LEFT JOIN vec_collections USING (collection_name)
LEFT JOIN {RECORDS} USING (collection_name, record_key)"""

GET_FIELDS = (
    f"SELECT lookup_id, field_pos, field_name, field_value FROM {_REQUESTED_FIELDS}"
)

# Format the vectors first because DuckDB can drop the sign of a negative zero when sorting.
GET_FIELDS_AS_OF = f"""WITH written AS MATERIALIZED (
    SELECT collection_name, record_key, field_name, seq, logged_at,
        coalesce({format_vector("vector")}, field_value) AS text
    FROM {VALID_WRITES})
SELECT lookup_id, field_pos, a.field_name, coalesce(text, field_value) AS field_value, seq
FROM {_REQUESTED_FIELDS} a LEFT JOIN written w ON w.collection_name = a.collection_name AND w.record_key = a.record_key
    AND w.field_name = a.field_name AND logged_at <= requested_at
WHERE requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_id, field_pos ORDER BY seq DESC) = 1"""

WRITE_THEN_LOOKUP = f"""WITH seen AS (
    SELECT lookup_id, seq, field_name, field_value, vector
    FROM {LOOKUPS} JOIN {VALID_WRITES} USING (collection_name, record_key)
    WHERE requested_at IS NULL OR logged_at::DATE <= requested_at::DATE
    QUALIFY seq = max(seq) OVER (PARTITION BY lookup_id, field_name)
), written AS (
    SELECT lookup_id, max(seq) AS last_seq, any_value(vector) AS vector,
        map_from_entries(list((field_name, field_value)) FILTER (field_name <> 'VECTOR')) AS attrs
    FROM seen GROUP BY ALL)
SELECT lookup_id, r.attrs IS NOT NULL OR last_seq IS NOT NULL AS found, coalesce(w.vector, r.vector) AS vector,
    {pairs("map_concat(r.attrs, w.attrs)")} AS attr_pairs, last_seq
FROM {LOOKUPS} JOIN vec_collections USING (collection_name)
LEFT JOIN {RECORDS} r USING (collection_name, record_key) LEFT JOIN written w USING (lookup_id)"""
