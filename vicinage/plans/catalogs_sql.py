"""DuckDB reference queries for the catalog plans."""

from vicinage.plans.common_sql import pairs, wildcard_to_regex

_IS_VALID = "collection_name <> '' AND dim >= 1 AND index_type IN ('FLAT', 'HNSW') AND metric IN ('L2', 'IP', 'COSINE')"

# Replay the script one command at a time, tracking the list of existing collection names.
_SCRIPT_STEPS_CTE = f"""WITH RECURSIVE script AS (
    SELECT *, row_number() OVER (ORDER BY command_id) AS step FROM (SELECT DISTINCT * FROM catalog_commands)
), states(step, outcome, names) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, coalesce(list(collection_name), []) FROM vec_collections
    UNION ALL
    SELECT step, outcome, CASE outcome WHEN 'created' THEN list_append(names, collection_name)
        WHEN 'dropped' THEN list_filter(names, lambda name: name <> collection_name) ELSE names END
    FROM (
        SELECT script.step, collection_name, names, CASE
            WHEN verb = 'DROP' THEN if(list_contains(names, collection_name), 'dropped', 'missing')
            WHEN verb = 'CREATE' AND {_IS_VALID} THEN if(list_contains(names, collection_name), 'exists', 'created')
            WHEN verb = 'CREATE' THEN 'invalid' END AS outcome
        FROM states JOIN script ON script.step = states.step + 1)
), steps AS (FROM script JOIN states USING (step))"""

_STORED_COUNT = (
    "(SELECT count(*) FROM vec_records r WHERE r.collection_name = c.collection_name)"
)

COLLECTION_DESCRIBE = f"""
SELECT collection_name, unnest(['dim', 'index_type', 'metric', 'data_count']) AS property,
    unnest([dim::VARCHAR, index_type, metric, {_STORED_COUNT}::VARCHAR]) AS property_value
FROM vec_collections c
UNION ALL
FROM (SELECT collection_name, unnest(map_keys(params)) AS property, unnest(map_values(params)) FROM vec_collections)
WHERE property NOT IN ('dim', 'index_type', 'metric', 'data_count')"""

COLLECTION_LIFECYCLE = f"""{_SCRIPT_STEPS_CTE}
SELECT command_id, collection_name, outcome, (outcome IN ('created', 'dropped'))::INT AS reply,
    len(names) AS collection_count
FROM steps WHERE outcome IS NOT NULL"""

COLLECTION_LIST_MATCH = f"""{_SCRIPT_STEPS_CTE}
SELECT command_id, name AS collection_name
FROM (SELECT command_id, name_pattern, unnest(names) AS name FROM steps WHERE verb = 'LIST')
WHERE name_pattern IS NULL OR regexp_full_match(name, {wildcard_to_regex("name_pattern")})"""

COLLECTION_DROP_RECREATE = f"""{_SCRIPT_STEPS_CTE}
SELECT collection_name, dim, index_type, metric, {pairs("params")} AS param_pairs, {_STORED_COUNT} AS data_count
FROM vec_collections c WHERE collection_name NOT IN (SELECT collection_name FROM steps WHERE outcome = 'dropped')
UNION ALL
SELECT collection_name, dim, index_type, metric, {pairs("params")}, 0 FROM steps c
WHERE outcome = 'created' AND NOT EXISTS (
    FROM steps d WHERE d.outcome = 'dropped' AND d.collection_name = c.collection_name AND d.step > c.step)"""
