"""DuckDB reference queries for the loading plans."""

from vicinage.plans.common_sql import (
    RECORDS,
    is_finite,
    pairs,
    request_hits,
    usable_rows,
    valid,
)

_MATRIX_ROWS = f"""(SELECT load_id, collection_name, pos::VARCHAR AS record_key, vector, dim IS NOT NULL AS listed,
        {valid("vector")} AS ok,
        ok AND load_id = min(load_id) FILTER ({valid("vector")}) OVER (PARTITION BY collection_name, pos) AS first_set
    FROM (SELECT DISTINCT ON (load_id, pos) * FROM matrix_rows) LEFT JOIN vec_collections USING (collection_name))"""

BULK_LOAD = f"""
SELECT collection_name, record_key, arg_max(vector, load_id) AS vector FROM {_MATRIX_ROWS} WHERE ok GROUP BY ALL"""

_VECTORS_MATCH = "list_max(list_transform(list_zip(m.vector, s.vector), lambda p: abs(p[1]::DOUBLE - p[2]::DOUBLE))) < 1e-6"

BULK_LOAD_VERIFY = f"""WITH stored AS ({BULK_LOAD})
SELECT load_id, collection_name, count(*) AS matrix_size, count(*) FILTER (NOT ok) AS rejected,
    count(*) FILTER (first_set) AS loaded, count(*) FILTER (ok AND {_VECTORS_MATCH}) AS matching,
    count(*) FILTER (ok AND NOT {_VECTORS_MATCH}) AS differing, any_value(if(listed, coalesce(records, 0), NULL)) AS data_count
FROM {_MATRIX_ROWS} m LEFT JOIN stored s USING (collection_name, record_key)
LEFT JOIN (SELECT collection_name, count(*) AS records FROM stored GROUP BY ALL) USING (collection_name)
GROUP BY load_id, collection_name"""

BULK_LOAD_SEARCH = request_hits(usable_rows(f"({BULK_LOAD})"), "10")

BULK_RELOAD = f"""
SELECT collection_name, record_key, coalesce(l.vector, r.vector) AS vector, {pairs("attrs")} AS attr_pairs,
    CASE WHEN l.vector IS NULL THEN 'kept' WHEN attrs IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM {RECORDS} r FULL JOIN ({BULK_LOAD}) l USING (collection_name, record_key)"""

BULK_LOAD_RESUME = f"""WITH loads AS (
    SELECT load_id, collection_name, listed, count(*) FILTER (first_set AND attrs IS NULL) AS added,
        count(*) FILTER (ok AND NOT (first_set AND attrs IS NULL)) AS overwritten, count(*) FILTER (NOT ok) AS rejected
    FROM {_MATRIX_ROWS} LEFT JOIN vec_records USING (collection_name, record_key) GROUP BY ALL)
SELECT load_id, collection_name, added, overwritten, rejected, CASE WHEN listed THEN
    (SELECT count(*) FROM vec_records r WHERE r.collection_name = loads.collection_name)
    + sum(added) OVER (PARTITION BY collection_name ORDER BY load_id) END::BIGINT AS data_count
FROM loads"""

BULK_LOAD_NUMBERED = f"""
SELECT collection_name, r.record_key AS source_key,
    (row_number() OVER (PARTITION BY collection_name ORDER BY r.record_key) - 1)::VARCHAR AS record_key, vector
FROM {RECORDS} r WHERE vector IS NOT NULL"""

_ATTRS_MAP = "MAP {'label': label::VARCHAR, 'lang': lang, 'source': source, 'n_chars': n_chars::VARCHAR}"

COLLECTION_FROM_TABLES = f"""
SELECT vec_id::VARCHAR AS record_key, embedding AS vector, {pairs(_ATTRS_MAP)} AS attr_pairs
FROM embeddings LEFT JOIN documents ON doc_id = vec_id WHERE len(embedding) = 64 AND {is_finite("embedding")}"""
