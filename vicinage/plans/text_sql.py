"""Expected results of the text plans, as DuckDB SQL queries."""

from vicinage.plans.common_sql import (
    CHECKED_LINES,
    CURRENT_RECORDS,
    NUMBER_REGEX,
    RECORDS,
    format_vector,
    pairs,
    to_float,
    valid,
)

IMPORT_VECTOR_TEXT = f"""
SELECT line_id, CASE WHEN reason IS NOT NULL THEN reason
        WHEN line_id = max(line_id) OVER (PARTITION BY collection_name, record_key, reason) THEN 'loaded'
        ELSE 'superseded' END AS status,
    if(reason IS NULL, vector, NULL) AS vector
FROM {CHECKED_LINES}"""

# Replace each multibyte character with two question marks, so that trimming a character behaves like trimming a byte.
IMPORT_VECTOR_TEXT_LENIENT = rf"""WITH cut AS (
    SELECT line_id, dim, regexp_replace(vector_text, '[^\x00-\x7f]', '??', 'g') AS narrow,
        if(len(narrow) >= 2, string_split(narrow[2:-2], ','), NULL) AS tokens
    FROM vector_lines LEFT JOIN vec_collections USING (collection_name)
), decoded AS (
    SELECT *, list_transform(
        list_filter(tokens, lambda t: regexp_full_match(lower(t), '{NUMBER_REGEX}|[+-]?(inf|infinity|nan)')),
        lambda t: if(t ILIKE '%nan', 'nan'::FLOAT, {to_float("t")})) AS vector
    FROM cut)
SELECT line_id, vector, (len(tokens) - len(vector))::INT AS skipped, {valid("vector")} AS fits FROM decoded"""

EXPORT_VECTOR_TEXT = f"""
SELECT collection_name, record_key, {format_vector("vector")} AS vector_text FROM {RECORDS} WHERE vector IS NOT NULL"""

BACKUP_RESTORE = f"""
SELECT collection_name, record_key, dim, index_type, metric, vector, {pairs("attrs")} AS attr_pairs
FROM {RECORDS} JOIN vec_collections USING (collection_name)"""

IMPORT_LENIENT_LOAD = f"""
SELECT collection_name, record_key, line_id, skipped, d.vector, {pairs("attrs")} AS attr_pairs
FROM ({IMPORT_VECTOR_TEXT_LENIENT}) d JOIN vector_lines USING (line_id)
    LEFT JOIN vec_records USING (collection_name, record_key)
WHERE fits AND record_key IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY collection_name, record_key)"""

COLLECTION_RETIRE = f"""
SELECT collection_name, count(record_key) AS data_count, starts_with(collection_name, 'trial') AS retired,
    if(retired, count(record_key), NULL) AS archived_records,
    if(retired, count(vector) + coalesce(sum(cardinality(attrs)), 0), NULL)::BIGINT AS archived_fields,
    if(retired, 0, NULL)::BIGINT AS left_bytes
FROM vec_collections LEFT JOIN {CURRENT_RECORDS} USING (collection_name) GROUP BY collection_name"""
