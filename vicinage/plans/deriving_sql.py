"""DuckDB reference queries for the plans that derive collections."""

from vicinage.plans.common_sql import RECORDS, pairs

COLLECTION_MERGE = f"""
SELECT record_key, coalesce(s.vector, t.vector) AS vector, {pairs("map_concat(t.attrs, s.attrs)")} AS attr_pairs,
    CASE WHEN s.attrs IS NULL THEN 'target' WHEN t.attrs IS NULL THEN 'source' ELSE 'both' END AS origin
FROM (FROM {RECORDS} WHERE collection_name = 'outlet-photos') s
FULL JOIN (FROM {RECORDS} WHERE collection_name = 'shop-photos') t USING (record_key)
WHERE (SELECT dim FROM vec_collections WHERE collection_name = 'outlet-photos')
    = (SELECT dim FROM vec_collections WHERE collection_name = 'shop-photos')"""

MIGRATE_METRIC = f"""
SELECT collection_name, record_key,
    if(norm > 0, list_transform(vector, lambda x: (x::DOUBLE / norm)::FLOAT), NULL) AS vector,
    {pairs("attrs")} AS attr_pairs
FROM (SELECT *, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS norm FROM {RECORDS})
JOIN vec_collections USING (collection_name) WHERE metric = 'COSINE'"""

OWNER_CENTROIDS = f"""WITH elements AS (
    SELECT collection_name, attrs['owner'] AS owner_name, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis
    FROM {RECORDS} WHERE attrs['owner'] IS NOT NULL
), means AS (
    SELECT collection_name, owner_name, axis, count(*) AS n, sum(x::DOUBLE) / count(*) AS mean
    FROM elements GROUP BY ALL)
SELECT collection_name, owner_name, max(n) AS record_count, list(mean::FLOAT ORDER BY axis) AS vector
FROM means GROUP BY ALL"""
