"""DuckDB reference query for the only index plan with exact results."""

from vicinage.plans.common_sql import SEARCHABLE_RECORDS, request_hits

KNN_EXACT_INDEXED = request_hits(
    f"(FROM {SEARCHABLE_RECORDS} WHERE index_type = 'HNSW')"
)
