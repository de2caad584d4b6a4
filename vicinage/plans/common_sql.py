"""Shared DuckDB SQL fragments for building the plans' reference queries.

This SQL favours obvious correctness over speed: it compares all pairs and shares no code with the jobs.
"""

NUMBER_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
STRICT_VECTOR_REGEX = rf"\[{NUMBER_REGEX}(,{NUMBER_REGEX})*\]"


def is_finite(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def valid(vector: str) -> str:
    return f"coalesce(len({vector}) = dim AND {is_finite(vector)}, false)"


def is_non_zero(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: x <> 0)) > 0"


def usable(vector: str) -> str:
    return f"({valid(vector)} AND (metric <> 'COSINE' OR {is_non_zero(vector)}))"


def usable_rows(relation: str) -> str:
    """Select rows with a known collection and a searchable vector, adding ``dim``, ``index_type`` and ``metric``."""
    return f"""(SELECT t.*, dim, index_type, metric FROM {relation} t JOIN vec_collections USING (collection_name)
        WHERE {usable("t.vector")})"""


def _dot_product(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1]::DOUBLE * p[2]::DOUBLE))"


def distance(metric: str, a: str, b: str) -> str:
    difference = "(p[1]::DOUBLE - p[2]::DOUBLE)"
    return f"""CASE {metric}
        WHEN 'L2' THEN list_sum(list_transform(list_zip({a}, {b}), lambda p: {difference} * {difference}))
        WHEN 'IP' THEN 0 - {_dot_product(a, b)}
        ELSE CASE WHEN {is_non_zero(a)} AND {is_non_zero(b)}
            THEN least(2, greatest(0, 1 - {_dot_product(a, b)} / sqrt({_dot_product(a, a)} * {_dot_product(b, b)}))) END END"""


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_REGEX}') THEN try_cast({text} AS DOUBLE) END"


def to_float(token: str) -> str:
    """Cast a token to FLOAT, mapping overflow to infinity because DuckDB rejects out-of-range values."""
    return f"coalesce(try_cast({token} AS FLOAT), if({token} LIKE '-%', '-inf', 'inf')::FLOAT)"


def parse_vector(text: str) -> str:
    floats = f"list_transform(string_split({text}[2:-2], ','), lambda token: {to_float('token')})"
    return f"CASE WHEN regexp_full_match({text}, '{STRICT_VECTOR_REGEX}') THEN {floats} END"


def vector_reject_reason(vector: str) -> str:
    return f"""CASE WHEN {vector} IS NULL THEN 'malformed' WHEN len({vector}) <> dim THEN 'wrong_dim'
        WHEN NOT {is_finite(vector)} THEN 'not_finite' END"""


def format_vector(vector: str) -> str:
    """Format a vector in plain decimal notation, using the fewest significant digits (1 to 9) that round-trip."""
    candidates = ", ".join(
        f"printf('%.{precision}e', x::DOUBLE)" for precision in range(9)
    )
    shortest = f"list_transform({vector}, lambda x: list_filter([{candidates}], lambda s: try_cast(s AS FLOAT) = x)[1])"
    parts = f"""list_transform({shortest}, lambda s: {{
        'sign': if(s LIKE '-%', '-', ''),
        'digits': regexp_replace(split_part(s, 'e', 1), '[-.]', '', 'g'),
        'point': split_part(s, 'e', 2)::INT + 1}})"""
    formatted = f"""list_transform({parts}, lambda n: n.sign || CASE
        WHEN n.point <= 0 THEN '0.' || repeat('0', -n.point) || n.digits
        WHEN n.point >= len(n.digits) THEN rpad(n.digits, n.point, '0')
        ELSE n.digits[:n.point] || '.' || n.digits[n.point + 1:] END)"""
    return f"'[' || array_to_string({formatted}, ',') || ']'"


def pairs(map_expr: str) -> str:
    formatted = (
        f"list_transform(map_entries({map_expr}), lambda e: e.key || '=' || e.value)"
    )
    return f"coalesce(list_sort(list_filter({formatted}, lambda pair: pair IS NOT NULL)), [])"


def wildcard_to_regex(pattern: str) -> str:
    """Convert a wildcard pattern to a regular expression. Malformed tokens never match."""
    never_match = r"'[^\x00-\x{10ffff}]'"
    class_members = (
        r"regexp_extract_all(t[if(t[2] = '^', 3, 2):-2], '(?s)(\\.|.)(-(\\.|.))?')"
    )
    ranges = rf"list_transform({class_members}, lambda m: [unicode(m[if(m[1] = '\', 2, 1)]), unicode(m[-1])])"
    token_regex = rf"""CASE WHEN t = '*' THEN '.*' WHEN t = '?' THEN '.' WHEN t IN ('[', '\', '[]', '[^]') THEN {never_match}
        WHEN t[1] <> '[' THEN printf('\x{{%x}}', unicode(t[-1]))
        WHEN len(list_filter({ranges}, lambda r: r[1] > r[2])) > 0 THEN {never_match}
        ELSE if(t[2] = '^', '[^', '[')
            || array_to_string(list_transform({ranges}, lambda r: printf('\x{{%x}}-\x{{%x}}', r[1], r[2])), '') || ']'
        END"""
    tokens = rf"regexp_extract_all({pattern}, '(?s)\\.|\[(\\.|[^\]\\])*\]|.')"
    return f"'(?s)' || coalesce(array_to_string(list_transform({tokens}, lambda t: {token_regex}), ''), '')"


def matches_conditions(conditions: str, attrs: str) -> str:
    value = number(f"{attrs}[c.attr]")
    operand = number("c.operand")
    predicate = f"""CASE c.op WHEN '=' THEN {attrs}[c.attr] = c.operand WHEN '!=' THEN {attrs}[c.attr] <> c.operand
        WHEN '<' THEN {value} < {operand} WHEN '<=' THEN {value} <= {operand}
        WHEN '>' THEN {value} > {operand} WHEN '>=' THEN {value} >= {operand} END"""
    return f"coalesce(len(list_filter({conditions}, lambda c: ({predicate}) IS NOT TRUE)), 0) = 0"


def rank_by_distance(
    queries: str, records: str, partition_by: str, where: str = "true"
) -> str:
    """Join each query ``q`` to the records ``r`` in its collection, and rank them by distance, then ``hit_key``."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, hit_key)::INT AS hit_rank FROM (
        SELECT q.* EXCLUDE (vector), r.record_key AS hit_key, {distance("q.metric", "r.vector", "q.vector")} AS distance
        FROM {queries} q JOIN {records} r ON q.collection_name = r.collection_name WHERE {where}))"""


RECORDS = f"""(SELECT collection_name, record_key, if({valid("vector")}, vector, NULL) AS vector, attrs
    FROM vec_records JOIN vec_collections USING (collection_name))"""
SEARCHABLE_RECORDS = usable_rows("vec_records")
REQUESTS = usable_rows("(SELECT DISTINCT * FROM knn_requests)")
LOOKUPS = "(SELECT DISTINCT * FROM lookup_requests)"
SCANS = f"""(SELECT s.*, dim, metric, {wildcard_to_regex("key_pattern")} AS regex
    FROM saved_scans s JOIN vec_collections USING (collection_name))"""
RADIUS_SCANS = usable_rows("(FROM saved_scans WHERE NOT isnan(max_dist))")

CHECKED_WRITES = f"""(SELECT w.*, CASE WHEN dim IS NULL THEN 'no_collection' WHEN record_key IS NULL THEN 'no_key'
        WHEN field_name IS NULL THEN 'no_field' WHEN field_value IS NULL THEN 'no_value'
        WHEN field_name = 'VECTOR' THEN {vector_reject_reason("vector")} END AS reason
    FROM (SELECT *, if(field_name = 'VECTOR', {parse_vector("field_value")}, NULL) AS vector
        FROM (SELECT DISTINCT * FROM field_writes)) w
    LEFT JOIN vec_collections USING (collection_name))"""
VALID_WRITES = f"(FROM {CHECKED_WRITES} WHERE reason IS NULL)"
LATEST_WRITES = f"""(FROM {VALID_WRITES}
    QUALIFY seq = max(seq) OVER (PARTITION BY collection_name, record_key, field_name))"""
WRITTEN_VECTORS = f"(SELECT collection_name, record_key, vector FROM {LATEST_WRITES} WHERE field_name = 'VECTOR')"
CURRENT_VECTORS = f"""(SELECT collection_name, record_key, coalesce(w.vector, r.vector) AS vector
    FROM {RECORDS} r FULL JOIN {WRITTEN_VECTORS} w USING (collection_name, record_key))"""

CHECKED_LINES = f"""(SELECT l.*, CASE WHEN dim IS NULL THEN 'no_collection' WHEN record_key IS NULL THEN 'no_key'
        WHEN vector_text IS NULL THEN 'no_text' ELSE {vector_reject_reason("vector")} END AS reason
    FROM (SELECT *, {parse_vector("vector_text")} AS vector FROM vector_lines) l
    LEFT JOIN vec_collections USING (collection_name))"""

CURRENT_RECORDS = f"""(SELECT collection_name, record_key, coalesce(w.vector, r.vector) AS vector,
        map_concat(r.attrs, w.attrs) AS attrs
    FROM {RECORDS} r FULL JOIN (
        SELECT collection_name, record_key, any_value(vector) AS vector,
            map_from_entries(list((field_name, field_value)) FILTER (field_name <> 'VECTOR')) AS attrs
        FROM {LATEST_WRITES} GROUP BY ALL) w USING (collection_name, record_key))"""


def select_scan_matches(records: str) -> str:
    return f"""(SELECT scan_id, collection_name, record_key, attrs,
        CASE WHEN {usable("s.vector")} AND {usable("r.vector")} AND NOT isnan(max_dist)
            THEN {distance("metric", "r.vector", "s.vector")} END AS distance
    FROM {SCANS} s JOIN {records} r USING (collection_name)
    WHERE (key_pattern IS NULL OR regexp_full_match(record_key, regex)) AND {matches_conditions("conditions", "attrs")}
        AND (s.vector IS NULL AND max_dist IS NULL OR distance <= max_dist))"""


SCAN_MATCHED_RECORDS = select_scan_matches("vec_records")


def request_hits(records: str, topk: str = "topk") -> str:
    return f"""SELECT request_id, hit_rank, hit_key AS record_key, distance
        FROM {rank_by_distance(REQUESTS, records, "request_id")} WHERE hit_rank <= {topk}"""


def request_hits_as_of(requests: str, as_of: str) -> str:
    """Select point-in-time hits, applying only the vector writes logged up to each request's ``as_of`` timestamp."""
    return f"""WITH versions AS (
        SELECT collection_name, record_key, vector, seq, logged_at FROM {VALID_WRITES} WHERE field_name = 'VECTOR'
        UNION ALL SELECT collection_name, record_key, vector, NULL, NULL FROM vec_records
    ), seen AS (
        SELECT request_id, topk, dim, metric, q.vector AS query, record_key, v.vector
        FROM {requests} q JOIN versions v USING (collection_name) WHERE seq IS NULL OR logged_at <= {as_of}
        QUALIFY row_number() OVER (PARTITION BY request_id, record_key ORDER BY seq DESC NULLS LAST) = 1
    )
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, record_key)::INT AS hit_rank,
        record_key, distance
    FROM (SELECT *, {distance("metric", "vector", "query")} AS distance FROM seen WHERE {usable("vector")})
    QUALIFY hit_rank <= topk"""
