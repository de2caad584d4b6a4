"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (
    SELECT doc_id, word, place, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM passages),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM usable),
products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight) AS product
    FROM entries q JOIN entries c USING (term) WHERE q.vec_id % 50 = 0 GROUP BY ALL),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0),
scores AS (
    SELECT query_id, vec_id, coalesce(product, 0)::BIGINT AS score
    FROM pairs LEFT JOIN products USING (query_id, vec_id))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_TERMS = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

RANKED_DOCUMENTS = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n) AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, documents),
dampings AS (SELECT doc_id, 100 - 25 + 25 * n * documents // terms AS m FROM lengths, corpus),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN dampings USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
