"""DuckDB equivalents of the training-data queries that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), runs AS (
    SELECT doc_id, place, n_words,
        concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead,
                  lead(word, 4) OVER ahead) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, shingle FROM runs WHERE place = 0 OR place + 5 <= n_words)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
    (SELECT count(*) FROM held WHERE held.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW equal AS (PARTITION BY normalized)
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
    CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
