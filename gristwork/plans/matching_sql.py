"""DuckDB SQL for TF-IDF and cosine similarity. Greedy matching is sequential, so it has no query here."""


def _tfidf_ctes_sql(docs_sql: str) -> str:
    """Build the ``vocabulary`` and ``weights`` CTEs from a query returning ``(corpus, doc, text)``."""
    return rf"""
    WITH docs AS ({docs_sql}),
    counts AS (
        SELECT corpus, doc, term, count(*)::INT AS term_count
        FROM (SELECT corpus, doc, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM docs)
        GROUP BY ALL),
    vocabulary AS (
        SELECT corpus, term, count(*) AS df, ln((1 + any_value(n_docs)) / (1 + count(*))) + 1 AS idf
        FROM counts JOIN (SELECT corpus, count(*) AS n_docs FROM docs GROUP BY corpus) USING (corpus)
        GROUP BY corpus, term),
    weights AS (
        SELECT corpus, doc, term, term_count,
               term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY corpus, doc)) AS weight
        FROM counts JOIN vocabulary USING (corpus, term))"""


_CORPUS_CTES = _tfidf_ctes_sql(
    "SELECT 0 AS corpus, line_pos AS doc, line_text AS text FROM corpus_lines"
)

TFIDF_VOCABULARY = f"{_CORPUS_CTES} SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no, df, idf FROM vocabulary"

TFIDF_VECTORS = (
    f"{_CORPUS_CTES} SELECT doc AS line_pos, term, term_count, weight FROM weights"
)

_LINE_PAIRS = f"""{_CORPUS_CTES}
SELECT a.doc AS left_pos, b.doc AS right_pos, sum(a.weight * b.weight) AS sim
FROM weights a JOIN weights b ON a.term = b.term AND a.doc < b.doc GROUP BY ALL
"""

COSINE_SELF_JOIN = f"{_LINE_PAIRS} HAVING round(sim, 9) >= 0.8"

MODERATELY_SIMILAR_LINES = f"{_LINE_PAIRS} HAVING round(sim, 9) >= 0.5"

PAIRED_CORPUS_SCAN = """
SELECT file_id, byte_pos,
       CASE WHEN line_no <= n THEN 'left' WHEN line_no BETWEEN n + 2 AND 2 * n + 1 THEN 'right'
            ELSE 'other' END AS side,
       (CASE side WHEN 'left' THEN line_no WHEN 'right' THEN line_no - n - 1 END)::INT AS doc_no, line_text
FROM (SELECT *, row_number() OVER in_order - 1 AS line_no, count(*) OVER (PARTITION BY file_id) AS n_lines,
             TRY_CAST(regexp_extract(first(line_text) OVER in_order, '^ *([0-9]+) *$', 1) AS HUGEINT) AS n
      FROM match_lines WINDOW in_order AS (PARTITION BY file_id ORDER BY byte_pos))
WHERE line_no > 0 AND n_lines >= 2 * n + 2
"""

_TASK_CTES = _tfidf_ctes_sql(
    f"SELECT *, file_id AS corpus, byte_pos AS doc, line_text AS text FROM ({PAIRED_CORPUS_SCAN})"
)

COSINE_SIMILARITY_JOIN = f"""{_TASK_CTES},
placed AS (SELECT file_id, side, doc_no, term, weight FROM weights JOIN docs USING (corpus, doc))
SELECT file_id, a.doc_no AS left_no, b.doc_no AS right_no, sum(a.weight * b.weight) AS sim
FROM placed a JOIN placed b USING (file_id, term)
WHERE a.side = 'left' AND b.side = 'right' GROUP BY ALL
"""

TOP_RANKED_PAIRS = f"""
WITH lines AS ({PAIRED_CORPUS_SCAN}),
pairs AS (
    SELECT file_id, left_no, right_no, coalesce(sim, 0) AS sim
    FROM (SELECT file_id, doc_no AS left_no FROM lines WHERE side = 'left')
    JOIN (SELECT file_id, doc_no AS right_no FROM lines WHERE side = 'right') USING (file_id)
    LEFT JOIN ({COSINE_SIMILARITY_JOIN}) USING (file_id, left_no, right_no))
SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY round(sim, 9) DESC, left_no, right_no))::INT AS pair_rank,
       left_no, right_no, sim
FROM pairs QUALIFY pair_rank <= 100
"""
