"""DuckDB SQL for tokenization, mean word vectors and assignment to the starter centroids."""

from gristwork.plans.cells_sql import EXPORT_POST_MESSAGES, PENDING_MESSAGES

_TOKEN = (
    r"'https?://[^ \t\r\n]+|[@#][\p{L}\p{N}_]+|\p{N}+(?:[.,:/]\p{N}+)+"
    r"|[\p{L}\p{N}_]+(?:[''-][\p{L}\p{N}_]+)*|[^ \t\r\n]'"
)
_IS_WORD = r"regexp_matches(token, '[\p{L}\p{N}]')"
_MESSAGES = f"FROM ({EXPORT_POST_MESSAGES}) WHERE message IS NOT NULL"


def _tokens_sql(posts_sql: str) -> str:
    return f"""
    SELECT *, {_IS_WORD} AS is_word
    FROM (SELECT row_key, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
          FROM (SELECT row_key, regexp_extract_all(message, {_TOKEN}) AS tokens FROM ({posts_sql})))"""


def _mean_vectors_sql(posts_sql: str) -> str:
    return f"""
    WITH posts AS ({posts_sql}),
    words AS (
        FROM ({_tokens_sql("FROM posts")})
        LEFT JOIN (FROM word_vectors WHERE len(embedding) = 100 AND len([x FOR x IN embedding IF isfinite(x)]) = 100)
               ON word = token
        WHERE is_word),
    means AS (
        SELECT row_key, list(mean ORDER BY place) AS embedding
        FROM (SELECT row_key, place, avg(value::DOUBLE) AS mean
              FROM (SELECT row_key, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS place FROM words)
              GROUP BY ALL)
        GROUP BY row_key)
    SELECT row_key, coalesce(n_words, 0)::INT AS n_words, coalesce(n_known, 0)::INT AS n_known,
           coalesce(embedding, [0.0::DOUBLE FOR place IN range(100)]) AS embedding
    FROM posts LEFT JOIN means USING (row_key)
    LEFT JOIN (SELECT row_key, count(*) AS n_words, count(word) AS n_known FROM words GROUP BY row_key)
        USING (row_key)"""


def _cluster_assignments_sql(vectors_sql: str, key_column: str) -> str:
    def distance_sql(cluster_id: int) -> str:
        return f"""
        CASE WHEN len(embedding) = 100 AND len([x FOR x IN embedding IF isfinite(x)]) = 100
             THEN sqrt(list_sum([(embedding[i + 1]::DOUBLE - if(i // 50 = {cluster_id}, 0.25, 0)) ** 2
                                 FOR i IN range(100)])) END"""

    return f"""
    SELECT {key_column}, (to_1 < to_0)::INT AS cluster, least(to_0, to_1) AS distance
    FROM (SELECT {key_column}, {distance_sql(0)} AS to_0, {distance_sql(1)} AS to_1 FROM ({vectors_sql}))"""


SOCIAL_TOKENS = _tokens_sql(_MESSAGES)

TAG_DOCUMENTS = f"""
SELECT line_pos, row_number() OVER (ORDER BY line_pos) - 1 AS line_no, 'SENT_' || line_no AS tag,
       [token FOR token IN regexp_extract_all(line_text, {_TOKEN}) IF {_IS_WORD}] AS words
FROM corpus_lines
"""

POST_MEAN_VECTORS = _mean_vectors_sql(_MESSAGES)

KMEANS_ASSIGN = _cluster_assignments_sql("FROM doc_vectors", "doc_id")

KMEANS_ERROR = f"""
SELECT count(distance) AS n_docs, count(*) - count(distance) AS n_skipped,
       coalesce(sum(distance), 0) AS sum_distance, coalesce(sum(distance ** 2), 0) AS sum_squared_distance
FROM ({KMEANS_ASSIGN})
"""

PENDING_CLUSTERS = _cluster_assignments_sql(
    _mean_vectors_sql(PENDING_MESSAGES), "row_key"
)

INCREMENTAL_CLUSTER_POSTS = f"""
SELECT row_key, 'data' AS family, unnest(['flag', 'cluster']) AS qualifier,
       unnest(['1', cluster::VARCHAR]) AS cell_value
FROM ({PENDING_CLUSTERS})
"""

CLUSTER_TOP_WORDS = f"""
WITH members AS (SELECT row_key, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM ({PENDING_CLUSTERS})),
shares AS (
    SELECT cluster, lower(token) AS word, count(DISTINCT row_key) AS n_posts, n_posts / any_value(size) AS share
    FROM ({_tokens_sql(PENDING_MESSAGES)}) JOIN members USING (row_key) WHERE is_word GROUP BY cluster, word),
gaps AS (
    SELECT own.cluster, own.word, own.n_posts, own.share - coalesce(other.share, 0) AS share_gap
    FROM shares own LEFT JOIN shares other ON own.word = other.word AND own.cluster <> other.cluster)
SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY round(share_gap, 9) DESC, word))::INT AS word_rank,
       word, n_posts, share_gap
FROM gaps QUALIFY word_rank <= 20
"""
