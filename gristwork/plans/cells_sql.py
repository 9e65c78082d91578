"""The wide-column queries in DuckDB SQL."""

_COLUMNS = "row_key, family, qualifier, ts, cell_value"


def latest_versions_sql(
    source_sql: str, keys: str = "row_key, family, qualifier"
) -> str:
    return f"""
    SELECT * FROM ({source_sql})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ts DESC, cell_value DESC NULLS LAST) = 1"""


VALID_PUTS = f"""
SELECT target_table, {_COLUMNS} FROM post_puts
WHERE target_table <> '' AND row_key <> '' AND family <> '' AND qualifier <> ''
"""

CELL_TABLE_SCAN = latest_versions_sql("FROM post_cells")

CELL_UPSERT = latest_versions_sql(
    f"FROM post_cells UNION ALL SELECT {_COLUMNS} FROM ({VALID_PUTS}) WHERE target_table = 'posts'"
)

CELL_MULTI_TABLE_WRITE = latest_versions_sql(
    VALID_PUTS, "target_table, row_key, family, qualifier"
)


def _value(family: str, qualifier: str) -> str:
    return f"max(cell_value) FILTER (family = '{family}' AND qualifier = '{qualifier}')"


EXPORT_POST_MESSAGES = f"SELECT row_key, {_value('p', 'message')} AS message FROM ({CELL_TABLE_SCAN}) GROUP BY row_key"

PENDING_MESSAGES = f"""
SELECT row_key,
       CASE WHEN bool_or(qualifier = 'message')
            THEN first(cell_value ORDER BY family DESC) FILTER (qualifier = 'message') ELSE '{{}}' END AS message
FROM ({CELL_TABLE_SCAN})
GROUP BY row_key
HAVING NOT bool_or(qualifier = 'flag') AND row_key <> '' AND message <> ''
"""

UNPROCESSED_POST_CELLS = f"""
WITH cells AS ({CELL_TABLE_SCAN})
FROM cells
WHERE row_key NOT IN (SELECT row_key FROM cells WHERE family = 'f' AND qualifier = 'is_processed' AND cell_value = '1')
"""

TYPED_POST_TABLE = f"""
WITH texts AS (
    SELECT row_key, {_value("p", "author")} AS author, {_value("p", "title")} AS title,
           {_value("p", "thread")} AS thread_text, {_value("p", "views")} AS views_text,
           {_value("p", "message")} AS message
    FROM ({CELL_TABLE_SCAN}) GROUP BY row_key)
SELECT row_key, author, title,
       CASE WHEN regexp_full_match(thread_text, '-?[0-9]{{1,18}}') THEN thread_text::BIGINT END AS thread_id,
       CASE WHEN regexp_full_match(views_text, '-?[0-9]{{1,18}}') THEN views_text::BIGINT END AS views,
       strlen(message)::INT AS message_bytes,
       (thread_text IS NOT NULL AND thread_id IS NULL)::INT + (views_text IS NOT NULL AND views IS NULL)::INT AS n_bad
FROM texts
"""

QUALIFIER_INVENTORY = """
SELECT family, qualifier, count(DISTINCT row_key) AS n_rows, count(DISTINCT (row_key, ts)) AS n_versions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM post_cells GROUP BY ALL
"""

FIRST_POST_CELLS = (
    f"FROM ({CELL_TABLE_SCAN}) QUALIFY dense_rank() OVER (ORDER BY row_key) <= 10"
)

PROCESSING_BACKLOG = f"""
SELECT has_message, flagged, processed, count(*) AS n_posts
FROM (SELECT coalesce({_value("p", "message")} <> '', false) AS has_message, bool_or(qualifier = 'flag') AS flagged,
             coalesce({_value("f", "is_processed")} = '1', false) AS processed
      FROM ({CELL_TABLE_SCAN}) GROUP BY row_key)
GROUP BY ALL
"""


def _json_string_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(cell, '$.{name}') = 'VARCHAR' THEN json_extract_string(cell, '$.{name}') END"


PARSE_ROW_DUMPS = f"""
WITH lines AS (
    SELECT row_key AS dump_key, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS cell_no
    FROM (SELECT DISTINCT row_key, string_split(row_json, chr(10)) AS parts FROM post_dumps)),
fields AS (
    SELECT dump_key, cell_no, {_json_string_field_sql("row")} AS row_key, {_json_string_field_sql("columnFamily")} AS family,
           {_json_string_field_sql("qualifier")} AS qualifier,
           TRY_CAST(regexp_extract({_json_string_field_sql("timestamp")}, '^[0-9]{{1,18}}$') AS BIGINT) AS ts,
           {_json_string_field_sql("value")} AS cell_value
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS cell FROM lines))
FROM fields
QUALIFY bool_and(row_key || qualifier || cell_value IS NOT NULL) OVER (PARTITION BY dump_key)
"""

FIRST_ROW_QUALIFIERS = f"""
SELECT dump_key AS row_key, cell_no, qualifier FROM ({PARSE_ROW_DUMPS}) QUALIFY dump_key = min(dump_key) OVER ()
"""

STAMP_CATEGORY_CELLS = f"""
SELECT DISTINCT {_json_string_field_sql("row")} AS row_key, 'p' AS family, 'cats_json' AS qualifier, 'lolva' AS cell_value
FROM (SELECT split_part(row_json, chr(10), 1) AS line, CASE WHEN json_valid(line) THEN line END AS cell FROM post_dumps)
WHERE row_key <> ''
"""

COMPACT_CELL_TABLE = """
SELECT family, count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_kept,
       count(*) FILTER (place > first_equal) AS n_repeats,
       count(*) FILTER (place > 1 AND place = first_equal) AS n_superseded,
       coalesce(sum(strlen(cell_value)) FILTER (place = 1), 0)::BIGINT AS bytes_kept,
       coalesce(sum(strlen(cell_value)) FILTER (place > 1), 0)::BIGINT AS bytes_dropped
FROM (SELECT *, row_number() OVER newest_first AS place, rank() OVER newest_first AS first_equal
      FROM post_cells
      WINDOW newest_first AS (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, cell_value DESC NULLS LAST))
GROUP BY family
"""
