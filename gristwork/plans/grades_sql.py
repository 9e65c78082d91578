"""DuckDB SQL for the grade reports."""

from gristwork.operators.grades import CHART_GRADES, GRADE_COLUMNS, UPLOAD_COLUMNS

_KEY = "subject, instructor, course_title"
_ALL_NOT_NULL = " AND ".join(f"{column.name} IS NOT NULL" for column in UPLOAD_COLUMNS)
_CHART_COUNTS = [GRADE_COLUMNS[grade] for grade in CHART_GRADES]
_SECTIONS = f"(SELECT * FROM course_grades WHERE {_ALL_NOT_NULL})"


def _sums_sql(columns) -> str:
    return ", ".join(f"sum({name})::BIGINT AS {name}" for name in columns)


def _unpivot_grades_sql(sections_sql: str) -> str:
    return f"""(
        SELECT *, unnest({list(CHART_GRADES)}) AS grade, unnest(range(1, 14))::INT AS grade_no,
               unnest([{", ".join(_CHART_COUNTS)}]) AS n
        FROM {sections_sql})"""


def _distribution_sql(sections_sql: str) -> str:
    return f"SELECT {_KEY}, grade, sum(n)::BIGINT AS students FROM {_unpivot_grades_sql(sections_sql)} GROUP BY ALL"


_RECORDS = """(
    SELECT file_id, byte_pos,
           [CASE WHEN value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN value END
            FOR value IN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                          FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]] AS fields
    FROM grade_csv_lines
    WHERE line_text NOT LIKE 'Year,%' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){21}'))"""

_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(fields[{position}] AS {column.type}) AS {column.name}"
    for position, column in enumerate(UPLOAD_COLUMNS, 1)
)

GRADE_CSV_INGEST = f"""
SELECT file_id, byte_pos, {_TYPED_FIELDS}
FROM {_RECORDS}
WHERE len([value FOR value IN [fields[1], fields[5]] || fields[7:20]
           IF NOT regexp_full_match(value, '[0-9]{{1,9}}')]) = 0
"""

GRADE_CSV_COLUMN_TYPES = rf"""
SELECT file_id, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}(\.[0-9]+)?')) THEN 'double'
            WHEN count(value) > 0 THEN 'string' END AS inferred_type,
       count(value) AS n_present, count(*) - count(value) AS n_missing
FROM (SELECT file_id, unnest(fields) AS value, unnest(range(1, 22))::INT AS column_no,
             unnest({[column.header for column in UPLOAD_COLUMNS]}) AS column_name
      FROM {_RECORDS})
GROUP BY ALL
"""

_UPLOADS = f"(SELECT * FROM ({GRADE_CSV_INGEST}) WHERE {_ALL_NOT_NULL})"

GRADE_DISTRIBUTION = _distribution_sql(_UPLOADS)

SECTION_DISTRIBUTION = _distribution_sql(_SECTIONS)

GRADE_TOTALS_MERGE = f"""
SELECT {_KEY}, count(*) AS sections, {_sums_sql(_CHART_COUNTS)},
       CASE WHEN count(record_no) = 0 THEN 'inserted' WHEN count(file_id) = 0 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM ({_SECTIONS} UNION ALL BY NAME {_UPLOADS})
GROUP BY ALL
"""

GRADE_DEFAULT_CHART = f"""
SELECT {_KEY}, grade, grade_no, sum(n)::BIGINT AS students
FROM {_unpivot_grades_sql(_SECTIONS)}
JOIN (SELECT subject, instructor FROM {_SECTIONS} ORDER BY record_no LIMIT 1) USING (subject, instructor)
GROUP BY ALL
"""

COURSE_GRADE_TOTALS = f"""
SELECT {_KEY}, count(*) AS sections, {_sums_sql(GRADE_COLUMNS.values())} FROM {_SECTIONS} GROUP BY ALL
"""

COURSE_GRADE_SHARES = f"""
SELECT *, students / nullif(sum(students) OVER (PARTITION BY {_KEY}), 0) AS share FROM ({SECTION_DISTRIBUTION})
"""

INSTRUCTOR_SECTIONS = (
    f"SELECT * FROM {_SECTIONS} WHERE subject = 'QVT' AND instructor = 'Velmorak, Tisu'"
)

INSTRUCTOR_COURSE_TOTALS = f"""
SELECT course_title, count(*) AS sections, {_sums_sql(_CHART_COUNTS)} FROM ({INSTRUCTOR_SECTIONS}) GROUP BY ALL
"""

SUBJECT_OPTIONS = f"""
SELECT subject, min(record_no) AS first_record, row_number() OVER (ORDER BY min(record_no)) AS subject_no
FROM {_SECTIONS} GROUP BY subject
"""

INSTRUCTOR_OPTIONS = f"""
SELECT *, option_no = 1 AS is_default
FROM (SELECT subject, instructor, min(record_no) AS first_record,
             (row_number() OVER (PARTITION BY subject ORDER BY min(record_no)))::INT AS option_no
      FROM {_SECTIONS} GROUP BY subject, instructor)
"""

SUBJECT_INSTRUCTOR_LISTS = f"""
SELECT subject, (row_number() OVER (ORDER BY min(first_record)))::INT AS subject_no,
       list(instructor ORDER BY option_no) AS instructors
FROM ({INSTRUCTOR_OPTIONS}) GROUP BY subject
"""

SUBJECT_GRADE_HISTOGRAM = f"""
SELECT *, (sum(students) OVER (PARTITION BY subject, grade ORDER BY course_title) - students)::BIGINT AS stack_start,
       (sum(students) OVER (PARTITION BY subject, grade))::BIGINT AS bar_total
FROM (SELECT subject, grade, course_title, sum(n)::BIGINT AS students FROM {_unpivot_grades_sql(_SECTIONS)} GROUP BY ALL)
"""

GRADE_COUNT_HISTOGRAM = f"""
SELECT {_KEY}, (10 * floor(students / 10))::BIGINT AS bin_start, count(*)::INT AS n_grades
FROM ({SECTION_DISTRIBUTION}) GROUP BY ALL
"""

GRADE_CORRELATIONS = f"""
SELECT a.subject, a.grade AS grade_a, b.grade AS grade_b, count(*) AS sections,
       CASE WHEN min(a.n) < max(a.n) AND min(b.n) < max(b.n) THEN round(corr(a.n, b.n), 9) END AS correlation
FROM {_unpivot_grades_sql(_SECTIONS)} a JOIN {_unpivot_grades_sql(_SECTIONS)} b ON a.record_no = b.record_no AND a.grade_no < b.grade_no
GROUP BY ALL
"""

GRADE_UPLOAD_DASHBOARD = f"""
WITH placed AS (SELECT *, row_number() OVER (ORDER BY file_id, byte_pos) AS place FROM {_UPLOADS}),
firsts AS (
    SELECT *, min(place) OVER (PARTITION BY subject) AS subject_place,
           min(place) OVER (PARTITION BY subject, instructor) AS option_place
    FROM placed),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY subject_place)::INT AS subject_no,
           dense_rank() OVER (PARTITION BY subject ORDER BY option_place)::INT AS option_no
    FROM firsts)
SELECT subject, subject_no, instructor, option_no, option_no = 1 AS is_default,
       option_no = 1 AND subject_no = 1 AS is_opening, course_title, grade, grade_no, sum(n)::BIGINT AS students
FROM {_unpivot_grades_sql("numbered")}
GROUP BY ALL
"""

COMPARE_COURSE_INSTRUCTORS = f"""
WITH own AS (SELECT {_KEY}, grade_no, sum(n) AS n FROM {_unpivot_grades_sql(_SECTIONS)} GROUP BY ALL),
beside AS (
    SELECT *, sum(n) OVER same - n AS peer_n, count(*) OVER same - 1 AS n_peers
    FROM own WINDOW same AS (PARTITION BY subject, course_title, grade_no)),
shared AS (
    SELECT *, n / nullif(sum(n) OVER course, 0) AS share, peer_n / nullif(sum(peer_n) OVER course, 0) AS peer_share
    FROM beside WINDOW course AS (PARTITION BY {_KEY}))
SELECT subject, course_title, instructor, n_peers, sum(n)::BIGINT AS students, sum(peer_n)::BIGINT AS peer_students,
       list(share ORDER BY grade_no) FILTER (share IS NOT NULL) AS shares,
       list(peer_share ORDER BY grade_no) FILTER (peer_share IS NOT NULL) AS peer_shares,
       sum(abs(share - peer_share)) / 2 AS distance
FROM shared
GROUP BY ALL
"""
