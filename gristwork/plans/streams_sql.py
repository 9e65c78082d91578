"""DuckDB batch queries for the expected streaming outputs once all input has been processed."""

from gristwork.plans.annotation_sql import LAYER_SIZES, LAYER_CTES
from gristwork.plans.cells_sql import (
    CELL_TABLE_SCAN,
    PARSE_ROW_DUMPS,
    VALID_PUTS,
    latest_versions_sql,
)
from gristwork.plans.clustering_sql import PENDING_CLUSTERS
from gristwork.plans.grades_sql import SECTION_DISTRIBUTION
from gristwork.plans.relations_sql import SCORED_CANDIDATES

_CELL_KEY_COLUMNS = "target_table, row_key, family, qualifier"

STREAM_CELL_UPSERT = f"""
FROM ({latest_versions_sql(f"{VALID_PUTS} UNION ALL SELECT 'posts', * FROM post_cells", _CELL_KEY_COLUMNS)})
SEMI JOIN ({VALID_PUTS}) USING ({_CELL_KEY_COLUMNS})
"""

STREAM_PENDING_DUMPS = f"""
FROM (SELECT dump_key, arg_max(row_key, cell_no) AS row_key,
             coalesce(arg_max(cell_value, cell_no) FILTER (qualifier = 'message'), '{{}}') AS message
      FROM ({PARSE_ROW_DUMPS}) GROUP BY dump_key HAVING NOT bool_or(qualifier = 'flag'))
WHERE row_key <> '' AND message <> ''
"""

STREAM_CLUSTER_POSTS = f"SELECT row_key, cluster, '1' AS flag FROM ({PENDING_CLUSTERS})"

STREAM_ANNOTATE_POSTS = f"""{LAYER_CTES}
SELECT row_key, ts AS message_ts, {LAYER_SIZES}
FROM posts JOIN ({CELL_TABLE_SCAN}) USING (row_key) WHERE family = 'p' AND qualifier = 'message'
"""

STREAM_GRADE_TOTALS = SECTION_DISTRIBUTION

STREAM_VALID_RELATIONS = f"""
SELECT record_no, system_id, drug_id, side_effect_id, score FROM {SCORED_CANDIDATES} WHERE score > 0
"""
