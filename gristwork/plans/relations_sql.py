"""DuckDB SQL for feature encoding and scoring of relation candidates."""

_NUMERIC_COLUMNS = (
    "distance",
    "drugs_in_between",
    "se_in_between",
    "sentences_in_between",
)
_ALL_FINITE = " AND ".join(f"isfinite({name})" for name in _NUMERIC_COLUMNS)

_OBSERVED_LEVELS = f"""(
    FROM (SELECT record_no, unnest(range(5)) AS column_no,
                 unnest(['mention_order', 'negation', 'link_word', 'head_verb', 'board']) AS column_name,
                 unnest([mention_order, negation, link_word, head_verb, board]) AS level
          FROM relation_candidates WHERE {_ALL_FINITE})
    WHERE level IS NOT NULL)"""

RELATION_ONE_HOT_LEVELS = f"""
SELECT column_name, level, (row_number() OVER (ORDER BY column_no, level) - 1)::INT AS feature_no,
       column_name || '_' || level AS feature_name, count(*) AS n_records
FROM {_OBSERVED_LEVELS} GROUP BY column_no, column_name, level
"""

RELATION_FEATURE_VECTORS = f"""
WITH levels AS ({RELATION_ONE_HOT_LEVELS}),
entries AS (
    SELECT record_no, feature_no, 1.0::DOUBLE AS value FROM {_OBSERVED_LEVELS} JOIN levels USING (column_name, level)
    UNION ALL
    SELECT record_no, ((SELECT count(*) FROM levels) + unnest(range(4)))::INT, unnest([{", ".join(_NUMERIC_COLUMNS)}])
    FROM relation_candidates WHERE {_ALL_FINITE})
SELECT record_no, (rel_type IS NOT DISTINCT FROM 'valid')::INT AS label,
       (SELECT count(*) + 4 FROM levels)::INT AS n_features,
       coalesce(list(feature_no ORDER BY feature_no) FILTER (value <> 0), []) AS feature_nos,
       coalesce(list(value ORDER BY feature_no) FILTER (value <> 0), []) AS feature_values
FROM entries JOIN relation_candidates USING (record_no) GROUP BY record_no, rel_type
"""

SCORED_CANDIDATES = f"""(
    SELECT *, rel_type IS NOT DISTINCT FROM 'valid' AS is_valid,
           CASE WHEN {_ALL_FINITE}
                THEN 2 - 0.0625 * distance - 0.5 * drugs_in_between - 0.25 * se_in_between - 0.75 * sentences_in_between
                     + if(mention_order = 'drug_first', 1, 0) - if(negation = 'yes', 2, 0) END AS score
    FROM relation_candidates)"""

RELATION_SVM_PREDICT = (
    f"SELECT record_no, score, (score > 0)::INT AS prediction FROM {SCORED_CANDIDATES}"
)

RELATION_MODEL_ACCURACY = f"""
SELECT count(score) AS n,
       count(*) FILTER (score > 0 AND is_valid) AS true_pos,
       count(*) FILTER (score > 0 AND NOT is_valid) AS false_pos,
       count(*) FILTER (score <= 0 AND is_valid) AS false_neg,
       count(*) FILTER (score <= 0 AND NOT is_valid) AS true_neg,
       100 * (true_pos + true_neg) / nullif(n, 0) AS accuracy_pct,
       100 * true_pos / nullif(true_pos + false_neg, 0) AS recall_pct
FROM {SCORED_CANDIDATES}
"""

DRUG_EFFECT_SIGNALS = f"""
SELECT drug_id, side_effect_id, count(*) AS n_candidates, count(*) FILTER (score > 0) AS n_predicted,
       count(DISTINCT system_id) FILTER (score > 0) AS n_messages, avg(score) AS mean_score
FROM {SCORED_CANDIDATES}
WHERE score IS NOT NULL AND drug_id IS NOT NULL AND side_effect_id IS NOT NULL GROUP BY ALL
"""
