"""The annotation queries in DuckDB SQL."""

from gristwork.plans.cells_sql import EXPORT_POST_MESSAGES, UNPROCESSED_POST_CELLS

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_SPAN = "row_key, start_pos, end_pos, span_text"


def _token_runs_sql(token_filter: str, continues_run: str, run_filter: str) -> str:
    """Build SQL for runs of consecutive tokens within a line that match ``token_filter``.

    A token extends the previous run if ``continues_run`` holds. Only runs that satisfy ``run_filter`` are returned.
    """
    return f"""
    SELECT row_key, start_pos, end_pos, message[start_pos + 1:end_pos] AS span_text, n_tokens
    FROM (SELECT row_key, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*)::INT AS n_tokens
          FROM (SELECT *, sum(CASE WHEN {continues_run} THEN 0 ELSE 1 END)
                              OVER (PARTITION BY row_key ORDER BY start_pos) AS run
                FROM (SELECT *, lag(pos_tag) OVER (PARTITION BY row_key, line_no ORDER BY start_pos) AS previous
                      FROM tagged))
          WHERE {token_filter} GROUP BY row_key, run HAVING {run_filter})
    JOIN posts USING (row_key)"""


_VERB_RUNS = _token_runs_sql(
    "pos_tag ~ 'MD|VB.*'", "previous || ' ' || pos_tag ~ '(MD|VB.*) (MD|VB.*)'", "true"
)
_NOUN_RUNS = _token_runs_sql(
    "pos_tag ~ 'DT|JJ|NN.*'",
    "previous || ' ' || pos_tag ~ '(DT|JJ) (JJ|NN.*)|NN.* NN.*'",
    "bool_or(pos_tag ~ 'NN.*')",
)

LAYER_CTES = rf"""
WITH posts AS ({EXPORT_POST_MESSAGES}),
pieces AS (
    SELECT row_key, span_text, (sum(length(span_text)) OVER so_far)::INT AS end_pos,
           (end_pos - length(span_text))::INT AS start_pos,
           sum(contains(span_text, chr(10))::INT) OVER so_far AS line_no,
           span_text IN ('.', '!', '?') AS is_mark, span_text ~ '{_SPACE}+' AS is_space,
           contains(span_text, chr(10))
               OR (is_mark AND coalesce(lead(span_text) OVER so_far NOT IN ('.', '!', '?'), true)) AS ends_sentence
    FROM (SELECT row_key, unnest(parts) AS span_text, generate_subscripts(parts, 1) AS place
          FROM (SELECT row_key, regexp_extract_all(message, '\p{{L}}+|\p{{N}}+|{_SPACE}+|.') AS parts FROM posts))
    WINDOW so_far AS (PARTITION BY row_key ORDER BY place)),
cut AS (
    SELECT *, sum(ends_sentence::INT) OVER (PARTITION BY row_key ORDER BY start_pos) - ends_sentence::INT AS cut_no
    FROM pieces),
tokens AS (
    SELECT {_SPAN}, line_no, row_number() OVER (PARTITION BY row_key ORDER BY start_pos) AS token_no,
           (dense_rank() OVER (PARTITION BY row_key ORDER BY cut_no) - 1)::INT AS sentence_no,
           CASE WHEN span_text ~ '\p{{L}}+' THEN 'word' WHEN span_text ~ '\p{{N}}+' THEN 'number'
                ELSE 'other' END AS kind
    FROM cut WHERE NOT is_space),
spaces AS (SELECT {_SPAN} FROM pieces WHERE is_space),
splits AS (
    SELECT row_key, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
           string_agg(span_text, '' ORDER BY start_pos) AS span_text, if(is_mark, 'mark', 'newline') AS kind
    FROM cut WHERE is_mark OR ends_sentence GROUP BY row_key, cut_no, is_mark),
sentences AS (
    SELECT row_key, start_pos, end_pos, message[start_pos + 1:end_pos] AS span_text, sentence_no
    FROM (SELECT row_key, sentence_no, min(start_pos) AS start_pos, max(end_pos) AS end_pos FROM tokens GROUP BY ALL)
    JOIN posts USING (row_key)),
forms AS (SELECT kind, lower(form) AS form, min(pos_tag) AS tag FROM tag_lexicon GROUP BY ALL),
word_tags AS (
    SELECT word, coalesce(min(listed.tag), arg_max(ending.tag, length(ending.form)), 'NN') AS tag
    FROM (SELECT DISTINCT lower(span_text) AS word FROM tokens)
    LEFT JOIN (FROM forms WHERE kind = 'word') listed ON listed.form = word
    LEFT JOIN (FROM forms WHERE kind = 'suffix') ending ON ends_with(word, ending.form)
    GROUP BY word),
tagged AS (
    SELECT {_SPAN}, line_no, CASE kind WHEN 'word' THEN tag WHEN 'number' THEN 'CD' ELSE 'PUNCT' END AS pos_tag
    FROM tokens JOIN word_tags ON word = lower(span_text)),
verb_groups AS ({_VERB_RUNS}),
noun_chunks AS ({_NOUN_RUNS}),
phrase_words AS (
    SELECT entity_type, array_to_string(parts, ' ') AS entity, len(parts) AS n_words, unnest(parts) AS word,
           generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT entity_type,
                 [lower(part) FOR part IN regexp_extract_all(phrase, '\p{{L}}+|\p{{N}}+|.')
                  IF part !~ '{_SPACE}'] AS parts
          FROM entity_phrases WHERE entity_type IN ('DRUG', 'SE', 'REG', 'ALT_THERAPY', 'ALT_DRUG'))),
found AS (
    SELECT row_key, entity_type, entity, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
           min(token_no) AS first_token, max(token_no) AS last_token,
           min(sentence_no) AS first_sentence, max(sentence_no) AS last_sentence
    FROM tokens JOIN phrase_words ON word = lower(span_text)
    GROUP BY row_key, entity_type, entity, n_words, token_no - place HAVING count(*) = n_words),
entities AS (
    SELECT found.*, message[start_pos + 1:end_pos] AS span_text
    FROM found JOIN posts USING (row_key)
    WHERE NOT EXISTS (
        FROM found other
        WHERE other.row_key = found.row_key AND other.entity_type = found.entity_type AND other.entity <> found.entity
          AND other.start_pos <= found.start_pos AND other.end_pos >= found.end_pos))
"""

TOKEN_SPANS = f"{LAYER_CTES} SELECT {_SPAN}, kind FROM tokens"

SPACE_SPANS = f"{LAYER_CTES} FROM spaces"

SENTENCE_SPLITS = f"{LAYER_CTES} FROM splits"

SENTENCE_SPANS = f"{LAYER_CTES} FROM sentences"

POS_TAGS = f"{LAYER_CTES} SELECT {_SPAN}, pos_tag FROM tagged"

VERB_GROUPS = f"{LAYER_CTES} FROM verb_groups"

NOUN_CHUNKS = f"{LAYER_CTES} FROM noun_chunks"

ENTITY_SPANS = f"{LAYER_CTES} SELECT {_SPAN}, entity_type FROM entities"

ENTITY_MENTION_COUNTS = f"""{LAYER_CTES}
SELECT entity_type, entity, count(*) AS n_mentions, count(DISTINCT row_key) AS n_posts FROM entities GROUP BY ALL
"""

DRUG_EFFECT_CANDIDATES = f"""{LAYER_CTES}
SELECT drug.row_key, drug.start_pos AS drug_start, effect.start_pos AS effect_start,
       drug.span_text AS drug_text, effect.span_text AS effect_text,
       if(drug.start_pos < effect.start_pos, 'drug_first', 'effect_first') AS mention_order,
       (greatest(effect.first_token - drug.last_token, drug.first_token - effect.last_token) - 1)::INT AS distance,
       (count(*) FILTER (inside.entity_type = 'DRUG'))::INT AS drugs_in_between,
       (count(*) FILTER (inside.entity_type = 'SE'))::INT AS se_in_between,
       greatest(effect.first_sentence - drug.last_sentence, drug.first_sentence - effect.last_sentence)
           AS sentences_in_between
FROM (FROM entities WHERE entity_type = 'DRUG') drug
JOIN (FROM entities WHERE entity_type = 'SE') effect
  ON drug.row_key = effect.row_key AND (drug.end_pos <= effect.start_pos OR effect.end_pos <= drug.start_pos)
LEFT JOIN entities inside
  ON inside.row_key = drug.row_key AND inside.start_pos >= least(drug.end_pos, effect.end_pos)
 AND inside.end_pos <= greatest(drug.start_pos, effect.start_pos)
GROUP BY ALL
"""


def _layer_sql(source: str, label: str = "NULL") -> str:
    return f"""(
    SELECT coalesce(list(struct_pack(start_pos, end_pos, span_text, label := {label}::VARCHAR) ORDER BY start_pos), [])
    FROM (FROM {source}) spans WHERE spans.row_key = posts.row_key)"""


def _entity_layer_sql(entity_type: str) -> str:
    return _layer_sql(f"entities WHERE entity_type = '{entity_type}'", "entity_type")


MERGE_ANNOTATIONS = f"""{LAYER_CTES}
SELECT row_key, {_layer_sql("tagged", "pos_tag")} AS tokens, {_layer_sql("spaces")} AS spaces,
       {_layer_sql("sentences")} AS sentences, {_layer_sql("splits")} AS splits,
       {_layer_sql("verb_groups")} AS verb_groups, {_layer_sql("noun_chunks")} AS noun_chunks,
       {_entity_layer_sql("DRUG")} AS drugs, {_entity_layer_sql("SE")} AS side_effects, {_entity_layer_sql("REG")} AS regimens,
       {_entity_layer_sql("ALT_THERAPY")} AS alt_therapies, {_entity_layer_sql("ALT_DRUG")} AS alt_drugs
FROM posts
"""

LAYER_SIZES = ", ".join(
    f"(SELECT count(*)::INT FROM {layer} WHERE {layer}.row_key = posts.row_key) AS n_{layer}"
    for layer in ("tokens", "sentences", "verb_groups", "noun_chunks", "entities")
)

ANNOTATE_NEW_POSTS = f"""{LAYER_CTES}
SELECT row_key, {LAYER_SIZES}, 'b2' AS batch_id FROM posts SEMI JOIN ({UNPROCESSED_POST_CELLS}) USING (row_key)
"""
