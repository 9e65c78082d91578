"""Linguistic and entity annotation of the current messages in ``post_cells``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.jobs import annotation as jobs
from gristwork.operators import segments
from gristwork.operators.cells import CELL_KEY, current_messages
from gristwork.operators.entities import Gazetteer
from gristwork.operators.layers import layer_sizes, span_count
from gristwork.operators.mention_pairs import build_drug_effect_pairs
from gristwork.operators.own_model import FORUM_MARKUP_LAYERS, load_forum_markup
from gristwork.operators.tagging import NOUN_CHUNK, VERB_GROUP, Tagger
from gristwork.plans.inputs import (
    load_annotator,
    messages,
    open_post_table,
    copy_post_table,
)
from gristwork.sources.tables import read_table
from gristwork.workspace import scratch_path


def _extract_chunks(spark: SparkSession, data_dir: str, grammar: str) -> DataFrame:
    posts = current_messages(read_table(spark, data_dir, "post_cells"))
    return Tagger(read_table(spark, data_dir, "tag_lexicon")).chunks(posts, grammar)


def token_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word, number and punctuation tokens of every post."""
    return segments.token_spans(messages(spark, data_dir))


def space_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitespace spans of every post."""
    return segments.space_spans(messages(spark, data_dir))


def sentence_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the punctuation and line breaks that end sentences."""
    return segments.sentence_splits(messages(spark, data_dir))


def sentence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences of every post."""
    return segments.sentence_spans(messages(spark, data_dir))


def pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its part-of-speech tag."""
    return Tagger(read_table(spark, data_dir, "tag_lexicon")).pos_tags(
        messages(spark, data_dir)
    )


def verb_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spans of consecutive modals and verbs within a line."""
    return _extract_chunks(spark, data_dir, VERB_GROUP)


def noun_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base noun phrases: an optional determiner, any adjectives and at least one noun, within a line."""
    return _extract_chunks(spark, data_dir, NOUN_CHUNK)


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions of drugs, side effects, regimens, alternative therapies and alternative drugs."""
    return Gazetteer(read_table(spark, data_dir, "entity_phrases")).entity_spans(
        messages(spark, data_dir)
    )


def entity_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions and distinct posts for each entity."""
    return Gazetteer(read_table(spark, data_dir, "entity_phrases")).mention_counts(
        messages(spark, data_dir)
    )


def drug_effect_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's drug and side-effect pairs, with the four features used by the relation classifier."""
    return build_drug_effect_pairs(
        messages(spark, data_dir), read_table(spark, data_dir, "entity_phrases")
    )


def merge_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record of eleven annotation layers per post, after a round trip through JSON storage."""
    return jobs.export_layers(
        open_post_table(spark, data_dir),
        scratch_path(spark, "layers"),
        load_annotator(spark, data_dir),
    )


def annotate_posts(spark: SparkSession, data_dir: str, batch: str = "b1") -> DataFrame:
    """Write sixteen annotation cells per post to a new table and return them."""
    output_path = scratch_path(spark, "annotations")
    written = jobs.annotate_table(
        open_post_table(spark, data_dir),
        output_path,
        load_annotator(spark, data_dir),
        batch,
    )
    flag_value = F.when(F.col("family") == "f", F.col("cell_value"))
    return written.select(
        *CELL_KEY,
        "cell_value",
        span_count().alias("n_spans"),
        flag_value.alias("flag_value"),
        "batch_id"
    )


def annotate_new_posts(
    spark: SparkSession, data_dir: str, batch: str = "b2"
) -> DataFrame:
    """Annotate unprocessed posts in place in a copy of the table, and return the sizes of the written layers."""
    table = copy_post_table(spark, data_dir)
    written = jobs.annotate_table(
        table, table.path, load_annotator(spark, data_dir), batch, reprocess=False
    )
    return layer_sizes(written, "batch_id")


def annotate_with_own_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer cells from a custom model, using the bundled one for links, mentions, hashtags and doses."""
    output_path = scratch_path(spark, "annotations")
    written = jobs.annotate_with_model(
        open_post_table(spark, data_dir),
        output_path,
        load_forum_markup,
        FORUM_MARKUP_LAYERS,
    )
    return written.select(*CELL_KEY, "cell_value", span_count().alias("n_spans"))
