"""Segment posts ``(row_key, message)`` into tokens, whitespace and sentences, one row per span."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.spans import (
    SENTENCE,
    SPACES,
    SPLIT,
    TOKEN,
    case_by_token_type,
    find_spans,
    match_start,
)
from gristwork.limits import TEXT_BYTES
from gristwork.workspace import round_up_to_core_multiple, checkpoint_with_metrics

SPAN_COLUMNS = ("row_key", "start_pos", "end_pos", "span_text")


def _extract_spans(posts: DataFrame, pattern: str) -> DataFrame:
    matches = posts.select(
        "row_key",
        F.posexplode(find_spans(F.col("message"), pattern)).alias("place", "match"),
    )
    return matches.select(
        "row_key",
        match_start(F.col("match")).alias("start_pos"),
        "match.end_pos",
        "match.span_text",
        "place",
    )


def token_spans(posts: DataFrame) -> DataFrame:
    """Return token spans with ``kind`` word, number or other. Tokens and whitespace together cover the message."""
    kind = case_by_token_type(F.col("span_text"), "word", "number", "other")
    return _extract_spans(posts, TOKEN).select(*SPAN_COLUMNS, kind.alias("kind"))


def space_spans(posts: DataFrame) -> DataFrame:
    return _extract_spans(posts, SPACES).select(*SPAN_COLUMNS)


def sentence_splits(posts: DataFrame) -> DataFrame:
    """Return sentence delimiter spans with ``kind`` mark or newline."""
    kind = F.when(F.col("span_text").contains("\n"), "newline").otherwise("mark")
    return _extract_spans(posts, SPLIT).select(*SPAN_COLUMNS, kind.alias("kind"))


def sentence_spans(posts: DataFrame) -> DataFrame:
    """Return sentence spans, including terminal punctuation, numbered from 0 within each post."""
    return _extract_spans(posts, SENTENCE).withColumnRenamed("place", "sentence_no")


def with_token_matches(posts: DataFrame) -> DataFrame:
    """Add ``token_matches``, an array of the post's tokens and their offsets, indexed by token position."""
    return posts.withColumn("token_matches", find_spans(F.col("message"), TOKEN))


def _repartition_posts(posts: DataFrame) -> DataFrame:
    """Repartition posts by key so that each task can regroup its tokens in memory.

    Regrouping sorts all token rows in a task. Spark sizes partitions by the much smaller input text, so the sort would
    otherwise spill.
    """
    if posts.isStreaming:
        return posts
    checkpointed, metrics = checkpoint_with_metrics(
        posts, n_bytes=F.sum(F.octet_length(F.concat_ws("", "row_key", "message")))
    )
    spark = posts.sparkSession
    return checkpointed.repartition(
        round_up_to_core_multiple(
            spark, (metrics["n_bytes"] or 0) / TEXT_BYTES.of(spark)
        ),
        "row_key",
    )


def explode_tokens(posts: DataFrame, n_lookahead: int = 0) -> DataFrame:
    """Tokenize each post once and emit one row per token, for lookups and ``regroup_tokens``.

    A post without tokens still yields one row. ``ahead`` holds ``n_lookahead`` tokens starting at the current one.
    Each post's first row carries the full ``post`` with its ``token_matches``, which avoids a join and a second scan.
    """
    partitioned = _repartition_posts(posts).fillna({"message": ""})
    tokenized = with_token_matches(partitioned).withColumn(
        "words", F.col("token_matches.span_text")
    )
    post = F.struct(*tokenized.drop("row_key", "words").columns)
    return tokenized.select(
        "*", F.posexplode_outer("token_matches").alias("place", "token")
    ).select(
        "row_key",
        "place",
        "token.span_text",
        F.col("token.stride").contains("\n").alias("opens_line"),
        F.slice("words", F.col("place") + 1, n_lookahead).alias("ahead"),
        F.when(F.coalesce("place", F.lit(0)) == 0, post).alias("post"),
    )


def regroup_tokens(tokens: DataFrame, **entries: Column) -> DataFrame:
    """Group ``explode_tokens`` rows back into posts, collecting each entry's non-null values into a sorted array."""
    agg_exprs = (
        F.sort_array(F.collect_list(entry)).alias(name)
        for name, entry in entries.items()
    )
    grouped = tokens.groupBy("row_key").agg(
        F.collect_list("post")[0].alias("post"), *agg_exprs
    )
    return grouped.select("row_key", "post.*", *entries)


def join_by_post(posts: DataFrame, derived: DataFrame, how: str) -> DataFrame:
    """Join derived rows back to their posts on ``row_key``.

    Both sides grow with the table and are still partitioned by post, so a sort-merge join needs no shuffle. The hint
    keeps Spark from broadcasting a side whose size it underestimates after an explode.
    """
    return posts.join(derived.hint("merge"), "row_key", how)
