"""Dictionary-based entity matching for posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristwork.functions.arrays import let
from gristwork.functions.spans import TOKEN, span_across
from gristwork.functions.text import find_all
from gristwork.operators.lookup import Lookup
from gristwork.operators.segments import join_by_post, with_token_matches

# Drugs, side effects, regimens, alternative therapies and alternative drugs.
ENTITY_TYPES = ("DRUG", "SE", "REG", "ALT_THERAPY", "ALT_DRUG")


def _entity_name(tokens: Column) -> Column:
    return F.lower(F.array_join(tokens, " "))


class Gazetteer:
    """Matches phrases ``(phrase, entity_type)`` token by token, ignoring case and whitespace.

    Tokens are first joined on each phrase's first word to get the candidate phrase lengths at that position. Only
    those n-grams are built and joined to the phrases, so long or numerous phrases add little overhead.
    """

    def __init__(self, phrases: DataFrame, types: Sequence[str] = ENTITY_TYPES):
        tokenized = phrases.filter(F.col("entity_type").isin(*types)).withColumn(
            "tokens", find_all("phrase", TOKEN)
        )
        entries = tokenized.filter(F.size("tokens") > 0).select(
            "entity_type",
            _entity_name(F.col("tokens")).alias("entity"),
            F.lower(F.get("tokens", 0)).alias("word"),
            F.size("tokens").alias("n_tokens"),
        )
        first_words = entries.groupBy("word").agg(
            F.collect_set("n_tokens").alias("lengths")
        )
        self._openings = Lookup(
            first_words, "word", longest=F.max(F.array_max("lengths"))
        )
        typed = entries.groupBy("entity").agg(
            F.sort_array(F.collect_set("entity_type")).alias("types")
        )
        self._entities = Lookup(
            typed.select(
                "entity", F.posexplode("types").alias("type_no", "entity_type")
            ),
            "entity",
        )
        self.longest = self._openings.measures["longest"] or 1
        self._n_types = len(types)

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Return ``(row_key, entity_type, entity, first_token, last_token)`` for each mention.

        Mentions nested in another mention of the same type are excluded.
        """
        words = posts.select("row_key", find_all("message", TOKEN).alias("words"))
        tokens = words.select(
            "*", F.posexplode_outer("words").alias("first_token", "word")
        ).select(
            "row_key",
            "first_token",
            F.lower("word").alias("word"),
            F.slice("words", F.col("first_token") + 1, self.longest).alias("ahead"),
        )
        candidates = self._openings.join(tokens, ["row_key"], "inner").withColumn(
            "n_tokens", F.explode("lengths")
        )
        ngrams = candidates.filter(F.col("n_tokens") <= F.size("ahead")).select(
            "row_key",
            "first_token",
            (F.col("first_token") + F.col("n_tokens") - 1).alias("last_token"),
            _entity_name(F.slice("ahead", 1, F.col("n_tokens"))).alias("entity"),
        )
        preceding_window = (
            Window.partitionBy("row_key", "entity_type")
            .orderBy("first_token", F.desc("last_token"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_outermost = F.col("last_token") > F.coalesce(
            F.max("last_token").over(preceding_window), F.lit(-1)
        )
        matches = self._entities.join(ngrams, ["row_key"], "inner").drop("type_no")
        return (
            matches.withColumn("is_outermost", is_outermost)
            .filter("is_outermost")
            .drop("is_outermost")
        )

    def mark(self, tokens: DataFrame) -> DataFrame:
        """Add the ``mention`` that starts at each token, if any.

        Expects rows from ``explode_tokens`` with a lowercase ``word`` column. A token may produce several output
        rows, and ``is_first`` flags one of them.
        """
        with_lengths = self._openings.join(tokens, ["row_key"])
        candidates = with_lengths.select(
            *tokens.columns, F.posexplode_outer("lengths").alias("attempt", "n_tokens")
        )
        entity = F.when(
            F.col("n_tokens") <= F.size("ahead"),
            _entity_name(F.slice("ahead", 1, F.col("n_tokens"))),
        )
        matches = self._entities.join(
            candidates.withColumn("entity", entity), ["row_key"]
        )
        mention = F.struct(
            F.col("place").alias("first_token"),
            (-F.col("n_tokens")).alias("shortness"),
            "entity_type",
        )
        is_first = (
            F.coalesce("attempt", F.lit(0)) + F.coalesce("type_no", F.lit(0)) == 0
        )
        mention_cols = F.when(F.col("entity_type").isNotNull(), mention).alias(
            "mention"
        ), is_first.alias("is_first")
        return matches.select(*tokens.columns, *mention_cols)

    def layer(self, mentions_col: Column | str, entity_type: str) -> Column:
        """Build the layer for one entity type from a post's sorted ``mention`` values and its ``token_matches``.

        Nested mentions are dropped. At most ``longest`` squared mentions can lie between a mention and the one
        that contains it, which bounds the lookback.
        """
        lookback = self.longest**2

        def last_token(mention: Column) -> Column:
            return mention["first_token"] - mention["shortness"] - 1

        def drop_nested(mentions: Column) -> Column:
            def is_nested(mention: Column, idx: Column) -> Column:
                preceding = F.slice(
                    mentions,
                    F.greatest(idx - lookback, F.lit(0)) + 1,
                    F.least(idx, F.lit(lookback)),
                )
                return F.exists(
                    preceding, lambda other: last_token(other) >= last_token(mention)
                )

            return F.filter(mentions, lambda mention, idx: ~is_nested(mention, idx))

        outer = let(
            F.filter(
                mentions_col, lambda mention: mention["entity_type"] == entity_type
            ),
            drop_nested,
        )
        return F.transform(
            outer,
            lambda mention: mention_span(
                mention.withField("last_token", last_token(mention))
            ),
        )

    def mentions_by_post(self, posts: DataFrame) -> DataFrame:
        """Return ``(row_key, mentions)`` for posts with at least one mention, with mentions in text order."""
        sorted_mentions = F.sort_array(
            F.collect_list(F.struct("first_token", "last_token", "entity_type"))
        )
        return (
            self.mentions(posts)
            .groupBy("row_key")
            .agg(sorted_mentions.alias("mentions"))
        )

    def entity_spans(self, posts: DataFrame) -> DataFrame:
        """Return one row per mention, with its offsets and original text."""
        matched_posts = with_token_matches(
            join_by_post(posts, self.mentions_by_post(posts), "inner")
        )
        spans = matched_posts.select(
            "row_key", F.inline(F.transform("mentions", mention_span))
        )
        return spans.withColumnRenamed("label", "entity_type")

    def mention_counts(self, posts: DataFrame) -> DataFrame:
        """Count the mentions and distinct posts for each entity."""
        per_post = (
            self.mentions(posts).groupBy("row_key", "entity_type", "entity").count()
        )
        return per_post.groupBy("entity_type", "entity").agg(
            F.sum("count").alias("n_mentions"), F.count("*").alias("n_posts")
        )


def mention_span(mention: Column) -> Column:
    """Convert an element of ``mentions`` to a span using the post's ``token_matches``."""
    return span_across(
        F.col("token_matches"),
        mention["first_token"],
        mention["last_token"],
        mention["entity_type"],
    )
