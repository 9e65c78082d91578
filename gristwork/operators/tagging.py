"""Part-of-speech tagging with a lexicon and suffix rules, and phrase chunking over tag sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.spans import (
    case_by_token_type,
    find_spans,
    span_across,
    match_start,
)
from gristwork.operators.lookup import Lookup
from gristwork.operators.segments import (
    SPAN_COLUMNS,
    regroup_tokens,
    explode_tokens,
    token_spans,
)

# Chunk grammars are regexes over one letter per token: determiner, adjective, noun or verb. Uppercase marks a token
# after a line break, which chunks must not cross. The lookbehind avoids rescanning long runs of adjectives.
VERB_GROUP = "[Vv]v*"
NOUN_CHUNK = "(?:(?:[DdJ]|(?<![DdJj])j)j*+n|[Nn])n*"


class Tagger:
    """Tag words from a lexicon ``(form, kind, pos_tag)``, falling back to the longest matching suffix, then to NN.

    Matching is case-insensitive, and a form with several tags gets the lexicographically smallest. Numbers are tagged
    CD and other tokens PUNCT.
    """

    def __init__(self, lexicon: DataFrame):
        forms = lexicon.groupBy("kind", F.lower("form").alias("form")).agg(
            F.min("pos_tag").alias("listed")
        )
        self._words = Lookup(
            forms.filter("kind = 'word'").selectExpr("form AS word", "listed"), "word"
        )
        suffixes = forms.filter("kind = 'suffix'")
        self._lengths = sorted(
            suffixes.agg(F.collect_set(F.length("form"))).first()[0], reverse=True
        )
        # Index suffixes by their trailing characters so that one lookup finds a word's few candidate suffixes.
        suffix_tags = F.map_from_entries(F.collect_list(F.struct("form", "listed")))
        self._suffixes = Lookup(
            suffixes.groupBy(self._ending("form")).agg(suffix_tags.alias("suffixes")),
            "ending",
        )

    def _ending(self, word: Column | str) -> Column:
        return F.right(word, F.lit(min(self._lengths, default=0))).alias("ending")

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Add the lowercased ``word`` and the ``pos_tag`` to rows of ``(row_key, span_text)``."""
        with_word_tags = self._words.join(
            tokens.withColumn("word", F.lower("span_text")), ["row_key"]
        )
        with_suffix_key = with_word_tags.select(
            "*", self._ending(F.when(F.col("listed").isNull(), F.col("word")))
        )
        suffix_tags = (
            F.try_element_at("suffixes", F.right("word", F.lit(length)))
            for length in self._lengths
        )
        word_tag = F.coalesce("listed", *suffix_tags, F.lit("NN"))
        tag = case_by_token_type(F.col("span_text"), word_tag, "CD", "PUNCT")
        return self._suffixes.join(with_suffix_key, ["row_key"]).select(
            *tokens.columns, "word", tag.alias("pos_tag")
        )

    def pos_tags(self, posts: DataFrame) -> DataFrame:
        """Return one row per token with its ``pos_tag``."""
        return self.tag(token_spans(posts)).select(*SPAN_COLUMNS, "pos_tag")

    def chunks(self, posts: DataFrame, grammar: str) -> DataFrame:
        """Return one row per leftmost-longest match of ``grammar``, with its token count."""
        tagged = with_tags(
            regroup_tokens(self.tag(explode_tokens(posts)), tag_entries=tag_entry())
        )
        chunk_structs = F.transform(
            find_spans(F.col("codes"), grammar),
            lambda run: F.struct(
                _chunk_span(run).alias("span"),
                F.length(run["span_text"]).alias("n_tokens"),
            ),
        )
        return (
            tagged.select("row_key", F.inline(chunk_structs))
            .select("row_key", "span.*", "n_tokens")
            .drop("label")
        )


def tag_entry() -> Column:
    """Build the ``(place, pos_tag, letter)`` struct to collect per post from tagged ``explode_tokens`` rows."""
    tag = F.col("pos_tag")
    code = (
        F.when(tag.startswith("NN"), "n")
        .when(tag.startswith("VB") | (tag == "MD"), "v")
        .when(tag == "DT", "d")
        .when(tag == "JJ", "j")
        .otherwise("o")
    )
    return F.struct(
        "place",
        tag,
        F.when(F.col("opens_line"), F.upper(code)).otherwise(code).alias("letter"),
    )


def with_tags(posts: DataFrame) -> DataFrame:
    """Add ``tags`` (one per token) and ``codes`` (the string matched by chunk grammars) from ``tag_entries``."""
    return posts.withColumns(
        {
            "tags": F.col("tag_entries.pos_tag"),
            "codes": F.array_join("tag_entries.letter", ""),
        }
    )


def _chunk_span(run: Column) -> Column:
    return span_across(F.col("token_matches"), match_start(run), run["end_pos"] - 1)


def chunk_layer(grammar: str) -> Column:
    """Return a post's chunk spans as an annotation layer, built from its ``token_matches`` and ``codes``."""
    return F.transform(find_spans(F.col("codes"), grammar), _chunk_span)
