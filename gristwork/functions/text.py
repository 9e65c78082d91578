"""Tokenizers for social media text and term vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns for social media text, in order of precedence. Repeated groups use possessive quantifiers to keep
# the JVM regex engine from recursing on very long tokens.
SOCIAL_TOKEN = "|".join(
    (
        r"https?://[^ \t\r\n]+",
        r"[@#][\p{L}\p{N}_]+",
        r"\p{N}++(?:[.,:/]\p{N}++)++",
        r"[\p{L}\p{N}_]++(?:['-][\p{L}\p{N}_]++)*+",
        r"[^ \t\r\n]",
    )
)
TERM = r"[\p{L}\p{N}_]{2,}"


def find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def social_tokens(text: Column | str) -> Column:
    """Tokenize text, preserving case and keeping URLs, mentions, hashtags, numbers and contractions intact."""
    return find_all(text, SOCIAL_TOKEN)


def is_word(token: Column) -> Column:
    return token.rlike(r"[\p{L}\p{N}]")


def words(text: Column | str) -> Column:
    """Return the ``social_tokens`` that contain a letter or digit, in their original order."""
    return F.filter(social_tokens(text), is_word)


def terms(text: Column | str) -> Column:
    """Extract lowercased terms of two or more letters, digits or underscores."""
    return find_all(F.lower(text), TERM)
