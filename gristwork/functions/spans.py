"""Column expressions for text spans. Offsets are zero-based code point indices, and ``end_pos`` is exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gristwork.functions.arrays import if_else, let, running_lengths
from gristwork.functions.text import find_all

LAYER_TYPE = "array<struct<start_pos:int,end_pos:int,span_text:string,label:string>>"

_SPACE = r"\p{IsWhite_Space}"
_VISIBLE = r"\P{IsWhite_Space}"
_SPACE_IN_LINE = rf"[{_SPACE}&&[^\n]]"

# A run of letters, a run of digits, or any other single non-whitespace character.
TOKEN = rf"\p{{L}}+|\p{{N}}+|{_VISIBLE}"
SPACES = f"{_SPACE}+"
# A sentence boundary: a run of terminal punctuation, or a run of whitespace containing a newline.
SPLIT = rf"[.!?]+|(?<!{_SPACE}){_SPACE_IN_LINE}*+\n{_SPACE}*"
# The text up to and including the next sentence boundary, without leading or trailing whitespace.
SENTENCE = (
    rf"(?={_VISIBLE})(?:[^.!?{_SPACE}]++|{_SPACE_IN_LINE}++(?={_VISIBLE}))*+[.!?]*"
)

# Patterns for the gap between consecutive matches, used to skip it without retrying the main pattern at each position.
_GAP_PATTERNS = {
    TOKEN: f"{_SPACE}*+",
    SENTENCE: f"{_SPACE}*+",
    SPACES: f"{_VISIBLE}*+",
    SPLIT: rf"(?:[^.!?{_SPACE}]++|{_SPACE_IN_LINE}++(?!\n))*+",
}


def find_spans(text: Column, pattern: str) -> Column:
    """Return all matches as ``array<struct<span_text, end_pos, stride>>``. ``pattern`` must not match an empty string.

    A ``stride`` is the text from the end of the previous match to the end of the current one. Cumulative stride lengths
    give the offsets, and concatenating strides reconstructs the text across matches without another search.
    """
    strides = find_all(text, rf"(?s)\G{_GAP_PATTERNS.get(pattern, '.*?')}(?:{pattern})")
    return let(
        strides,
        lambda parts: F.arrays_zip(
            find_all(text, pattern), running_lengths(parts), parts
        ),
    ).cast("array<struct<span_text:string,end_pos:int,stride:string>>")


def match_start(match: Column) -> Column:
    return match["end_pos"] - F.length(match["span_text"])


def _span(start: Column, end: Column, text: Column, label: Column | None) -> Column:
    label = F.lit(None).cast("string") if label is None else label
    return F.struct(
        start.alias("start_pos"),
        end.alias("end_pos"),
        text.alias("span_text"),
        label.alias("label"),
    )


def match_to_span(match: Column, label: Column | None = None) -> Column:
    """Convert a ``find_spans`` match to a span struct for an annotation layer."""
    return _span(match_start(match), match["end_pos"], match["span_text"], label)


def span_across(
    matches: Column,
    first_index: Column,
    last_index: Column,
    label: Column | None = None,
) -> Column:
    """Merge the matches from ``first_index`` through ``last_index`` into one span, including the text between them."""
    parts = F.transform(
        F.sequence(first_index, last_index),
        lambda index: if_else(
            index == first_index, matches[index]["span_text"], matches[index]["stride"]
        ),
    )
    return _span(
        match_start(matches[first_index]),
        matches[last_index]["end_pos"],
        F.array_join(parts, ""),
        label,
    )


def gap_spans(matches: Column, text: Column) -> Column:
    """Return the spans of ``text`` not covered by ``matches`` as an annotation layer, without rescanning the text."""

    def get_preceding_gap(match: Column) -> Column:
        stride_length = F.length(match["stride"])
        gap_text = F.substring(
            match["stride"], 1, stride_length - F.length(match["span_text"])
        )
        return _span(
            match["end_pos"] - stride_length, match_start(match), gap_text, None
        )

    gaps = F.transform(
        F.filter(matches, lambda match: match["stride"] != match["span_text"]),
        get_preceding_gap,
    )
    last_end = F.coalesce(F.try_element_at(matches, F.lit(-1))["end_pos"], F.lit(0))
    trailing_gap = _span(last_end, F.length(text), F.substr(text, last_end + 1), None)
    return F.when(
        last_end < F.length(text), F.concat(gaps, F.array(trailing_gap))
    ).otherwise(gaps)


def case_by_token_type(
    token: Column, if_word: Column | str, if_number: Column | str, default: Column | str
) -> Column:
    # Fast path: most words start with a-z, and a range comparison is cheaper than a regex.
    is_word = token.between("a", "zz") | token.rlike(r"^\p{L}")
    return (
        F.when(is_word, if_word)
        .when(token.rlike(r"^\p{N}"), if_number)
        .otherwise(default)
    )


def layer_to_json(layer: Column | str) -> Column:
    return F.to_json(layer, {"ignoreNullFields": "true"})


def layer_from_json(text: Column | str) -> Column:
    return F.from_json(text, LAYER_TYPE)
