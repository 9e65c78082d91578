"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_ARRAY_LENGTH = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it repeatedly or inside array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def if_else(condition: Column, if_true: Column, if_false: Column) -> Column:
    """Build a SQL ``if`` expression, which is much cheaper than ``when`` in array lambdas (these are interpreted)."""
    return F.call_function("if", condition, if_true, if_false)


def running_lengths(texts: Column) -> Column:
    """Return the cumulative lengths of an array of non-empty strings, in time linear in their total length.

    ``aggregate`` copies its accumulator at every step, so it is only used for short arrays. For longer arrays, each
    string is expanded to the sequence ``length, ..., 1``, and the cumulative lengths are the positions of the 1s in
    the flattened result.
    """
    prefix_sums = F.aggregate(
        texts,
        F.array(F.lit(0)),
        lambda acc, text: F.concat(
            acc, F.array(F.element_at(acc, -1) + F.length(text))
        ),
    )
    chars_remaining = F.flatten(
        F.transform(texts, lambda text: F.sequence(F.length(text), F.lit(1), F.lit(-1)))
    )
    end_offsets = F.transform(
        chars_remaining,
        lambda remaining, index: if_else(remaining == 1, index + 1, F.lit(0)),
    )
    return F.array_remove(
        F.when(F.size(texts) <= _SHORT_ARRAY_LENGTH, prefix_sums).otherwise(
            end_offsets
        ),
        0,
    )
