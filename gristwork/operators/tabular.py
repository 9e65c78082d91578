"""Selecting, grouping and reshaping flat tables.

Where a function takes ``measures`` as a mapping, it maps each output label to the column that holds its values.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.names import quoted
from gristwork.operators.ordering import add_row_numbers, add_running_total


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns. An unknown name is an error, where ``DataFrame.drop`` would let a typo pass."""
    require_columns(df, names)
    return df.drop(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep columns, reporting all unknown names at once."""
    require_columns(df, names)
    return df.select(*map(quoted, names))


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row. Filters on a plain column would each get a copy of ``value``."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, as separate tests that can be pushed down to the scan."""
    floating = {name for name, kind in df.dtypes if kind in ("float", "double")}
    tests = [f"{quoted(name)} IS NOT NULL" for name in subset or df.columns]
    tests += [
        f"NOT isnan({quoted(name)})"
        for name in subset or df.columns
        if name in floating
    ]
    return df.filter(" AND ".join(tests))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep the rows that meet every ``column = value`` test."""
    return reduce(
        DataFrame.where,
        (F.col(name) == value for name, value in conditions.items()),
        df,
    )


def key_prefix_lookup(df: DataFrame, prefix: Mapping[str, object]) -> DataFrame:
    """Slice a keyed table by its leading keys and drop them. An unknown key gives no rows."""
    return filter_equals(df, prefix).drop(*prefix)


def join_on_unique_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Put the columns of two tables side by side, matched by a unique key instead of by row position."""
    clashes = sorted(set(left.columns) & set(right.columns) - {key})
    if clashes:
        raise ValueError(f"columns on both sides: {', '.join(clashes)}")
    return left.join(right, key)


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    measures: Iterable[str],
    count_as: str | None = None,
) -> DataFrame:
    counted = [F.count("*").alias(count_as)] if count_as else []
    return df.groupBy(*keys).agg(
        *counted, *(F.sum(quoted(name)).alias(name) for name in measures)
    )


def get_first_occurrences(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The distinct values of ``keys``, each with the smallest ``order`` at which it occurs."""
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def number_distinct_values(
    df: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """The distinct values of ``keys``, numbered from 1 in ``name`` by first appearance."""
    return add_row_numbers(
        get_first_occurrences(df, keys, order), name, [order, *keys], start=1
    )


def group_to_list(
    df: DataFrame, key: str, value: str, order: str, name: str
) -> DataFrame:
    """Each key's first ``order`` and its distinct values as an array, in order of first appearance.

    Only distinct values reach the array. ``dependent_options`` gives the same as rows, for lists too long for one.
    """
    pairs = get_first_occurrences(df, [key, value], order)
    listed = F.sort_array(F.collect_list(F.struct(order, value)))[value]
    return pairs.groupBy(key).agg(F.min(order).alias(order), listed.alias(name))


def dependent_options(df: DataFrame, parent: str, child: str, order: str) -> DataFrame:
    """The child values that each parent value allows, numbered by first appearance; the first is the default."""
    options = add_row_numbers(
        get_first_occurrences(df, [parent, child], order),
        "option_no",
        [order, child],
        [parent],
        start=1,
    )
    return options.withColumns(
        {
            "option_no": F.col("option_no").cast("int"),
            "is_default": F.col("option_no") == 1,
        }
    )


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Mapping[str, str],
    label: str,
    value: str,
) -> DataFrame:
    """One row per input row and measure; zeros stay."""
    places = df.select(
        *ids, F.posexplode(F.array(*measures.values())).alias("_place", value)
    )
    return places.select(
        *ids, F.lit(list(measures))[F.col("_place")].alias(label), value
    )


def unpivot_with_shares(
    df: DataFrame,
    ids: Sequence[str],
    measures: Mapping[str, str],
    label: str,
    value: str,
) -> DataFrame:
    """``unpivot_measures`` plus each value's ``share`` of its row's total, null if that is zero."""
    totalled = df.withColumn("_total", reduce(add, map(F.col, measures.values())))
    long = unpivot_measures(totalled, [*ids, "_total"], measures, label, value)
    return long.withColumn("share", F.try_divide(value, "_total")).drop("_total")


def stack_segments(
    segments: DataFrame, bar: Sequence[str], series: str, weight: str
) -> DataFrame:
    """Place the segments of a stacked bar chart: ``stack_start`` within the bar by ``series``, and ``bar_total``."""
    return add_running_total(
        segments, weight, [series], bar, before="stack_start", total="bar_total"
    )


def wide_value_histogram(
    df: DataFrame, series: Sequence[str], measures: Iterable[str], bin_width: int
) -> DataFrame:
    """Count, as ``n``, the values of many columns per series and ``bin_start``. Empty bins give no row."""
    values = df.select(*series, F.explode(F.array(*measures)).alias("_value"))
    bin_start = F.col("_value") - F.pmod("_value", F.lit(bin_width))
    return values.groupBy(*series, bin_start.alias("bin_start")).agg(
        F.count("*").alias("n")
    )


def correlations(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Pearson correlation of every two measures per group: ``(*keys, label_a, label_b, n, correlation)``.

    It is null where either measure is constant. Each row of the covariance matrix is one aggregate that is summed
    within tasks, so the shuffle carries one row per task, group and measure.
    """
    columns = list(measures.values())
    by_measure = df.select(
        *keys, *columns, F.posexplode(F.array(*columns)).alias("_place", "_x")
    )
    covariances = F.array(*(F.covar_pop("_x", name) for name in columns))
    rows = by_measure.groupBy(*keys, "_place").agg(
        F.count("*").alias("n"),
        F.when(F.min("_x") < F.max("_x"), covariances).alias("_row"),
    )
    matrices = rows.groupBy(*keys, "n").agg(
        F.sort_array(F.collect_list(F.struct("_place", "_row")))["_row"].alias("cov")
    )
    places = ", ".join(f"({a}, {b})" for a, b in combinations(range(len(measures)), 2))
    pairs = matrices.withColumn("labels", F.lit(list(measures))).selectExpr(
        "*", f"inline(array({places})) AS (a, b)"
    )
    pearson = "try_divide(cov[a][b], sqrt(cov[a][a] * cov[b][b])) AS correlation"
    return pairs.selectExpr(
        *keys, "labels[a] AS label_a", "labels[b] AS label_b", "n", pearson
    )
