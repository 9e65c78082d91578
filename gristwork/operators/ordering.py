"""Compute row numbers and running totals without moving a whole table or group into one task.

Rows are range-partitioned into slices of similar size. Each slice computes its values locally, then adds an offset for
the preceding slices from a summary table with one row per group and slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristwork.workspace import checkpoint

_SLICE_KEYS = ["_group", "_slice"]


def _partition_into_slices(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the slices to keep them consistent across both reads.
    sort_keys = [*partition_by, *order_by]
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return checkpoint(
        ordered.withColumns(
            {
                "_group": F.struct(*partition_by) if partition_by else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _sum_preceding_slices(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("_group").orderBy("_slice")) - F.col(
        column
    )


def _group_total(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("_group"))


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    start: int = 0,
    group_size: str | None = None,
    first_values: Mapping[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add consecutive ``bigint`` row numbers within each group as ``output_col``.

    ``group_size`` names a column for the group's row count. ``first_values`` are evaluated on the group's first row
    and added to all its rows. Both come from the same summary, which avoids a join on a potentially skewed key.

    Set ``small_groups`` only if every group fits in one task. Input already partitioned by group is then not shuffled.
    """
    first_values = first_values or {}
    if small_groups:
        ordered_window = Window.partitionBy(*partition_by).orderBy(*order_by)
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        size_cols = {group_size: F.count("*").over(group_window)} if group_size else {}
        first_value_cols = {
            alias: F.first(value).over(group_window)
            for alias, value in first_values.items()
        }
        return df.withColumns(
            size_cols
            | first_value_cols
            | {
                output_col: F.row_number().over(ordered_window).cast("bigint")
                - 1
                + start
            }
        )
    partitioned = _partition_into_slices(df, order_by, partition_by)
    summary = partitioned.groupBy(_SLICE_KEYS).agg(
        F.count("*").alias("_rows"),
        F.min("_place").alias("_first_place"),
        *(
            F.min_by(value, "_place").alias(alias)
            for alias, value in first_values.items()
        ),
    )
    summary = summary.select(
        *_SLICE_KEYS,
        (_sum_preceding_slices("_rows") - F.col("_first_place") + start).alias(
            "_shift"
        ),
        *([_group_total("_rows").alias(group_size)] if group_size else []),
        *(
            F.first(alias)
            .over(Window.partitionBy("_group").orderBy("_slice"))
            .alias(alias)
            for alias in first_values
        ),
    )
    if not partition_by and not first_values:
        # With a single group, the summary has one narrow row per partition and is safe to broadcast.
        summary = F.broadcast(summary)
    numbered = partitioned.join(summary, _SLICE_KEYS).withColumn(
        output_col, F.col("_place") + F.col("_shift")
    )
    return numbered.drop(*_SLICE_KEYS, "_place", "_shift")


def add_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    *,
    before: str,
    total: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows (``before``) and over the whole group (``total``).

    ``value_col`` must not contain nulls.
    """
    partitioned = _partition_into_slices(df, order_by, partition_by)
    summary = partitioned.groupBy(_SLICE_KEYS).agg(F.sum(value_col).alias("_sum"))
    summary = summary.select(
        *_SLICE_KEYS,
        _sum_preceding_slices("_sum").alias("_carry"),
        _group_total("_sum").alias(total),
    )
    running_window = (
        Window.partitionBy(_SLICE_KEYS)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = partitioned.join(summary, _SLICE_KEYS).withColumn(
        before,
        F.col("_carry") + F.sum(value_col).over(running_window) - F.col(value_col),
    )
    return with_totals.drop(*_SLICE_KEYS, "_place", "_carry")


def top_k_per_group(
    df: DataFrame,
    rank_col: str,
    k: int,
    order_by: Sequence[Column],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the per-group limit within each partition before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
