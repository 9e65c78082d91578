"""Query wide-column data stored as one row per cell version: ``(row_key, family, qualifier, ts, cell_value)``.

A cell's current version has the latest ``ts``. Ties go to the greatest value, and nulls sort lowest. Versions are
resolved with map-side partial aggregation, so even a row with millions of cells or versions shuffles little data.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.parsing import parse_integer
from gristwork.operators.lookup import Lookup

CELL_KEY = ("row_key", "family", "qualifier")

# Cells read by jobs, in family:qualifier format.
MESSAGE = "p:message"
PROCESSED = "f:is_processed"

# Placeholder text for pending posts that have no message.
NO_MESSAGE = "{}"


def is_cell(column: str) -> Column:
    family, qualifier = column.split(":", 1)
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def current_value(column: str) -> Column:
    """Aggregate a row's versions to the current value of ``family:qualifier``, or null if the cell is absent."""
    return F.max(F.when(is_cell(column), F.struct("ts", "cell_value")))["cell_value"]


def is_flagged() -> Column:
    """Aggregate a row's versions to check for a ``flag`` qualifier in any family, regardless of its value."""
    return F.bool_or(F.col("qualifier") == "flag")


def current_cells(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the current version of each cell. ``extra_keys`` are additional grouping columns, such as the table."""
    keys = [*extra_keys, *CELL_KEY]
    passthrough_cols = [
        name for name in versions.columns if name not in (*keys, "ts", "cell_value")
    ]
    # This aggregation is sort-based and row keys often share long prefixes. A leading hash short-circuits comparisons.
    latest = versions.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max(F.struct("ts", "cell_value", *passthrough_cols)).alias("newest")
    )
    return latest.select(*keys, "newest.*")


def _current_values(versions: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the current values of ``columns`` for rows that have any of them. Other cells are not read or sorted."""
    filtered = versions.filter(reduce(or_, map(is_cell, columns.values())))
    return filtered.groupBy("row_key").agg(
        *(current_value(column).alias(name) for name, column in columns.items())
    )


def _join_on_row_key(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Left join using sort-merge, since both sides are already partitioned by ``row_key`` and grow with the table."""
    return rows.join(values.hint("merge"), "row_key", "left")


def project_cells(versions: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per row key, with the current value of each given ``family:qualifier``, or null if absent."""
    return _join_on_row_key(row_keys(versions), _current_values(versions, columns))


def current_messages(versions: DataFrame) -> DataFrame:
    """Return ``(row_key, message)`` for posts that have a message. Only message cells are read."""
    messages = _current_values(versions, {"message": MESSAGE})
    return messages.filter(F.col("row_key").isNotNull() & F.col("message").isNotNull())


def _flag_status_by_row(versions: DataFrame) -> DataFrame:
    return versions.groupBy("row_key").agg(is_flagged().alias("flagged"))


def post_states(versions: DataFrame) -> DataFrame:
    """Return each post's ``message`` and whether it is ``flagged`` by clustering and ``processed`` by annotation."""
    posts = _join_on_row_key(
        _flag_status_by_row(versions),
        _current_values(versions, {"message": MESSAGE, "mark": PROCESSED}),
    )
    return posts.select(
        "row_key",
        "message",
        "flagged",
        F.col("mark").eqNullSafe("1").alias("processed"),
    )


def count_backlog(versions: DataFrame) -> DataFrame:
    """Count posts grouped by ``has_message``, ``flagged`` and ``processed``."""
    # Only emptiness matters here, so replace message text with a placeholder to avoid sorting and shuffling it.
    value = F.col("cell_value")
    posts = post_states(
        versions.withColumn(
            "cell_value", F.when(is_cell(MESSAGE) & (value != ""), "x").otherwise(value)
        )
    )
    has_message = F.col("message").eqNullSafe("x").alias("has_message")
    return posts.groupBy(has_message, "flagged", "processed").agg(
        F.count("*").alias("n_posts")
    )


def pending_messages(
    versions: DataFrame, missing: str | None = NO_MESSAGE
) -> DataFrame:
    """Return unflagged posts with the text to embed for clustering, excluding those whose text is null or empty.

    The ``message`` qualifier is read from any family, and the greatest family name takes precedence. Posts without a
    message cell default to ``missing``.
    """
    keyed = versions.filter(F.col("row_key") != "")
    messages = keyed.filter(F.col("qualifier") == "message").groupBy("row_key")
    selected_messages = messages.agg(
        F.max(F.struct("family", "ts", "cell_value")).alias("chosen")
    )
    text = F.when(F.col("chosen").isNull(), F.lit(missing)).otherwise(
        F.col("chosen.cell_value")
    )
    posts = _join_on_row_key(
        _flag_status_by_row(keyed).filter(~F.col("flagged")), selected_messages
    )
    return posts.select("row_key", text.alias("message")).filter(F.col("message") != "")


def unprocessed_cells(versions: DataFrame) -> DataFrame:
    """The current cells of every row whose ``f:is_processed`` is not exactly ``1``."""
    statuses = _current_values(versions, {"mark": PROCESSED})
    processed = Lookup(statuses.filter(F.col("mark") == "1"), "row_key")
    joined = processed.join(versions, ["family", "qualifier", "ts"])
    return current_cells(joined.filter(F.col("mark").isNull()).drop("mark"))


def typed_posts(versions: DataFrame) -> DataFrame:
    """Flatten each post into one typed row. ``n_bad`` counts its non-null numeric cells that fail to parse."""
    raw_posts = project_cells(
        versions,
        {
            name: f"p:{name}"
            for name in ("author", "title", "thread", "views", "message")
        },
    )
    posts = raw_posts.withColumns(
        {
            "thread_id": parse_integer(F.col("thread")),
            "view_count": parse_integer(F.col("views")),
        }
    )

    def flag_parse_error(raw_col: str, parsed_col: str) -> Column:
        return (F.col(raw_col).isNotNull() & F.col(parsed_col).isNull()).cast("int")

    return posts.select(
        "row_key",
        "author",
        "title",
        "thread_id",
        F.col("view_count").alias("views"),
        F.octet_length("message").alias("message_bytes"),
        (
            flag_parse_error("thread", "thread_id")
            + flag_parse_error("views", "view_count")
        ).alias("n_bad"),
    )


def qualifier_inventory(versions: DataFrame) -> DataFrame:
    """Return the row count, version count and timestamp range of each ``family:qualifier`` in use."""
    cells = versions.groupBy(*CELL_KEY).agg(
        F.count_distinct("ts").alias("n_versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return cells.groupBy("family", "qualifier").agg(
        F.count("*").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def compaction_savings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report, per family, the rows and value bytes that compaction retained or dropped as duplicate or superseded."""
    n_bytes = F.coalesce(F.octet_length("cell_value"), F.lit(0))
    distinct_by_family = (
        before.groupBy(*CELL_KEY, "ts", "cell_value").count().groupBy("family")
    )
    before_stats = distinct_by_family.agg(
        F.sum("count"), F.count("*"), F.sum(F.col("count") * n_bytes)
    )
    after_stats = after.groupBy("family").agg(
        F.count("*").alias("rows_kept"), F.sum(n_bytes).alias("bytes_kept")
    )
    return (
        before_stats.toDF("family", "rows_before", "n_distinct", "bytes_before")
        .join(after_stats, "family")
        .selectExpr(
            "family",
            "rows_before",
            "rows_kept",
            "rows_before - n_distinct AS n_repeats",
            "n_distinct - rows_kept AS n_superseded",
            "bytes_kept",
            "bytes_before - bytes_kept AS bytes_dropped",
        )
    )


def row_keys(versions: DataFrame) -> DataFrame:
    return versions.select("row_key").distinct()


def first_rows(versions: DataFrame, n_rows: int = 1) -> DataFrame:
    """Preview a table by returning the current cells of its first ``n_rows`` rows in key order."""
    last_key = (
        row_keys(versions)
        .orderBy("row_key")
        .limit(n_rows)
        .agg(F.max("row_key"))
        .first()[0]
    )
    return current_cells(versions.filter(F.col("row_key") <= F.lit(last_key)))


def to_cells(
    df: DataFrame, values: Mapping[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Unpivot each row into one cell per ``family:qualifier`` in ``values``. Cells from the same row stay adjacent."""

    def build_cell(column: str, value: Column) -> Column:
        family, qualifier = column.split(":", 1)
        return F.struct(
            F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"),
            value.cast("string").alias("cell_value"),
        )

    return df.select(
        "row_key",
        F.inline(
            F.array(*(build_cell(column, value) for column, value in values.items()))
        ),
        *passthrough_cols,
    )


def validate_puts(puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cell writes into valid and rejected rows. Rejected rows are deduplicated and include a ``reason``."""
    required_cols = ("target_table", *CELL_KEY)
    reason = F.coalesce(
        *(
            F.when(F.coalesce(name, F.lit("")) == "", f"{name} is missing")
            for name in required_cols
        )
    )
    valid_puts = reduce(
        DataFrame.where, (F.col(name) != "" for name in required_cols), puts
    )
    return (
        valid_puts,
        puts.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .distinct(),
    )
