"""Parse wide-column row dumps ``(row_key, row_json)``, stored as newline-delimited JSON with one object per cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.parsing import json_strings, parse_integer
from gristwork.operators.cells import NO_MESSAGE
from gristwork.operators.tabular import with_column_computed_once
from gristwork.workspace import spread

# The string fields of a serialized cell.
REQUIRED_FIELDS = ("row", "qualifier", "value")
OPTIONAL_FIELDS = ("columnFamily", "timestamp")

_PEEK_ROWS = 100


def _line_error_message(cell: Column, place: Column) -> Column:
    error = F.when(cell.isNull(), "is not a JSON object")
    for name in REQUIRED_FIELDS:
        error = error.when(cell[name].isNull(), f"has no string field {name}")
    return F.concat(F.lit("line "), (place + 1).cast("string"), F.lit(" "), error)


def validate_dumps(dumps: DataFrame) -> DataFrame:
    """Deduplicate and parse dumps into ``(dump_key, row_json, cells, reason)``. Any invalid line sets ``reason``."""
    deduplicated = spread(
        dumps.dropDuplicates(["row_key"]), "row_key"
    ).withColumnRenamed("row_key", "dump_key")
    cells = F.transform(
        F.split("row_json", "\n"),
        lambda line: json_strings(line, REQUIRED_FIELDS + OPTIONAL_FIELDS),
    )
    first_error = F.get(F.array_compact(F.transform("cells", _line_error_message)), 0)
    reason = F.when(F.col("row_json").isNull(), "the dump is null").otherwise(
        first_error
    )
    return with_column_computed_once(deduplicated, "cells", cells).withColumn(
        "reason", reason
    )


def invalid_dumps(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).select(
        "dump_key", "reason", "row_json"
    )


def explode_dump_cells(validated: DataFrame) -> DataFrame:
    """Explode each valid dump into one row per line, using the cell schema."""
    lines = validated.filter(F.col("reason").isNull()).select(
        "dump_key", F.posexplode("cells").alias("place", "cell")
    )
    return lines.select(
        "dump_key",
        (F.col("place") + 1).alias("cell_no"),
        F.col("cell.row").alias("row_key"),
        F.col("cell.columnFamily").alias("family"),
        F.col("cell.qualifier").alias("qualifier"),
        parse_integer(F.col("cell.timestamp"), "[0-9]{1,18}").alias("ts"),
        F.col("cell.value").alias("cell_value"),
    )


def first_valid_dump(dumps: DataFrame) -> DataFrame:
    """Return the valid dump with the smallest key. The full table is parsed only if its first dumps are all invalid."""

    def find_first_valid(candidates: DataFrame) -> DataFrame:
        return (
            validate_dumps(candidates)
            .filter(F.col("reason").isNull())
            .orderBy("dump_key")
            .limit(1)
        )

    peek_result = find_first_valid(dumps.orderBy("row_key").limit(_PEEK_ROWS))
    return find_first_valid(dumps) if peek_result.isEmpty() else peek_result


def with_first_row_key(dumps: DataFrame) -> DataFrame:
    """Add ``first_row``, the first line's row key, or null if it is missing or empty. Later lines are not parsed."""
    first_line = F.substring_index("row_json", "\n", 1)
    parsed = with_column_computed_once(
        dumps, "first_row", json_strings(first_line, ["row"])["row"]
    )
    return parsed.withColumn("first_row", F.nullif("first_row", F.lit("")))


def with_pending_message(validated: DataFrame) -> DataFrame:
    """Add ``row_key`` and the ``message`` pending clustering, which is null for invalid, flagged or empty dumps."""
    messages = F.filter("cells", lambda cell: cell["qualifier"] == "message")
    message = F.coalesce(
        F.try_element_at(messages, F.lit(-1))["value"], F.lit(NO_MESSAGE)
    )
    row_key = F.try_element_at("cells", F.lit(-1))["row"]
    is_flagged = F.array_contains(F.col("cells.qualifier"), "flag")
    is_pending = (
        F.col("reason").isNull() & ~is_flagged & (row_key != "") & (message != "")
    )
    return validated.withColumns(
        {"row_key": row_key, "message": F.when(is_pending, message)}
    )
