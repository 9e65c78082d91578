"""Readers for text and CSV files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from gristwork.functions.parsing import null_if_missing, parse_as
from gristwork.operators.ordering import add_row_numbers
from gristwork.operators.tabular import require_columns
from gristwork.sources.tables import create_small_df
from gristwork.workspace import checkpoint_to_parquet

_TYPES = (LongType(), DoubleType(), StringType())
_CORRUPT_RECORD_COLUMN = "_malformed_record"


class CsvTable(NamedTuple):
    """Result of a CSV read: typed ``records``, and ``rejected`` rows as ``(file_id, reason, record)``."""

    records: DataFrame
    rejected: DataFrame


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the ``file_id`` of every file that ``read_lines`` opens, including empty files."""
    uris = spark.read.text(path).inputFiles()
    return create_small_df(
        spark, ((uri.replace(":///", ":/", 1),) for uri in uris), "file_id string"
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(file_id, byte_pos, line_text)`` rows, including blank lines.

    ``file_id`` is the file path, and ``byte_pos`` identifies and orders lines within a file. Offsets are computed
    from the start of each input split, so tasks do not depend on earlier splits. After the first split,
    ``byte_pos`` can therefore underestimate the true offset, by less than one line.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        "value",
    )
    split_window = Window.partitionBy("file_id", "split_start").orderBy("read_order")
    cumulative_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    line_bytes = F.octet_length("value") + 1
    # Every split after the first skips at least the line feed that ends the previous split's last line.
    start_offset = F.col("split_start") + (F.col("split_start") > 0).cast("int")
    return lines.select(
        "file_id",
        (start_offset + F.sum(line_bytes).over(cumulative_window) - line_bytes).alias(
            "byte_pos"
        ),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per line as ``(line_pos, line_text)``. Multiple files are concatenated in path order."""
    lines = read_lines(spark, path)
    if len(lines.inputFiles()) > 1:
        return add_row_numbers(lines, "line_pos", ["file_id", "byte_pos"]).select(
            "line_pos", "line_text"
        )
    return lines.select(F.col("byte_pos").alias("line_pos"), "line_text")


def _has_multiline_records(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any line has unbalanced quotes. The scan runs in parallel, even for a single large file."""
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def _narrowest_type_index(value: Column) -> Column:
    return F.coalesce(
        *(
            F.when(parse_as(value, dtype).isNotNull(), index)
            for index, dtype in enumerate(_TYPES)
        )
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    numbers: Sequence[str] = (),
) -> CsvTable:
    """Read CSV files with a header, treating markers such as ``NA`` as null.

    Without a schema, columns in ``numbers`` are ``double``. The rest are inferred as ``bigint`` or ``double`` if all
    non-null values parse as that type, and ``string`` otherwise. Records with the wrong field count or a value that
    does not parse as its declared type are rejected. Raises an error if a declared column is missing from the files.

    Large files are split across tasks unless any quoted field contains a line break. In that case, each file is
    parsed once by a single task.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": _has_multiline_records(spark, path),
    }
    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, columnPruning=False
    )
    header = reader.csv(path)
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    require_columns(header, [*types, *numbers])
    aliases = {name: f"field_{index}" for index, name in enumerate(header.columns)}
    parsed = reader.schema(
        StructType(list(header.schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    ).csv(path)
    raw = checkpoint_to_parquet(
        parsed.select("*", F.input_file_name()).toDF(
            *aliases.values(), "malformed", "file_id"
        )
    )

    values = {name: null_if_missing(F.col(alias)) for name, alias in aliases.items()}
    if aliases and not schema:
        type_indices = (
            raw.filter("malformed IS NULL")
            .agg(*(F.max(_narrowest_type_index(value)) for value in values.values()))
            .first()
        )
        types = {
            name: _TYPES[-1 if index is None else index]
            for name, index in zip(values, type_indices)
        }
    types |= dict.fromkeys(numbers, DoubleType())
    typed_cols = {name: parse_as(values[name], dtype) for name, dtype in types.items()}
    declared_cols = types if schema else numbers
    reason = F.coalesce(
        F.when(
            F.col("malformed").isNotNull(), f"not a record of {len(aliases)} fields"
        ),
        *(
            F.when(
                values[name].isNotNull() & typed_cols[name].isNull(),
                f"unreadable {name}",
            )
            for name in declared_cols
        ),
    )
    record = F.coalesce(
        "malformed", F.to_csv(F.struct(*aliases.values()), {"escape": '"'})
    )
    return CsvTable(
        raw.filter(reason.isNull()).select(
            *(value.alias(name) for name, value in typed_cols.items())
        ),
        raw.filter(reason.isNotNull()).select(
            "file_id", reason.alias("reason"), record.alias("record")
        ),
    )
