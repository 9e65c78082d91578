"""Schemas and readers for the input tables in a dataset directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CELL_SCHEMA = (
    "row_key string, family string, qualifier string, ts bigint, cell_value string"
)
LINE_SCHEMA = "file_id bigint, byte_pos bigint, line_text string"

SCHEMAS = {
    "post_cells": CELL_SCHEMA,
    "post_puts": f"put_id bigint, target_table string, {CELL_SCHEMA}",
    "post_dumps": "row_key string, row_json string",
    "course_grades": (
        "record_no bigint, course_year int, term string, year_term string, subject string, course_number int, "
        "course_title string, n_a_plus bigint, n_a bigint, n_a_minus bigint, n_b_plus bigint, n_b bigint, "
        "n_b_minus bigint, n_c_plus bigint, n_c bigint, n_c_minus bigint, n_d_plus bigint, n_d bigint, "
        "n_d_minus bigint, n_f bigint, n_w bigint, instructor string"
    ),
    "grade_csv_lines": LINE_SCHEMA,
    "relation_candidates": (
        "record_no bigint, system_id string, message string, drug_id string, side_effect_id string, "
        "distance double, drugs_in_between double, se_in_between double, sentences_in_between double, "
        "mention_order string, negation string, link_word string, head_verb string, board string, rel_type string"
    ),
    "corpus_lines": "line_pos bigint, line_text string",
    "match_lines": LINE_SCHEMA,
    "doc_vectors": "doc_id bigint, embedding array<float>",
    "word_vectors": "word string, embedding array<float>",
    "tag_lexicon": "form string, kind string, pos_tag string",
    "entity_phrases": "phrase string, entity_type string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_folder(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a stream. The braces make the path a glob, so it can also match a single file."""
    return stream_folder(spark, table_path(data_dir, f"{{{name}}}"), name)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters or metrics, via Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
