"""Scans and writes of the wide-column tables ``post_cells``, ``post_puts`` and ``post_dumps``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.jobs import cells as jobs
from gristwork.operators import cells
from gristwork.operators.dumps import explode_dump_cells, first_valid_dump
from gristwork.plans.inputs import open_post_table, copy_post_table
from gristwork.sources.cell_tables import CellTable, CellTables
from gristwork.sources.tables import read_table
from gristwork.workspace import scratch_path


def cell_table_scan(
    spark: SparkSession, data_dir: str, families: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of every cell in the posts table."""
    return open_post_table(spark, data_dir).checked().scan(families)


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts table after upserting its pending puts."""
    table = copy_post_table(spark, data_dir)
    jobs.upsert_puts(
        read_table(spark, data_dir, "post_puts"),
        table,
        "posts",
        scratch_path(spark, "report"),
    )
    return table.scan()


def cell_multi_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each pending put to its target table and return the contents of the resulting tables."""
    tables = CellTables(spark, scratch_path(spark, "tables"))
    jobs.route_puts(
        read_table(spark, data_dir, "post_puts"), tables, scratch_path(spark, "report")
    )
    return tables.scan()


def compact_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the posts table and return statistics on retained and dropped data per column family."""
    return jobs.compact_table(copy_post_table(spark, data_dir))


def export_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each post's current message, or null if it has none."""
    return jobs.export_messages(
        open_post_table(spark, data_dir), scratch_path(spark, "messages")
    )


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts not yet flagged by clustering, with the text to embed."""
    return cells.pending_messages(read_table(spark, data_dir, "post_cells"))


def unprocessed_post_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current cells of the rows that annotation hasn't marked as processed."""
    return cells.unprocessed_cells(read_table(spark, data_dir, "post_cells"))


def typed_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts as a flat, typed table."""
    return cells.typed_posts(read_table(spark, data_dir, "post_cells"))


def qualifier_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the posts table with their usage statistics."""
    return cells.qualifier_inventory(read_table(spark, data_dir, "post_cells"))


def first_post_cells(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Preview the current cells of the first ``n_rows`` posts in row key order."""
    return cells.first_rows(read_table(spark, data_dir, "post_cells"), n_rows)


def processing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by whether they have a message, are flagged by clustering and are processed by annotation."""
    return cells.count_backlog(read_table(spark, data_dir, "post_cells"))


def parse_row_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid row dumps into cells."""
    return jobs.load_dumps(
        read_table(spark, data_dir, "post_dumps"), scratch_path(spark, "dumps")
    )


def first_row_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column qualifiers of the first valid dump."""
    dump_cells = explode_dump_cells(
        first_valid_dump(read_table(spark, data_dir, "post_dumps"))
    )
    return dump_cells.select(F.col("dump_key").alias("row_key"), "cell_no", "qualifier")


def stamp_category_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a placeholder category for every dumped row to a new table and return its cells."""
    target = CellTable(spark, scratch_path(spark, "categories"))
    jobs.upsert_constant_cell(
        read_table(spark, data_dir, "post_dumps"), target, scratch_path(spark, "report")
    )
    return target.scan().drop("ts")
