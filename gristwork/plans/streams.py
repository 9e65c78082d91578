"""Queries that run a streaming job over all available input in a dataset and return its output."""

from pyspark.sql import DataFrame, SparkSession

from gristwork.operators.cells import CELL_KEY, validate_puts, current_cells
from gristwork.operators.grades import distribution
from gristwork.operators.layers import layer_sizes
from gristwork.operators.lookup import Lookup
from gristwork.operators.relations import build_baseline_model
from gristwork.plans.inputs import (
    load_annotator,
    open_post_table,
    round_trip_linear_model,
    round_trip_starter_centroids,
    load_word_model,
)
from gristwork.sources.cell_tables import CellTable, CellTables
from gristwork.sources.tables import read_table, stream_table
from gristwork.streaming import cells, grades, models, posts
from gristwork.streaming.runner import StreamRun
from gristwork.workspace import scratch_path


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_path(spark, "stream"))


def stream_cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid puts and return each targeted cell's latest version. ``posts`` is seeded from ``post_cells``."""
    tables = CellTables(spark, scratch_path(spark, "tables"))
    report_path = scratch_path(spark, "report")
    open_post_table(spark, data_dir).copy_to(tables.table("posts").path)
    source = stream_table(spark, data_dir, "post_puts")
    cells.start_cell_upsert(
        source, tables, report_path, _create_stream_run(spark)
    ).awaitTermination()
    join_keys = ["target_table", *CELL_KEY]
    valid_puts, _ = validate_puts(read_table(spark, data_dir, "post_puts"))
    upserted_keys = Lookup(valid_puts.select(*join_keys).distinct(), *join_keys)
    return current_cells(
        upserted_keys.join(tables.versions(), ["ts"], "inner"), "target_table"
    )


def stream_pending_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the row dumps and extract the message from each parseable, unflagged dump."""
    output_path = scratch_path(spark, "dumps")
    cells.start_pending_dumps(
        stream_table(spark, data_dir, "post_dumps"),
        output_path,
        _create_stream_run(spark),
    ).awaitTermination()
    return cells.read_pending_dumps(spark, output_path)


def stream_cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pending post in the stream to its nearest saved starter centroid."""
    source = stream_table(spark, data_dir, "post_cells")
    output_table = CellTable(spark, scratch_path(spark, "clusters"))
    word_model = load_word_model(spark, data_dir)
    centroids = round_trip_starter_centroids(spark)
    posts.start_clustering(
        source, word_model, centroids, output_table, _create_stream_run(spark)
    ).awaitTermination()
    return posts.read_clusters(output_table)


def stream_annotate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate streamed posts and return each post's latest message timestamp and stored annotation layer sizes."""
    source = stream_table(spark, data_dir, "post_cells")
    output_path = scratch_path(spark, "annotations")
    posts.start_annotation(
        source, load_annotator(spark, data_dir), output_path, _create_stream_run(spark)
    ).awaitTermination()
    sizes = layer_sizes(
        posts.annotation_table(spark, output_path).versions(), "message_ts"
    )
    return sizes.select("row_key", "message_ts", sizes.colRegex("`n_.*`"))


def stream_grade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sections into student counts per course and grade."""
    source = stream_table(spark, data_dir, "course_grades")
    output_path = scratch_path(spark, "totals")
    grades.start_grade_totals(
        source, output_path, _create_stream_run(spark)
    ).awaitTermination()
    return distribution(grades.read_grade_totals(spark, output_path))


def stream_valid_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed candidates with the saved baseline model and return those predicted valid."""
    source = stream_table(spark, data_dir, "relation_candidates")
    output_path = scratch_path(spark, "relations")
    model = round_trip_linear_model(spark, build_baseline_model(spark))
    models.start_valid_relations(
        source, model, output_path, _create_stream_run(spark)
    ).awaitTermination()
    return models.read_valid_relations(spark, output_path)


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-means on the document vectors and return the centroids after the last micro-batch."""
    source = stream_table(spark, data_dir, "doc_vectors")
    model_dir = scratch_path(spark, "centroids")
    models.start_centroid_updates(
        source, model_dir, _create_stream_run(spark)
    ).awaitTermination()
    return models.read_centroids(spark, model_dir)
