"""Input tables and saved models shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from gristwork.operators.cells import current_messages
from gristwork.operators.kmeans import Centroids
from gristwork.operators.layers import Annotator
from gristwork.operators.linear_model import LinearModel
from gristwork.operators.post_clusters import starter_centroids
from gristwork.operators.word_model import WordModel
from gristwork.sources.cell_tables import CellTable
from gristwork.sources.tables import read_table, table_path
from gristwork.workspace import scratch_path, spread


def open_post_table(spark: SparkSession, data_dir: str) -> CellTable:
    return CellTable(spark, table_path(data_dir, "post_cells"))


def copy_post_table(spark: SparkSession, data_dir: str) -> CellTable:
    """Copy the post table to a scratch path so jobs that write in place never modify the source dataset."""
    return open_post_table(spark, data_dir).copy_to(scratch_path(spark, "posts"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        current_messages(read_table(spark, data_dir, "post_cells")), "row_key"
    )


def load_annotator(spark: SparkSession, data_dir: str) -> Annotator:
    return Annotator(
        read_table(spark, data_dir, "tag_lexicon"),
        read_table(spark, data_dir, "entity_phrases"),
    )


def load_word_model(spark: SparkSession, data_dir: str) -> WordModel:
    return WordModel(read_table(spark, data_dir, "word_vectors"))


def round_trip_starter_centroids(spark: SparkSession) -> Centroids:
    path = scratch_path(spark, "centroids")
    starter_centroids().save(spark, path)
    return Centroids.load(spark, path)


def round_trip_linear_model(spark: SparkSession, model: LinearModel) -> LinearModel:
    path = scratch_path(spark, "relation-model")
    model.save(path)
    return LinearModel.load(spark, path)
