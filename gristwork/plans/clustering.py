"""Tokenization, embedding and k-means queries over ``corpus_lines``, ``post_cells`` and ``doc_vectors``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.functions import text
from gristwork.jobs import clustering as jobs
from gristwork.operators import paragraph_vectors
from gristwork.operators.kmeans import (
    Clustering,
    centroid_table,
    clustering_error,
    first_distinct,
)
from gristwork.operators.paragraph_vectors import ParagraphModel
from gristwork.operators.post_clusters import starter_centroids, top_words
from gristwork.operators.word_model import DIMENSIONS
from gristwork.plans.inputs import (
    messages,
    open_post_table,
    round_trip_starter_centroids,
    load_word_model,
    copy_post_table,
)
from gristwork.sources.cell_tables import CellTable
from gristwork.sources.tables import read_table, create_small_df
from gristwork.workspace import scratch_path, spread


def _read_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "doc_vectors"), "doc_id")


def _train_corpus_model(spark: SparkSession, data_dir: str) -> ParagraphModel:
    return jobs.train_embeddings(
        read_table(spark, data_dir, "corpus_lines"), scratch_path(spark, "embeddings")
    )


def _cast_embedding_to_double(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))


def _with_flag(assignments: DataFrame) -> DataFrame:
    return assignments.withColumn("flag", F.lit("1"))


def social_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post as social media text and flag the tokens that are words."""
    tokens = messages(spark, data_dir).select(
        "row_key",
        F.posexplode(text.social_tokens("message")).alias("token_no", "token"),
    )
    return tokens.withColumn("is_word", text.is_word(F.col("token")))


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each corpus line to a word list with a line number and document tag."""
    return paragraph_vectors.tag_documents(read_table(spark, data_dir, "corpus_lines"))


def train_document_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a paragraph vector for each corpus line."""
    return _cast_embedding_to_double(_train_corpus_model(spark, data_dir).documents)


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and return word vectors. The clustering jobs can load the saved directory as their word model."""
    return _cast_embedding_to_double(
        _train_corpus_model(spark, data_dir).words.drop("output")
    )


def infer_post_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer paragraph vectors for pending posts using the saved and reloaded corpus model."""
    model = _train_corpus_model(spark, data_dir).for_inference()
    return model.embed(jobs.pending_posts(open_post_table(spark, data_dir))).drop(
        "n_words"
    )


def post_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each post as the mean of its in-vocabulary word vectors."""
    return load_word_model(spark, data_dir).embed(messages(spark, data_dir))


def kmeans_train(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Fit k-means on the document vectors with random initialization and save the centroids."""
    return jobs.train_centroids(
        _read_doc_vectors(spark, data_dir), scratch_path(spark, "centroids"), k
    )


def kmeans_refine_centroids(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Fit k-means from the first ``k`` distinct vectors by ID, for reproducible results and stable cluster IDs."""
    initial_centroids = first_distinct(
        read_table(spark, data_dir, "doc_vectors"), DIMENSIONS, "doc_id", k
    )
    with Clustering(_read_doc_vectors(spark, data_dir), DIMENSIONS) as clustering:
        return centroid_table(
            spark,
            (
                None
                if initial_centroids is None
                else clustering.refine([initial_centroids])[0]
            ),
        )


def kmeans_error_by_k(
    spark: SparkSession, data_dir: str, ks: range = range(2, 9)
) -> DataFrame:
    """Return the clustering error and centroids for each value in ``ks``, to help choose k."""
    with Clustering(_read_doc_vectors(spark, data_dir), DIMENSIONS) as clustering:
        fits_by_k = clustering.fit(ks)
    rows = [
        (
            k,
            sum(fit.counts),
            fit.sum_distance,
            fit.sum_squared_distance,
            fit.centroids.points.tolist(),
        )
        for k, fit in sorted(fits_by_k.items())
    ]
    schema = "k int, n_docs bigint, sum_distance double, sum_squared_distance double, centroids array<array<double>>"
    return create_small_df(spark, rows, schema)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest saved starter centroid and the distance to it."""
    return (
        round_trip_starter_centroids(spark)
        .assign(_read_doc_vectors(spark, data_dir))
        .drop("embedding")
    )


def kmeans_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering error of the starter centroids on the document vectors."""
    return clustering_error(
        starter_centroids().assign(_read_doc_vectors(spark, data_dir))
    )


def cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters on the pending posts and return the assignments written back to the table."""
    assignments = jobs.cluster_pending(
        copy_post_table(spark, data_dir), load_word_model(spark, data_dir)
    )
    return _with_flag(assignments.drop("n_known", "embedding"))


def cluster_inferred_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a paragraph vector model on the corpus, then embed and cluster the pending posts."""
    model = _train_corpus_model(spark, data_dir).for_inference()
    return _with_flag(jobs.cluster_pending(copy_post_table(spark, data_dir), model))


def cluster_row_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed pending messages from row dumps with the corpus model, cluster them and write the results as cells."""
    dumps = read_table(spark, data_dir, "post_dumps")
    model = _train_corpus_model(spark, data_dir).for_inference()
    table = CellTable(spark, scratch_path(spark, "clusters"))
    return _with_flag(
        jobs.cluster_dumps(dumps, model, table, scratch_path(spark, "report"))
    )


def incremental_cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pending posts to the saved starter centroids and return the cells written."""
    table = copy_post_table(spark, data_dir)
    return jobs.assign_pending(
        table, load_word_model(spark, data_dir), round_trip_starter_centroids(spark)
    ).drop("ts")


def cluster_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most distinctive words for each cluster of pending posts."""
    posts = jobs.pending_posts(open_post_table(spark, data_dir)).withColumn(
        "text", F.col("message")
    )
    return top_words(
        starter_centroids().assign(load_word_model(spark, data_dir).embed(posts)), k
    )
