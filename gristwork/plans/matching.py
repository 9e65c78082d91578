"""TF-IDF and similarity queries over ``corpus_lines``, and document matching over ``match_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.functions.text import terms
from gristwork.jobs import matching as jobs
from gristwork.operators import tfidf
from gristwork.operators.match_files import TaskFiles
from gristwork.operators.similarity import similarity_self_join
from gristwork.sources.tables import read_table
from gristwork.workspace import scratch_path, spread


def _read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines").withColumnRenamed(
        "line_text", "text"
    )


def _read_task_files(spark: SparkSession, data_dir: str) -> TaskFiles:
    return TaskFiles(read_table(spark, data_dir, "match_lines"))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary with each term's index, document frequency and IDF."""
    return tfidf.fit_vocabulary(_read_corpus_lines(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors, with one row per line and term."""
    return tfidf.compute_term_weights(_read_corpus_lines(spark, data_dir))


def hashed_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fixed-size TF-IDF vector for each line using feature hashing instead of a vocabulary."""
    docs = spread(_read_corpus_lines(spark, data_dir), "line_pos").withColumn(
        "n_terms", F.size(F.array_distinct(terms("text")))
    )
    return tfidf.build_sparse_vectors(docs, tfidf.term_slots).withColumnRenamed(
        "terms", "slots"
    )


def _build_line_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.build_sparse_vectors(
        _read_corpus_lines(spark, data_dir).withColumnRenamed("line_pos", "doc"),
        rarest_first=True,
    )


def cosine_self_join(
    spark: SparkSession, data_dir: str, min_sim: float = 0.8
) -> DataFrame:
    """Find all pairs of duplicate or near-duplicate lines by cosine similarity."""
    return similarity_self_join(_build_line_vectors(spark, data_dir), min_sim).toDF(
        "left_pos", "right_pos", "sim"
    )


def similar_lines_approx(
    spark: SparkSession, data_dir: str, min_sim: float = 0.5, n_draws: int = 64
) -> DataFrame:
    """Find moderately similar lines by sampling term pairs. Scores are exact, but a few matches may be missed."""
    return similarity_self_join(
        _build_line_vectors(spark, data_dir), min_sim, n_draws
    ).toDF("left_pos", "right_pos", "sim")


def paired_corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents from each valid task file, labelled as left, right or other."""
    return jobs.load_tasks(
        read_table(spark, data_dir, "match_lines"), scratch_path(spark, "tasks")
    )


def cosine_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each task's left-right document pairs that share a term."""
    return _read_task_files(spark, data_dir).scored_pairs()


def top_ranked_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` candidate pairs per task by similarity."""
    return _read_task_files(spark, data_dir).ranked_pairs(k)


def match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match each left document to one right document in the same task by similarity."""
    return jobs.answer_tasks(
        read_table(spark, data_dir, "match_lines"), scratch_path(spark, "answers")
    )


def match_documents_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents as in ``match_documents``, using fixed-size hashed vectors."""
    return _read_task_files(spark, data_dir).matches(tfidf.term_slots)


def match_documents_pooled(
    spark: SparkSession, data_dir: str, min_sim: float = 0.5
) -> DataFrame:
    """Match left and right documents across all tasks, subject to a minimum similarity."""
    return _read_task_files(spark, data_dir).pooled_matches(min_sim)
