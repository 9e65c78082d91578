"""Streaming inference and incremental model training."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gristwork.operators.kmeans import Centroids, Clustering
from gristwork.operators.linear_model import LinearModel
from gristwork.operators.relations import predict_valid_relations
from gristwork.operators.word_model import DIMENSIONS
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import create_small_df
from gristwork.streaming.runner import StreamRun

_CLUSTER_SCHEMA = "cluster int, n_docs bigint, centroid array<double>, weight double"


def start_valid_relations(
    candidates: DataFrame, model: LinearModel, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Write the candidates predicted to be valid. The file sink's metadata log guarantees exactly-once output."""
    return run.start(
        predict_valid_relations(candidates, model)
        .writeStream.format("parquet")
        .option("path", output_dir)
    )


def read_valid_relations(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = "record_no bigint, system_id string, drug_id string, side_effect_id string, score double"
    return spark.read.schema(schema).parquet(output_dir)


def _update_clusters(
    clusters: list[tuple], clustering: Clustering, k: int, memory: float
) -> list[tuple]:
    """Return ``_CLUSTER_SCHEMA`` rows updated with a batch, or ``clusters`` itself if it has no valid vectors."""
    if clustering.rows.isEmpty():
        return clusters
    n_docs = np.zeros(k, np.int64)
    weights = np.zeros(k)
    for cluster_id, count, _, weight in clusters:
        n_docs[cluster_id], weights[cluster_id] = count, memory * weight
    if clusters:
        fit = clustering.update(
            Centroids(np.array([row[2] for row in clusters])),
            weights[: len(clusters)],
            k,
        )
    else:
        fits_by_k = clustering.fit([k]) or clustering.fit(range(1, k))
        fit = fits_by_k[max(fits_by_k)]
    return [
        (
            cluster_id,
            n_docs[cluster_id] + round(weight - weights[cluster_id]),
            mean.tolist(),
            weight,
        )
        for cluster_id, (mean, weight) in enumerate(zip(fit.means(), fit.totals[:, 0]))
    ]


def start_centroid_updates(
    vectors: DataFrame,
    model_dir: str,
    run: StreamRun,
    k: int = 2,
    vector_size: int = DIMENSIONS,
    memory: float = 1.0,
) -> StreamingQuery:
    """Refit the centroids on each micro-batch and save them for ``Centroids.load``.

    Each refit warm-starts from the latest model without reassigning earlier vectors. ``memory`` is the decay factor
    for their weights: at 1 a centroid is the mean of all vectors ever assigned to it, and at 0 only the last batch
    counts. There are fewer than ``k`` clusters until enough distinct vectors arrive. Replayed batches are skipped.
    """
    store = CommitFolder(vectors.sparkSession, model_dir)
    last_committed_id = max(store.commits(), default=-1)
    clusters = (
        sorted(store.latest("centroids").collect()) if last_committed_id >= 0 else []
    )

    def refit_centroids(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal clusters
        if batch_id <= last_committed_id:
            return
        with Clustering(batch_df, vector_size) as clustering:
            updated = _update_clusters(clusters, clustering, k, memory)
        if updated is not clusters:
            with store.writing(batch_id) as commit_dir:
                create_small_df(
                    batch_df.sparkSession, updated, _CLUSTER_SCHEMA
                ).write.parquet(f"{commit_dir}/centroids")
            clusters = updated

    return run.start(vectors.writeStream.foreachBatch(refit_centroids))


def read_centroids(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the latest centroids with cumulative vector counts, or an empty DataFrame if no model exists yet."""
    store = CommitFolder(spark, model_dir)
    return (
        store.latest("centroids")
        if store.commits()
        else create_small_df(spark, [], _CLUSTER_SCHEMA)
    ).drop("weight")
