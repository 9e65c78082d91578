"""Streaming updates of post clusters and annotations from cells that may arrive out of order.

The state store holds each post's latest version and the timestamp of the micro-batch in which it first arrived, so a
batch emits only posts whose latest version changed. That timestamp also versions the output. It uses the same clock
as the batch jobs, and Spark's offset log restores it when a batch is replayed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gristwork.operators.cells import MESSAGE, NO_MESSAGE, is_cell, project_cells
from gristwork.operators.kmeans import Centroids
from gristwork.operators.layers import Annotator, annotation_cells
from gristwork.operators.post_clusters import CLUSTER_CELL, FLAG_CELL, cluster_cells
from gristwork.operators.word_model import WordModel
from gristwork.sources.cell_tables import CellTable, FutureVersions, current_time_millis
from gristwork.streaming.runner import StreamRun, state_on_disk
from gristwork.workspace import checkpoint_with_metrics


def _batch_time() -> Column:
    return F.unix_millis(F.current_timestamp())


def _latest_version(*order_cols: Column | str) -> Column:
    """Aggregate to the max struct of ``order_cols``, with the negated first arrival time as ``seniority``."""
    return F.max(F.struct(*order_cols, (-F.col("arrival")).alias("seniority"))).alias(
        "winner"
    )


def _has_new_version() -> Column:
    return -F.col("winner.seniority") == _batch_time()


def _get_changed_inputs(versions: DataFrame) -> DataFrame:
    """Return posts whose embedding input changed, with a null message for a retraction.

    A flag takes precedence over any message, which also evicts the message text from state.
    """
    is_message = F.col("qualifier") == "message"
    message = F.when(is_message, F.struct("family", "ts", "cell_value")).alias(
        "message"
    )
    timestamped = versions.filter(F.col("row_key") != "").withColumn(
        "arrival", _batch_time()
    )
    posts = timestamped.groupBy("row_key").agg(
        _latest_version((F.col("qualifier") == "flag").alias("flagged"), message),
        F.min("arrival").alias("known_since"),
    )
    text = F.when(F.col("winner.message").isNull(), NO_MESSAGE).otherwise(
        F.col("winner.message.cell_value")
    )
    is_pending = ~F.col("winner.flagged") & (text != "")
    changed = posts.filter(_has_new_version()).withColumn(
        "message", F.when(is_pending, text)
    )
    may_be_assigned = F.col("known_since") < _batch_time()
    return changed.filter(F.col("message").isNotNull() | may_be_assigned).select(
        "row_key", "message"
    )


def _start_cell_stream(
    posts: DataFrame,
    to_cells: Callable[[DataFrame], DataFrame],
    output: CellTable,
    run: StreamRun,
) -> StreamingQuery:
    future_versions = FutureVersions(
        output.create_if_absent().versions(), current_time_millis()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint the batch, since each further action on it would reload and update the state store.
        changed, metrics = checkpoint_with_metrics(batch_df, now=F.max("batch_time"))
        if metrics["now"] is not None:
            output.put(
                future_versions.stamp(
                    to_cells(changed.drop("batch_time")),
                    F.lit(metrics["now"]),
                    lead=batch_id + 1,
                )
            )

    timestamped = posts.withColumn("batch_time", _batch_time())
    with state_on_disk(posts.sparkSession):
        return run.start(
            timestamped.writeStream.outputMode("update").foreachBatch(write_batch)
        )


def start_clustering(
    versions: DataFrame,
    word_model: WordModel,
    centroids: Centroids,
    output: CellTable,
    run: StreamRun,
) -> StreamingQuery:
    """Assign pending posts to clusters. A newer message updates the assignment; a flag or empty message retracts it."""

    def assign_clusters(posts: DataFrame) -> DataFrame:
        is_pending = F.col("message").isNotNull()
        assigned = centroids.assign(word_model.embed(posts.filter(is_pending))).select(
            "row_key", "cluster"
        )
        return cluster_cells(
            assigned.unionByName(
                posts.filter(~is_pending).select("row_key"), allowMissingColumns=True
            )
        )

    return _start_cell_stream(
        _get_changed_inputs(versions), assign_clusters, output, run
    )


def read_clusters(output: CellTable) -> DataFrame:
    posts = project_cells(
        output.versions(), {"cluster": CLUSTER_CELL, "flag": FLAG_CELL}
    )
    return posts.filter(F.col("flag").isNotNull()).withColumn(
        "cluster", F.col("cluster").cast("int")
    )


def annotation_table(spark: SparkSession, output_dir: str) -> CellTable:
    """Return the output table of ``start_annotation``. Each cell records the version of its source message."""
    return CellTable(spark, output_dir, lineage="message_ts bigint")


def start_annotation(
    versions: DataFrame, annotator: Annotator, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Keep each post's sixteen annotation cells in sync with its latest message."""
    messages = (
        versions.filter(is_cell(MESSAGE))
        .withColumn("arrival", _batch_time())
        .groupBy("row_key")
    )
    updated = messages.agg(_latest_version("ts", "cell_value")).filter(
        _has_new_version()
    )
    posts = updated.selectExpr(
        "row_key", "winner.cell_value AS message", "winner.ts AS message_ts"
    )

    def annotate(changed: DataFrame) -> DataFrame:
        return annotation_cells(annotator.layers(changed), "message_ts")

    return _start_cell_stream(
        posts, annotate, annotation_table(versions.sparkSession, output_dir), run
    )
