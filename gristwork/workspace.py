"""Checkpointing and partitioning helpers. Intermediate results go to shared storage so jobs survive executor loss."""

import math
import tempfile
import uuid
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession

from gristwork.sources.storage import file_size

# At this input size per core, Spark's own splits use all cores. Input size is estimated from a sample of files.
_BYTES_PER_CORE = 128 << 20
_SAMPLED_FILES = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gristwork-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/gristwork/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as a Parquet table, for state carried between iterations.

    A regular checkpoint inherits its plan's size estimate. Joins multiply estimates, so in a loop their digit count
    grows exponentially until planning takes longer than execution. Rereading resets the estimate to the actual size.
    """
    path = scratch_path(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with the requested aggregate metrics.

    An ``Observation`` would avoid the second job, but in Spark 4.1 it makes the session unserializable, which breaks
    MLlib models that hold a training summary.
    """
    checkpointed = checkpoint(df)
    return (
        checkpointed,
        checkpointed.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .collect()[0]
        .asDict(),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy shuffles: the session setting, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def round_up_to_core_multiple(spark: SparkSession, at_least: float) -> int:
    """Round a task count up to a positive multiple of the core count, so tasks divide evenly across cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(at_least / cores))


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` without AQE coalescing, for work far more expensive than the data size suggests."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs with many files or large files already scan in parallel and are returned unchanged to avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    sample = sorted(files)[:_SAMPLED_FILES]
    estimated_bytes = len(files) * fmean(
        file_size(df.sparkSession, uri) for uri in sample
    )
    return (
        df.repartition(cores, *keys)
        if estimated_bytes < cores * _BYTES_PER_CORE
        else df
    )
