"""Streaming aggregation of section records into course totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gristwork.operators.grades import COURSE_KEY, course_totals
from gristwork.sources.commits import CommitFolder
from gristwork.streaming.runner import StreamRun

# Write a full snapshot instead of a delta every N batches, so readers never need more than N commits.
_SNAPSHOT_BATCHES = 32


def _read_snapshot_and_deltas(store: CommitFolder) -> tuple[DataFrame, int]:
    """Return the latest snapshot combined with subsequent deltas, and the number of commits read."""
    commits = store.commits()
    snapshot_id = max(commits, default=0) // _SNAPSHOT_BATCHES * _SNAPSHOT_BATCHES
    return store.history("totals", since=snapshot_id), sum(
        commit_id >= snapshot_id for commit_id in commits
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    counts = F.struct(*totals.drop(*COURSE_KEY).columns)
    return (
        totals.groupBy(*COURSE_KEY)
        .agg(F.max_by(counts, "batch_no").alias("counts"))
        .select(*COURSE_KEY, "counts.*")
    )


def start_grade_totals(
    sections: DataFrame, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Maintain running totals in state and commit each micro-batch's updates, with periodic full snapshots.

    Rows hold a course's cumulative total rather than an increment, so replayed batches do not double-count.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = CommitFolder(batch_df.sparkSession, output_dir)
        totals = batch_df.withColumn("batch_no", F.lit(batch_id))
        if batch_id and batch_id % _SNAPSHOT_BATCHES == 0:
            totals = _get_latest_totals(
                _read_snapshot_and_deltas(store)[0].unionByName(totals)
            )
        with store.writing(batch_id) as commit_dir:
            totals.write.parquet(f"{commit_dir}/totals")

    return run.start(
        course_totals(sections)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )


def read_grade_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest committed totals for each course."""
    totals, n_commits = _read_snapshot_and_deltas(CommitFolder(spark, output_dir))
    return (_get_latest_totals(totals) if n_commits > 1 else totals).drop("batch_no")
