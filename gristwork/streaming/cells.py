"""Streaming jobs for cell upserts and serialized row dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gristwork.operators.cells import validate_puts
from gristwork.operators.dumps import validate_dumps, with_pending_message
from gristwork.sources.cell_tables import CellTables
from gristwork.sources.commits import CommitFolder
from gristwork.streaming.runner import StreamRun, state_on_disk
from gristwork.workspace import checkpoint_with_metrics

_CLASSIFIED_DUMPS_SCHEMA = "dump_key string, row_key string, message string, reason string, row_json string, outcome string"


def start_cell_upsert(
    puts: DataFrame, tables: CellTables, report_dir: str, run: StreamRun
) -> StreamingQuery:
    """Upsert puts into their target tables. Each put has its own timestamp, so late data and replays are safe.

    Invalid puts are appended to ``rejected`` in ``report_dir``, which must be exclusive to this stream. They are
    deduplicated in the state store, so each is reported once without reading earlier reports.
    """
    valid, invalid = validate_puts(puts)
    store = CommitFolder(puts.sparkSession, report_dir)
    last_committed_id = max(store.commits(), default=-1)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = checkpoint_with_metrics(
            batch_df, n_invalid=F.count("reason")
        )
        if (metrics["n_invalid"] or batch_id == 0) and batch_id > last_committed_id:
            with store.writing(batch_id) as commit_dir:
                batch_df.filter(F.col("reason").isNotNull()).write.parquet(
                    f"{commit_dir}/rejected"
                )
        tables.put(batch_df.filter(F.col("reason").isNull()))

    with state_on_disk(puts.sparkSession):
        return run.start(
            valid.unionByName(
                invalid, allowMissingColumns=True
            ).writeStream.foreachBatch(write_batch)
        )


def start_pending_dumps(
    dumps: DataFrame, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Write messages pending clustering and rejected dumps, each exactly once.

    The state store retains every dump key, so duplicates are dropped no matter how late they arrive.
    """
    is_invalid = F.col("reason").isNotNull()
    outcome = F.when(is_invalid, "rejected").when(
        F.col("message").isNotNull(), "pending"
    )
    parsed = (
        with_pending_message(validate_dumps(dumps))
        .drop("cells")
        .withColumn("outcome", outcome)
    )
    classified = parsed.dropna(subset="outcome").withColumn(
        "row_json", F.when(is_invalid, F.col("row_json"))
    )
    with state_on_disk(dumps.sparkSession):
        return run.start(
            classified.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", output_dir)
        )


def read_pending_dumps(spark: SparkSession, output_dir: str) -> DataFrame:
    dumps = spark.read.schema(_CLASSIFIED_DUMPS_SCHEMA).parquet(output_dir)
    return dumps.filter(F.col("outcome") == "pending").select(
        "dump_key", "row_key", "message"
    )


def read_rejected_dumps(spark: SparkSession, output_dir: str) -> DataFrame:
    dumps = spark.read.schema(_CLASSIFIED_DUMPS_SCHEMA).parquet(output_dir)
    return dumps.filter(F.col("outcome") == "rejected").select(
        "dump_key", "reason", "row_json"
    )
