"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str, cores: int | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Use local mode if ``cores`` is set; otherwise ``spark-submit`` sets the master."""
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Text data expands significantly after a shuffle, so allow small partitions to preserve parallelism.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if cores:
        default_conf |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
        }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_conf | (conf or {}))
        .getOrCreate()
    )
