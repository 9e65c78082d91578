"""Trigger, checkpoint and state store configuration for streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this block, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


@dataclass(frozen=True)
class StreamRun:
    """Settings for a streaming query. It resumes from ``checkpoint``, which must never be reused for another sink.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it processes the
    available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        configured = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return configured.option("checkpointLocation", self.checkpoint).start()
