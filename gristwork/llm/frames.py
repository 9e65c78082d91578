"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gristwork.operators.lookup import Lookup
from gristwork.workspace import get_shuffle_partitions, checkpoint_to_parquet

# Clean up shuffle files, since retries do not need them once a table is on shared storage. Also cap the Arrow batch
# size, since Spark's default of 10,000 rows is far more text than a Python worker should hold in memory.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, temporarily applying ``_WRITE_CONF`` for keys the session has not set."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _WRITE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _WRITE_CONF[key])
    try:
        return checkpoint_to_parquet(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def group_by_round_robin(
    df: DataFrame, group_index: Column | str, *keys: str
) -> GroupedData:
    """Group by ``keys``, assigning groups to partitions round-robin by ``group_index``.

    This avoids the skew that hash partitioning causes when there are about as many large groups as partitions.
    """
    n = get_shuffle_partitions(df.sparkSession)
    return (
        df.withColumn("task", F.pmod(group_index, F.lit(n)).cast("int"))
        .repartitionById(n, "task")
        .groupBy("task", *keys)
    )


def uniform_draw(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across retries and clusters."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


class IdSet:
    """Filters rows against a single-column id table, using a broadcast join if measured small, else a shuffle join."""

    def __init__(self, ids: DataFrame):
        (self._name,) = ids.columns
        lookup = Lookup(ids.toDF("id"), "id")
        self._ids = F.broadcast(lookup.table) if lookup.is_small else lookup.table
        self.is_empty = lookup.is_empty

    def keep(self, df: DataFrame) -> DataFrame:
        return df.join(self._ids, df[self._name] == self._ids["id"], "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        return df.join(self._ids, df[self._name] == self._ids["id"], "left_anti")


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON representation sorts last.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    valid_rows = df.filter(F.col(id_column).isNotNull())
    duplicate_ids = IdSet(
        valid_rows.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    if duplicate_ids.is_empty:
        return valid_rows
    duplicate_rows = duplicate_ids.keep(valid_rows).select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy("id").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return duplicate_ids.drop(valid_rows).union(deduplicated.select("row.*"))
