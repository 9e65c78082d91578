"""Join a large fact table with skewed keys to a lookup table of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gristwork.limits import BROADCAST_BYTES, KEY_ROWS
from gristwork.workspace import checkpoint, checkpoint_with_metrics

# Only the N most frequent keys are salted. Any other key holds less than 1/N of the rows and needs no salt.
_MAX_HOT_KEYS = 100_000


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return reduce(
            add, (_estimate_bytes(value[field.name], field.dataType) for field in dtype)
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = F.array_size(value) * (
            4 if isinstance(dtype.elementType, FloatType) else 8
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 8


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key in proportion to its row count.

    The salt is a deterministic hash of ``salt_cols``, so a retried task sends every row to the same partition.
    """
    max_rows = KEY_ROWS.of(facts.sparkSession)
    key_hash = F.xxhash64(*on)
    counts = (
        facts.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(F.col("count") > max_rows)
    )
    top_keys = counts.orderBy(F.desc("count"), "_hot_key").limit(_MAX_HOT_KEYS)
    hot_df = F.broadcast(
        checkpoint(
            top_keys.select(
                "_hot_key", F.ceil(F.col("count") / max_rows).alias("_salts")
            )
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_df, key_hash == F.col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = with_salt(facts, F.pmod(F.xxhash64(*salt_cols), n_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(replicated_table.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


class Lookup:
    """A lookup table that is materialized once, then joined to facts by broadcast if small or by salted join if not.

    Its size is measured because query plan estimates are unreliable after explodes and aggregations. Additional
    ``aggregates`` are computed in the same pass and stored in ``measures``.
    """

    def __init__(self, table: DataFrame, *on: str, **aggregates: Column):
        row_bytes = _estimate_bytes(F.struct(*table.columns), table.schema) + 8
        self.table, self.measures = checkpoint_with_metrics(
            table, n_bytes=F.sum(row_bytes), **aggregates
        )
        self.on = list(on)
        self.is_empty = self.measures["n_bytes"] is None
        self.is_small = self.is_empty or self.measures["n_bytes"] <= BROADCAST_BYTES.of(
            table.sparkSession
        )

    def join(
        self, facts: DataFrame, salt_cols: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup table to ``facts``. ``salt_cols`` names fact columns that vary within a join key."""
        if self.is_empty and how == "left":
            value_schema = self.table.drop(*self.on).schema
            return facts.withColumns(
                {field.name: F.lit(None).cast(field.dataType) for field in value_schema}
            )
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.on, how)
        if facts.isStreaming:
            # A stream's keys cannot be counted in advance; the micro-batch size bounds the skew instead.
            return facts.join(self.table.hint("merge"), self.on, how)
        return salted_join(facts, self.table, self.on, salt_cols, how)
