"""Size limits that select execution strategies. Override with ``--conf spark.gristwork.<name>=<value>``."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join; larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.gristwork.broadcastBytes", 64 << 20)

# Maximum rows per join key in one task before the key is salted.
KEY_ROWS = Limit("spark.gristwork.keyRows", 1_000_000)

# Maximum items and terms per side in one task's pairwise comparison.
TILE_ROWS = Limit("spark.gristwork.tileRows", 2048)
TILE_TERMS = Limit("spark.gristwork.tileTerms", 2_000_000)

# Maximum documents per side for all-pairs scoring in one task; larger tasks resolve their close pairs first.
TASK_ROWS = Limit("spark.gristwork.taskRows", 30_000)

# Maximum word tokens per task when training or applying a word model.
SHARD_WORDS = Limit("spark.gristwork.shardWords", 1_000_000)

# Bytes of text per task when looking up tokens and regrouping them by post. Memory usage is about 60x this size.
TEXT_BYTES = Limit("spark.gristwork.textBytes", 2 << 20)

# Maximum features for sending all linear model weights to every training task; wider models stay in a table.
MODEL_FEATURES = Limit("spark.gristwork.modelFeatures", 1_000_000)

# Maximum data scans for a linear model. If convergence is not verified by then, training fails and publishes nothing.
SOLVER_SCANS = Limit("spark.gristwork.solverScans", 500)
