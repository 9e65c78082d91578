"""Writable wide-column tables backed by plain Parquet directories.

Writes append cell versions and reads resolve the latest one (merge-on-read). Upserts are therefore idempotent for
readers and never rewrite existing data. Compaction writes a new generation of the table to a subdirectory, which
becomes active once committed. Assumes a single writer per table.
"""

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gristwork.functions.parsing import matches
from gristwork.operators.cells import CELL_KEY, current_cells
from gristwork.operators.lookup import Lookup
from gristwork.sources.commits import CommitFolder
from gristwork.sources.storage import has_data
from gristwork.sources.tables import CELL_SCHEMA, create_small_df

CELL_COLUMNS = ("row_key", "family", "qualifier", "ts", "cell_value")

_PLAIN_NAME = "[a-z][a-z0-9_-]*"


def _append_writer(cells: DataFrame) -> DataFrameWriter:
    # Files are committed atomically. With one file per task, the cells a task writes for a row become visible together.
    return cells.write.mode("append").option("maxRecordsPerFile", 0)


def current_time_millis() -> int:
    """Return the current time in epoch milliseconds, for use as a version timestamp."""
    return time.time_ns() // 1_000_000


class FutureVersions:
    """Lookup of cells stored with ``ts >= now``, which a wall-clock timestamp alone would not supersede."""

    def __init__(self, versions: DataFrame, now: int):
        # Parquet statistics let this filter skip nearly all of the table.
        future_cells = (
            versions.filter(F.col("ts") >= now)
            .groupBy(*CELL_KEY)
            .agg(F.max("ts").alias("stored_ts"))
        )
        self._ahead = Lookup(future_cells, *CELL_KEY)

    def stamp(
        self, cells: DataFrame, now: Column, lead: int = 1, name: str = "ts"
    ) -> DataFrame:
        """Set each cell's version to the later of ``now`` and its stored timestamp plus ``lead``.

        A cell stored at the maximum ``bigint`` timestamp cannot be superseded and keeps its value.
        """
        version = F.greatest(now, F.try_add("stored_ts", F.lit(lead)))
        timestamped = (
            self._ahead.join(cells, ["cell_value"])
            .withColumn(name, version)
            .drop("stored_ts")
        )
        # A shuffle join splits a row's cells across partitions, but they must share a file to be written atomically.
        return (
            timestamped if self._ahead.is_small else timestamped.repartition("row_key")
        )


@dataclass(frozen=True)
class CellTable:
    """One table. ``lineage`` declares columns stored beside each cell, such as ``batch_id string``."""

    spark: SparkSession
    path: str
    lineage: str = ""

    @property
    def schema(self) -> str:
        return f"{CELL_SCHEMA}, {self.lineage}" if self.lineage else CELL_SCHEMA

    @property
    def _generations(self) -> CommitFolder:
        return CommitFolder(self.spark, f"{self.path}/_compacted")

    @property
    def folder(self) -> str:
        """The active data directory: the latest compacted generation, or ``path`` if there is none."""
        return [self.path, *self._generations.commits().values()][-1]

    def create_if_absent(self) -> "CellTable":
        if not has_data(self.spark, self.folder):
            self.put(create_small_df(self.spark, [], self.schema))
        return self

    def checked(self) -> "CellTable":
        """Validate that the table exists and has the expected cell columns and types."""
        actual_types = dict(self.spark.read.parquet(self.folder).dtypes)
        expected = StructType.fromDDL(CELL_SCHEMA)
        mismatched = [
            field.name
            for field in expected
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatched:
            raise ValueError(
                f"{self.path} is not a cell table ({CELL_SCHEMA}): check {', '.join(mismatched)}"
            )
        return self

    def versions(self, families: Sequence[str] | None = None) -> DataFrame:
        """Return all stored versions, optionally filtered by column family."""
        stored = self.spark.read.schema(self.schema).parquet(self.folder)
        return (
            stored
            if families is None
            else stored.filter(F.col("family").isin(*families))
        )

    def scan(self, families: Sequence[str] | None = None) -> DataFrame:
        """Return the latest version of each cell."""
        return current_cells(self.versions(families))

    def put(self, versions: DataFrame) -> None:
        """Append versions with an explicit ``ts``. A version older than the stored one does not replace it."""
        _append_writer(versions.select(StructType.fromDDL(self.schema).names)).parquet(
            self.folder
        )

    def supersede(self, cells: DataFrame) -> DataFrame:
        """Upsert cells as the latest versions, even over future-dated ones, and return them as stored."""
        now = current_time_millis()
        future_versions = FutureVersions(self.versions(), now)
        self.put(future_versions.stamp(cells, F.lit(now)))
        stored = self.versions().filter(F.col("ts") >= now)
        return (
            future_versions.stamp(stored, F.lit(now), name="own_ts")
            .filter("ts = own_ts")
            .select(stored.columns)
        )

    def copy_to(self, path: str, current_only: bool = False) -> "CellTable":
        """Copy the table. With ``current_only``, copy only the latest version of each cell."""
        target = CellTable(self.spark, path, self.lineage)
        target.put(self.scan() if current_only else self.versions())
        return target

    def compact(self) -> None:
        """Write a new generation with only the latest cell versions. Old generations must be expired separately."""
        with self._generations.writing() as commit_dir:
            self.with_stored_lineage().copy_to(commit_dir, current_only=True)

    def with_stored_lineage(self) -> "CellTable":
        """Return the table with all lineage columns in its merged schema, regardless of which job wrote them."""
        lineage_df = self.spark.read.parquet(self.folder, mergeSchema=True).drop(
            *CELL_COLUMNS
        )
        return CellTable(self.spark, self.path, lineage_df.schema.toDDL())


@dataclass(frozen=True)
class CellTables:
    """Named tables stored as Parquet partitions of one directory, so a single pass can write to all of them.

    Table names come from the data, so anything but a plain lowercase name is hex-encoded with a ``0x`` prefix.
    This prevents path traversal and name collisions on case-insensitive storage.
    """

    spark: SparkSession
    path: str

    def table(self, name: str) -> CellTable:
        encoded = (
            name
            if re.fullmatch(_PLAIN_NAME, name)
            else f"0x{name.encode().hex().upper()}"
        )
        return CellTable(self.spark, f"{self.path}/table={encoded}")

    def put(self, versions: DataFrame) -> None:
        """Append each version to its ``target_table``, creating tables as needed."""
        name = F.col("target_table")
        encoded = F.when(matches(name, _PLAIN_NAME), name).otherwise(
            F.concat(F.lit("0x"), F.hex(name))
        )
        _append_writer(
            versions.select(encoded.alias("table"), *CELL_COLUMNS)
        ).partitionBy("table").parquet(self.path)

    def versions(self) -> DataFrame:
        """Return all stored versions across all tables, each with its ``target_table``."""
        stored = self.spark.read.schema(f"{CELL_SCHEMA}, table string").parquet(
            self.path
        )
        encoded = F.col("table")
        name = F.when(
            encoded.startswith("0x"),
            F.unhex(F.substr(encoded, F.lit(3))).cast("string"),
        ).otherwise(encoded)
        return stored.select(name.alias("target_table"), *CELL_COLUMNS)

    def scan(self) -> DataFrame:
        return current_cells(self.versions(), "target_table")
