"""Append-only output directories with atomic commits."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gristwork.sources.storage import create_marker, list_names


@dataclass(frozen=True)
class CommitFolder:
    """A directory of numbered commits, each containing one or more Parquet tables.

    Each commit is written to its own subdirectory and becomes visible once its marker exists in ``_commits``.
    Partial writes are therefore never read, and retries need no cleanup. Assumes a single writer.
    """

    spark: SparkSession
    path: str

    def commits(self) -> dict[int, str]:
        """Return the directory of each completed commit, keyed by commit ID, oldest first."""
        names = list_names(self.spark, f"{self.path}/_commits")
        return {
            int(name.split("-")[0]): f"{self.path}/{name}"
            for name in names
            if name[0].isdigit()
        }

    @contextmanager
    def writing(self, commit_id: int | None = None) -> Iterator[str]:
        """Yield a new subdirectory path and commit it if the block succeeds."""
        if commit_id is None:
            commit_id = max(self.commits(), default=-1) + 1
        name = f"{commit_id:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        create_marker(self.spark, f"{self.path}/_commits/{name}")

    def commit(self, commit_id: int | None = None, /, **tables: DataFrame) -> None:
        """Write tables in one atomic commit. Skip it if ``commit_id`` already exists, e.g. for a replayed batch."""
        if commit_id is not None and commit_id in self.commits():
            return
        with self.writing(commit_id) as commit_dir:
            for name, df in tables.items():
                df.write.parquet(f"{commit_dir}/{name}")

    def latest(self, table: str) -> DataFrame:
        """Read a snapshot table from the latest commit."""
        return self.spark.read.parquet(f"{self._folders()[-1]}/{table}")

    def history(self, table: str, since: int = 0) -> DataFrame:
        """Read an incremental table across commits, starting at commit ID ``since`` (inclusive)."""
        return self.spark.read.parquet(
            *(f"{commit_dir}/{table}" for commit_dir in self._folders(since))
        )

    def _folders(self, since: int = 0) -> list[str]:
        commit_dirs = [
            commit_dir
            for commit_id, commit_dir in self.commits().items()
            if commit_id >= since
        ]
        if not commit_dirs:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return commit_dirs
