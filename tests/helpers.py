"""Helpers for writing small test tables and comparing query results."""

import contextlib
import importlib
import io
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.sources.tables import SCHEMAS, table_path


def write_parquet(path: Path, records: Iterable[Sequence], schema: str) -> str:
    struct = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), path)
    return str(path)


def write_dataset(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset and return its directory. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            Path(table_path(str(output_dir), name)), tables.get(name, []), schema
        )
    return str(output_dir)


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def sql_of(query: Callable) -> str | None:
    """Return the query's reference SQL, if any, looked up by its uppercase name in the matching ``_sql`` module."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, tuple):
        return tuple(map(_plain, value))
    return list(map(_plain, value)) if isinstance(value, list) else value


def _sort_key(record: tuple) -> list:
    return [
        (value is not None, value)
        for value in record
        if not isinstance(value, (float, list))
    ]


def rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as plain tuples, sorted by their non-float, non-list values with nulls first."""
    records = result.collect() if isinstance(result, DataFrame) else result
    return sorted((_plain(tuple(record)) for record in records), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9)
    return a == b


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
