"""Quoting helpers for column names supplied by file headers or callers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a SQL identifier so that names like ``A+`` or ``avg. score`` are not parsed as expressions."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return F.col(quoted(name))
