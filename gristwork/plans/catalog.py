"""Discovery of the named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gristwork.plans import (
    annotation,
    cells,
    clustering,
    grades,
    matching,
    relations,
    streams,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return collect_public_functions(
        grades, cells, matching, relations, clustering, annotation, streams
    )
