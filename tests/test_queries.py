"""Check every named query against its reference SQL on sample data, edge-case rows and empty tables."""

import re

import pytest
from pyspark.sql.types import StructType

from gristwork.plans.catalog import named_queries
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    run_sql,
    sql_of,
    write_dataset,
)
from tests.result_columns import RESULT_COLUMNS

QUERIES = named_queries()
SQL_BY_QUERY = {name: sql_of(query) for name, query in QUERIES.items()}


def assert_declared_columns(result_df, query_name: str) -> None:
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_COLUMNS[query_name]).simpleString()
    )


@pytest.fixture(scope="module")
def datasets(data_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir,
        "odd": odd_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_reference_sql(spark, datasets, name, dataset):
    result_df = QUERIES[name](spark, datasets[dataset])
    columns, expected = run_sql(datasets[dataset], SQL_BY_QUERY[name])
    assert result_df.columns == columns
    assert_declared_columns(result_df, name)
    assert expected or dataset == "empty"
    assert_same_rows(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_BY_QUERY[name]])
def test_query_without_sql_accepts_empty_tables(spark, datasets, name):
    expected = [(0, 0, 4, None, None, None)] if name == "classify_relations" else []
    result_df = QUERIES[name](spark, datasets["empty"])
    assert_declared_columns(result_df, name)
    assert_same_rows(result_df, expected)
