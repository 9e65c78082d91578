"""Test the named queries against their reference SQL, and on edge-case and empty tables."""

import re

import duckdb
import pytest

from gristwork.llm import queries
from gristwork.sources.tables import table_path
from tests.helpers import assert_same_rows, physical_plan, rows, sql_of
from tests.llm.corpus import EDGE_CASE_TABLES

EXPECTED_COLUMNS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,template:string,"
    "purity:double",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.quality_grades: "doc_id:bigint,expected_grade:double,tail_probability:double,keep:boolean",
    queries.exact_duplicate_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
    "refers_to:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.word_piece_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.mixed_documents: "doc_id:bigint,source:string,lang:string,topic:string,n_tokens:bigint,rate:double,"
    "copies:bigint,kept:boolean",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
    "offset:bigint",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in queries.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("query", list(filter(sql_of, EXPECTED_COLUMNS)))
def test_query_matches_reference_sql(spark, corpora, query, corpus):
    result = query(spark, corpora[corpus])
    expected = run_sql(corpora[corpus], sql_of(query))
    assert expected
    assert_same_rows(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


@pytest.mark.parametrize(
    "query", [query for query in EXPECTED_COLUMNS if not sql_of(query)]
)
def test_query_without_sql_returns_results_for_every_edge_case_row(
    spark, corpora, query
):
    result = query(spark, corpora["odd"]).drop("rule", "source", "lang")
    input_rows = EDGE_CASE_TABLES[
        "pages" if "page_id" in result.columns else "documents"
    ]
    output_rows = rows(result)
    assert {row[0] for row in output_rows} == {row[0] for row in input_rows}
    assert all(
        value is not None and value == value for row in output_rows for value in row
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, corpora, query):
    result = query(spark, corpora["empty"])
    assert result.schema.simpleString() == f"struct<{EXPECTED_COLUMNS[query]}>"
    assert rows(result) == []
