import pytest

from tests.llm.corpus import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def corpora(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd-corpus"), **EDGE_CASE_TABLES
    )
    return {
        "sample": data_dir,
        "odd": edge_case_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty-corpus")),
    }
