"""Test the side outputs and rerun behaviour of the grade and wide-column jobs."""

from collections import Counter

import pytest

from gristwork.jobs import cells, grades
from gristwork.plans import cells_sql, grades_sql
from gristwork.plans.inputs import copy_post_table
from gristwork.sources import commits
from gristwork.sources.cell_tables import CellTable
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import CELL_SCHEMA, read_table, create_small_df
from tests.helpers import assert_same_rows, rows, run_sql
from tests.odd_rows import TABLES


def test_ingest_skips_rejects_or_loads_each_line_exactly_once(
    spark, odd_dir, tmp_path, either_join
):
    lines_df = read_table(spark, odd_dir, "grade_csv_lines")
    for upload_df in (lines_df.filter("file_id = 1"), lines_df, lines_df):
        loaded_df = grades.ingest_uploads(upload_df, str(tmp_path))
    assert_same_rows(loaded_df, run_sql(odd_dir, grades_sql.GRADE_CSV_INGEST)[1])
    rejected_rows = rows(CommitFolder(spark, str(tmp_path)).history("rejected"))
    assert {
        (file_id, byte_pos, text) for file_id, byte_pos, _, text in rejected_rows
    } <= set(TABLES["grade_csv_lines"])
    assert loaded_df.count() + len(rejected_rows) + 4 == lines_df.count()
    assert Counter(reason for _, _, reason, _ in rejected_rows) == {
        "unreadable number": 5,
        "broken quoting": 3,
        "22 fields instead of 21": 1,
        "2 fields instead of 21": 1,
        "1 fields instead of 21": 1,
    }


def test_republishing_overwrites_distribution(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "grade_csv_lines")
    grades.publish_distribution(lines_df, str(tmp_path))
    republished_df = grades.publish_distribution(lines_df, str(tmp_path), ["D-", "A+"])
    assert rows(
        republished_df.filter("course_title = 'Algo'").select("grade", "students")
    ) == [("A+", 2), ("D-", 24)]
    with pytest.raises(ValueError, match="E"):
        grades.publish_distribution(lines_df, str(tmp_path), ["E"])


def test_merge_counts_each_file_once_across_failures_and_reruns(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, odd_dir, "grade_csv_lines")
    output = str(tmp_path)
    grades.publish_totals(read_table(spark, odd_dir, "course_grades"), output)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(commits, "create_marker", raise_interrupted)
        grades.merge_uploads(lines_df, output)
    for upload_df in (lines_df.filter("file_id = 3"), lines_df, lines_df):
        merged = rows(grades.merge_uploads(upload_df, output))
    assert merged == rows(
        (*course[:-1], "unchanged")
        for course in run_sql(odd_dir, grades_sql.GRADE_TOTALS_MERGE)[1]
    )


@pytest.mark.parametrize(
    "choice, shown",
    [
        ((None, None), [("QVT", "Roe, K")]),
        (("qvt", None), [("qvt", "Velmorak, Tisu")]),
        (("QVT", "Roe, K "), [("QVT", "Roe, K ")]),
        (("ART", None), []),
        (("qvt", "Roe, K"), []),
    ],
)
def test_load_chart_uses_defaults_for_missing_filters(
    spark, odd_dir, tmp_path, choice, shown
):
    chart_df = grades.load_chart(
        read_table(spark, odd_dir, "course_grades"), str(tmp_path), *choice
    )
    assert rows(chart_df.select("subject", "instructor").distinct()) == shown


def test_upsert_is_idempotent_and_rejects_invalid_puts_with_reason(
    spark, odd_dir, tmp_path
):
    table = copy_post_table(spark, odd_dir)
    for _ in range(2):
        cells.upsert_puts(
            read_table(spark, odd_dir, "post_puts"), table, "posts", str(tmp_path)
        )
    assert_same_rows(table.scan(), run_sql(odd_dir, cells_sql.CELL_UPSERT)[1])
    assert rows(
        CommitFolder(spark, str(tmp_path))
        .history("rejected")
        .select("put_id", "reason")
    ) == [
        (4, "target_table is missing"),
        (5, "row_key is missing"),
        (6, "family is missing"),
        (7, "qualifier is missing"),
    ]


def test_export_creates_empty_table_if_missing(spark, tmp_path):
    table = CellTable(spark, f"{tmp_path}/absent")
    assert rows(cells.export_messages(table, f"{tmp_path}/out")) == []
    assert rows(table.checked().scan()) == []


def test_malformed_dumps_are_stored_unmodified_with_rejection_reason(
    spark, odd_dir, tmp_path
):
    cells.load_dumps(read_table(spark, odd_dir, "post_dumps"), str(tmp_path))
    rejected_df = CommitFolder(spark, str(tmp_path)).latest("rejected")
    assert rows(rejected_df.drop("reason")) == [
        dump for dump in TABLES["post_dumps"] if dump[0] < "b"
    ]
    assert [reason for _, reason, _ in rows(rejected_df)[:4]] == [
        "the dump is null",
        "line 1 is not a JSON object",
        "line 2 is not a JSON object",
        "line 1 has no string field value",
    ]


def test_upsert_constant_cell_overwrites_only_target_cell_and_reports_keyless_dumps(
    spark, odd_dir, tmp_path
):
    target = CellTable(spark, f"{tmp_path}/target")
    target.put(
        create_small_df(
            spark,
            [("k2", "p", "cats_json", 2**60, "old"), ("k2", "p", "title", 1, "kept")],
            CELL_SCHEMA,
        )
    )
    for _ in range(2):
        cells.upsert_constant_cell(
            read_table(spark, odd_dir, "post_dumps"), target, f"{tmp_path}/report"
        )
    expected_upserts = run_sql(odd_dir, cells_sql.STAMP_CATEGORY_CELLS)[1]
    assert_same_rows(
        target.scan().drop("ts"), [*expected_upserts, ("k2", "p", "title", "kept")]
    )
    rejected_keys = {
        key
        for key, _ in rows(CommitFolder(spark, f"{tmp_path}/report").latest("rejected"))
    }
    assert rejected_keys == {
        "a0",
        "a1",
        "a4",
        "a5",
        "a6",
        "a7",
        "a8",
        "a9",
        "aa",
        "ab",
        "b4",
    }
