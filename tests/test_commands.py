"""End-to-end tests for the CLI using files on disk."""

import json

import pytest

from gristwork.cli import main
from gristwork.operators.cells import pending_messages
from gristwork.plans.inputs import copy_post_table
from gristwork.sources.cell_tables import CellTable
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import SCHEMAS
from tests.helpers import rows, write_parquet
from tests.odd_rows import CORPUS, GRADE_LINES, TABLES, TASK_FILES


@pytest.fixture
def run(spark, tmp_path):
    """Write each table to its own directory and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    for name, records in TABLES.items():
        write_parquet(tmp_path / name / "part.parquet", records, SCHEMAS[name])
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.mark.parametrize(
    "arguments", ["", "annotate", "nonsense", "match --files a --output b --unknown c"]
)
def test_missing_or_unknown_arguments_exit_with_code_two(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_queries_command_lists_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["sentence_spans"] == "The sentences of every post."


def test_failed_command_exits_with_code_one(run):
    rule_args = "--lexicon @tag_lexicon --phrases @entity_phrases"
    assert run(f"annotate --input-table @absent --output-table @out {rule_args}") == 1
    assert (
        run(
            "classify --records @relation_candidates --model @model --report @report --label absent"
        )
        == 1
    )
    assert run("query --name absent --data @") == 1


def test_named_query_writes_output_without_overwriting(spark, run, odd_dir, tmp_path):
    assert [
        run(f"query --name processing_backlog --data {odd_dir} --output @out")
        for _ in range(2)
    ] == [0, 1]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_grade_pipeline_builds_charts_from_csv(spark, run, tmp_path, capsys):
    (tmp_path / "grades.csv").write_text("\r\n".join(GRADE_LINES))
    assert (
        run(
            "grade-distribution --files @grades.csv --output @distribution --grades A+ D-"
        )
        == 0
    )
    distribution_df = CommitFolder(spark, f"{tmp_path}/distribution").latest(
        "distribution"
    )
    assert rows(distribution_df.groupBy("grade").sum("students")) == [
        ("A+", 10),
        ("D-", 48),
    ]
    assert run("grade-totals --sections @course_grades --totals @totals") == 0
    for _ in range(2):
        assert run("grade-ingest --files @grades.csv --output @sections") == 0
        assert run("grade-merge --files @grades.csv --totals @totals") == 0
    assert CommitFolder(spark, f"{tmp_path}/sections").history("sections").count() == 6
    assert (
        CommitFolder(spark, f"{tmp_path}/totals")
        .latest("totals")
        .groupBy()
        .sum("sections")
        .first()[0]
        == 11
    )
    assert (
        run("grade-chart --sections @course_grades --totals @totals --subject qvt") == 0
    )
    assert [
        json.loads(line)["students"] for line in capsys.readouterr().out.splitlines()
    ] == [*range(11), 12, 13]
    assert run("grade-dashboard --files @grades.csv --output @dashboard") == 0
    assert run("dashboard-chart --dashboard @dashboard") == 0
    assert {
        json.loads(line)["is_opening"] for line in capsys.readouterr().out.splitlines()
    } == {True}


def test_match_command_writes_answers_and_rejected_files(spark, run, tmp_path):
    for task_id in (1, 4):
        (tmp_path / f"task{task_id}.txt").write_text(
            "\n".join(TASK_FILES[task_id]) + "\n"
        )
    (tmp_path / "task 0.txt").touch()
    assert run("match --files @task*.txt --output @out") == 0
    store = CommitFolder(spark, f"{tmp_path}/out")
    assert [answer[2] for answer in rows(store.latest("answers"))] == [2, 4, 1, 3]
    reasons = {
        file_id.rsplit("/")[-1]: reason
        for file_id, _, reason in rows(store.latest("rejected"))
    }
    assert reasons == {
        "task4.txt": "fewer lines than the count needs",
        "task%200.txt": "the file is empty",
    }


def test_classifier_supports_csv_with_custom_column_names(spark, run, tmp_path):
    lines = [
        "Post-Id,the.kind,gap,relType",
        *(f"{i},k{i % 3},{i},{'valid' if i < 10 else 'no'}" for i in range(20)),
        "x,k0,NA,valid",
        "y,k0,far,valid",
    ]
    (tmp_path / "train.csv").write_text("\n".join(lines))
    column_args = "--drop Post-Id --numbers gap --label relType"
    assert (
        run(
            f"classify --records @train.csv --csv {column_args} --model @model --report @report"
        )
        == 0
    )
    metrics = CommitFolder(spark, f"{tmp_path}/report").latest("metrics").first()
    assert (metrics.n, metrics.n_valid, metrics.n_features, metrics.accuracy_pct) == (
        20,
        10,
        4,
        100.0,
    )
    assert run("score --records @train.csv --csv --model @model --output @scores") == 0
    score_store = CommitFolder(spark, f"{tmp_path}/scores")
    assert dict(
        rows(score_store.latest("scored").select("`Post-Id`", "prediction"))
    ) == {**{str(i): int(i < 10) for i in range(20)}, "x": None}
    assert score_store.latest("unreadable").first().record == "y,k0,far,valid"


def test_batch_and_streaming_predictions_match(spark, run, tmp_path):
    assert (
        run("classify --records @relation_candidates --model @model --report @report")
        == 0
    )
    assert (
        run("score --records @relation_candidates --model @model --output @scores") == 0
    )
    assert (
        run(
            "stream-relations --source @relation_candidates --model @model --output @valid --checkpoint @state"
        )
        == 0
    )
    batch_df = (
        CommitFolder(spark, f"{tmp_path}/scores")
        .latest("scored")
        .filter("prediction = 1")
    )
    assert (
        rows(batch_df.select("record_no"))
        == rows(spark.read.parquet(f"{tmp_path}/valid").select("record_no"))
        != []
    )


def test_clustering_pipeline_runs_from_corpus_file(spark, run, odd_dir, tmp_path):
    (tmp_path / "corpus.txt").write_text("\n".join(CORPUS))
    assert run("train-embeddings --corpus @corpus.txt --model @model --epochs 3") == 0
    assert run("train-centroids --vectors @doc_vectors --centroids @centroids") == 0
    for options in (
        "--model @model --infer",
        "--model @word_vectors --centroids @centroids",
    ):
        table = copy_post_table(spark, odd_dir)
        assert run(f"cluster-posts --table {table.path} {options}") == 0
        assert pending_messages(table.versions()).isEmpty()
    assert (
        run(
            "cluster-dumps --dumps @post_dumps --model @model --table @clusters --report @report"
        )
        == 0
    )
    model_args = "--model @model --centroids @centroids"
    assert (
        run(
            f"stream-clusters --source @post_cells --output-table @out {model_args} --checkpoint @state"
        )
        == 0
    )


def test_annotation_supports_batch_id_and_custom_model(spark, run, tmp_path):
    table_args = "--input-table @post_cells --output-table @out --batch-id b7"
    assert (
        run(f"annotate {table_args} --lexicon @tag_lexicon --phrases @entity_phrases")
        == 0
    )
    loader = "gristwork.operators.own_model:load_forum_markup"
    assert (
        run(
            f"annotate-with {table_args} --loader {loader} --layers link mention hashtag dose"
        )
        == 0
    )
    cells_df = CellTable(spark, f"{tmp_path}/out", lineage="batch_id string").scan()
    assert rows(
        cells_df.groupBy("row_key", "batch_id").count().drop("row_key").distinct()
    ) == [("b7", 20)]


@pytest.mark.parametrize(
    "command",
    [
        "upsert --puts @post_puts --table @out --name posts --report @report",
        "route-puts --puts @post_puts --tables @out --report @report",
        "compact --table @post_cells --output-table @out",
        "export-messages --table @post_cells --output @out",
        "load-dumps --dumps @post_dumps --output @out",
        "stamp --dumps @post_dumps --table @out --report @report",
        "score-posts --table @post_cells --phrases @entity_phrases --records @relation_candidates --output @out",
        "stream-puts --source @post_puts --tables @out --report @report --checkpoint @state",
        "stream-dumps --source @post_dumps --output @out --checkpoint @state",
        "stream-grades --source @course_grades --output @out --checkpoint @state",
        "stream-centroids --source @doc_vectors --centroids @out --checkpoint @state",
        "stream-annotations --source @post_cells --output-table @out --checkpoint @state"
        " --lexicon @tag_lexicon --phrases @entity_phrases",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_writes_output(spark, run, tmp_path, command):
    assert run(command) == 0
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{tmp_path}/out")
        .count()
        > 0
    )
