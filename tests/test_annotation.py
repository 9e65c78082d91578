import json
import logging
import time

import pytest
from pyspark.errors import PythonException

from gristwork.jobs.annotation import annotate_table, annotate_with_model
from gristwork.limits import KEY_ROWS
from gristwork.operators.own_model import predict_layers
from gristwork.plans import annotation as plans
from gristwork.plans import annotation_sql
from gristwork.plans.inputs import load_annotator, open_post_table, copy_post_table
from gristwork.sources.cell_tables import CellTable
from gristwork.sources.tables import CELL_SCHEMA, create_small_df
from tests.helpers import assert_same_rows, rows, run_sql, write_dataset
from tests.odd_rows import LEXICON, PHRASES

LAYER_CELLS = {
    "tokens": "gen:token",
    "spaces": "gen:spaceToken",
    "sentences": "gen:sentence",
    "splits": "gen:split",
    "verb_groups": "gen:verbGroup",
    "noun_chunks": "gen:nounChunk",
    "drugs": "ner:drug",
    "side_effects": "ner:sideEffect",
    "regimens": "ner:regimen",
    "alt_therapies": "ner:altTherapy",
    "alt_drugs": "ner:altDrug",
}
STATUS_CELLS = {
    "f:is_processed": "1",
    "f:dStatus": "0",
    "f:rStatus": "0",
    "f:adStatus": "0",
    "f:atStatus": "0",
}


def write_single_message_dataset(output_dir, message: str) -> str:
    return write_dataset(
        output_dir,
        post_cells=[("k", "p", "message", 1, message)],
        tag_lexicon=LEXICON,
        entity_phrases=PHRASES,
    )


def test_merges_annotation_layers_for_single_post(spark, tmp_path):
    post = plans.merge_annotations(
        spark,
        write_single_message_dataset(
            tmp_path, "The Zorvex forte is working. 💊 big\ndose?!"
        ),
    ).first()
    assert [token.label for token in post.tokens] == [
        "DT",
        "NN",
        "NN",
        "VBZ",
        "VBG",
        "PUNCT",
        "PUNCT",
        "JJ",
        "NN",
        "PUNCT",
        "PUNCT",
    ]
    assert [span[:2] for span in post.sentences] == [(0, 28), (29, 34), (35, 41)]
    assert [span.span_text for span in post.splits] == [".", "\n", "?!"]
    assert rows(post.verb_groups) == [(17, 27, "is working", None)]
    assert [span.span_text for span in post.noun_chunks] == ["The Zorvex forte", "dose"]
    assert rows(post.drugs) == [(4, 16, "Zorvex forte", "DRUG")]
    assert rows(post.alt_drugs) == [(4, 10, "Zorvex", "ALT_DRUG")]
    assert post.side_effects == []


def test_annotates_long_post_without_truncation(spark, tmp_path):
    message = (
        "the zorvex is working. " * 30_000
        + "big " * 30_000
        + "of"
        + " " * 200_000
        + "tea"
        + " " * 200_000
    )
    counts_df = plans.annotate_new_posts(
        spark, write_single_message_dataset(tmp_path, message)
    ).drop("row_key", "batch_id")
    assert rows(counts_df) == [(180_002, 30_001, 30_000, 30_001, 60_001)]


def test_splitting_skewed_posts_across_tasks_preserves_candidate_pairs(
    spark, odd_dir, configure
):
    configure(KEY_ROWS, 4)
    assert_same_rows(
        plans.drug_effect_candidates(spark, odd_dir),
        run_sql(odd_dir, annotation_sql.DRUG_EFFECT_CANDIDATES)[1],
    )


def test_emits_sixteen_layer_and_status_cells_per_post(spark, odd_dir):
    columns, expected_rows = run_sql(odd_dir, annotation_sql.MERGE_ANNOTATIONS)
    cells = {
        (cell.row_key, f"{cell.family}:{cell.qualifier}"): cell
        for cell in plans.annotate_posts(spark, odd_dir).collect()
    }
    assert len(cells) == 16 * len(expected_rows)
    for row_key, *layers in expected_rows:
        for layer_name, spans in zip(columns[1:], layers):
            cell = cells[row_key, LAYER_CELLS[layer_name]]
            assert [
                {"label": None} | span for span in json.loads(cell.cell_value)
            ] == spans
            assert cell[4:] == (len(spans), None, "b1")
        assert all(
            cells[row_key, column][3:] == (value, None, value, "b1")
            for column, value in STATUS_CELLS.items()
        )


def test_rerun_supersedes_annotations_and_preserves_other_cells(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "gristwork")
    output_table = CellTable(spark, f"{tmp_path}/out", lineage="batch_id string")
    existing_cells = [
        ("k", "gen", "note", 1, "kept"),
        ("k", "ner", "drug", 2**61, "stale"),
    ]
    CellTable(spark, output_table.path).put(
        create_small_df(spark, existing_cells, CELL_SCHEMA)
    )
    start_ms = time.time() * 1000
    for i, message in enumerate(["zorvex", "tea"]):
        dataset_dir = write_single_message_dataset(tmp_path / str(i), message)
        annotate_table(
            open_post_table(spark, dataset_dir),
            output_table.path,
            load_annotator(spark, dataset_dir),
        )

    latest_cells = {cell.qualifier: cell for cell in output_table.scan().collect()}
    assert len(latest_cells) == 17
    assert (latest_cells["note"].cell_value, latest_cells["drug"].cell_value) == (
        "kept",
        "[]",
    )
    assert start_ms <= int(latest_cells["drug"].batch_id) <= time.time() * 1000
    assert "annotated 1 input rows" in caplog.text


def test_in_place_annotation_resumes_after_partial_commit_and_is_idempotent(
    spark, odd_dir
):
    annotator = load_annotator(spark, odd_dir)
    completed_table = copy_post_table(spark, odd_dir)
    interrupted_table = copy_post_table(spark, odd_dir)
    original_files = set(completed_table.versions().inputFiles())

    def annotate_in_place(table: CellTable) -> list[tuple]:
        return rows(
            annotate_table(table, table.path, annotator, "b", reprocess=False)
            .groupBy("row_key")
            .count()
        )

    full_run_counts = annotate_in_place(completed_table)
    # Simulate an interrupted commit, where only some of the files were moved into place.
    interrupted_table.put(
        spark.read.parquet(
            min(set(completed_table.versions().inputFiles()) - original_files)
        )
    )
    assert 0 < len(annotate_in_place(interrupted_table)) < len(full_run_counts)
    assert "r3" not in dict(full_run_counts) and set(
        dict(full_run_counts).values()
    ) == {16}
    assert rows(interrupted_table.scan().drop("ts")) == rows(
        completed_table.scan().drop("ts")
    )
    assert annotate_in_place(interrupted_table) == []


def test_custom_model_is_loaded_once_per_task(spark, odd_dir, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 256)
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda texts: [
            [("last", len(text) - 1, len(text), "END")] if text else []
            for text in texts
        ]

    cells = annotate_with_model(
        open_post_table(spark, odd_dir), str(tmp_path), load_model, ["last"]
    ).collect()
    spans_by_key = {cell.row_key: json.loads(cell.cell_value) for cell in cells}
    assert spans_by_key["tied"] == [
        {"start_pos": 5, "end_pos": 6, "span_text": "s", "label": "END"}
    ]
    assert spans_by_key["silent"] == spans_by_key["nulled"] == []
    assert 0 < load_count.value <= spark.sparkContext.defaultParallelism


def test_out_of_bounds_span_fails_job(spark):
    posts_df = create_small_df(
        spark, [("k", "short")], "row_key string, message string"
    )
    with pytest.raises(PythonException, match="invalid span"):
        predict_layers(
            posts_df, lambda: lambda texts: [[("far", 0, 9, None)]], ["far"]
        ).collect()


def test_builtin_model_extracts_forum_markup(spark, tmp_path):
    cells_df = plans.annotate_with_own_model(
        spark,
        write_single_message_dataset(
            tmp_path, "💊 @ann: 2.5 MG, see http://x.example/#a #tip"
        ),
    )
    spans_by_layer = {
        cell.qualifier: [
            (span["start_pos"], span["span_text"])
            for span in json.loads(cell.cell_value)
        ]
        for cell in cells_df.collect()
    }
    assert spans_by_layer == {
        "mention": [(2, "@ann")],
        "dose": [(8, "2.5 MG")],
        "link": [(20, "http://x.example/#a")],
        "hashtag": [(40, "#tip")],
    }
