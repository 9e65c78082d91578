"""Test streaming jobs with out-of-order micro-batches, simulating a failure just before each checkpoint commit."""

import random
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest

from gristwork.jobs.annotation import annotate_table
from gristwork.operators.layers import layer_sizes
from gristwork.operators.relations import build_baseline_model
from gristwork.plans import cells_sql, streams_sql
from gristwork.plans.inputs import load_annotator, open_post_table
from gristwork.sources.cell_tables import CellTable, CellTables
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import SCHEMAS, stream_folder
from gristwork.streaming import cells, grades, models, posts
from gristwork.streaming.runner import StreamRun
from tests.helpers import assert_same_rows, rows, run_sql, write_dataset, write_parquet
from tests.odd_rows import LEXICON, TABLES


@pytest.fixture
def feed(spark, tmp_path) -> Callable:
    def run_batches(
        table: str, start_query: Callable, batches: list[list] | None = None
    ) -> None:
        if batches is None:
            shuffled = random.Random(1).sample(TABLES[table], len(TABLES[table]))
            batches = [shuffled[batch_id::3] for batch_id in range(3)]
        input_dir = tmp_path / "inbox"
        run = StreamRun(f"{tmp_path}/checkpoint")
        for batch_id, records in enumerate(batches):
            write_parquet(input_dir / f"{batch_id}.parquet", records, SCHEMAS[table])
            start_query(
                stream_folder(spark, str(input_dir), table), run
            ).awaitTermination()
            # Delete the checkpoint commit so that the batch is replayed on restart.
            for name in (str(batch_id), f".{batch_id}.crc"):
                Path(run.checkpoint, "commits", name).unlink()
        start_query(stream_folder(spark, str(input_dir), table), run).awaitTermination()

    return run_batches


def test_upsert_routes_puts_to_target_tables_and_reports_invalid_puts_once(
    spark, feed, odd_dir, tmp_path
):
    tables = CellTables(spark, f"{tmp_path}/tables")
    report_dir = f"{tmp_path}/report"
    puts = TABLES["post_puts"]
    feed(
        "post_puts",
        lambda source, run: cells.start_cell_upsert(source, tables, report_dir, run),
        [puts[6:], puts[:6], puts[::2]],
    )
    assert_same_rows(
        tables.scan(), run_sql(odd_dir, cells_sql.CELL_MULTI_TABLE_WRITE)[1]
    )
    assert rows(
        CommitFolder(spark, report_dir).history("rejected").select("put_id")
    ) == [(4,), (5,), (6,), (7,)]


def test_dumps_are_emitted_or_rejected_exactly_once(spark, feed, odd_dir, tmp_path):
    output = f"{tmp_path}/out"
    dumps = TABLES["post_dumps"]
    feed(
        "post_dumps",
        lambda source, run: cells.start_pending_dumps(source, output, run),
        [dumps[::2], dumps, dumps[::3]],
    )
    assert_same_rows(
        cells.read_pending_dumps(spark, output),
        run_sql(odd_dir, streams_sql.STREAM_PENDING_DUMPS)[1],
    )
    assert rows(cells.read_rejected_dumps(spark, output).drop("reason")) == [
        dump for dump in dumps if dump[0] < "b"
    ]


def test_valid_relations_are_published_exactly_once(
    spark, feed, odd_dir, tmp_path, either_join
):
    output = f"{tmp_path}/out"
    feed(
        "relation_candidates",
        lambda source, run: models.start_valid_relations(
            source, build_baseline_model(spark), output, run
        ),
    )
    assert_same_rows(
        models.read_valid_relations(spark, output),
        run_sql(odd_dir, streams_sql.STREAM_VALID_RELATIONS)[1],
    )


def test_annotations_reflect_latest_message_version(spark, feed, odd_dir, tmp_path):
    output = f"{tmp_path}/out"
    annotator = load_annotator(spark, odd_dir)
    superseded_cells = [
        cell
        for cell in TABLES["post_cells"]
        if cell[4] in ("a loses", "z is old", "old text")
    ]
    batches = [superseded_cells, TABLES["post_cells"], superseded_cells]
    feed(
        "post_cells",
        lambda source, run: posts.start_annotation(source, annotator, output, run),
        batches,
    )
    table = posts.annotation_table(spark, output)
    columns, expected = run_sql(odd_dir, streams_sql.STREAM_ANNOTATE_POSTS)
    assert_same_rows(
        layer_sizes(table.versions(), "message_ts").select(columns), expected
    )
    assert table.scan().count() == 16 * len(expected)
    assert (
        "wins"
        in table.scan()
        .filter("row_key = 'tied' AND qualifier = 'token'")
        .first()
        .cell_value
    )


def test_streaming_update_supersedes_batch_annotations(spark, feed, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        post_cells=[("k", "p", "message", 1, "before")],
        tag_lexicon=LEXICON,
    )
    output = f"{tmp_path}/out"
    annotator = load_annotator(spark, data_dir)
    write_parquet(
        tmp_path / "out" / "ahead.parquet",
        [("k", "gen", "sentence", 2**60, "[]")],
        SCHEMAS["post_cells"],
    )
    annotate_table(open_post_table(spark, data_dir), output, annotator)
    updates = [("k", "p", "message", 2, "after")]
    feed(
        "post_cells",
        lambda source, run: posts.start_annotation(source, annotator, output, run),
        [updates],
    )
    latest_values = {
        cell.qualifier: cell.cell_value
        for cell in CellTable(spark, output).scan().collect()
    }
    assert "after" in latest_values["token"] and "after" in latest_values["sentence"]


def make_points_around_centres(*centres: float) -> list[tuple]:
    return list(
        enumerate(
            [centre + offset] * 100 for centre in centres for offset in (-0.5, 0.5)
        )
    )


def test_centroids_equal_cluster_means_across_batches(spark, feed, tmp_path):
    model_dir = f"{tmp_path}/model"
    batches = [
        [(0, [3.0] * 100)] * 2,
        [(0, [20.0] * 100)],
        make_points_around_centres(1, 23),
    ]
    feed(
        "doc_vectors",
        lambda source, run: models.start_centroid_updates(source, model_dir, run),
        batches,
    )
    assert rows(models.read_centroids(spark, model_dir)) == [
        (0, 4, [2.0] * 100),
        (1, 3, [22.0] * 100),
    ]
