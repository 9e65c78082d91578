"""Tests for how data movement and memory use scale in embedding and annotation. All words and vectors are synthetic."""

import json
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from gristwork.plans import annotation
from gristwork.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, physical_plan, rows, write_dataset
from tests.odd_rows import LEXICON, PHRASES

POSTS = [(f"k{i:02}", f"w{i % 3} w{i} unknown w{i % 7}") for i in range(12)]


def count_shuffles_with_column(column: str, df) -> int:
    """Count the shuffles in the physical plan whose input includes the column."""
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", physical_plan(df))
    return sum(
        bool(re.search(rf"\b{column}#", input_columns))
        for input_columns in exchange_inputs
    )


@pytest.fixture
def wordy_dir(tmp_path, configure) -> str:
    """Write 80 posts with enough key and text bytes to require eight tasks, twice the number of cores."""
    configure("spark.gristwork.textBytes", 260)
    cells = [
        (f"k{i:02}", "p", "message", 1, "The zorvex is working.") for i in range(80)
    ]
    return write_dataset(
        tmp_path, post_cells=cells, tag_lexicon=LEXICON, entity_phrases=PHRASES
    )


def test_annotation_partitions_scale_with_text_size_and_colocate_post_cells(
    spark, wordy_dir
):
    files = annotation.annotate_posts(spark, wordy_dir).inputFiles()
    cell_counts = rows(
        spark.read.parquet(*files).groupBy("row_key", "_metadata.file_name").count()
    )
    assert [n_cells for *_, n_cells in cell_counts] == [16] * 80
    assert len({file_name for _, file_name, _ in cell_counts}) == 8


def test_chunking_partitions_scale_with_text_size(spark, wordy_dir):
    chunks_df = annotation.noun_chunks(spark, wordy_dir)
    assert chunks_df.rdd.getNumPartitions() == 8
    assert_same_rows(
        chunks_df, [(f"k{i:02}", 0, 10, "The zorvex", 2) for i in range(80)]
    )


def test_layer_export_partitions_scale_with_text_size(spark, wordy_dir):
    layers_df = annotation.merge_annotations(spark, wordy_dir)
    assert len(layers_df.inputFiles()) == 8
    assert (
        rows(layers_df.select("tokens.label"))
        == [(["DT", "NN", "VBZ", "VBG", "PUNCT"],)] * 80
    )
