"""Jobs that annotate a table of posts and write the annotation layers."""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.operators.cells import PROCESSED, is_cell, post_states
from gristwork.operators.layers import (
    Annotator,
    annotation_cells,
    decode_layers,
    encode_layers,
)
from gristwork.operators.own_model import SpanModel, predict_layer_cells
from gristwork.sources.cell_tables import CellTable
from gristwork.sources.commits import CommitFolder
from gristwork.workspace import spread

log = logging.getLogger(__name__)

# Sentinel value that requests a newly generated batch id.
NEW_BATCH = "newbatch"


def resolve_batch_id(batch: str) -> str:
    """Return the given batch id, or the current time in epoch milliseconds if it is ``NEW_BATCH``."""
    return str(time.time_ns() // 1_000_000) if batch == NEW_BATCH else batch


def _select_posts(source: CellTable, reprocess: bool = True) -> DataFrame:
    posts = post_states(source.versions().filter(F.col("row_key").isNotNull()))
    selected_posts = posts if reprocess else posts.filter(~F.col("processed"))
    return selected_posts.select("row_key", "message")


def _upsert_cells(cells: DataFrame, output: str, batch_id: str) -> DataFrame:
    target = CellTable(
        cells.sparkSession, output, lineage="batch_id string"
    ).create_if_absent()
    return target.supersede(cells.withColumn("batch_id", F.lit(batch_id)))


def annotate_table(
    source: CellTable,
    output: str,
    annotator: Annotator,
    batch: str = NEW_BATCH,
    reprocess: bool = True,
) -> DataFrame:
    """Upsert each post's 16 annotation cells into the table at ``output`` and return the cells written.

    ``output`` may be the source table. A post's layers and processed flag are written atomically in the same file, so
    rerunning an interrupted job with ``reprocess=False`` processes exactly the remaining posts.
    """
    batch_id = resolve_batch_id(batch)
    upserted = _upsert_cells(
        annotation_cells(annotator.layers(_select_posts(source, reprocess))),
        output,
        batch_id,
    )
    log.info(
        "batch %s: annotated %d input rows",
        batch_id,
        upserted.filter(is_cell(PROCESSED)).count(),
    )
    return upserted


def annotate_with_model(
    source: CellTable,
    output: str,
    model_loader: Callable[[], SpanModel],
    layers: Sequence[str],
    family: str = "own",
    batch: str = NEW_BATCH,
) -> DataFrame:
    """Upsert the layers predicted by a custom model into column family ``family`` and return the cells written."""
    cells = predict_layer_cells(
        spread(_select_posts(source), "row_key"), model_loader, layers, family
    )
    return _upsert_cells(cells, output, resolve_batch_id(batch))


def export_layers(source: CellTable, output: str, annotator: Annotator) -> DataFrame:
    """Write one record per post to ``layers``, serializing each layer as JSON, and return the deserialized records."""
    store = CommitFolder(source.spark, output)
    store.commit(layers=encode_layers(annotator.layers(_select_posts(source))))
    return decode_layers(store.latest("layers"))
