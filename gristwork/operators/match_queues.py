"""Speculatively match documents that compete for the same partners, then validate the pairs in one pass.

Near-duplicates with different weights rank the other side in the same order, so greedy matching pairs the two sides by
rank. This pairing is proposed for each such group, called a *queue*. A proposed pair is confirmed if every better pair
at either endpoint is ruled out by an even better pair in the same queue. Each queue's pairs are therefore accepted up
to the first one that fails this check.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.operators.batches import to_numpy
from gristwork.operators.lookup import Lookup
from gristwork.operators.ordering import add_row_numbers
from gristwork.operators.similarity import compute_pair_similarities
from gristwork.operators.tiles import Tile, map_tiles, score, quantize_similarities
from gristwork.workspace import checkpoint

_DOC_KEY = ["task", "is_left", "doc"]
_QUEUE_KEYS = ["task", "queue"]


def doubted_in_tiles(docs: DataFrame, *within: str) -> DataFrame:
    """Return ``(task, is_left, doc)`` for documents that may have a better available partner than their ``mate``."""

    def find_tile_conflicts(tile: Tile) -> list:
        scores = quantize_similarities(tile.sims)
        col_names = ("doc", "queue", "mate", "mate_score")
        left = {name: to_numpy(tile.left[name])[:, None] for name in col_names}
        right = {name: to_numpy(tile.right[name])[None] for name in col_names}

        def prefers_candidate(source: dict, candidate: dict) -> np.ndarray:
            wins_tie = (scores == source["mate_score"]) & (
                candidate["doc"] < source["mate"]
            )
            return ((scores > source["mate_score"]) | wins_tie) & (
                candidate["doc"] != source["mate"]
            )

        left_prefers = prefers_candidate(left, right)
        right_prefers = prefers_candidate(right, left)
        is_cross_queue = left["queue"] != right["queue"]
        left_ids = left["doc"][
            (left_prefers & (right_prefers | is_cross_queue)).any(1), 0
        ]
        right_ids = right["doc"][
            0, (right_prefers & (left_prefers | is_cross_queue)).any(0)
        ]
        return [
            np.arange(len(left_ids) + len(right_ids)) < len(left_ids),
            np.append(left_ids, right_ids),
        ]

    vectors = docs.select(
        *_DOC_KEY, *within, "queue", "mate", "mate_score", "terms", "weights"
    )
    return map_tiles(
        vectors, ["task", *within], find_tile_conflicts, "is_left boolean, doc bigint"
    ).select(_DOC_KEY)


def _propose_pairs(docs: DataFrame, min_sim: float) -> DataFrame:
    ranked = add_row_numbers(
        docs.withColumn("cost", -score(F.col("sim"))),
        "place",
        ["cost", "doc"],
        [*_QUEUE_KEYS, "is_left"],
    )
    left, right = (
        ranked.filter(F.col("is_left") == (side == "left")).select(
            *_QUEUE_KEYS,
            "place",
            *(
                F.col(name).alias(f"{side}_{name}")
                for name in ("doc", "terms", "weights")
            ),
        )
        for side in ("left", "right")
    )
    pairs = left.join(right.hint("merge"), [*_QUEUE_KEYS, "place"])
    output_cols = [*_QUEUE_KEYS, "left_doc", "right_doc"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sims = np.minimum(compute_pair_similarities(batch), 1)
            yield batch.select(output_cols).append_column("sim", pa.array(sims)).filter(
                quantize_similarities(sims) >= quantize_similarities(min_sim)
            )

    return checkpoint(
        pairs.mapInArrow(
            score_batches, pairs.select(output_cols).schema.add("sim", "double")
        )
    )


def match_within_queues(
    docs: DataFrame, find_conflicts: Callable[[DataFrame], DataFrame], min_sim: float
) -> DataFrame:
    """Return the confirmed pairs of each queue as ``(task, left_doc, right_doc, sim)``.

    ``docs`` must contain all unmatched documents, each with its ``queue`` and best ``sim``.
    """
    proposed = _propose_pairs(docs, min_sim).withColumn(
        "order", F.struct(-score(F.col("sim")), "left_doc", "right_doc")
    )
    both_directions = F.expr(
        "stack(2, true, left_doc, right_doc, false, right_doc, left_doc) AS (is_left, doc, mate)"
    )
    endpoints = proposed.select(
        "task", both_directions, "order", score(F.col("sim")).alias("mate_score")
    )
    with_proposals = checkpoint(
        docs.join(endpoints.hint("merge"), _DOC_KEY, "left").fillna(
            -1, ["mate", "mate_score"]
        )
    )
    conflicts = with_proposals.join(
        find_conflicts(with_proposals).distinct().hint("merge"), _DOC_KEY
    )
    first_conflicts = Lookup(
        conflicts.groupBy(_QUEUE_KEYS).agg(F.min("order").alias("first_doubt")),
        *_QUEUE_KEYS,
    )
    confirmed = first_conflicts.join(proposed, ["left_doc"]).filter(
        "first_doubt IS NULL OR order < first_doubt"
    )
    return checkpoint(confirmed.select("task", "left_doc", "right_doc", "sim"))
