"""Pack document pieces into fixed-capacity training sequences."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.llm.frames import settled
from gristwork.llm.packing_search import Demand, IslandSearch, Plan
from gristwork.operators.ordering import add_row_numbers
from gristwork.sources.tables import create_small_df

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def _iter_slots(plan: Plan) -> Iterator[tuple]:
    """Yield one row per bin pattern and piece length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_bins in sorted(plan.items()):
        offset = 0
        for length, per_bin in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, first_sequence, per_bin, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        first_sequence += n_bins


def pack_pieces(
    pieces: DataFrame, capacity: int, search: IslandSearch = IslandSearch()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``cut_into_pieces`` output, using the fewest sequences ``search`` finds.

    Requires only ``(doc_id, piece, length)``. Other columns pass through, but any existing ``sequence_id`` or ``offset``
    is overwritten. Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in
    ``(doc_id, piece)`` order. The search uses only the histogram of piece lengths, so the size of the broadcast plan
    depends on ``capacity``, not on corpus size. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    pieces = settled(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = search.best_plan(
        spark, Demand(tuple(counts.get(length, 0) for length in range(capacity + 1)))
    )

    ranked = add_row_numbers(
        pieces.select("doc_id", "piece", "length"),
        "rank",
        ["doc_id", "piece"],
        ["length"],
    )
    candidates = ranked.join(
        F.broadcast(create_small_df(spark, _iter_slots(plan), _SLOT_SCHEMA)), "length"
    )
    assignments = candidates.filter(
        "first_rank <= rank AND rank < end_rank"
    ).selectExpr(
        "doc_id",
        "piece",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return pieces.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, doc_ids, offsets, ids)``: concatenated token ids and document start offsets per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
