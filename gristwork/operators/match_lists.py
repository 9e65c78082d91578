"""Cache each document's top candidates between greedy matching passes.

Passes only remove documents, so as long as any cached candidate is unmatched, the document's best available candidate
is also in the cache. Only documents whose candidate lists are exhausted need to be rescored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristwork.operators.batches import to_numpy
from gristwork.operators.lookup import Lookup
from gristwork.operators.ordering import top_k_per_group
from gristwork.operators.tiles import Tile, map_tiles, score, quantize_similarities
from gristwork.workspace import checkpoint, checkpoint_to_parquet

_KIND = ["task", "is_left", "kind"]

# Cache only candidates that score strictly above the one at this rank, so no uncached candidate can tie with them.
_CUT_PLACE = 16


def _top_partners(
    docs: pa.Table, candidates: pa.Table, sims: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each document with ``asks`` set. Ties go to the earlier candidate."""
    query_rows = np.flatnonzero(to_numpy(docs["asks"]))
    k = min(k, len(candidates))
    # Encode sort keys as score * len(candidates) - column index, which breaks ties and keeps the index recoverable.
    sort_keys = quantize_similarities(sims[query_rows])
    sort_keys *= len(candidates)
    sort_keys -= np.arange(len(candidates))
    sort_keys.partition(-k)
    rows = np.repeat(query_rows, k)
    columns = -sort_keys[:, -k:].astype(np.int64).ravel() % len(candidates)
    doc_cols = {name: docs[name].take(rows) for name in ("is_left", "kind", "doc")}
    partner_cols = {
        "partner_kind": candidates["kind"].take(columns),
        "partner": candidates["doc"].take(columns),
    }
    return pa.table({**doc_cols, **partner_cols, "sim": sims[rows, columns]})


def _new_lists(kinds: DataFrame) -> DataFrame:
    """Compute the top candidates within the comparison group (``arena``) of each kind with ``asks`` set.

    ``is_listed`` flags the candidates to cache.
    """
    k = _CUT_PLACE
    kind_type = kinds.schema["kind"].dataType.simpleString()

    def find_top_candidates(tile: Tile) -> list:
        sides = (tile.left, tile.right, tile.sims), (tile.right, tile.left, tile.sims.T)
        return (
            pa.concat_tables(_top_partners(*side, k) for side in sides)
            .combine_chunks()
            .columns
        )

    schema = f"is_left boolean, kind {kind_type}, doc bigint, partner_kind {kind_type}, partner bigint, sim double"
    vectors = kinds.select(
        "task",
        "is_left",
        F.col("kind").cast(kind_type),
        "doc",
        "arena",
        "asks",
        "terms",
        "weights",
    )
    sim_score = score(F.col("sim"))
    candidates = map_tiles(vectors, ["task", "arena"], find_top_candidates, schema)
    top_candidates = top_k_per_group(
        candidates, "place", k, [sim_score.desc(), F.col("partner")], _KIND
    )
    cutoff = F.max(F.when(F.col("place") == k, sim_score).otherwise(0)).over(
        Window.partitionBy(_KIND)
    )
    return top_candidates.withColumn("is_listed", sim_score > cutoff).drop("place")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    swapped_cols = {"kind": F.col("partner_kind"), "partner_kind": F.col("kind")}
    return edges.withColumns({"is_left": ~F.col("is_left"), **swapped_cols})


def _filter_available_entries(entries: DataFrame, kinds: DataFrame) -> DataFrame:
    """Keep entries with unmatched documents at both endpoints, adding the first of each as ``doc`` and ``partner``."""
    representatives = Lookup(kinds.select(*_KIND, "doc"), *_KIND)
    with_partners = representatives.join(
        _reverse_edges(entries), ["partner_kind"], "inner"
    ).withColumnRenamed("doc", "partner")
    return checkpoint(
        representatives.join(_reverse_edges(with_partners), ["partner_kind"], "inner")
    )


def _assign_comparison_groups(
    kinds: DataFrame, available_entries: DataFrame
) -> DataFrame:
    """Flag kinds with no available candidates for rescoring (``asks``) and assign comparison groups (``arena``).

    Flagged left kinds are compared with all right kinds; other left kinds are compared only with flagged right kinds.
    """
    cached_kinds = available_entries.select(*_KIND, "is_listed").distinct()
    flagged = kinds.join(cached_kinds.hint("merge"), _KIND, "left").withColumn(
        "asks", F.col("is_listed").isNull()
    )
    comparison_groups = F.expr(
        "CASE WHEN is_left THEN array(asks) WHEN asks THEN array(true, false) ELSE array(true) END"
    )
    return checkpoint(flagged.withColumn("arena", F.explode(comparison_groups)))


class CandidateLists:
    """Candidate cache for one matching run. Each ``offers`` call must receive the documents left from the previous one."""

    def __init__(self):
        self._lists = None

    def offers(self, kinds: DataFrame) -> DataFrame:
        """Return each kind's top candidates, including its best partner and a tied candidate if one exists.

        The output columns are ``(task, is_left, doc, partner, sim, last_partner)``.
        """
        if self._lists is None:
            candidates = checkpoint_to_parquet(
                _new_lists(kinds.withColumn("asks", F.lit(True)))
            )
        else:
            available_entries = _filter_available_entries(self._lists, kinds)
            candidates = checkpoint_to_parquet(
                _new_lists(
                    _assign_comparison_groups(kinds, available_entries)
                ).unionByName(available_entries)
            )
        self._lists = candidates.filter("is_listed").drop("doc", "partner")
        return candidates.select(
            "task",
            "is_left",
            "doc",
            "partner",
            "sim",
            F.col("partner").alias("last_partner"),
        )
