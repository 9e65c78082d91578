"""Greedy one-to-one matching: select pairs best first, skipping any with an already matched document.

Pairs are ordered by similarity, then by left and right document ID. The order is strict, so a pair that ranks first at
both endpoints is always selected (Preis 1999), and the sequential result can be computed in parallel.

A task that fits in one tile is solved in one step. Larger tasks are reduced iteratively until they fit:

* Documents with identical vectors form a duplicate group (``kind``). Each kind finds its best partner, and mutual best
  matches are accepted, pairing their duplicates in bulk regardless of how many there are. Terms absent from the other
  side are dropped first, so documents that differ only in those terms also count as duplicates.
* If few matches are mutual because many documents compete for the same partners, those documents are paired by rank
  for as long as the result is provably correct; see ``match_queues``.
* If that also makes little progress, the top-scoring documents of each side (the frontier) are matched in one tile,
  accepting only pairs that no document outside the frontier could affect.

Only top candidates are shuffled, never all pairs of a task. They are cached between passes; see ``match_lists``.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristwork.limits import TILE_ROWS, TILE_TERMS
from gristwork.operators.batches import to_numpy
from gristwork.operators.lookup import Lookup
from gristwork.operators.match_lists import CandidateLists
from gristwork.operators.match_queues import doubted_in_tiles, match_within_queues
from gristwork.operators.ordering import add_row_numbers, top_k_per_group
from gristwork.operators.similarity import (
    similarity_join_across_sides,
    vector_fingerprint,
)
from gristwork.operators.tiles import (
    PAIR_SCHEMA,
    Tile,
    find_oversized_groups,
    map_groups,
    map_tiles,
    score,
    quantize_similarities,
)
from gristwork.workspace import checkpoint, scratch_path, checkpoint_to_parquet

_DOC = ["task", "is_left", "doc"]
_KIND = ["task", "is_left", "kind"]

# Maximum frontier size per side: the largest top-k that Spark computes without shuffling a whole group to one task.
_FRONT_ROWS = 1000
# A pass that matches less than this fraction of its documents falls back to queue matching, then frontier matching.
_SLOW_SHARE = 0.1

# Takes one document per kind and returns candidates from the same task and comparison group (``arena``), including
# each document's best, as ``(task, is_left, doc, partner, sim, last_partner)``. A row may represent several tied
# candidates, in which case ``partner`` is the first and ``last_partner`` is the last.
CandidateFinder = Callable[[DataFrame], DataFrame]


def greedy_match_indices(
    scores: np.ndarray, can_match: Callable[[int, int, int], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the greedy matching, using nearest-neighbour chains to find mutual pairs.

    ``can_match(side, index, partner)`` returns whether a row (side 0) or column (side 1) may match that partner. If
    its best partner is rejected, it stays undecided, as does every row or column that depends on it.
    """
    scores_by_side = (scores, np.ascontiguousarray(scores.T))
    matched = [np.zeros(len(side_scores)) for side_scores in scores_by_side]
    undecided = [np.zeros(len(side_scores), bool) for side_scores in scores_by_side]
    pairs = []
    for row in range(len(scores)):
        chain = [] if matched[0][row] or undecided[0][row] else [row]
        while chain:
            side, index = (len(chain) - 1) % 2, chain[-1]
            partner = int((scores_by_side[side][index] - matched[1 - side]).argmax())
            if (
                matched[1 - side][partner]
                or undecided[1 - side][partner]
                or not can_match(side, index, partner)
            ):
                undecided[side][chain.pop()] = True
            elif len(chain) > 1 and chain[-2] == partner:
                matched[side][index] = matched[1 - side][partner] = np.inf
                pairs.append((partner, index) if side else (index, partner))
                del chain[-2:]
            else:
                chain.append(partner)
    rows, columns = np.array(pairs, np.int64).reshape(-1, 2).T
    return rows, columns


def _solve(docs: DataFrame, min_sim: float) -> DataFrame:
    """Match each task in one tile, rejecting partners that rank below a document's best outside candidate (``rival``)."""
    min_score = quantize_similarities(min_sim)

    def match_tile(tile: Tile) -> list:
        scores = quantize_similarities(tile.sims)
        doc_ids, rival_ids, rival_scores = (
            [to_numpy(tile.left[name]), to_numpy(tile.right[name])]
            for name in ("doc", "rival", "rival_score")
        )

        def can_match(side: int, index: int, partner: int) -> bool:
            pair_score = scores[partner, index] if side else scores[index, partner]
            return pair_score >= min_score and (pair_score, rival_ids[side][index]) > (
                rival_scores[side][index],
                doc_ids[1 - side][partner],
            )

        return tile.pairs(*greedy_match_indices(scores, can_match))

    vectors = docs.select(*_DOC, "terms", "weights", "rival", "rival_score").fillna(
        -1, ["rival", "rival_score"]
    )
    return map_groups(vectors, ["task"], match_tile, PAIR_SCHEMA)


def _find_tile_candidates(kinds: DataFrame, *within: str) -> DataFrame:
    def find_best_in_tile(tile: Tile) -> list:
        scores = quantize_similarities(tile.sims)
        left = to_numpy(tile.left["doc"])
        right = to_numpy(tile.right["doc"])
        side_results = []
        for is_left, docs, partners, axis in (
            (True, left, right, 1),
            (False, right, left, 0),
        ):
            is_best = scores == scores.max(axis, keepdims=True)
            first = partners[is_best.argmax(axis)]
            last = partners[::-1][np.flip(is_best, axis).argmax(axis)]
            side_results.append(
                [np.full(len(docs), is_left), docs, first, tile.sims.max(axis), last]
            )
        return [np.concatenate(column) for column in zip(*side_results)]

    schema = (
        "is_left boolean, doc bigint, partner bigint, sim double, last_partner bigint"
    )
    vectors = kinds.select(*_DOC, "arena", *within, "terms", "weights")
    return map_tiles(vectors, ["task", "arena", *within], find_best_in_tile, schema)


def _find_edge_candidates(edges: DataFrame, kinds: DataFrame) -> DataFrame:
    representatives = Lookup(
        kinds.select("is_left", "kind", F.struct("task", "arena", "doc").alias("head")),
        "is_left",
        "kind",
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        keyed_edges = edges.withColumns(
            {"is_left": F.lit(side == "left"), "kind": F.col(f"{side}_kind")}
        )
        edges = representatives.join(
            keyed_edges, [f"{other_side}_kind"], "inner"
        ).withColumnRenamed("head", side)
    both_directions = F.expr(
        "inline(array((true, left.doc, right.doc), (false, right.doc, left.doc)))"
    )
    active_edges = edges.filter(F.col("left.arena") == F.col("right.arena"))
    candidates = active_edges.select(
        "left.task", both_directions.alias("is_left", "doc", "partner"), "sim"
    )
    return candidates.withColumn("last_partner", F.col("partner"))


def _find_best_partners(
    docs: DataFrame, comparison_group: Column, offers: CandidateFinder
) -> DataFrame:
    """Return the first ``doc``, best ``partner`` and an ``is_tied`` flag for each kind in each comparison group."""
    kinds = checkpoint(
        docs.groupBy(*_KIND, comparison_group.alias("arena")).agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("n_copies"),
            F.first("terms").alias("terms"),
            F.first("weights").alias("weights"),
        )
    )
    sim_score = score(F.col("sim"))
    candidates_by_doc = offers(kinds).groupBy(*_DOC)
    best_partners = candidates_by_doc.agg(
        F.max("sim").alias("sim"),
        F.min_by("partner", F.struct(-sim_score, "partner")).alias("partner"),
        F.max_by("last_partner", F.struct(sim_score, "last_partner")).alias(
            "last_partner"
        ),
    )
    is_tied = F.col("partner") != F.col("last_partner")
    return (
        kinds.drop("terms", "weights")
        .join(best_partners, _DOC)
        .withColumn("is_tied", is_tied)
    )


def _verdicts(docs: DataFrame, offers: CandidateFinder) -> Lookup:
    """Return the best ``edge`` and its number of confirmed matches (``n_taken``) for each kind with a candidate."""
    edge = F.when(F.col("is_left"), F.array("doc", "partner")).otherwise(
        F.array("partner", "doc")
    )
    best_partners = _find_best_partners(docs, F.lit(True), offers).withColumn(
        "edge", edge
    )
    edge_window = Window.partitionBy("task", "edge")
    # On a tie, the competing kind could outrank later duplicates, so only the first pair is confirmed.
    n_confirmed = F.when(F.bool_or("is_tied").over(edge_window), 1).otherwise(
        F.min("n_copies").over(edge_window)
    )
    n_matched = F.when(F.count("*").over(edge_window) == 2, n_confirmed).otherwise(0)
    return Lookup(
        best_partners.select(
            *_KIND,
            F.col("doc").alias("first_copy"),
            "edge",
            "sim",
            "n_copies",
            n_matched.alias("n_taken"),
        ),
        *_KIND,
        settled=F.try_divide(F.sum("n_taken"), F.sum("n_copies")),
        takes_copies=F.max("n_taken") > 1,
    )


def _select_mutual_matches(
    docs: DataFrame, best_edges: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Return the mutual best matches, and the remaining matchable documents with their best ``edge`` and ``sim``."""
    with_edges = best_edges.join(docs, ["doc"], "inner")
    if best_edges.measures["takes_copies"]:
        numbered = add_row_numbers(with_edges, "copy_no", ["doc"], _KIND)
    else:
        # At most the first document of each kind is matched, so later duplicates don't need exact row numbers.
        numbered = with_edges.withColumn(
            "copy_no", (F.col("doc") > F.col("first_copy")).cast("int")
        )
    is_matched = F.col("copy_no") < F.col("n_taken")
    docs_by_pair = numbered.filter(is_matched).groupBy("task", "edge", "copy_no")
    matches = docs_by_pair.agg(
        F.max(F.when(F.col("is_left"), F.col("doc"))).alias("left_doc"),
        F.max(F.when(~F.col("is_left"), F.col("doc"))).alias("right_doc"),
        F.max("sim").alias("sim"),
    )
    # Documents that share no term with the other side are interchangeable, so clear their vectors to form one kind.
    vector_cols = {
        name: F.when(F.col("sim") > 0, F.col(name)).otherwise(F.array())
        for name in ("terms", "weights")
    }
    unmatched = (
        numbered.filter(~is_matched)
        .withColumns(vector_cols)
        .select(*_DOC, "terms", "weights", "edge", "sim")
    )
    return matches.drop("edge", "copy_no"), checkpoint_to_parquet(
        unmatched.withColumn("kind", vector_fingerprint())
    )


def _assign_queues(docs: DataFrame, best_edges: Lookup) -> DataFrame:
    """Add ``queue``: the best partner's ID for a left document, or the best partner's queue for a right document."""
    left_preferences = best_edges.table.filter("is_left").selectExpr(
        "task", "edge[0] AS left_end", "edge[1] AS queue"
    )
    keyed_docs = docs.withColumn("left_end", F.col("edge")[0])
    return (
        Lookup(left_preferences, "task", "left_end")
        .join(keyed_docs, ["doc"])
        .fillna(-1, "queue")
        .drop("left_end")
    )


def _take_front(
    docs: DataFrame, offers: CandidateFinder, min_sim: float
) -> tuple[DataFrame, DataFrame]:
    """Match the documents with the highest ``sim`` and return the confirmed pairs and the unmatched documents."""
    spark = docs.sparkSession
    frontier_size = min(_FRONT_ROWS, TILE_ROWS.of(spark))
    side_keys = ["task", "is_left"]
    top_docs = top_k_per_group(
        docs,
        "place",
        frontier_size,
        [score(F.col("sim")).desc(), F.col("doc")],
        side_keys,
    )
    terms_before = F.sum(F.size("terms")).over(
        Window.partitionBy(*side_keys).orderBy("place")
    ) - F.size("terms")
    frontier = top_docs.select(
        *_DOC, (terms_before < TILE_TERMS.of(spark)).alias("in_front")
    )
    flagged = checkpoint(
        docs.drop("edge", "sim").join(frontier, _DOC, "left").fillna(False, "in_front")
    )

    # Compare each side's frontier with the other side's non-frontier documents in a separate comparison group.
    best_partners = _find_best_partners(
        flagged, F.col("in_front") == F.col("is_left"), offers
    )
    rivals = best_partners.filter(F.col("arena") == F.col("is_left"))
    rivals = rivals.select(
        *_KIND,
        F.col("partner").alias("rival"),
        score(F.col("sim")).alias("rival_score"),
    )
    matches = checkpoint(
        _solve(flagged.filter("in_front").join(rivals, _KIND, "left"), min_sim)
    )
    return matches, get_unmatched_docs(docs, matches)


def get_unmatched_docs(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the documents that do not appear in ``matches``, checkpointed to Parquet."""
    matched_docs = matches.selectExpr(
        "task", "stack(2, true, left_doc, false, right_doc) AS (is_left, doc)"
    )
    return checkpoint_to_parquet(docs.join(matched_docs, _DOC, "left_anti"))


def keep_shared_terms(docs: DataFrame) -> DataFrame:
    """Drop terms found on only one side of a task, which cannot affect scores, and add the ``kind`` fingerprint."""
    doc_terms = docs.select(*_DOC, F.posexplode("terms").alias("place", "term"))
    term_flags = doc_terms.groupBy("task", "term").agg(
        (F.min("is_left") != F.max("is_left")).alias("on_both")
    )
    shared_terms = Lookup(
        term_flags.filter("on_both").drop("on_both"), "task", "term"
    ).join(doc_terms, ["doc"], "inner")
    positions = shared_terms.groupBy(_DOC).agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )

    def select_shared_elements(col_name: str) -> Column:
        return F.coalesce(
            F.transform("places", lambda index: F.col(col_name)[index]), F.array()
        )

    pruned = docs.join(positions.hint("merge"), _DOC, "left")
    pruned = pruned.withColumns(
        {name: select_shared_elements(name) for name in ("terms", "weights")}
    ).drop("places")
    return checkpoint(pruned.withColumn("kind", vector_fingerprint()))


def _match_small_tasks(
    docs: DataFrame, min_sim: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matches of tasks that fit in one tile, and the documents of larger tasks (``None`` if there are none)."""
    large_tasks = find_oversized_groups(docs, ["task"])
    with_sizes = large_tasks.join(docs, ["doc"])
    fits_tile = F.col("left_blocks").isNull()
    matches = _solve(
        with_sizes.filter(fits_tile).withColumns(
            {"rival": F.lit(-1), "rival_score": F.lit(-1)}
        ),
        min_sim,
    )
    return matches, (
        None
        if large_tasks.is_empty
        else with_sizes.filter(~fits_tile).select(docs.columns)
    )


def _match_large_tasks(
    docs: DataFrame,
    offers: CandidateFinder,
    find_rivals: CandidateFinder,
    find_conflicts: Callable,
    min_sim: float,
) -> DataFrame:
    """Iteratively match tasks that do not fit in one tile.

    ``offers`` is called once per pass on all documents. ``find_rivals`` is called on a frontier's comparison groups.
    """
    spark = docs.sparkSession
    matches_path = scratch_path(spark, "matches")
    while docs is not None:
        best_edges = _verdicts(docs, offers)
        matches, unmatched = _select_mutual_matches(docs, best_edges)
        if not best_edges.is_empty and best_edges.measures["settled"] < _SLOW_SHARE:
            queue_matches = match_within_queues(
                _assign_queues(unmatched, best_edges), find_conflicts, min_sim
            )
            has_low_match_rate = (
                2 * queue_matches.count() < _SLOW_SHARE * unmatched.count()
            )
            matches = matches.unionByName(queue_matches)
            unmatched = get_unmatched_docs(unmatched, queue_matches)
            if has_low_match_rate:
                frontier_matches, unmatched = _take_front(
                    unmatched, find_rivals, min_sim
                )
                matches = matches.unionByName(frontier_matches)
        small_task_matches, docs = _match_small_tasks(
            unmatched.drop("edge", "sim"), min_sim
        )
        small_task_matches.unionByName(matches).write.mode("append").parquet(
            matches_path
        )
    return spark.read.parquet(matches_path)


def match_tasks(docs: DataFrame) -> DataFrame:
    """Match the left and right documents of each task and return ``(task, left_doc, right_doc, sim)``.

    Zero-similarity pairs are eligible, so every document on the smaller side is matched. ``docs`` has the columns
    ``(task, is_left, doc, terms, weights)``. It is read several times, so it should be a checkpoint or a table.
    """
    small_task_matches, large_task_docs = _match_small_tasks(docs, 0.0)
    if large_task_docs is None:
        return small_task_matches
    pruned = keep_shared_terms(large_task_docs)
    return small_task_matches.unionByName(
        _match_large_tasks(
            pruned,
            CandidateLists().offers,
            _find_tile_candidates,
            doubted_in_tiles,
            0.0,
        )
    )


def match_pool(docs: DataFrame, min_sim: float) -> DataFrame:
    """Match one large pool ``(is_left, doc, terms, weights)`` using pairs with a similarity of at least ``min_sim``.

    The similarity join requires ``doc`` to be unique across both sides and ``terms`` to be sorted rarest first. It runs
    once to build a sparse neighbour list per document; near-duplicate clusters (``crowd``) are scored in tiles instead.
    """
    small_task_matches, large_task_docs = _match_small_tasks(
        checkpoint(docs.withColumn("task", F.lit(0))), min_sim
    )
    if large_task_docs is None:
        return small_task_matches.drop("task")
    pool = keep_shared_terms(large_task_docs)
    edges, clusters = map(checkpoint, similarity_join_across_sides(pool, min_sim))
    has_no_clusters = clusters.isEmpty()

    def find_conflicts(with_proposals: DataFrame) -> DataFrame:
        """Return documents with a neighbour scoring at least ``mate_score``, plus conflicts found in cluster tiles."""
        kinds = checkpoint(
            with_proposals.groupBy(*_KIND, F.lit(True).alias("arena")).agg(
                F.min("doc").alias("doc")
            )
        )
        best_scores = (
            _find_edge_candidates(edges, kinds)
            .groupBy(_DOC)
            .agg(score(F.max("sim")).alias("listed_score"))
        )
        with_scores = Lookup(
            kinds.join(best_scores, _DOC).select(*_KIND, "listed_score"), *_KIND
        ).join(with_proposals, ["doc"], "inner")
        clustered_docs = checkpoint(
            Lookup(clusters, "is_left", "kind").join(with_proposals, ["doc"], "inner")
        )
        return (
            with_scores.filter("listed_score >= mate_score")
            .select(_DOC)
            .union(doubted_in_tiles(clustered_docs, "crowd"))
        )

    def find_candidates(kinds: DataFrame) -> DataFrame:
        edge_candidates = _find_edge_candidates(edges, kinds)
        if has_no_clusters:
            return edge_candidates
        cluster_candidates = _find_tile_candidates(
            checkpoint(kinds.join(clusters, ["is_left", "kind"])), "crowd"
        )
        return edge_candidates.unionByName(
            cluster_candidates.filter(
                score(F.col("sim")) >= score(F.lit(min_sim))
            ).select(edge_candidates.columns)
        )

    return _match_large_tasks(
        pool, find_candidates, find_candidates, find_conflicts, min_sim
    ).drop("task")
