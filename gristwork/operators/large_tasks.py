"""Matching and ranking for tasks of any size, avoiding all-pairs scoring on very large tasks.

Both operations process a task's pairs in descending order of similarity, so pairs above a threshold come first, and
a similarity join finds them without scoring the rest. Only the unresolved remainder is scored in tiles; the result
is the same as scoring all pairs.

The input is a checkpoint of ``(task, side_size, is_left, doc, terms, weights)``, with terms ordered rarest first.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.limits import TASK_ROWS
from gristwork.operators.lookup import Lookup
from gristwork.operators.matching import (
    match_pool,
    match_tasks,
    keep_shared_terms,
    get_unmatched_docs,
)
from gristwork.operators.ordering import add_row_numbers, top_k_per_group
from gristwork.operators.similarity import similarity_join_across_sides
from gristwork.operators.tiles import best_pairs, pair_order, score
from gristwork.workspace import checkpoint, checkpoint_to_parquet

# These thresholds only affect performance. Matching works best when most matches exceed its threshold. Ranking
# needs only a few pairs, so it tries progressively lower thresholds.
_MATCHING_SIM = 0.5
_RANKING_SIMS = (0.8, 0.4, 0.2, 0.1, 0.01)


def _pool_large_tasks(docs: DataFrame) -> DataFrame | None:
    """Combine the very large tasks into one pool, or return ``None`` if there are none.

    Terms are hashed with their task, so no pair spans two tasks.
    """
    large_task_docs = docs.filter(F.col("side_size") > TASK_ROWS.of(docs.sparkSession))
    if large_task_docs.isEmpty():
        return None
    namespaced = large_task_docs.withColumn(
        "terms", F.transform("terms", lambda term: F.xxhash64("task", term))
    )
    return add_row_numbers(
        namespaced.withColumnRenamed("doc", "task_doc"),
        "doc",
        ["task", "is_left", "task_doc"],
    )


def match_close_first(docs: DataFrame) -> DataFrame:
    """Return the greedy matching ``(task, left_doc, right_doc, sim)`` for each task."""
    pool = _pool_large_tasks(docs)
    if pool is None:
        return match_tasks(docs)
    pairs = match_pool(pool.select("is_left", "doc", "terms", "weights"), _MATCHING_SIM)
    left_docs = pool.selectExpr("doc AS left_doc", "task", "task_doc AS left_in_task")
    right_docs = pool.selectExpr("doc AS right_doc", "task_doc AS right_in_task")
    joined = pairs.join(left_docs, "left_doc").join(right_docs, "right_doc")
    matches = checkpoint(
        joined.selectExpr(
            "task", "left_in_task AS left_doc", "right_in_task AS right_doc", "sim"
        )
    )
    return matches.unionByName(match_tasks(get_unmatched_docs(docs, matches)))


def _top_k_candidates(pool: DataFrame, k: int, min_sim: float) -> DataFrame:
    """Return the candidate documents for each task's top ``k`` pairs at the ``min_sim`` threshold.

    A candidate belongs to one of the task's top ``k`` edges or to a ``crowd`` group from the similarity join.
    """
    edges, groups = similarity_join_across_sides(pool, min_sim)
    left_docs = pool.filter("copy_no = 1 AND is_left").selectExpr(
        "task", "kind AS left_kind", "doc AS left_doc"
    )
    right_docs = pool.filter("copy_no = 1 AND NOT is_left").selectExpr(
        "kind AS right_kind", "doc AS right_doc"
    )
    joined = edges.join(left_docs, "left_kind").join(right_docs, "right_kind")
    top_edges = top_k_per_group(joined, "place", k, pair_order(), ["task"])
    endpoints = top_edges.selectExpr(
        "stack(2, true, left_kind, false, right_kind) AS (is_left, kind)"
    )
    return checkpoint(
        pool.join(
            endpoints.unionByName(groups.drop("crowd")).distinct(), ["is_left", "kind"]
        )
    )


def _top_k_pairs(pool: DataFrame, k: int) -> DataFrame:
    return best_pairs(
        pool.selectExpr("task", "is_left", "task_doc AS doc", "terms", "weights"),
        ["task"],
        k,
    )


def rank_close_first(docs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs ``(task, left_doc, right_doc, sim, pair_rank)`` for each task."""
    pool = _pool_large_tasks(docs)
    results = [
        best_pairs(
            docs.filter(F.col("side_size") <= TASK_ROWS.of(docs.sparkSession)),
            ["task"],
            k,
        )
    ]
    if pool is None:
        return results[0]
    pool = checkpoint_to_parquet(
        top_k_per_group(
            keep_shared_terms(pool),
            "copy_no",
            k,
            [F.col("doc")],
            ["task", "is_left", "kind"],
        )
    )
    for min_sim in _RANKING_SIMS:
        top_pairs = checkpoint(_top_k_pairs(_top_k_candidates(pool, k, min_sim), k))
        kth_pairs = top_pairs.filter(
            (F.col("pair_rank") == k) & (score(F.col("sim")) >= score(F.lit(min_sim)))
        )
        resolved_tasks = Lookup(
            kth_pairs.select("task", F.lit(True).alias("is_decided")), "task"
        )
        results.append(
            resolved_tasks.join(top_pairs, ["pair_rank"], "inner").drop("is_decided")
        )
        pool = checkpoint_to_parquet(
            resolved_tasks.join(pool, ["doc"])
            .filter("is_decided IS NULL")
            .drop("is_decided")
        )
        if pool.isEmpty():
            break
    else:
        results.append(_top_k_pairs(pool, k))
    return reduce(DataFrame.unionByName, results)
