"""Tests for the shuffle behavior of similarity queries. All texts are synthetic."""

import math
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from gristwork.limits import TILE_ROWS, TILE_TERMS
from gristwork.operators import similarity
from gristwork.operators.match_files import TaskFiles
from gristwork.plans import matching as plans
from gristwork.plans import matching_sql
from gristwork.sources.tables import LINE_SCHEMA, create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, rows, run_sql, sql_of, write_dataset
from tests.odd_rows import to_shuffled_lines
from tests.test_matching import generate_random_texts, task

SMALL_FILES = {
    i: task(generate_random_texts(i, 20), generate_random_texts(i + 99, 20))
    for i in range(30)
}
EDGE_CASE_FILES = {
    1: task(["aa aa bb", None, ""], ["AA", "?", "bb cc bb"]) + ["aa trailing"],
    2: [None, "aa", "*****", "aa"],
    3: ["2", "aa", "*****", "aa"],
    4: task([], []),
    5: task([None], [None]),
    6: task(generate_random_texts(1, 9), generate_random_texts(2, 9)),
}


def collect_with_shuffle_row_count(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a query and return its rows and the total number of shuffle records written by its jobs."""
    context = spark.sparkContext
    job_tag = uuid.uuid4().hex
    context.addJobTag(job_tag)
    try:
        result = rows(query())
    finally:
        context.removeJobTag(job_tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    job_ids = context._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    return result, sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stage_ids
    )


def test_scoring_single_tile_files_shuffles_lines_once(spark, tmp_path):
    lines = to_shuffled_lines(SMALL_FILES)
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    pairs, n_shuffled = collect_with_shuffle_row_count(
        spark, lambda: plans.cosine_similarity_join(spark, dataset_dir)
    )
    assert_same_rows(
        pairs, run_sql(dataset_dir, matching_sql.COSINE_SIMILARITY_JOIN)[1]
    )
    assert len(lines) <= n_shuffled < 1.1 * len(lines)


def test_ranking_single_tile_files_shuffles_lines_once(spark, tmp_path):
    lines = to_shuffled_lines(SMALL_FILES)
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    pairs, n_shuffled = collect_with_shuffle_row_count(
        spark, lambda: plans.top_ranked_pairs(spark, dataset_dir)
    )
    assert_same_rows(pairs, run_sql(dataset_dir, matching_sql.TOP_RANKED_PAIRS)[1])
    assert len(lines) <= n_shuffled < 1.1 * len(lines)


@pytest.mark.parametrize("k", [0, -1])
def test_ranking_returns_no_pairs_for_non_positive_k(spark, tmp_path, k):
    assert (
        rows(
            plans.top_ranked_pairs(
                spark,
                write_dataset(tmp_path, match_lines=to_shuffled_lines(EDGE_CASE_FILES)),
                k,
            )
        )
        == []
    )


def test_files_exceeding_line_or_text_limits_are_classified_as_large(
    spark, configure, either_join
):
    configure(TILE_TERMS, 100)
    files = {
        1: task(["aa"] * 3, ["aa"] * 3),
        2: task(["aa"] * 4, ["aa"] * 4),
        3: task(["aa " * 40], ["aa"]),
    }
    size_groups = TaskFiles(
        create_small_df(spark, to_shuffled_lines(files), LINE_SCHEMA)
    )._by_size(3)
    assert [
        rows(group.documents().select("file_id").distinct()) for group in size_groups
    ] == [[(1,)], [(2,), (3,)]]


@pytest.mark.parametrize("tile_rows", [1, 2048])
def test_scoring_nulls_duplicates_and_invalid_files_is_independent_of_tile_size(
    spark, tmp_path, configure, tile_rows
):
    configure(TILE_ROWS, tile_rows)
    lines = to_shuffled_lines(EDGE_CASE_FILES)
    lines += [line for line in lines if line[0] == 6 and line[1] % 300 == 100]
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    # The reference SQL identifies documents by position, so duplicate lines need unique positions in its input.
    renumbered_lines = [
        (file_id, 1000 * pos + i, text) for i, (file_id, pos, text) in enumerate(lines)
    ]
    reference_dir = write_dataset(tmp_path / "apart", match_lines=renumbered_lines)
    for query in (plans.cosine_similarity_join, plans.top_ranked_pairs):
        assert_same_rows(
            query(spark, dataset_dir), run_sql(reference_dir, sql_of(query))[1]
        )


def test_lines_with_null_file_id_have_nan_similarity(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, match_lines=to_shuffled_lines({None: task(["aa"], ["aa"])})
    )
    [(*pair, sim)] = plans.cosine_similarity_join(spark, dataset_dir).collect()
    assert pair == [None, 1, 1] and math.isnan(sim)


def test_self_join_shuffles_only_duplicate_and_candidate_vectors(
    spark, tmp_path, monkeypatch
):
    texts = (
        [f"a{i} b{i}" for i in range(200)]
        + ["one copy"] * 3
        + ["near " * 9 + "this", "near " * 9 + "that"]
    )
    dedup_counts = []
    join_counts = []
    original_dedup = similarity._one_per_kind
    original_score = similarity._scored

    def spy_score(candidates_df, vector_lookup, min_sim):
        join_counts.append(vector_lookup.table.count())
        return original_score(candidates_df, vector_lookup, min_sim)

    monkeypatch.setattr(
        similarity,
        "_one_per_kind",
        lambda df: dedup_counts.append(df.count()) or original_dedup(df),
    )
    monkeypatch.setattr(similarity, "_scored", spy_score)
    pairs_df = plans.cosine_self_join(
        spark, write_dataset(tmp_path, corpus_lines=enumerate(texts))
    )
    assert_same_rows(pairs_df, brute_force.similar_pairs(texts, 0.8))
    assert (dedup_counts, join_counts) == ([3], [2])


def test_self_join_handles_edge_cases_and_split_duplicates_with_hash_collisions(
    spark, tmp_path, configure, monkeypatch
):
    configure(TILE_ROWS, 1)
    monkeypatch.setattr(similarity, "_FILTER_SLOTS", 16)
    texts = (
        generate_random_texts(5, 30, 40)
        + [None, None, "", "?"]
        + [f"twice{i} over" for i in range(6)] * 2
    )
    # Two lines with the same ID form a single document containing the terms of both.
    lines = [*enumerate(texts), (99, "twice0 over"), (99, "twice0 over")]
    actual = rows(
        plans.cosine_self_join(spark, write_dataset(tmp_path, corpus_lines=lines))
    )
    expected = brute_force.similar_pairs([text or "" for _, text in lines], 0.8)
    n = len(texts)
    assert_same_rows(
        actual,
        [
            (left, 99 if right == n else right, sim)
            for left, right, sim in expected
            if right <= n
        ],
    )
