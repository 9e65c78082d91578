import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from gristwork.jobs.matching import answer_tasks
from gristwork.limits import TASK_ROWS, TILE_ROWS, TILE_TERMS
from gristwork.operators import large_tasks, match_lists, matching, similarity
from gristwork.operators.similarity import (
    similarity_join_across_sides,
    vector_fingerprint,
)
from gristwork.operators.tfidf import build_sparse_vectors
from gristwork.operators.tiles import sparse_product
from gristwork.plans import matching as plans
from gristwork.plans import matching_sql
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import LINE_SCHEMA, read_table, create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, rows, run_sql, write_dataset
from tests.odd_rows import TASK_FILES, to_shuffled_lines


def task(left: list[str], right: list[str]) -> list[str]:
    return [str(len(left)), *left, "*****", *right]


def generate_random_texts(
    seed: int, n_texts: int, vocab_size: int = 14, max_words: int = 5
) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(
            f"w{int(vocab_size ** rng.random())}"
            for _ in range(rng.randint(0, max_words))
        )
        for _ in range(n_texts)
    ]


# Tasks in which many documents compete for the same matches.
COMPETING_MATCH_FILES = {
    1: task(generate_random_texts(1, 24), generate_random_texts(2, 24)),
    2: task(
        ["same text"] * 9 + ["other"] * 3, ["other words"] * 4 + ["same text here"] * 8
    ),
    3: task(
        [f"one shared part l{i}" for i in range(14)],
        [f"one shared part r{i}" for i in range(14)],
    ),
    4: task(["hub word"] * 12, ["hub word" + f" x{i}" * (i % 5) for i in range(12)]),
    5: task(
        [f"l{i}" for i in range(13)], [f"r{i}" if i % 3 else "" for i in range(13)]
    ),
    6: task(["aa bb", "aa cc"] * 6, ["aa"] * 7 + ["bb cc"] * 5),
    7: task(["small"], ["small"]),
}


@given(
    arrays(
        np.float64,
        array_shapes(min_dims=2, max_dims=2, max_side=7),
        elements=st.sampled_from([0.0, 1.0, 2.0, 3.0]),
    )
)
@settings(deadline=None)
def test_greedy_match_indices_equal_brute_force(scores):
    expected = brute_force.greedy_match(
        (row, column, score) for (row, column), score in np.ndenumerate(scores)
    )
    assert sorted(
        zip(*matching.greedy_match_indices(scores, lambda *_: True))
    ) == sorted(pair[:2] for pair in expected)


@given(
    arrays(
        np.float64,
        array_shapes(min_dims=2, max_dims=2, max_side=7),
        elements=st.sampled_from([0.0, 1e-9, 1.0]),
    )
)
@settings(deadline=None)
def test_top_candidates_have_highest_scores_with_ties_broken_by_index(sims):
    query_block, candidate_block = (
        pa.table(
            {
                "is_left": [True] * n,
                "kind": range(n),
                "doc": range(n),
                "asks": np.arange(n) % 3 > 0,
            }
        )
        for n in sims.shape
    )
    actual = match_lists._top_partners(
        query_block, candidate_block, sims, 3
    ).to_pydict()
    top_indices = np.argsort(-sims, kind="stable")[:, :3]
    expected = [
        (row, column)
        for row in range(len(sims))
        if row % 3
        for column in sorted(top_indices[row])
    ]
    assert sorted(zip(actual["doc"], actual["partner"])) == expected


def test_matching_is_greedy_not_globally_optimal():
    assert sorted(
        zip(
            *matching.greedy_match_indices(
                np.array([[0.9, 0.8], [0.8, 0.1]]), lambda *_: True
            )
        )
    ) == [(0, 0), (1, 1)]


def test_sparse_product_handles_common_and_rare_terms():
    rng = np.random.default_rng(0)
    dense = [
        rng.random((n, 3000)) * (rng.random((n, 3000)) < np.linspace(0.3, 0, 3000))
        for n in (90, 70)
    ]
    dense = [matrix / np.linalg.norm(matrix, axis=1, keepdims=True) for matrix in dense]
    blocks = [
        pa.table(
            {
                "terms": [np.flatnonzero(row) for row in matrix],
                "weights": [row[row > 0] for row in matrix],
            }
        )
        for matrix in dense
    ]
    np.testing.assert_allclose(sparse_product(*blocks), dense[0] @ dense[1].T)


def test_answers_are_sorted_by_left_document_and_invalid_files_are_reported(
    spark, tmp_path
):
    answers_df = answer_tasks(
        create_small_df(spark, to_shuffled_lines(TASK_FILES), LINE_SCHEMA),
        str(tmp_path),
    )
    first_file_matches = [
        (right_no, round(sim, 6))
        for file_id, _, right_no, sim in rows(answers_df)
        if file_id == 1
    ]
    assert first_file_matches == [(2, 0.745710), (4, 0.486937), (1, 0.948683), (3, 0.0)]
    stored_keys = [
        row[:2]
        for path in sorted(answers_df.inputFiles())
        for row in spark.read.parquet(path).collect()
    ]
    assert stored_keys == sorted(stored_keys)
    reasons = dict(
        CommitFolder(spark, str(tmp_path))
        .latest("rejected")
        .select("file_id", "reason")
        .collect()
    )
    assert {
        file_id for file_id, reason in reasons.items() if "not a count" in reason
    } == {5, 7}
    assert {
        file_id for file_id, reason in reasons.items() if "fewer lines" in reason
    } == {4, 6, 8}


def test_sample_matches_equal_brute_force(spark, data_dir):
    lines = rows(read_table(spark, data_dir, "match_lines"))
    assert_same_rows(
        plans.match_documents(spark, data_dir), brute_force.match_files(lines)
    )
    assert_same_rows(
        plans.match_documents_pooled(spark, data_dir),
        brute_force.match_pool(lines, 0.5),
    )


def test_hashed_matches_approximate_exact_matches(spark, data_dir):
    lines = rows(read_table(spark, data_dir, "match_lines"))
    exact = rows(brute_force.match_files(lines))
    hashed = rows(plans.match_documents_hashed(spark, data_dir))
    assert sorted((file_id, right_no) for file_id, _, right_no, _ in hashed) == [
        pair[:2] for pair in exact
    ]
    assert sum(a[:3] != b[:3] for a, b in zip(exact, hashed)) <= 0.05 * len(exact)
    assert brute_force.total_score(lines, hashed) >= 0.98 * brute_force.total_score(
        lines, exact
    )


@pytest.mark.parametrize("limit, value", [(TILE_ROWS, 6), (TILE_TERMS, 20)])
def test_multi_tile_matches_equal_brute_force(spark, tmp_path, configure, limit, value):
    configure(limit, value)
    lines = to_shuffled_lines(COMPETING_MATCH_FILES)
    assert_same_rows(
        plans.match_documents(spark, write_dataset(tmp_path, match_lines=lines)),
        brute_force.match_files(lines),
    )


def test_slow_progress_fallback_matches_equal_brute_force(
    spark, tmp_path, configure, monkeypatch
):
    configure(TILE_ROWS, 5)
    monkeypatch.setattr(matching, "_SLOW_SHARE", 2)
    sizes = {i: (6 + i % 14, 3 + i % 9, 1 + i % 4) for i in range(250)}
    lines = to_shuffled_lines(
        {
            i: task(
                generate_random_texts(i, *size), generate_random_texts(i + 999, *size)
            )
            for i, size in sizes.items()
        }
    )
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    assert_same_rows(
        plans.match_documents(spark, dataset_dir), brute_force.match_files(lines)
    )


def test_multi_tile_pooled_matches_equal_brute_force(
    spark, tmp_path, configure, either_join
):
    configure(TILE_ROWS, 16)
    lines = to_shuffled_lines(COMPETING_MATCH_FILES)
    matched_df = plans.match_documents_pooled(
        spark, write_dataset(tmp_path, match_lines=lines), min_sim=0.3
    )
    assert_same_rows(matched_df, brute_force.match_pool(lines, 0.3))


def test_pooled_matching_groups_near_duplicates_instead_of_enumerating_pairs(
    spark, tmp_path, configure
):
    configure(TILE_ROWS, 64)
    left, right = (
        [
            f"aa bb cc dd ee ff gg hh {text}"
            for text in generate_random_texts(seed, 150, 60, 3)
        ]
        for seed in (5, 6)
    )
    docs = [(i, i < len(left), text) for i, text in enumerate(left + right)]
    docs += [
        (1000 + i, True, text)
        for i, text in enumerate(generate_random_texts(7, 900, 60))
    ]
    vectors_df = build_sparse_vectors(
        create_small_df(spark, docs, "doc bigint, is_left boolean, text string"),
        rarest_first=True,
    )
    edges_df, dense_groups_df = similarity_join_across_sides(
        vectors_df.withColumn("kind", vector_fingerprint()), 0.5
    )
    assert (
        dense_groups_df.count() > 0 and edges_df.count() < len(left) * len(right) / 10
    )

    lines = to_shuffled_lines(
        {
            1: task(left, right),
            2: task(
                generate_random_texts(7, 150, 60), generate_random_texts(8, 150, 60)
            ),
        }
    )
    matched_df = plans.match_documents_pooled(
        spark, write_dataset(tmp_path, match_lines=lines)
    )
    assert_same_rows(matched_df, brute_force.match_pool(lines, 0.5))


def test_exact_duplicates_are_matched_in_one_pass(
    spark, tmp_path, configure, monkeypatch
):
    configure(TILE_ROWS, 4)
    monkeypatch.setattr(
        matching,
        "_take_front",
        lambda *_: pytest.fail("copies should not need the front"),
    )
    dataset_dir = write_dataset(
        tmp_path,
        match_lines=to_shuffled_lines(
            {1: task(["the same text"] * 3000, ["the same text too"] * 3000)}
        ),
    )
    assert [pair[1:3] for pair in rows(plans.match_documents(spark, dataset_dir))] == [
        (i, i) for i in range(1, 3001)
    ]
    assert [
        pair[3] for pair in rows(plans.match_documents_pooled(spark, dataset_dir))
    ] == list(range(1, 3001))


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per matching pass over the large tasks."""
    calls, original_fn = [], matching._verdicts
    monkeypatch.setattr(
        matching, "_verdicts", lambda *args: calls.append(1) or original_fn(*args)
    )
    return calls


def test_lines_differing_only_in_unique_terms_are_matched_in_one_pass(
    spark, tmp_path, passes
):
    left, right = ([f"one shared part {side}{i}" for i in range(8000)] for side in "lr")
    matched_df = plans.match_documents(
        spark,
        write_dataset(tmp_path, match_lines=to_shuffled_lines({1: task(left, right)})),
    )
    assert [pair[1:3] for pair in rows(matched_df)] == [(i, i) for i in range(1, 8001)]
    assert len(passes) == 1


@pytest.mark.parametrize("pooled", [False, True])
def test_near_duplicates_with_unequal_weights_are_matched_in_one_pass(
    spark, tmp_path, configure, passes, pooled
):
    configure(TILE_ROWS, 32)
    rng = random.Random(0)

    def generate_near_duplicates(prefix: str) -> list[str]:
        suffixes = (
            "".join(f" {prefix}{i}x{j}" * rng.randrange(7) for j in range(4))
            for i in range(240)
        )
        return [
            f"shared part{i % 2} " * 60 + suffix for i, suffix in enumerate(suffixes)
        ]

    lines = to_shuffled_lines(
        {1: task(generate_near_duplicates("l"), generate_near_duplicates("r"))}
    )
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    if pooled:
        assert_same_rows(
            plans.match_documents_pooled(spark, dataset_dir),
            brute_force.match_pool(lines, 0.5),
        )
    else:
        assert_same_rows(
            plans.match_documents(spark, dataset_dir), brute_force.match_files(lines)
        )
    assert len(passes) == 1


def test_later_passes_rescore_only_documents_with_exhausted_candidates(
    spark, tmp_path, configure, monkeypatch
):
    configure(TILE_ROWS, 64)
    monkeypatch.setattr(match_lists, "_CUT_PLACE", 5)
    scored_fractions = []
    original_new_lists = match_lists._new_lists

    def spy_new_lists(docs_df):
        scored_fractions.append(
            np.mean(
                [
                    needs_scoring
                    for *_, needs_scoring in set(
                        rows(docs_df.select("is_left", "doc", "asks"))
                    )
                ]
            )
        )
        return original_new_lists(docs_df)

    monkeypatch.setattr(match_lists, "_new_lists", spy_new_lists)
    left, right = (generate_random_texts(seed, 160, 90, 9) for seed in (11, 12))
    lines = to_shuffled_lines({1: task(left + left[:20], right + right[:20])})
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    assert_same_rows(
        plans.match_documents(spark, dataset_dir), brute_force.match_files(lines)
    )
    assert scored_fractions[0] == 1 and 0 < scored_fractions[1] < 0.25


def test_large_task_without_high_similarity_pairs_is_ranked_from_a_subset(
    spark, tmp_path, configure, monkeypatch
):
    configure(TASK_ROWS, 11)
    scored_counts = []
    original_fn = large_tasks.best_pairs
    monkeypatch.setattr(
        large_tasks,
        "best_pairs",
        lambda df, *args: scored_counts.append(df.count()) or original_fn(df, *args),
    )
    left, right = (
        [f"both{i} {side}{i}" + f" x{side}{i}" * (i % 3 // 2) for i in range(600)]
        for side in "lr"
    )
    dataset_dir = write_dataset(
        tmp_path, match_lines=to_shuffled_lines({1: task(left, right)})
    )
    assert_same_rows(
        plans.top_ranked_pairs(spark, dataset_dir),
        run_sql(dataset_dir, matching_sql.TOP_RANKED_PAIRS)[1],
    )
    assert max(scored_counts) == 200


def test_large_tasks_match_high_similarity_pairs_first_and_equal_brute_force(
    spark, tmp_path, configure
):
    configure(TASK_ROWS, 11)
    configure(TILE_ROWS, 64)
    # Documents must not match across files, even when the files are identical.
    lines = to_shuffled_lines(
        COMPETING_MATCH_FILES
        | {
            8: COMPETING_MATCH_FILES[1],
            9: task(generate_random_texts(3, 60, 40), generate_random_texts(4, 60, 40)),
        }
    )
    dataset_dir = write_dataset(tmp_path, match_lines=lines)
    assert_same_rows(
        plans.match_documents(spark, dataset_dir), brute_force.match_files(lines)
    )


def test_large_task_ranking_from_high_similarity_pairs_matches_reference_sql(
    spark, tmp_path, configure
):
    configure(TASK_ROWS, 11)
    configure(TILE_ROWS, 64)
    distinct = [f"a{i} b{i} c{i}" for i in range(130)]
    reworded = [f"{text} {text} d{i}" for i, text in enumerate(distinct)]
    near_duplicates = [f"{'aa bb cc dd ' * 9} e{i}" for i in range(9)]
    files = {
        8: task(distinct + ["", "alone"], ["other", ""] + distinct[::-1]),
        9: task(["copied"] + distinct + ["copied"] * 119, distinct + ["copied"] * 120),
        10: task(distinct + near_duplicates, reworded + near_duplicates),
    }
    dataset_dir = write_dataset(
        tmp_path, match_lines=to_shuffled_lines(COMPETING_MATCH_FILES | files)
    )
    assert_same_rows(
        plans.top_ranked_pairs(spark, dataset_dir),
        run_sql(dataset_dir, matching_sql.TOP_RANKED_PAIRS)[1],
    )


def test_scores_and_ranks_do_not_depend_on_tiling(
    spark, tmp_path, configure, either_join
):
    configure(TILE_ROWS, 12)
    dataset_dir = write_dataset(
        tmp_path, match_lines=to_shuffled_lines(COMPETING_MATCH_FILES)
    )
    assert_same_rows(
        plans.cosine_similarity_join(spark, dataset_dir),
        run_sql(dataset_dir, matching_sql.COSINE_SIMILARITY_JOIN)[1],
    )
    assert_same_rows(
        plans.top_ranked_pairs(spark, dataset_dir),
        run_sql(dataset_dir, matching_sql.TOP_RANKED_PAIRS)[1],
    )


@pytest.mark.parametrize("min_sim", [0.3, 0.8, 1.0])
def test_self_join_finds_all_pairs_with_frequent_terms_duplicates_and_long_texts(
    spark, tmp_path, configure, min_sim
):
    configure(TILE_ROWS, 3)
    texts = generate_random_texts(3, 300, 30, 7) + generate_random_texts(
        4, 12, 5000, 3000
    )
    texts += ["one group of copies"] * 40 + ["aa bb", "aa aa bb bb"]
    pairs_df = plans.cosine_self_join(
        spark, write_dataset(tmp_path, corpus_lines=enumerate(texts)), min_sim
    )
    assert_same_rows(pairs_df, brute_force.similar_pairs(texts, min_sim))


def test_frequent_term_postings_are_split_by_second_term_without_losing_pairs(
    spark, configure, monkeypatch
):
    configure(TILE_ROWS, 1)
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(25)}" for _ in range(rng.randint(1, 4)))
        for _ in range(700)
    ]
    vectors_df = build_sparse_vectors(
        create_small_df(spark, enumerate(texts), "doc bigint, text string"),
        rarest_first=True,
    )
    original_split = similarity._split_where_cheaper
    comparison_counts = []

    def spy_split(postings_df, *args):
        split_df = original_split(postings_df, *args)
        for index_df in (postings_df, split_df):
            comparison_counts.append(
                sum(n * n for _, n in index_df.groupBy("term").count().collect())
            )
        return split_df

    monkeypatch.setattr(similarity, "_split_where_cheaper", spy_split)
    assert_same_rows(
        similarity.similarity_self_join(vectors_df, 0.6),
        brute_force.similar_pairs(texts, 0.6),
    )
    assert comparison_counts[1] < comparison_counts[0] / 2


def test_self_join_finds_all_pairs_among_long_documents(spark, tmp_path):
    originals = generate_random_texts(9, 40, 50_000, 1500)
    texts = originals + [
        f"{text[: len(text) * i // 40]} ending" for i, text in enumerate(originals)
    ]
    pairs_df = plans.cosine_self_join(
        spark, write_dataset(tmp_path, corpus_lines=enumerate(texts)), 0.5
    )
    assert_same_rows(pairs_df, brute_force.similar_pairs(texts, 0.5))


def test_approximate_join_has_exact_scores_and_high_recall_and_finds_all_duplicates(
    spark, data_dir, odd_dir
):
    for dataset_dir in (data_dir, odd_dir):
        expected = {
            pair[:2]: pair[2]
            for pair in run_sql(dataset_dir, matching_sql.MODERATELY_SIMILAR_LINES)[1]
        }
        actual = rows(plans.similar_lines_approx(spark, dataset_dir))
        assert_same_rows(
            actual,
            [(*pair, expected.pop(pair)) for pair in {pair[:2] for pair in actual}],
        )
        assert (
            len(expected) <= 0.03 * len(actual)
            and max(expected.values(), default=0) < 0.9
        )


def test_approximate_join_candidate_count_scales_roughly_linearly(spark, data_root):
    # Compare full corpora, because across subsets of one corpus the number of true pairs itself grows quadratically.
    candidates_per_line = []
    for scale_factor in ("sf0.001", "sf0.01", "sf0.1"):
        corpus_df = read_table(
            spark, str(data_root / scale_factor), "corpus_lines"
        ).toDF("doc", "text")
        vectors_df = build_sparse_vectors(corpus_df, rarest_first=True).dropDuplicates(
            ["terms", "weights"]
        )
        entries_df = similarity._build_index_entries(
            vectors_df.selectExpr("*", "true AS is_left"), 256
        )
        key_counts_df = (
            similarity._build_sampled_entries(entries_df, 0.5, 64)
            .selectExpr("explode(term) AS key")
            .groupBy("key")
            .count()
        )
        candidates_per_line.append(
            key_counts_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]
            / corpus_df.count()
        )
    assert max(candidates_per_line) < 2 * min(candidates_per_line)


def test_self_join_requires_positive_threshold(spark, data_dir):
    with pytest.raises(ValueError, match="min_sim"):
        plans.cosine_self_join(spark, data_dir, 0.0)


def test_hashed_vectors_preserve_weights_except_on_hash_collisions(spark, data_dir):
    exact = brute_force.tfidf(
        text for _, text in rows(read_table(spark, data_dir, "corpus_lines"))
    )
    hashed = rows(plans.hashed_term_vectors(spark, data_dir))
    assert [n_terms for _, n_terms, _, _ in hashed] == [len(vector) for vector in exact]
    assert all(
        indices == sorted(set(indices)) and all(0 <= i < 2**20 for i in indices)
        for _, _, indices, _ in hashed
    )
    weights_match = [
        sorted(row[3]) == pytest.approx(sorted(vector.values()))
        for row, vector in zip(hashed, exact)
    ]
    assert np.mean(weights_match) > 0.9
