import logging
import random

import numpy as np
import pytest
from gristwork.operators.cells import pending_messages
from gristwork.plans import clustering as plans
from gristwork.sources.tables import SCHEMAS, read_table
from tests.brute_force import distances, lloyd_step
from tests.helpers import assert_same_rows, rows, write_dataset
from tests.odd_rows import CORPUS, random_vector


def load_valid_vectors(spark, data_dir: str) -> np.ndarray:
    vectors = [
        np.array(vector or [], float)
        for _, vector in rows(read_table(spark, data_dir, "doc_vectors"))
    ]
    return np.array(
        [
            vector
            for vector in vectors
            if len(vector) == 100 and np.isfinite(vector).all()
        ]
    )


def assert_converged(vectors: np.ndarray, centroids) -> None:
    cost_before, cost_after = (
        (distances(vectors, centers).min(1) ** 2).sum()
        for centers in (centroids, lloyd_step(vectors, centroids))
    )
    assert cost_after >= 0.95 * cost_before


@pytest.fixture(params=["sample", "odd"])
def any_dir(request, data_dir, odd_dir) -> str:
    return data_dir if request.param == "sample" else odd_dir


def test_centroid_refinement_matches_ten_lloyd_iterations(spark, any_dir):
    vectors = load_valid_vectors(spark, any_dir)
    centroids = [
        vectors[0],
        next(vector for vector in vectors if (vector != vectors[0]).any()),
    ]
    for _ in range(10):
        centroids = lloyd_step(vectors, centroids)
    cluster_sizes = np.bincount(distances(vectors, centroids).argmin(1), minlength=2)
    assert_same_rows(
        plans.kmeans_refine_centroids(spark, any_dir),
        zip(range(2), cluster_sizes, centroids.tolist()),
    )


def test_errors_by_k_match_returned_centroids(spark, any_dir):
    vectors = load_valid_vectors(spark, any_dir)
    fits = rows(plans.kmeans_error_by_k(spark, any_dir))
    assert [fit[0] for fit in fits] == list(
        range(2, min(8, len(np.unique(vectors, axis=0))) + 1)
    )
    for k, n_docs, sum_dist, sum_sq_dist, centroids in fits:
        min_dists = distances(vectors, centroids).min(1)
        assert (len(centroids), n_docs) == (k, len(vectors))
        assert (sum_dist, sum_sq_dist) == pytest.approx(
            (min_dists.sum(), (min_dists**2).sum()), rel=1e-9, abs=1e-9
        )
        assert_converged(vectors, centroids)


def test_single_distinct_vector_produces_no_clusters(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, doc_vectors=[(1, [0.0] * 100), (2, [-0.0] * 100), (3, [1.0])]
    )
    for query in (
        plans.kmeans_train,
        plans.kmeans_refine_centroids,
        plans.kmeans_error_by_k,
    ):
        assert rows(query(spark, dataset_dir)) == []


def test_outlier_among_duplicate_vectors_forms_singleton_cluster(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, doc_vectors=[(i, random_vector(i == 700)) for i in range(900)]
    )
    assert sorted(
        n_docs for _, n_docs, _ in rows(plans.kmeans_train(spark, dataset_dir))
    ) == [1, 899]


def test_inferred_vectors_cluster_all_pending_posts_with_same_result_for_duplicates(
    spark, tmp_path
):
    posts = [
        (f"{prefix}{i:02d}", "p", "message", 1, text)
        for i, text in enumerate(CORPUS[2:])
        for prefix in "ab"
    ]
    dataset_dir = write_dataset(
        tmp_path, corpus_lines=enumerate(CORPUS), post_cells=posts
    )
    assignments = [
        post[1:] for post in rows(plans.cluster_inferred_posts(spark, dataset_dir))
    ]
    assert assignments == assignments[: len(posts) // 2] * 2
    assert {cluster for _, _, cluster, _, _ in assignments} == {0, 1}


def generate_topic_text(topic: str, seed: int, n_words: int) -> str:
    """Generate synthetic text in which about half the words are specific to the topic."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice([topic, 'any'])}{int(60 ** rng.random())}" for _ in range(n_words)
    )


def test_inferred_vectors_recover_two_topics_regardless_of_post_length(spark, tmp_path):
    corpus = [generate_topic_text("xy"[i % 2], i, 20) for i in range(600)]
    lengths = [8, 20, 60, 200, 700] * 20
    posts = [
        (
            f"{'xy'[i % 2]}{i}",
            "p",
            "message",
            1,
            generate_topic_text("xy"[i % 2], -i, n),
        )
        for i, n in enumerate(lengths)
    ]
    dataset_dir = write_dataset(
        tmp_path, corpus_lines=enumerate(corpus), post_cells=posts
    )
    assignments_df = plans.cluster_inferred_posts(spark, dataset_dir)
    agreement = np.mean(
        [
            post.row_key.startswith("x") == post.cluster
            for post in assignments_df.collect()
        ]
    )
    assert max(agreement, 1 - agreement) >= 0.9


def test_posts_are_flagged_when_all_vectors_are_identical(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        post_cells=[(row_key, "p", "message", 1, "unknown words") for row_key in "ab"],
    )
    assert rows(plans.cluster_posts(spark, dataset_dir)) == [
        ("a", 0, 0.0, "1"),
        ("b", 0, 0.0, "1"),
    ]
