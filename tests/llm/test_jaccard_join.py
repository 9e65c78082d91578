import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gristwork.limits import BROADCAST_BYTES, KEY_ROWS
from gristwork.llm import jaccard_join as joining
from gristwork.llm import shingles
from gristwork.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from gristwork.llm.jaccard_tiles import SortedLists, bitmap_signatures
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    create_texts_df,
    with_edge_case_rows,
)

SETS = st.sets(st.integers(0, 300), min_size=1)


@given(SETS, SETS)
@settings(deadline=None)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(a, b):
    bitmap_a, bitmap_b = bitmap_signatures(
        SortedLists(
            np.array(sorted(a) + sorted(b), np.uint64), np.array([len(a), len(b)])
        )
    )
    assert np.bitwise_count(bitmap_a ^ bitmap_b).sum() <= len(a ^ b)


def test_matches_at_threshold_form_transitive_components(spark):
    words = [f"w{i}" for i in range(200)]
    # A similarity of 12/16 meets the threshold, 11/15 does not. Text 2 is connected to text 0 only through text 1.
    spans = [(0, 16), (0, 20), (0, 25), (100, 115), (100, 119)]
    joined = jaccard_join(
        create_texts_df(spark, [" ".join(words[start:end]) for start, end in spans])
    )
    assert rows(joined) == [
        (0, 12, 0, 1),
        (1, 16, 0, 2),
        (2, 21, 0, 1),
        (3, 11, 3, 0),
        (4, 15, 4, 0),
    ]


@pytest.mark.parametrize("threshold, width", [("0.5", 1), ("0.7", 2), ("1", 3)])
def test_dense_overlaps_are_counted_once_across_groups_bands_and_partitions(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 1000)
    rng = random.Random(width)
    vocabulary = "abcdefghijklmnop"[: 16 // width**2 + 1]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(14 * width)))
        for _ in range(200)
    ]
    docs = create_texts_df(spark, texts)
    expected = brute_force.jaccard_join(dict(enumerate(texts)), threshold, width)
    assert rows(jaccard_join(docs, float(threshold), width, part_rows=20)) == expected
    assert rows(jaccard_components(docs, float(threshold), width, part_rows=20)) == [
        row[:3] for row in expected
    ]


def test_duplicate_clusters_count_every_match_without_emitting_all_pairs(
    spark, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 0)
    configure(KEY_ROWS, 100)
    original = generate_prose(1, 120)
    shared_prefix = generate_prose(2, 100)
    texts = [original] * 300 + [
        apply_random_edits(original, seed, 1 + seed % 4) for seed in range(400)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(seed, seed % 40)}" for seed in range(200)
    ]
    edge_counts = []
    original_connected_components = joining.connected_components

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return original_connected_components(edges)

    monkeypatch.setattr(joining, "connected_components", spy_connected_components)
    expected = brute_force.jaccard_join(dict(enumerate(texts)))
    assert rows(jaccard_join(create_texts_df(spark, texts), part_rows=150)) == expected
    assert edge_counts[0] < 5 * len(texts) < sum(row[3] for row in expected) / 50


@pytest.fixture
def n_tiled(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles by each join in a test."""
    counts, original_tiles = [], joining._tiles

    def spy_tiles(*args):
        tiles = original_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(joining, "_tiles", spy_tiles)
    return counts


def test_tile_row_count_is_linear_in_near_duplicate_cluster_size(spark, n_tiled):
    original = generate_prose(1, 120)
    near_duplicates = [
        f"{apply_random_edits(original, seed, 1)} end{seed}" for seed in range(800)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:50],
        *(apply_random_edits(original, seed, 3) for seed in range(6)),
    ]
    joined = jaccard_join(create_texts_df(spark, texts), part_rows=10)
    assert rows(joined) == brute_force.jaccard_join(dict(enumerate(texts)))
    # Pairing all 80 partitions of the cluster would replicate each text to 80 tiles per candidate group.
    assert 0 < n_tiled[0] < 8 * len(texts)


def test_sparse_cluster_components_avoid_all_pairs_comparison(
    spark, n_tiled, either_join
):
    original = generate_prose(1, 120)
    # A text with three edits still matches the original, but rarely matches another text with three edits.
    variants = [apply_random_edits(original, seed, 3) for seed in range(600)]
    outliers = [apply_random_edits(original, seed, 4) for seed in range(4)]
    texts = [*variants, original, *outliers, generate_prose(2, 120)]
    components = jaccard_components(create_texts_df(spark, texts), part_rows=10)
    assert rows(components) == [
        row[:3] for row in brute_force.jaccard_join(dict(enumerate(texts)))
    ]
    assert n_tiled[0] < 8 * len(texts)


def test_drop_near_duplicates_keeps_min_id_per_component_with_edge_case_rows(spark):
    docs = with_edge_case_rows(create_texts_df(spark, EDGE_CASE_TEXTS))
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        doc_id
        for doc_id, _, min_id, _ in brute_force.jaccard_join(
            dict(enumerate(EDGE_CASE_TEXTS))
        )
        if doc_id == min_id
    ]
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.select("doc_id", "text", "node")) == [
        (i, EDGE_CASE_TEXTS[i], -1) for i in expected
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_texts_df(spark, []), 0)
