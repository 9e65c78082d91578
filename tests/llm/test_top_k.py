import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gristwork.llm.top_k import SortedColumns, quantize, top_k_search
from gristwork.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import with_edge_case_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 40), st.integers(1, 5)),
    elements=st.integers(-3, 3),
)


@given(MATRICES, st.integers(1, 6), st.sampled_from([np.float64, object]))
@settings(deadline=None)
def test_bound_pruning_returns_exact_top_k_with_ties(vectors, k, dtype):
    values = vectors.astype(dtype)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    batches = SortedColumns(values).winners(values, np.eye(len(vectors), dtype=bool), k)
    actual = sorted(
        pair
        for query_ids, neighbor_ids in batches
        for pair in zip(query_ids, neighbor_ids)
    )
    assert actual == sorted(
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force.top_k(vectors_by_id, vectors_by_id, k)
    )


def test_scan_stops_early_when_no_other_candidate_can_enter_top_k():
    vectors = np.random.default_rng(0).integers(-10, 10, (1000, 8)).astype(float)
    vectors[[3, 7]] = 50
    batches = list(
        SortedColumns(vectors).winners(np.ones((1, 8)), np.zeros((1, 1000), bool), 2)
    )
    assert [neighbor_ids.tolist() for _, neighbor_ids in batches] == [[3, 7]]


@pytest.mark.parametrize("skip_own", [True, False])
def test_sharded_search_matches_brute_force_on_duplicate_large_and_short_vectors(
    spark, skip_own
):
    rng = random.Random(0)
    valid = {
        i: [5, 5, 5, 5] if i % 3 == 0 else [rng.randint(-6, 6) for _ in range(4)]
        for i in range(-20, 100)
    }
    valid |= {
        200: [],
        201: [9],
        202: [2**30 + 1, -(2**30), 1, 1],
        203: [2**30 + 1, -(2**30), 1, 0],
    }
    invalid = {300: None, 301: [1, None, 1, 1], 302: [2**40] * 4}
    df = with_edge_case_rows(
        create_small_df(spark, (valid | invalid).items(), VECTOR_SCHEMA)
    )
    hits = top_k_search(df, df, 3, skip_own, shard_rows=30)
    assert rows(hits) == brute_force.top_k(valid, valid, 3, skip_own)


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = create_small_df(
        spark,
        [(0, [-0.001, 0.5]), (1, [1.0, 0.999])],
        "vec_id bigint, embedding array<float>",
    )
    vectors = df.select("vec_id", quantize("embedding").alias("vector"))
    assert rows(top_k_search(vectors, vectors.filter("vec_id = 0"), 5)) == [
        (1, 1, 0, -256 + 128 * 255)
    ]
