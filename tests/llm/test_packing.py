import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gristwork.llm import queries
from gristwork.llm.packing import assemble_sequences, pack_pieces
from gristwork.llm.packing_search import Demand, IslandSearch
from gristwork.llm.tokenizing import TextEncoder, cut_into_pieces
from gristwork.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import generate_prose, create_texts_df, with_edge_case_rows

FRAGMENTS = [
    *"  \n\t\u00a0\u2003\u3000\x85",
    "the",
    "'s",
    "é",
    "漢",
    "12",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text(max_size=9) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=6,
)


def build_demand(lengths: list[int], capacity: int) -> Demand:
    return Demand(tuple(np.bincount(lengths, minlength=capacity + 1).tolist()))


def assert_valid_packing(plan: Counter, lengths: list[int], capacity: int) -> None:
    assert sorted(
        length for pattern in plan.elements() for length in pattern
    ) == sorted(lengths)
    assert all(0 < sum(pattern) <= capacity for pattern in plan)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = (
        Path(queries.default_tokenizer_file()).with_name(request.param).read_text()
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_batch_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=80), st.integers(0, 9))
@settings(deadline=None)
def test_best_fit_crossover_and_mutation_pack_each_piece_exactly_once(lengths, seed):
    demand = build_demand(lengths, 30)
    rng = np.random.default_rng(seed)
    greedy_plan = demand.best_fit(Counter(), demand.counts)
    refill_plan = demand.refill(Counter(), demand.counts, rng)
    assert (
        demand.fewest_bins()
        <= greedy_plan.total()
        == brute_force.best_fit_decreasing(lengths, 30)
    )
    for plan in (
        demand.crossover(greedy_plan, refill_plan, rng),
        demand.mutate(refill_plan, rng),
        greedy_plan,
        refill_plan,
    ):
        assert_valid_packing(plan, lengths, 30)


def test_island_search_beats_best_fit_decreasing_and_is_partition_invariant(
    spark, configure
):
    rng = random.Random(0)
    pairs = [(rng.randint(38, 49), rng.randint(25, 30)) for _ in range(200)]
    lengths = [length for a, b in pairs for length in (a, b, 100 - a - b)]
    plan = IslandSearch().best_plan(spark, build_demand(lengths, 100))
    assert_valid_packing(plan, lengths, 100)
    assert plan.total() <= 204 < 215 <= brute_force.best_fit_decreasing(lengths, 100)
    configure("spark.sql.shuffle.partitions", 9)
    assert IslandSearch().best_plan(spark, build_demand(lengths, 100)) == plan


def test_plan_stays_compact_for_a_trillion_pieces():
    demand = Demand(
        (0, *np.random.default_rng(0).integers(10**9, 2 * 10**9, 1024).tolist())
    )
    best_plan, *_ = IslandSearch(population=2, children=2).evolve(
        demand, [], np.random.default_rng(0)
    )
    assert len(best_plan) < 5000 and best_plan.total() <= 1.02 * demand.fewest_bins()
    assert not any(demand.adopt(best_plan.items())[1])


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_pieces_match_reference_and_are_tightly_packed(spark, corpora, corpus):
    texts = dict(
        rows(
            queries.read_table(spark, corpora[corpus], "documents").select(
                "doc_id", "text"
            )
        )
    )
    packed = rows(queries.packed_pieces(spark, corpora[corpus]))
    assert [piece[:5] for piece in packed] == brute_force.token_pieces(texts)
    token_counts = brute_force.sequence_token_counts(
        (*piece[5:], piece[3]) for piece in packed
    )
    assert max(token_counts) <= 1024
    assert len(token_counts) <= brute_force.best_fit_decreasing(
        [piece[3] for piece in packed], 1024
    )


def test_sequences_decode_to_original_documents_with_edge_case_rows(spark):
    texts = [
        None,
        "",
        *(generate_prose(seed, seed) for seed in range(30)),
        *["tie"] * 40,
    ]
    pieces = cut_into_pieces(
        with_edge_case_rows(create_texts_df(spark, texts)),
        queries.default_tokenizer_file(),
        128,
        50256,
    )
    sequences = assemble_sequences(
        pack_pieces(pieces.selectExpr("*", "0 AS offset", "0 AS rank"), 128)
    ).collect()
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    decoded = [
        (doc_id, tokenizer.decode(ids.tolist(), skip_special_tokens=False))
        for sequence in sequences
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        )
    ]
    assert sorted(decoded) == [
        (i, f"{text or ''}<|endoftext|>") for i, text in enumerate(texts)
    ]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )
