import random
from collections import Counter

import numpy as np
import pytest

from gristwork.limits import BROADCAST_BYTES, KEY_ROWS
from gristwork.llm import mixing, queries
from gristwork.llm.mixing import keyword_topic, mix_documents, rake, tempered_shares
from gristwork.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm.corpus import create_texts_df, with_edge_case_rows

WEIGHTED_DOCS_SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)
ROW = np.array([0, 0, 1, 1])
COLUMN = np.array([0, 1, 0, 1])
EVEN = np.ones(2)


def compute_token_shares(mixed_rows: list, group_col: str, weight_col: str) -> dict:
    totals = Counter()
    for row in mixed_rows:
        totals[row[group_col]] += row.n_tokens * row[weight_col]
    return {level: tokens / totals.total() for level, tokens in totals.items()}


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    tokens = np.array([900.0, 100, 100, 100])
    assert rake(
        tokens, [(ROW, EVEN), (COLUMN, EVEN)], 80, 1.0
    ) * tokens == pytest.approx([30, 10, 10, 30])


def test_raking_redistributes_budget_from_capped_cell():
    tokens = np.array([900.0, 100, 100, 100])
    assert rake(
        tokens, [(ROW, EVEN), (COLUMN, EVEN)], 320, 1.0
    ) * tokens == pytest.approx([100, 60, 60, 100])


def test_undersized_level_is_fully_sampled_or_oversampled_within_max_epochs():
    margins = [(np.arange(3), np.ones(3))]
    assert rake(np.array([10.0, 100, 200]), margins, 90, 1.0) == pytest.approx(
        [1, 0.4, 0.2]
    )
    assert rake(np.array([10.0, 100, 200]), margins, 90, 4.0) == pytest.approx(
        [3, 0.3, 0.15]
    )


def test_first_target_takes_precedence_on_conflict(caplog):
    margins = [(np.arange(2), np.array([3.0, 1])), (np.arange(2), EVEN)]
    assert rake(np.array([100.0, 100]), margins, 40, 1.0) == pytest.approx([0.3, 0.1])
    assert "conflict" in caplog.text


def test_sampled_tokens_match_three_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "cold", None], [6, 2, 2], k=20_000)
    records = [
        (
            i,
            source,
            rng.choice("aab" if source == "hot" else "abb"),
            rng.choice("xxy"),
            rng.randrange(200),
        )
        for i, source in enumerate(sources)
    ]
    targets = {
        "source": {"hot": 0.3, "cold": 0.4, None: 0.3},
        "lang": {"a": 0.4, "b": 0.6},
        "topic": {"x": 0.5, "y": 0.5},
    }
    docs = create_small_df(spark, records, WEIGHTED_DOCS_SCHEMA)
    mixed = mix_documents(docs, targets, budget_share=0.3).collect()
    for column, target in targets.items():
        assert compute_token_shares(mixed, column, "rate") == pytest.approx(target)
        assert compute_token_shares(mixed, column, "copies") == pytest.approx(
            target, abs=0.02
        )
    assert sum(row.n_tokens * row.copies for row in mixed) == pytest.approx(
        0.3 * sum(row[4] for row in records), 0.03
    )
    assert {row.copies for row in mixed} == {0, 1}
    assert rows(mix_documents(docs.repartition(7), targets, budget_share=0.3)) == rows(
        mixed
    )


def test_rates_are_defined_for_edge_case_rows_and_levels_without_targets(spark):
    records = [
        (1, "a", None, None, 10),
        (2, "a", None, None, None),
        (3, "a", None, None, -5),
        (4, "b", None, None, 10),
    ]
    docs = with_edge_case_rows(create_small_df(spark, records, WEIGHTED_DOCS_SCHEMA))
    mixed = mix_documents(
        docs, {"source": {"a": 1, "absent": 1}}, budget_share=1, max_epochs=3
    )
    assert rows(mixed.select("doc_id", "rate", "copies")) == rows(
        (doc_id, 2.0 * (source == "a"), 2 * (source == "a"))
        for i, source, *_ in records
        for doc_id in (i, i, None)
    )


def test_tempered_shares_include_null_and_smallest_levels(spark):
    sizes = {"a": 100, "b": 25, "c": 5, None: 4}
    docs = create_small_df(
        spark,
        [(1, source, None, None, n) for source, n in sizes.items()],
        WEIGHTED_DOCS_SCHEMA,
    )
    tempered = dict(tempered_shares(docs, "source", 0.5).collect())
    assert tempered == pytest.approx({"a": 10, "b": 5, "c": 5**0.5, None: 2}, rel=1e-12)


def test_many_small_sources_each_get_their_tempered_share(spark, either_join):
    records = [(i, f"small{i}", "a", "x", 100) for i in range(1000)] + [
        (1000, "hot", "a", "x", 50_000)
    ]
    docs = create_small_df(spark, records, WEIGHTED_DOCS_SCHEMA)
    mixed = mix_documents(
        docs, {"source": tempered_shares(docs, "source", 0.5)}, budget_share=0.6
    ).collect()
    tokens_per_share = 0.6 * 150_000 / (1000 * 100**0.5 + 50_000**0.5)
    expected = {
        source: tokens_per_share / n_tokens**0.5
        for _, source, _, _, n_tokens in records
    }
    assert {row.source: row.rate for row in mixed} == pytest.approx(expected)


def test_distributed_raking_matches_driver_side_raking(spark, configure, monkeypatch):
    sizes = {
        "hot": (9000, 4000),
        "": (2000, 1000),
        None: (1500, 700),
        "short": (2, 1),
        "wordless": (0, None),
    }
    cells = [
        (source, lang, None, n)
        for source, pair in sizes.items()
        for lang, n in zip("ab", pair)
    ]
    docs = create_small_df(
        spark,
        [(i, *cell) for i, cell in enumerate([*cells, ("hot", "c", None, 50)])],
        WEIGHTED_DOCS_SCHEMA,
    )
    targets = {"source": tempered_shares(docs, "source", 0.5), "lang": {"a": 2, "b": 1}}
    driver_rows = rows(
        mix_documents(docs, targets, budget_share=0.4).select(
            "doc_id", "copies", "rate"
        )
    )
    assert [row[2] for row in driver_rows[6:]] == pytest.approx([1, 1, 0, 0, 0])

    configure(BROADCAST_BYTES, 0)
    configure(KEY_ROWS, 2)
    monkeypatch.delattr(mixing, "rake")
    distributed_rows = rows(
        mix_documents(docs, targets, budget_share=0.4).select(
            "doc_id", "copies", "rate"
        )
    )
    assert np.array(distributed_rows) == pytest.approx(np.array(driver_rows), rel=1e-9)


def test_keyword_topic_returns_first_matching_topic(spark):
    topic = keyword_topic("text", {"law": ["court"], "sport": ["ball", "net"]})
    topics = create_texts_df(spark, ["a ball in court", "a net", "a cat", None]).select(
        "doc_id", topic
    )
    assert rows(topics) == list(enumerate(["law", "sport", "general", "general"]))


def test_sample_corpus_mix_matches_tempered_shares(spark, data_dir):
    mixed = (
        queries.mixed_documents(spark, data_dir).selectExpr("*", "1 AS once").collect()
    )
    for column, exponent in queries.MIX_EXPONENTS.items():
        tempered = {
            level: share**exponent
            for level, share in compute_token_shares(mixed, column, "once").items()
        }
        expected = {
            level: share / sum(tempered.values()) for level, share in tempered.items()
        }
        assert compute_token_shares(mixed, column, "rate") == pytest.approx(
            expected, abs=1e-4
        )
