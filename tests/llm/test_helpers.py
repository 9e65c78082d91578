import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gristwork.limits import KEY_ROWS
from gristwork.llm.components import connected_components
from gristwork.llm.frames import deduplicate_by_id
from gristwork.llm.texts import Texts
from gristwork.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm.brute_force import least_reachable


@given(st.lists(st.none() | st.text("ab\x00é \n\x0b\x1c", max_size=40), max_size=8))
@settings(deadline=None)
def test_words_respect_text_boundaries_and_hashes_match_only_for_equal_words(texts):
    batch = Texts.of(pa.array(["before", *texts], pa.string())[1:])
    words = batch.words()
    expected = [(text or "").encode().split() for text in texts]
    actual = [
        batch.data[start : start + length].tobytes()
        for start, length in zip(words.first, words.length)
    ]
    assert actual == sum(expected, []) and list(words.per_text) == list(
        map(len, expected)
    )
    hashes = batch.hashes(words).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark, either_join):
    records = [("a", 1, 7), ("b", 1, 7), ("b", 1, 7), ("c", None, 7), (None, 2, 7)]
    df = create_small_df(spark, records, "`row.name` string, doc_id bigint, id int")
    assert rows(deduplicate_by_id(df)) == [(None, 2, 7), ("b", 1, 7)]


def test_connected_components_on_path_and_star_graphs(spark, configure):
    configure(KEY_ROWS, 10)
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((100, i) for i in range(101, 150)),
        *((250, i) for i in range(200, 250)),
    ]
    edges_df = create_small_df(
        spark,
        [(max(edge), min(edge)) for edge in edges * 2],
        "node bigint, parent bigint",
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert rows(connected_components(edges_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
