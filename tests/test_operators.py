import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gristwork import workspace
from gristwork.functions.arrays import running_lengths
from gristwork.functions.parsing import json_strings
from gristwork.functions.text import words
from gristwork.limits import BROADCAST_BYTES, KEY_ROWS
from gristwork.operators import tabular
from gristwork.operators.cells import pending_messages
from gristwork.operators.lookup import Lookup
from gristwork.operators.ordering import add_row_numbers, add_running_total
from gristwork.sources.tables import read_table, create_small_df
from gristwork.workspace import scratch_path, shared_folder
from tests.helpers import rows, write_parquet


def evaluate_column_function(spark, values: list, data_type: str, column_fn) -> list:
    df = create_small_df(spark, enumerate(values), f"no int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("no", column_fn(F.col("value"))).collect())
    ]


def test_tokenizes_informal_text(spark):
    texts = [
        "Don't stop, it's well-known!",
        "@ann #spark http://x.io/a 3.14 :-)",
        "Größe año",
        "... {}",
        "a-" * 50_000 + "z",
    ]
    assert evaluate_column_function(spark, texts, "string", words) == [
        ["Don't", "stop", "it's", "well-known"],
        ["@ann", "#spark", "http://x.io/a", "3.14"],
        ["Größe", "año"],
        [],
        [texts[-1]],
    ]


def test_running_lengths_of_short_and_long_arrays(spark):
    arrays = [
        ["💊é"[: 1 + i % 2] * (1 + i % 3) for i in range(size)]
        for size in (0, 1, 16, 17, 90, 3000)
    ]
    expected = [list(itertools.accumulate(map(len, texts))) for texts in arrays]
    assert (
        evaluate_column_function(spark, arrays, "array<string>", running_lengths)
        == expected
    )


def test_parses_only_strict_json_objects(spark):
    # The malformed inputs are synthetic.
    valid_cases = {
        '{"a": "1", "a": "2"}': "2",
        '{"a": 1}': None,
        '{"A": "1"}': None,
        '{"a": ["1"]}': None,
        '{"a": "\\u00e9"}': "é",
    }
    invalid_inputs = [
        '{"a": "1",}',
        '{a: "1"}',
        '{"a": "1", "b": NaN}',
        '{"a": "x\ty"}',
        '{"a": "\\x"}',
        '"a"',
        "{}{}",
        '{"b": 01}',
        None,
    ]
    parsed = evaluate_column_function(
        spark,
        [*valid_cases, *invalid_inputs],
        "string",
        lambda text: json_strings(text, ["a"]),
    )
    assert parsed == [(value,) for value in valid_cases.values()] + [None] * len(
        invalid_inputs
    )


def test_row_numbers_and_running_totals_continue_across_partitions_of_skewed_group(
    spark,
):
    rng = random.Random(0)
    records = [
        (rng.choice(["hot"] * 6 + [None, "a", "z"]), sort_key, rng.randint(-3, 9))
        for sort_key in rng.sample(range(2**62), 400)
    ]
    df = create_small_df(spark, records, "key string, place bigint, value int")
    expected_numbers, expected_totals = [], []
    for _, group in itertools.groupby(rows(records), lambda record: record[0]):
        group = list(group)
        values = [record[2] for record in group]
        expected_numbers += [
            (*record, len(group), values[0], i + 1) for i, record in enumerate(group)
        ]
        expected_totals += [
            (*record, sum(values), sum(values[:i])) for i, record in enumerate(group)
        ]
    first_values = {"first": F.col("value")}
    assert (
        rows(
            add_row_numbers(
                df,
                "no",
                ["place"],
                ["key"],
                start=1,
                group_size="n",
                first_values=first_values,
            )
        )
        == expected_numbers
    )
    assert (
        rows(
            add_running_total(
                df, "value", ["place"], ["key"], before="before", total="total"
            )
        )
        == expected_totals
    )


def test_large_lookup_join_balances_skewed_key_across_partitions(spark, configure):
    configure(BROADCAST_BYTES, 100)
    configure(KEY_ROWS, 100)
    facts_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "id * 2 AS value")
    lookup = Lookup(lookup_df, "key")
    assert not lookup.is_small
    for how in ("left", "inner"):
        assert rows(lookup.join(facts_df, ["id"], how)) == rows(
            facts_df.join(lookup_df, "key", how)
        )
    partition_sizes = [
        n
        for _, n in rows(
            lookup.join(facts_df, ["id"]).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 1.3 * 9000 / len(partition_sizes)


def test_missing_and_ambiguous_columns_raise_errors(spark):
    df = create_small_df(spark, [], "id int, value int")
    with pytest.raises(ValueError, match="missing columns: valeu"):
        tabular.drop_columns(df, ["id", "valeu"])
    with pytest.raises(ValueError, match="both sides: value"):
        tabular.join_on_unique_key(df, df, "id")


def test_drops_rows_with_null_or_nan(spark):
    df = create_small_df(
        spark,
        [(1, "", 0.0), (2, None, 0.0), (3, "x", float("nan"))],
        "id int, `A+` string, value double",
    )
    assert rows(tabular.drop_null_rows(df).select("id")) == [(1,)]
    assert rows(tabular.drop_null_rows(df, ["A+"]).select("id")) == [(1,), (3,)]


def test_post_without_message_is_pending_only_with_placeholder(spark, odd_dir):
    versions_df = read_table(spark, odd_dir, "post_cells")
    placeholders_df = pending_messages(versions_df).subtract(
        pending_messages(versions_df, missing=None)
    )
    assert rows(placeholders_df) == [("silent", "{}")]


def test_only_small_inputs_are_repartitioned_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    df = spark.read.parquet(
        write_parquet(tmp_path / "50% a+b é" / "part.parquet", [(1,), (2,)], "id int")
    )
    assert (
        workspace.spread(df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(workspace, "_BYTES_PER_CORE", 10)
    assert workspace.spread(df, "id") is df


def test_repartition_uses_max_of_shuffle_partitions_and_default_parallelism(
    spark, configure
):
    for shuffle_partitions, expected in (
        (1, spark.sparkContext.defaultParallelism),
        (37, 37),
    ):
        configure("spark.sql.shuffle.partitions", shuffle_partitions)
        assert (
            workspace.repartition_by_keys(spark.range(10), "id").rdd.getNumPartitions()
            == expected
        )


def test_scratch_paths_are_unique_and_under_configured_directory(spark):
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    assert (
        base_dir.rstrip("/")
        in scratch_path(spark, "label")
        != scratch_path(spark, "label")
    )


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
