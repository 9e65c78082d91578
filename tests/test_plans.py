"""Tests for physical plan structure and for execution strategies normally triggered only by large inputs."""

import re

import pytest

from gristwork.limits import BROADCAST_BYTES, KEY_ROWS, SHARD_WORDS
from gristwork.plans.catalog import named_queries
from gristwork.plans.inputs import load_annotator, messages
from tests.helpers import assert_same_rows, physical_plan, run_sql, sql_of

QUERIES = named_queries()


def test_lookup_filters_are_pushed_down_through_aggregate(spark, data_dir):
    pushed_filters = re.search(
        "PushedFilters: .*",
        physical_plan(QUERIES["instructor_course_totals"](spark, data_dir)),
    )[0]
    assert (
        "EqualTo(subject,QVT)" in pushed_filters
        and "EqualTo(instructor,Velmorak, Tisu)" in pushed_filters
    )


def test_span_queries_read_only_message_cells(spark, data_dir):
    pushed_filters = re.search(
        "PushedFilters: .*", physical_plan(QUERIES["token_spans"](spark, data_dir))
    )[0]
    assert (
        "EqualTo(family,p)" in pushed_filters
        and "EqualTo(qualifier,message)" in pushed_filters
    )


def test_scoring_avoids_shuffle_and_prunes_message_column(spark, data_dir):
    plan = physical_plan(QUERIES["relation_svm_predict"](spark, data_dir))
    assert "hashpartitioning" not in plan
    assert "message" not in re.search("ReadSchema: .*", plan)[0]


def test_annotation_layers_use_one_shuffle_and_no_python_udfs(spark, data_dir):
    layers_df = load_annotator(spark, data_dir).layers(messages(spark, data_dir))
    layers_df.collect()
    final_plan = physical_plan(layers_df).split("== Initial Plan ==")[0]
    assert len(re.findall("- Exchange", final_plan)) == 1
    assert not re.search("Python|Arrow|Pandas", final_plan)
    assert (
        len(re.findall("Join", final_plan))
        == len(re.findall("BroadcastHashJoin", final_plan))
        == 4
    )
    # Tokens, sentences and splits each need two regex passes: one for the matches and one for the gaps between them.
    assert (
        layers_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all(message")
        == 6
    )


@pytest.mark.parametrize(
    "name", ["pending_messages", "typed_post_table", "processing_backlog"]
)
def test_cell_value_scans_push_down_qualifier_filter(spark, data_dir, name):
    scans = re.findall(
        r"\) Scan parquet.*?ReadSchema: .*?\n",
        physical_plan(QUERIES[name](spark, data_dir)),
        re.DOTALL,
    )
    value_scans = [scan for scan in scans if "cell_value" in scan]
    assert value_scans and all("EqualTo(qualifier," in scan for scan in value_scans)


@pytest.mark.parametrize(
    "name",
    [
        "unprocessed_post_cells",
        "tfidf_vectors",
        "cosine_self_join",
        "grade_upload_dashboard",
        "compare_course_instructors",
        "relation_feature_vectors",
        "drug_effect_signals",
        "post_mean_vectors",
        "cluster_top_words",
        "merge_annotations",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES, 0)
    configure(KEY_ROWS, 20)
    configure(SHARD_WORDS, 100)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(odd_dir, sql_of(QUERIES[name]))[1]
    )
