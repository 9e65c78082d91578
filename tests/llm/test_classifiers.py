"""Classifier tests. The languages, toxic terms and ratings generated here are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gristwork.llm import ftrl, queries
from gristwork.llm.language_id import CrossEntropy, LanguageModel, train_language_model
from gristwork.llm.quality import CumulativeLogit, QualityModel, train_quality_model
from gristwork.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm.corpus import (
    SYLLABLES,
    generate_prose,
    create_texts_df,
    with_edge_case_rows,
    write_tables,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
RATINGS_SCHEMA = "doc_id bigint, grade int"


def cross_entropy(scores, offsets, labels) -> float:
    exp_logits = np.exp(scores + offsets)
    return -np.log(
        exp_logits[np.arange(len(labels)), labels] / exp_logits.sum(axis=1)
    ).sum()


def ordinal_loss(scores, offsets, labels) -> float:
    thresholds = np.cumsum([offsets[0], *np.log1p(np.exp(offsets[1:]))])
    cumulative_probs = 1 / (1 + np.exp(scores - [-np.inf, *thresholds, np.inf]))
    return -np.log(np.diff(cumulative_probs)[np.arange(len(labels)), labels]).sum()


@pytest.mark.parametrize(
    "loss, value",
    [(CrossEntropy(4), cross_entropy), (CumulativeLogit(3), ordinal_loss)],
)
def test_gradients_match_finite_differences(loss, value):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(9, loss.n_scores))
    offsets = rng.normal(size=loss.n_offsets)
    labels = np.arange(9) % 4
    score_grad, offset_grad = loss.gradients(scores, offsets, labels)
    for perturb_scores in (True, False):
        ds = 1e-6 * rng.normal(size=scores.shape) * perturb_scores
        do = 1e-6 * rng.normal(size=offsets.shape)
        finite_diff = (
            value(scores + ds, offsets + do, labels)
            - value(scores - ds, offsets - do, labels)
        ) / 2
        assert finite_diff == pytest.approx(
            (score_grad * ds).sum() + offset_grad @ do, rel=1e-5
        )


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    predicted = (
        queries.document_languages(spark, data_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predicted
    )
    correct, scores = np.array(
        [(row.lang_pred == row.lang, row.score) for row in predicted if row.held_out]
    ).T
    assert correct.mean() >= 0.98 and abs(scores.mean() - correct.mean()) <= 0.03


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(40)]
    langs = [
        "cc" if is_held_out else ["aa", "bb"][i % 2]
        for i, is_held_out in enumerate(held_out)
    ]
    documents = [
        (i, generate_prose(i, 30, lang), lang, lang, 0) for i, lang in enumerate(langs)
    ]
    corpus_dir = write_tables(tmp_path, documents=documents)
    assert rows(
        queries.document_languages(spark, corpus_dir).select("lang_pred").distinct()
    ) == [("aa",), ("bb",)]


def test_sharded_model_is_sparse_partition_invariant_and_keeps_rare_languages(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(ftrl, "_SHARD_BYTES", 8000)
    langs = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 3 + [None] * 5
    records = [
        (i, generate_prose(i, 30, lang or "cc"), lang) for i, lang in enumerate(langs)
    ] + [(-1, None, "dd")]
    docs = with_edge_case_rows(create_small_df(spark, records, LABELLED_SCHEMA))
    models = []
    for n_partitions in (2, 7):
        configure("spark.sql.shuffle.partitions", n_partitions)
        models.append(
            train_language_model(docs.repartition(n_partitions), rows_per_language=150)
        )
    np.testing.assert_allclose(models[0].weights, models[1].weights, atol=1e-4)
    seen_features = models[0].idf < models[0].idf.max()
    assert 0 < np.count_nonzero(models[0].weights) < 3 * seen_features.sum()

    texts = [
        *(generate_prose(999, 20_000, lang) for lang in SYLLABLES),
        None,
        "",
        "12 ?! 💊",
    ]
    predicted = rows(
        create_texts_df(spark, texts).select("doc_id", models[0].predict("text"))
    )
    assert [language for _, (language, _) in predicted] == [
        *SYLLABLES,
        "und",
        "und",
        "und",
    ]
    assert [score for _, (_, score) in predicted[3:]] == [0, 0, 0]
    assert rows(models[0].keep_identified(create_texts_df(spark, texts))) == list(
        enumerate(texts[:3])
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_language_model_handles_zero_or_one_language(spark, tmp_path, lang, expected):
    docs = create_small_df(spark, [(1, "kalo", lang)], LABELLED_SCHEMA)
    train_language_model(docs).save(spark, str(tmp_path))
    assert rows(
        docs.select(LanguageModel.load(spark, str(tmp_path)).predict("text"))
    ) == [(expected,)]


def test_language_model_save_and_load_preserves_predictions(spark, tmp_path):
    rng = np.random.default_rng(0)
    docs = create_texts_df(spark, [generate_prose(1, 9), generate_prose(2, 9, "cc")])
    model = LanguageModel(
        ("aa", "cc"),
        rng.random(1 << 18, "f"),
        rng.random(2),
        rng.random((2, 1 << 18), "f"),
        0.5,
    )
    model.save(spark, str(tmp_path))
    reloaded = LanguageModel.load(spark, str(tmp_path))
    assert rows(docs.select(reloaded.predict("text"))) == rows(
        docs.select(model.predict("text"))
    )


def test_reloaded_quality_model_predicts_grades_of_unseen_texts(spark, tmp_path):
    markers = {10: "spamword blah", 20: "blah", 30: "", 50: "splendid"}
    grades = list(markers) * 100
    docs = create_texts_df(
        spark,
        [
            *(
                f"{generate_prose(i, 20)} {markers[grade]}"
                for i, grade in enumerate(grades)
            ),
            None,
            "",
        ],
    )
    ratings = create_small_df(
        spark, [*enumerate(grades[:300]), (0, None), (9999, 10)], RATINGS_SCHEMA
    )
    train_quality_model(with_edge_case_rows(docs), with_edge_case_rows(ratings)).save(
        spark, str(tmp_path)
    )
    model = QualityModel.load(spark, str(tmp_path))
    assert model.grades == tuple(markers) and np.all(np.diff(model.thresholds) > 0)
    *predicted, null_text_row, empty_text_row = rows(model.select(docs, min_grade=30))[
        300:
    ]
    assert [row[1] for row in predicted] == pytest.approx(grades[300:], abs=4)
    assert [row[3] for row in predicted] == [grade >= 30 for grade in grades[300:]]
    assert null_text_row[1:] == empty_text_row[1:]


def test_quality_filter_drops_junk_and_toxic_and_keeps_clean_held_out_documents(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.1"
    labels = queries.read_table(spark, str(source_dir), "labels")
    labels.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    scored_df = queries.quality_grades(spark, str(tmp_path)).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    category = (
        F.when(F.col("quality") == 0, "junk")
        .when(F.col("toxic") == 1, "toxic")
        .otherwise("clean")
    )
    keep_rates = dict(
        scored_df.groupBy(category).agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates["clean"] >= 0.98
        and keep_rates["junk"] <= 0.03
        and keep_rates["toxic"] <= 0.2
    )


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, True)), ([(0, 1)], (1.0, 0.0, False))]
)
def test_quality_model_handles_zero_or_one_grade(spark, ratings, expected):
    docs = create_texts_df(spark, ["kalo"])
    assert rows(
        train_quality_model(
            docs, create_small_df(spark, ratings, RATINGS_SCHEMA)
        ).select(docs, 2)
    ) == [(0, *expected)]
