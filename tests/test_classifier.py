import dataclasses
import random

import numpy as np
import pandas as pd
import pytest

from gristwork.jobs.relations import predict_csv, train_classifier
from gristwork.limits import MODEL_FEATURES, SOLVER_SCANS
from gristwork.operators.features import FeatureSpec
from gristwork.operators.linear_model import WEIGHT_SCHEMA, LinearModel
from gristwork.operators.relations import RELATION_FEATURES
from gristwork.plans import annotation_sql
from gristwork.plans import relations as plans
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import read_table, create_small_df, table_path
from tests import brute_force
from tests.helpers import assert_same_rows, rows, run_sql, write_dataset
from tests.odd_rows import RELATION_CANDIDATES, make_candidate


def build_design_matrix(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    records = pd.read_parquet(table_path(data_dir, "relation_candidates")).set_index(
        "record_no"
    )
    numeric_cols = list(RELATION_FEATURES.numbers)
    records = records[np.isfinite(records[numeric_cols]).all(axis=1)]
    features = pd.get_dummies(
        records[list(RELATION_FEATURES.categories)], dtype=float
    ).join(records[numeric_cols])
    return features, np.where(records.rel_type == "valid", 1.0, -1.0)


def generate_synthetic_records(
    n_records: int, label_noise: float, limit: float = 30, scale: float = 1
) -> list[tuple]:
    rng, records = random.Random(n_records), []
    for i in range(n_records):
        distance = rng.randrange(60)
        negation = rng.choice(["yes", "no", None])
        is_valid = (distance + 20 * (negation == "yes") < limit) != (
            rng.random() < label_noise
        )
        label = "valid" if is_valid else "invalid"
        records.append(
            make_candidate(
                i,
                distance * scale,
                negation=negation,
                verb=f"v{rng.randrange(20)}",
                label=label,
            )
        )
    return records


RECORDS = {
    "odd": RELATION_CANDIDATES,
    "two records": [make_candidate(1), make_candidate(2, 2.0, label="invalid")],
    "no signal": [
        make_candidate(1),
        make_candidate(2),
        make_candidate(3, label="invalid"),
    ],
    "separable": generate_synthetic_records(600, 0),
    "rare label": generate_synthetic_records(500, 0.002, limit=2),
    "large numbers": generate_synthetic_records(300, 0.1, scale=100),
    "small numbers": generate_synthetic_records(300, 0.1, scale=0.001),
    "outlier": [
        *generate_synthetic_records(300, 0.05),
        make_candidate(300, 1e5, label="invalid"),
    ],
}


@pytest.mark.parametrize("case", ["sample", *RECORDS])
def test_published_weights_are_near_optimal(spark, tmp_path, data_dir, case):
    dataset_dir = (
        data_dir
        if case == "sample"
        else write_dataset(tmp_path, relation_candidates=RECORDS[case])
    )
    features, y = build_design_matrix(dataset_dir)
    weights = dict(rows(plans.relation_svm_train(spark, dataset_dir)))
    assert set(weights) == {*features.columns, "intercept"}
    x = features.to_numpy()
    objective = brute_force.svm_objective(
        x,
        y,
        np.array([weights[name] for name in features.columns]),
        weights["intercept"],
    )
    assert objective <= 1.03 * brute_force.svm_objective(x, y, *brute_force.svm(x, y))


def test_training_report_matches_saved_model(spark, tmp_path, data_dir):
    records_df = read_table(spark, data_dir, "relation_candidates")
    report = train_classifier(
        records_df, f"{tmp_path}/model", f"{tmp_path}/report"
    ).first()
    model = LinearModel.load(spark, f"{tmp_path}/model")
    features, y = build_design_matrix(data_dir)
    scores = (
        model.score(records_df).toPandas().set_index("record_no").score[features.index]
    )
    l2_penalty = (
        sum(
            weight**2
            for name, weight in rows(model.named_weights())
            if name != "intercept"
        )
        / 2
    )
    assert (report.n, report.n_valid, report.n_features) == (
        len(y),
        (y > 0).sum(),
        features.shape[1],
    )
    assert report.objective == pytest.approx(
        l2_penalty + np.maximum(0, 1 - y * scores).sum()
    )
    assert report.n_correct == ((scores > 0) == (y > 0)).sum()
    assert report.accuracy_pct == pytest.approx(100 * report.n_correct / report.n)
    assert (
        CommitFolder(spark, f"{tmp_path}/report").latest("rejected").count()
        == records_df.count() - len(y)
        > 0
    )


def test_cross_validation_matches_exact_solver(spark, data_dir):
    features, y = build_design_matrix(data_dir)
    x = features.to_numpy()
    folds = rows(plans.relation_svm_cross_validation(spark, data_dir))
    assert [fold[0] for fold in folds] == [0, 1, 2, 3, 4]
    for fold, n_train, n_test, n_correct, accuracy_pct in folds:
        test_mask = features.index % 5 == fold
        weights, intercept = brute_force.svm(x[~test_mask], y[~test_mask])
        assert (n_train, n_test) == ((~test_mask).sum(), test_mask.sum())
        assert (
            abs(n_correct - ((x @ weights + intercept > 0) == (y > 0))[test_mask].sum())
            <= 0.02 * n_test
        )
        assert accuracy_pct == pytest.approx(100 * n_correct / n_test)


@pytest.mark.parametrize(
    "limit, expected", [(10, [1, 0, 0]), (50, [1, 1, 1]), (0, [None] * 3)]
)
def test_pair_predictions_follow_learned_threshold_or_are_null_without_model(
    spark, tmp_path, limit, expected
):
    records = [
        make_candidate(i, float(i % 60), label="valid" if i % 60 < limit else "invalid")
        for i in range(300)
    ]
    posts = [
        (f"gap {gap:02}", "p", "message", 1, f"zorvex{' and' * gap} nausea")
        for gap in (1, 20, 48)
    ]
    posts += [
        ("no pair", "p", "message", 1, "zorvex"),
        ("nulled", "p", "message", 1, None),
    ]
    phrases = [("zorvex", "DRUG"), ("nausea", "SE")]
    dataset_dir = write_dataset(
        tmp_path, relation_candidates=records, post_cells=posts, entity_phrases=phrases
    )
    predictions = rows(
        plans.post_relation_scores(spark, dataset_dir).select("row_key", "prediction")
    )
    assert predictions == list(zip(["gap 01", "gap 20", "gap 48"], expected))


def test_scores_each_candidate_pair_once(spark, odd_dir):
    scored_df = plans.post_relation_scores(spark, odd_dir).where(
        "prediction = int(score > 0)"
    )
    assert_same_rows(
        scored_df.drop("score", "prediction"),
        run_sql(odd_dir, annotation_sql.DRUG_EFFECT_CANDIDATES)[1],
    )


def test_model_too_large_to_broadcast_is_trained_as_table(spark, tmp_path, configure):
    dataset_dir = write_dataset(
        tmp_path, relation_candidates=generate_synthetic_records(300, 0.2)
    )
    features, y = build_design_matrix(dataset_dir)
    configure(MODEL_FEATURES, 5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("gristwork.operators.svm._CORE_LEVELS", 2)
        weights = dict(rows(plans.relation_svm_train(spark, dataset_dir)))
    x = features.to_numpy()
    coefficients = np.array([weights[name] for name in features.columns])
    assert len(weights) == len(coefficients) + 1
    min_objective = brute_force.svm_objective(x, y, *brute_force.svm(x, y))
    assert (
        brute_force.svm_objective(x, y, coefficients, weights["intercept"])
        <= 1.03 * min_objective
    )


def test_model_is_not_published_without_verified_convergence(
    spark, data_dir, tmp_path, configure
):
    configure(SOLVER_SCANS, 2)
    with pytest.raises(RuntimeError, match=SOLVER_SCANS.key):
        train_classifier(
            read_table(spark, data_dir, "relation_candidates"),
            f"{tmp_path}/model",
            f"{tmp_path}/report",
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "far_label, expected", [("invalid", [1, 1, 0, None, None]), ("valid", [None] * 5)]
)
def test_predict_csv_returns_one_row_per_parseable_record(
    spark, tmp_path, far_label, expected
):
    header = (
        "record_no,system_id,message,drug_id,side_effect_id,distance,drugs_in_between,se_in_between,"
        "sentences_in_between,mention_order,negation,link_word,head_verb,board,rel_type"
    )
    lines = [
        '1,007,"two\nlines, ""quoted""",1F, S1 ,1,0,0,0,a,no,NA,take,b,valid',
        '2,"NULL",again,1F,S1,1,0,0,0,a,no,,take,b,valid',
        f"3,m3,far,1D,S1,40,0,0,0,a,no,,take,b,{far_label}",
        "4,m4,endless,1D,S1,Infinity,0,0,0,a,no,,take,b,Valid",
        "5,m5,unknown,1D,S1,NaN,0,0,0,a,no,,take,b,",
        "6,m6,unreadable,1D,S1,<5,0,0,0,a,no,,take,b,valid",
    ]
    (tmp_path / "a.csv").write_text("\n".join([header, *lines]))
    predictions = rows(
        predict_csv(
            spark, f"{tmp_path}/a.csv", f"{tmp_path}/model", f"{tmp_path}/report"
        )
    )
    assert [row[:5] for row in predictions[:2]] == [
        (1, "007", "1F", " S1 ", 1),
        (2, None, "1F", "S1", 1),
    ]
    assert [row[6] for row in predictions] == expected and predictions[0][
        5
    ] == predictions[1][5]
    malformed_df = CommitFolder(spark, f"{tmp_path}/report").latest("unreadable")
    assert rows(malformed_df.select("reason")) == [("unreadable distance",)]


def test_single_class_input_produces_no_model(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, relation_candidates=[make_candidate(1), make_candidate(2, 5.0)]
    )
    assert rows(plans.classify_relations(spark, dataset_dir)) == [
        (2, 2, 8, None, None, None)
    ]
    assert rows(plans.relation_svm_train(spark, dataset_dir)) == []


def test_fold_is_scored_only_if_training_set_has_both_classes(spark, tmp_path):
    records = [
        make_candidate(-4),
        make_candidate(2),
        make_candidate(3, 50.0, label=None),
    ]
    folds = rows(
        plans.relation_svm_cross_validation(
            spark, write_dataset(tmp_path, relation_candidates=records)
        )
    )
    assert folds == [(1, 2, 1, 1, 100.0), (2, 2, 1, 1, 100.0), (3, 2, 1, None, None)]


@pytest.mark.parametrize("absent", ["message", "board", "distance", "rel_type"])
def test_missing_column_raises_error(spark, data_dir, absent):
    with pytest.raises(ValueError, match=absent):
        RELATION_FEATURES.examples(
            read_table(spark, data_dir, "relation_candidates").drop(absent)
        )


def test_infers_roles_of_unspecified_columns_from_data_types(spark, data_dir):
    spec = RELATION_FEATURES
    records_df = read_table(spark, data_dir, "relation_candidates")
    inferred_spec = FeatureSpec.infer(
        records_df, spec.dropped, spec.numbers, spec.label, spec.positive
    )
    assert inferred_spec == dataclasses.replace(
        spec, numbers=("record_no", *spec.numbers)
    )


def test_input_columns_can_share_names_with_model_columns(spark):
    model = LinearModel.of(spark, -1.0, {"weight": 0.5}, {("level", "high"): 2.0})
    records_df = create_small_df(
        spark, [("a", "high", 4.0), ("b", "low", 2.0)], WEIGHT_SCHEMA
    )
    assert rows(model.score(records_df)) == [
        ("a", "high", 4.0, 3.0, 1),
        ("b", "low", 2.0, 0.0, 0),
    ]
    with pytest.raises(ValueError, match="Fold"):
        dataclasses.replace(RELATION_FEATURES, categories=("Fold",))
