"""Feature encoding, training and scoring for the drug and side-effect pairs in ``relation_candidates``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.jobs.relations import score_posts, train_classifier
from gristwork.operators.features import Encoder, binary_label, one_hot_levels
from gristwork.operators.linear_model import classification_report
from gristwork.operators.relations import (
    RELATION_FEATURES,
    aggregate_signals,
    build_baseline_model,
)
from gristwork.operators.svm import TrainingSet
from gristwork.plans.inputs import messages, round_trip_linear_model
from gristwork.sources.tables import read_table, create_small_df
from gristwork.workspace import scratch_path


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relation_candidates")


def relation_one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot feature index for each level of each categorical column."""
    return one_hot_levels(
        RELATION_FEATURES.examples(_read_candidates(spark, data_dir)),
        RELATION_FEATURES.categories,
    )


def relation_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable record as a binary label and a sparse feature vector for the classifier."""
    examples = RELATION_FEATURES.examples(
        _read_candidates(spark, data_dir), "record_no"
    )
    return Encoder(examples, RELATION_FEATURES).encode(examples)


def classify_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM on the labelled records and return its training-set metrics."""
    return train_classifier(
        _read_candidates(spark, data_dir),
        scratch_path(spark, "relation-model"),
        scratch_path(spark, "report"),
    )


def relation_svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the SVM and return its weights. The result is empty unless both classes are present."""
    model, _ = TrainingSet(_read_candidates(spark, data_dir), RELATION_FEATURES).fit()
    if model is None:
        return create_small_df(spark, [], "feature_name string, weight double")
    return round_trip_linear_model(spark, model).named_weights()


def relation_svm_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Cross-validate the SVM and return held-out accuracy per fold, assigning folds by ``record_no``."""
    fold = F.pmod("record_no", F.lit(n_folds))
    return TrainingSet(
        _read_candidates(spark, data_dir), RELATION_FEATURES, fold
    ).cross_validate()


def relation_svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's score and prediction from the saved baseline model."""
    model = round_trip_linear_model(spark, build_baseline_model(spark))
    return model.score(_read_candidates(spark, data_dir)).select(
        "record_no", "score", "prediction"
    )


def relation_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline model's accuracy, recall and confusion matrix counts."""
    label = binary_label(RELATION_FEATURES.label, RELATION_FEATURES.positive)
    return classification_report(
        build_baseline_model(spark)
        .score(_read_candidates(spark, data_dir))
        .withColumn("label", label)
    )


def drug_effect_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baseline model's positive predictions per drug and side effect."""
    return aggregate_signals(
        _read_candidates(spark, data_dir), build_baseline_model(spark)
    )


def post_relation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract drug and side-effect pairs from each post and score them with an SVM trained on the labelled pairs."""
    phrases = read_table(spark, data_dir, "entity_phrases")
    output_path = scratch_path(spark, "relations")
    return score_posts(
        messages(spark, data_dir),
        phrases,
        _read_candidates(spark, data_dir),
        output_path,
    )
