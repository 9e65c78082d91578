"""Score and aggregate candidate relations between drugs and side effects mentioned in the same message."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.operators.features import FeatureSpec
from gristwork.operators.linear_model import LinearModel

RELATION_FEATURES = FeatureSpec(
    dropped=("system_id", "message", "drug_id", "side_effect_id"),
    categories=("mention_order", "negation", "link_word", "head_verb", "board"),
    numbers=("distance", "drugs_in_between", "se_in_between", "sentences_in_between"),
    label="rel_type",
    positive="valid",
)

# Features that annotation derives from the post alone. A model trained on only these can score raw posts.
MENTION_FEATURES = replace(RELATION_FEATURES, categories=("mention_order",))


def build_baseline_model(spark: SparkSession) -> LinearModel:
    """Build an untrained baseline whose hard-coded weights favour nearby, non-negated mentions with the drug first."""
    return LinearModel.of(
        spark,
        intercept=2.0,
        numbers={
            "distance": -0.0625,
            "drugs_in_between": -0.5,
            "se_in_between": -0.25,
            "sentences_in_between": -0.75,
        },
        levels={("mention_order", "drug_first"): 1.0, ("negation", "yes"): -2.0},
    )


def predict_valid_relations(candidates: DataFrame, model: LinearModel) -> DataFrame:
    valid_relations = model.score(candidates).filter(F.col("prediction") == 1)
    return valid_relations.select(
        "record_no", "system_id", "drug_id", "side_effect_id", "score"
    )


def aggregate_signals(candidates: DataFrame, model: LinearModel) -> DataFrame:
    """Aggregate scored candidates by drug and side effect.

    Returns the counts of candidates, positive predictions and messages with a positive prediction, and the mean score.
    """
    scored = model.score(candidates).dropna(
        subset=["drug_id", "side_effect_id", "score"]
    )
    is_valid = F.col("prediction") == 1
    return scored.groupBy("drug_id", "side_effect_id").agg(
        F.count("*").alias("n_candidates"),
        F.count_if(is_valid).alias("n_predicted"),
        F.count_distinct(F.when(is_valid, F.col("system_id"))).alias("n_messages"),
        F.avg("score").alias("mean_score"),
    )
