"""Jobs that train the relation classifier and apply it to posts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gristwork.functions.names import quoted
from gristwork.operators.features import FeatureSpec, all_finite, binary_label
from gristwork.operators.linear_model import (
    WEIGHT_SCHEMA,
    LinearModel,
    score_if_trained,
)
from gristwork.operators.mention_pairs import build_drug_effect_pairs
from gristwork.operators.relations import MENTION_FEATURES, RELATION_FEATURES
from gristwork.operators.svm import TrainingSet
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import SCHEMAS, create_small_df
from gristwork.sources.text_files import CsvTable, read_csv

log = logging.getLogger(__name__)


def train_classifier(
    records: DataFrame,
    model_dir: str,
    report: str,
    spec: FeatureSpec = RELATION_FEATURES,
    c: float = 1.0,
    **extra_tables: DataFrame,
) -> DataFrame:
    """Fit and save the model, and return the stored ``metrics``.

    Records with null or non-finite numeric features are written to ``rejected``. Unless both classes are present, no
    model is saved and any existing model is left unchanged.
    """
    model, metrics = TrainingSet(records, spec).fit(c)
    if model:
        model.save(model_dir)
    else:
        log.warning("no model was saved: the usable records don't have both labels")
    store = CommitFolder(records.sparkSession, report)
    rejected = records.filter(~all_finite(spec.numbers))
    store.commit(
        metrics=metrics.withColumnRenamed("n_positive", "n_valid"),
        rejected=rejected,
        **extra_tables,
    )
    log.info(
        "set aside %d records with unusable numbers", store.latest("rejected").count()
    )
    return store.latest("metrics")


def score_csv(
    spark: SparkSession, files: str | list[str], model: LinearModel
) -> CsvTable:
    """Score CSV files with a header. Only the model's numeric columns are cast, so ids keep their original format."""
    numeric_columns = model.number_columns()
    column_names = spark.read.csv(files, header=True, escape='"').columns
    table = read_csv(
        spark,
        files,
        ", ".join(f"{quoted(name)} string" for name in column_names),
        numeric_columns,
    )
    return table._replace(records=model.score(table.records))


def predict_csv(
    spark: SparkSession, files: str | list[str], model_dir: str, report: str
) -> DataFrame:
    """Train on labelled CSV files and return each record's ``label`` and its ``score`` from the saved model.

    The training ``metrics`` and ``unreadable`` records are written to ``report``. Scores are null unless both classes
    are present.
    """
    records, malformed = read_csv(spark, files, SCHEMAS["relation_candidates"])
    accuracy = (
        train_classifier(records, model_dir, report, unreadable=malformed)
        .first()
        .accuracy_pct
    )
    log.info("the training accuracy in percent is %s", accuracy)
    scored = score_if_trained(
        None if accuracy is None else LinearModel.load(spark, model_dir), records
    )
    label = binary_label(RELATION_FEATURES.label, RELATION_FEATURES.positive).alias(
        "label"
    )
    return scored.select(
        "record_no",
        "system_id",
        "drug_id",
        "side_effect_id",
        label,
        "score",
        "prediction",
    )


def score_posts(
    posts: DataFrame, phrases: DataFrame, records: DataFrame, output: str
) -> DataFrame:
    """Extract and score drug and side-effect pairs from posts ``(row_key, message)``, and write them to ``relations``.

    The model is trained on the labelled ``records`` using only features that can be derived from a post. Unless both
    classes are present, no model is trained and the scores are null.
    """
    model, _ = TrainingSet(records, MENTION_FEATURES).fit()
    if model is None:
        log.warning("the scores are null: the usable records don't have both labels")
    store = CommitFolder(posts.sparkSession, output)
    weights = (
        model.weights
        if model
        else create_small_df(posts.sparkSession, [], WEIGHT_SCHEMA)
    )
    store.commit(
        relations=score_if_trained(model, build_drug_effect_pairs(posts, phrases)),
        weights=weights,
    )
    return store.latest("relations")
