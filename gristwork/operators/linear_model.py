"""A linear classifier stored as a weights table, so both batch and streaming jobs can score records using joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.operators.features import LevelValues, all_finite, feature_name, number
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import create_small_df

WEIGHT_SCHEMA = "column_name string, level string, weight double"


class LinearModel:
    """A linear model backed by a ``WEIGHT_SCHEMA`` table.

    The table has one row per category level, one per numeric feature (null ``level``), and one for the intercept
    (null ``column_name`` and ``level``).
    """

    def __init__(self, weights: DataFrame):
        self.weights = weights

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        intercept: float,
        numbers: Mapping[str, float],
        levels: Mapping[tuple[str, str], float],
    ) -> "LinearModel":
        rows = [(None, None, intercept)]
        rows += [(column, None, weight) for column, weight in numbers.items()]
        rows += [(column, level, weight) for (column, level), weight in levels.items()]
        return cls(create_small_df(spark, rows, WEIGHT_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(CommitFolder(spark, path).latest("weights"))

    def save(self, path: str) -> None:
        CommitFolder(self.weights.sparkSession, path).commit(weights=self.weights)

    def number_columns(self) -> list[str]:
        numeric_weights = self.weights.filter(
            "column_name IS NOT NULL AND level IS NULL"
        )
        return sorted(row.column_name for row in numeric_weights.collect())

    def named_weights(self) -> DataFrame:
        return self.weights.select(feature_name().alias("feature_name"), "weight")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and a binary ``prediction`` that is 1 where the score is positive.

        Both are null if any numeric feature is not finite.
        """
        has_level = F.col("level").isNotNull()
        levels = LevelValues(
            self.weights,
            categories=F.collect_set(F.when(has_level, F.col("column_name"))),
            plain=F.collect_list(F.when(~has_level, F.struct("column_name", "weight"))),
        )
        numeric_weights = dict(levels.lookup.measures["plain"])
        intercept = numeric_weights.pop(None)
        with_levels = levels.attach(df, sorted(levels.lookup.measures["categories"]))
        base_score = sum(
            (number(name) * weight for name, weight in sorted(numeric_weights.items())),
            F.lit(intercept),
        )
        total = F.aggregate(
            "level_values", base_score, lambda acc, weight: acc + weight
        )
        scored = with_levels.withColumn(
            "score", F.when(all_finite(list(numeric_weights)), total)
        ).drop("level_values")
        return scored.withColumn("prediction", (F.col("score") > 0).cast("int"))


def score_if_trained(model: LinearModel | None, df: DataFrame) -> DataFrame:
    """Apply ``model.score``, or add null ``score`` and ``prediction`` columns if there is no model."""
    if model is None:
        return df.withColumns(
            {"score": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int")}
        )
    return model.score(df)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, accuracy and recall of binary ``prediction`` against ``label``.

    A percentage is null if its denominator is zero.
    """
    outcomes = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    counts = predictions.agg(
        F.count("prediction").alias("n"),
        *(
            F.count_if(
                (F.col("prediction") == predicted) & (F.col("label") == actual)
            ).alias(name)
            for name, (predicted, actual) in outcomes.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "try_divide(100 * (true_pos + true_neg), n) AS accuracy_pct",
        "try_divide(100 * true_pos, true_pos + false_neg) AS recall_pct",
    )
