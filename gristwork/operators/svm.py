"""Train and cross-validate a linear soft-margin SVM on unscaled features."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.names import quoted
from gristwork.limits import MODEL_FEATURES
from gristwork.operators.features import Encoder, FeatureSpec
from gristwork.operators.hinge_scans import solve
from gristwork.operators.linear_model import LinearModel
from gristwork.operators.tabular import join_on_unique_key
from gristwork.sources.tables import create_small_df
from gristwork.workspace import checkpoint, spread

# Categorical features are handled exactly, lowest cardinality first, up to this many levels and this many Hessian
# entries per task.
_CORE_LEVELS = 64
_CORE_ENTRIES = 1 << 20


class TrainingSet:
    """Valid records encoded for training. Duplicate records are merged into one weighted row."""

    def __init__(
        self, records: DataFrame, spec: FeatureSpec, fold: Column | None = None
    ):
        examples = spec.examples(
            records.withColumn("fold", F.lit(0) if fold is None else fold.cast("int")),
            "fold",
        )
        self._spark = records.sparkSession
        group_cols = [quoted(name) for name in examples.columns]
        deduplicated = checkpoint(
            spread(
                examples.groupBy(*group_cols).agg(F.count("*").alias("copies")),
                *group_cols
            )
        )
        self._encoder = Encoder(deduplicated, spec)
        self._examples = self._encoder.encode(deduplicated).drop("n_features")
        fold_counts = (
            deduplicated.groupBy("fold")
            .agg(F.sum("copies"), F.sum(F.col("label") * F.col("copies")))
            .collect()
        )
        self._folds = {
            fold_no: (n, n_positive) for fold_no, n, n_positive in fold_counts
        }
        self.n = sum(n for n, _ in self._folds.values())
        self.n_positive = sum(n_positive for _, n_positive in self._folds.values())

    def _core_features(self) -> np.ndarray:
        """Return the indices of low-cardinality categorical levels, then the numeric features and the intercept."""
        sizes = np.array(self._encoder.category_sizes, dtype=int)
        n_features = self._encoder.n_features
        size_order = np.argsort(sizes)
        levels_per_task = (
            sizes.sum() if n_features <= MODEL_FEATURES.of(self._spark) else 0
        )
        max_levels = min(_CORE_LEVELS, _CORE_ENTRIES / (levels_per_task + 1))
        core_idx = np.sort(size_order[np.cumsum(sizes[size_order]) <= max_levels])
        levels = [
            np.arange(end - size, end)
            for size, end in zip(sizes[core_idx], np.cumsum(sizes)[core_idx])
        ]
        return np.concatenate([*levels, np.arange(sizes.sum(), n_features + 1)])

    def fit(self, c: float = 1.0) -> tuple[LinearModel | None, DataFrame]:
        """Return the fitted model and one row of training metrics. The model is None unless both classes occur."""
        model, metrics = None, (None, None, None)
        if 0 < self.n_positive < self.n:
            solver, weights = solve(self._examples, self._core_features(), [None], c)[
                None
            ]
            metrics = (
                solver.objective,
                solver.n_correct,
                100 * solver.n_correct / self.n,
            )
            model = LinearModel(
                join_on_unique_key(
                    self._encoder.features(), weights, "feature_no"
                ).drop("feature_no")
            )
        schema = "n bigint, n_positive bigint, n_features int, objective double, n_correct bigint, accuracy_pct double"
        return model, create_small_df(
            self._spark,
            [(self.n, self.n_positive, self._encoder.n_features, *metrics)],
            schema,
        )

    def cross_validate(self, c: float = 1.0) -> DataFrame:
        """Return each fold's held-out accuracy, or null if its training folds do not contain both classes.

        All folds share one encoding, since a level unseen during training keeps a weight of zero.
        """
        trainable_folds = [
            fold
            for fold, (n, n_positive) in self._folds.items()
            if 0 < self.n_positive - n_positive < self.n - n
        ]
        results = solve(self._examples, self._core_features(), trainable_folds, c)
        n_correct = {fold: solver.n_correct for fold, (solver, _) in results.items()}
        rows = [
            (fold, self.n - n, n, n_correct.get(fold))
            for fold, (n, _) in sorted(self._folds.items())
        ]
        fold_metrics = create_small_df(
            self._spark,
            rows,
            "fold int, n_train bigint, n_test bigint, n_correct bigint",
        )
        return fold_metrics.withColumn(
            "accuracy_pct", 100 * F.col("n_correct") / F.col("n_test")
        )
