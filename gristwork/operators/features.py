"""Encode a labelled table as sparse feature vectors: one-hot categorical features, then unscaled numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gristwork.functions.names import named, quoted
from gristwork.functions.vectors import is_finite
from gristwork.operators.lookup import Lookup
from gristwork.operators.ordering import add_row_numbers
from gristwork.operators.tabular import drop_columns, require_columns, select_columns
from gristwork.sources.tables import create_small_df

_WORKING_COLUMNS = (
    "label",
    "fold",
    "copies",
    "level_values",
    "n_features",
    "feature_nos",
    "feature_values",
)


def binary_label(label_col: str, positive_label: str) -> Column:
    """Return 1 where the label equals ``positive_label`` and 0 otherwise, including for null labels."""
    return named(label_col).eqNullSafe(positive_label).cast("int")


def number(col_name: str) -> Column:
    """Cast a numeric feature to double. Non-numeric strings become null."""
    return named(col_name).try_cast("double")


def all_finite(col_names: Sequence[str]) -> Column:
    return reduce(and_, (is_finite(number(name)) for name in col_names), F.lit(True))


def feature_name() -> Column:
    """Build the feature name from a row's ``(column_name, level)``."""
    return F.when(F.col("column_name").isNull(), "intercept").otherwise(
        F.concat_ws("_", "column_name", "level")
    )


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for a training table. IDs and free text are listed in ``dropped`` and excluded from the model."""

    dropped: tuple[str, ...]
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    label: str
    positive: str

    def __post_init__(self) -> None:
        conflicts = [
            name
            for name in self.categories + self.numbers
            if name.lower() in _WORKING_COLUMNS
        ]
        if conflicts:
            raise ValueError(
                f"rename the feature columns {', '.join(conflicts)}: training uses these names itself"
            )

    @classmethod
    def infer(
        cls,
        df: DataFrame,
        drop_cols: Sequence[str],
        numeric_cols: Sequence[str],
        label_col: str,
        positive_label: str,
    ) -> Self:
        """Classify each unlisted column as numeric or categorical based on its data type."""
        remaining_schema = drop_columns(
            df, [*drop_cols, *numeric_cols, label_col]
        ).schema
        inferred_numeric = [
            field.name
            for field in remaining_schema
            if isinstance(field.dataType, NumericType)
        ]
        categorical_cols = tuple(
            name for name in remaining_schema.names if name not in inferred_numeric
        )
        return cls(
            tuple(drop_cols),
            categorical_cols,
            (*inferred_numeric, *numeric_cols),
            label_col,
            positive_label,
        )

    def examples(self, df: DataFrame, *keep: str) -> DataFrame:
        """Select the feature columns and a binary ``label`` for rows whose numeric features are all finite."""
        selected = select_columns(
            drop_columns(df, self.dropped),
            [*keep, *self.categories, *self.numbers, self.label],
        )
        return selected.filter(all_finite(self.numbers)).select(
            *keep,
            binary_label(self.label, self.positive).alias("label"),
            *map(quoted, self.categories + self.numbers),
        )


def one_hot_levels(examples: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Assign a zero-based index to each non-null category level, ordered by column and then by code point."""
    values = F.array(*(named(name).cast("string") for name in categorical_cols)).cast(
        "array<string>"
    )
    levels = examples.select(F.posexplode(values).alias("column_no", "level")).filter(
        F.col("level").isNotNull()
    )
    level_counts = levels.groupBy("column_no", "level").agg(
        F.count("*").alias("n_records")
    )
    indexed = add_row_numbers(level_counts, "feature_no", ["column_no", "level"])
    result = indexed.withColumn(
        "column_name",
        F.lit(list(categorical_cols)).cast("array<string>")[F.col("column_no")],
    )
    return result.select(
        "column_name",
        "level",
        F.col("feature_no").cast("int"),
        feature_name().alias("feature_name"),
        "n_records",
    )


class LevelValues:
    """Maps category levels to values using a ``(column_name, level, value)`` lookup table."""

    def __init__(self, table: DataFrame, **aggregates: Column):
        self.lookup = Lookup(table, "column_name", "level", **aggregates)
        self._value, self._kind = table.dtypes[2]

    def attach(self, df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
        """Add a ``level_values`` array with the mapped value of each categorical column, skipping unknown levels."""
        # Temporarily alias the input columns to avoid collisions with lookup columns such as "level" or "weight".
        aliases = {name: f"_column_{idx}" for idx, name in enumerate(df.columns)}
        require_columns(df, categorical_cols)
        joined = df.toDF(*aliases.values())
        value_cols = [f"_level_{idx}" for idx in range(len(categorical_cols))]
        for column, name in zip(categorical_cols, value_cols):
            keyed = joined.withColumns(
                {
                    "column_name": F.lit(column),
                    "level": F.col(aliases[column]).cast("string"),
                }
            )
            joined = self.lookup.join(keyed, joined.columns).select(
                *joined.columns, F.col(self._value).alias(name)
            )
        values = F.array_compact(F.array(*value_cols).cast(f"array<{self._kind}>"))
        return joined.select(*aliases.values(), values).toDF(*aliases, "level_values")


class Encoder:
    """A fitted feature vector encoder. Category levels are kept in a lookup table and joined to the records."""

    def __init__(self, examples: DataFrame, spec: FeatureSpec):
        levels = one_hot_levels(examples, spec.categories).select(
            "column_name", "level", "feature_no"
        )
        cardinalities = F.array(
            *(F.count_if(F.col("column_name") == name) for name in spec.categories)
        )
        self._spec = spec
        self._levels = LevelValues(levels, sizes=cardinalities)
        self.category_sizes = self._levels.lookup.measures["sizes"]
        self._n_levels = sum(self.category_sizes)
        self.n_features = self._n_levels + len(spec.numbers)

    def features(self) -> DataFrame:
        """Return ``(column_name, level, feature_no)`` for every feature, with the intercept indexed last.

        Numeric features have a null level.
        """
        numeric_rows = [
            (name, None, idx)
            for idx, name in enumerate([*self._spec.numbers, None], self._n_levels)
        ]
        levels = self._levels.lookup.table
        schema = "column_name string, level string, feature_no int"
        return levels.union(create_small_df(levels.sparkSession, numeric_rows, schema))

    def encode(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with the non-zero indices ``feature_nos`` and their ``feature_values``."""
        spec = self._spec
        with_levels = self._levels.attach(examples, spec.categories)

        def make_entry(feature_idx: Column, value: Column) -> Column:
            return F.struct(
                feature_idx.alias("no"), value.cast("double").alias("value")
            )

        one_hot = F.transform(
            "level_values", lambda feature_idx: make_entry(feature_idx, F.lit(1))
        )
        numeric = F.array(
            *(
                make_entry(F.lit(idx), named(name))
                for idx, name in enumerate(spec.numbers, self._n_levels)
            )
        )
        with_entries = with_levels.withColumn(
            "entries", F.concat(one_hot, F.filter(numeric, lambda x: x["value"] != 0))
        )
        encoded = with_entries.withColumns(
            {
                "n_features": F.lit(self.n_features),
                "feature_nos": F.col("entries.no"),
                "feature_values": F.col("entries.value"),
            }
        )
        return encoded.drop(*spec.categories, *spec.numbers, "level_values", "entries")
