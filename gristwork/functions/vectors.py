"""Column expressions for numeric values and vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return (F.abs(value) < float("inf")).eqNullSafe(True)


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether an array has exactly ``size`` elements, all finite."""
    # This also catches nulls: array_contains returns null instead of false if nothing matches and an element is null.
    has_no_missing = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_bounded = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return F.coalesce(
        (F.size(vector) == size) & has_no_missing & is_bounded, F.lit(False)
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the row-wise Euclidean distance between two vector columns."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))
