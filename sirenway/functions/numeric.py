"""Null- and NaN-safe numeric expressions.

Source feeds encode missing values as either null or NaN. Spark sorts NaN above every number and propagates it
through sums, so measures pass through these helpers before they are compared or aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnan,
    lit,
    nanvl,
    pmod,
    try_divide,
    when,
    xxhash64,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnLike) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_number(value: ColumnLike) -> Column:
    """Check that the value is neither null nor NaN."""
    return as_column(value).isNotNull() & ~isnan(value)


def is_above(value: ColumnLike, threshold: float) -> Column:
    """Return `value > threshold`, or false for NaN. Compares the raw column to allow Parquet predicate pushdown."""
    return (as_column(value) > threshold) & ~isnan(value)


def is_at_least(value: ColumnLike, threshold: float) -> Column:
    """Return `value >= threshold`, or false for NaN."""
    return (as_column(value) >= threshold) & ~isnan(value)


def positive_or_zero(value: ColumnLike) -> Column:
    """Return the value if it is a positive number, otherwise 0."""
    return when(is_above(value, 0), as_column(value)).otherwise(0.0)


def floor_div(value: ColumnLike, divisor: int) -> Column:
    """Compute integer floor division, exact over the full range of a long."""
    multiple = as_column(value) - pmod(value, lit(divisor))
    return call_function("div", multiple, lit(divisor))


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def hash_bucket(key: ColumnLike, num_buckets: int) -> Column:
    """Return a deterministic bucket id in `[0, num_buckets)`, for partitioning tables that have no date column."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Aggregate to a weighted mean, ignoring null and NaN values. Return null if there are no valid values."""
    weight = as_column(weight)
    return try_divide(
        F.sum(nan_to_null(value) * weight), F.sum(when(is_number(value), weight))
    )
