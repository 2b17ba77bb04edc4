"""Merging of partial sums, used to update stored aggregates incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
