"""Helpers for previewing and profiling tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType

from sirenway.functions.numeric import nan_to_null


def count_rows(rows: DataFrame) -> DataFrame:
    """Return a single row with `row_count`."""
    return rows.agg(count("*").alias("row_count"))


def distinct_values(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(column).distinct()


def preview(rows: DataFrame, order_by: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first `limit` rows in ascending order, nulls last, with a 1-based `row_no`.

    Each task keeps only its local top N rows, which avoids a full sort or shuffle.
    """
    sort_columns = [asc_nulls_last(name) for name in order_by]
    top_rows = rows.orderBy(*sort_columns).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its type and count of non-null, non-NaN values, computed in a single pass."""
    profiles = []
    for field in rows.schema:
        column = col("`" + field.name.replace("`", "``") + "`")
        cleaned = (
            nan_to_null(column)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else column
        )
        profiles.append(
            struct(
                lit(field.name.lower()).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count(cleaned).alias("non_null"),
            )
        )
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
