"""Exact ranks and percentiles for groups of any size.

The percentile at level q is at zero-based position `q * (n - 1)` in the n sorted values, with linear
interpolation between the two adjacent values.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    isnotnull,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

from sirenway.functions.numeric import hash_bucket, nan_to_null
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import materialize

# Values are ranked in log-scale bins, each spanning about 0.1% of their magnitude.
_BINS_PER_LOG_UNIT = 1000

# Groups with up to this many rows are sorted in one task, which needs only one shuffle.
MOST_ROWS_SORTED_WHOLE = 50_000


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with `aggregates` and a percentile column per named level, ignoring null and NaN.

    The aggregates run over distinct values, including null, and must weight each by its row count, `ties`.
    """
    ranked_dfs = _rank_by_group_size(
        df.withColumn(value, nan_to_null(value)), keys, value
    )
    percentiles = [
        percentile_of_ranked(value, level).alias(name) for name, level in levels.items()
    ]
    return reduce(
        DataFrame.unionByName,
        [ranked.groupBy(*keys).agg(*aggregates, *percentiles) for ranked in ranked_dfs],
    )


def with_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Add the group's percentiles (see `compute_percentiles`) and `size`, its count of valid values, to each row."""
    small_groups, large_groups = _split_by_group_size(materialize(df), keys)
    rank_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("_number"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = small_groups.withColumn("_number", nan_to_null(value)).withColumns(
        {
            "below": row_number().over(rank_window) - 1,
            "size": count("_number").over(group_window),
        }
    )
    percentiles = [
        percentile_of_ranked(
            "_number", level, lambda column: F.max(column).over(group_window)
        ).alias(name)
        for name, level in levels.items()
    ]
    small_result = ranked.select(*df.columns, "size", *percentiles)
    if large_groups is None:
        return small_result
    size = F.sum(when(isnotnull(value), col("ties")).otherwise(0)).alias("size")
    return small_result.unionByName(
        lookup_join(
            large_groups,
            compute_percentiles(large_groups, keys, value, levels, size),
            keys,
            match_nulls=True,
        )
    )


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None
) -> DataFrame:
    """Return one row per group and distinct value, with its rank in the group. Values must be numbers or null.

    `ties` counts rows with that value, `below` rows with a smaller value, and `size` all rows with a non-null value.
    The input is scanned once.
    """
    return reduce(DataFrame.unionByName, _rank_by_group_size(df, keys, value, weight))


def percentile_of_ranked(
    value: str, level: float, highest: Callable[[Column], Column] = F.max
) -> Column:
    """Build an aggregate expression for a group's percentile at `level`, given the output of `rank_values`.

    `highest` computes a column's maximum within the group. Pass a windowed max to get the percentile on every row.
    """
    position = level * (col("size") - 1)

    def value_at(rank: Column) -> Column:
        return highest(when(col("below") <= rank, col(value)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * highest(position - floor(position))


def _rank_by_group_size(
    df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None
) -> list[DataFrame]:
    """Return `rank_values` output separately for small groups (still partitioned by group) and any large groups."""
    ties = count("*") if weight is None else F.sum(weight)
    small_groups, large_groups = _split_by_group_size(
        materialize(df.groupBy(*keys, value).agg(ties.alias("ties"))), keys
    )
    small_ranked = _rank_small_groups(small_groups, keys, value)
    return (
        [small_ranked]
        if large_groups is None
        else [small_ranked, _rank_large_groups(large_groups, keys, value)]
    )


def _rank_small_groups(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(value)
    non_null_count = when(isnotnull(value), col("ties"))
    below = (
        F.sum(non_null_count).over(
            rank_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - non_null_count
    )
    size = F.sum(non_null_count).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.select(*keys, value, "ties", below.alias("below"), size.alias("size"))


def _rank_large_groups(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank each group across many tasks by sorting bins independently and adding the row count of preceding bins."""
    value_col = col(value)
    counts = counts.withColumn(
        "_bin", floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "_bin")
        .agg(F.sum(when(value_col.isNotNull(), col("ties"))).alias("ties"))
        .select(
            *keys,
            "_bin",
            (F.sum("ties").over(group_window.orderBy("_bin")) - col("ties")).alias(
                "_offset"
            ),
            F.sum("ties").over(group_window).alias("size"),
        )
    )
    rank_in_bin = F.sum("ties").over(
        Window.partitionBy(*keys, "_bin").orderBy(value)
    ) - col("ties")
    ranked = lookup_join(
        counts.withColumn("below", rank_in_bin), bins, [*keys, "_bin"], match_nulls=True
    )
    return ranked.select(
        *keys, value, "ties", (col("below") + col("_offset")).alias("below"), "size"
    )


def _split_by_group_size(
    stored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough to sort in one task and the remaining groups (None if there are none).

    Rows are counted per hash bucket, which shuffles far less than counting per group. A bucket is at least as
    large as any of its groups, so no large group is missed. Small groups in an oversized bucket are treated as large.
    """
    row_count = stored.count()
    if row_count <= MOST_ROWS_SORTED_WHOLE:
        return stored, None
    df = stored.withColumn(
        "_bucket", hash_bucket(struct(*keys), 20 * row_count // MOST_ROWS_SORTED_WHOLE)
    )
    large_buckets = materialize(
        df.groupBy("_bucket")
        .count()
        .filter(col("count") > MOST_ROWS_SORTED_WHOLE)
        .drop("count")
    )
    if large_buckets.isEmpty():
        return stored, None
    small_groups, large_groups = (
        lookup_join(df, large_buckets, ["_bucket"], how).drop("_bucket")
        for how in ("left_anti", "left_semi")
    )
    return small_groups, large_groups
