"""Target encoding for high-cardinality categorical features, such as the road segment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, xxhash64, zeroifnull

from sirenway.operators.lookup import lookup_join

# Smoothing: each level's mean is shrunk towards zero as if it had this many extra rows with a target of zero.
PRIOR_ROWS = 4


def save_target_encodings(
    df: DataFrame, features: Mapping[str, Column], target: Column, model_dir: str
) -> None:
    """Write the row count and the sum of a centred target for each level of each feature, keyed by level hash."""
    stack_args = [
        column
        for name, level in features.items()
        for column in (lit(name), xxhash64(level))
    ]
    level_stats = (
        df.select(
            target.alias("target"),
            stack(lit(len(features)), *stack_args).alias("factor", "level"),
        )
        .groupBy("factor", "level")
        .agg(count("*").alias("level_rows"), F.sum("target").alias("level_sum"))
    )
    level_stats.write.partitionBy("factor").parquet(f"{model_dir}/levels")


def with_target_encodings(
    df: DataFrame,
    features: Mapping[str, Column],
    model_dir: str,
    own_target: Column | None = None,
) -> DataFrame:
    """Add a column per feature with the smoothed mean target of the row's level, or 0 for unseen levels.

    Pass `own_target` for training data to get leave-one-out encodings, which prevent target leakage.
    """
    encodings = _read(df.sparkSession, model_dir)
    row_count = zeroifnull("level_rows")
    target_sum = zeroifnull("level_sum")
    if own_target is not None:
        row_count = row_count - 1
        target_sum = target_sum - own_target
    for name, level in features.items():
        level_stats = encodings.filter(col("factor") == name).drop("factor")
        df = lookup_join(
            df.withColumn("level", xxhash64(level)), level_stats, ["level"], "left"
        )
        df = df.withColumn(name, target_sum / (row_count + PRIOR_ROWS)).drop(
            "level", "level_rows", "level_sum"
        )
    return df


def _read(spark: SparkSession, model_dir: str) -> DataFrame:
    schema = "level long, level_rows long, level_sum double, factor string"
    return spark.read.schema(schema).parquet(f"{model_dir}/levels")
