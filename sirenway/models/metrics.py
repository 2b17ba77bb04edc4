"""Model evaluation metrics."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.percentiles import rank_values
from sirenway.storage.versions import VersionLog

log = logging.getLogger(__name__)


def mean_absolute_errors(
    df: DataFrame, label_col: str, *prediction_cols: str
) -> dict[str, float | None]:
    """Return the mean absolute error of each prediction column, ignoring rows with a null label."""
    mae_exprs = [
        avg(F.abs(col(name) - col(label_col))).alias(f"mae_{name}")
        for name in prediction_cols
    ]
    return df.agg(*mae_exprs).first().asDict()


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Return the rank-based ROC AUC, counting ties as half, or None unless both classes are present."""
    labelled_df = filter_not_null(df, label_col).select(
        label_col, score_col, lit(0).alias("all")
    )
    positives = lookup_join(
        labelled_df.filter(label_col),
        rank_values(labelled_df, ["all"], score_col).drop("all"),
        [score_col],
    )
    mean_rank = col("below") + (col("ties") + 1) / 2
    num_positives, rank_sum, num_rows = positives.agg(
        count("*"), F.sum(mean_rank), F.max("size")
    ).first()
    if num_positives in (0, num_rows):
        return None
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (num_rows - num_positives)
    )


def report(spark: SparkSession, model_path: str, metrics: dict) -> None:
    """Log a model's metrics and commit them to the `evaluations` version log under `model_path`."""
    VersionLog(spark, f"{model_path}/evaluations").commit(metrics)
    log.info("Evaluated the model at %s: %s", model_path, json.dumps(metrics))
