"""Models that predict response time and slow-response risk from features available at call time."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    isnotnull,
    lit,
    log,
    lower,
    sqrt,
    trim,
    when,
    zeroifnull,
)

from sirenway.defaults import STATIONS, TARGET_RESPONSE_SEC, TRAINING_CUTOFF
from sirenway.functions.geometry import grid_index, has_valid_coordinates
from sirenway.functions.numeric import clamp, is_above, nan_to_null
from sirenway.functions.temporal import DAY_SEC, is_weekend, local_hour, utc_midnight
from sirenway.models import metrics
from sirenway.models.levels import save_target_encodings, with_target_encodings
from sirenway.models.linear import LinearModel, fit_logistic, fit_ridge
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.percentiles import compute_percentiles
from sirenway.operators.roads import with_road_columns
from sirenway.operators.traffic import join_latest_reading
from sirenway.operators.weather import join_latest_report
from sirenway.storage.versions import get_published_folder, publishing

_NUMERIC_FEATURES = (
    "congestion",
    "has_reading",
    "wetness",
    "wind",
    "murk",
    "frost",
    "weekend",
)

# Training response times are clamped to within this factor of the median, in either direction.
_MAX_RATIO = 5


def build_call_features(
    incidents: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Build one feature row per timestamped call: location, time, and the latest weather and traffic as of the call.

    `response_time_sec` is the label, and is null unless positive.
    """
    weather_cols = ("description", "precip_mm", "wind_mps", "vis_km", "temp_c")
    calls = join_latest_reading(filter_not_null(incidents, "time_utc"), traffic)
    calls = with_road_columns(
        join_latest_report(calls, weather, stations, columns=weather_cols),
        roads,
        "frc",
        "road_name",
    )

    def min_max_scale(col_name: str, zero_at: float, one_at: float) -> Column:
        return zeroifnull(
            clamp((nan_to_null(col_name) - zero_at) / (one_at - zero_at), 0.0, 1.0)
        )

    return calls.select(
        "incident_id",
        "time_utc",
        when(is_above("response_time_sec", 0), col("response_time_sec")).alias(
            "response_time_sec"
        ),
        "xdsegid",
        "frc",
        "road_name",
        when(
            has_valid_coordinates(),
            array(grid_index("longitude", 64), grid_index("latitude", 64)),
        ).alias("area"),
        "description",
        min_max_scale("congestion", 0, 1).alias("congestion"),
        isnotnull("congestion").cast("double").alias("has_reading"),
        sqrt(min_max_scale("precip_mm", 0, 25)).alias("wetness"),
        min_max_scale("wind_mps", 0, 30).alias("wind"),
        min_max_scale("vis_km", 16, 0).alias("murk"),
        min_max_scale("temp_c", 5, -10).alias("frost"),
        is_weekend("time_utc").cast("double").alias("weekend"),
    )


def train_response_time(
    calls: DataFrame, model_path: str, cutoff: date = TRAINING_CUTOFF
) -> None:
    """Train and publish a ridge regression of log response time on the features of calls before the cutoff."""
    with publishing(calls.sparkSession, model_path) as model_dir:
        train_df, median_sec = _build_training_examples(calls, cutoff, model_dir)
        model = fit_ridge(
            train_df, [*_categorical_features(), *_NUMERIC_FEATURES], col("target")
        )
        model.save(calls.sparkSession, model_dir, median_sec=median_sec)


def predict_response_time(calls: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_sec` and `baseline_sec` (the training median) to the call features."""
    encoded_df, model, median_sec = _prepare_for_scoring(calls, model_path)
    prediction = clamp(median_sec * exp(model.score()), 1.0, float(DAY_SEC))
    return encoded_df.select(
        *calls.columns,
        prediction.alias("predicted_sec"),
        lit(median_sec).alias("baseline_sec")
    )


def save_response_time_metrics(predictions: DataFrame, model_path: str) -> None:
    """Save the mean absolute error of the model and the median baseline on labelled calls under `model_path`."""
    errors = metrics.mean_absolute_errors(
        predictions, "response_time_sec", "predicted_sec", "baseline_sec"
    )
    metrics.report(predictions.sparkSession, model_path, errors)


def train_slow_response(
    calls: DataFrame,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
    target_sec: float = TARGET_RESPONSE_SEC,
) -> None:
    """Train and publish a logistic regression of whether response time exceeds `target_sec`."""
    with publishing(calls.sparkSession, model_path) as model_dir:
        train_df, median_sec = _build_training_examples(calls, cutoff, model_dir)
        model = fit_logistic(
            train_df,
            [*_categorical_features(), *_NUMERIC_FEATURES],
            col("response_time_sec") > target_sec,
        )
        model.save(calls.sparkSession, model_dir, median_sec=median_sec)


def predict_slow_response(
    calls: DataFrame, model_path: str, target_sec: float = TARGET_RESPONSE_SEC
) -> DataFrame:
    """Add `risk` and `was_slow` (null for unlabelled calls) to the call features."""
    encoded_df, model, _ = _prepare_for_scoring(calls, model_path)
    was_slow = col("response_time_sec") > target_sec
    return encoded_df.select(
        *calls.columns, was_slow.alias("was_slow"), model.probability().alias("risk")
    )


def save_slow_response_metrics(predictions: DataFrame, model_path: str) -> None:
    """Save the model's ROC AUC on labelled calls under `model_path`."""
    metrics.report(
        predictions.sparkSession,
        model_path,
        {"area_under_roc": metrics.area_under_roc(predictions, "was_slow", "risk")},
    )


def _categorical_features() -> dict[str, Column]:
    return {
        "class_effect": col("frc"),
        "hour_effect": local_hour("time_utc"),
        "weather_effect": lower(trim("description")),
        "area_effect": col("area"),
        "street_effect": col("road_name"),
        "segment_effect": col("xdsegid"),
    }


def _build_training_examples(
    calls: DataFrame, cutoff: date, model_dir: str
) -> tuple[DataFrame, float]:
    history_df = filter_not_null(calls, "response_time_sec").filter(
        col("time_utc") < utc_midnight(cutoff)
    )
    median_row = compute_percentiles(
        history_df.withColumn("all", lit(0)),
        ["all"],
        "response_time_sec",
        {"median": 0.5},
    ).first()
    median_sec = median_row["median"] if median_row else float(TARGET_RESPONSE_SEC)
    max_log_ratio = math.log(_MAX_RATIO)
    train_df = history_df.withColumn(
        "target",
        clamp(
            log("response_time_sec") - math.log(median_sec),
            -max_log_ratio,
            max_log_ratio,
        ),
    )
    save_target_encodings(train_df, _categorical_features(), col("target"), model_dir)
    return (
        with_target_encodings(
            train_df, _categorical_features(), model_dir, own_target=col("target")
        ),
        median_sec,
    )


def _prepare_for_scoring(
    calls: DataFrame, model_path: str
) -> tuple[DataFrame, LinearModel, float]:
    model_dir = get_published_folder(calls.sparkSession, model_path)
    model, settings = LinearModel.load(calls.sparkSession, model_dir)
    return (
        with_target_encodings(calls, _categorical_features(), model_dir),
        model,
        settings["median_sec"],
    )
