"""One-hour-ahead forecasts of each segment's mean speed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lit,
    lower,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
    when,
    zeroifnull,
)

from sirenway.defaults import STATIONS, TRAINING_CUTOFF
from sirenway.functions.numeric import clamp
from sirenway.functions.temporal import (
    HOUR_SEC,
    clock_hour,
    is_weekend,
    local_hour,
    utc_midnight,
    slot_start,
)
from sirenway.models.levels import save_target_encodings, with_target_encodings
from sirenway.models.linear import LinearModel, fit_ridge
from sirenway.operators.lookup import lookup_join
from sirenway.operators.roads import with_road_columns
from sirenway.operators.traffic import select_segment_readings
from sirenway.operators.weather import join_latest_report
from sirenway.storage.versions import get_published_folder, publishing

# Used when a segment has neither a baseline nor a previous speed.
_FALLBACK_SPEED_MPH = 35.0

_LAG_FEATURES = ("last_hour", "earlier_hour")


def build_hourly_features(
    traffic: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Build one row per segment and hour with moving traffic: `actual_speed` and features known before that hour."""
    segment_window = Window.partitionBy("xdsegid").orderBy("clock_hour")
    hourly_df = (
        select_segment_readings(traffic)
        .groupBy("xdsegid", clock_hour("measurement_tstamp").alias("clock_hour"))
        .agg(avg("speed").alias("actual_speed"))
        .select(
            "xdsegid",
            slot_start("clock_hour", HOUR_SEC).alias("hour_start"),
            "actual_speed",
            lag("actual_speed").over(segment_window).alias("previous_speed"),
            (col("clock_hour") - lag("clock_hour").over(segment_window)).alias(
                "hours_since"
            ),
        )
    )
    as_of_df = hourly_df.withColumn(
        "time_utc", timestamp_micros(unix_micros("hour_start") - 1)
    )
    enriched_df = with_road_columns(
        join_latest_report(as_of_df, weather, stations), roads, "frc"
    )
    return enriched_df.drop("time_utc", "weather_time").withColumnRenamed(
        "xdsegid", "xd_id"
    )


def train_speed_forecast(
    hourly_df: DataFrame, model_path: str, cutoff: date = TRAINING_CUTOFF
) -> None:
    """Publish each segment's baseline (mean speed before the cutoff) and a regression of hourly deviations from it.

    Features are the daily seasonality of the segment and its road class, the weather, and the last observed speed.
    """
    spark = hourly_df.sparkSession
    history_df = hourly_df.filter(col("hour_start") < utc_midnight(cutoff))
    with publishing(spark, model_path) as model_dir:
        overall_speed = history_df.agg(avg("actual_speed")).first()[0]
        history_df.groupBy("xd_id").agg(
            avg("actual_speed").alias("baseline_speed")
        ).write.parquet(f"{model_dir}/segments")
        train_df = _with_baseline(history_df, model_dir, overall_speed)
        target = _deviation_from_baseline("actual_speed")
        save_target_encodings(train_df, _categorical_features(), target, model_dir)
        encoded_df = with_target_encodings(
            train_df, _categorical_features(), model_dir, own_target=target
        )
        fit_ridge(encoded_df, [*_categorical_features(), *_LAG_FEATURES], target).save(
            spark, model_dir, overall_speed=overall_speed
        )


def forecast_speed(hourly_df: DataFrame, model_path: str) -> DataFrame:
    """Add `baseline_speed` (the segment's training mean) and `predicted_speed` to the hourly features."""
    model_dir = get_published_folder(hourly_df.sparkSession, model_path)
    model, settings = LinearModel.load(hourly_df.sparkSession, model_dir)
    encoded_df = with_target_encodings(
        _with_baseline(hourly_df, model_dir, settings["overall_speed"]),
        _categorical_features(),
        model_dir,
    )
    baseline = coalesce("baseline_speed", "previous_speed", lit(_FALLBACK_SPEED_MPH))
    prediction = baseline * clamp(1 + model.score(), 0.05, 3.0)
    return encoded_df.select(
        *hourly_df.columns, "baseline_speed", prediction.alias("predicted_speed")
    )


def _categorical_features() -> dict[str, Column]:
    time_of_week = is_weekend("hour_start"), local_hour("hour_start")
    return {
        "weather_effect": lower(trim("description")),
        "class_rhythm": struct("frc", *time_of_week),
        "segment_rhythm": struct("xd_id", *time_of_week),
    }


def _deviation_from_baseline(speed_col: str) -> Column:
    return clamp(col(speed_col) / col("baseline_speed") - 1, -1.0, 1.0)


def _with_baseline(
    hourly_df: DataFrame, model_dir: str, overall_speed: float | None
) -> DataFrame:
    baselines = hourly_df.sparkSession.read.schema(
        "xd_id long, baseline_speed double"
    ).parquet(f"{model_dir}/segments")
    lag_deviation = zeroifnull(_deviation_from_baseline("previous_speed"))
    lag_hours = col("hours_since")
    return (
        lookup_join(hourly_df, baselines, ["xd_id"], "left")
        .withColumn("baseline_speed", coalesce("baseline_speed", lit(overall_speed)))
        .withColumn("last_hour", when(lag_hours == 1, lag_deviation).otherwise(0.0))
        .withColumn(
            "earlier_hour",
            when(lag_hours > 1, lag_deviation / lag_hours).otherwise(0.0),
        )
    )
