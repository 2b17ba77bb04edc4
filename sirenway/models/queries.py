"""Model queries with default settings. Models are trained, saved to scratch space and reloaded for scoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sirenway.defaults import TRAINING_CUTOFF
from sirenway.models import (
    clusters,
    counts,
    response,
    speed,
    unreported,
    weather_effects,
)
from sirenway.operators.filters import filter_since_date
from sirenway.sources.schemas import WEATHER_MEASURES
from sirenway.sources.tables import Tables
from sirenway.storage.scratch import materialize, create_scratch_folder

FORECAST_DAYS = 14


def response_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress response time on weather measures and road class, with standard errors."""
    tables = Tables(spark, data_dir)
    return weather_effects.response_regression(
        tables.incidents(), tables.weather(*WEATHER_MEASURES), tables.roads()
    )


def weather_effect_within_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each weather condition's effect on response time, controlling for segment and hour of day."""
    tables = Tables(spark, data_dir)
    return weather_effects.weather_effect_within_segments(
        tables.incidents(), tables.weather()
    )


def weather_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each call's weather delay in seconds, both direct and through slower traffic."""
    tables = Tables(spark, data_dir)
    inputs = tables.incidents(), tables.weather(), tables.traffic(), tables.roads()
    return weather_effects.weather_delay_attribution(*inputs)


def predict_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the response time of every call after the training period."""
    calls = _load_call_features(spark, data_dir)
    model_path = create_scratch_folder(spark, "response-time-model")
    response.train_response_time(calls, model_path)
    predictions = materialize(
        response.predict_response_time(
            filter_since_date(calls, "time_utc", TRAINING_CUTOFF), model_path
        )
    )
    response.save_response_time_metrics(predictions, model_path)
    return predictions.select("incident_id", "predicted_sec")


def slow_response_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a response time over eight minutes for every call after the training period."""
    calls = _load_call_features(spark, data_dir)
    model_path = create_scratch_folder(spark, "slow-response-model")
    response.train_slow_response(calls, model_path)
    predictions = materialize(
        response.predict_slow_response(
            filter_since_date(calls, "time_utc", TRAINING_CUTOFF), model_path
        )
    )
    response.save_slow_response_metrics(predictions, model_path)
    return predictions.select("incident_id", "was_slow", "risk")


def forecast_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's mean speed one hour ahead, for every hour after the training period."""
    tables = Tables(spark, data_dir)
    model_path = create_scratch_folder(spark, "speed-model")
    hourly_df = materialize(
        speed.build_hourly_features(tables.traffic(), tables.weather(), tables.roads())
    )
    speed.train_speed_forecast(hourly_df, model_path)
    forecast = speed.forecast_speed(
        filter_since_date(hourly_df, "hour_start", TRAINING_CUTOFF), model_path
    )
    return forecast.select(
        "xd_id", "hour_start", "actual_speed", "baseline_speed", "predicted_speed"
    )


def forecast_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual incident counts per road and day for the two weeks after the training period."""
    tables = Tables(spark, data_dir)
    model_path = create_scratch_folder(spark, "incident-count-model")
    incidents = tables.incidents()
    weather = tables.weather(*WEATHER_MEASURES)
    roads = tables.roads()
    counts.train_incident_counts(incidents, weather, roads, model_path)
    period = TRAINING_CUTOFF, TRAINING_CUTOFF + timedelta(FORECAST_DAYS - 1)
    return counts.with_actual_counts(
        counts.forecast_incident_counts(weather, roads, model_path, *period),
        incidents,
        *period
    )


def cluster_segments_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments into four clusters by daily congestion profile."""
    return clusters.cluster_segments_by_traffic(
        Tables(spark, data_dir).traffic(), create_scratch_folder(spark, "profiles")
    )


def staging_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the county's calls into eight crew staging sites and assign each call to the nearest one."""
    tables = Tables(spark, data_dir)
    incidents = tables.incidents("latitude", "longitude")
    return clusters.staging_sites(
        incidents, tables.roads(), create_scratch_folder(spark, "staging-sites")
    )


def detect_unreported_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and times where traffic matches an incident pattern but no call was logged."""
    tables = Tables(spark, data_dir)
    model_path = create_scratch_folder(spark, "incident-pattern-model")
    incidents = tables.incidents()
    weather = tables.weather(*WEATHER_MEASURES)
    roads = tables.roads()
    slot_features = materialize(
        unreported.build_slot_features(tables.traffic(), incidents, weather, roads)
    )
    unreported.train_incident_pattern(slot_features, model_path)
    return unreported.flag_unreported(slot_features, incidents, roads, model_path)


def _load_call_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    incidents = tables.incidents("latitude", "longitude")
    weather = tables.weather(*WEATHER_MEASURES)
    return materialize(
        response.build_call_features(
            incidents, weather, tables.traffic(), tables.roads()
        )
    )
