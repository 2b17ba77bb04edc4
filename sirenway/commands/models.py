"""Commands for model training, persistence and scoring. `data` is a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sirenway.defaults import COUNTY, MAX_PLAUSIBLE_MPH, TRAINING_CUTOFF
from sirenway.models import clusters, counts, response, speed, unreported
from sirenway.operators.filters import filter_since_date
from sirenway.sources.schemas import WEATHER_MEASURES
from sirenway.sources.tables import Tables
from sirenway.storage.scratch import materialize


def train(
    spark: SparkSession, data: str, models: str, cutoff: date = TRAINING_CUTOFF
) -> None:
    """Train the response-time and slow-response models on calls before the cutoff and evaluate them on the rest."""
    features = materialize(_load_call_features(Tables(spark, data)))
    holdout = filter_since_date(features, "time_utc", cutoff)
    time_path = f"{models}/response_time"
    risk_path = f"{models}/slow_response"
    response.train_response_time(features, time_path, cutoff)
    response.save_response_time_metrics(
        response.predict_response_time(holdout, time_path), time_path
    )
    response.train_slow_response(features, risk_path, cutoff)
    response.save_slow_response_metrics(
        materialize(response.predict_slow_response(holdout, risk_path)), risk_path
    )


def score(spark: SparkSession, data: str, models: str) -> DataFrame:
    """Predict response time and slow-response risk using the models saved by `train`."""
    predictions = response.predict_response_time(
        _load_call_features(Tables(spark, data)), f"{models}/response_time"
    )
    scored = response.predict_slow_response(predictions, f"{models}/slow_response")
    return scored.select("incident_id", "time_utc", "predicted_sec", "risk")


def forecast_speed(
    spark: SparkSession, data: str, model: str, first: date, retrain: bool = False
) -> DataFrame:
    """Forecast hourly segment speeds from `first` onwards; `retrain` refits the model on all earlier data."""
    tables = Tables(spark, data)
    features = materialize(
        speed.build_hourly_features(tables.traffic(), tables.weather(), tables.roads())
    )
    if retrain:
        speed.train_speed_forecast(features, model, first)
    return speed.forecast_speed(filter_since_date(features, "hour_start", first), model)


def forecast_calls(
    spark: SparkSession,
    data: str,
    model: str,
    first: date,
    last: date,
    retrain: bool = False,
) -> DataFrame:
    """Forecast daily call counts per road; `retrain` refits the model on all data before `first`."""
    tables = Tables(spark, data)
    weather = tables.weather(*WEATHER_MEASURES)
    roads = tables.roads()
    if retrain:
        counts.train_incident_counts(tables.incidents(), weather, roads, model, first)
    return counts.forecast_incident_counts(weather, roads, model, first, last)


def find_unreported(
    spark: SparkSession,
    data: str,
    model: str,
    retrain: bool = False,
    max_speed: float = MAX_PLAUSIBLE_MPH,
) -> DataFrame:
    """Flag incident-like slowdowns that have no matching call; `retrain` refits the model before scoring."""
    tables = Tables(spark, data)
    incidents = tables.incidents()
    weather = tables.weather(*WEATHER_MEASURES)
    roads = tables.roads()
    slots = materialize(
        unreported.build_slot_features(
            tables.traffic(), incidents, weather, roads, max_speed=max_speed
        )
    )
    if retrain:
        unreported.train_incident_pattern(slots, model)
    return unreported.flag_unreported(slots, incidents, roads, model)


def cluster_segments(
    spark: SparkSession, data: str, table: str, count: int = 4
) -> DataFrame:
    """Cluster segments by daily congestion profile and write each cluster's mean profile to a table."""
    return clusters.cluster_segments_by_traffic(
        Tables(spark, data).traffic(), table, count
    )


def propose_sites(
    spark: SparkSession, data: str, table: str, count: int = 8, county: str = COUNTY
) -> DataFrame:
    """Write proposed crew staging sites to a table and assign each call in the county to its nearest site."""
    tables = Tables(spark, data)
    return clusters.staging_sites(
        tables.incidents("latitude", "longitude"), tables.roads(), table, count, county
    )


def _load_call_features(tables: Tables) -> DataFrame:
    incidents = tables.incidents("latitude", "longitude")
    weather = tables.weather(*WEATHER_MEASURES)
    return response.build_call_features(
        incidents, weather, tables.traffic(), tables.roads()
    )
