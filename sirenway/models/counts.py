"""Daily incident count forecasts per road, modelled as a per-road rate times a per-day factor."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    var_pop,
    weekday,
    zeroifnull,
)

from sirenway.defaults import STATIONS, TRAINING_CUTOFF
from sirenway.functions.numeric import clamp
from sirenway.functions.temporal import (
    HOUR_SEC,
    dates_between,
    event_date,
    utc_midnight,
    slot_start,
)
from sirenway.models.linear import LinearModel, fit_poisson
from sirenway.operators.filters import filter_date_range
from sirenway.operators.lookup import lookup_join
from sirenway.operators.weather import hourly_measures
from sirenway.storage.scratch import materialize
from sirenway.storage.versions import get_published_folder, publishing

_DAY_FEATURES = ("weekend", "wet_share", "wintry_share")

# Pseudocount added to road class and network totals, so rates stay positive even with no calls.
_PRIOR_CALLS = 0.5


def train_incident_counts(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
    stations: Sequence[str] = STATIONS,
) -> None:
    """Train and publish a Poisson regression of network-wide daily call counts, plus each road's share.

    Training covers every day from the first call to the cutoff, including days with no calls. Each road's count
    is shrunk towards the mean of its road class. The more overdispersed the class, the more weight the road's
    own count gets (a gamma-Poisson model fitted by the method of moments).
    """
    spark = incidents.sparkSession
    train_df = incidents.filter(col("time_utc") < utc_midnight(cutoff))
    matched_df = lookup_join(
        train_df, roads.select("xdsegid"), ["xdsegid"], "left_semi"
    )
    date_range = train_df.agg(
        dates_between(F.min(event_date("time_utc")), lit(cutoff - timedelta(1))).alias(
            "dates"
        )
    )
    daily_counts = date_range.select(explode("dates").alias("date")).join(
        matched_df.groupBy(event_date("time_utc").alias("date")).count(), "date", "left"
    )
    daily_features = _with_day_features(
        daily_counts.fillna({"count": 0}), weather, stations
    )

    call_counts = train_df.groupBy("xdsegid").count()
    counts_by_road = materialize(
        roads.select("xdsegid", "frc")
        .join(call_counts, "xdsegid", "left")
        .fillna({"count": 0})
    )
    class_mean = (F.sum("count") + _PRIOR_CALLS) / count("*")
    class_weight = clamp(class_mean / greatest(var_pop("count"), class_mean), 0.01, 1.0)
    class_stats = counts_by_road.groupBy("frc").agg(
        class_mean.alias("class_calls"), class_weight.alias("class_weight")
    )
    with publishing(spark, model_path) as model_dir:
        counts_by_road.select("xdsegid", col("count").alias("own_calls")).write.parquet(
            f"{model_dir}/roads"
        )
        class_stats.write.parquet(f"{model_dir}/classes")
        total_calls, num_roads = counts_by_road.agg(
            zeroifnull(F.sum("count")) + _PRIOR_CALLS, count("*")
        ).first()
        model = fit_poisson(daily_features, _DAY_FEATURES, col("count"))
        model.save(
            spark,
            model_dir,
            calls=total_calls,
            calls_per_road=total_calls / max(num_roads, 1),
            stations=list(stations),
        )


def forecast_incident_counts(
    weather: DataFrame,
    roads: DataFrame,
    model_path: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return `expected_incidents` per road and date in the inclusive range, using `weather` as the forecast."""
    spark = roads.sparkSession
    model_dir = get_published_folder(spark, model_path)
    model, settings = LinearModel.load(spark, model_dir)
    counts_by_road = roads.select("xdsegid", "frc").join(
        spark.read.parquet(f"{model_dir}/roads"), "xdsegid", "left"
    )
    road_stats = lookup_join(
        counts_by_road,
        spark.read.parquet(f"{model_dir}/classes"),
        ["frc"],
        "left",
        match_nulls=True,
    )
    smoothed_count = col("own_calls") + col("class_weight") * (
        col("class_calls") - col("own_calls")
    )
    share = (
        coalesce(smoothed_count, "class_calls", lit(settings["calls_per_road"]))
        / settings["calls"]
    )

    forecast_date = explode(dates_between(lit(start_date), lit(end_date))).alias("date")
    daily_features = _with_day_features(
        spark.range(1, numPartitions=1).select(forecast_date),
        weather,
        settings["stations"],
    )
    daily_totals = daily_features.select("date", exp(model.score()).alias("day_calls"))
    road_days = lookup_join(
        road_stats.select("xdsegid", share.alias("share"), forecast_date),
        daily_totals,
        ["date"],
    )
    return road_days.select(
        "xdsegid", "date", (col("share") * col("day_calls")).alias("expected_incidents")
    )


def with_actual_counts(
    forecast: DataFrame, incidents: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Add the actual `incidents` count to each forecast row."""
    actual_counts = (
        filter_date_range(incidents, "time_utc", start_date, end_date)
        .groupBy("xdsegid", event_date("time_utc").alias("date"))
        .agg(count("*").alias("incidents"))
    )
    return forecast.join(actual_counts, ["xdsegid", "date"], "left").select(
        "xdsegid",
        "date",
        zeroifnull("incidents").alias("incidents"),
        "expected_incidents",
    )


def _with_day_features(
    df: DataFrame, weather: DataFrame, stations: Sequence[str]
) -> DataFrame:
    """Add a weekend flag and each date's share of hours with precipitation, overall and below 2 degrees Celsius."""
    has_precip = col("precip_mm") > 0
    daily_weather = (
        hourly_measures(weather, stations)
        .groupBy(event_date(slot_start("clock_hour", HOUR_SEC)).alias("date"))
        .agg(
            avg(has_precip.cast("double")).alias("wet_share"),
            avg((has_precip & (col("temp_c") < 2)).cast("double")).alias(
                "wintry_share"
            ),
        )
    )
    return (
        df.join(daily_weather, "date", "left")
        .fillna({"wet_share": 0.0, "wintry_share": 0.0})
        .withColumn("weekend", (weekday("date") >= 5).cast("double"))
    )
