"""Regression models for the effect of weather on response time."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    exp,
    expm1,
    isnull,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from sirenway.defaults import CLEAR_SKY, STATIONS
from sirenway.functions.numeric import is_above
from sirenway.functions.temporal import HOUR_SEC, clock_hour, event_hour, slot_start
from sirenway.models.least_squares import LeastSquaresFit, fit_ols, fit_fixed_effects
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.roads import with_road_columns
from sirenway.operators.traffic import join_latest_reading, select_segment_readings
from sirenway.operators.weather import (
    hourly_measures,
    join_hourly,
    join_latest_report,
    responses_by_label,
)
from sirenway.sources.schemas import WEATHER_MEASURES
from sirenway.storage.scratch import materialize

ROAD_CLASSES = (1, 2, 3, 4, 5)

_LABEL_PREFIX = "label="


def response_regression(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Regress log response time on hourly weather measures and road class using OLS. Return one row per term."""
    calls = with_road_columns(
        incidents.filter(is_above("response_time_sec", 0)), roads, "frc"
    )
    hourly_weather = filter_not_null(
        hourly_measures(weather, stations), *WEATHER_MEASURES
    )
    terms = {name: col(name) for name in WEATHER_MEASURES}
    terms |= {f"frc_{frc}": col("frc") == frc for frc in ROAD_CLASSES[1:]}
    observations = join_hourly(
        calls.filter(col("frc").isin(*ROAD_CLASSES)), hourly_weather
    )
    fit = fit_ols(observations, terms, log("response_time_sec"))
    rows = [
        (term, fit.estimate(term), fit.std_error(term), fit.observations)
        for term in fit.terms
    ]
    schema = "array<struct<term: string, coefficient: double, std_error: double, observations: long>>"
    return incidents.sparkSession.tvf.inline(
        array(*[struct(*map(lit, row)) for row in rows]).cast(schema)
    )


def weather_effect_within_segments(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    baseline: str = CLEAR_SKY,
) -> DataFrame:
    """Estimate each weather label's response time multiplier, controlling for segment and hour of day.

    `delay_factor` is 1 for the `baseline` and null where it is not identifiable from the calls.
    """
    valid_calls = filter_not_null(incidents, "xdsegid").filter(
        is_above("response_time_sec", 0)
    )
    observations = responses_by_label(valid_calls, weather, stations)
    fit = fit_fixed_effects(
        observations, "xdsegid", _hour_and_label_terms(), log("response_time_sec")
    )
    label_counts = observations.groupBy("description").agg(
        count("*").alias("observations")
    )
    return _with_label_effect(label_counts, fit, baseline, "effect").select(
        *label_counts.columns, exp("effect").alias("delay_factor")
    )


def weather_delay_attribution(
    incidents: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
    baseline: str = CLEAR_SKY,
) -> DataFrame:
    """Estimate each call's weather delay in seconds, split into direct and traffic-mediated components.

    Two regressions control for segment and hour of day. The first uses the full traffic feed to estimate each
    weather label's effect on congestion. The second estimates the effect of congestion and the direct effect of
    each label on response time. Removing both effects gives `clear_sky_sec`, and the delay is allocated in
    proportion to them. Estimates are null for calls that lack a positive response time or a label. If the
    traffic-mediated effect is not identifiable, only the direct delay is reported.
    """
    calls = incidents.select("incident_id", "xdsegid", "time_utc", "response_time_sec")
    calls = materialize(
        join_latest_report(join_latest_reading(calls, traffic), weather, stations)
    )
    congestion_fit = _fit_congestion(traffic, weather, stations)
    response_fit = _fit_response(calls)

    response_sec = when(is_above("response_time_sec", 0), col("response_time_sec"))
    congestion_effect = col("added_congestion") * lit(
        response_fit.estimate("congestion")
    )
    direct = col("direct")
    indirect = col("by_traffic")
    delay = response_sec * (1 - exp(-direct - indirect))
    known_effect = direct + zeroifnull(indirect)
    seconds_per_effect = response_sec * when(known_effect == 0, 1.0).otherwise(
        -expm1(-known_effect) / known_effect
    )
    return (
        with_road_columns(calls, roads, "county", "frc")
        .transform(_with_label_effect, response_fit, baseline, "direct")
        .transform(_with_label_effect, congestion_fit, baseline, "added_congestion")
        .withColumn(
            "by_traffic",
            when(col("description") == baseline, 0.0).otherwise(congestion_effect),
        )
        .select(
            "incident_id",
            "xdsegid",
            "county",
            "frc",
            "description",
            response_sec.alias("response_time_sec"),
            (response_sec - delay).alias("clear_sky_sec"),
            (direct * seconds_per_effect).alias("direct_delay_sec"),
            (indirect * seconds_per_effect).alias("traffic_delay_sec"),
            delay.alias("weather_delay_sec"),
        )
    )


def _fit_congestion(
    traffic: DataFrame, weather: DataFrame, stations: Sequence[str]
) -> LeastSquaresFit:
    """Regress hourly mean congestion per segment on hour of day and the weather label at the hour's midpoint."""
    hour_midpoint = slot_start(2 * clock_hour("measurement_tstamp") + 1, HOUR_SEC // 2)
    hourly_congestion = (
        filter_not_null(select_segment_readings(traffic), "congestion")
        .groupBy("xdsegid", hour_midpoint.alias("time_utc"))
        .agg(avg("congestion").alias("congestion"))
    )
    labelled = filter_not_null(
        join_latest_report(hourly_congestion, weather, stations), "description"
    )
    return fit_fixed_effects(
        labelled, "xdsegid", _hour_and_label_terms(), col("congestion")
    )


def _fit_response(calls: DataFrame) -> LeastSquaresFit:
    """Regress log response time on hour of day, weather label and the latest congestion reading."""
    valid_df = filter_not_null(calls, "xdsegid", "description").filter(
        is_above("response_time_sec", 0)
    )
    traffic_terms = [
        (lit("congestion"), zeroifnull("congestion")),
        (lit("no_reading"), isnull("congestion")),
    ]
    return fit_fixed_effects(
        valid_df,
        "xdsegid",
        _hour_and_label_terms() + traffic_terms,
        log("response_time_sec"),
    )


def _hour_and_label_terms() -> list[tuple[Column, Column]]:
    hour_term = concat(lit("hour="), event_hour("time_utc"))
    return [(hour_term, lit(1)), (concat(lit(_LABEL_PREFIX), "description"), lit(1))]


def _with_label_effect(
    rows: DataFrame, fit: LeastSquaresFit, baseline: str, name: str
) -> DataFrame:
    """Add column `name` with the fitted effect of each row's `description`, relative to `baseline`."""
    terms = [term for term in fit.terms if term.startswith(_LABEL_PREFIX)]
    effects = {
        "description": pa.array(
            [term.removeprefix(_LABEL_PREFIX) for term in terms], pa.string()
        ),
        name: pa.array(
            [
                fit.estimate(term, relative_to=_LABEL_PREFIX + baseline)
                for term in terms
            ],
            pa.float64(),
        ),
    }
    return lookup_join(
        rows,
        rows.sparkSession.createDataFrame(pa.table(effects)),
        ["description"],
        "left",
    )
