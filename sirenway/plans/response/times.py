"""Response time statistics: hour-of-week aggregates, rolling means and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, unix_date

from sirenway.defaults import LOCAL_ZONE, TARGET_RESPONSE_SEC, WINDOW_DAYS
from sirenway.functions.numeric import is_number, weighted_mean
from sirenway.functions.temporal import event_date, local_hour, local_weekday
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.percentiles import compute_percentiles
from sirenway.operators.roads import with_road_columns


def response_by_hour_of_week(
    incidents: DataFrame,
    roads: DataFrame,
    target_sec: float = TARGET_RESPONSE_SEC,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return call counts, percentiles and the share answered within `target_sec` by county and local hour of week."""
    calls = with_road_columns(
        filter_not_null(incidents, "time_utc"), roads, "county"
    ).withColumns(
        {
            "local_weekday": local_weekday("time_utc", time_zone),
            "local_hour": local_hour("time_utc", time_zone),
        }
    )
    group_keys = ["county", "local_weekday", "local_hour"]
    return compute_percentiles(
        calls,
        group_keys,
        "response_time_sec",
        {"median_sec": 0.5, "p90_sec": 0.9},
        F.sum("ties").alias("incidents"),
        weighted_mean(
            (col("response_time_sec") <= target_sec).cast("double"), "ties"
        ).alias("on_time_share"),
    ).select(*group_keys, "incidents", "median_sec", "p90_sec", "on_time_share")


def segment_rolling_response(
    incidents: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each segment's mean response time for the day, a +/- `days` window and the previous day with calls."""
    daily = (
        _filter_answered(filter_not_null(incidents, "time_utc"))
        .groupBy("xdsegid", event_date("time_utc").alias("date"))
        .agg(count("*").alias("calls"), F.sum("response_time_sec").alias("total_sec"))
        .withColumns(
            {"day": unix_date("date"), "day_avg_sec": col("total_sec") / col("calls")}
        )
    )
    segment_window = Window.partitionBy("xdsegid").orderBy("day")
    rolling_window = segment_window.rangeBetween(-days, days)
    return daily.select(
        "xdsegid",
        "date",
        "day_avg_sec",
        F.sum("calls").over(rolling_window).alias("window_incidents"),
        (
            F.sum("total_sec").over(rolling_window)
            / F.sum("calls").over(rolling_window)
        ).alias("window_avg_sec"),
        lag("date").over(segment_window).alias("previous_date"),
        lag("day_avg_sec").over(segment_window).alias("previous_avg_sec"),
    )


def response_outliers(
    incidents: DataFrame, min_incidents: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return calls whose response time exceeds Q3 + `iqr_multiplier` * IQR for their segment."""
    calls = _filter_answered(incidents).select(
        "incident_id", "xdsegid", "response_time_sec"
    )
    quartiles = {"q1_sec": 0.25, "q3_sec": 0.75}
    thresholds = (
        compute_percentiles(
            calls,
            ["xdsegid"],
            "response_time_sec",
            quartiles,
            F.sum("ties").alias("calls"),
        )
        .filter(col("calls") >= min_incidents)
        .drop("calls")
        .withColumn(
            "limit_sec",
            col("q3_sec") + iqr_multiplier * (col("q3_sec") - col("q1_sec")),
        )
    )
    return lookup_join(calls, thresholds, ["xdsegid"]).filter(
        col("response_time_sec") > col("limit_sec")
    )


def _filter_answered(incidents: DataFrame) -> DataFrame:
    return filter_not_null(incidents, "xdsegid").filter(is_number("response_time_sec"))
