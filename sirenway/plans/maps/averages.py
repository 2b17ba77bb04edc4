"""Mean response time per road segment, by date and by weather label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import nan_to_null
from sirenway.functions.temporal import event_date
from sirenway.operators.weather import (
    weighted_mean_response,
    weight_by_label,
    weight_by_reports,
)


def avg_response_by_segment_and_date(
    incidents: DataFrame, weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Return report-weighted and unweighted mean response times per segment and UTC date, including null keys.

    Maps use the weighted mean: 100 s with two reports and 400 s with one give 200 s weighted, 250 s unweighted.
    """
    return (
        weight_by_reports(incidents, weather, stations)
        .groupBy("xdsegid", event_date("time_utc").alias("date"))
        .agg(
            count("*").alias("incidents"),
            F.sum("pairs").alias("pairs"),
            weighted_mean_response(),
            avg(nan_to_null("response_time_sec")).alias("unweighted_avg_sec"),
        )
    )


def avg_response_by_segment_and_label(
    incidents: DataFrame, weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Return the report-weighted mean response time per segment and weather label, including null keys.

    An incident matching two reports has double weight if their labels agree, and counts once under each otherwise.
    """
    return (
        weight_by_label(incidents, weather, stations)
        .groupBy("xdsegid", "description")
        .agg(
            count("*").alias("incidents"),
            F.sum("pairs").alias("pairs"),
            weighted_mean_response(),
        )
    )
