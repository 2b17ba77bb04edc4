"""Correlation of response time with temperature, precipitation, wind and visibility."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, struct, try_divide, when

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import is_number, weighted_mean
from sirenway.functions.temporal import clock_hour
from sirenway.operators.lookup import lookup_join
from sirenway.operators.percentiles import rank_values
from sirenway.operators.weather import station_reports
from sirenway.sources.schemas import WEATHER_MEASURES
from sirenway.storage.scratch import materialize


def weather_measure_correlations(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    measures: Sequence[str] = WEATHER_MEASURES,
) -> DataFrame:
    """Compute Pearson and Spearman correlations per measure over all same-hour (incident, weather report) pairs.

    The pairs are never materialized. Within an hour they form a Cartesian product, so the sum of products equals
    the product of the two sums, and each value is weighted by its number of matching rows on the other side.
    """
    values = materialize(_paired_values(incidents, weather, stations, measures))
    variable_keys = ["measure", "reported"]
    variable_stats = values.groupBy(*variable_keys).agg(
        weighted_mean("value", "pairs").alias("mean"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    ranks = rank_values(values, variable_keys, "value", weight=col("pairs"))
    centred_by_method = {
        "pearson": when(col("varies"), col("value") - col("mean")),
        "spearman": col("below") + (col("ties") - col("size")) / 2,
    }
    hourly_moments = (
        lookup_join(
            lookup_join(values, variable_stats, variable_keys),
            ranks,
            [*variable_keys, "value"],
        )
        .groupBy("measure", "clock_hour")
        .agg(
            _sum_per_variable(col("pairs"))[0].alias("pairs"),
            *[_moments(c).alias(method) for method, c in centred_by_method.items()]
        )
    )
    correlations = hourly_moments.groupBy("measure").agg(
        F.sum("pairs").alias("pairs"),
        *[_correlation(col(method)).alias(method) for method in centred_by_method]
    )
    all_measures = incidents.sparkSession.tvf.explode(lit(list(measures))).toDF(
        "measure"
    )
    return all_measures.join(correlations, "measure", "left").fillna({"pairs": 0})


def _paired_values(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return distinct weather values (`reported`) and response times per measure and hour, with their pair counts."""
    reports = station_reports(weather, stations).unpivot(
        "clock_hour", list(measures), "measure", "value"
    )
    responses = incidents.select(
        clock_hour("time_utc").alias("clock_hour"),
        col("response_time_sec").alias("value"),
    )
    reports, responses = (df.filter(is_number("value")) for df in (reports, responses))

    def with_pair_counts(
        df: DataFrame, other_df: DataFrame, is_weather: bool
    ) -> DataFrame:
        match_counts = other_df.groupBy(*other_df.drop("value").columns).agg(
            count("*").alias("partners")
        )
        value_counts = lookup_join(
            df.groupBy(*df.columns).count(), match_counts, ["clock_hour"]
        )
        return value_counts.withColumns(
            {"pairs": col("count") * col("partners"), "reported": lit(is_weather)}
        )

    return with_pair_counts(reports, responses, True).unionByName(
        with_pair_counts(responses, reports, False)
    )


def _sum_per_variable(term: Column) -> list[Column]:
    return [
        F.sum(when(col("reported") == is_weather, term)) for is_weather in (True, False)
    ]


def _moments(centred: Column) -> Column:
    """Aggregate an hour's centred values into the sums of `xy`, `xx` and `yy` over its pairs."""
    sum_x, sum_y = _sum_per_variable(col("count") * centred)
    sum_xx, sum_yy = _sum_per_variable(col("pairs") * centred * centred)
    return struct((sum_x * sum_y).alias("xy"), sum_xx.alias("xx"), sum_yy.alias("yy"))


def _correlation(moments: Column) -> Column:
    return try_divide(
        F.sum(moments["xy"]), sqrt(F.sum(moments["xx"])) * sqrt(F.sum(moments["yy"]))
    )
