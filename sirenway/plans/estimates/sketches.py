"""Single-pass summaries whose size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    when,
)

from sirenway.defaults import WINDOW_DAYS
from sirenway.functions.numeric import is_number
from sirenway.functions.temporal import event_date, event_hour, window_dates
from sirenway.operators.filters import (
    filter_moving,
    moving_readings,
    rename_segment_key,
)
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.roads import with_road_columns


def speed_percentiles(
    traffic: DataFrame, roads: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate moving-speed percentiles per road class and UTC hour of day, with a rank error of `1 / accuracy`."""
    quantiles = {"p15_speed": 0.15, "p50_speed": 0.5, "p85_speed": 0.85}
    readings = rename_segment_key(
        filter_moving(filter_not_null(traffic, "measurement_tstamp"))
    )
    estimates = percentile_approx("speed", list(quantiles.values()), accuracy)
    return (
        with_road_columns(readings, roads, "frc")
        .groupBy("frc", event_hour("measurement_tstamp").alias("hour"))
        .agg(
            count("*").alias("readings"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)]
        )
    )


def window_response_percentiles(
    incidents: DataFrame,
    roads: DataFrame,
    days: int = WINDOW_DAYS,
    sketch_size: int = 2000,
) -> DataFrame:
    """Estimate the median and 90th percentile response time per county, within `days` of each date with incidents.

    Daily KLL sketches are built once and merged per window. The default size gives a rank error of about 0.15%.
    """
    county_incidents = filter_not_null(
        with_road_columns(incidents, roads, "county"), "time_utc", "county"
    )
    daily = (
        county_incidents.filter(is_number("response_time_sec"))
        .groupBy("county", event_date("time_utc").alias("day"))
        .agg(
            count("*").alias("calls"),
            kll_sketch_agg_double("response_time_sec", sketch_size).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    return _aggregate_over_windows(
        daily,
        ["county"],
        days,
        F.sum("calls").alias("window_incidents"),
        kll_sketch_get_quantile_double(merged_sketch, lit(0.5)).alias("p50_sec"),
        kll_sketch_get_quantile_double(merged_sketch, lit(0.9)).alias("p90_sec"),
    )


def reporting_segments(
    traffic: DataFrame, days: int = WINDOW_DAYS, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct segments reporting moving traffic on each date and within `days` of it.

    Windows are unions of daily HyperLogLog sketches. The default precision has a standard error of about 0.8%.
    """
    daily = (
        moving_readings(traffic)
        .groupBy(event_date("measurement_tstamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("xd_id", precision_bits).alias("sketch"),
        )
    )
    is_same_day = col("day") == col("date")
    return _aggregate_over_windows(
        daily,
        [],
        days,
        F.max(when(is_same_day, col("readings"))).alias("readings"),
        F.max(when(is_same_day, _estimate_distinct_count(col("sketch")))).alias(
            "day_segments"
        ),
        _estimate_distinct_count(hll_union_agg("sketch")).alias("window_segments"),
    )


def heavy_segments(traffic: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Return the segments that account for more than `1 / inverse_support` of the rows with a non-null segment ID.

    Map-side partial aggregation makes exact counts no more expensive than a frequent-items sketch, so
    `est_readings` is exact.
    """
    counts = (
        filter_not_null(traffic, "xd_id")
        .groupBy("xd_id")
        .agg(count("*").alias("est_readings"))
    )
    counts_with_total = counts.withColumn(
        "total_readings", counts.agg(F.sum("est_readings")).scalar()
    )
    return counts_with_total.filter(
        col("est_readings") * inverse_support > col("total_readings")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate an HLL sketch's distinct count. The self-union drops the running estimate, which is order-dependent."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _aggregate_over_windows(
    daily: DataFrame, keys: Sequence[str], days: int, *aggs: Column
) -> DataFrame:
    """Aggregate each key's daily rows within `days` of every `date` on which that key has data."""
    return (
        daily.withColumn("date", explode(window_dates("day", days)))
        .groupBy(*keys, "date")
        .agg(*aggs, bool_or(col("day") == col("date")).alias("observed"))
        .filter("observed")
        .drop("observed")
    )
