"""Common row filters and key columns for job inputs. String filters always use exact matching."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from sirenway.defaults import CLEAR_SKY, COUNTY, STATIONS, WINDOW_DAYS
from sirenway.functions.numeric import is_above, nan_to_null
from sirenway.functions.temporal import DAY_SEC, event_date, event_hour, utc_midnight
from sirenway.operators.lookup import filter_not_null


def with_date_hour(df: DataFrame, time_col: str) -> DataFrame:
    """Add the UTC `date` and `hour` of a timestamp column."""
    return df.withColumns({"date": event_date(time_col), "hour": event_hour(time_col)})


def replace_nan_with_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN with null in the given columns."""
    return df.withColumns({name: nan_to_null(name) for name in columns})


def rename_segment_key(traffic: DataFrame) -> DataFrame:
    """Rename the traffic feed's segment id to match the join key in incidents and roads."""
    return traffic.withColumnRenamed("xd_id", "xdsegid")


def filter_stations(
    weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    return weather.filter(col("station_id").isin(*stations))


def filter_county(roads: DataFrame, county: str = COUNTY) -> DataFrame:
    return roads.filter(col("county") == county)


def filter_weather(df: DataFrame, description: str = CLEAR_SKY) -> DataFrame:
    return df.filter(col("description") == description)


def filter_moving(traffic: DataFrame, min_speed: float = 0) -> DataFrame:
    """Keep readings faster than `min_speed`. The feed encodes missing measurements as 0, -1, null or NaN."""
    return traffic.filter(is_above("speed", min_speed))


def filter_valid_key_readings(traffic: DataFrame) -> DataFrame:
    """Keep readings with a segment id and timestamp, and replace NaN congestion with null."""
    return replace_nan_with_null(
        filter_not_null(traffic, "xd_id", "measurement_tstamp"), "congestion"
    )


def filter_missing_key_readings(traffic: DataFrame) -> DataFrame:
    """Keep readings with a null segment id or timestamp."""
    return traffic.filter(isnull("xd_id") | isnull("measurement_tstamp"))


def moving_readings(traffic: DataFrame) -> DataFrame:
    """Keep readings with a positive speed, a segment id and a timestamp."""
    return filter_valid_key_readings(filter_moving(traffic))


def filter_date_window(
    df: DataFrame, center_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Keep rows whose `date` is within `days` of `center_date`, inclusive."""
    return df.filter(
        col("date").between(
            center_date - timedelta(days), center_date + timedelta(days)
        )
    )


def filter_since_date(df: DataFrame, time_col: str, start: date) -> DataFrame:
    """Keep rows with a timestamp on or after the UTC date `start`."""
    return df.filter(col(time_col) >= utc_midnight(start))


def filter_date_range(
    df: DataFrame, time_col: str, start: date, end: date, lookback_sec: int = 0
) -> DataFrame:
    """Keep rows from `lookback_sec` before the UTC date `start` through the UTC date `end`, inclusive.

    The timestamp is compared with constants, so predicate pushdown skips partitions, files and row groups
    outside the range.
    """
    df = prune_date_partitions(df, start, end, lookback_sec)
    return df.filter(
        (col(time_col) >= utc_midnight(start, -lookback_sec))
        & (col(time_col) < utc_midnight(end, DAY_SEC))
    )


def filter_dates(df: DataFrame, time_col: str, dates: Collection[date]) -> DataFrame:
    """Keep rows on the given UTC dates. Prunes like `filter_date_range`, and also skips partitions between dates."""
    if not dates:
        return df.limit(0)
    if _has_date_column(df):
        partition_dates = {
            day + timedelta(offset) for day in dates for offset in (-1, 0, 1)
        }
        df = df.filter(col("date").isin(partition_dates) | isnull("date"))
    return filter_date_range(df, time_col, min(dates), max(dates)).filter(
        event_date(time_col).isin(*dates)
    )


def prune_date_partitions(
    df: DataFrame, start: date, end: date, lookback_sec: int = 0
) -> DataFrame:
    """Prune event `date` partitions that cannot contain rows in the given UTC date range.

    Keeps one extra date on each side, in case the table is partitioned by local date, and rows with a null date.
    """
    if not _has_date_column(df):
        return df
    earliest = event_date(utc_midnight(start, -lookback_sec - DAY_SEC // 2))
    latest = event_date(utc_midnight(end, DAY_SEC))
    return df.filter(col("date").between(earliest, latest) | isnull("date"))


def _has_date_column(df: DataFrame) -> bool:
    return ("date", "date") in df.dtypes
