"""Stream-stream joins between incidents and a second feed, regardless of which side arrives first."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from sirenway.defaults import STATIONS
from sirenway.functions.temporal import clock_hour, event_date
from sirenway.operators.filters import moving_readings
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.traffic import PAIR_COLUMNS, READING_COLUMNS, join_traffic_band
from sirenway.operators.weather import join_hourly, station_reports
from sirenway.streaming.batches import MicroBatch, for_each_batch, read_nearby_history


def match_weather(
    incidents: DataFrame,
    weather: DataFrame,
    output: str,
    stations: Sequence[str] = STATIONS,
) -> DataStreamWriter:
    """Join calls to weather reports from the same clock hour and append the pairs to `matches`."""
    calls = incidents.select("incident_id", "time_utc")
    reports = station_reports(weather, stations).select(
        "station_id", "timestamp_utc", "description", "clock_hour"
    )

    def join_reports(calls_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        return join_hourly(calls_df, reports_df).drop("clock_hour")

    return _match_feeds(calls, reports, "timestamp_utc", join_reports, 0, output)


def with_unmatched_calls(
    matches: DataFrame, calls: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the `matches` from `match_weather`, plus one row for each call whose hour has no report yet.

    A late report can still match such a call, so unmatched calls are computed at read time rather than stored.
    """
    unmatched_df = join_hourly(
        calls, reports.select("clock_hour").distinct(), "left_anti"
    ).drop("clock_hour")
    return matches.unionByName(unmatched_df, allowMissingColumns=True).drop("date")


def match_traffic(
    incidents: DataFrame, traffic: DataFrame, output: str, reach_sec: int = 300
) -> DataStreamWriter:
    """Join calls to moving-traffic readings on their segment within `reach_sec` and append the pairs to `matches`."""
    calls = filter_not_null(incidents, "xdsegid", "time_utc").select(
        "incident_id", "xdsegid", "time_utc"
    )
    readings = moving_readings(traffic).select("xd_id", *READING_COLUMNS)

    def join_readings(calls_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        return join_traffic_band(calls_df, readings_df, reach_sec, reach_sec).select(
            *PAIR_COLUMNS, "date"
        )

    return _match_feeds(
        calls, readings, "measurement_tstamp", join_readings, reach_sec, output
    )


def _match_feeds(
    calls: DataFrame,
    feed: DataFrame,
    feed_time_col: str,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    reach_sec: int,
    output: str,
) -> DataStreamWriter:
    """Store both streams in the `calls` and `feed` history tables, and append each batch's new pairs to `matches`.

    New calls are joined to both historical and new feed rows, and historical calls to new feed rows. Matches are
    committed before either history table, so a retry of that write still sees only earlier batches in the history.
    """
    time_cols = {"calls": "time_utc", "feed": feed_time_col}

    def process_batch(batch: MicroBatch) -> None:
        tables = {name: batch.history(name) for name in time_cols}
        new_dfs = {
            name: filter_not_null(batch.rows, name).select(f"{name}.*")
            for name in time_cols
        }

        def read_history(name: str, near: str) -> DataFrame:
            return read_nearby_history(
                tables[name], new_dfs[name], new_dfs[near], time_cols[near], reach_sec
            )

        combined_feed_df = (
            read_history("feed", near="calls").unionByName(new_dfs["feed"]).drop("date")
        )
        late_matches_df = join_fn(
            read_history("calls", near="feed"), new_dfs["feed"].drop("date")
        )
        batch.append(
            batch.table("matches"),
            late_matches_df.unionByName(join_fn(new_dfs["calls"], combined_feed_df)),
        )
        for name, table in tables.items():
            batch.append(table, new_dfs[name])

    def tag_stream(stream_df: DataFrame, name: str) -> DataFrame:
        df = stream_df.withColumns(
            {
                "clock_hour": clock_hour(time_cols[name]),
                "date": event_date(time_cols[name]),
            }
        )
        return df.select(struct("*").alias(name))

    union_df = tag_stream(calls, "calls").unionByName(
        tag_stream(feed, "feed"), allowMissingColumns=True
    )
    return for_each_batch(union_df, output, process_batch)
