"""Measure ingestion delay to determine when a date's metrics can be considered final."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from sirenway.functions.temporal import HOUR_SEC, event_date, seconds_between
from sirenway.operators.lookup import filter_not_null


def feed_lateness(
    feeds: Mapping[str, tuple[DataFrame, str]], late_after_sec: int = HOUR_SEC
) -> DataFrame:
    """Return total and late row counts, delay statistics and the last arrival time per feed and UTC event date.

    `feeds` maps each feed name to its DataFrame and event time column.
    """
    arrivals = [
        filter_not_null(df, time_col).select(
            lit(name).alias("feed"),
            event_date(time_col).alias("date"),
            "received_at",
            seconds_between(time_col, "received_at").alias("delay_sec"),
        )
        for name, (df, time_col) in feeds.items()
    ]
    return (
        reduce(DataFrame.union, arrivals)
        .groupBy("feed", "date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay_sec") > late_after_sec).alias("late_rows"),
            avg("delay_sec").alias("avg_delay_sec"),
            F.max("delay_sec").alias("max_delay_sec"),
            F.max("received_at").alias("settled_at"),
        )
    )
