"""Date, hour and epoch expressions in UTC.

All values are derived from epoch time, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    weekday,
)

from sirenway.defaults import LOCAL_ZONE, WINDOW_DAYS
from sirenway.functions.numeric import ColumnLike, as_column

MICROS_PER_SEC = 1_000_000
HOUR_SEC = 3600
DAY_SEC = 86400


def time_slot(timestamp: ColumnLike, slot_sec: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of `slot_sec` seconds that contains the timestamp."""
    return floor(unix_seconds(timestamp) / slot_sec)


def slot_start(slot: ColumnLike, slot_sec: int) -> Column:
    return timestamp_seconds(as_column(slot) * slot_sec)


def clock_hour(timestamp: ColumnLike) -> Column:
    """Return hours since the Unix epoch, combining the UTC date and hour into a single join key."""
    return time_slot(timestamp, HOUR_SEC)


def event_date(timestamp: ColumnLike) -> Column:
    return date_from_unix_date(time_slot(timestamp, DAY_SEC).cast("int"))


def event_hour(timestamp: ColumnLike) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(clock_hour(timestamp), lit(24)).cast("int")


def local_hour(timestamp: ColumnLike, time_zone: str = LOCAL_ZONE) -> Column:
    return event_hour(from_utc_timestamp(timestamp, time_zone))


def local_weekday(timestamp: ColumnLike, time_zone: str = LOCAL_ZONE) -> Column:
    """Return the local ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(event_date(from_utc_timestamp(timestamp, time_zone))) + 1


def is_weekend(timestamp: ColumnLike, time_zone: str = LOCAL_ZONE) -> Column:
    return local_weekday(timestamp, time_zone) >= 6


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return `end - start` in seconds, after flooring each timestamp to a whole second."""
    return unix_seconds(end) - unix_seconds(start)


def utc_midnight(day: date, offset_sec: int = 0) -> Column:
    """Return the start of the UTC day plus `offset_sec`, as a constant that allows predicate pushdown."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * DAY_SEC + offset_sec))


def date_to_epoch(day: ColumnLike) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("long") * DAY_SEC


def date_to_label(day: ColumnLike) -> Column:
    """Format a date as an ISO string, such as 2017-01-01."""
    return as_column(day).cast("string")


def epoch_to_label(epoch: ColumnLike) -> Column:
    return date_to_label(event_date(timestamp_seconds(epoch)))


def iso_to_epoch(iso_date: ColumnLike) -> Column:
    return date_to_epoch(as_column(iso_date).cast("date"))


def window_bounds(day: ColumnLike, days: int = WINDOW_DAYS) -> Column:
    """Return the dates `days` before and after `day` as `struct(window_start, window_end)`."""
    return struct(
        date_sub(day, days).alias("window_start"),
        date_add(day, days).alias("window_end"),
    )


def dates_between(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )


def window_dates(day: ColumnLike, days: int = WINDOW_DAYS) -> Column:
    """Return an array of the dates within `days` of `day`, which are also the dates whose windows contain it."""
    return dates_between(date_sub(day, days), date_add(day, days))
