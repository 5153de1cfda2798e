"""Wall-clock (``TIMESTAMP_NTZ``) arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` interpret wall-clock times in the session time
zone, which shifts them by an hour inside a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from hearthwatt.functions.numeric import as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Buckets are indexed from Spark's minimum timestamp, so integer division always rounds down.
ORIGIN = datetime.min
UNIX_EPOCH = datetime(1970, 1, 1)
# A device whose clock was never set starts from a factory default date long before this.
MIN_VALID_TIMESTAMP = datetime(2020, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would use the system time zone for ``value``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_valid_timestamp(time_col: Column | str = "timestamp") -> Column:
    """Return whether the timestamp is recent enough to show that the device clock was set."""
    return as_column(time_col) >= timestamp_ntz_lit(MIN_VALID_TIMESTAMP)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` as an exact number of microseconds."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(MICROSECOND))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end - start`` as a fractional number of ``unit`` intervals."""
    return micros_between(start, end) / (unit / MICROSECOND)


def time_bucket_index(time_col: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between ``ORIGIN`` and ``time_col``."""
    return F.call_function(
        "div", as_column(time_col) - timestamp_ntz_lit(ORIGIN), F.lit(interval)
    )


def time_bucket_start(bucket_index: Column | str, interval: timedelta) -> Column:
    """Return the start timestamp of a bucket; the inverse of :func:`time_bucket_index`."""
    return timestamp_ntz_lit(ORIGIN) + F.lit(interval) * as_column(bucket_index)


def floor_time(time_col: Column | str, interval: timedelta) -> Column:
    """Round ``time_col`` down to a multiple of ``interval``."""
    return time_bucket_start(time_bucket_index(time_col, interval), interval)


def time_of_day_angle(time_col: Column | str) -> Column:
    """Return the minute of the day in radians, for cyclical features that wrap at midnight."""
    return F.radians((F.hour(time_col) * 60 + F.minute(time_col)) / 4)


def is_timezone_aware(df: DataFrame, time_col: str) -> bool:
    """Return whether ``time_col`` has type ``TIMESTAMP`` rather than ``TIMESTAMP_NTZ``."""
    return isinstance(df.select(time_col).schema[0].dataType, TimestampType)


def to_utc_ntz(df: DataFrame, time_col: str) -> Column:
    """Convert a ``TIMESTAMP`` column to ``TIMESTAMP_NTZ`` in UTC; leave other types unchanged."""
    if is_timezone_aware(df, time_col):
        return timestamp_ntz_lit(UNIX_EPOCH) + F.lit(MICROSECOND) * F.unix_micros(
            time_col
        )
    return F.col(time_col)


def convert_timestamps_to_utc_ntz(df: DataFrame) -> DataFrame:
    """Convert every ``TIMESTAMP`` column in ``df`` to ``TIMESTAMP_NTZ`` in UTC."""
    tz_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return (
        df.withColumns({name: to_utc_ntz(df, name) for name in tz_cols})
        if tz_cols
        else df
    )


def calendar_date(df: DataFrame, time_col: str, tz: str = "UTC") -> Column:
    """Return the date in ``tz`` for either timestamp type, treating ``TIMESTAMP_NTZ`` as UTC."""
    utc_time = to_utc_ntz(df, time_col)
    local_time = (
        utc_time
        if tz == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_time)
    )
    return local_time.cast("date")


def floor_to_minute(df: DataFrame, time_col: str) -> Column:
    """Floor a column of either timestamp type to the minute, preserving its type."""
    if is_timezone_aware(df, time_col):
        micros = F.unix_micros(time_col)
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(MINUTE // MICROSECOND)))
    return floor_time(time_col, MINUTE)
