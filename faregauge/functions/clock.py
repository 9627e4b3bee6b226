"""UTC date and time functions.

Spark's `hour`, `to_date` and interval arithmetic depend on the session time zone. These functions use epoch
arithmetic instead, so a model trained in one session behaves the same in any other.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round `timestamp` down to the start of its half-open interval of length `step`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def shift_time(
    timestamp: Column | str, step: timedelta, n_steps: Column | int = 1
) -> Column:
    """Shift `timestamp` forward by `n_steps` intervals of length `step`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(micros(step)).cast("long") * n_steps
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr(NTZ_EPOCH)).cast("decimal(18, 6)")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    return (F.expr(NTZ_EPOCH) + F.unix_seconds(timestamp).cast("interval second")).cast(
        "string"
    )


def utc_hour_sql(column: str) -> str:
    """Return SQL for the UTC hour of the day (0-23), as a string so that it can be saved with a model."""
    return f"int(pmod(unix_seconds({column}), 86400) div 3600)"


def utc_minute_sql(column: str) -> str:
    """Return SQL for the UTC minute of the hour (0-59)."""
    return f"int(pmod(unix_seconds({column}), 3600) div 60)"
