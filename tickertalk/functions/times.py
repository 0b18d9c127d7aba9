"""Time conversions for posts. All results are in UTC, regardless of the session or system time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    try_subtract,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The first epoch second of the year 10000.
MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for 64-bit values."""
    value = _to_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def valid_epoch_seconds(epoch: Column | str) -> Column:
    """Truncate epoch seconds toward zero, returning null outside the years 1970 to 9999."""
    epoch = _to_column(epoch)
    return when(
        (epoch > -1) & (epoch < MAX_EPOCH_SECONDS_EXCLUSIVE), epoch.try_cast("long")
    )


def event_time(epoch: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if invalid."""
    return timestamp_seconds(valid_epoch_seconds(epoch))


def created_date(epoch: Column | str) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`, or null if invalid."""
    unix_epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", valid_epoch_seconds(epoch), unix_epoch).cast(
        "string"
    )


def build_time_columns(epoch: Column | str) -> dict[str, Column]:
    """Build the raw table's `created_utc` and `created_date` columns from a post's epoch seconds."""
    return {
        "created_utc": valid_epoch_seconds(epoch),
        "created_date": created_date(epoch),
    }


def epoch_to_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a date, or null if invalid."""
    days = call_function("div", valid_epoch_seconds(epoch), lit(SECONDS_PER_DAY))
    return date_from_unix_date(days.cast("int"))


def hour_start(epoch: Column | str) -> Column:
    """Round integer epoch seconds down to the start of the hour."""
    return try_subtract(epoch, pmod(epoch, lit(SECONDS_PER_HOUR)))


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )
