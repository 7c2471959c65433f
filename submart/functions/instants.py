"""UTC timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Sentinel earlier than any real timestamp, used as the start time of state that has always been valid.
MIN_INSTANT = -(2**62)


def slot(micros: Column, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing `micros`, counted from the Unix epoch."""
    return call_function(
        "div", micros - pmod(micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_micros(
        slot(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(slot(unix_micros(timestamp), MICROS_PER_DAY).cast("int"))
