"""Convert epoch times to UTC timestamps, dates and months, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    timestamp_millis,
    trunc,
    unix_seconds,
    when,
)

from wagelens.functions.columns import ColumnOrName, as_column

_YEAR_10000_MILLIS = 253_402_300_800_000
_SECONDS_PER_DAY = 86_400


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    millis = as_column(millis)
    in_range = (millis >= 0) & (millis < _YEAR_10000_MILLIS)
    return timestamp_millis(when(in_range, millis).cast("bigint"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, avoiding ``date_format``, which uses the session time zone."""
    return substring_index(as_column(date).cast("string"), "-", 2)
