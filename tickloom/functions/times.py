"""Arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, unix_date

from tickloom.functions.columns import ColumnOrName, as_column


def seconds_interval(seconds: int) -> Column:
    return make_dt_interval(secs=lit(seconds))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    return truncate_to_day(timestamp) + make_dt_interval(hours=hour(timestamp))


def hours_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return wall-clock hours since the Unix epoch, so consecutive hours differ by one."""
    return unix_date(as_column(timestamp).cast("date")).cast("long") * 24 + hour(
        timestamp
    )


def to_microseconds(interval: ColumnOrName) -> Column:
    seconds = as_column(interval).cast("interval second").cast("decimal(25,6)")
    return (seconds * 1_000_000).cast("long")
