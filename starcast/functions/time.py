"""Timestamp and date helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(ts_col: str, interval: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing the timestamp."""
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {to_microseconds(interval)})) DIV {to_microseconds(interval)}"
    )


def utc_day(ts_col: str) -> Column:
    return date_from_unix_date(time_bucket(ts_col, timedelta(days=1)).cast("int"))
