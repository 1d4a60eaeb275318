"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def window_start(moment: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned (UTC) tumbling window containing ``moment``."""
    epoch_micros = unix_micros(moment)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(_to_microseconds(duration)))
    )


def utc_date(moment: Column) -> Column:
    """Return the calendar date of ``moment`` in UTC."""
    one_day = timedelta(days=1)
    epoch_days = unix_seconds(window_start(moment, one_day)) / one_day.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def shift_timestamp(moment: Column, offset: timedelta) -> Column:
    """Shift ``moment`` by exactly ``offset``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(moment) + _to_microseconds(offset))


def gap_exceeds(start: Column, end: Column, threshold: timedelta) -> Column:
    """Return whether ``end`` is more than ``threshold`` after ``start``."""
    return end > shift_timestamp(start, threshold)


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of the month."""
    return trunc("order_date", "month").alias("order_month")


def trailing_days_window(days: int, *partition_cols: str) -> WindowSpec:
    """Return a rolling window of ``days`` calendar days ending on each row's ``order_date``."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
