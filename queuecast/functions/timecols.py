"""Wall-clock time expressions on TIMESTAMP_NTZ columns.

Everything is computed from the calendar date and the minute of the day, so no
session time zone or daylight-saving rule can move a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def at_minute(date: Column, minutes: Column) -> Column:
    """The TIMESTAMP_NTZ ``minutes`` after midnight of ``date``."""
    return F.timestamp_add("MINUTE", minutes, date.cast("timestamp_ntz"))


def floor_time(ts: Column, width_minutes: int | Column) -> Column:
    """Latest time at or before ``ts`` a whole number of widths after its midnight."""
    width = width_minutes if isinstance(width_minutes, Column) else F.lit(width_minutes)
    floored = F.floor(minute_of_day(ts) / width) * width
    return at_minute(F.to_date(ts), floored.cast("int"))


def in_opening_hours(ts: Column, open_minute: int, close_minute: int) -> Column:
    """True when the time of day is in [open, close)."""
    m = minute_of_day(ts)
    return (m >= F.lit(open_minute)) & (m < F.lit(close_minute))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, month, hour, weekday with Monday 0, and a Saturday/Sunday flag."""
    dow = F.weekday(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "hour": F.hour(ts),
        "day_of_week": dow,
        "is_weekend": (dow >= 5).cast("int"),
    }


def cyclic_columns(hour: Column, day_of_week: Column, month: Column) -> dict[str, Column]:
    """Sine and cosine of 2*pi*hour/24, 2*pi*weekday/7 and 2*pi*(month-1)/12."""
    two_pi = F.lit(2.0 * math.pi)
    h = two_pi * hour / F.lit(24.0)
    d = two_pi * day_of_week / F.lit(7.0)
    m = two_pi * (month - F.lit(1)) / F.lit(12.0)
    return {
        "hour_sin": F.sin(h),
        "hour_cos": F.cos(h),
        "dow_sin": F.sin(d),
        "dow_cos": F.cos(d),
        "month_sin": F.sin(m),
        "month_cos": F.cos(m),
    }
