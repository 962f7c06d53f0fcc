"""Column expressions that turn raw call text into typed values.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none of them throws on bad input (ANSI mode
stays on) and a failure is always SQL NULL, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/two-digit-year hour:minute AM|PM, runs of white space between the
# date, the time and the AM/PM marker, nothing before or after.
CALL_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\s+(\d{1,2}):(\d{1,2})\s+([AaPp][Mm])\z"

# A finite decimal number: optional sign, digits with an optional point and
# fraction (or a fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

INTEGER_PATTERN = r"^[+-]?\d+$"

# The characters regular expressions call white space: space, tab, line
# feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, however often ``body`` refers to it.

    Inside one projection Catalyst already evaluates repeated sub-expressions
    once; this helps where an expression ends up in a generator or a filter,
    which do not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _fields_to_time(parts: Column) -> Column:
    def num(i: int) -> Column:
        return parts[i].try_cast("int")

    month, day, yy, hour12, minute = num(0), num(1), num(2), num(3), num(4)
    is_pm = F.upper(parts[5]) == F.lit("PM")
    year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(is_pm, 12).otherwise(0)
    ok = hour12.between(1, 12) & minute.between(0, 59)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            years=year, months=month, days=day, hours=hour24, mins=minute, secs=F.lit(0)
        ),
    )


def parse_call_time(c: Column) -> Column:
    """Parse call-time text such as ``7/17/23 9:05 AM`` to TIMESTAMP_NTZ.

    Month, day and hour take one or two digits, minutes one or two (0-59),
    hours 1-12 on a 12-hour clock; years 00-68 are 20YY and 69-99 are 19YY.
    Impossible dates and anything else give null.  Use it in a projection
    (see :func:`queuecast.operators.cleaning.with_parsed_fields`), where
    repeated sub-expressions are computed once.
    """
    text = c.cast("string")
    matched = F.when(text.rlike(CALL_TIME_PATTERN), text)
    # Separators become single spaces and empty tokens from runs of white
    # space are dropped: splitting on one plain character avoids compiling a
    # regular expression for every row.
    spaced = F.translate(matched, "/:" + WHITE_SPACE, " " * (2 + len(WHITE_SPACE)))
    parts = F.array_remove(F.split(spaced, " "), "")
    return _fields_to_time(parts)


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_decimal(c: Column) -> Column:
    """Text to DOUBLE when, trimmed, it is a finite decimal number; else null."""
    text = strip_space(c.cast("string"))
    return _finite(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def minutes_to_seconds(c: Column) -> Column:
    """Talk time in minutes to seconds; an overflow to infinity becomes null."""
    return _finite(c * F.lit(60.0))


def talk_seconds(c: Column) -> Column:
    """Raw talk-time text in minutes to seconds, null where it is not a finite number."""
    return minutes_to_seconds(parse_decimal(c))


def parse_integer(c: Column) -> Column:
    """Text to BIGINT when, trimmed, it is a whole number that fits; else null."""
    text = strip_space(c.cast("string"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
