import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuecast.functions.parsing import parse_call_time, parse_integer, talk_seconds
from queuecast.functions.rounding import round2_half_even

TIME_CASES = [
    ("7/17/23 9:05 AM", dt.datetime(2023, 7, 17, 9, 5)),
    ("07/17/23  09:05 am", dt.datetime(2023, 7, 17, 9, 5)),
    ("7/17/23 12:00 AM", dt.datetime(2023, 7, 17, 0, 0)),
    ("7/17/23 12:30 PM", dt.datetime(2023, 7, 17, 12, 30)),
    ("7/17/23 9:5 PM", dt.datetime(2023, 7, 17, 21, 5)),
    ("1/2/69 1:00 Am", dt.datetime(1969, 1, 2, 1, 0)),
    ("1/2/68 1:00 pM", dt.datetime(2068, 1, 2, 13, 0)),
    ("2/29/24 10:00 AM", dt.datetime(2024, 2, 29, 10, 0)),
    (" 7/17/23 9:05 AM", None),
    ("7/17/23 9:05 AM ", None),
    ("2023-07-17 09:05:00", None),
    ("7/17/23 13:05 PM", None),
    ("7/17/23 0:30 AM", None),
    ("7/17/23 9:60 AM", None),
    ("2/30/23 10:00 AM", None),
    ("13/1/23 10:00 AM", None),
    ("7/17/2023 9:05 AM", None),
    ("7/17/23 9:05AM", None),
    ("not a date", None),
    ("#VALUE!", None),
    ("", None),
    (None, None),
]

TALK_CASES = [
    ("2", 120.0), (" 0 ", 0.0), (".5", 30.0), ("5.", 300.0), ("1e1", 600.0), ("0.5e1", 300.0),
    ("+1.5", 90.0), ("-1", -60.0), ("2.860123", 2.860123 * 60),
    ("NaN", None), ("NA", None), ("inf", None), ("-inf", None), ("1d", None), ("3,5", None),
    ("--", None), ("", None), ("n/a", None), ("#DIV/0!", None), ("1e400", None), (None, None),
]


def test_parse_call_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r[0] for r in df.select(parse_call_time(F.col("t"))).collect()]
    assert got == [e for _, e in TIME_CASES]


def test_parse_call_time_is_zone_free(spark):
    # A wall-clock time in a daylight-saving gap of the session zone still parses unchanged.
    df = spark.createDataFrame([("3/12/23 2:30 AM",)], "t string")
    assert df.select(parse_call_time(F.col("t"))).first()[0] == dt.datetime(2023, 3, 12, 2, 30)


def test_talk_seconds(spark):
    df = spark.createDataFrame([(t,) for t, _ in TALK_CASES], "t string")
    got = [r[0] for r in df.select(talk_seconds(F.col("t"))).collect()]
    for (raw, want), value in zip(TALK_CASES, got):
        if want is None:
            assert value is None, raw
        else:
            assert value == pytest.approx(want), raw


def test_parse_integer(spark):
    df = spark.createDataFrame([(" 42 ",), ("4.2",), ("x",), (None,), ("99999999999999999999",)], "t string")
    assert [r[0] for r in df.select(parse_integer(F.col("t"))).collect()] == [42, None, None, None, None]


def test_round_half_even_in_double(spark):
    values = [1.015, 0.125, 2.675, 31.005, None, 3.14159]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2_half_even(F.col("x"))).collect()]
    assert got == [1.01, 0.12, 2.68, 31.0, None, 3.14]


def test_nothing_may_follow_a_call_time(spark):
    times = ["7/17/23 9:05 AM", "7/17/23 9:05 AM\n", "7/17/23 9:05 AM\r", "7/17/23 9:05 AM\r\n", "\n7/17/23 9:05 AM"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(parse_call_time(F.col("t"))).collect()
    assert [r[0] is not None for r in rows] == [True, False, False, False, False]
