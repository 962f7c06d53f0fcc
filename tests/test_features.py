"""Trailing windows, lags, warm-up loss and the no-leakage property of the features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuecast import config
from queuecast.operators import evaluation, features


def series_of(spark, values, period="1h", start=dt.datetime(2023, 1, 2, 9), aht=None):
    step = dt.timedelta(minutes=config.PERIOD_BY_NAME[period].minutes)
    rows = [(period, start + i * step, 10 + i, (aht or values)[i]) for i in range(len(values))]
    return spark.createDataFrame(rows, "period string, bucket timestamp_ntz, volume bigint, aht double")


def test_trailing_windows_width_4(spark):
    values = [1.0, 2.0, 4.0, 8.0, None, 3.0, 5.0, 7.0, 9.0, 11.0]
    s = series_of(spark, values)
    cols = {"mean": features.rolling_mean("aht", 4), "std": features.rolling_std("aht", 4),
            "median": features.rolling_median("aht", 4), "approx": features.rolling_median_approx("aht", 4)}
    got = s.select("bucket", *[c.alias(n) for n, c in cols.items()]).orderBy("bucket").collect()
    for i in (0, 1, 2, 3, 5, 6, 7, 8):
        assert (got[i]["mean"], got[i]["std"], got[i]["median"], got[i]["approx"]) == (None, None, None, None)
    assert got[4]["mean"] == pytest.approx(3.75) and got[4]["std"] == pytest.approx(3.095696, abs=1e-6)
    assert got[4]["median"] == 3.0 and 2.0 <= got[4]["approx"] <= 4.0
    assert got[9]["mean"] == pytest.approx(6.0) and got[9]["std"] == pytest.approx(2.581989, abs=1e-6)
    assert got[9]["median"] == 6.0 and 5.0 <= got[9]["approx"] <= 7.0


@pytest.mark.parametrize("period,loss", [("15m", 224), ("1h", 56), ("4h", 14), ("8h", 8)])
def test_warm_up_rows(spark, period, loss):
    n = 400
    s = series_of(spark, [float(300 + (i % 7)) for i in range(n)], period=period)
    kept = features.feature_tables(s, periods=(config.PERIOD_BY_NAME[period],)).count()
    assert kept == n - loss


def test_lags_use_rows_per_day_setting(spark):
    s = series_of(spark, [float(i) for i in range(40)], period="4h")
    row = features.build_features(s, periods=(config.PERIOD_BY_NAME["4h"],)).orderBy("bucket").collect()[20]
    assert row["aht_lag1"] == 19.0 and row["aht_lag2"] == 18.0
    assert row["aht_lag_day"] == 18.0 and row["aht_lag_week"] == 6.0
    true = features.build_features(s, periods=(config.PERIOD_BY_NAME["4h"],), rows_per_day={"4h": 3})
    assert true.orderBy("bucket").collect()[21]["aht_lag_week"] == 0.0


def test_changing_a_row_changes_no_earlier_feature(spark):
    base = [float(200 + (i * 37) % 50) for i in range(120)]
    changed = list(base)
    changed[80] = 999.0
    a = features.build_features(series_of(spark, base)).orderBy("bucket").collect()
    b = features.build_features(series_of(spark, changed)).orderBy("bucket").collect()
    for i in range(81):
        ra, rb = a[i].asDict(), b[i].asDict()
        ra.pop("aht"), rb.pop("aht")
        assert ra == rb, i
    assert a[81]["aht_lag1"] != b[81]["aht_lag1"]


def test_calendar_and_cyclic(spark):
    s = series_of(spark, [1.0], period="8h", start=dt.datetime(2023, 7, 22, 8))
    row = features.build_features(s).first()
    assert (row["year"], row["month"], row["hour"], row["day_of_week"], row["is_weekend"]) == (2023, 7, 8, 5, 1)
    assert row["hour_sin"] == pytest.approx(0.8660254037844387)
    assert row["month_cos"] == pytest.approx(-1.0)


def test_split_boundaries(spark):
    cal = config.DEFAULT_SPLIT
    times = [cal.validation_start - dt.timedelta(minutes=1), cal.validation_start, cal.test_start, cal.test_end]
    df = spark.createDataFrame([(t,) for t in times], "bucket timestamp_ntz")
    got = [r["split"] for r in evaluation.temporal_split(df).orderBy("bucket").collect()]
    assert got == ["fit", "validation", "test"]


def test_standardize_uses_population_std_and_centres_constants(spark):
    rows = [("1h", dt.datetime(2023, 6, 1, h), "fit", float(h), 5.0) for h in (9, 10, 11)]
    rows.append(("1h", dt.datetime(2023, 7, 18, 9), "test", 20.0, 5.0))
    df = spark.createDataFrame(rows, "period string, bucket timestamp_ntz, split string, x double, c double")
    out = {r["bucket"]: r for r in evaluation.standardize(df, "fit", ["x", "c"]).collect()}
    std = (2 / 3) ** 0.5
    assert out[dt.datetime(2023, 6, 1, 9)]["x"] == pytest.approx(-1 / std)
    assert out[dt.datetime(2023, 7, 18, 9)]["x"] == pytest.approx(10 / std)
    assert out[dt.datetime(2023, 7, 18, 9)]["c"] == 0.0


def test_keyed_features_equal_each_key_alone(spark):
    a = series_of(spark, [float(200 + (i * 13) % 40) for i in range(120)]).withColumn("queue_id", F.lit(1).cast("bigint"))
    b = series_of(spark, [float(300 + (i * 7) % 30) for i in range(90)], start=dt.datetime(2023, 2, 1, 9)).withColumn(
        "queue_id", F.lit(None).cast("bigint"))
    keys = ("queue_id",)
    together = features.build_features(a.unionByName(b), keys)
    apart = features.build_features(a, keys).unionByName(features.build_features(b, keys))
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0


def test_standardize_treats_rounding_noise_as_constant(spark):
    # cos(2 pi 8/24) and cos(2 pi 16/24) are equal in exact arithmetic only.
    import math

    values = [math.cos(2 * math.pi * 8 / 24), math.cos(2 * math.pi * 16 / 24)] * 3
    rows = [("8h", dt.datetime(2023, 6, 1, 8) + dt.timedelta(hours=8 * i), "fit", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "period string, bucket timestamp_ntz, split string, x double")
    out = [r["x"] for r in evaluation.standardize(df, "fit", ["x"]).collect()]
    assert all(abs(v) < 1e-12 for v in out)
