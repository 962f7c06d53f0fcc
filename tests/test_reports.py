"""Report tables over saved metrics and predictions."""

import datetime as dt

from pyspark.sql import functions as F

from queuecast.operators import evaluation, reports
from queuecast.operators.upsert import replace_periods

METRICS = "period string, target string, naive_mae double, seasonal_mae double, gbt_mae double, train_rows bigint, test_rows bigint, saved_at timestamp_ntz"


def test_best_model_rounds_first_and_breaks_ties_in_order(spark):
    t0, t1 = dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 2)
    rows = [("4h", "AHT", 1.004, 2.0, 1.001, 1, 1, t1), ("4h", "AHT", 0.1, 0.1, 0.0, 1, 1, t0),
            ("8h", "volume", 40.0, 31.015, 31.005, 1, 1, t1)]
    latest = reports.latest_version(spark.createDataFrame(rows, METRICS))
    got = {(r["period"], r["target"]): (r["target_label"], r["best_model"], r["mae"])
           for r in reports.best_model(latest).collect()}
    assert got[("4h", "AHT")] == ("AHT", "Naive (lag1)", 1.0)
    assert got[("8h", "volume")] == ("Volume", "Gradient-boosted trees", 31.0)


def test_replace_periods(spark):
    old = spark.createDataFrame([("15m", "volume", 1.0, 1.0, 1.0, 1, 1, None), ("15m", "volume", 1.0, 1.0, 1.0, 1, 1, None),
                                 ("1h", "volume", 2.0, 2.0, 2.0, 1, 1, None)], METRICS)
    new = spark.createDataFrame([("1h", "volume", 3.0, 3.0, None, 1, 1, None)], METRICS)
    got = sorted((r["period"], r["naive_mae"]) for r in replace_periods(old, new, ["1h"]).collect())
    assert got == [("15m", 1.0), ("15m", 1.0), ("1h", 3.0)]
    assert replace_periods(old, new, []).count() == 1


def test_prediction_tables_on_saved_predictions(spark, sf001):
    preds = spark.read.parquet(f"{sf001}/saved_predictions.parquet")
    lines = reports.actual_vs_forecast(preds, "1h", "AHT")
    assert lines.count() == 4 * preds.where("period = '1h'").count()
    scatter = reports.forecast_scatter(preds, "1h", "volume")
    bounds = scatter.groupBy("model").agg(F.min("lo"), F.max("hi"), F.countDistinct("lo")).collect()
    sub = preds.where("period = '1h'")
    for b in bounds:
        assert b[3] == 1
        assert b[1] <= sub.agg(F.min("volume_true")).first()[0]
    errors = {(r["period"], r["target"], r["model"]): r["mae"] for r in evaluation.prediction_errors(preds).collect()}
    direct = sub.agg(F.avg(F.abs(F.col("aht_true") - F.col("aht_pred_gbt")))).first()[0]
    assert abs(errors[("1h", "AHT", "gbt")] - direct) < 1e-9


def test_metrics_long_has_six_rows_per_period(spark, sf001):
    latest = reports.latest_version(spark.read.parquet(f"{sf001}/saved_metrics.parquet"))
    long = reports.metrics_long(latest, "15m").collect()
    assert len(long) == 6
    assert {r["unit"] for r in long} == {"calls", "seconds"}
