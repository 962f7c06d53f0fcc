"""Boosted-tree fitting and selection on planted patterns (no SQL states these results)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from queuecast.operators import models


def planted(spark, n=240):
    rows = []
    for i in range(n):
        x = float(i % 8)
        noise = 0.5 * math.sin(i * 1.7)
        split = "fit" if i < 160 else ("validation" if i < 200 else "test")
        rows.append((dt.datetime(2023, 1, 1) + dt.timedelta(hours=i), split, x, 10.0 * x + noise, 10.0 * ((i - 1) % 8)))
    df = spark.createDataFrame(rows, "bucket timestamp_ntz, split string, x double, y double, lag1 double")
    return models.assemble(df, ["x"]).cache()


def test_parameter_grid_order_and_ids():
    grid = models.parameter_grid({"n_estimators": [1, 2], "max_depth": [3, 4, 5]})
    assert [(g["candidate_id"], g["n_estimators"], g["max_depth"]) for g in grid][:4] == [
        (1, 1, 3), (2, 1, 4), (3, 1, 5), (4, 2, 3)]
    assert grid[0]["reg_alpha"] is None and len(grid) == 6


def test_gbt_beats_naive_on_planted_pattern(spark):
    df = planted(spark)
    model = models.fit_gbt(df.where("split = 'fit'"), "y", {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.5})
    test = models.predict(model, df.where("split = 'test'"))
    gbt = test.agg(F.avg(F.abs(F.col("y") - F.col("prediction")))).first()[0]
    naive = test.agg(F.avg(F.abs(F.col("y") - F.col("lag1")))).first()[0]
    assert gbt < naive / 5


def test_search_selects_true_minimum_without_test_rows(spark):
    df = planted(spark)
    fit, val = df.where("split = 'fit'"), df.where("split = 'validation'")
    candidates = models.parameter_grid({"n_estimators": [1, 10], "max_depth": [1, 3], "learning_rate": [0.5]})
    best = models.search(fit, val, "y", candidates, workers=2)
    scores = {c["candidate_id"]: models.validation_mae(models.fit_gbt(fit, "y", c), val, "y") for c in candidates}
    assert best["candidate_id"] == min(scores, key=lambda k: (scores[k], k))
    assert best["val_mae"] == pytest.approx(scores[best["candidate_id"]])
    assert best["candidates"] == 4


def test_tree_count_curve_ends_at_the_full_model(spark):
    df = planted(spark)
    fit, val = df.where("split = 'fit'"), df.where("split = 'validation'")
    params = {"n_estimators": 6, "max_depth": 3, "learning_rate": 0.3}
    model = models.fit_gbt(fit, "y", params)
    curve = models.tree_count_errors(model, val, "y")
    assert len(curve) == 6
    assert curve[-1] == pytest.approx(models.validation_mae(model, val, "y"), rel=1e-9)


def test_empty_split_is_an_error(spark):
    df = planted(spark)
    with pytest.raises(ValueError):
        models.search(df.where("split = 'nothing'"), df, "y", models.parameter_grid({"n_estimators": [1]}))
