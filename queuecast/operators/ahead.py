"""Week-ahead forecasts from what is known on the day they are made.

Every bucket of the coming week has values 7, 14, 21 and 28 days earlier that exist
at its start, so one model serves all days ahead.  The forecast begins with the
mean of these values, and boosted trees add what the calendar and the single
values say beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.timecols import floor_time, minute_of_day
from queuecast.operators import models, series

WEEKS = (1, 2, 3, 4)
VALUES = ("volume", "aht")
#: Few and shallow trees: they only correct a forecast that is good by itself.
TREES = {"n_estimators": 60, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0, "colsample_bytree": 1.0, "min_child_weight": 10}


def lag_columns(value: str) -> list[str]:
    return [f"{value}_lag_{k}w" for k in WEEKS]


def weekly_lags(past: DataFrame, keys=()) -> DataFrame:
    """Each row of ``past`` as the value that later buckets see ``week`` weeks back."""
    return past.select(*keys, "period", "bucket", *VALUES, F.explode(F.array(*map(F.lit, WEEKS))).alias("week")).withColumn(
        "bucket", F.timestamp_add("DAY", 7 * F.col("week"), F.col("bucket")))


def attach_lags(rows: DataFrame, lags: DataFrame, keys=()) -> DataFrame:
    """Adds ``volume_lag_1w`` to ``aht_lag_4w`` to rows of one key, period and bucket each.

    A union and one aggregation instead of a join: null keys match, and both
    sides are dealt out by key, period and bucket, so no key is hot.
    """
    own = [c for c in rows.columns if c not in (*keys, "period", "bucket")]
    both = rows.select(*keys, "period", "bucket", F.struct(*own).alias("own")).unionByName(lags, allowMissingColumns=True)
    seen = [F.max(F.when(F.col("week") == k, F.col(v).cast("double"))).alias(f"{v}_lag_{k}w") for v in VALUES for k in WEEKS]
    return both.groupBy(*keys, "period", "bucket").agg(F.max("own").alias("own"), *seen).where("own is not null").select(
        *keys, "period", "bucket", "own.*", *lag_columns("volume"), *lag_columns("aht"))


def week_from(spark: SparkSession, origin: dt.date, periods=config.PERIODS, days: int = 7) -> DataFrame:
    """Period and bucket of all opening hours of the dates from ``origin`` on, whether or not there are calls."""
    dates = spark.createDataFrame([(origin, origin + dt.timedelta(days=days - 1))], "d0 date, d1 date")
    grains = F.explode(F.array(*[F.struct(F.lit(p.name).alias("period"), F.lit(p.minutes).alias("minutes")) for p in periods]))
    return series.grid_from_bounds(dates).select("bucket", grains.alias("g")).select(
        "g.period", floor_time(F.col("bucket"), F.col("g.minutes")).alias("bucket")).distinct()


def _expected(value: str) -> Column:
    """Mean of the values known from earlier weeks; without any, the usual value of the weekday and time, the time, or the period."""
    known = F.filter(F.array(*lag_columns(value)), lambda x: x.isNotNull())
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, x: a + x), F.size(known).cast("double"))
    time, day = minute_of_day(F.col("bucket")), F.weekday("bucket")
    usual = [F.avg(value).over(Window.partitionBy("period", *by)) for by in ((day, time), (time,), ())]
    return F.coalesce(mean, *usual)


def model_rows(history: DataFrame, coming: DataFrame) -> DataFrame:
    """Rows to learn from and rows to forecast (both values null), with the features of each target.

    At most 32 rows a day, whatever the number of calls.
    """
    future = coming.select("period", "bucket", F.lit(None).cast("long").alias("volume"), F.lit(None).cast("double").alias("aht"), F.lit(True).alias("ahead"))
    rows = attach_lags(history.select("period", "bucket", *VALUES, F.lit(False).alias("ahead")).unionByName(future), weekly_lags(history))
    rows = rows.withColumns({f"{v}_expected": _expected(v) for v in VALUES})
    calendar = {"minute": minute_of_day(F.col("bucket")), "weekday": F.weekday("bucket")}
    for v in VALUES:
        filled = {f"{v}_week_{k}": F.coalesce(f"{v}_lag_{k}w", f"{v}_expected") for k in WEEKS}
        rows = models.assemble(rows.withColumns({**calendar, **filled}).fillna(0.0, list(filled)), [*calendar, *filled], f"{v}_features").drop(*calendar, *filled)
    return rows


def fit_ahead(rows: DataFrame, period: str, value: str) -> GBTRegressionModel:
    """The trees of one period and target, fitted to what the expected value misses.

    The rows are few and go through one sorted partition, so that equal rows
    always give the same model.
    """
    known = rows.where((F.col("period") == period) & ~F.col("ahead") & F.col(value).isNotNull())
    train = known.select("bucket", F.col(f"{value}_features").alias("features"), (F.col(value) - F.col(f"{value}_expected")).alias("missed"))
    train = train.coalesce(1).sortWithinPartitions("bucket").cache()
    try:
        if train.isEmpty():
            raise ValueError(f"no {value} at period {period} to learn from")
        return models.gbt_regressor(TREES, "missed").fit(train)
    finally:
        train.unpersist()


def forecast(rows: DataFrame, fitted: dict[tuple[str, str], GBTRegressionModel]) -> DataFrame:
    """Boosted and seasonal forecasts of the rows ahead; the seasonal one is the value seven days earlier, null if there is none."""
    parts = []
    for period in sorted({p for p, _ in fitted}):
        part = rows.where("ahead").where(F.col("period") == period)
        for v in VALUES:
            part = fitted[period, v].transform(part.withColumnRenamed(f"{v}_features", "features")).withColumn(
                f"{v}_pred_gbt", F.col(f"{v}_expected") + F.col("prediction")).drop("features", "prediction")
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("period", "bucket", *(F.col(x).alias(name) for v in VALUES for x, name in (
        (f"{v}_pred_gbt", f"{v}_pred_gbt"), (f"{v}_lag_1w", f"{v}_pred_seasonal"))))
