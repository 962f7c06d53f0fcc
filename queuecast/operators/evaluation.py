"""Chronological splits, feature scaling and baseline scoring.

The backtest is one step ahead: a test bucket's lags come from actuals up to
the previous row, even inside the test week.  Nothing here forecasts dates
beyond the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config
from queuecast.operators import features as feat

SPLIT_FIT = "fit"
SPLIT_VALIDATION = "validation"
SPLIT_TEST = "test"
TRAIN_SPLITS = (SPLIT_FIT, SPLIT_VALIDATION)


def _keys(keys) -> list[str]:
    return list(keys or ())


def wall_clock(moment) -> Column:
    """A TIMESTAMP_NTZ literal; a Python datetime literal would be read in the session zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def split_label(bucket: Column, calendar: config.SplitCalendar = config.DEFAULT_SPLIT) -> Column:
    """'fit', 'validation' or 'test' by half-open ranges; null at or after the test end."""
    return (
        F.when(bucket < wall_clock(calendar.validation_start), F.lit(SPLIT_FIT))
        .when(bucket < wall_clock(calendar.test_start), F.lit(SPLIT_VALIDATION))
        .when(bucket < wall_clock(calendar.test_end), F.lit(SPLIT_TEST))
    )


def temporal_split(features: DataFrame, calendar: config.SplitCalendar = config.DEFAULT_SPLIT) -> DataFrame:
    """Complete feature rows with a ``split`` column; rows at or after the test end are dropped."""
    return features.where(F.col("bucket") < wall_clock(calendar.test_end)).withColumn(
        "split", split_label(F.col("bucket"), calendar)
    )


def model_feature_columns(df: DataFrame, keys=()) -> list[str]:
    """Every column but keys, period, bucket, targets and split: the same set for both targets."""
    excluded = set(_keys(keys)) | {"period", "bucket", "volume", "aht", "split"}
    return [c for c in df.columns if c not in excluded]


# Relative rounding error of a double.
EPSILON = 2.220446049250313e-16


def standardize(
    split_df: DataFrame,
    fit_on: str = "train",
    columns: list[str] | None = None,
    by=("period",),
) -> DataFrame:
    """Z-scores with population statistics learned on the ``fit_on`` rows of each group.

    ``fit_on`` is 'fit' or 'train' (fit plus validation).  A constant column is
    only centred.  A column counts as constant when its variance is within
    rounding error of zero (at most n * eps * var + (n * |mean| * eps)^2 for n
    rows), so values that are equal in exact arithmetic but not in floating
    point (cos 120 and cos 240 degrees) are not blown up by a tiny deviation.
    The statistics table has one row per group, so joining it back is a
    broadcast of a bounded table.
    """
    if fit_on not in ("fit", "train"):
        raise ValueError("fit_on must be 'fit' or 'train'")
    cols = columns or model_feature_columns(split_df)
    learn = F.col("split") == F.lit(SPLIT_FIT) if fit_on == "fit" else F.col("split").isin(*TRAIN_SPLITS)
    stats = split_df.where(learn).groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.avg(F.col(c).cast("double")).alias(f"__mean_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"__std_{c}") for c in cols],
    )
    joined = split_df.join(F.broadcast(stats), list(by), "left")
    n = F.col("__n").cast("double")
    eps = F.lit(EPSILON)
    scaled = {}
    for c in cols:
        mean, std = F.col(f"__mean_{c}"), F.col(f"__std_{c}")
        var = std * std
        constant = var <= n * eps * var + F.pow(n * F.abs(mean) * eps, 2)
        centred = F.col(c).cast("double") - mean
        scaled[c] = F.when(constant, centred).otherwise(centred / std)
    out = joined.withColumns(scaled)
    return out.select(*split_df.columns)


def _target_rows(df: DataFrame, keys=()) -> DataFrame:
    """One row per bucket and target with actual, naive and seasonal forecast."""
    pairs = F.array(
        F.struct(
            F.lit("volume").alias("target"), F.col("volume").cast("double").alias("actual"),
            F.col("volume_lag1").alias("naive"), F.col("volume_lag_week").alias("seasonal"),
        ),
        F.struct(
            F.lit("AHT").alias("target"), F.col("aht").alias("actual"),
            F.col("aht_lag1").alias("naive"), F.col("aht_lag_week").alias("seasonal"),
        ),
    )
    return df.select(*_keys(keys), "period", "split", F.explode(pairs).alias("t")).select(
        *_keys(keys), "period", "split", "t.*"
    )


def period_target_skeleton(spark: SparkSession, periods=config.PERIOD_NAMES) -> DataFrame:
    """Every (period, target) pair, so that a period without rows still reports."""
    pairs = [(p, t) for p in periods for t in config.TARGETS]
    return spark.createDataFrame(pairs, "period string, target string")


def baseline_metrics(split_df: DataFrame, keys=(), periods=config.PERIOD_NAMES) -> DataFrame:
    """Naive and seasonal test errors and row counts per (keys, period, target).

    Without keys every (period, target) appears, with null errors and 0 test
    rows where a period has no test rows.  With keys only groups with test
    rows appear.
    """
    is_test = F.col("split") == F.lit(SPLIT_TEST)
    agg = _target_rows(split_df, keys).groupBy(*_keys(keys), "period", "target").agg(
        F.avg(F.when(is_test, F.abs(F.col("actual") - F.col("naive")))).alias("naive_mae"),
        F.avg(F.when(is_test, F.abs(F.col("actual") - F.col("seasonal")))).alias("seasonal_mae"),
        F.lit(None).cast("double").alias("gbt_mae"),
        F.count_if(F.col("split").isin(*TRAIN_SPLITS)).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
    )
    if keys:
        return agg.where(F.col("test_rows") > 0)
    skeleton = period_target_skeleton(split_df.sparkSession, periods)
    out = skeleton.join(agg, ["period", "target"], "left")
    return out.select(
        "period", "target", "naive_mae", "seasonal_mae", "gbt_mae",
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
    )


def baseline_forecasts(split_df: DataFrame, keys=()) -> DataFrame:
    """Per test bucket: actuals with their lag-1 and week-lag forecasts."""
    return split_df.where(F.col("split") == F.lit(SPLIT_TEST)).select(
        *_keys(keys), "period", "bucket",
        F.col("volume").cast("double").alias("volume_true"),
        F.col("volume_lag1").alias("volume_pred_naive"),
        F.col("volume_lag_week").alias("volume_pred_seasonal"),
        F.col("aht").alias("aht_true"),
        F.col("aht_lag1").alias("aht_pred_naive"),
        F.col("aht_lag_week").alias("aht_pred_seasonal"),
    )


def stage_row_counts(
    all_features: DataFrame, periods=config.PERIODS, calendar: config.SplitCalendar = config.DEFAULT_SPLIT
) -> DataFrame:
    """Series rows, complete rows and complete rows per split, per period, in one aggregation."""
    complete = feat.complete_condition(periods)
    split = split_label(F.col("bucket"), calendar)
    return (
        all_features.select("period", complete.alias("complete"), split.alias("split"))
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("series_rows"),
            F.count_if("complete").alias("complete_rows"),
            F.count_if(F.col("complete") & (F.col("split") == SPLIT_FIT)).alias("fit_rows"),
            F.count_if(F.col("complete") & (F.col("split") == SPLIT_VALIDATION)).alias("validation_rows"),
            F.count_if(F.col("complete") & (F.col("split") == SPLIT_TEST)).alias("test_rows"),
        )
        .withColumn("train_rows", F.col("fit_rows") + F.col("validation_rows"))
    )


def true_week_lags(keys=(), periods=config.PERIODS) -> dict[str, Column]:
    """Value of the same bucket label seven days earlier: 7 x the real rows a day back."""
    w = feat.series_window(keys)
    out = {}
    for target in feat.TARGET_COLUMNS:
        out[f"{target}_true_week"] = feat._per_period(
            {p.name: F.lag(F.col(target).cast("double"), 7 * p.true_rows_per_day).over(w) for p in periods}
        )
    return out


def seasonal_true_lag_metrics(
    series: DataFrame, periods=config.PERIODS, calendar: config.SplitCalendar = config.DEFAULT_SPLIT
) -> DataFrame:
    """Seasonal error with a true seven-day lag over the test rows; rows without a forecast are skipped."""
    features = feat.build_features(series, (), periods).withColumns(true_week_lags((), periods))
    test = temporal_split(feat.drop_incomplete_rows(features, periods), calendar).where(
        F.col("split") == F.lit(SPLIT_TEST)
    )
    pairs = F.array(
        F.struct(F.lit("volume").alias("target"), F.col("volume").cast("double").alias("actual"),
                 F.col("volume_true_week").alias("forecast")),
        F.struct(F.lit("AHT").alias("target"), F.col("aht").alias("actual"),
                 F.col("aht_true_week").alias("forecast")),
    )
    rows = test.select("period", F.explode(pairs).alias("t")).select("period", "t.*")
    agg = rows.groupBy("period", "target").agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("seasonal_mae"),
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("forecast").isNull()).alias("skipped_rows"),
    )
    skeleton = period_target_skeleton(series.sparkSession, [p.name for p in periods])
    return skeleton.join(agg, ["period", "target"], "left").select(
        "period", "target", "seasonal_mae",
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        F.coalesce("skipped_rows", F.lit(0)).alias("skipped_rows"),
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Each model's mean absolute error per period and target, recomputed from saved predictions."""
    pairs = []
    for target, prefix in (("volume", "volume"), ("AHT", "aht")):
        for model in config.MODEL_ORDER:
            pairs.append(F.struct(
                F.lit(target).alias("target"), F.lit(model).alias("model"),
                F.abs(F.col(f"{prefix}_true") - F.col(f"{prefix}_pred_{model}")).alias("err"),
            ))
    rows = predictions.select("period", F.explode(F.array(*pairs)).alias("t")).select("period", "t.*")
    return rows.groupBy("period", "target", "model").agg(
        F.avg("err").alias("mae"), F.count(F.lit(1)).alias("rows")
    )
