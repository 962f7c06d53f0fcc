"""Jobs that forecast the week after the data, and score such forecasts on a past week."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config
from queuecast.operators import ahead, evaluation, series
from queuecast.plans.calls import clean
from queuecast.sources import tables

log = logging.getLogger("queuecast")


def period_history(measures: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Series of all periods from the calls before a time alone, as they would have been built then."""
    known = measures if before is None else measures.where(F.col("bucket") < F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz"))
    return series.period_series(series.series_from_measures(known))


def fit_once(spark: SparkSession, rows: DataFrame, period: str, value: str, path: str) -> GBTRegressionModel:
    """Fits a model and saves it, or loads the one that an earlier, stopped run has saved."""
    done = f"{path}.done"
    if not tables.path_exists(spark, done):
        ahead.fit_ahead(rows, period, value).write().overwrite().save(path)
        spark.range(1).write.mode("overwrite").parquet(done)
    else:
        log.info("model %s %s already fitted", period, value)
    return GBTRegressionModel.load(path)


def forecast_from(spark: SparkSession, history: DataFrame, origin: dt.date, out_dir: str) -> DataFrame:
    """Forecasts the seven dates from ``origin`` on; models and forecasts are written under ``out_dir``.

    ``history`` must end before ``origin``.  The eight fits are independent
    and small, so several run at a time.
    """
    rows = tables.materialize(spark, ahead.model_rows(history, ahead.week_from(spark, origin)), f"{out_dir}/rows")
    pairs = [(p, v) for p in config.PERIOD_NAMES for v in ahead.VALUES]
    with ThreadPoolExecutor(4) as pool:
        fitted = dict(zip(pairs, pool.map(lambda x: fit_once(spark, rows, *x, f"{out_dir}/models/{x[0]}-{x[1]}"), pairs), strict=True))
    return tables.materialize(spark, ahead.forecast(rows, fitted), f"{out_dir}/forecasts")


def _run_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A folder named after the call log's files and the settings, so that a stopped run finds its models again."""
    read = tables.file_versions(spark, tables.table_path(tables_dir, tables.CALL_LOG))
    return tables.stage_path(spark, job, hashlib.sha1(repr((read, ahead.TREES, ahead.WEEKS)).encode()).hexdigest()[:16])


def _measures(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    return tables.materialize(spark, series.bucket_measures(clean(spark, tables_dir)), f"{out}/measures")


def forecast_ahead(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Volume and handle time of the week after the last date with calls, at all periods."""
    out = out_dir or _run_folder(spark, tables_dir, "forecast_ahead")
    history = tables.materialize(spark, period_history(_measures(spark, tables_dir, out)), f"{out}/series")
    last = history.agg(F.to_date(F.max("bucket"))).first()[0]
    if last is None:
        raise ValueError("there are no calls to forecast from")
    return forecast_from(spark, history, last + dt.timedelta(days=1), out)


def backtest_ahead(spark: SparkSession, tables_dir: str, origin: dt.datetime = config.DEFAULT_SPLIT.test_start,
                   out_dir: str | None = None) -> DataFrame:
    """Errors of the week-ahead forecasts that would have been made at ``origin``.

    Forecasts see only calls from before.  They are written beside the
    week's actual values (``<out_dir>/scored``).
    """
    out = out_dir or f"{_run_folder(spark, tables_dir, 'backtest_ahead')}/{origin:%Y%m%d}"
    measures = _measures(spark, tables_dir, out)
    made = forecast_from(spark, tables.materialize(spark, period_history(measures, origin), f"{out}/series"), origin.date(), out)
    actual = period_history(measures).select("period", "bucket", F.col("volume").cast("double").alias("volume_true"), F.col("aht").alias("aht_true"))
    scored = tables.materialize(spark, made.join(actual, ["period", "bucket"], "left"), f"{out}/scored")
    return ahead_errors(scored)


def ahead_errors(scored: DataFrame) -> DataFrame:
    """Mean absolute errors per period and target over the buckets that have an actual and a seasonal value."""
    pairs = F.array(*[F.struct(F.lit(target).alias("target"), *(F.col(f"{v}_{x}").alias(x) for x in ("true", "pred_seasonal", "pred_gbt")))
                      for target, v in config.TARGET_COLUMNS.items()])
    rows = scored.select("period", F.explode(pairs).alias("x")).select("period", "x.*").where("true is not null and pred_seasonal is not null")
    errors = rows.groupBy("period", "target").agg(
        F.avg(F.abs(F.col("true") - F.col("pred_seasonal"))).alias("seasonal_mae"), F.avg(F.abs(F.col("true") - F.col("pred_gbt"))).alias("gbt_mae"),
        F.count(F.lit(1)).alias("test_rows"))
    skeleton = evaluation.period_target_skeleton(scored.sparkSession, config.PERIOD_NAMES)
    return skeleton.join(errors, ["period", "target"], "left").select(
        "period", "target", "seasonal_mae", "gbt_mae", F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"))
