"""Jobs that derive features and score the baseline forecasts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config
from queuecast.operators import evaluation, features, series
from queuecast.operators.upsert import replace_periods
from queuecast.plans import calls as call_jobs
from queuecast.plans import exports as export_jobs
from queuecast.plans import series as series_jobs
from queuecast.sources import schemas, tables

log = logging.getLogger("queuecast")

KEY = ["period", "bucket"]


def all_features(spark: SparkSession, tables_dir: str, approx_medians: bool = False) -> DataFrame:
    """Every feature of every period series, no row dropped (lazy)."""
    return features.build_features(series_jobs.period_series(spark, tables_dir), approx_medians=approx_medians)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_features(spark, tables_dir).select(*KEY, *features.LAG_COLUMNS)


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_features(spark, tables_dir).select(*KEY, *features.ROLLING_COLUMNS)


def rolling_aht_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_features(spark, tables_dir).select(*KEY, *features.MEDIAN_COLUMNS)


def approx_rolling_aht_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_features(spark, tables_dir, approx_medians=True).select(*KEY, *features.MEDIAN_COLUMNS)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(series_jobs.period_series(spark, tables_dir)).select(
        *KEY, *features.CALENDAR_COLUMNS
    )


def cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cal = features.calendar_features(series_jobs.period_series(spark, tables_dir))
    return features.cyclic_features(cal).select(*KEY, *features.CYCLIC_COLUMNS)


def complete_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows of all four periods (lazy, nothing written)."""
    return features.drop_incomplete_rows(all_features(spark, tables_dir))


def write_feature_tables(spark: SparkSession, period_series: DataFrame, out_dir: str) -> DataFrame:
    """Write complete feature rows partitioned by period, log the rows kept, return the table read back."""
    built = features.drop_incomplete_rows(features.build_features(period_series))
    tables.write_stage(built, f"{out_dir}/features", partition_by=("period",))
    result = spark.read.schema(built.schema).parquet(f"{out_dir}/features").select(*KEY, "volume", "aht", *features.FEATURE_COLUMNS)
    before = dict(period_series.groupBy("period").count().collect())
    after = dict(result.groupBy("period").count().collect())
    for period, rows in before.items():
        log.info("feature rows %s: %s before, %s after dropping incomplete rows", period, rows, after.get(period, 0))
    return result


def build_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows per period, written as one table partitioned by period.

    The series is written first, so the feature table and the row counts
    both read that small table instead of the calls.
    """
    out = tables.stage_path(spark, "features")
    stacked = tables.materialize(spark, series_jobs.period_series(spark, tables_dir), f"{out}/_series")
    return write_feature_tables(spark, stacked, out)


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, build series and features, writing each stage; rerunning replaces the outputs."""
    root = tables.stage_path(spark, "prepare")
    clean = call_jobs.clean_call_log(spark, tables_dir, f"{root}/clean_calls")
    stacked = series_jobs.build_period_series(spark, tables_dir, clean, f"{root}/series")
    return write_feature_tables(spark, stacked, f"{root}/features")


def prepare_features_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same from raw CSV exports, all files together as one series."""
    root = tables.stage_path(spark, "prepare_exports")
    clean = export_jobs.clean_exported_calls(spark, tables_dir)
    stacked = series_jobs.build_period_series(spark, tables_dir, clean, f"{root}/series")
    return write_feature_tables(spark, stacked, f"{root}/features")


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.stage_row_counts(all_features(spark, tables_dir)).select(
        "period", "series_rows", "complete_rows", "fit_rows", "validation_rows", "test_rows", "train_rows"
    )


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.temporal_split(complete_features(spark, tables_dir)).select(*KEY, "split")


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.temporal_split(complete_features(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str, fit_on: str = "train") -> DataFrame:
    split = split_features(spark, tables_dir)
    scaled = evaluation.standardize(split, fit_on, list(features.FEATURE_COLUMNS))
    return scaled.select(*KEY, "volume", "aht", "split", *features.FEATURE_COLUMNS)


def baseline_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.baseline_forecasts(split_features(spark, tables_dir))


def seasonal_baseline_true_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.seasonal_true_lag_metrics(series_jobs.period_series(spark, tables_dir))


def backtest_baselines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score naive and seasonal forecasts; write the metrics and per-period predictions."""
    out = out_dir or tables.stage_path(spark, "backtest_baselines")
    split = tables.materialize(spark, split_features(spark, tables_dir), f"{out}/_split")
    preds = evaluation.baseline_forecasts(split)
    tables.write_stage(preds, f"{out}/predictions", partition_by=("period",))
    tables.write_stage(evaluation.baseline_metrics(split), f"{out}/metrics")
    return tables.read_stage(spark, f"{out}/metrics", schemas.METRICS)


def features_per_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows per queue; lags and frames never cross queues."""
    keys = ("queue_id",)
    fine = series.series_15m(call_jobs.clean(spark, tables_dir), keys)
    stacked = series.period_series(fine, keys)
    return features.drop_incomplete_rows(features.build_features(stacked, keys))


def queue_series_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each queue's series is at every period, and whether a model can be fitted and tested on it."""
    keys = ("queue_id",)
    built = features.build_features(series.period_series(series.series_15m(call_jobs.clean(spark, tables_dir), keys), keys), keys)
    split, complete = evaluation.split_label(F.col("bucket")), features.complete_condition()
    parts = {f"{name}_rows": F.count_if(complete & (split == name)) for name in ("fit", "validation", "test")}
    counts = built.groupBy("queue_id", "period").agg(
        F.count_distinct(F.to_date("bucket")).alias("grid_dates"), F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("volume") == 0).alias("empty_slots"), F.count_if(F.col("aht").isNull()).alias("null_aht_slots"),
        F.count_if(complete).alias("complete_rows"), *(count.alias(name) for name, count in parts.items()))
    return counts.withColumn("can_model", F.least(*parts) > 0)


def baseline_metrics_per_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = evaluation.temporal_split(features_per_queue(spark, tables_dir))
    return evaluation.baseline_metrics(split, ("queue_id",)).select(
        "queue_id", "period", "target", "naive_mae", "seasonal_mae", "train_rows", "test_rows"
    )


def refresh_baseline_metrics(
    spark: SparkSession, tables_dir: str, periods=("1h",), run_time: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute baseline metrics for some periods and replace only those periods' saved rows.

    The saved table's other periods keep their rows, repeats included.  With
    no periods given, all four are recomputed and the result is the new rows only.
    """
    chosen = config.check_periods(periods)
    stamp = run_time or dt.datetime.now().replace(microsecond=0)
    split = split_features(spark, tables_dir).where(F.col("period").isin(*chosen))
    new = evaluation.baseline_metrics(split, periods=chosen).withColumn(
        "saved_at", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    old = None
    if periods and tables.table_exists(spark, tables_dir, tables.SAVED_METRICS):
        old = tables.read_table(spark, tables_dir, tables.SAVED_METRICS)
    merged = replace_periods(old, new, chosen if periods else ())
    out = out_dir or tables.stage_path(spark, "saved_metrics")
    tables.write_stage(merged, out)
    return spark.read.parquet(out).select(*[f.name for f in schemas.METRICS.fields], "saved_at")


# DuckDB statements of the feature jobs over a ``call_log`` view, used to check them.
def _lag_by_period(col: str, days: int) -> str:
    arms = " ".join(
        f"WHEN '{p.name}' THEN lag({col}, {days * p.periods_per_day}) OVER w" for p in config.PERIODS
    )
    return f"CAST(CASE period {arms} END AS DOUBLE)"


def _guarded(stat: str, col: str, n: int) -> str:
    return f"CASE WHEN count({col}) OVER f{n} = {n} THEN {stat}({col}) OVER f{n} END"


def _median(n: int) -> str:
    users = ", ".join(f"'{p.name}'" for p in config.PERIODS if n in p.median_widths)
    return (f"CASE WHEN period IN ({users}) AND count(aht) OVER f{n} = {n} "
            f"THEN quantile_cont(aht, 0.5) OVER f{n} END")


def _frame(n: int, key: str | None = None) -> str:
    part = f"{key}, period" if key else "period"
    return f"f{n} AS (PARTITION BY {part} ORDER BY bucket ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def _complete(p: config.Period) -> str:
    cols = ["volume", "aht", *features.period_feature_columns(p)]
    return f"(period = '{p.name}' AND " + " AND ".join(f"{c} IS NOT NULL" for c in cols) + ")"


def _features_cte(source: str, key: str | None = None, prefix: str = "") -> str:
    """CTEs ``{prefix}all_features``, ``{prefix}complete_features`` and ``{prefix}split_features``."""
    keep = f"{key}, " if key else ""
    part = f"{key}, period" if key else "period"
    return f"""
{prefix}all_features AS (
    SELECT {keep}period, bucket, volume, aht,
        CAST(year(bucket) AS INT) AS year, CAST(month(bucket) AS INT) AS month, CAST(hour(bucket) AS INT) AS hour,
        CAST(isodow(bucket) - 1 AS INT) AS day_of_week, CAST(isodow(bucket) >= 6 AS INT) AS is_weekend,
        sin(2 * pi() * hour(bucket) / 24) AS hour_sin, cos(2 * pi() * hour(bucket) / 24) AS hour_cos,
        sin(2 * pi() * (isodow(bucket) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(bucket) - 1) / 7) AS dow_cos,
        sin(2 * pi() * (month(bucket) - 1) / 12) AS month_sin, cos(2 * pi() * (month(bucket) - 1) / 12) AS month_cos,
        CAST(lag(volume, 1) OVER w AS DOUBLE) AS volume_lag1, CAST(lag(volume, 2) OVER w AS DOUBLE) AS volume_lag2,
        lag(aht, 1) OVER w AS aht_lag1, lag(aht, 2) OVER w AS aht_lag2,
        {_lag_by_period("volume", 1)} AS volume_lag_day, {_lag_by_period("aht", 1)} AS aht_lag_day,
        {_lag_by_period("volume", 7)} AS volume_lag_week, {_lag_by_period("aht", 7)} AS aht_lag_week,
        {_guarded("avg", "volume", 4)} AS volume_roll_mean_4,
        {_guarded("avg", "aht", 4)} AS aht_roll_mean_4,
        {_guarded("avg", "aht", 8)} AS aht_roll_mean_8,
        {_guarded("stddev_samp", "aht", 4)} AS aht_roll_std_4,
        {_guarded("stddev_samp", "volume", 4)} AS volume_roll_std_4,
        {", ".join(f"{_median(n)} AS aht_roll_median_{n}" for n in config.ALL_MEDIAN_WIDTHS)}
    FROM {source}
    WINDOW w AS (PARTITION BY {part} ORDER BY bucket), {", ".join(_frame(n, key) for n in (2, 4, 8, 16, 32))}
), {prefix}complete_features AS (
    SELECT * FROM {prefix}all_features WHERE {" OR ".join(_complete(p) for p in config.PERIODS)}
), {prefix}split_features AS (
    SELECT *, CASE WHEN bucket < TIMESTAMP '{config.DEFAULT_SPLIT.validation_start}' THEN 'fit'
                   WHEN bucket < TIMESTAMP '{config.DEFAULT_SPLIT.test_start}' THEN 'validation'
                   ELSE 'test' END AS split
    FROM {prefix}complete_features WHERE bucket < TIMESTAMP '{config.DEFAULT_SPLIT.test_end}'
)
"""


ALL_FEATURES_CTE = _features_cte("period_series")

_FEATURE_PREFIX = f"WITH {call_jobs.CLEAN_CALLS_CTE}, {series_jobs.SERIES_15M_CTE}, {ALL_FEATURES_CTE}"
_FEATURE_COLUMNS_SQL = ", ".join(features.FEATURE_COLUMNS)

BUILD_FEATURE_TABLES_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, volume, aht, {_FEATURE_COLUMNS_SQL} FROM complete_features"

LAG_FEATURES_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, {', '.join(features.LAG_COLUMNS)} FROM all_features"

ROLLING_STATS_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, {', '.join(features.ROLLING_COLUMNS)} FROM all_features"

ROLLING_AHT_MEDIANS_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, {', '.join(features.MEDIAN_COLUMNS)} FROM all_features"

CALENDAR_FEATURES_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, {', '.join(features.CALENDAR_COLUMNS)} FROM all_features"

CYCLIC_FEATURES_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, {', '.join(features.CYCLIC_COLUMNS)} FROM all_features"

TEMPORAL_SPLIT_SQL = f"{_FEATURE_PREFIX} SELECT period, bucket, split FROM split_features"

BASELINE_FORECASTS_SQL = f"""{_FEATURE_PREFIX}
SELECT period, bucket, CAST(volume AS DOUBLE) AS volume_true, volume_lag1 AS volume_pred_naive,
       volume_lag_week AS volume_pred_seasonal, aht AS aht_true, aht_lag1 AS aht_pred_naive,
       aht_lag_week AS aht_pred_seasonal
FROM split_features WHERE split = 'test'"""

STAGE_ROW_COUNTS_SQL = f"""{_FEATURE_PREFIX}
SELECT a.period, count(*) AS series_rows, count(c.bucket) AS complete_rows,
       count(c.bucket) FILTER (WHERE c.bucket < TIMESTAMP '{config.DEFAULT_SPLIT.validation_start}') AS fit_rows,
       count(c.bucket) FILTER (WHERE c.bucket >= TIMESTAMP '{config.DEFAULT_SPLIT.validation_start}'
                                 AND c.bucket < TIMESTAMP '{config.DEFAULT_SPLIT.test_start}') AS validation_rows,
       count(c.bucket) FILTER (WHERE c.bucket >= TIMESTAMP '{config.DEFAULT_SPLIT.test_start}'
                                 AND c.bucket < TIMESTAMP '{config.DEFAULT_SPLIT.test_end}') AS test_rows,
       count(c.bucket) FILTER (WHERE c.bucket < TIMESTAMP '{config.DEFAULT_SPLIT.test_start}') AS train_rows
FROM all_features a LEFT JOIN complete_features c ON a.period = c.period AND a.bucket = c.bucket
GROUP BY a.period"""

BACKTEST_BASELINES_SQL = f"""{_FEATURE_PREFIX}, pairs AS (
    SELECT * FROM (VALUES {", ".join(f"('{p}', '{t}')" for p in config.PERIOD_NAMES for t in config.TARGETS)})
        v(period, target)
), scored AS (
    SELECT period, split, 'volume' AS target, CAST(volume AS DOUBLE) AS actual,
           volume_lag1 AS naive, volume_lag_week AS seasonal FROM split_features
    UNION ALL
    SELECT period, split, 'AHT', aht, aht_lag1, aht_lag_week FROM split_features
)
SELECT p.period, p.target,
       avg(abs(actual - naive)) FILTER (WHERE split = 'test') AS naive_mae,
       avg(abs(actual - seasonal)) FILTER (WHERE split = 'test') AS seasonal_mae,
       CAST(NULL AS DOUBLE) AS gbt_mae,
       count(s.split) FILTER (WHERE split IN ('fit', 'validation')) AS train_rows,
       count(s.split) FILTER (WHERE split = 'test') AS test_rows
FROM pairs p LEFT JOIN scored s ON s.period = p.period AND s.target = p.target
GROUP BY p.period, p.target"""

_TRUE_WEEK = " ".join(f"WHEN '{p.name}' THEN lag({{col}}, {7 * p.true_rows_per_day}) OVER w" for p in config.PERIODS)

SEASONAL_BASELINE_TRUE_LAG_SQL = f"""{_FEATURE_PREFIX}, true_lags AS (
    SELECT period, bucket,
           CAST(CASE period {_TRUE_WEEK.format(col="volume")} END AS DOUBLE) AS volume_week,
           CASE period {_TRUE_WEEK.format(col="aht")} END AS aht_week
    FROM period_series WINDOW w AS (PARTITION BY period ORDER BY bucket)
), scored AS (
    SELECT s.period, 'volume' AS target, CAST(s.volume AS DOUBLE) AS actual, t.volume_week AS forecast
    FROM split_features s JOIN true_lags t ON s.period = t.period AND s.bucket = t.bucket WHERE s.split = 'test'
    UNION ALL
    SELECT s.period, 'AHT', s.aht, t.aht_week
    FROM split_features s JOIN true_lags t ON s.period = t.period AND s.bucket = t.bucket WHERE s.split = 'test'
), pairs AS (
    SELECT * FROM (VALUES {", ".join(f"('{p}', '{t}')" for p in config.PERIOD_NAMES for t in config.TARGETS)})
        v(period, target)
)
SELECT p.period, p.target, avg(abs(actual - forecast)) AS seasonal_mae, count(s.period) AS test_rows,
       count(s.period) FILTER (WHERE forecast IS NULL) AS skipped_rows
FROM pairs p LEFT JOIN scored s ON s.period = p.period AND s.target = p.target
GROUP BY p.period, p.target"""

_QUEUE_PREFIX = (f"WITH {call_jobs.CLEAN_CALLS_CTE}, {series_jobs.keyed_series_cte('queue_id', 'clean_calls')}, "
                 f"{_features_cte('keyed_periods', 'queue_id', 'queue_')}")

FEATURES_PER_QUEUE_SQL = f"""{_QUEUE_PREFIX}
SELECT queue_id, period, bucket, volume, aht, {_FEATURE_COLUMNS_SQL} FROM queue_complete_features"""

BASELINE_METRICS_PER_QUEUE_SQL = f"""{_QUEUE_PREFIX}, scored AS (
    SELECT queue_id, period, split, 'volume' AS target, CAST(volume AS DOUBLE) AS actual,
           volume_lag1 AS naive, volume_lag_week AS seasonal FROM queue_split_features
    UNION ALL
    SELECT queue_id, period, split, 'AHT', aht, aht_lag1, aht_lag_week FROM queue_split_features
)
SELECT queue_id, period, target,
       avg(abs(actual - naive)) FILTER (WHERE split = 'test') AS naive_mae,
       avg(abs(actual - seasonal)) FILTER (WHERE split = 'test') AS seasonal_mae,
       count(*) FILTER (WHERE split IN ('fit', 'validation')) AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM scored GROUP BY queue_id, period, target HAVING count(*) FILTER (WHERE split = 'test') > 0"""


def _zscore(c: str) -> str:
    learn = "FILTER (WHERE split IN ('fit', 'validation'))"
    mean = f"avg(CAST({c} AS DOUBLE)) {learn} OVER (PARTITION BY period)"
    std = f"stddev_pop(CAST({c} AS DOUBLE)) {learn} OVER (PARTITION BY period)"
    n = f"CAST(count(*) {learn} OVER (PARTITION BY period) AS DOUBLE)"
    eps = repr(evaluation.EPSILON)
    constant = f"{std} * {std} <= {n} * {eps} * {std} * {std} + pow({n} * abs({mean}) * {eps}, 2)"
    return f"CASE WHEN {constant} THEN {c} - {mean} ELSE ({c} - {mean}) / {std} END AS {c}"


STANDARDIZE_FEATURES_SQL = f"""{_FEATURE_PREFIX}
SELECT period, bucket, volume, aht, split, {", ".join(_zscore(c) for c in features.FEATURE_COLUMNS)}
FROM split_features"""
