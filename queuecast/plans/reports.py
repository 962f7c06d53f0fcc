"""Dashboard tables from saved results, and the job that writes them all."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config
from queuecast.operators import evaluation, reports
from queuecast.sources import tables

log = logging.getLogger("queuecast")


def saved_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SAVED_METRICS)


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_version(saved_metrics(spark, tables_dir))


def saved_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SAVED_PREDICTIONS)


def round_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.round_metrics(saved_metrics(spark, tables_dir)).select(
        "period", "target", *reports.MAE_COLUMNS, "train_rows", "test_rows", "saved_at"
    )


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_model(latest_metrics(spark, tables_dir))


def select_period_results(spark: SparkSession, tables_dir: str, periods=("1h",), target=None) -> DataFrame:
    return reports.select_period_results(saved_metrics(spark, tables_dir), periods, target).select(
        "period", "target", *reports.MAE_COLUMNS, "train_rows", "test_rows", "saved_at"
    )


def metrics_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.metrics_overview(latest_metrics(spark, tables_dir))


def metrics_long(spark: SparkSession, tables_dir: str, period: str = "15m") -> DataFrame:
    return reports.metrics_long(latest_metrics(spark, tables_dir), period)


def mae_comparison(spark: SparkSession, tables_dir: str, target: str = "volume") -> DataFrame:
    return reports.mae_comparison(latest_metrics(spark, tables_dir), target)


def actual_vs_forecast(spark: SparkSession, tables_dir: str, period: str = "15m", target: str = "volume") -> DataFrame:
    return reports.actual_vs_forecast(saved_predictions(spark, tables_dir), period, target)


def forecast_scatter(spark: SparkSession, tables_dir: str, period: str = "15m", target: str = "volume") -> DataFrame:
    return reports.forecast_scatter(saved_predictions(spark, tables_dir), period, target)


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_errors(saved_predictions(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every dashboard table from saved results and return the best models.

    Stops with a clear error, writing nothing, when saved metrics are missing.
    Periods without saved predictions get a warning and no forecast tables.
    Per-period tables are written once, partitioned by period (and target).
    """
    if not tables.table_exists(spark, tables_dir, tables.SAVED_METRICS) or latest_metrics(spark, tables_dir).isEmpty():
        raise FileNotFoundError(f"no saved metrics in {tables_dir}; run a backtest first")
    out = out_dir or tables.stage_path(spark, "dashboard")
    latest = latest_metrics(spark, tables_dir).cache()
    tables.write_stage(reports.metrics_overview(latest), f"{out}/overview")
    tables.write_stage(reports.mae_comparison(latest, None), f"{out}/mae_comparison", partition_by=("target",))
    tables.write_stage(reports.metrics_long(latest, None), f"{out}/metrics_long", partition_by=("period",))

    metric_periods = {r["period"] for r in latest.select("period").distinct().collect()}
    if tables.table_exists(spark, tables_dir, tables.SAVED_PREDICTIONS):
        preds = saved_predictions(spark, tables_dir)
        pred_periods = {r["period"] for r in preds.select("period").distinct().collect()}
    else:
        preds, pred_periods = None, set()
    for p in sorted(metric_periods - pred_periods):
        log.warning("period %s has saved metrics but no saved predictions; no forecast tables", p)
    if preds is not None:
        lines, points = [], []
        for target in config.TARGETS:
            lines.append(reports.actual_vs_forecast(preds, None, target).withColumn("target", F.lit(target)))
            points.append(reports.forecast_scatter(preds, None, target).withColumn("target", F.lit(target)))
        line_df, point_df = lines[0].unionByName(lines[1]), points[0].unionByName(points[1])
        tables.write_stage(line_df, f"{out}/actual_vs_forecast", partition_by=("period", "target"))
        tables.write_stage(point_df, f"{out}/forecast_scatter", partition_by=("period", "target"))
    best = reports.best_model(latest)
    tables.write_stage(best, f"{out}/best_model")
    latest.unpersist()
    return spark.read.parquet(f"{out}/best_model")


# DuckDB statements of the report jobs over views of the saved tables, used to check them.
def _round(col: str) -> str:
    return f"round_even({col} * 100, 0) / 100"


_LATEST_CTE = """latest AS (
    SELECT * FROM saved_metrics
    QUALIFY row_number() OVER (PARTITION BY period, target ORDER BY saved_at DESC) = 1
)"""

_LONG_CTE = f"""{_LATEST_CTE}, long AS (
    SELECT period, target, 'naive' AS model, 0 AS rank, {_round("naive_mae")} AS mae FROM latest
    UNION ALL SELECT period, target, 'seasonal', 1, {_round("seasonal_mae")} FROM latest
    UNION ALL SELECT period, target, 'gbt', 2, {_round("gbt_mae")} FROM latest
)"""

_LABEL = "CASE model " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.MODEL_LABELS.items()) + " END"
_UNIT = f"CASE target WHEN 'volume' THEN '{config.UNITS['volume']}' WHEN 'AHT' THEN '{config.UNITS['AHT']}' END"

ROUND_METRICS_SQL = f"""SELECT period, target, {_round("naive_mae")} AS naive_mae, {_round("seasonal_mae")} AS seasonal_mae,
       {_round("gbt_mae")} AS gbt_mae, train_rows, test_rows, saved_at FROM saved_metrics"""

SELECT_PERIOD_RESULTS_SQL = "SELECT * FROM saved_metrics WHERE period IN ('1h')"

METRICS_OVERVIEW_SQL = f"""WITH {_LATEST_CTE}
SELECT period, upper(target) AS target, {_round("naive_mae")} AS naive_mae, {_round("seasonal_mae")} AS seasonal_mae,
       {_round("gbt_mae")} AS gbt_mae, train_rows, test_rows FROM latest"""

BEST_MODEL_SQL = f"""WITH {_LONG_CTE}
SELECT period, target, CASE WHEN target = 'AHT' THEN 'AHT' ELSE 'Volume' END AS target_label,
       first({_LABEL} ORDER BY mae, rank) AS best_model, min(mae) AS mae
FROM long WHERE mae IS NOT NULL GROUP BY period, target"""

METRICS_LONG_SQL = f"""WITH {_LONG_CTE}
SELECT CASE WHEN target = 'AHT' THEN 'AHT' ELSE 'Volume' END AS target_label, {_LABEL} AS model, mae, {_UNIT} AS unit
FROM long WHERE period = '15m'"""

MAE_COMPARISON_SQL = f"""WITH {_LATEST_CTE}
SELECT period, {_round("naive_mae")} AS naive_mae, {_round("seasonal_mae")} AS seasonal_mae,
       {_round("gbt_mae")} AS gbt_mae, {_UNIT} AS unit FROM latest WHERE target = 'volume'"""

ACTUAL_VS_FORECAST_SQL = f"""
SELECT bucket, '{config.LINE_ACTUAL}' AS line, volume_true AS value FROM saved_predictions WHERE period = '15m'
UNION ALL SELECT bucket, '{config.MODEL_LABELS["naive"]}', volume_pred_naive FROM saved_predictions WHERE period = '15m'
UNION ALL SELECT bucket, '{config.MODEL_LABELS["seasonal"]}', volume_pred_seasonal FROM saved_predictions WHERE period = '15m'
UNION ALL SELECT bucket, '{config.MODEL_LABELS["gbt"]}', volume_pred_gbt FROM saved_predictions WHERE period = '15m'"""

FORECAST_SCATTER_SQL = f"""WITH pairs AS (
    SELECT '{config.MODEL_LABELS["naive"]}' AS model, bucket, volume_true AS actual, volume_pred_naive AS forecast
    FROM saved_predictions WHERE period = '15m'
    UNION ALL SELECT '{config.MODEL_LABELS["seasonal"]}', bucket, volume_true, volume_pred_seasonal
    FROM saved_predictions WHERE period = '15m'
    UNION ALL SELECT '{config.MODEL_LABELS["gbt"]}', bucket, volume_true, volume_pred_gbt
    FROM saved_predictions WHERE period = '15m'
)
SELECT model, bucket, actual, forecast,
       least(min(actual) OVER m, min(forecast) OVER m) AS lo,
       greatest(max(actual) OVER m, max(forecast) OVER m) AS hi
FROM pairs WINDOW m AS (PARTITION BY model)"""

PREDICTION_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT period, '{target}' AS target, '{model}' AS model, avg(abs({prefix}_true - {prefix}_pred_{model})) AS mae, "
    f"count(*) AS rows FROM saved_predictions GROUP BY period"
    for target, prefix in (("volume", "volume"), ("AHT", "aht")) for model in config.MODEL_ORDER
)
