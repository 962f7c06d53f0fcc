"""Jobs that plan and check the workload of single queues."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators import queues, series
from queuecast.operators.reports import latest_version
from queuecast.plans.calls import CLEAN_CALLS_CTE, clean
from queuecast.plans.series import keyed_series_cte, series_15m_per_queue
from queuecast.sources import tables


def features_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for week-ahead forecasts of every queue, with past values as they were known at the time."""
    path = tables.stage_path(spark, "features_as_known", tables.run_id())
    return queues.features_as_known(tables.materialize(spark, queues.measures_by_arrival(clean(spark, tables_dir)), path))


def score_saved_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model to trust, and how many days ahead: saved forecasts against the calls that came in since."""
    saved = latest_version(tables.read_table(spark, tables_dir, tables.SAVED_QUEUE_FORECASTS), ("queue_id", "period", "origin", "bucket"))
    return queues.score_forecasts(saved, series.period_series(series_15m_per_queue(spark, tables_dir), queues.QUEUE))


def agents_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents that each queue needs in every quarter hour of the week after the data, for 80% of calls answered in 20 seconds."""
    fine = tables.materialize(spark, series_15m_per_queue(spark, tables_dir), tables.stage_path(spark, "agents_needed", tables.run_id()))
    last = fine.agg(F.to_date(F.max("bucket"))).first()[0]
    return queues.agents_needed(fine, (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with far fewer or more calls than usual, such as holidays or missing deliveries."""
    return queues.unusual_days(series_15m_per_queue(spark, tables_dir))


# DuckDB statements of the same results, used to check the jobs.
UNUSUAL_DAYS_SQL = f"""WITH {CLEAN_CALLS_CTE}, {keyed_series_cte("queue_id", "clean_calls")}, days AS (
    SELECT queue_id, CAST(bucket AS DATE) AS call_date, CAST(sum(volume) AS BIGINT) AS calls FROM keyed_15m GROUP BY ALL
), compared AS (
    SELECT d.queue_id, d.call_date, d.calls, median(o.calls) AS usual_calls
    FROM days d JOIN days o ON d.queue_id IS NOT DISTINCT FROM o.queue_id AND abs(d.call_date - o.call_date) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT * FROM compared WHERE calls < usual_calls / 2 OR calls > 2 * usual_calls"""

SCORE_SAVED_FORECASTS_SQL = f"""WITH {CLEAN_CALLS_CTE}, {keyed_series_cte("queue_id", "clean_calls")}, latest AS (
    SELECT * FROM saved_queue_forecasts
    QUALIFY row_number() OVER (PARTITION BY queue_id, period, origin, bucket ORDER BY saved_at DESC) = 1
), joined AS (
    SELECT l.*, k.volume, k.aht FROM latest l LEFT JOIN keyed_periods k USING (queue_id, period, bucket)
), targets AS (
    SELECT queue_id, period, CAST(date_diff('day', origin, bucket) AS INT) AS days_ahead, 'volume' AS target,
           volume AS actual, volume_pred_gbt AS gbt, volume_pred_seasonal AS seasonal FROM joined
    UNION ALL
    SELECT queue_id, period, CAST(date_diff('day', origin, bucket) AS INT), 'AHT', aht, aht_pred_gbt, aht_pred_seasonal FROM joined
), marked AS (
    SELECT *, coalesce(NOT isnan(actual) AND NOT isnan(gbt) AND NOT isnan(seasonal), false) AS ok FROM targets
)
SELECT queue_id, period, days_ahead, target, count(*) AS forecasts, count(*) FILTER (WHERE ok) AS scored,
       avg(abs(actual - gbt)) FILTER (WHERE ok) AS gbt_mae, avg(abs(actual - seasonal)) FILTER (WHERE ok) AS seasonal_mae
FROM marked GROUP BY ALL"""
