"""Jobs that build business-hours series from raw call records.

The global series ignores queues; the per-queue and per-site variants run
the same operators with a series key, which is what spreads the work over
a cluster.  The 15-minute series feeds every coarser grain, so jobs build
it once and roll it up.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from queuecast import config
from queuecast.operators import series
from queuecast.plans.calls import CLEAN_CALLS_CTE, clean
from queuecast.sources import schemas, tables

log = logging.getLogger("queuecast")


def series_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_15m(clean(spark, tables_dir))


def interval_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.interval_measures(clean(spark, tables_dir))


def business_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.business_grid(clean(spark, tables_dir))


def rollup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rollup_series(series_15m(spark, tables_dir))


def period_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute series stacked with its 1h, 4h and 8h roll-ups (lazy)."""
    return series.period_series(series_15m(spark, tables_dir))


def slots_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.slots_per_day(series_15m(spark, tables_dir))


def series_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_preview(period_series(spark, tables_dir))


def check_complete_days(series_15m: DataFrame) -> None:
    """Raise when some date of the filled 15-minute series lacks slots."""
    counts = series.slots_per_day(series_15m).collect()
    bad = [r.asDict() for r in counts if r["slots"] != config.SLOTS_PER_DAY]
    if bad:
        raise RuntimeError(f"filled series has dates without {config.SLOTS_PER_DAY} slots: {bad}")


def build_period_series(spark: SparkSession, tables_dir: str, calls: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Build, check and write the series at every grain; returns the written table.

    The 15-minute series is written first and read back, so its three
    roll-ups and the completeness check reuse it instead of the calls.
    """
    calls = calls if calls is not None else clean(spark, tables_dir)
    out = out_dir or tables.stage_path(spark, "series")
    fine = tables.materialize(spark, series.series_15m(calls), f"{out}/_15m")
    check_complete_days(fine)
    stacked = series.period_series(fine)
    tables.write_stage(stacked, f"{out}/series", partition_by=("period",))
    result = tables.read_stage(spark, f"{out}/series", schemas.SERIES)
    for row in series.series_preview(result).collect():
        log.info("series preview: %s", row.asDict())
    return result


def series_15m_per_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_15m(clean(spark, tables_dir), ("queue_id",))


def series_per_queue_and_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each queue's series at 1h, 4h and 8h, written as a table that per-queue reports start from."""
    coarse = series.period_series(series_15m_per_queue(spark, tables_dir), ("queue_id",)).where("period <> '15m'")
    out = out_dir or tables.stage_path(spark, "series_per_queue_and_period")
    return tables.materialize(spark, coarse.select("queue_id", "period", "bucket", "volume", "aht"), out)


def series_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series per site and period; each call is placed at its queue's site."""
    calls = clean(spark, tables_dir)
    queues = tables.read_table(spark, tables_dir, tables.QUEUES)
    fine = series.series_from_measures(series.site_measures(calls, queues), ("site_code",))
    return series.period_series(fine, ("site_code",)).select("site_code", "period", "bucket", "volume", "aht")


def series_from_calls(calls: DataFrame) -> DataFrame:
    """Hourly business-hours series from any table of calls with the clean-call columns."""
    fine = series.series_15m(calls)
    return series.rollup_series(fine, (config.PERIOD_BY_NAME["1h"],)).select("bucket", "volume", "aht")


def hourly_series(calls: DataFrame) -> DataFrame:
    """Hourly volume and handle time of clean calls, quiet hours included (8 rows per grid date)."""
    return series_from_calls(calls).orderBy("bucket")


# DuckDB statements of the series over a ``call_log`` view, used to check the jobs.
SERIES_15M_CTE = rf"""
open_calls AS (
    SELECT *, date_trunc('day', time_stamp)
              + INTERVAL 1 MINUTE * (15 * CAST(floor((hour(time_stamp) * 60 + minute(time_stamp)) / 15) AS BIGINT)) AS b
    FROM clean_calls
    WHERE hour(time_stamp) * 60 + minute(time_stamp) >= 540 AND hour(time_stamp) * 60 + minute(time_stamp) < 1020
), measures AS (
    SELECT b, count(*) AS volume, avg(talk_time) FILTER (WHERE answered = 'Y' AND talk_time > 0) AS aht
    FROM open_calls GROUP BY b
), grid AS (
    SELECT b FROM (
        SELECT unnest(generate_series(min(date_trunc('day', b)) + INTERVAL 540 MINUTE,
                                      max(date_trunc('day', b)) + INTERVAL 1005 MINUTE,
                                      INTERVAL 15 MINUTE)) AS b
        FROM measures
    ) WHERE hour(b) * 60 + minute(b) BETWEEN 540 AND 1005
), series_15m AS (
    SELECT g.b AS bucket, coalesce(m.volume, 0) AS volume, m.aht FROM grid g LEFT JOIN measures m ON g.b = m.b
), rolled AS (
    {" UNION ALL ".join(
        f"SELECT '{p.name}' AS period, date_trunc('day', bucket) + INTERVAL 1 MINUTE * "
        f"({p.minutes} * CAST(floor((hour(bucket) * 60 + minute(bucket)) / {p.minutes}) AS BIGINT)) AS bucket, "
        f"volume, aht FROM series_15m"
        for p in config.COARSE_PERIODS)}
), period_series AS (
    SELECT '15m' AS period, bucket, volume, aht FROM series_15m
    UNION ALL
    SELECT period, bucket, sum(volume) AS volume,
           sum(aht * volume) FILTER (WHERE aht IS NOT NULL AND volume > 0)
             / sum(volume) FILTER (WHERE aht IS NOT NULL AND volume > 0) AS aht
    FROM rolled GROUP BY period, bucket
)
"""

SERIES_15M_SQL = f"WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE} SELECT bucket, volume, aht FROM series_15m"

PERIOD_SERIES_SQL = f"WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE} SELECT period, bucket, volume, aht FROM period_series"

ROLLUP_SERIES_SQL = f"""WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE}
SELECT period, bucket, volume, aht FROM period_series WHERE period <> '15m'"""

INTERVAL_MEASURES_SQL = f"WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE} SELECT b AS bucket, volume, aht FROM measures"


def keyed_series_cte(key: str, calls: str) -> str:
    """DuckDB CTEs of the gap-free 15-minute series and its roll-ups per ``key`` of ``calls``."""
    coarse = " UNION ALL ".join(
        f"SELECT {key}, '{p.name}' AS period, date_trunc('day', bucket) + INTERVAL 1 MINUTE * "
        f"({p.minutes} * CAST(floor((hour(bucket) * 60 + minute(bucket)) / {p.minutes}) AS BIGINT)) AS bucket, "
        f"volume, aht FROM keyed_15m"
        for p in config.COARSE_PERIODS
    )
    return f"""
keyed_open AS (
    SELECT {key}, talk_time, answered, date_trunc('day', time_stamp)
              + INTERVAL 1 MINUTE * (15 * CAST(floor((hour(time_stamp) * 60 + minute(time_stamp)) / 15) AS BIGINT)) AS b
    FROM {calls}
    WHERE hour(time_stamp) * 60 + minute(time_stamp) >= 540 AND hour(time_stamp) * 60 + minute(time_stamp) < 1020
), keyed_measures AS (
    SELECT {key}, b, count(*) AS volume, avg(talk_time) FILTER (WHERE answered = 'Y' AND talk_time > 0) AS aht
    FROM keyed_open GROUP BY {key}, b
), keyed_grid AS (
    SELECT {key}, b FROM (
        SELECT {key}, unnest(generate_series(min(date_trunc('day', b)) + INTERVAL 540 MINUTE,
                                             max(date_trunc('day', b)) + INTERVAL 1005 MINUTE,
                                             INTERVAL 15 MINUTE)) AS b
        FROM keyed_measures GROUP BY {key}
    ) WHERE hour(b) * 60 + minute(b) BETWEEN 540 AND 1005
), keyed_15m AS (
    SELECT g.{key}, g.b AS bucket, coalesce(m.volume, 0) AS volume, m.aht
    FROM keyed_grid g LEFT JOIN keyed_measures m ON g.{key} IS NOT DISTINCT FROM m.{key} AND g.b = m.b
), keyed_rolled AS (
    {coarse}
), keyed_periods AS (
    SELECT {key}, '15m' AS period, bucket, volume, aht FROM keyed_15m
    UNION ALL
    SELECT {key}, period, bucket, sum(volume) AS volume,
           sum(aht * volume) FILTER (WHERE aht IS NOT NULL AND volume > 0)
             / sum(volume) FILTER (WHERE aht IS NOT NULL AND volume > 0) AS aht
    FROM keyed_rolled GROUP BY {key}, period, bucket
)
"""


SERIES_15M_PER_QUEUE_SQL = f"""WITH {CLEAN_CALLS_CTE}, {keyed_series_cte("queue_id", "clean_calls")}
SELECT queue_id, bucket, volume, aht FROM keyed_15m"""

SERIES_PER_SITE_SQL = f"""WITH {CLEAN_CALLS_CTE}, site_calls AS (
    SELECT c.*, trim(q.site_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS site_code
    FROM clean_calls c LEFT JOIN queues q ON c.queue_id = q.queue_id
), {keyed_series_cte("site_code", "site_calls")}
SELECT site_code, period, bucket, volume, aht FROM keyed_periods"""

INTERVAL_MEASURES_PER_QUEUE_SQL = f"""WITH {CLEAN_CALLS_CTE}, {keyed_series_cte("queue_id", "clean_calls")}
SELECT queue_id, b AS bucket, volume, aht FROM keyed_measures"""

BUSINESS_GRID_SQL = f"""WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE}
SELECT b AS bucket, CAST(b AS DATE) AS slot_date FROM grid"""

SLOTS_PER_DAY_SQL = f"""WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE}
SELECT slots, count(*) AS dates FROM (SELECT CAST(bucket AS DATE) AS d, count(*) AS slots FROM series_15m GROUP BY d)
GROUP BY slots"""

SERIES_PREVIEW_SQL = f"""WITH {CLEAN_CALLS_CTE}, {SERIES_15M_CTE}
SELECT period, CAST(rank AS INT) AS rank, bucket, volume, aht FROM (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY bucket) AS rank FROM period_series
) WHERE rank <= 3"""
