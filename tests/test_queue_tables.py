"""Per-queue tables and the latest record of each call, against plain Python over the same rows."""

import duckdb

from queuecast.operators.reports import latest_version
from queuecast.plans import calls, features, series


def test_series_per_queue_and_period_adds_up(spark, sf001):
    fine = series.series_15m_per_queue(spark, sf001).groupBy("queue_id").sum("volume").collect()
    coarse = series.series_per_queue_and_period(spark, sf001)
    sums = {(r[0], r[1]): r[2] for r in coarse.groupBy("queue_id", "period").sum("volume").collect()}
    assert sums == {(q, p): v for q, v in fine for p in ("1h", "4h", "8h")}


def test_queue_quality_counts_match_the_feature_rows(spark, sf001):
    rows = {(r["queue_id"], r["period"]): r for r in features.queue_series_quality(spark, sf001).collect()}
    complete = {(r[0], r[1]): r[2] for r in features.features_per_queue(spark, sf001).groupBy("queue_id", "period").count().collect()}
    assert {k: r["complete_rows"] for k, r in rows.items() if r["complete_rows"]} == complete
    slots = {"15m": 32, "1h": 8, "4h": 3, "8h": 2}
    assert len(rows) % 4 == 0 and all(r["slots"] == r["grid_dates"] * slots[p] for (_, p), r in rows.items())
    assert all(r["can_model"] == (min(r["fit_rows"], r["validation_rows"], r["test_rows"]) > 0) for r in rows.values())


def test_latest_call_records_keep_each_call_once(spark, odd):
    got = calls.latest_call_records(spark, odd)
    want = duckdb.sql(f"SELECT call_id, max(loaded_at) FROM '{odd}/call_log.parquet' GROUP BY 1").fetchall()
    assert {(r["call_id"], r["loaded_at"]) for r in got.collect()} == set(want)
    assert got.count() == len(want) and got.columns == calls.raw_calls(spark, odd).columns


def test_more_rows_are_dealt_to_more_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 400 as call_id", "id as loaded_at", "string(id) as note")
    got = latest_version(rows, ("call_id",), "loaded_at", rows_per_task=50)
    assert got.rdd.getNumPartitions() == 21
    assert {tuple(r) for r in got.collect()} == {(i % 400, i, str(i)) for i in range(600, 1000)}
