"""Week-ahead forecasts and planning tables of queues, against their definitions."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast.operators import ahead, queues, series
from queuecast.plans import ahead as ahead_jobs
from queuecast.plans import queues as queue_jobs
from queuecast.plans.calls import clean
from tests.test_oracles import normalized

MONDAY = dt.datetime(2023, 5, 1)


@pytest.fixture()
def few_trees(monkeypatch):
    monkeypatch.setitem(ahead.TREES, "n_estimators", 3)


def week_of_slots(week):
    """Made-up quarter hours that repeat every week: volume and handle time vary by day and time; some have no calls."""
    for day in range(7):
        for slot in range(32):
            n = (day * 37 + slot * slot * 11) % 23
            yield MONDAY + dt.timedelta(days=7 * week + day, minutes=540 + 15 * slot), n, float(60 + 13 * n + slot) if n else None


def test_repeated_weeks_are_forecast(spark, scratch, few_trees):
    rows = [x for week in range(8) for x in week_of_slots(week)]
    history = series.period_series(spark.createDataFrame(rows, "bucket timestamp_ntz, volume long, aht double"))
    made = ahead_jobs.forecast_from(spark, history, MONDAY.date() + dt.timedelta(days=56), scratch).toPandas()
    assert made.groupby("period").size().to_dict() == {"15m": 224, "1h": 56, "4h": 21, "8h": 14}
    assert made[["volume_pred_gbt", "aht_pred_gbt"]].notna().all(axis=None)
    coming = series.period_series(spark.createDataFrame(list(week_of_slots(8)), "bucket timestamp_ntz, volume long, aht double")).toPandas()
    means = history.groupBy("period").agg(F.avg("volume").alias("volume_mean"), F.avg("aht").alias("aht_mean")).toPandas()
    both = made.merge(coming, on=["period", "bucket"]).merge(means, on="period")
    for value in ("volume", "aht"):
        missed = (both[value] - both[f"{value}_pred_gbt"]).abs().groupby(both.period).mean()
        assert (missed <= (both[value] - both[f"{value}_mean"]).abs().groupby(both.period).mean() / 10).all()
        assert both[f"{value}_pred_seasonal"].fillna(-1).eq(both[value].fillna(-1)).all()


def test_stopped_run_resumes_and_empty_series_fails(spark, scratch, few_trees, monkeypatch):
    history = series.period_series(spark.createDataFrame([x for w in range(2) for x in week_of_slots(w)], "bucket timestamp_ntz, volume long, aht double"))
    origin = MONDAY.date() + dt.timedelta(days=14)
    first = ahead_jobs.forecast_from(spark, history, origin, scratch).toPandas()
    monkeypatch.setattr(ahead, "fit_ahead", None)
    again = ahead_jobs.forecast_from(spark, history, origin, scratch).toPandas()
    key = ["period", "bucket"]
    pd.testing.assert_frame_equal(first.sort_values(key, ignore_index=True), again.sort_values(key, ignore_index=True))
    monkeypatch.undo()
    with pytest.raises(ValueError, match="to learn from"):
        ahead_jobs.forecast_from(spark, history.withColumn("aht", F.lit(None).cast("double")), origin, f"{scratch}/none")


def test_later_calls_change_no_forecast(spark, sf0001, scratch, few_trees):
    calls = spark.read.parquet(f"{sf0001}/call_log.parquet")
    late = F.col("time_stamp").rlike(r"^\s*0?7/(1[7-9]|2[0-9])/")
    changed = calls.where(~late).unionByName(calls.where(late).limit(40).withColumn("talk_time", F.lit("99")))
    changed.write.parquet(f"{scratch}/call_log.parquet")
    errors = []
    for folder, out in ((sf0001, f"{scratch}/a"), (scratch, f"{scratch}/b")):
        rows = ahead_jobs.backtest_ahead(spark, folder, out_dir=out).toPandas()
        assert len(rows) == 8
        errors.append(rows.sort_values(["period", "target"], ignore_index=True))
    made = [spark.read.parquet(f"{scratch}/{x}/forecasts").toPandas().sort_values(["period", "bucket"], ignore_index=True) for x in "ab"]
    pd.testing.assert_frame_equal(*made)
    assert not errors[0].equals(errors[1])
    scored = spark.read.parquet(f"{scratch}/a/scored").toPandas().query("period == '1h'").dropna(subset=["volume_true", "volume_pred_seasonal"])
    want = (scored.volume_true - scored.volume_pred_gbt).abs().mean()
    assert errors[0].query("period == '1h' and target == 'volume'").gbt_mae.item() == pytest.approx(want)


def test_lags_are_those_of_a_series_built_at_the_time(spark, odd):
    calls = clean(spark, odd)
    rows = queues.features_as_known(queues.measures_by_arrival(calls)).toPandas()
    assert not rows.duplicated(["queue_id", "period", "bucket"]).any()
    now = series.period_series(series.series_15m(calls, queues.QUEUE), queues.QUEUE).toPandas()
    key = ["queue_id", "period", "bucket"]
    both = now.merge(rows, on=key, how="outer", suffixes=("", "_row"))
    assert len(both) == len(now) == len(rows)
    assert both.volume.equals(both.volume_row) and (both.aht - both.aht_row).abs().max() < 1e-9
    for origin in (dt.datetime(2023, 5, 8), dt.datetime(2023, 7, 3)):
        then = calls.where(F.col("loaded_at") < F.lit(str(origin)).cast("timestamp_ntz"))
        past = series.period_series(series.series_15m(then, queues.QUEUE), queues.QUEUE).toPandas()
        asked = rows[rows.origin == origin]
        assert len(asked)
        for k in ahead.WEEKS:
            found = asked.assign(bucket=asked.bucket - pd.Timedelta(days=7 * k)).merge(past, on=key, how="left", suffixes=("_row", ""))
            for value in ("volume", "aht"):
                want, got = found[value].astype(float), found[f"{value}_lag_{k}w"]
                assert want.isna().equals(got.isna()) and (want - got).abs().fillna(0).max() < 1e-6


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(queue_jobs.unusual_days, queue_jobs.UNUSUAL_DAYS_SQL), (queue_jobs.score_saved_forecasts, queue_jobs.SCORE_SAVED_FORECASTS_SQL)])
def test_queue_jobs_match_duckdb(spark, data_root, tables, job, sql):
    con = duckdb.connect()
    for table in ("call_log", "saved_queue_forecasts"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{tables}/{table}.parquet')")
    want, got = con.execute(sql).df(), job(spark, f"{data_root}/{tables}").toPandas()
    assert len(want)
    pd.testing.assert_frame_equal(normalized(got), normalized(want), check_dtype=False)


def plain_service_level(agents, load, patience):
    blocked = 1.0
    for k in range(1, agents + 1):
        blocked = load * blocked / (k + load * blocked)
    return 1 - agents * blocked / (agents - load * (1 - blocked)) * math.exp(-(agents - load) * patience)


def test_staffing():
    for calls, seconds in [(1, 30.0), (3, 290.0), (40, 611.0), (900, 300.0), (30_000, 450.0), (2, 0.5), (5, 90_000.0)]:
        load = calls * seconds / 900
        want = next(n for n in range(math.floor(load) + 1, 10**6) if plain_service_level(n, load, 20 / seconds) >= 0.8)
        assert queues.fewest_agents(calls, seconds, 900, 20, 0.8) == want
    assert 0 < queues.fewest_agents(10**10, 300.0, 900, 20, 0.8) - 10**10 / 3 < 10**6


def test_agents_of_a_week(spark):
    day = dt.datetime(2023, 7, 10)
    rows = [(None, day + dt.timedelta(days=7, minutes=540), 4, 300.0), (None, day + dt.timedelta(days=8, minutes=540), 3, None),
            (None, day + dt.timedelta(minutes=540), 5, 200.0), (None, day + dt.timedelta(minutes=555), 15, 400.0), (1, day - dt.timedelta(days=30), 2, 50.0)]
    fine = spark.createDataFrame(rows, "queue_id long, bucket timestamp_ntz, volume long, aht double")
    found = queues.agents_needed(fine, dt.date(2023, 7, 24))
    assert found.count() == 2 * 224
    rows = {(r["queue_id"], r["bucket"]): tuple(r)[2:] for r in found.collect()}
    assert rows[None, day + dt.timedelta(days=14, minutes=540)] == (4, 300.0, queues.fewest_agents(4, 300.0, 900, 20, 0.8))
    assert rows[None, day + dt.timedelta(days=15, minutes=540)][:2] == (3, 350.0)
    assert rows[1, day + dt.timedelta(days=14, minutes=540)] == (0, None, 0)
