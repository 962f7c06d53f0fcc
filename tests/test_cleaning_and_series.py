"""Hand-worked dirty calls: cleaning counts, the 15-minute series and its roll-ups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuecast.operators import cleaning, series

# Invented call records (names and numbers are made up for the test).
RAW = [
    ("0", "a", "a", "555-0100", "7/17/23 8:59 AM", "3", "Y"),
    ("1", "b", "b", "555-0101", "7/17/23 9:00 AM", "2", "Y"),
    ("2", "c", "c", "555-0102", "07/17/23 09:14 AM", "4", "Y"),
    ("3", "d", "d", "555-0103", "7/17/23 9:14 AM", "0", "N"),
    ("4", "e", "e", "555-0104", "7/17/23 9:15 AM", "5", "Y"),
    ("5", "f", "f", "555-0105", "7/17/23 9:30 AM", "0", "Y"),
    ("6", "g", "g", "555-0106", "7/17/23 4:59 PM", "1.5", "Y"),
    ("7", "h", "h", "555-0107", "7/17/23 5:00 PM", "6", "Y"),
    ("8", "i", "i", "555-0108", "7/19/23 12:00 PM", "7", "N"),
    ("9", "j", "j", "555-0109", "not a date", "3", "Y"),
    ("10", "k", "k", "555-0110", "7/17/23 10:00 AM", "abc", "Y"),
    ("11", "l", "l", "555-0111", "7/17/23 10:00 AM", "NaN", "Y"),
    ("12", "m", "m", "555-0112", "7/17/23 10:00 AM", "-1", "Y"),
    ("13", "n", "n", "555-0113", "7/17/23 10:00 AM", "2", "y"),
    ("14", "o", "o", "555-0114", "7/17/23 10:00 AM", "2", None),
]
SCHEMA = "_c0 string, first_name string, last_name string, calling_number string, time_stamp string, talk_time string, answered string"


def ntz(text):
    return F.lit(text).cast("timestamp_ntz")


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_calls(raw).cache()


def test_profile(raw):
    row = cleaning.profile_calls(raw).first()
    assert (row["rows"], row["columns"], row["bad_time"], row["missing_talk_time"], row["negative_talk_time"]) == (
        15, 7, 1, 2, 1)


def test_answered_distribution(raw):
    got = {r["answered"]: r["calls"] for r in cleaning.answered_distribution(raw).collect()}
    assert got == {"Y": 11, "N": 2, "y": 1, None: 1}


def test_cleaning_summary(raw):
    row = cleaning.cleaning_summary(raw).first()
    assert (row["kept"], row["removed"]) == (9, 6)
    assert row["first_call"] == dt.datetime(2023, 7, 17, 8, 59)
    assert row["last_call"] == dt.datetime(2023, 7, 19, 12, 0)


def test_overall_aht_counts_all_hours(clean):
    row = cleaning.overall_aht(clean).first()
    assert (row["handled_calls"], row["overall_aht"]) == (6, 215.0)


def test_clean_columns_and_redaction(raw, clean):
    assert clean.columns == ["time_stamp", "talk_time", "answered"]
    with pytest.raises(ValueError):
        cleaning.clean_calls(raw.drop("calling_number"))


def test_quarantine_reasons_cover_every_rejected_row(raw, clean):
    q = cleaning.quarantine_invalid_calls(raw, columns=("_c0",))
    got = {r["_c0"]: r["reason"] for r in q.collect()}
    assert got == {"9": "bad_time", "10": "bad_talk_time", "11": "bad_talk_time", "12": "negative_talk_time",
                   "13": "bad_answered", "14": "bad_answered"}
    assert q.count() + clean.count() == raw.count()


def test_series_15m(clean):
    s = series.series_15m(clean).cache()
    assert s.count() == 96
    nonempty = {(r["bucket"], r["volume"], r["aht"]) for r in s.where("volume > 0").collect()}
    assert nonempty == {
        (dt.datetime(2023, 7, 17, 9, 0), 3, 180.0),
        (dt.datetime(2023, 7, 17, 9, 15), 1, 300.0),
        (dt.datetime(2023, 7, 17, 9, 30), 1, None),
        (dt.datetime(2023, 7, 17, 16, 45), 1, 90.0),
        (dt.datetime(2023, 7, 19, 12, 0), 1, None),
    }
    assert s.where(F.to_date("bucket") == F.lit("2023-07-18")).agg(F.sum("volume")).first()[0] == 0
    assert [tuple(r) for r in series.slots_per_day(s).collect()] == [(32, 3)]


def test_interval_measures_are_the_nonempty_series_rows(clean):
    sparse = series.interval_measures(clean)
    full = series.series_15m(clean).where("volume > 0")
    assert sparse.exceptAll(full).count() == 0 and full.exceptAll(sparse).count() == 0


def test_rollups(clean):
    s = series.series_15m(clean)
    r = series.rollup_series(s).cache()
    sizes = {row["period"]: row["count"] for row in r.groupBy("period").count().collect()}
    assert sizes == {"1h": 24, "4h": 9, "8h": 6}
    first = r.where((F.col("period") == "1h") & (F.col("bucket") == ntz("2023-07-17 09:00:00"))).first()
    # Volume-weighted: (180 * 3 + 300 * 1) / 4, not the mean over handled calls (220).
    assert (first["volume"], first["aht"]) == (5, 210.0)
    totals = {row["period"]: row["v"] for row in
              series.period_series(s).groupBy("period").agg(F.sum("volume").alias("v")).collect()}
    assert set(totals.values()) == {7}


def test_published_rollup_row(spark):
    # Four 15-minute slots roll up to volume 107 and the volume-weighted handle time.
    rows = [(dt.datetime(2023, 7, 17, 9, 0), 22, 306.2499181), (dt.datetime(2023, 7, 17, 9, 15), 33, 286.24901331310343),
            (dt.datetime(2023, 7, 17, 9, 30), 28, 293.94825031846153), (dt.datetime(2023, 7, 17, 9, 45), 24, 329.6689342428571)]
    s = spark.createDataFrame(rows, "bucket timestamp_ntz, volume bigint, aht double")
    row = series.rollup_series(s).where("period = '1h'").first()
    assert row["volume"] == 107 and row["aht"] == pytest.approx(302.1151501708215, rel=1e-12)


def test_keys_do_not_interact(spark, clean):
    a = clean.withColumn("queue_id", F.lit(1).cast("bigint"))
    b = clean.withColumn("queue_id", F.lit(None).cast("bigint")).withColumn(
        "time_stamp", F.col("time_stamp") + F.expr("INTERVAL 30 DAYS"))
    together = series.series_15m(a.unionByName(b), ("queue_id",))
    apart = series.series_15m(a, ("queue_id",)).unionByName(series.series_15m(b, ("queue_id",)))
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0


def test_floor_call_times(clean):
    row = cleaning.floor_call_times(clean.withColumn("call_id", F.lit(1))).where(F.col("time_stamp") == ntz("2023-07-17 16:59:00")).first()
    assert row["bucket_15m"] == dt.datetime(2023, 7, 17, 16, 45)
    assert row["bucket_1h"] == dt.datetime(2023, 7, 17, 16, 0)
    assert row["bucket_4h"] == dt.datetime(2023, 7, 17, 16, 0)
    assert row["bucket_8h"] == dt.datetime(2023, 7, 17, 16, 0)


def test_fill_on_a_given_grid_equals_fill_from_measures(clean):
    measures = series.bucket_measures(clean)
    grid = series.grid_from_bounds(series.date_bounds(measures))
    a = series.fill_gaps(grid, measures)
    b = series.fill_from_measures(measures)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_single_pass_cleaning_job_matches_separate_queries(spark, odd, scratch):
    from queuecast.plans import calls as call_jobs

    out = f"{scratch}/clean"
    clean = call_jobs.clean_call_log(spark, odd, out)
    raw = spark.read.parquet(f"{odd}/call_log.parquet")
    direct = cleaning.clean_calls(raw)
    assert clean.exceptAll(direct).count() == 0 and direct.exceptAll(clean).count() == 0
    quarantine = call_jobs.quarantine_table(spark.read.parquet(f"{out}/checked"))
    expected = cleaning.quarantine_invalid_calls(raw)
    assert quarantine.exceptAll(expected).count() == 0 and expected.exceptAll(quarantine).count() == 0
    report = spark.read.parquet(f"{out}/report").first().asDict()
    for row in (cleaning.profile_calls(raw), cleaning.cleaning_summary(raw), cleaning.overall_aht(direct)):
        for k, v in row.first().asDict().items():
            assert report[k] == v, k
