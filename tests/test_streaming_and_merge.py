"""Streams that stop and restart, and the late-call merge, against batch rebuilds."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from queuecast.operators import cleaning, series
from queuecast.operators import features as feature_operators
from queuecast.plans import exports as export_jobs
from queuecast.plans import features, merge
from queuecast.sources import exports, tables
from queuecast.streaming import jobs


def land_in_batches(src, folder, parts=4, which=None):
    """Split a table into files by load time, as batches would land; ``which`` picks the parts written."""
    table = pq.read_table(src).to_pandas().sort_values("loaded_at", kind="stable")
    os.makedirs(folder, exist_ok=True)
    step = len(table) // parts + 1
    for i in (range(parts) if which is None else which):
        chunk = table.iloc[i * step:(i + 1) * step]
        chunk.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_restarts_without_loss_or_repeats(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    source = f"{odd}/call_log.parquet"
    land_in_batches(source, landing, which=[0, 1])
    root = os.path.join(scratch, "state")
    jobs.run_clean_calls_stream(spark, landing, root, max_files=1)
    land_in_batches(source, landing, which=[2, 3])
    jobs.run_clean_calls_stream(spark, landing, root, max_files=1)
    jobs.run_clean_calls_stream(spark, landing, root, max_files=1)
    got = spark.read.parquet(f"{root}/calls").drop("batch")
    want = cleaning.clean_calls(spark.read.parquet(f"{odd}/call_log.parquet"))
    assert same(got, want.select(*got.columns))


def test_series_stream_updates_late_buckets(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_batches(f"{odd}/call_log.parquet", landing, parts=3)
    root = os.path.join(scratch, "state")
    jobs.run_series_stream(spark, landing, root, max_files=1)
    got = jobs.read_stream_series(spark, root).withColumn("aht", F.round("aht", 6))
    calls = cleaning.clean_calls(spark.read.parquet(f"{odd}/call_log.parquet"))
    want = series.series_15m(calls, ("queue_id",)).where("volume > 0").withColumn("aht", F.round("aht", 6))
    assert same(got, want)


def test_merge_late_calls_equals_rebuild(spark, odd):
    got = merge.merge_late_calls(spark, odd, dt.datetime(2023, 6, 15)).withColumn("aht", F.round("aht", 6))
    calls = cleaning.clean_calls(spark.read.parquet(f"{odd}/call_log.parquet"))
    want = series.series_15m(calls, ("queue_id",)).withColumn("aht", F.round("aht", 6))
    assert same(got, want)


def test_merge_counts_calls_without_a_load_time(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/call_log.parquet")
    raw.withColumn("loaded_at", F.when(F.col("call_id") % 2 == 0, F.col("loaded_at"))).write.parquet(f"{scratch}/call_log.parquet")
    got = merge.merge_late_calls(spark, scratch, dt.datetime(2023, 6, 15)).agg(F.sum("volume")).first()[0]
    assert got == merge.merge_late_calls(spark, odd, dt.datetime(2023, 6, 15)).agg(F.sum("volume")).first()[0]


def test_adding_a_batch_again_changes_nothing_and_leaves_other_files(spark, odd, scratch):
    calls = cleaning.clean_calls(spark.read.parquet(f"{odd}/call_log.parquet"))
    early, late = calls.where("loaded_at < '2023-06-15'"), calls.where("loaded_at >= '2023-06-15'")
    path = os.path.join(scratch, "measures")
    merge.add_calls(early, path, 0)
    before = tables.file_versions(spark, f"{path}/batch=0")
    merge.add_calls(late, path, 1)
    merge.add_calls(late, path, 1)
    merge.add_calls(late.limit(0), path, 2)
    assert before and tables.file_versions(spark, f"{path}/batch=0") == before
    got = merge.stored_measures(spark, path).withColumn("handled_seconds", F.round("handled_seconds", 6))
    want = series.bucket_measures(calls, merge.KEYS).withColumn("handled_seconds", F.round("handled_seconds", 6))
    assert same(got, want)


def test_export_stream_binds_later_parts_of_a_file_after_a_restart(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/export_lines.parquet")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for part in ("line_no <= 5", "line_no > 5"):
        lines.where(part).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_exports_stream(spark, landing, root)
    rows, bad = exports.ingest(lines)
    assert same(spark.read.parquet(f"{root}/rows").select(*rows.columns), rows)
    assert same(spark.read.parquet(f"{root}/quarantine").select(*bad.columns), bad)


def test_features_from_exports_equal_those_of_their_clean_calls(spark, sf001):
    got = features.prepare_features_from_exports(spark, sf001)
    calls = export_jobs.clean_exported_calls(spark, sf001)
    want = feature_operators.drop_incomplete_rows(feature_operators.build_features(series.period_series(series.series_15m(calls))))
    assert got.count() == want.count() > 0
    assert same(got.select("period", "bucket", "volume"), want.select("period", "bucket", "volume"))
