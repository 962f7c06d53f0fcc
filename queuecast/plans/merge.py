"""Incremental upkeep of the per-queue 15-minute series when late call records land.

The stored state is a log of mergeable measures (calls, handled calls, handled
seconds) per queue and bucket, one partition for each batch of calls.  Adding a
batch aggregates only its calls and writes only its own partition; reading adds
the measures of all batches up and fills the gaps, which equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators import series
from queuecast.plans.calls import clean
from queuecast.sources import tables
from queuecast.streaming.sinks import write_batch_once

KEYS = ("queue_id",)
MEASURES = "queue_id long, bucket timestamp_ntz, volume long, handled_calls long, handled_seconds double"
DEFAULT_CUTOFF = dt.datetime(2023, 7, 24)


def add_calls(calls: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of clean calls to the stored measures; adding the same batch again changes nothing."""
    queue = F.col("queue_id").cast("long")
    write_batch_once(series.bucket_measures(calls.withColumn("queue_id", queue), KEYS), path, batch_id)


def stored_measures(spark: SparkSession, path: str) -> DataFrame:
    """One row per queue and bucket with calls, over all batches added so far."""
    return series.merge_measures(spark.read.schema(MEASURES).parquet(path), KEYS)


def merge_late_calls(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per-queue series of the records loaded before ``cutoff`` or at an unknown time, with the later ones merged in."""
    path = tables.stage_path(spark, "merge_late_calls", tables.run_id())
    calls = clean(spark, tables_dir)
    late = F.coalesce(F.col("loaded_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))
    both = series.bucket_measures(calls.select("*", late.alias("late")), (*KEYS, "late"))
    both = tables.materialize(spark, both, f"{path}/both")  # the calls are parsed once for both sides of the cutoff
    for batch, side in enumerate(("not late", "late")):
        write_batch_once(both.where(side).drop("late"), f"{path}/measures", batch)
    return series.series_from_measures(stored_measures(spark, f"{path}/measures"), KEYS)
