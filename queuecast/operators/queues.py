"""Planning tables of single queues, all built from their gap-free series.

A null queue is a queue of its own.  A series has at most 32 rows a day and queue,
so neither a busy queue nor a long history makes a group large.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.timecols import at_minute, floor_time
from queuecast.operators import ahead, series

QUEUE = ("queue_id",)
LAGS = [x for v in ahead.VALUES for x in ahead.lag_columns(v)]


def monday(ts: Column) -> Column:
    """The latest Monday at or before a time, as a date."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))


# Past values as they were known

def measures_by_arrival(calls: DataFrame) -> DataFrame:
    """15-minute measures per queue, apart by ``known_from``: the first Monday by which the records had been loaded."""
    arrived = F.coalesce(F.date_add(monday(F.col("loaded_at")), 7), F.lit(dt.date(1900, 1, 1)))
    return series.bucket_measures(calls.withColumn("known_from", arrived), ("queue_id", "known_from"))


def _known_dates(measures: DataFrame, fine: DataFrame) -> DataFrame:
    """First and last date of each queue's series as it could be built at each of its Mondays (``origin``)."""
    arrived = measures.groupBy("queue_id", F.col("known_from").alias("origin")).agg(
        F.min(F.to_date("bucket")).alias("d0"), F.max(F.to_date("bucket")).alias("d1"))
    asked = fine.select("queue_id", monday(F.col("bucket")).alias("origin"), F.lit(True).alias("asked")).distinct()
    so_far = Window.partitionBy("queue_id").orderBy("origin")
    return asked.unionByName(arrived, allowMissingColumns=True).select(
        F.col("queue_id").alias("_queue"), F.col("origin").alias("_origin"), "asked", F.min("d0").over(so_far).alias("d0"), F.max("d1").over(so_far).alias("d1")).where("asked")


def features_as_known(measures: DataFrame) -> DataFrame:
    """Volume and handle time of every queue, period and bucket, with the values of four earlier weeks as known at ``origin``.

    ``measures`` come from :func:`measures_by_arrival`.  ``origin`` is the latest
    Monday midnight at or before the bucket.  A record that was loaded
    later can change a row's own values, never its lags.
    """
    fine = series.series_from_measures(series.merge_measures(measures, QUEUE), QUEUE).withColumn("period", F.lit("15m"))
    later = measures.withColumn("week", F.explode(F.array(*map(F.lit, ahead.WEEKS)))).withColumn(
        "bucket", F.timestamp_add("DAY", 7 * F.col("week"), F.col("bucket"))).where(F.col("known_from") <= monday(F.col("bucket")))
    seen = series.with_aht(series.merge_measures(later, ("queue_id", "week")), ("queue_id", "week")).withColumn("period", F.lit("15m"))
    rows = ahead.attach_lags(fine, seen, QUEUE)
    known = _known_dates(measures, fine)
    rows = rows.join(known, F.col("queue_id").eqNullSafe(F.col("_queue")) & (monday(F.col("bucket")) == F.col("_origin")), "left")
    quiet = {f"volume_lag_{k}w": F.when(F.date_sub(F.to_date("bucket"), 7 * k).between(F.col("d0"), F.col("d1")), F.coalesce(f"volume_lag_{k}w", F.lit(0.0)))
             for k in ahead.WEEKS}
    rows = rows.withColumns(quiet).select("queue_id", "period", "bucket", *ahead.VALUES, *LAGS)
    pairs = [("volume", "aht"), *((f"volume_lag_{k}w", f"aht_lag_{k}w") for k in ahead.WEEKS)]
    grains = F.array(*[F.struct(F.lit(p.name).alias("period"), F.lit(p.minutes).alias("minutes")) for p in config.COARSE_PERIODS])
    coarse = rows.drop("period").withColumn("g", F.explode(grains)).groupBy(
        "queue_id", F.col("g.period").alias("period"), floor_time(F.col("bucket"), F.col("g.minutes")).alias("at")).agg(
        *(x for n, value in pairs for x in (F.sum(n).alias(n), series.weighted_aht(F.col(value), F.col(n)).alias(value))))
    return rows.unionByName(coarse.withColumnRenamed("at", "bucket")).select(
        "queue_id", "period", "bucket", monday(F.col("bucket")).cast("timestamp_ntz").alias("origin"), *ahead.VALUES, *LAGS)


# Saved forecasts against what came in

def score_forecasts(saved: DataFrame, actual: DataFrame) -> DataFrame:
    """Errors of saved forecasts per queue, period, days ahead and target.

    ``actual`` is the stacked series of the queues.  A forecast is scored where
    the actual value and both forecasts exist, so both models are held against the same buckets.
    """
    truth = actual.select("queue_id", "period", "bucket", *(F.col(v).cast("double").alias(f"{v}_true") for v in ahead.VALUES))
    targets = F.array(*[F.struct(F.lit(target).alias("target"), *(F.nanvl(f"{v}_{x}", F.lit(None).cast("double")).alias(x) for x in ("true", "pred_gbt", "pred_seasonal")))
                        for target, v in config.TARGET_COLUMNS.items()])
    rows = saved.join(truth, ["queue_id", "period", "bucket"], "left").select(
        "queue_id", "period", F.date_diff("bucket", "origin").alias("days_ahead"), F.explode(targets).alias("x")).select("queue_id", "period", "days_ahead", "x.*")
    both = F.col("true").isNotNull() & F.col("pred_gbt").isNotNull() & F.col("pred_seasonal").isNotNull()
    error = lambda x: F.avg(F.when(both, F.abs(F.col("true") - F.col(x))))
    return rows.groupBy("queue_id", "period", "days_ahead", "target").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(both).alias("scored"),
        error("pred_gbt").alias("gbt_mae"), error("pred_seasonal").alias("seasonal_mae"))


# Staffing

def service_level(agents: int, load: float, patience: float) -> float:
    """Share of calls answered within ``patience`` mean call lengths, by the Erlang C formula.

    ``load`` is below ``agents``.  The chance that all agents are busy is a
    ratio of sums whose terms fall off after a few times the load's square root,
    so a load of millions needs some thousands of terms.
    """
    terms = np.arange(agents, max(0, agents - int(60 + 12 * math.sqrt(agents))), -1, dtype=float)
    blocked = 1 / (1 + np.exp(np.cumsum(np.log(terms / load))).sum())
    waits = agents * blocked / (agents - load * (1 - blocked))
    return 1 - waits * math.exp(-(agents - load) * patience)


def fewest_agents(calls: float, handle_seconds: float, interval: float, wait_seconds: float, level: float) -> int:
    """The smallest staff that answers the wanted share of calls in time; found by bisection, as more staff never answers fewer."""
    load = calls * handle_seconds / interval
    if load <= 0:
        return int(calls > 0)
    enough = lambda n: service_level(n, load, wait_seconds / handle_seconds) >= level
    low, step = math.floor(load), 1
    while not enough(low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle, high)
    return high


def agents_needed(fine: DataFrame, origin: dt.date, wait_seconds: float = 20, level: float = 0.8) -> DataFrame:
    """Expected calls, handle time and the agents they need, for every queue and quarter hour of the week from ``origin``.

    Volume and handle time are those of seven days earlier.  Where there was no
    handle time, the queue's mean of the week before stands in.
    """
    @F.arrow_udf("int")
    def agents(volume: pa.Array, aht: pa.Array) -> pa.Array:
        return pa.array((0 if not n else None if s is None else fewest_agents(n, s, 60.0 * config.SLOT_MINUTES, wait_seconds, level)
                         for n, s in zip(volume.to_pylist(), aht.to_pylist(), strict=True)), pa.int32())

    day, week = F.to_date("bucket"), origin - dt.timedelta(days=7)
    older = (day >= week - dt.timedelta(days=7)) & (day < week)
    entry = F.struct(F.timestamp_add("DAY", F.lit(7), F.col("bucket")), F.struct("volume", "aht"))
    queues = fine.groupBy("queue_id").agg(
        F.map_from_entries(F.collect_list(F.when(day >= week, entry))).alias("week"),
        series.weighted_aht(F.when(older, F.col("aht")), F.col("volume")).alias("usual"))
    slots = F.flatten(F.transform(F.sequence(F.lit(origin), F.lit(origin + dt.timedelta(days=6))), lambda d: F.transform(
        F.sequence(F.lit(0), F.lit(config.SLOTS_PER_DAY - 1)), lambda i: at_minute(d, F.lit(config.OPEN_MINUTE) + i * config.SLOT_MINUTES))))
    rows = queues.withColumn("bucket", F.explode(slots)).withColumn("last", F.try_element_at("week", F.col("bucket")))
    return rows.select("queue_id", "bucket", F.coalesce("last.volume", F.lit(0)).cast("long").alias("volume_pred"),
                       F.coalesce("last.aht", "usual").alias("aht_pred")).withColumn("agents", agents("volume_pred", "aht_pred"))


# Days that stand out

def unusual_days(fine: DataFrame, factor: float = 2.0) -> DataFrame:
    """Dates on which a queue had less than ``1 / factor`` or more than ``factor`` times its usual calls.

    Usual is the median of the same weekday in the four weeks before and after, as far as the queue's series reaches.
    """
    days = fine.groupBy("queue_id", F.to_date("bucket").alias("call_date")).agg(F.sum("volume").alias("calls"))
    offsets = F.array(*[F.lit(7 * k * sign) for k in ahead.WEEKS for sign in (-1, 1)])
    near = days.select("queue_id", F.explode(offsets).alias("days"), "call_date", F.col("calls").alias("other")).select(
        "queue_id", F.date_add("call_date", F.col("days")).alias("call_date"), "other")
    compared = days.unionByName(near, allowMissingColumns=True).groupBy("queue_id", "call_date").agg(
        F.max("calls").alias("calls"), F.median("other").alias("usual_calls"))
    return compared.where((F.col("calls") * factor < F.col("usual_calls")) | (F.col("calls") > factor * F.col("usual_calls")))
