"""Gap-free business-hours series of call volume and average handle time.

Calls are aggregated once, per series key and 15-minute bucket, into
*mergeable* measures: calls, handled calls and handled talk seconds.  Partial
aggregation runs map-side, so only one row per key and bucket per task
crosses the shuffle, however hot a queue is.  Everything downstream (the
grid, the coarser grains, per-site series, late-data merges and the
streaming state) works on those small measure rows, never on calls again.

A series has at most 32 rows per calendar day per key, so the size of a
series is bounded by the calendar, not by call volume.

``keys`` names the series key columns (for example ``("queue_id",)``); with
``keys=()`` there is one series.  A null key value is a series of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.parsing import strip_space
from queuecast.functions.timecols import at_minute, floor_time, in_opening_hours
from queuecast.operators.cleaning import is_handled

MEASURE_COLUMNS = ("volume", "handled_calls", "handled_seconds")


def _keys(keys) -> list[str]:
    return list(keys or ())


def mean_handle_time(handled_seconds: Column, handled_calls: Column) -> Column:
    """Mean talk seconds of handled calls; null when there are none."""
    return F.try_divide(handled_seconds, handled_calls.cast("double"))


def bucket_measures(
    calls: DataFrame,
    keys=(),
    open_minute: int = config.OPEN_MINUTE,
    close_minute: int = config.CLOSE_MINUTE,
    slot_minutes: int = config.SLOT_MINUTES,
) -> DataFrame:
    """Mergeable 15-minute measures of business-hours clean calls, one row per key and bucket with calls."""
    ts = F.col("time_stamp")
    handled = is_handled(F.col("answered"), F.col("talk_time"))
    return (
        calls.where(in_opening_hours(ts, open_minute, close_minute))
        .groupBy(*_keys(keys), floor_time(ts, slot_minutes).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("volume"),
            F.count_if(handled).alias("handled_calls"),
            F.sum(F.when(handled, F.col("talk_time"))).alias("handled_seconds"),
        )
    )


def merge_measures(measures: DataFrame, keys=()) -> DataFrame:
    """Add up measure rows of the same key and bucket (for late data and re-keying)."""
    return measures.groupBy(*_keys(keys), "bucket").agg(
        F.sum("volume").alias("volume"),
        F.sum("handled_calls").alias("handled_calls"),
        F.sum("handled_seconds").alias("handled_seconds"),
    )


def with_aht(measures: DataFrame, keys=(), extra=()) -> DataFrame:
    """Public view of measures: key, bucket, volume and aht."""
    return measures.select(
        *_keys(keys), *extra, "bucket", "volume",
        mean_handle_time(F.col("handled_seconds"), F.col("handled_calls")).alias("aht"),
    )


def interval_measures(calls: DataFrame, keys=()) -> DataFrame:
    """Sparse 15-minute volume and aht, only for buckets holding business-hours calls."""
    return with_aht(bucket_measures(calls, keys), keys)


def date_bounds(measures: DataFrame, keys=()) -> DataFrame:
    """First and last date with a business-hours call, per key (buckets with calls only)."""
    day = F.when(F.col("volume") > 0, F.to_date("bucket"))
    return measures.groupBy(*_keys(keys)).agg(F.min(day).alias("d0"), F.max(day).alias("d1"))


def grid_from_bounds(
    bounds: DataFrame,
    keys=(),
    open_minute: int = config.OPEN_MINUTE,
    close_minute: int = config.CLOSE_MINUTE,
    slot_minutes: int = config.SLOT_MINUTES,
) -> DataFrame:
    """Every opening-hours slot of every date from d0 to d1, per key."""
    slots = (close_minute - open_minute) // slot_minutes
    dates = bounds.select(*_keys(keys), F.explode(F.sequence("d0", "d1")).alias("slot_date"))
    slotted = dates.select(
        *_keys(keys), "slot_date", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    )
    return slotted.select(
        *_keys(keys),
        at_minute(F.col("slot_date"), F.lit(open_minute) + F.col("slot") * F.lit(slot_minutes)).alias("bucket"),
        "slot_date",
    )


def business_grid(calls: DataFrame, keys=()) -> DataFrame:
    """Opening-hours slots from the first to the last date with a business-hours call."""
    return grid_from_bounds(date_bounds(bucket_measures(calls, keys), keys), keys)


def fill_gaps(grid: DataFrame, measures: DataFrame, keys=()) -> DataFrame:
    """Put measures on a given grid: empty slots get zero calls (and so a null aht).

    Built as a union and one aggregation instead of a left join, which keeps
    null keys matching and needs a single shuffle on (key, bucket).  When the
    grid comes from the measures themselves, :func:`fill_from_measures` does
    the same in one pass.
    """
    zero = grid.select(
        *_keys(keys), "bucket",
        F.lit(0).cast("long").alias("volume"),
        F.lit(0).cast("long").alias("handled_calls"),
        F.lit(None).cast("double").alias("handled_seconds"),
    )
    rows = measures.select(*_keys(keys), "bucket", *MEASURE_COLUMNS)
    return merge_measures(zero.unionByName(rows), keys)


def fill_from_measures(
    measures: DataFrame,
    keys=(),
    open_minute: int = config.OPEN_MINUTE,
    close_minute: int = config.CLOSE_MINUTE,
    slot_minutes: int = config.SLOT_MINUTES,
) -> DataFrame:
    """Gap-free measures from sparse ones, in one linear plan.

    A window over each key gives its first and last date; the key's first
    row also emits every grid slot of that range with zero calls, and one
    aggregation adds the slots and the measures together.  The calls below
    are therefore scanned once, and a key's grid is built in one task (at
    most 32 slots a day, bounded by the calendar).
    """
    slots = (close_minute - open_minute) // slot_minutes
    w = Window.partitionBy(*_keys(keys))
    day = F.to_date("bucket")
    bounded = measures.select(
        *_keys(keys), "bucket", *MEASURE_COLUMNS,
        F.min(day).over(w).alias("d0"), F.max(day).over(w).alias("d1"),
        (F.col("bucket") == F.min("bucket").over(w)).alias("first"),
    )
    own = F.struct(
        F.col("bucket").alias("bucket"), F.col("volume").alias("volume"),
        F.col("handled_calls").alias("handled_calls"), F.col("handled_seconds").alias("handled_seconds"),
    )

    def slot(d: Column, i: Column) -> Column:
        return F.struct(
            at_minute(d, F.lit(open_minute) + i * F.lit(slot_minutes)).alias("bucket"),
            F.lit(0).cast("long").alias("volume"),
            F.lit(0).cast("long").alias("handled_calls"),
            F.lit(None).cast("double").alias("handled_seconds"),
        )

    grid = F.flatten(F.transform(
        F.sequence("d0", "d1"), lambda d: F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: slot(d, i))
    ))
    rows = F.when(F.col("first"), F.concat(F.array(own), grid)).otherwise(F.array(own))
    exploded = bounded.select(*_keys(keys), F.explode(rows).alias("r")).select(*_keys(keys), "r.*")
    return merge_measures(exploded, keys)


def filled_measures(calls: DataFrame, keys=()) -> DataFrame:
    """Gap-free 15-minute measures per key (mergeable form)."""
    return fill_from_measures(bucket_measures(calls, keys), keys)


def series_15m(calls: DataFrame, keys=()) -> DataFrame:
    """Gap-free business-hours 15-minute series: key, bucket, volume and aht."""
    return with_aht(filled_measures(calls, keys), keys)


def weighted_aht(aht: Column, volume: Column) -> Column:
    """Sum(aht * volume) / sum(volume) over slots with an aht and calls; null if none.

    The weight is all calls, not handled ones, so it can differ from the mean
    over the handled calls of the coarser bucket.  That is the intended measure.
    """
    ok = aht.isNotNull() & (volume > 0)
    return F.try_divide(F.sum(F.when(ok, aht * volume)), F.sum(F.when(ok, volume)).cast("double"))


def rollup_series(series: DataFrame, periods=config.COARSE_PERIODS, keys=()) -> DataFrame:
    """Roll a filled 15-minute series up to the given grains in one pass.

    Each 15-minute row is replicated once per grain and all grains are
    aggregated by one grouping on (period, key, bucket), so the series (and
    the calls below it) is read once whatever the number of grains.  The
    15-minute grain, when asked for, passes each row through unchanged.
    """
    grains = F.array(*[
        F.struct(F.lit(p.name).alias("period"), F.lit(p.minutes).alias("minutes")) for p in periods
    ])
    exploded = series.select(*_keys(keys), "bucket", "volume", "aht", F.explode(grains).alias("g"))
    fine = F.col("g.minutes") == F.lit(config.SLOT_MINUTES)
    return (
        exploded.groupBy(
            F.col("g.period").alias("period"), *_keys(keys),
            floor_time(F.col("bucket"), F.col("g.minutes")).alias("bucket"),
        )
        .agg(
            F.sum("volume").alias("volume"),
            F.when(F.first(fine), F.max("aht")).otherwise(weighted_aht(F.col("aht"), F.col("volume"))).alias("aht"),
        )
        .select(*_keys(keys), "period", "bucket", "volume", "aht")
    )


def period_series(series: DataFrame, keys=(), periods=config.PERIODS) -> DataFrame:
    """The 15-minute series stacked with its roll-ups: key, period, bucket, volume, aht."""
    return rollup_series(series, periods, keys)


def slots_per_day(series: DataFrame, keys=()) -> DataFrame:
    """How many dates have each count of 15-minute rows; a correct series only has 32."""
    per_day = series.groupBy(*_keys(keys), F.to_date("bucket").alias("d")).agg(F.count(F.lit(1)).alias("slots"))
    return per_day.groupBy("slots").agg(F.count(F.lit(1)).alias("dates")).orderBy("slots")


def series_preview(series: DataFrame, n: int = 3, group=("period",)) -> DataFrame:
    """The n earliest buckets of each period's series, ranked from 1.

    The rank filter is planned as a window group limit, which keeps only the
    first n rows per period in each task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy("bucket")
    ranked = series.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(*group, "rank", "bucket", "volume", "aht")


def site_measures(calls: DataFrame, queues: DataFrame) -> DataFrame:
    """15-minute measures per site: calls are pre-aggregated per queue, then re-keyed.

    Calls never join the queue table; only the per-queue measure rows do,
    and adaptive execution picks the join once their size is known.
    """
    per_queue = bucket_measures(calls, ("queue_id",))
    sites = queues.select("queue_id", strip_space(F.col("site_code")).alias("site_code"))
    placed = per_queue.join(sites, "queue_id", "left")
    return merge_measures(placed.drop("queue_id"), ("site_code",))


def series_from_measures(measures: DataFrame, keys=()) -> DataFrame:
    """Gap-free 15-minute series from sparse mergeable measures."""
    return with_aht(fill_from_measures(measures, keys), keys)
