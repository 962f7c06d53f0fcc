"""Calendar, cyclic, lag and trailing-window features of period series.

All lags and frames of all periods share one window specification,
``partitionBy(*keys, "period").orderBy("bucket")``, so Catalyst plans them as
one exchange, one sort and one window operator.  Offsets count rows, so a
lag of one at 09:00 reaches the previous day's last bucket.  Series are
bounded by the calendar (at most 32 rows a day per key), so a window
partition never grows with call volume.

A trailing frame of width n covers the n rows before the current one and
excludes it; a statistic is null unless all n rows exist and are non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.timecols import calendar_columns, cyclic_columns

CALENDAR_COLUMNS = ("year", "month", "hour", "day_of_week", "is_weekend")
CYCLIC_COLUMNS = ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos")
LAG_COLUMNS = (
    "volume_lag1", "volume_lag2", "aht_lag1", "aht_lag2",
    "volume_lag_day", "aht_lag_day", "volume_lag_week", "aht_lag_week",
)
ROLLING_COLUMNS = ("volume_roll_mean_4", "aht_roll_mean_4", "aht_roll_mean_8", "aht_roll_std_4", "volume_roll_std_4")
MEDIAN_COLUMNS = tuple(f"aht_roll_median_{w}" for w in config.ALL_MEDIAN_WIDTHS)
FEATURE_COLUMNS = CALENDAR_COLUMNS + CYCLIC_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS + MEDIAN_COLUMNS
TARGET_COLUMNS = ("volume", "aht")


def _keys(keys) -> list[str]:
    return list(keys or ())


def _parallelism(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return int(setting)
    except ValueError:
        return df.sparkSession.sparkContext.defaultParallelism


def series_window(keys=()) -> Window:
    return Window.partitionBy(*_keys(keys), "period").orderBy("bucket")


def _per_period(values: dict[str, Column], default: Column | None = None) -> Column:
    """CASE period WHEN name THEN value ...; null for other periods."""
    expr = None
    for name, value in values.items():
        cond = F.col("period") == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


def _lag(col: str, offset: int, w: Window) -> Column:
    return F.lag(F.col(col).cast("double"), offset).over(w)


def lag_columns(keys=(), periods=config.PERIODS, rows_per_day: dict | None = None) -> dict[str, Column]:
    """Lags of 1 and 2 rows, and of one "day" and one "week" of rows.

    ``rows_per_day`` maps period to the day offset; by default each period's
    historical ``periods_per_day`` (2 and 1 at 4h and 8h).
    """
    w = series_window(keys)
    ppd = {p.name: (rows_per_day or {}).get(p.name, p.periods_per_day) for p in periods}
    out = {
        "volume_lag1": _lag("volume", 1, w),
        "volume_lag2": _lag("volume", 2, w),
        "aht_lag1": _lag("aht", 1, w),
        "aht_lag2": _lag("aht", 2, w),
    }
    for target in TARGET_COLUMNS:
        out[f"{target}_lag_day"] = _per_period({n: _lag(target, k, w) for n, k in ppd.items()})
        out[f"{target}_lag_week"] = _per_period({n: _lag(target, 7 * k, w) for n, k in ppd.items()})
    return out


def trailing_frame(n: int, keys=()) -> Window:
    return series_window(keys).rowsBetween(-n, -1)


def guarded(stat: Column, col: str, n: int, frame: Window) -> Column:
    """The statistic over the frame, null unless it holds n non-null values."""
    return F.when(F.count(F.col(col)).over(frame) == F.lit(n), stat)


def rolling_mean(col: str, n: int, keys=()) -> Column:
    f = trailing_frame(n, keys)
    return guarded(F.avg(F.col(col).cast("double")).over(f), col, n, f)


def rolling_std(col: str, n: int, keys=()) -> Column:
    f = trailing_frame(n, keys)
    return guarded(F.stddev_samp(F.col(col).cast("double")).over(f), col, n, f)


def rolling_median(col: str, n: int, keys=(), values: Column | None = None) -> Column:
    """Exact trailing median (mean of the two middle values for even n).

    ``values`` may mask rows that do not need the statistic (null inputs are
    skipped by the aggregate); the null guard still counts ``col``.
    """
    f = trailing_frame(n, keys)
    v = F.col(col) if values is None else values
    return guarded(F.percentile(v, F.lit(0.5)).over(f), col, n, f)


def rolling_median_approx(col: str, n: int, keys=(), values: Column | None = None, accuracy: int = 10000) -> Column:
    """Trailing median from Spark's quantile summary; it returns a frame value within the rank bound."""
    f = trailing_frame(n, keys)
    v = F.col(col) if values is None else values
    return guarded(F.percentile_approx(v, F.lit(0.5), F.lit(accuracy)).over(f), col, n, f)


def rolling_columns(keys=()) -> dict[str, Column]:
    return {
        "volume_roll_mean_4": rolling_mean("volume", 4, keys),
        "aht_roll_mean_4": rolling_mean("aht", 4, keys),
        "aht_roll_mean_8": rolling_mean("aht", 8, keys),
        "aht_roll_std_4": rolling_std("aht", 4, keys),
        "volume_roll_std_4": rolling_std("volume", 4, keys),
    }


def median_columns(keys=(), periods=config.PERIODS, approx: bool = False) -> dict[str, Column]:
    """aht_roll_median_{w} for every width; null for periods that do not use w."""
    fn = rolling_median_approx if approx else rolling_median
    out = {}
    for w in config.ALL_MEDIAN_WIDTHS:
        users = [p.name for p in periods if w in p.median_widths]
        # Frames never cross periods, so masking other periods' values only
        # spares the aggregate work whose result would be discarded.
        needed = F.when(F.col("period").isin(*users), F.col("aht")) if users else None
        value = fn("aht", w, keys, values=needed) if users else None
        if users:
            out[f"aht_roll_median_{w}"] = F.when(F.col("period").isin(*users), value).cast("double")
        else:
            out[f"aht_roll_median_{w}"] = F.lit(None).cast("double")
    return out


def calendar_features(series: DataFrame) -> DataFrame:
    return series.withColumns(calendar_columns(F.col("bucket")))


def cyclic_features(with_calendar: DataFrame) -> DataFrame:
    return with_calendar.withColumns(cyclic_columns(F.col("hour"), F.col("day_of_week"), F.col("month")))


def build_features(
    series: DataFrame,
    keys=(),
    periods=config.PERIODS,
    rows_per_day: dict | None = None,
    approx_medians: bool = False,
) -> DataFrame:
    """All features of every period series, nothing dropped.

    ``series`` has columns (keys..., period, bucket, volume, aht).  It is
    hash-partitioned on the window keys first: the series is small in bytes
    but its trailing medians are CPU-heavy, and an explicit partitioning
    keeps adaptive execution from coalescing the window onto a few tasks.
    The window then needs no exchange of its own.  A single series has only
    one window partition per period, so it is left as it is.
    """
    if keys:
        series = series.repartition(_parallelism(series), *_keys(keys), "period")
    cal = calendar_columns(F.col("bucket"))
    cyc = cyclic_columns(cal["hour"], cal["day_of_week"], cal["month"])
    cols = {**cal, **cyc, **lag_columns(keys, periods, rows_per_day), **rolling_columns(keys),
            **median_columns(keys, periods, approx_medians)}
    return series.select(
        *_keys(keys), "period", "bucket", "volume", "aht",
        *[cols[name].alias(name) for name in FEATURE_COLUMNS],
    )


def period_feature_columns(period: config.Period) -> list[str]:
    """The features a period uses: all but the median widths of other periods."""
    own = {f"aht_roll_median_{w}" for w in period.median_widths}
    return [c for c in FEATURE_COLUMNS if c not in MEDIAN_COLUMNS or c in own]


def complete_condition(periods=config.PERIODS) -> Column:
    """True when targets and every feature of the row's period are not null."""
    conds = {}
    for p in periods:
        needed = list(TARGET_COLUMNS) + period_feature_columns(p)
        cond = None
        for c in needed:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        conds[p.name] = cond
    return F.coalesce(_per_period(conds), F.lit(False))


def drop_incomplete_rows(features: DataFrame, periods=config.PERIODS) -> DataFrame:
    return features.where(complete_condition(periods))


def feature_tables(series: DataFrame, keys=(), periods=config.PERIODS, rows_per_day: dict | None = None) -> DataFrame:
    """Complete feature rows of every period."""
    return drop_incomplete_rows(build_features(series, keys, periods, rows_per_day), periods)
