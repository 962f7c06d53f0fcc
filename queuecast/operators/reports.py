"""Tables behind the dashboard: rounded errors, rankings and forecast lines.

Saved metrics may hold several versions of a (period, target); the latest
``saved_at`` wins, chosen with ``max_by`` in one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.rounding import round2_half_even

MAE_COLUMNS = ("naive_mae", "seasonal_mae", "gbt_mae")
#: Call records take about 250 bytes each while they are sorted.
ROWS_PER_TASK = 500_000


def latest_version(df: DataFrame, keys=("period", "target"), order: str = "saved_at", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The row with the latest ``order`` value per key (copies share it).

    Whole rows are sorted by key for that.  Many rows are first dealt out by
    key, so that no task sorts all that a part of a compressed file holds.
    """
    others = [c for c in df.columns if c not in keys]
    rows = df.count()
    if rows > rows_per_task:
        df = df.repartition(max(rows // rows_per_task + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("__row"))
    return picked.select(*keys, "__row.*").select(*df.columns)


def round_metrics(metrics: DataFrame) -> DataFrame:
    """The three error columns rounded to 2 decimals, halves to even in double precision."""
    return metrics.withColumns({c: round2_half_even(F.col(c)) for c in MAE_COLUMNS if c in metrics.columns})


def select_period_results(metrics: DataFrame, periods=("1h",), target: str | None = None) -> DataFrame:
    cond = F.col("period").isin(*periods)
    if target is not None:
        cond = cond & (F.col("target") == F.lit(target))
    return metrics.where(cond)


def target_label(target: Column) -> Column:
    return F.when(target == F.lit("AHT"), F.lit("AHT")).otherwise(F.lit("Volume"))


def unit_of(target: Column) -> Column:
    return F.when(target == F.lit("volume"), F.lit(config.UNITS["volume"])).when(
        target == F.lit("AHT"), F.lit(config.UNITS["AHT"])
    )


def _model_label(model: Column) -> Column:
    m = F.create_map(*[x for k, v in config.MODEL_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return m[model]


def _long_models(metrics: DataFrame, keep=("period", "target")) -> DataFrame:
    """One row per metrics row and model: model code, tie rank and rounded error."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(i).alias("rank"), round2_half_even(F.col(f"{m}_mae")).alias("mae"))
        for i, m in enumerate(config.MODEL_ORDER)
    ])
    return metrics.select(*keep, F.explode(pairs).alias("m")).select(*keep, "m.*")


def best_model(latest: DataFrame) -> DataFrame:
    """Lowest rounded error per (period, target); ties go to naive, then seasonal, then boosted."""
    long = _long_models(latest).where(F.col("mae").isNotNull())
    best = long.groupBy("period", "target").agg(
        F.min_by(F.struct("model", "mae"), F.struct("mae", "rank")).alias("b")
    )
    return best.select(
        "period", "target",
        target_label(F.col("target")).alias("target_label"),
        _model_label(F.col("b.model")).alias("best_model"),
        F.col("b.mae").alias("mae"),
    )


def metrics_overview(latest: DataFrame) -> DataFrame:
    """Rounded errors with upper-case targets and row counts."""
    r = round_metrics(latest)
    return r.select(
        "period", F.upper("target").alias("target"), *MAE_COLUMNS, "train_rows", "test_rows"
    )


def metrics_long(latest: DataFrame, period: str | None = "15m") -> DataFrame:
    """Errors as rows of target, model, rounded error and unit (all periods when ``period`` is None)."""
    df = latest if period is None else latest.where(F.col("period") == F.lit(period))
    long = _long_models(df)
    cols = [] if period is not None else ["period"]
    return long.select(
        *cols,
        target_label(F.col("target")).alias("target_label"),
        _model_label(F.col("model")).alias("model"),
        "mae",
        unit_of(F.col("target")).alias("unit"),
    )


def mae_comparison(latest: DataFrame, target: str | None = "volume") -> DataFrame:
    """For one target (or all, keeping the column), the rounded errors by period."""
    df = latest if target is None else latest.where(F.col("target") == F.lit(target))
    r = round_metrics(df)
    cols = [] if target is not None else ["target"]
    return r.select(*cols, "period", *MAE_COLUMNS, unit_of(F.col("target")).alias("unit"))


def _prefix(target: str) -> str:
    if target not in config.TARGET_COLUMNS:
        raise ValueError(f"unknown target {target!r}; expected 'volume' or 'AHT'")
    return config.TARGET_COLUMNS[target]


def _line_pairs(prefix: str) -> Column:
    return F.array(
        F.struct(F.lit(config.LINE_ACTUAL).alias("line"), F.col(f"{prefix}_true").alias("value")),
        *[F.struct(F.lit(config.MODEL_LABELS[m]).alias("line"), F.col(f"{prefix}_pred_{m}").alias("value"))
          for m in config.MODEL_ORDER],
    )


def actual_vs_forecast(predictions: DataFrame, period: str | None = "15m", target: str = "volume") -> DataFrame:
    """Time-ordered actual and forecast lines: four rows per bucket, nulls kept as rows."""
    df = predictions if period is None else predictions.where(F.col("period") == F.lit(period))
    cols = [] if period is not None else ["period"]
    out = df.select(*cols, "bucket", F.explode(_line_pairs(_prefix(target))).alias("l")).select(
        *cols, F.col("bucket").cast("timestamp_ntz").alias("bucket"), "l.line", "l.value"
    )
    return out.orderBy(*cols, "bucket", "line")


def forecast_scatter(predictions: DataFrame, period: str | None = "15m", target: str = "volume") -> DataFrame:
    """(actual, forecast) pairs per model with the joint bounds of the y = x line.

    The bounds are one row per (period, model), so they are joined back as a
    broadcast of a table bounded by the number of models.
    """
    prefix = _prefix(target)
    df = predictions if period is None else predictions.where(F.col("period") == F.lit(period))
    cols = [] if period is not None else ["period"]
    pairs = F.array(*[
        F.struct(F.lit(config.MODEL_LABELS[m]).alias("model"), F.col(f"{prefix}_pred_{m}").alias("forecast"))
        for m in config.MODEL_ORDER
    ])
    rows = df.select(
        *cols, F.col("bucket").cast("timestamp_ntz").alias("bucket"),
        F.col(f"{prefix}_true").alias("actual"), F.explode(pairs).alias("p"),
    ).select(*cols, "p.model", "bucket", "actual", "p.forecast")
    bounds = rows.groupBy(*cols, "model").agg(
        F.least(F.min("actual"), F.min("forecast")).alias("lo"),
        F.greatest(F.max("actual"), F.max("forecast")).alias("hi"),
    )
    return rows.join(F.broadcast(bounds), [*cols, "model"], "left").select(
        *cols, "model", "bucket", "actual", "forecast", "lo", "hi"
    )
