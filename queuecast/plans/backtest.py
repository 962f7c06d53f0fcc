"""Boosted-tree backtest jobs: parameter search, reuse of saved parameters, refit and scoring.

Per period the complete feature rows are split chronologically, scaled
(statistics from 'fit' rows for tuning, from train rows for the final fit),
assembled into vectors and cached; only models and scores come back to the
driver.  The driver loops over at most four periods and two targets, a
bounded set of tasks, and runs them from a small thread pool.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast import config
from queuecast.operators import evaluation, features, models, reports
from queuecast.plans import features as feature_jobs
from queuecast.sources import schemas, tables

log = logging.getLogger("queuecast")

LABELS = {"volume": "volume", "AHT": "aht"}
PARAM_FIELDS = [f for f in schemas.BEST_PARAMS.fields if f.name in config.PARAM_KEYS]


class PeriodFrames:
    """Scaled, assembled and cached rows of one period, for tuning and for the final fit."""

    def __init__(self, split_df: DataFrame, period: str, keys=()):
        p = config.PERIOD_BY_NAME[period]
        self.period = period
        self.columns = features.period_feature_columns(p)
        rows = split_df.where(F.col("period") == F.lit(period))
        keep = [*keys, "period", "bucket", "volume", "aht", "split", "features"]
        level = StorageLevel.MEMORY_AND_DISK
        self.tune = models.assemble(evaluation.standardize(rows, "fit", self.columns), self.columns).select(*keep)
        self.final = models.assemble(evaluation.standardize(rows, "train", self.columns), self.columns).select(*keep)
        self.tune = self.tune.persist(level)
        self.final = self.final.persist(level)

    def part(self, frame: DataFrame, *splits: str) -> DataFrame:
        return frame.where(F.col("split").isin(*splits))

    @property
    def fit(self) -> DataFrame:
        return self.part(self.tune, evaluation.SPLIT_FIT)

    @property
    def validation(self) -> DataFrame:
        return self.part(self.tune, evaluation.SPLIT_VALIDATION)

    @property
    def train(self) -> DataFrame:
        return self.part(self.final, *evaluation.TRAIN_SPLITS)

    @property
    def test(self) -> DataFrame:
        return self.part(self.final, evaluation.SPLIT_TEST)

    def check(self) -> None:
        for name, df in (("fit", self.fit), ("validation", self.validation), ("test", self.test)):
            if df.isEmpty():
                raise ValueError(f"period {self.period}: the {name} split is empty")

    def release(self) -> None:
        self.tune.unpersist()
        self.final.unpersist()


def reuse_saved_params(saved: DataFrame | None, spark: SparkSession, grid: config.GridChoice = config.GridChoice()) -> DataFrame:
    """Per period and target: 'saved' to reuse the latest saved volume parameters, else 'search'.

    Only volume at periods without a grid of their own may reuse; AHT is
    always searched.  Saved rows of other periods or targets are ignored.
    """
    skeleton = spark.createDataFrame(
        [(p, t, t == "volume" and not grid.has_own_volume_grid(p)) for p in config.PERIOD_NAMES for t in config.TARGETS],
        "period string, target string, eligible boolean",
    )
    param_cols = [f.name for f in PARAM_FIELDS]
    if saved is None:
        latest = spark.createDataFrame([], T.StructType(
            [T.StructField("period", T.StringType()), T.StructField("target", T.StringType()),
             T.StructField("saved_at", T.TimestampNTZType()), *PARAM_FIELDS]))
    else:
        vol = saved.where((F.col("target") == "volume") & F.col("period").isin(*config.PERIOD_NAMES))
        latest = reports.latest_version(vol.select("period", "target", "saved_at", *param_cols))
    joined = skeleton.join(latest, ["period", "target"], "left")
    use = F.col("eligible") & F.col("saved_at").isNotNull()
    return joined.select(
        "period", "target",
        F.when(use, F.lit("saved")).otherwise(F.lit("search")).alias("source"),
        F.when(use, F.col("saved_at").cast("timestamp_ntz")).alias("saved_at"),
        *[F.when(use, F.col(f.name)).cast(f.dataType).alias(f.name) for f in PARAM_FIELDS],
    )


def saved_param_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which periods and targets reuse saved parameters, and the values they reuse."""
    saved = tables.read_table(spark, tables_dir, tables.SAVED_PARAMS) if tables.table_exists(
        spark, tables_dir, tables.SAVED_PARAMS) else None
    return reuse_saved_params(saved, spark)


def _params_of(row) -> dict:
    return {k: row[k] for k in config.PARAM_KEYS}


def tune(frames: PeriodFrames, target: str, grid: config.GridChoice, saved: dict | None = None) -> dict:
    """Winner parameters of one period and target, with validation error and candidate count."""
    label = LABELS[target]
    if saved is not None:
        candidates = [{**saved, "candidate_id": 1}]
    else:
        candidates = models.parameter_grid(grid.grid(frames.period, target))
    best = models.search(frames.fit, frames.validation, label, candidates)
    return {"period": frames.period, "target": target, **best}


def _run_all(tasks, workers: int = 4):
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda f: f(), tasks))


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, split feature rows written once to the work folder and read back.

    Every cached training frame derives from this table, so cleaning, series
    and feature building run once per job instead of once per frame.
    """
    path = tables.stage_path(spark, "model_inputs", tables.run_id())
    return tables.materialize(spark, feature_jobs.split_features(spark, tables_dir), path)


WINNER_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("candidate_id", T.IntegerType()), T.StructField("val_mae", T.DoubleType()),
    T.StructField("candidates", T.IntegerType()), *PARAM_FIELDS,
])


def _winner_rows(spark: SparkSession, winners: list[dict]) -> DataFrame:
    rows = []
    for w in winners:
        rows.append(tuple(
            [w["period"], w["target"], int(w["candidate_id"]), float(w["val_mae"]), int(w["candidates"])]
            + [None if w.get(f.name) is None else
               (int(w[f.name]) if isinstance(f.dataType, T.IntegerType) else
                float(w[f.name]) if isinstance(f.dataType, T.DoubleType) else str(w[f.name]))
               for f in PARAM_FIELDS]
        ))
    return spark.createDataFrame(rows, WINNER_SCHEMA)


def grid_search(split_df: DataFrame, periods, grid: config.GridChoice, keys=()) -> tuple[list[dict], dict]:
    frames = {p: PeriodFrames(split_df, p, keys) for p in periods}
    for f in frames.values():
        f.check()
    tasks = [(lambda f=frames[p], t=t: tune(f, t, grid)) for p in periods for t in config.TARGETS]
    return _run_all(tasks), frames


def grid_search_gbt(spark: SparkSession, tables_dir: str, grid: config.GridChoice = config.GridChoice()) -> DataFrame:
    """Winning boosted-tree parameters per period and target, by validation error over the grid."""
    winners, frames = grid_search(split_features(spark, tables_dir), config.PERIOD_NAMES, grid)
    for f in frames.values():
        f.release()
    return _winner_rows(spark, winners)


def refit(frames: PeriodFrames, target: str, params: dict):
    """The final model of one target: the chosen parameters fit on all train rows."""
    return models.fit_gbt(frames.train, LABELS[target], _params_of_dict(params))


def predict_test(frames: PeriodFrames, fitted: dict, keys=()) -> DataFrame:
    """Both targets' forecasts of the test rows of one period, from their final models."""
    out = frames.test
    for target in config.TARGETS:
        label = LABELS[target]
        out = models.predict(fitted[target], out).withColumnRenamed("prediction", f"{label}_pred_gbt")
    return out.select(
        *keys, "period", "bucket",
        F.col("volume").cast("double").alias("volume_true"), "volume_pred_gbt",
        F.col("aht").alias("aht_true"), "aht_pred_gbt",
    )


def forecast_test(frames: PeriodFrames, winners: dict, keys=()) -> DataFrame:
    """Refit each target's winner on train rows (both at once) and forecast the test rows."""
    fitted = dict(zip(config.TARGETS, _run_all([(lambda t=t: refit(frames, t, winners[t])) for t in config.TARGETS])))
    return predict_test(frames, fitted, keys)


def tune_and_refit(frames: PeriodFrames, target: str, grid: config.GridChoice, saved: dict | None):
    """Winner and final model of one target.

    With saved parameters the validation score and the final fit do not
    depend on each other, so both fits run at the same time; a searched
    target refits once its winner is known.
    """
    if saved is None:
        winner = tune(frames, target, grid)
        return winner, refit(frames, target, winner)
    winner, model = _run_all([lambda: tune(frames, target, grid, saved), lambda: refit(frames, target, saved)])
    return winner, model


def _params_of_dict(w: dict) -> dict:
    return {k: w.get(k) for k in config.PARAM_KEYS}


def refit_and_forecast(spark: SparkSession, tables_dir: str, grid: config.GridChoice = config.GridChoice()) -> DataFrame:
    """Forecasts of the test week from the grid-search winners refit on all train rows."""
    winners, frames = grid_search(split_features(spark, tables_dir), config.PERIOD_NAMES, grid)
    by_period = {}
    for w in winners:
        by_period.setdefault(w["period"], {})[w["target"]] = w
    out = tables.stage_path(spark, "refit_and_forecast", tables.run_id())
    parts = [forecast_test(frames[p], by_period[p]) for p in config.PERIOD_NAMES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    tables.write_stage(result, out)
    for f in frames.values():
        f.release()
    return spark.read.parquet(out)


def tree_count_curve(spark: SparkSession, tables_dir: str, grid: config.GridChoice = config.GridChoice()) -> DataFrame:
    """Validation error after each number of trees of the grid-search winner, one fit each."""
    winners, frames = grid_search(split_features(spark, tables_dir), config.PERIOD_NAMES, grid)

    def curve(w: dict) -> list[tuple]:
        f = frames[w["period"]]
        label = LABELS[w["target"]]
        model = models.fit_gbt(f.fit, label, _params_of_dict(w))
        errors = models.tree_count_errors(model, f.validation, label)
        return [(w["period"], w["target"], i + 1, float(e)) for i, e in enumerate(errors)]

    rows = [r for rs in _run_all([(lambda w=w: curve(w)) for w in winners]) for r in rs]
    for f in frames.values():
        f.release()
    return spark.createDataFrame(rows, "period string, target string, trees int, val_mae double")


def backtest_forecasts(
    spark: SparkSession, tables_dir: str, periods=(), grid: config.GridChoice = config.GridChoice(),
    out_dir: str | None = None,
) -> DataFrame:
    """Full backtest; writes predictions, metrics and best parameters per period.

    A run is named after what it reads: the input files with their size and
    time, the search spaces and the split dates.  Periods that the same run has
    already written are not redone, so a stopped run resumes.  Metrics and parameters of the periods run
    replace only those periods' rows.
    """
    chosen = config.check_periods(periods)
    read = [tables.file_versions(spark, tables.table_path(tables_dir, t)) for t in (tables.CALL_LOG, tables.SAVED_PARAMS)]
    grids = [grid.grid(p, t) for p in config.PERIOD_NAMES for t in config.TARGETS]
    tag = hashlib.sha1(repr((read, grids, config.DEFAULT_SPLIT)).encode()).hexdigest()[:16]
    out = out_dir or tables.stage_path(spark, "backtest", tag)
    saved = tables.read_table(spark, tables_dir, tables.SAVED_PARAMS) if tables.table_exists(
        spark, tables_dir, tables.SAVED_PARAMS) else None
    decisions = {(r["period"], r["target"]): r for r in reuse_saved_params(saved, spark, grid).collect()}
    split_df = split_features(spark, tables_dir)
    baselines = evaluation.baseline_metrics(split_df).cache()
    def run_period(period: str) -> None:
        if tables.path_exists(spark, f"{out}/done/period={period}"):
            log.info("backtest %s already written; skipped", period)
            return
        frames = PeriodFrames(split_df, period)
        frames.check()
        tasks = []
        for target in config.TARGETS:
            d = decisions[(period, target)]
            saved_params = _params_of(d) if d["source"] == "saved" else None
            tasks.append(lambda t=target, s=saved_params: tune_and_refit(frames, t, grid, s))
        results = dict(zip(config.TARGETS, _run_all(tasks)))
        winners = {t: r[0] for t, r in results.items()}
        preds = predict_test(frames, {t: r[1] for t, r in results.items()})
        lags = split_df.where(F.col("period") == period).select(
            "period", "bucket", "volume_lag1", "aht_lag1", "volume_lag_week", "aht_lag_week")
        full = preds.join(lags, ["period", "bucket"]).select(
            *preds.columns,
            F.col("volume_lag1").alias("volume_pred_naive"), F.col("volume_lag_week").alias("volume_pred_seasonal"),
            F.col("aht_lag1").alias("aht_pred_naive"), F.col("aht_lag_week").alias("aht_pred_seasonal"),
        )
        ordered = full.select(*[f.name for f in schemas.PREDICTIONS.fields])
        _write_period(ordered, f"{out}/predictions", period)
        written = spark.read.parquet(f"{out}/predictions/period={period}").withColumn("period", F.lit(period))
        pt = written.select("period", F.explode(F.array(
            F.struct(F.lit("volume").alias("target"), F.abs(F.col("volume_true") - F.col("volume_pred_gbt")).alias("e")),
            F.struct(F.lit("AHT").alias("target"), F.abs(F.col("aht_true") - F.col("aht_pred_gbt")).alias("e")),
        )).alias("x")).groupBy("period", F.col("x.target").alias("target")).agg(F.avg("x.e").alias("gbt_mae"))
        metrics = baselines.where(F.col("period") == period).drop("gbt_mae").join(pt, ["period", "target"], "left")
        _write_period(metrics.select(*[f.name for f in schemas.METRICS.fields]), f"{out}/metrics", period)
        params = _winner_rows(spark, list(winners.values())).select(*[f.name for f in schemas.BEST_PARAMS.fields])
        _write_period(params, f"{out}/best_params", period)
        spark.createDataFrame([(period,)], "period string").write.mode("overwrite").parquet(
            f"{out}/done/period={period}")
        frames.release()

    _run_all([(lambda p=p: run_period(p)) for p in chosen])
    baselines.unpersist()
    return spark.read.parquet(f"{out}/metrics").where(F.col("period").isin(*chosen)).select(
        *[f.name for f in schemas.METRICS.fields])


def _write_period(df: DataFrame, path: str, period: str) -> None:
    """Replace one period's partition folder; other periods' rows stay as they are."""
    df.drop("period").write.mode("overwrite").parquet(f"{path}/period={period}")


def gbt_metrics_per_queue(spark: SparkSession, tables_dir: str, grid: config.GridChoice = config.GridChoice()) -> DataFrame:
    """Pooled boosted-tree model per period and target; errors of all three models per queue."""
    keys = ("queue_id",)
    feats = feature_jobs.features_per_queue(spark, tables_dir)
    out = tables.stage_path(spark, "gbt_per_queue", tables.run_id())
    split_df = tables.materialize(spark, evaluation.temporal_split(feats), f"{out}/_split")
    winners, frames = grid_search(split_df, config.PERIOD_NAMES, grid, keys)
    by_period = {}
    for w in winners:
        by_period.setdefault(w["period"], {})[w["target"]] = w
    parts = [forecast_test(frames[p], by_period[p], keys) for p in config.PERIOD_NAMES]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = tables.materialize(spark, preds, f"{out}/gbt_predictions")
    gbt = preds.select(*keys, "period", F.explode(F.array(
        F.struct(F.lit("volume").alias("target"), F.abs(F.col("volume_true") - F.col("volume_pred_gbt")).alias("e")),
        F.struct(F.lit("AHT").alias("target"), F.abs(F.col("aht_true") - F.col("aht_pred_gbt")).alias("e")),
    )).alias("x")).groupBy(*keys, "period", "x.target").agg(F.avg("x.e").alias("gbt_mae"))
    base = evaluation.baseline_metrics(split_df, keys).alias("b")
    g = gbt.alias("g")
    cond = (F.col("b.queue_id").eqNullSafe(F.col("g.queue_id")) & (F.col("b.period") == F.col("g.period"))
            & (F.col("b.target") == F.col("g.target")))
    result = base.join(g, cond, "left").select(
        F.col("b.queue_id").alias("queue_id"), F.col("b.period").alias("period"), F.col("b.target").alias("target"),
        "b.naive_mae", "b.seasonal_mae", "g.gbt_mae", "b.test_rows",
    )
    for f in frames.values():
        f.release()
    return result


# DuckDB statement of the saved-parameter decision over a ``saved_params`` view, used to check it.
REUSE_SAVED_PARAMS_SQL = f"""WITH pairs AS (
    SELECT * FROM (VALUES {", ".join(
        f"('{p}', '{t}', {str(t == 'volume' and p not in config.VOLUME_GRIDS).lower()})"
        for p in config.PERIOD_NAMES for t in config.TARGETS)}) v(period, target, eligible)
), latest AS (
    SELECT * FROM saved_params WHERE target = 'volume'
    QUALIFY row_number() OVER (PARTITION BY period, target ORDER BY saved_at DESC) = 1
)
SELECT p.period, p.target,
       CASE WHEN p.eligible AND l.saved_at IS NOT NULL THEN 'saved' ELSE 'search' END AS source,
       {", ".join(f"CASE WHEN p.eligible THEN l.{c} END AS {c}" for c in ("saved_at", *config.PARAM_KEYS))}
FROM pairs p LEFT JOIN latest l ON l.period = p.period AND l.target = p.target"""
