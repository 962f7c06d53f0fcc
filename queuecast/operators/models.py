"""Boosted-tree forecasts with MLlib, tuned on a chronological validation split.

Parameters use the names of the original search spaces and map onto
``GBTRegressor``: trees to ``maxIter``, depth to ``maxDepth``, learning rate
to ``stepSize``, row sample to ``subsamplingRate``, column sample to
``featureSubsetStrategy`` (a fraction drawn per node rather than per tree),
minimum child weight to ``minInstancesPerNode`` and the objective to
``lossType``.  MLlib has no L1/L2 leaf penalties, so ``reg_lambda`` and
``reg_alpha`` are carried along and reported but do not change the fit.

Tuning never sees test rows: candidates fit on 'fit' rows and are scored on
'validation' rows; only the winner is refit on all train rows to forecast
the test week.  Every fit uses seed 42.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast import config

# Values used where a parameter is absent (null): the usual boosted-tree defaults.
PARAM_DEFAULTS = {
    "n_estimators": 100,
    "max_depth": 6,
    "learning_rate": 0.3,
    "subsample": 1.0,
    "colsample_bytree": 1.0,
    "min_child_weight": 1,
}
# Parameters that one fit can serve all values of.
SHARED_FIT_KEYS = ("n_estimators", "reg_lambda", "reg_alpha")
ABSOLUTE_OBJECTIVE = "reg:absoluteerror"


def parameter_grid(grid: dict) -> list[dict]:
    """Numbered candidates of a search space: its Cartesian product, last key varying fastest."""
    keys = list(grid)
    out = []
    for i, combo in enumerate(itertools.product(*(grid[k] for k in keys)), start=1):
        params = {k: None for k in config.PARAM_KEYS}
        params.update(dict(zip(keys, combo)))
        params["candidate_id"] = i
        out.append(params)
    return out


def _value(params: dict, key: str):
    v = params.get(key)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return PARAM_DEFAULTS.get(key)
    return v


def gbt_regressor(params: dict, label: str, features: str = "features", seed: int = config.RANDOM_SEED) -> GBTRegressor:
    """An MLlib boosted-tree regressor for one candidate.

    Node ids are cached per row, which speeds up deep trees without changing
    the fitted model; lineage is cut every ten trees in the checkpoint folder.
    """
    colsample = float(_value(params, "colsample_bytree"))
    return GBTRegressor(
        featuresCol=features,
        labelCol=label,
        predictionCol="prediction",
        maxIter=int(_value(params, "n_estimators")),
        maxDepth=int(_value(params, "max_depth")),
        stepSize=float(_value(params, "learning_rate")),
        subsamplingRate=float(_value(params, "subsample")),
        featureSubsetStrategy="all" if colsample >= 1.0 else repr(colsample),
        minInstancesPerNode=int(_value(params, "min_child_weight")),
        lossType="absolute" if params.get("objective") == ABSOLUTE_OBJECTIVE else "squared",
        maxBins=64,
        cacheNodeIds=True,
        seed=seed,
    )


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="error").transform(df)


def fit_gbt(train: DataFrame, label: str, params: dict) -> GBTRegressionModel:
    if train.isEmpty():
        raise ValueError(f"cannot fit {label}: no training rows")
    return gbt_regressor(params, label).fit(train.withColumn(label, F.col(label).cast("double")))


def predict(model: GBTRegressionModel, df: DataFrame) -> DataFrame:
    """Scores rows; forecasts are neither clipped nor rounded."""
    return model.transform(df)


def validation_mae(model: GBTRegressionModel, val: DataFrame, label: str) -> float:
    row = predict(model, val).agg(F.avg(F.abs(F.col(label).cast("double") - F.col("prediction")))).first()
    return row[0]


def tree_count_errors(model: GBTRegressionModel, val: DataFrame, label: str) -> list[float]:
    """Mean absolute validation error after each number of trees, from one fitted model."""
    return list(model.evaluateEachIteration(val.withColumn(label, F.col(label).cast("double")), "absolute"))


def search(fit: DataFrame, val: DataFrame, label: str, candidates: list[dict], workers: int = 4) -> dict:
    """Score every candidate on ``val`` after a fit on ``fit``; lowest error wins, then the lowest id.

    Candidates that differ only in their number of trees share one fit of the
    largest number, whose first trees are those of the smaller fits.  Leaf
    penalties do not change a fit, so candidates that differ in them share it, too.
    Fits are submitted from a small thread pool; each is itself a series of
    distributed Spark jobs.
    """
    if fit.isEmpty() or val.isEmpty():
        raise ValueError(f"cannot tune {label}: the fit or validation split is empty")

    shared: dict[tuple, list[dict]] = {}
    for params in candidates:
        shared.setdefault(tuple(_value(params, k) for k in config.PARAM_KEYS if k not in SHARED_FIT_KEYS), []).append(params)
    trees = lambda params: int(_value(params, "n_estimators"))

    def score(group: list[dict]) -> list[tuple[float, int, dict]]:
        errors = tree_count_errors(fit_gbt(fit, label, max(group, key=trees)), val, label)
        return [(errors[trees(params) - 1], params["candidate_id"], params) for params in group]

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(shared)))) as pool:
        results = [r for rs in pool.map(score, shared.values()) for r in rs]
    mae, cid, params = min(results, key=lambda r: (r[0], r[1]))
    return {**params, "val_mae": mae, "candidates": len(candidates)}
