"""Occupancy models: feature encoding, pooled tree ensembles, holdout folds and scoring.

One boosted-tree and one random-forest regressor are trained with MLlib on the
pooled training matrix of all properties (MLlib trains trees distributedly:
each iteration aggregates split statistics over all partitions), and blended
0.6 / 0.4 at scoring time.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import clip
from roomcast.sources.store import exists

# The thirteen model features, in order.
FEATURES = [
    "month", "dow", "is_weekend", "is_high_season", "cs_occ", "cs_adr", "b_occ", "b_adr", "floor_price",
    "is_bank_holiday", "is_cultural_holiday", "is_local_event", "season",
]
TARGET = "occ_rate"
BOOSTED_WEIGHT = 0.6
FOREST_WEIGHT = 0.4

# Season codes: low 0, shoulder 1, high 2; anything else 1.
SEASON_CODES = {"low": 0, "shoulder": 1, "high": 2}


@dataclass(frozen=True)
class ModelParams:
    gbt_trees: int = 300
    gbt_depth: int = 4
    gbt_rate: float = 0.05
    subsample: float = 0.8
    min_leaf: int = 5
    rf_trees: int = 300
    rf_depth: int = 6
    seed: int = 42


def season_code(c: Column) -> Column:
    s = F.lower(F.trim(c))
    return F.when(s == "low", 0).when(s == "shoulder", 1).when(s == "high", 2).otherwise(1)


def default_floor(dow: Column) -> Column:
    """Floor used when no rate applies: 85 Monday-Thursday, 79 Friday-Saturday, 75 Sunday."""
    return F.when(dow <= 3, 85.0).when(dow <= 5, 79.0).otherwise(75.0)


def encode_features(df: DataFrame) -> DataFrame:
    """Cast the thirteen features to double (season as its code); rows must carry no NULL feature."""
    cols = {f: F.col(f).cast("double") for f in FEATURES if f != "season"}
    cols["season"] = season_code(F.col("season")).cast("double")
    return df.withColumns(cols)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")


@dataclass
class FittedModels:
    boosted: GBTRegressionModel
    forest: RandomForestRegressionModel
    n_training_rows: int


# Training rows from which on passes over them take longer than starting their tasks.
SPREAD_FROM = 100_000


def spread(df: DataFrame, n: int) -> DataFrame:
    """The `n` rows of `df` dealt evenly, one task per core; small tables stay as they are.

    Boosting passes over all rows several times per tree, and each pass waits for
    its largest task, or for a second wave if there is one task more than cores.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if n >= SPREAD_FROM else df


def fit_models(training: DataFrame, params: ModelParams) -> FittedModels:
    """Fit both regressors on the encoded training matrix."""
    n = training.count()
    data = assembler().transform(encode_features(spread(training, n))).select("features", F.col(TARGET).alias("label")).persist()
    data.count()
    gbt = GBTRegressor(
        maxIter=params.gbt_trees, maxDepth=params.gbt_depth, stepSize=params.gbt_rate, subsamplingRate=params.subsample,
        minInstancesPerNode=params.min_leaf, seed=params.seed,
    ).fit(data)
    # Few nodes at a time, so that their statistics fit in the processor's cache; the trees are the same.
    rf = RandomForestRegressor(
        numTrees=params.rf_trees, maxDepth=params.rf_depth, minInstancesPerNode=params.min_leaf, featureSubsetStrategy="all",
        seed=params.seed, maxMemoryInMB=2,
    ).fit(data)
    data.unpersist()
    return FittedModels(gbt, rf, n)


def save_models(models: FittedModels, root: str, run_id: str) -> str:
    path = os.path.join(root, run_id)
    models.boosted.write().overwrite().save(os.path.join(path, "boosted"))
    models.forest.write().overwrite().save(os.path.join(path, "forest"))
    return path


def load_models(spark: SparkSession, root: str, run_id: str) -> FittedModels | None:
    """The models saved under `run_id`, or None if that run was never saved in full."""
    path = os.path.join(root, run_id)
    if not exists(spark, os.path.join(path, "forest", "data", "_SUCCESS")):
        return None
    return FittedModels(GBTRegressionModel.load(os.path.join(path, "boosted")), RandomForestRegressionModel.load(os.path.join(path, "forest")), -1)


def score(models: FittedModels, df: DataFrame) -> DataFrame:
    """Adds raw boosted and forest predictions (`gbt_pred`, `rf_pred`) to encoded rows."""
    x = assembler().transform(encode_features(df))
    x = models.boosted.setPredictionCol("gbt_pred").transform(x)
    x = models.forest.setPredictionCol("rf_pred").transform(x)
    return x.drop("features")


def blend(policy_name: str) -> tuple[Column, Column]:
    """Stage-one occupancy and model spread. Annual clips each model then blends; daily blends then clips."""
    g, r = F.col("gbt_pred"), F.col("rf_pred")
    if policy_name == "annual":
        s = BOOSTED_WEIGHT * clip(g) + FOREST_WEIGHT * clip(r)
    else:
        s = clip(BOOSTED_WEIGHT * g + FOREST_WEIGHT * F.coalesce(r, g))
    return s, F.abs(g - r)


# Holdout folds: the last three quarters of the full-feature year.
FOLDS = (
    (1, dt.date(2025, 4, 1), dt.date(2025, 6, 30)),
    (2, dt.date(2025, 7, 1), dt.date(2025, 9, 30)),
    (3, dt.date(2025, 10, 1), dt.date(2025, 12, 31)),
)


def fold_metrics(scored: DataFrame, fold: int) -> DataFrame:
    """MAE and R-squared of clipped predictions for one fold, for the boosted model and the blend."""
    y = F.col(TARGET)
    out = None
    for name, pred in (("boosted", clip(F.col("gbt_pred"))), ("blend", blend("annual")[0])):
        sse = F.sum((y - pred) * (y - pred))
        sst = F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(F.lit(1))
        part = scored.agg(
            F.lit(fold).alias("fold"),
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(y - pred)).alias("mae"),
            (1 - F.try_divide(sse, sst)).alias("r2"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def importances(models: FittedModels, spark) -> DataFrame:
    """Impurity importances of each model, ranked within the model."""
    rows = []
    for name, model in (("boosted", models.boosted), ("forest", models.forest)):
        vals = model.featureImportances.toArray().tolist()
        order = sorted(range(len(FEATURES)), key=lambda i: (-vals[i], i))
        rows += [(name, FEATURES[i], float(vals[i]), rank + 1) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")
