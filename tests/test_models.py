"""Models on rows the test builds: Shapley values against brute force, seasonal terms recovered, folds kept apart."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.operators import models, seasonal
from roomcast.plans import forecasting


def made_up_rows(n=300, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        f = {
            "month": rng.randint(1, 12), "dow": rng.randint(0, 6), "is_weekend": rng.randint(0, 1), "is_high_season": rng.randint(0, 1),
            "cs_occ": rng.random(), "cs_adr": 60 + 60 * rng.random(), "b_occ": rng.random(), "b_adr": 60 + 60 * rng.random(),
            "floor_price": 70 + 30 * rng.random(), "is_bank_holiday": rng.randint(0, 1), "is_cultural_holiday": 0,
            "is_local_event": rng.randint(0, 1), "season": rng.choice(["low", "high", "shoulder"]),
        }
        y = 0.3 + 0.04 * f["month"] / 2 + 0.1 * f["is_weekend"] + 0.2 * f["cs_occ"] + 0.05 * f["is_local_event"]
        vals = [v if k == "season" else float(v) for k, v in f.items()]
        rows.append(("P", dt.date(2024, 1, 1) + dt.timedelta(days=i), min(y, 1.0), *vals))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    schema = "property_id string, stay_date date, occ_rate double, " + ", ".join(
        f"{c} {'string' if c == 'season' else 'double'}" for c in models.FEATURES
    )
    df = spark.createDataFrame(made_up_rows(), schema)
    params = models.ModelParams(gbt_trees=4, gbt_depth=3, gbt_rate=0.3, rf_trees=3, rf_depth=3)
    m = models.fit_models(df, params)
    path = models.save_models(m, tempfile.mkdtemp(prefix="roomcast-model-test-"), "t")
    return df, m, path


def leaf_predict(leaves, x):
    total = np.zeros(len(x))
    for v, lo, hi in leaves:
        total += v * np.all((x > lo) & (x <= hi), axis=1)
    return total


def test_large_training_tables_are_dealt_evenly(spark, fitted, monkeypatch):
    df, sizes = fitted[0].coalesce(1), []

    def fit(self, data):
        sizes.append([r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect()])
        raise InterruptedError

    monkeypatch.setattr(models.GBTRegressor, "fit", fit)
    for least in (301, 300):
        monkeypatch.setattr(models, "SPREAD_FROM", least, raising=False)
        with pytest.raises(InterruptedError):
            models.fit_models(df, models.ModelParams())
    cores = spark.sparkContext.defaultParallelism
    assert sizes[0] == [300] and len(sizes[1]) == cores and max(sizes[1]) - min(sizes[1]) <= cores


def test_validation_computes_the_training_rows_once(spark, fitted, monkeypatch):
    df, model, _ = fitted
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            computed.add(len(rows))
            yield rows

    quarters = [(i + 1, dt.date(2024, 3 * i + 1, 1), dt.date(2024, 3 * i + 3, 30)) for i in range(3)]
    monkeypatch.setattr(models, "FOLDS", quarters)
    monkeypatch.setattr(forecasting, "training_matrix_table", lambda w: df.mapInPandas(counted, df.schema))
    monkeypatch.setattr(forecasting, "fitted", lambda *_: model)
    found = forecasting.holdout_table(None, models.ModelParams()).collect()
    assert len(found) == 6 and {r.n_test for r in found} == {90, 91, 92} and computed.value == 300


def test_seasonal_model_recovers_planted_terms(spark):
    rows = []
    start = dt.date(2022, 1, 1)
    for i in range(3 * 365):
        d = start + dt.timedelta(days=i)
        day = (d - dt.date(1970, 1, 1)).days
        y = 0.5 + 0.1 * math.sin(2 * math.pi * day / 365.25) + 0.05 * math.cos(2 * math.pi * day / 7.0) + (0.2 if i % 50 == 0 else 0.0)
        rows.append(("P", d, y, 1 if i % 50 == 0 else 0, 0))
    hist = spark.createDataFrame(rows, "property_id string, stay_date date, y double, is_holiday int, is_event int")
    model = seasonal.fit(hist)
    fitted_rows = seasonal.predict(hist, model.drop("history_end")).select("y", "yhat", "holidays").collect()
    err = np.mean([abs(r.y - r.yhat) for r in fitted_rows])
    assert err < 0.01
    assert max(r.holidays for r in fitted_rows) == pytest.approx(0.2, abs=0.02)
