"""Saved models, floors of past nights and snapshot labels, on rows changed or made up for the test."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from roomcast.operators import clean, models
from roomcast.plans import forecasting
from roomcast.plans.base import Workload


@pytest.fixture(scope="module")
def workload(spark, data_root):
    return Workload(spark, os.path.join(data_root, "sf0.001"))


def test_default_models_are_the_full_ensembles():
    assert forecasting.FULL == models.ModelParams() and (forecasting.FULL.gbt_trees, forecasting.FULL.rf_trees) == (300, 300)


def test_models_are_saved_once_per_data(workload, monkeypatch):
    # A seed of its own, as models saved by an earlier run may still lie in the shared folder.
    small = models.ModelParams(gbt_trees=3, rf_trees=4, gbt_depth=2, rf_depth=2, seed=uuid.uuid4().int % 2**31)
    fits, fit = [], models.fit_models
    monkeypatch.setattr(models, "fit_models", lambda *a: fits.append(1) or fit(*a))
    first = forecasting.fitted(workload, small)
    again = forecasting.fitted(workload, small)
    assert len(fits) == 1 and again.boosted.getNumTrees == 3 and again.forest.getNumTrees == 4
    assert first.n_training_rows == again.n_training_rows > 0
    changed = Workload(workload.spark, workload.folder)
    changed.__dict__["occupancy"] = workload.occupancy.withColumn("occ_rate", F.col("occ_rate") * 0.5)
    forecasting.fitted(changed, small)
    assert len(fits) == 2


def test_training_nights_have_their_own_floor(workload):
    floors = workload.floors_between(dt.date(2024, 1, 1), dt.date(2024, 12, 31)).select("property_id", F.col("night").alias("stay_date"), F.col("floor_price").alias("want"))
    rows = forecasting.training_matrix_table(workload).join(floors, ["property_id", "stay_date"]).where("want is not null")
    assert rows.count() > 300 and rows.where("floor_price <> want").count() == 0
    assert rows.where("season = 'high'").count() > 0


def test_each_snapshot_row_is_judged_by_its_own_label(spark):
    hotels = spark.createDataFrame([("P", " Sea View ")], "property_id string, hotel_name string")
    labels = [(1, "sea view"), (2, "Sea View"), (2, "Zum Bären"), (3, "Alpha Inn")]  # invented hotels
    rows = [(i, "P", dt.date(2025, 1, 1), "f", label) for i, label in labels]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, property_id string, extract_date date, source_file string, hotel_label string")
    found = {r.snapshot_id: (r.hotel_label, r.n_rows) for r in clean.misfiled_snapshots(snapshots, hotels).collect()}
    assert found == {2: ("Zum Bären", 2), 3: ("Alpha Inn", 1)}
