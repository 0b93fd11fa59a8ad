"""Revenue ahead and nights left out of training, on hand-worked rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roomcast.operators import clean
from roomcast.plans import forecasting
from roomcast.plans.base import Workload

D = dt.date


def test_nights_of_a_closure_are_left_out_at_both_ends(spark):
    nights = [(p, D(2025, 3, d)) for p in "AB" for d in range(1, 8)] + [("A", None)]
    periods = [("A", D(2025, 3, 2), D(2025, 3, 4)), ("A", D(2025, 3, 4), D(2025, 3, 5)), ("A", D(2025, 3, 7), D(2025, 3, 6)), ("B", None, D(2025, 3, 2)), ("B", D(2025, 3, 7), None)]
    rows = spark.createDataFrame(nights, "property_id string, stay_date date")
    kept = clean.outside_periods(rows, spark.createDataFrame(periods, "property_id string, first date, last date"))
    assert sorted((r.property_id, r.stay_date.day) for r in kept.where("stay_date is not null").collect()) == [("A", 1), ("A", 6), ("A", 7), ("B", 3), ("B", 4), ("B", 5), ("B", 6)]
    assert kept.where("stay_date is null").count() == 1


@pytest.fixture(scope="module")
def workload(spark, data_root):
    return Workload(spark, os.path.join(data_root, "sf0.001"))


def test_training_leaves_out_a_stated_closure(workload):
    key = ["property_id", "stay_date"]
    before = forecasting.training_matrix_table(workload).select(key)
    some = before.groupBy("property_id").agg(F.date_add(F.min("stay_date"), 40).alias("first"))
    closures = some.select("property_id", "first", F.date_add("first", 2).alias("last"))
    gone = before.subtract(forecasting.training_matrix_table(workload, closures).select(key))
    inside = before.join(closures, "property_id").where("stay_date between first and last").select(key)
    assert inside.count() > 0 and sorted(gone.collect()) == sorted(inside.collect())
