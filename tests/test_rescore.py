"""Rescoring: hand-worked nights, and a stream over made-up snapshot files."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from roomcast.operators import models
from roomcast.plans import forecasting
from roomcast.sources.tables import read_table
from roomcast.streaming import rescore

SMALL = models.ModelParams(gbt_trees=3, rf_trees=4, gbt_depth=2, rf_depth=2)


def test_nights_are_blended_corrected_and_priced(spark):
    names = (
        "property_id string, stay_date date, month int, days_ahead int, gbt_pred double, rf_pred double, b_occ double, bob_occ double, pace_gap double,"
        " pickup_velocity double, floor_price double, is_bank_holiday int, is_local_event int, quality string"
    )
    night = lambda d, month, ahead, g, r, books, quality: ("A", dt.date(2026, month, d), month, ahead, g, r, 0.8, books, 0.0, 0.0, 100.0, 0, 0, quality)
    rows = [night(1, 3, 20, 0.7, 0.6, 0.66, "high"), night(2, 4, 40, 0.4, 0.4, 0.64, None), night(3, 3, 20, 0.7, 0.6, 0.26, "medium")]
    hotels = spark.createDataFrame([("A", 50)], "property_id string, capacity int")
    by_day = {r.stay_date.day: r for r in forecasting.price_rescored(spark.createDataFrame(rows, names), hotels).collect()}
    # 0.6 x 0.7 + 0.4 x 0.6; the books are near, so nothing is corrected. Band: 1.5 x 0.1 either way.
    assert (by_day[1].stage1_occ, by_day[1].predicted_occ, by_day[1].predicted_rooms) == (0.66, 0.66, 33)
    assert (by_day[1].occ_low, by_day[1].occ_high) == (pytest.approx(0.51), pytest.approx(0.81))
    assert (by_day[1].rate_tier, by_day[1].recommended_rate, by_day[1].data_quality) == ("value", 110.0, "high")
    # April: 0.4 x 0.4 + 0.6 x 0.8
    assert (by_day[2].stage1_occ, by_day[2].rate_tier, by_day[2].data_quality) == (0.64, "value", "low")
    # Books 0.4 below the forecast within 30 days: 0.35 x -0.4
    assert (by_day[3].bob_adj, by_day[3].predicted_occ) == (pytest.approx(-0.14), pytest.approx(0.52))


def test_a_stream_rescores_only_what_changed(spark, data_root, tmp_path):
    folder, drop, state, checkpoint = os.path.join(data_root, "sf0.001"), *(str(tmp_path / n) for n in ("drop", "state", "checkpoint"))
    snapshots = read_table(spark, folder, "booking_snapshots").join(read_table(spark, folder, "hotels").select("property_id", "hotel_name"), "property_id")
    snapshots = snapshots.filter(F.lower(F.trim("hotel_label")) == F.lower(F.trim("hotel_name"))).drop("hotel_name")
    one = snapshots.agg(F.min("property_id")).first()[0]
    files = snapshots.filter(F.col("property_id") == one).groupBy("snapshot_id").agg(F.min("extract_date").alias("d"), F.max("received_at").alias("r")).orderBy("d", "r").collect()
    older, middle, newest = (files[i].snapshot_id for i in (0, len(files) // 2, -1))
    send = lambda i: snapshots.filter(F.col("snapshot_id") == i).coalesce(1).write.mode("append").parquet(drop)
    run = lambda: {(r.property_id, r.snapshot_id): r.n for r in rescore.rescore_stream(spark, folder, drop, state, checkpoint, params=SMALL).groupBy("property_id", "snapshot_id").agg(F.count("*").alias("n")).collect()}
    parts = lambda: set(glob.glob(f"{state}/published/**/*.parquet", recursive=True))
    send(middle)
    first = run()
    assert first[one, middle] == 61 and set(first.values()) == {61} and len(first) == read_table(spark, folder, "hotels").count()
    written = parts()
    send(older)  # late: changes nothing
    assert run() == first and parts() == written
    send(newest)
    assert run()[one, newest] == 61 and written < parts()
    assert run()[one, newest] == 61  # a restart finds nothing to do
