"""Streaming jobs over drop files the test writes: restart, order and batch equality."""

import datetime as dt
import os
import tempfile

from roomcast.streaming import snapshots as S

HOTELS = [("H1", "Alpha Inn", 40), ("H2", "Beta House", 20)]


def snapshot_rows(sid, prop, label, extract, received, nights, sold=10.0):
    return [
        (sid, prop, label, extract, received, f"drops/{prop}/{sid}.xlsx", extract + dt.timedelta(days=k), "x", 40.0, 0.0, sold, 100.0, 1.0)
        for k in range(-1, nights)
    ]


def files(spark):
    d = dt.date
    t = dt.datetime
    return [
        snapshot_rows(1, "H1", "alpha inn ", d(2025, 1, 1), t(2025, 1, 1, 6), 5),
        snapshot_rows(2, "H1", "Alpha Inn", d(2025, 1, 3), t(2025, 1, 3, 6), 4),
        # A late file for an older extract date arrives after the newer one.
        snapshot_rows(3, "H1", "Alpha Inn", d(2025, 1, 2), t(2025, 1, 6, 6), 7),
        # Misfiled: the label names another hotel.
        snapshot_rows(4, "H2", "Alpha Inn", d(2025, 1, 5), t(2025, 1, 5, 6), 3),
        snapshot_rows(5, "H2", "Beta House", d(2025, 1, 4), t(2025, 1, 4, 6), 2, sold=3.0)
        + snapshot_rows(5, "H2", "Beta House", d(2025, 1, 4), t(2025, 1, 4, 6), 2, sold=3.0),
    ]


def write(spark, folder, rows, name):
    spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_kept_snapshot_survives_restart_and_order(spark):
    hotels = spark.createDataFrame(HOTELS, "property_id string, hotel_name string, capacity int")
    base = tempfile.mkdtemp(prefix="roomcast-stream-test-")
    drop = os.path.join(base, "drop")
    fs = files(spark)
    for i in (2, 0, 3):
        write(spark, drop, fs[i], f"f{i}")
    state, ckpt = os.path.join(base, "state"), os.path.join(base, "ckpt")
    S.keep_latest_snapshots(spark, drop, hotels, state, ckpt, max_files_per_trigger=1)
    for i in (1, 4):
        write(spark, drop, fs[i], f"f{i}")
    out = {r.property_id: r for r in S.keep_latest_snapshots(spark, drop, hotels, state, ckpt, max_files_per_trigger=1).collect()}
    assert out["H1"].snapshot_id == 2 and out["H1"].n_nights == 3
    assert out["H2"].snapshot_id == 5 and out["H2"].n_nights == 1 and out["H2"].bob_sold_total == 3.0


def test_lateness_counts_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="roomcast-stream-test-")
    drop = os.path.join(base, "drop")
    fs = files(spark)
    for i, f in enumerate(fs):
        write(spark, drop, f, f"f{i}")
    state, ckpt = os.path.join(base, "state"), os.path.join(base, "ckpt")
    S.track_lateness(spark, drop, state, ckpt, max_files_per_trigger=2)
    write(spark, drop, fs[0], "again")
    out = {r.property_id: r for r in S.track_lateness(spark, drop, state, ckpt, max_files_per_trigger=2).collect()}
    assert out["H1"].n_files == 3 and out["H1"].n_late == 1 and out["H1"].max_delay_days == 4
    assert out["H2"].n_files == 2 and out["H2"].n_resent == 0
    last = S.store.read_latest(spark, state, "snapshot_files")
    assert [r.snapshot_id for r in last.collect()] == [1]  # a batch writes only its own files
