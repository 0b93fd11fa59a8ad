"""Rescore a property's priced forecast whenever a newer snapshot file arrives.

Each micro-batch updates the kept-newest-snapshot table. The properties whose kept
snapshot changed are scored with the saved occupancy models for the next 61 nights
from the arrival day, with the snapshot's staleness setting the data quality, and
written as a part of the published table that holds this batch's properties only. A
late file older than the kept one changes nothing, and a batch that runs again after
a restart finds its part written. After the drop folder is drained, properties that
never sent a usable file are priced without bookings as stale.

The static inputs (cleaned occupancy, budget, calendar, floors) are written once to
the shared checkpoint folder, so the micro-batches do not recompute them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import clean, models
from roomcast.plans.base import Workload
from roomcast.plans.forecasting import FORECAST_COLUMNS, FULL, fitted, price_rescored, rescore_matrix
from roomcast.session import materialise
from roomcast.sources import store
from roomcast.streaming.snapshots import KEPT_COLUMNS, _previous, file_summaries, keep_newest, run_available, snapshot_stream

PUBLISHED_COLUMNS = ["batch_id", "snapshot_id", "as_of", *FORECAST_COLUMNS]
NO_BOOKS = "snapshot_id long, stay_date date, bob_occ double, pace_gap double, pickup_velocity double"


def static_inputs(spark: SparkSession, folder: str) -> Workload:
    """A workload whose cleaned tables are written once."""
    w = Workload(spark, folder)
    for name in ("hotels", "occupancy", "budget", "calendar", "floors"):
        w.__dict__[name] = materialise(getattr(w, name))
    return w


def quality_of(staleness) -> F.Column:
    return F.when(staleness == 0, "high").when(staleness <= 2, "medium").otherwise("low")


def rescore_batch(w: Workload, fit: models.FittedModels, root: str, days: int = 60) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = file_summaries(batch, w.hotels).filter("is_valid").select(*KEPT_COLUMNS)
        previous = _previous(spark, root, "latest_snapshots", batch_id)
        candidates = files if previous is None else previous.select(*KEPT_COLUMNS).unionByName(files)
        store.write_version(keep_newest(candidates), root, "latest_snapshots", version=batch_id)
        changed = store.read_latest(spark, root, "latest_snapshots")
        if previous is not None:
            changed = changed.join(previous.select("property_id", "snapshot_id"), ["property_id", "snapshot_id"], "left_anti")
        as_of = F.to_date("received_at")
        chosen = changed.select("property_id", "snapshot_id", as_of.alias("as_of"), quality_of(F.datediff(as_of, F.col("extract_date"))).alias("quality"))
        if chosen.isEmpty():
            return
        books = clean.clean_pickup(clean.snapshot_rows(batch, chosen), w.hotels, w.occupancy)
        priced = price_rescored(models.score(fit, rescore_matrix(w, chosen, books, w.floors, days)), w.hotels)
        run_id = F.concat(F.lit("rescore-"), F.col("snapshot_id").cast("string"))
        priced = priced.withColumns({"run_id": run_id, "batch_id": F.lit(batch_id).cast("long")})
        store.write_part(priced.select(*PUBLISHED_COLUMNS), root, "published", f"{batch_id:09d}")

    return handle


def published_forecasts(spark: SparkSession, root: str) -> DataFrame | None:
    """Each property's forecast from the newest batch that priced it."""
    rows = store.read_parts(spark, root, "published")
    if rows is None:
        return None
    newest = rows.groupBy("property_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["property_id", "batch_id"], "left_semi").select(*PUBLISHED_COLUMNS)


def rescore_stream(
    spark: SparkSession, folder: str, drop_dir: str, state_root: str, checkpoint: str, max_files_per_trigger: int = 100, days: int = 60,
    params: models.ModelParams = FULL,
) -> DataFrame:
    """Drain the drop folder through the rescoring stream, then price stale properties; return the published forecast of all."""
    w = static_inputs(spark, folder)
    fit = fitted(w, params)
    run_available(snapshot_stream(spark, drop_dir, max_files_per_trigger), rescore_batch(w, fit, state_root, days), checkpoint)
    kept = store.read_latest(spark, state_root, "latest_snapshots")
    published = published_forecasts(spark, state_root)
    stale, last_day = w.hotels.select("property_id"), None
    if kept is not None:
        stale = stale.join(kept.select("property_id"), "property_id", "left_anti")
        last_day = kept.agg(F.max(F.to_date("received_at"))).first()[0]
    chosen = stale.select(
        "property_id", F.lit(None).cast("long").alias("snapshot_id"), F.lit(last_day).cast("date").alias("as_of"), F.lit("low").alias("quality")
    ).filter("as_of is not null")
    rows = rescore_matrix(w, chosen, spark.createDataFrame([], NO_BOOKS), w.floors, days)
    run_id = F.concat(F.lit("stale-"), F.date_format("as_of", "yyyyMMdd"))
    out = price_rescored(models.score(fit, rows), w.hotels).withColumns({"run_id": run_id, "batch_id": F.lit(None).cast("long")}).select(*PUBLISHED_COLUMNS)
    return materialise(out if published is None else published.unionByName(out))
