"""Pricing jobs: repricing stored forecasts, pricing the next nights, and the prediction matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import calendar_columns, flag
from roomcast.operators import clean, pricing
from roomcast.plans.base import Workload, day
from roomcast.plans.reports import baseline_table

REPRICE_COLUMNS = ["forecast_id", "property_id", "stay_date", *pricing.PRICED_COLUMNS]


def _stored_forecasts(w: Workload) -> DataFrame:
    f = w.t.published_forecasts.select(
        "forecast_id", "property_id", "stay_date", "days_ahead", "stage1_occ", "bob_occ", "pace_gap", "pickup_velocity",
        "floor_price", "is_bank_holiday", "is_local_event",
    )
    return f.join(w.hotels.select("property_id", "capacity"), "property_id", "left")


def reprice_annual_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts recomputed under the training-run policy."""
    w = Workload(spark, folder)
    return pricing.reprice(_stored_forecasts(w), pricing.ANNUAL).select(*REPRICE_COLUMNS)


def reprice_daily_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts recomputed under the morning-rescore policy."""
    w = Workload(spark, folder)
    return pricing.reprice(_stored_forecasts(w), pricing.DAILY).select(*REPRICE_COLUMNS)


NEXT_NIGHTS_COLUMNS = [
    "property_id", "stay_date", "days_ahead", "stage1_occ", "bob_occ", "pace_gap", "pickup_velocity", "pace_adj", "bob_adj",
    "predicted_occ", "predicted_rooms", "occ_low", "occ_high", "rate_tier", "floor_price", "recommended_rate",
    "is_bank_holiday", "is_local_event", "data_quality",
]


def stage_one_baseline(nights: DataFrame, baseline: DataFrame) -> DataFrame:
    """Seasonal-baseline occupancy per night: month and weekday cell, else the weekday-only profile.

    Nights with neither are dropped.
    """
    cells = baseline.filter(F.col("month").isNotNull()).select(
        "property_id", F.col("month").alias("__m"), F.col("day_of_week").alias("__dow"), F.col("mean_occ").alias("__cell")
    )
    weekdays = baseline.filter(F.col("month").isNull()).select(
        "property_id", F.col("day_of_week").alias("__dow"), F.col("mean_occ").alias("__wd")
    )
    out = nights.withColumns({"__m": F.month("stay_date"), "__dow": F.weekday("stay_date")})
    out = out.join(cells, ["property_id", "__m", "__dow"], "left").join(weekdays, ["property_id", "__dow"], "left")
    out = out.withColumn("stage1_occ", F.coalesce("__cell", "__wd")).filter(F.col("stage1_occ").isNotNull())
    return out.drop("__m", "__dow", "__cell", "__wd")


def price_next_nights_table(w: Workload, as_of: dt.date, days: int = 60, baseline_year: int = 2024) -> DataFrame:
    chosen = w.latest_snapshot(as_of).filter(F.col("snapshot_id").isNotNull()).withColumn("as_of", F.lit(as_of))
    books = clean.clean_pickup(clean.snapshot_rows(w.t.booking_snapshots, chosen), w.hotels, w.occupancy)
    return price_nights(w, chosen, books, days, baseline_year, w.floors_between(as_of, as_of + dt.timedelta(days=days)))


def price_nights(w: Workload, chosen: DataFrame, books: DataFrame, days: int = 60, baseline_year: int = 2024, floors: DataFrame | None = None) -> DataFrame:
    """Price nights as_of..as_of+days for each chosen (property_id, snapshot_id, quality, as_of) row.

    `books` holds clean pickup rows of the chosen snapshots; a property with a
    NULL snapshot is priced without bookings. Stage one is the seasonal
    baseline; the daily policy corrects and prices it.
    """
    nights = chosen.select(
        "property_id", "snapshot_id", "quality", "as_of",
        F.explode(F.sequence(F.col("as_of"), F.date_add(F.col("as_of"), days))).alias("stay_date"),
    )
    nights = stage_one_baseline(nights, baseline_table(w.occupancy, baseline_year))
    books = books.select("snapshot_id", "stay_date", "bob_occ", "pace_gap", "pickup_velocity")
    rows = nights.join(books, ["snapshot_id", "stay_date"], "left")
    rows = clean.attach_flags(rows, "stay_date", w.calendar, {"is_bank_holiday": "bank_holiday", "is_local_event": "local_event"})
    if floors is None:
        first, last = chosen.agg(F.min("as_of"), F.date_add(F.max("as_of"), days)).first()
        floors = w.floors if first is None else w.floors_between(first, last)
    floors = floors.select("property_id", F.col("night").alias("stay_date"), "floor_price")
    rows = rows.join(floors, ["property_id", "stay_date"], "left").join(w.hotels.select("property_id", "capacity"), "property_id")
    rows = rows.withColumn("days_ahead", F.datediff("stay_date", "as_of"))
    priced = pricing.reprice(rows, pricing.DAILY, snapshot_quality=F.col("quality"))
    return priced.select(*NEXT_NIGHTS_COLUMNS)


def price_next_nights(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Recommended rate for each property and each night of the next 60 days."""
    return price_next_nights_table(Workload(spark, folder), as_of)


def promotion_gate(spark: SparkSession, folder: str, tolerance: float = 0.02) -> DataFrame:
    """Whether each training run may be promoted against the incumbent promoted training run.

    The run table is fixed-size metadata (one row per run), so its single
    ordered window is cheap.
    """
    runs = Workload(spark, folder).t.model_runs.filter(F.col("stage2_regime") == "annual")
    return gate_runs(runs, tolerance)


def gate_runs(runs: DataFrame, tolerance: float) -> DataFrame:
    w = Window.orderBy("trained_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    promoted = F.col("promoted")
    runs = runs.withColumns(
        {
            "incumbent_run_id": F.last(F.when(promoted, F.col("run_id")), ignorenulls=True).over(w),
            "__inc_key": F.last(F.when(promoted, F.struct("trained_at", "run_id", "mae_operational")), ignorenulls=True).over(w),
        }
    )
    inc_mae = F.col("__inc_key.mae_operational")
    mae = F.col("mae_operational")
    promote = mae.isNull() | F.col("incumbent_run_id").isNull() | inc_mae.isNull() | (mae <= inc_mae + tolerance)
    return runs.select("run_id", "trained_at", "incumbent_run_id", "mae_operational", inc_mae.alias("incumbent_mae"), promote.alias("promote"))


MATRIX_COLUMNS = [
    "property_id", "stay_date", "month", "day_of_week", "is_weekend", "is_high_season", "days_ahead", "bob_sold", "bob_occ",
    "pickup_velocity", "available_rooms", "stly_sold", "pace_gap", "cs_occ", "cs_adr", "b_occ", "b_adr", "floor_price", "season",
    "is_bank_holiday", "is_cultural_holiday", "is_local_event", "occ_rate",
]
CALENDAR_KINDS = {"is_bank_holiday": "bank_holiday", "is_cultural_holiday": "cultural_holiday", "is_local_event": "local_event"}
# August counts as high season for future nights (months 4-12).
PREDICTION_HIGH_MONTHS = (4, 5, 6, 7, 8, 9, 10, 11, 12)


def prediction_matrix_table(w: Workload, as_of: dt.date) -> DataFrame:
    rows = w.latest_pickup(as_of)
    budget = w.budget.select("property_id", F.col("target_date").alias("stay_date"), "cs_occ", "cs_adr", "b_occ", "b_adr")
    year = dt.timedelta(days=366)  # a snapshot looks ahead a year at most
    floors = w.floors_between(as_of - year, as_of + year).select("property_id", F.col("night").alias("stay_date"), "floor_price", "season")
    rows = rows.join(budget, ["property_id", "stay_date"], "left").join(floors, ["property_id", "stay_date"], "left")
    rows = clean.attach_flags(rows, "stay_date", w.calendar, CALENDAR_KINDS)
    cal = calendar_columns("stay_date", PREDICTION_HIGH_MONTHS)
    rows = rows.withColumns({k: cal[k] for k in ("month", "day_of_week", "is_weekend", "is_high_season")})
    rows = rows.withColumn("occ_rate", F.lit(None).cast("double"))
    return rows.select(*MATRIX_COLUMNS)


def prediction_matrix(spark: SparkSession, folder: str, as_of: dt.date = day("2025-12-31")) -> DataFrame:
    """Future-night feature rows from the latest bookings, budget, floors and calendar flags."""
    return prediction_matrix_table(Workload(spark, folder), as_of)
