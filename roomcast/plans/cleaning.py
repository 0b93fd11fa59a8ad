"""Jobs that turn raw exports into the cleaned daily tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import clean, timeseries
from roomcast.operators.report_cells import report_cells
from roomcast.plans.base import Workload


def clean_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gap-filled hotel-total occupancy per property and night."""
    return Workload(spark, folder).occupancy


def clean_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired 2026 budget per property and target night with RevPAR and gaps."""
    return Workload(spark, folder).budget


def clean_rate_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric rate-shop prices, ranks and holiday flags per property and shopping night."""
    return Workload(spark, folder).rate_shop


def fill_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-shop prices with row-wise gap filling and carried price ranks."""
    return clean.fill_rate_gaps(Workload(spark, folder).rate_shop)


def clean_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Booking position, pickup velocity and pace per valid snapshot and future night."""
    return Workload(spark, folder).pickup


def misfiled_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files filed under a property whose name they do not carry."""
    w = Workload(spark, folder)
    return clean.misfiled_snapshots(w.t.booking_snapshots, w.hotels)


def clean_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    """Floor rates by property, season, room type and weekday."""
    return Workload(spark, folder).rate_card


def expand_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flagged nights per property and calendar kind."""
    return Workload(spark, folder).calendar


def floor_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Season and reference-room floor price for every night of 2025-2026."""
    return Workload(spark, folder).floors


def normalise_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One dated, rated, normalised text per guest review."""
    return Workload(spark, folder).reviews


def competitor_prices_long(spark: SparkSession, folder: str) -> DataFrame:
    """One numeric row per property, shopping night and competitor."""
    return clean.competitor_prices_long(Workload(spark, folder).t.rate_shop)


def latest_snapshot(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Newest usable snapshot per hotel at a date, with staleness and quality."""
    return Workload(spark, folder).latest_snapshot(as_of)


def occupancy_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Row-based occupancy lags and trailing means per property."""
    occ = Workload(spark, folder).occupancy.select("property_id", "stay_date", "occ_rate")
    key = ["property_id"]
    df = timeseries.add_lags(occ, key, "stay_date", "occ_rate", (7, 28))
    df = df.withColumns(
        {
            "occ_roll7": timeseries.rolling_mean(key, "stay_date", "occ_rate", 7, 3),
            "occ_roll7_full": timeseries.rolling_mean(key, "stay_date", "occ_rate", 7, 7),
            "occ_roll30_full": timeseries.rolling_mean(key, "stay_date", "occ_rate", 30, 30),
        }
    )
    return df.select("property_id", "stay_date", "occ_rate", "occ_lag_7", "occ_lag_28", "occ_roll7", "occ_roll7_full", "occ_roll30_full")


def holiday_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct bank holiday covering the day itself and the day after."""
    cal = Workload(spark, folder).calendar.filter(F.col("kind") == "bank_holiday")
    rows = cal.select("property_id", F.col("night").alias("holiday")).distinct()
    rows = rows.select("property_id", "holiday", F.explode(F.array(F.lit(0), F.lit(1))).alias("day_offset"))
    return rows.select("property_id", "holiday", "day_offset", F.date_add("holiday", F.col("day_offset")).alias("night"))


def raw_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated figure of the source workbooks, as one long table."""
    return report_cells(Workload(spark, folder).t.workbook_rows)
