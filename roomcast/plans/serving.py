"""Serving jobs: the current forecast, accuracy, dashboards, rate decisions, stores and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import round_even
from roomcast.operators import clean, serving
from roomcast.operators.pricing import PRICED_COLUMNS
from roomcast.plans.base import Workload, day, month_start
from roomcast.plans.pricing import price_next_nights_table

DASHBOARD_AS_OF = day("2025-10-15")


def current_table(w: Workload, extra: list[str] | None = None) -> DataFrame:
    return serving.current_predictions(w.t.published_forecasts, w.t.model_runs, extra=extra)


def current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows of each property's newest promoted run."""
    return current_table(Workload(spark, folder))


def accuracy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each night's actual occupancy against the current forecast."""
    w = Workload(spark, folder)
    return serving.accuracy_rows(current_table(w), w.occupancy)


def accuracy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast accuracy per property, overall and per rate tier."""
    w = Workload(spark, folder)
    return serving.accuracy_summary(serving.accuracy_rows(current_table(w), w.occupancy), w.hotels)


def dashboard_kpis(spark: SparkSession, folder: str, as_of: dt.date = DASHBOARD_AS_OF) -> DataFrame:
    """Headline forward-looking figures per property."""
    w = Workload(spark, folder)
    return serving.dashboard_kpis(current_table(w), w.hotels, as_of)


def highlights(spark: SparkSession, folder: str, as_of: dt.date = DASHBOARD_AS_OF) -> DataFrame:
    """Up to eight nights per property a revenue manager should look at first."""
    return serving.highlights(current_table(Workload(spark, folder)), as_of)


def latest_promoted_run(spark: SparkSession, folder: str) -> DataFrame:
    """The newest promoted run and the model metrics to show beside it."""
    return serving.latest_promoted_run(Workload(spark, folder).t.model_runs)


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest model runs, marking the most accurate."""
    return serving.run_history(Workload(spark, folder).t.model_runs)


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly view of the current forecast per property."""
    cur = current_table(Workload(spark, folder), extra=["pace_adj", "bob_adj"])
    tier = F.col("rate_tier")
    q = F.col("data_quality")
    return cur.groupBy("property_id", month_start("stay_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_nights"),
        F.avg("predicted_occ").alias("mean_occ"),
        F.avg("predicted_rooms").alias("mean_rooms"),
        F.avg("recommended_rate").alias("mean_rate"),
        *[F.count_if(tier == t).alias(f"n_{t}") for t in ("premium", "high", "standard", "value", "promotional")],
        *[F.count_if(q == v).alias(f"n_quality_{v}") for v in ("high", "medium", "low")],
        F.count_if(F.abs(F.col("pace_adj") + F.col("bob_adj")) > 0.001).alias("n_adjusted"),
    )


def forecast_window_stats(
    spark: SparkSession, folder: str, date_from: dt.date = day("2025-10-15"), date_to: dt.date = day("2025-12-31")
) -> DataFrame:
    """Figures for a chosen window of the current forecast per property."""
    cur = current_table(Workload(spark, folder)).filter(F.col("stay_date").between(F.lit(date_from), F.lit(date_to)))
    return cur.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_nights"),
        F.avg("predicted_occ").alias("mean_occ"),
        F.avg(F.coalesce(F.col("recommended_rate"), F.lit(0.0))).alias("mean_rate"),
        F.count_if(F.col("rate_tier").isin("high", "premium")).alias("n_strong"),
        F.count_if(F.col("is_local_event") == 1).alias("n_event"),
    )


def forecast_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean forecast occupancy beside the monthly mean budgeted occupancy."""
    w = Workload(spark, folder)
    fc = current_table(w).groupBy("property_id", month_start("stay_date").alias("month")).agg(F.avg("predicted_occ").alias("forecast_occ"))
    bud = w.budget.groupBy("property_id", month_start("target_date").alias("month")).agg(F.avg("b_occ").alias("budget_occ"))
    return fc.join(bud, ["property_id", "month"]).withColumn("gap", F.col("forecast_occ") - F.col("budget_occ"))


def record_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid incoming rate decisions linked to the current forecast row of their night."""
    w = Workload(spark, folder)
    return serving.record_decisions(w.t.rate_decisions, current_table(w))


def decision_board(spark: SparkSession, folder: str) -> DataFrame:
    """Each current forecast night with its latest valid decision, or pending."""
    w = Workload(spark, folder)
    return serving.decision_board(current_table(w), w.t.rate_decisions)


def decision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast nights per decision state per property."""
    w = Workload(spark, folder)
    return serving.decision_counts(serving.decision_board(current_table(w), w.t.rate_decisions))


def decision_log(
    spark: SparkSession, folder: str, date_from: dt.date = day("2025-06-01"), date_to: dt.date = day("2025-12-31"), action: str | None = None
) -> DataFrame:
    """The newest valid decisions per property within a night range."""
    return serving.decision_log(Workload(spark, folder).t.rate_decisions, date_from, date_to, action)


RESCORE_AS_OF = day("2025-06-30")
UPSERT_KEY = ["run_id", "property_id", "stay_date"]
UPSERT_UPDATED = ["predicted_occ", "predicted_rooms", "recommended_rate", "rate_tier", "pace_adj", "bob_adj", "data_quality"]


def rescore_run_id(as_of: dt.date) -> str:
    """Run id derived from the scoring date, so a replayed rescore writes the same rows."""
    return f"rescore-{as_of:%Y%m%d}"


def upsert_predictions(spark: SparkSession, folder: str, as_of: dt.date = RESCORE_AS_OF) -> DataFrame:
    """The forecast table after merging a newly priced batch under its run id."""
    w = Workload(spark, folder)
    batch = price_next_nights_table(w, as_of).withColumn("run_id", F.lit(rescore_run_id(as_of)))
    merged = serving.merge_by_key(w.t.published_forecasts, batch, UPSERT_KEY, UPSERT_UPDATED, ["occ_low", "occ_high"])
    return merged.select(*UPSERT_KEY, "predicted_occ", "predicted_rooms", "occ_low", "occ_high", "recommended_rate", "rate_tier", "pace_adj", "bob_adj", "data_quality")


ACTUALS_KEY = ["property_id", "stay_date"]


def actuals_rows(df: DataFrame) -> DataFrame:
    """Actuals store layout: counts truncated to integers, percent to one decimal."""
    return df.select(
        "property_id", "stay_date", "occ_rate",
        F.col("rooms_let").cast("int").alias("rooms_let"),
        F.col("tot_rooms").cast("int").alias("tot_rooms"),
        F.col("avl").cast("int").alias("avl"),
        round_even("occ_pct", 1).alias("occ_pct"),
        (F.col("is_interpolated") == 1).alias("is_interpolated"),
    )


def upsert_actuals(
    spark: SparkSession, folder: str, date_from: dt.date = day("2024-12-01"), date_to: dt.date = day("2025-01-31"),
    revised_file: str = "occupancy_2024_rev2.xlsx",
) -> DataFrame:
    """The actuals store after loading a batch of re-exported nights over a store built without the re-export."""
    w = Workload(spark, folder)
    lines = w.t.occupancy_lines
    revised = F.col("report_file") == F.concat(F.lit("exports/"), F.col("property_id"), F.lit(f"/{revised_file}"))
    store = actuals_rows(clean.clean_occupancy(lines.filter(~revised), w.hotels))
    batch = actuals_rows(w.occupancy.filter(F.col("stay_date").between(F.lit(date_from), F.lit(date_to))))
    merged = serving.merge_by_key(store, batch, ACTUALS_KEY, ["occ_rate", "rooms_let", "tot_rooms", "occ_pct"], ["avl", "is_interpolated"])
    return merged.select("property_id", "stay_date", "occ_rate", "rooms_let", "tot_rooms", "avl", "occ_pct", "is_interpolated")


RUN_COLUMNS = ["run_id", "trained_at", "stage2_regime", "promoted", "mae_operational", "features"]


def register_runs(spark: SparkSession, folder: str, stored_before: dt.date = day("2025-09-01")) -> DataFrame:
    """The run table after appending runs whose id is not stored yet."""
    runs = Workload(spark, folder).t.model_runs.select(*RUN_COLUMNS)
    store = runs.filter(F.col("trained_at") < F.lit(stored_before).cast("timestamp"))
    return serving.append_new(store, runs, ["run_id"])


def export_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The current forecast as flat rows with percentages as two-decimal text."""
    return serving.export_rows(current_table(Workload(spark, folder)))


def write_export(rows: DataFrame, path: str) -> None:
    """One headed CSV file per property (a property's rows are few, so one task each)."""
    rows.repartition("property_id").write.mode("overwrite").partitionBy("property_id").option("header", True).csv(path)


def recent_actuals(
    spark: SparkSession, folder: str, date_from: dt.date = day("2025-01-01"), date_to: dt.date = day("2025-12-31"), limit: int = 500
) -> DataFrame:
    """The latest nightly actuals per property in a date range, newest first."""
    from pyspark.sql import Window

    occ = Workload(spark, folder).occupancy.filter(F.col("stay_date").between(F.lit(date_from), F.lit(date_to)))
    win = Window.partitionBy("property_id").orderBy(F.col("stay_date").desc())
    occ = occ.withColumn("position", F.row_number().over(win).cast("int")).filter(F.col("position") <= limit)
    return occ.select("property_id", "position", "stay_date", "occ_rate", "rooms_let", "tot_rooms", "is_interpolated")


PRICED = PRICED_COLUMNS
