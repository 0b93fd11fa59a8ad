"""Seasonality jobs: the per-property seasonal model, its decomposition and comparisons with the tree ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import clip, round_even
from roomcast.operators import seasonal
from roomcast.operators.factors import multiplicative_factors
from roomcast.plans.base import Workload, month_start
from roomcast.session import materialise
from roomcast.plans.cleaning import holiday_windows
from roomcast.plans.forecasting import ANNUAL_AS_OF, FULL, annual_forecast_table, training_matrix_table

HORIZON = 366


def holiday_nights(w: Workload) -> DataFrame:
    """Nights covered by a bank-holiday window (the day and the day after), and local-event nights."""
    cal = w.calendar
    hol = cal.filter(F.col("kind") == "bank_holiday").select("property_id", F.explode(F.array(F.col("night"), F.date_add("night", 1))).alias("stay_date"))
    hol = hol.distinct().withColumn("is_holiday", F.lit(1))
    evt = cal.filter(F.col("kind") == "local_event").select("property_id", F.col("night").alias("stay_date")).distinct().withColumn("is_event", F.lit(1))
    return hol.join(evt, ["property_id", "stay_date"], "full_outer").fillna(0, ["is_holiday", "is_event"])


def with_regressors(nights: DataFrame, w: Workload) -> DataFrame:
    out = nights.join(holiday_nights(w), ["property_id", "stay_date"], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ("is_holiday", "is_event")})


def fitted_seasonal(w: Workload) -> tuple[DataFrame, DataFrame]:
    """(history with regressors, per-property model) for nights with known occupancy."""
    history = w.occupancy.filter(F.col("occ_rate").isNotNull()).select("property_id", "stay_date", F.col("occ_rate").alias("y"))
    history = with_regressors(history, w)
    # The coefficient table is one row per property; materialise it once so
    # the fit is not rerun for every use of the model.
    return history, materialise(seasonal.fit(history))


def future_nights(model: DataFrame, days: int = HORIZON) -> DataFrame:
    return model.select("property_id", F.explode(F.sequence(F.date_add("history_end", 1), F.date_add("history_end", days))).alias("stay_date"))


SEASONAL_COLUMNS = ["property_id", "stay_date", "yhat", "trend", "yearly", "weekly", "holidays", "is_holiday", "is_event"]


def seasonal_forecast_table(w: Workload) -> DataFrame:
    _, model = fitted_seasonal(w)
    nights = with_regressors(future_nights(model), w)
    out = seasonal.predict(nights, model.drop("history_end"))
    return out.withColumn("yhat", clip("yhat")).select(*SEASONAL_COLUMNS)


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per-property seasonal-model forecast of the year after each history, clipped to 0..1."""
    return seasonal_forecast_table(Workload(spark, folder))


def decomposition_table(w: Workload, lower_q: float = 0.1, upper_q: float = 0.9) -> DataFrame:
    history, model = fitted_seasonal(w)
    fitted_hist = seasonal.predict(history, model.drop("history_end"))
    resid = fitted_hist.groupBy("property_id").agg(
        F.percentile(F.col("y") - F.col("yhat"), lower_q).alias("__lo"), F.percentile(F.col("y") - F.col("yhat"), upper_q).alias("__hi")
    )
    future = seasonal.predict(with_regressors(future_nights(model), w), model.drop("history_end")).withColumn("y", F.lit(None).cast("double"))
    rows = fitted_hist.withColumn("is_forecast", F.lit(False)).unionByName(future.withColumn("is_forecast", F.lit(True)))
    rows = rows.join(resid, "property_id")
    return rows.select(
        "property_id", "stay_date", "is_forecast", F.col("y").alias("actual"), "trend", "yearly", "weekly", "holidays", "yhat",
        clip(F.col("yhat") + F.col("__lo")).alias("yhat_lower"), clip(F.col("yhat") + F.col("__hi")).alias("yhat_upper"),
    )


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, yearly, weekly and holiday components per night of history and a year ahead, with bounds."""
    return decomposition_table(Workload(spark, folder))


def seasonal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yearly effect per month (over the year ahead) and weekly effect per weekday (over 28 days), in points."""
    d = decomposition_table(Workload(spark, folder)).filter("is_forecast")
    first = Window.partitionBy("property_id").orderBy("stay_date")
    d = d.withColumn("__n", F.row_number().over(first))
    months = d.groupBy("property_id", F.month("stay_date").alias("period")).agg(F.avg("yearly").alias("__m")).withColumn("grain", F.lit("month"))
    days = d.filter(F.col("__n") <= 28).groupBy("property_id", F.weekday("stay_date").alias("period")).agg(F.avg("weekly").alias("__m")).withColumn("grain", F.lit("weekday"))
    both = months.unionByName(days)
    g = Window.partitionBy("property_id", "grain")
    both = both.withColumn("effect_pp", round_even((F.col("__m") - F.avg("__m").over(g)) * 100.0, 2))
    peak = Window.partitionBy("property_id", "grain").orderBy(F.col("effect_pp").desc(), "period")
    trough = Window.partitionBy("property_id", "grain").orderBy(F.col("effect_pp").asc(), "period")
    both = both.withColumns({"is_peak": F.row_number().over(peak) == 1, "is_trough": F.row_number().over(trough) == 1})
    lift = both.filter(F.col("grain") == "weekday").groupBy("property_id").agg(
        round_even(F.avg(F.when(F.col("period") >= 5, F.col("effect_pp"))) - F.avg(F.when(F.col("period") <= 4, F.col("effect_pp"))), 2).alias("weekend_lift_pp")
    )
    return both.join(lift, "property_id", "left").select("property_id", "grain", "period", "effect_pp", "is_peak", "is_trough", "weekend_lift_pp")


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trend per week (labelled by its closing Sunday), forecast weeks marked, and the trend's direction."""
    d = decomposition_table(Workload(spark, folder))
    end = d.filter(~F.col("is_forecast")).groupBy("property_id").agg(F.max("stay_date").alias("__end"))
    week = F.next_day(F.date_sub("stay_date", 1), "Sun")
    weeks = d.groupBy("property_id", week.alias("week_ending")).agg(F.avg("trend").alias("trend_level")).join(end, "property_id")
    weeks = weeks.withColumn("is_forecast", F.col("week_ending") > F.col("__end"))
    levels = weeks.groupBy("property_id").agg(
        F.min_by("trend_level", "week_ending").alias("start_level"),
        F.max_by(F.when(~F.col("is_forecast"), F.col("trend_level")), F.when(~F.col("is_forecast"), F.col("week_ending"))).alias("end_level"),
        F.max_by("trend_level", "week_ending").alias("forecast_end_level"),
    )
    out = weeks.join(levels, "property_id").withColumn(
        "direction", F.when(F.col("forecast_end_level") > F.col("start_level"), "up").otherwise("stable")
    )
    return out.select("property_id", "week_ending", "trend_level", "is_forecast", "start_level", "end_level", "forecast_end_level", "direction")


def agreement_table(w: Workload) -> DataFrame:
    seasonal_fc = seasonal_forecast_table(w).select("property_id", "stay_date", F.col("yhat").alias("seasonal_occ"))
    ensemble = annual_forecast_table(w, ANNUAL_AS_OF, FULL).select("property_id", "stay_date", F.col("stage1_occ").alias("ensemble_occ"))
    rows = seasonal_fc.join(ensemble, ["property_id", "stay_date"]).join(w.hotels.select("property_id", "capacity"), "property_id")
    rows = rows.withColumns(
        {
            "occ_diff": F.col("seasonal_occ") - F.col("ensemble_occ"),
            "seasonal_rooms": F.rint(F.col("seasonal_occ") * F.col("capacity")).cast("int"),
            "ensemble_rooms": F.rint(F.col("ensemble_occ") * F.col("capacity")).cast("int"),
        }
    ).drop("capacity")
    gap = round_even(F.abs(F.col("seasonal_occ") - F.col("ensemble_occ")) * 100.0, 1)
    return rows.withColumns({"gap_pp": gap}).withColumns(
        {"agree": F.col("gap_pp") < 10, "confidence": F.when(F.col("gap_pp") < 10, "high").otherwise("low")}
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal against tree-ensemble forecast per night: gap in points, agreement within ten, and a per-property summary."""
    rows = agreement_table(Workload(spark, folder))
    p = Window.partitionBy("property_id")
    return rows.withColumns(
        {
            "n_nights": F.count(F.lit(1)).over(p),
            "n_agree": F.sum(F.col("agree").cast("int")).over(p),
            "mean_gap_pp": F.avg("gap_pp").over(p),
        }
    ).withColumn("pct_agree", round_even(F.col("n_agree") / F.col("n_nights") * 100.0, 1))


def agreement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: how often the seasonal and tree-ensemble forecasts agree within ten points, over which nights."""
    return seasonal.agreement_summary(agreement_table(Workload(spark, folder)))


def monthly_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean of each model's forecast and its distance from the same month's actual last year."""
    w = Workload(spark, folder)
    rows = agreement_table(w).withColumn("month", month_start("stay_date"))
    monthly = rows.groupBy("property_id", "month").agg(
        F.avg("seasonal_occ").alias("seasonal_occ"), F.avg("ensemble_occ").alias("ensemble_occ"), F.count(F.lit(1)).alias("n_nights")
    )
    actual = w.occupancy.groupBy("property_id", F.add_months(month_start("stay_date"), 12).alias("month")).agg(F.avg("occ_rate").alias("actual_last_year"))
    out = monthly.join(actual, ["property_id", "month"], "left")
    return out.withColumns(
        {
            "seasonal_abs_diff": F.abs(F.col("seasonal_occ") - F.col("actual_last_year")),
            "ensemble_abs_diff": F.abs(F.col("ensemble_occ") - F.col("actual_last_year")),
        }
    )


def multiplicative_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """By which factors year, month, weekday and holidays multiply a property's occupancy, and what remains each night."""
    w = Workload(spark, folder)
    holidays = holiday_windows(spark, folder).select("property_id", F.col("night").alias("stay_date")).distinct().withColumn("is_holiday", F.lit(1))
    nights = training_matrix_table(w).select("property_id", "stay_date", "occ_rate").join(holidays, ["property_id", "stay_date"], "left")
    return multiplicative_factors(nights.fillna({"is_holiday": 0}))
