"""Forecasting jobs: training matrix, model fits and validation, the annual run and the daily rescore."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import round_even
from roomcast.operators import clean, models, pricing, timeseries
from roomcast.plans.base import Workload, day
from roomcast.plans.pricing import CALENDAR_KINDS, PREDICTION_HIGH_MONTHS, prediction_matrix_table
from roomcast.plans.reports import anomalous_month_table, baseline_table
from roomcast.session import ensure_checkpoint_dir, materialise

FULL = models.ModelParams()
ANNUAL_AS_OF = day("2025-12-31")
# Defaults for features a future night lacks (no budget row yet).
FEATURE_DEFAULTS = {"cs_occ": 0.70, "cs_adr": 75.0, "b_occ": 0.75, "b_adr": 73.0}
# Weekday-median proxies that are missing for a weekday fall back to these.
PROXY_DEFAULTS = {"cs_occ": 0.70, "cs_adr": 75.0, "b_occ": 0.70, "b_adr": 75.0}
PROXIED = ("cs_occ", "cs_adr", "b_occ", "b_adr")

TRAINING_COLUMNS = [
    "property_id", "stay_date", "zone", "occ_rate", *[f for f in models.FEATURES], "own_rate", "compset_median", "h_adr",
    "price_pos", "occ_lag_7", "occ_lag_28", "occ_roll7",
]


def training_matrix_table(w: Workload, closures: DataFrame | None = None) -> DataFrame:
    """One row per property and night with a known occupancy.

    Zone A nights have a budget row for them as last year's date and take its
    market and budget figures; zone B nights (earlier, sparse years) take
    weekday medians of zone A. Rate shop, floors and calendar flags join by
    night; missing floors use the weekday default with season 'low'. Closed
    months (all nights at zero) are left out, and so are the nights of `closures`,
    periods (property_id, first, last) such as a refurbishment or an opening phase.
    """
    occ = w.occupancy.filter(F.col("occ_rate").isNotNull())
    if closures is not None:
        occ = clean.outside_periods(occ, closures)
    closed = occ.groupBy("property_id", "year", "month").agg(F.max("occ_rate").alias("__max")).filter(F.col("__max") == 0)
    occ = occ.join(closed.select("property_id", "year", "month"), ["property_id", "year", "month"], "left_anti")
    rows = occ.select("property_id", "stay_date", "occ_rate", "month", F.col("day_of_week").alias("dow"), "is_weekend", "is_high_season")
    budget = w.budget.select("property_id", F.col("ly_date").alias("stay_date"), *PROXIED, "h_adr")
    budget = timeseries.keep_first(budget, ["property_id"], ["stay_date"], [F.col("cs_occ").asc_nulls_last()])
    rows = rows.join(budget.withColumn("__a", F.lit(True)), ["property_id", "stay_date"], "left")
    rows = rows.withColumn("zone", F.when(F.col("__a"), "A").otherwise("B")).drop("__a")
    proxies = rows.filter(F.col("zone") == "A").groupBy("property_id", "dow").agg(*[F.median(c).alias(f"__p_{c}") for c in PROXIED])
    rows = rows.join(proxies, ["property_id", "dow"], "left")
    rows = rows.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__p_{c}"), F.lit(PROXY_DEFAULTS[c])) for c in PROXIED}
    ).drop(*[f"__p_{c}" for c in PROXIED])
    shop = w.rate_shop.select("property_id", F.col("shop_date").alias("stay_date"), "own_rate", "compset_median")
    rows = rows.join(shop, ["property_id", "stay_date"], "left")
    floors = w.floors_of_history.select("property_id", F.col("night").alias("stay_date"), "floor_price", "season")
    rows = rows.join(floors, ["property_id", "stay_date"], "left")
    rows = rows.withColumns(
        {
            "floor_price": F.coalesce(F.col("floor_price"), models.default_floor(F.col("dow"))),
            "season": F.coalesce(F.col("season"), F.lit("low")),
        }
    )
    rows = clean.attach_flags(rows, "stay_date", w.calendar, CALENDAR_KINDS)
    key = ["property_id"]
    rows = timeseries.add_lags(rows, key, "stay_date", "occ_rate", (7, 28))
    rows = rows.withColumn("occ_roll7", timeseries.rolling_mean(key, "stay_date", "occ_rate", 7, 3))
    own = F.coalesce(F.col("own_rate"), F.col("h_adr"))
    rows = rows.withColumn("price_pos", round_even(F.try_divide(own, F.col("cs_adr")), 3))
    return rows.select(*TRAINING_COLUMNS)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled feature table the occupancy models train on."""
    return training_matrix_table(Workload(spark, folder))


def fitted(w: Workload, params: models.ModelParams, exclude: tuple[dt.date, dt.date] | None = None) -> models.FittedModels:
    """The two models for the training matrix as it is now, optionally leaving a date range out.

    Models are saved under a name made from the training rows and the parameters,
    so every job over the same data loads the same models, and changed data gets
    new ones.
    """
    train = training_matrix_table(w)
    if exclude is not None:
        train = train.filter(~F.col("stay_date").between(F.lit(exclude[0]), F.lit(exclude[1])))
    train = materialise(train)
    rows = F.xxhash64("property_id", "stay_date", models.TARGET, *models.FEATURES).cast("decimal(38,0)")
    n, total = train.agg(F.count(F.lit(1)), F.sum(rows)).first()
    name = "fit-" + hashlib.md5(f"{params} {n} {total}".encode()).hexdigest()
    saved = models.load_models(w.spark, model_root(w.spark), name)
    if saved is None:
        saved = models.fit_models(train, params)
        models.save_models(saved, model_root(w.spark), name)
    saved.n_training_rows = n
    return saved


def run_id_for(kind: str, as_of: dt.date) -> str:
    """Run ids come from the run date, so a rerun of the same day rewrites the same run."""
    return f"{kind}-{as_of:%Y%m%d}"


def model_root(spark: SparkSession) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), "models")


def fit_occupancy_models(spark: SparkSession, folder: str, as_of: dt.date = ANNUAL_AS_OF, params: models.ModelParams = FULL) -> DataFrame:
    """Train the pooled boosted and forest regressors, save them under the run id, and describe the fit."""
    w = Workload(spark, folder)
    m = fitted(w, params)
    run_id = run_id_for("train", as_of)
    path = models.save_models(m, model_root(spark), run_id)
    train = models.score(m, training_matrix_table(w))
    s, _ = models.blend("annual")
    stats = train.agg(
        F.avg(F.abs(F.col("occ_rate") - models.clip(F.col("gbt_pred")))).alias("boosted_train_mae"),
        F.avg(F.abs(F.col("occ_rate") - s)).alias("blend_train_mae"),
        F.count(F.lit(1)).alias("n_training_rows"),
        F.count_distinct("property_id").alias("n_properties"),
    )
    return stats.select(
        F.lit(run_id).alias("run_id"), F.lit(params.gbt_trees).alias("boosted_trees"), F.lit(params.rf_trees).alias("forest_trees"),
        "n_training_rows", "n_properties", "boosted_train_mae", "blend_train_mae", F.lit(path).alias("model_path"),
    )


def holdout_table(w: Workload, params: models.ModelParams) -> DataFrame:
    train = materialise(training_matrix_table(w))  # read once per fold and model
    parts = None
    for fold, start, end in models.FOLDS:
        m = fitted(w, params, (start, end))
        test = train.filter(F.col("stay_date").between(F.lit(start), F.lit(end)))
        part = models.fold_metrics(models.score(m, test), fold).withColumns({"date_from": F.lit(start), "date_to": F.lit(end)})
        parts = part if parts is None else parts.unionByName(part)
    per_model = Window.partitionBy("model")
    operational = F.avg(F.when(F.col("fold") >= 2, F.col("mae"))).over(per_model)
    return parts.select(
        "model", "fold", "date_from", "date_to", "n_test", "mae", "r2",
        operational.alias("mae_operational"),
        F.avg("mae").over(per_model).alias("mae_all_folds"),
        F.avg("r2").over(per_model).alias("r2_mean"),
        ((1 - operational) * 100).alias("occ_accuracy_pct"),
    )


def holdout_validate(spark: SparkSession, folder: str, params: models.ModelParams = FULL) -> DataFrame:
    """MAE and R-squared per fold (each trained on all other nights), and the operational MAE."""
    return holdout_table(Workload(spark, folder), params)


def feature_importance(spark: SparkSession, folder: str, params: models.ModelParams = FULL) -> DataFrame:
    """The thirteen features ranked by impurity importance in each fitted model."""
    w = Workload(spark, folder)
    return models.importances(fitted(w, params), spark)


def future_features(df: DataFrame) -> DataFrame:
    """Fill features a future night lacks: market and budget defaults, weekday floor."""
    out = df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in FEATURE_DEFAULTS.items()})
    return out.withColumn("floor_price", F.coalesce(F.col("floor_price"), models.default_floor(F.col("dow"))))


FORECAST_COLUMNS = [
    "run_id", "property_id", "stay_date", "days_ahead", "stage1_occ", "pace_adj", "bob_adj", "predicted_occ", "predicted_rooms",
    "occ_low", "occ_high", "recommended_rate", "rate_tier", "floor_price", "bob_occ", "pace_gap", "pickup_velocity",
    "is_bank_holiday", "is_local_event", "data_quality",
]


def correct_opening(df: DataFrame, months: DataFrame, baseline: DataFrame) -> DataFrame:
    """Nights in a flagged month move toward the seasonal baseline: s = 0.4 s + 0.6 reference."""
    flagged = months.select("property_id", "month").withColumn("__flag", F.lit(True))
    cells = baseline.filter(F.col("month").isNotNull()).select("property_id", "month", F.col("day_of_week").alias("dow"), F.col("mean_occ").alias("__ref"))
    out = df.join(flagged, ["property_id", "month"], "left").join(cells, ["property_id", "month", "dow"], "left")
    s = F.when(F.col("__flag") & F.col("__ref").isNotNull(), 0.4 * F.col("stage1_occ") + 0.6 * F.col("__ref")).otherwise(F.col("stage1_occ"))
    return out.withColumn("stage1_occ", s).drop("__flag", "__ref")


def validated_error(w: Workload) -> float:
    """Mean error over all holdout folds of the newest training run that has one, else the policy's half-width."""
    runs = w.t.model_runs.where((F.col("stage2_regime") == "annual") & F.col("mae_all_folds").isNotNull())
    newest = runs.orderBy(F.desc("trained_at"), F.desc("run_id")).select("mae_all_folds").first()
    return newest[0] if newest else pricing.ANNUAL.half_width


def annual_forecast_table(w: Workload, as_of: dt.date, params: models.ModelParams = FULL, scores: DataFrame | None = None) -> DataFrame:
    """Corrected and priced nights; `scores` are the two models' stored scores, without them the models score the nights here.

    The band's half-width is 1.5 x the spread between the two models, at least the
    error measured in validation.
    """
    min_half_width = validated_error(w)
    matrix = future_features(prediction_matrix_table(w, as_of).withColumnRenamed("day_of_week", "dow"))
    if scores is None:
        scored = models.score(fitted(w, params), matrix)
    else:
        stored = scores.select("property_id", "stay_date", F.col("boosted_occ").alias("gbt_pred"), F.col("forest_occ").alias("rf_pred"))
        scored = matrix.join(stored, ["property_id", "stay_date"])
    s, spread = models.blend("annual")
    scored = scored.withColumns({"stage1_occ": s, "__spread": spread})
    scored = correct_opening(scored, anomalous_month_table(w.occupancy, 2023, 0.20), baseline_table(w.occupancy, 2024))
    scored = scored.withColumn("__half", F.greatest(1.5 * F.col("__spread"), F.lit(min_half_width)))
    scored = scored.join(w.hotels.select("property_id", "capacity"), "property_id")
    priced = pricing.reprice(scored, pricing.ANNUAL, half_width=F.col("__half"))
    priced = priced.withColumns(
        {
            "run_id": F.lit(run_id_for("train", as_of)),
            "stage1_occ": round_even("stage1_occ", 4),
            "pace_gap": F.col("pace_gap").cast("int"),
            "is_bank_holiday": F.col("is_bank_holiday").cast("int"),
            "is_local_event": F.col("is_local_event").cast("int"),
        }
    )
    return priced.select(*FORECAST_COLUMNS)


def annual_forecast(spark: SparkSession, folder: str, as_of: dt.date = ANNUAL_AS_OF, params: models.ModelParams = FULL) -> DataFrame:
    """The training run's forecast: blended models, opening and booking corrections, prices and quality."""
    return annual_forecast_table(Workload(spark, folder), as_of, params)


RESCORE_AS_OF = day("2025-12-31")


def rescore_matrix(w: Workload, chosen: DataFrame, books: DataFrame, floors: DataFrame, days: int) -> DataFrame:
    """Feature rows for as_of..as_of+days of each (property_id, snapshot_id, quality, as_of), with the snapshot's bookings overlaid.

    `books` has clean pickup rows of the chosen snapshots; a property without one has
    the budgeted occupancy in their place.
    """
    nights = chosen.select(
        "property_id", "snapshot_id", "quality", "as_of", F.explode(F.sequence("as_of", F.date_add("as_of", days))).alias("stay_date")
    )
    rows = nights.join(books.select("snapshot_id", "stay_date", "bob_occ", "pace_gap", "pickup_velocity"), ["snapshot_id", "stay_date"], "left")
    budget = w.budget.select("property_id", F.col("target_date").alias("stay_date"), *PROXIED)
    floors = floors.select("property_id", F.col("night").alias("stay_date"), "floor_price", "season")
    rows = rows.join(budget, ["property_id", "stay_date"], "left").join(floors, ["property_id", "stay_date"], "left")
    rows = clean.attach_flags(rows, "stay_date", w.calendar, CALENDAR_KINDS)
    rows = rows.withColumns(
        {
            "month": F.month("stay_date"),
            "dow": F.weekday("stay_date"),
            "is_weekend": F.when(F.weekday("stay_date") >= 4, 1).otherwise(0),
            "is_high_season": F.when(F.month("stay_date").isin(*PREDICTION_HIGH_MONTHS), 1).otherwise(0),
            "days_ahead": F.datediff("stay_date", "as_of"),
        }
    )
    return future_features(rows.withColumn("bob_occ", F.coalesce(F.col("bob_occ"), F.col("b_occ"))))


def price_rescored(scored: DataFrame, hotels: DataFrame) -> DataFrame:
    """Corrected and priced nights from feature rows with both models' scores.

    A weak April forecast moves toward the budget: s = 0.4 s + 0.6 budget where s is below 0.45.
    """
    s, spread = models.blend("daily")
    scored = scored.withColumns({"stage1_occ": s, "__half": F.greatest(1.5 * spread, F.lit(pricing.DAILY.half_width))})
    april = (F.col("month") == 4) & (F.col("stage1_occ") < 0.45)
    scored = scored.withColumn("stage1_occ", F.when(april, 0.4 * F.col("stage1_occ") + 0.6 * F.col("b_occ")).otherwise(F.col("stage1_occ")))
    scored = scored.join(hotels.select("property_id", "capacity"), "property_id").withColumn("bob_quality", F.coalesce("quality", F.lit("low")))
    priced = pricing.reprice(scored, pricing.DAILY, snapshot_quality=F.col("bob_quality"), half_width=F.col("__half"))
    return priced.withColumns(
        {"stage1_occ": round_even("stage1_occ", 4), **{c: F.col(c).cast("int") for c in ("pace_gap", "is_bank_holiday", "is_local_event")}}
    )


def daily_rescore(spark: SparkSession, folder: str, as_of: dt.date = RESCORE_AS_OF, days: int = 60, params: models.ModelParams = FULL) -> DataFrame:
    """Morning rescore of the next 61 nights over the saved models with the freshest bookings."""
    w = Workload(spark, folder)
    chosen = w.latest_snapshot(as_of).withColumn("as_of", F.lit(as_of))
    books = clean.clean_pickup(clean.snapshot_rows(w.t.booking_snapshots, chosen), w.hotels, w.occupancy)
    rows = rescore_matrix(w, chosen, books, w.floors_between(as_of, as_of + dt.timedelta(days=days)), days)
    priced = price_rescored(models.score(fitted(w, params), rows), w.hotels)
    priced = priced.withColumns({"run_id": F.lit(run_id_for("rescore", as_of)), "scored_at": F.lit(f"{as_of} 06:00:00").cast("timestamp")})
    return priced.select(*FORECAST_COLUMNS, "bob_quality", "scored_at")
