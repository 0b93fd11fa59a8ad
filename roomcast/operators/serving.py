"""Serving operators over the published forecast, the run table and the decision log.

Per-property limits are `row_number` filters; Spark plans `row_number() <= k`
as a group limit that keeps only k rows per group before the shuffle, so a
property with a very long history does not pull all of it into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import VALID_ACTIONS, normalise_action, round_even
from roomcast.operators.timeseries import keep_first

CURRENT_COLUMNS = [
    "property_id", "run_id", "forecast_id", "stay_date", "days_ahead", "predicted_occ", "predicted_rooms", "occ_low", "occ_high",
    "recommended_rate", "rate_tier", "pace_gap", "is_bank_holiday", "is_local_event", "data_quality",
]


def current_runs(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per property, the newest promoted run (ties: larger run_id) that has forecast rows for it."""
    pairs = forecasts.select("property_id", "run_id").distinct()
    promoted = runs.filter(F.col("promoted")).select("run_id", "trained_at")
    best = pairs.join(promoted, "run_id").groupBy("property_id").agg(F.max(F.struct("trained_at", "run_id")).alias("b"))
    return best.select("property_id", F.col("b.run_id").alias("run_id"))


def current_predictions(forecasts: DataFrame, runs: DataFrame, limit: int = 365, extra: list[str] | None = None) -> DataFrame:
    """Forecast rows of each property's current run, one per night, the earliest `limit` nights."""
    rows = forecasts.join(current_runs(forecasts, runs), ["property_id", "run_id"], "left_semi")
    rows = keep_first(rows, ["property_id"], ["stay_date"], [F.col("forecast_id")])
    w = Window.partitionBy("property_id").orderBy("stay_date")
    rows = rows.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") <= limit)
    return rows.select(*CURRENT_COLUMNS, *(extra or []))


def accuracy_rows(current: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Actual against forecast per night: signed and absolute error, and band coverage."""
    actual = occupancy.filter(F.col("occ_rate").isNotNull()).select("property_id", "stay_date", F.col("occ_rate").alias("actual_occ"))
    rows = current.join(actual, ["property_id", "stay_date"])
    err = F.col("actual_occ") - F.col("predicted_occ")
    in_band = F.coalesce(F.col("actual_occ").between(F.col("occ_low"), F.col("occ_high")), F.lit(False))
    return rows.select(
        "property_id", "stay_date", "actual_occ", "predicted_occ", "occ_low", "occ_high", "rate_tier",
        err.alias("error"), F.abs(err).alias("abs_error"), in_band.alias("in_band"),
    )


def _accuracy_aggs() -> list[Column]:
    mae = F.avg("abs_error")
    return [
        F.count(F.lit(1)).alias("n"),
        round_even(mae, 4).alias("mae"),
        round_even(mae * 100.0, 2).alias("mae_pp"),
        round_even(F.avg(F.when(F.col("in_band"), 1.0).otherwise(0.0)) * 100.0, 1).alias("pct_in_band"),
    ]


def accuracy_summary(rows: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per hotel an 'all' row (zeros when there are no rows) and one row per tier present."""
    overall = hotels.select("property_id").join(rows.groupBy("property_id").agg(*_accuracy_aggs()), "property_id", "left")
    overall = overall.select(
        "property_id", F.lit("all").alias("tier"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mae", "mae_pp", "pct_in_band")],
    )
    tiers = rows.groupBy("property_id", F.coalesce(F.col("rate_tier"), F.lit("unknown")).alias("tier")).agg(*_accuracy_aggs())
    return overall.unionByName(tiers)


def dashboard_kpis(current: DataFrame, hotels: DataFrame, as_of: dt.date) -> DataFrame:
    """Forward-looking occupancy over 30/60/90 days, pace position over 60 and quality over 30."""
    d = F.datediff(F.col("stay_date"), F.lit(as_of))
    within = {n: (d >= 0) & (d <= n) for n in (30, 60, 90)}
    stats = current.groupBy("property_id").agg(
        *[F.avg(F.when(within[n], F.col("predicted_occ"))).alias(f"occ_{n}") for n in (30, 60, 90)],
        F.avg(F.when(within[60], F.col("pace_gap"))).alias("avg_pace_gap"),
        F.count_if(within[60] & (F.col("pace_gap") > 0)).alias("nights_ahead"),
        F.count_if(within[60] & (F.col("pace_gap") < 0)).alias("nights_behind"),
        F.count_if(within[30]).alias("__n30"),
        F.count_if(within[30] & (F.col("data_quality") == "high")).alias("__high30"),
        F.count_if(within[30] & F.col("data_quality").isin("high", "medium")).alias("__ok30"),
    )
    out = hotels.select("property_id").join(stats.withColumn("has_run", F.lit(True)), "property_id", "left")
    quality = F.when(F.col("__high30") > F.col("__n30") / 2.0, "high").when(F.col("__ok30") > 0, "medium").otherwise("low")
    return out.select(
        "property_id",
        *[F.coalesce(F.col(f"occ_{n}"), F.lit(0.0)).alias(f"occ_{n}") for n in (30, 60, 90)],
        F.col("avg_pace_gap").cast("double").alias("avg_pace_gap"),
        F.coalesce("nights_ahead", F.lit(0)).cast("long").alias("nights_ahead"),
        F.coalesce("nights_behind", F.lit(0)).cast("long").alias("nights_behind"),
        F.coalesce(quality, F.lit("low")).alias("quality"),
        F.coalesce("has_run", F.lit(False)).alias("has_run"),
    )


def highlights(current: DataFrame, as_of: dt.date, horizon: int = 90, first: int = 60, k: int = 8) -> DataFrame:
    """Up to k nights per property worth a look: events, bank holidays, high demand, low data quality."""
    rows = current.filter(F.col("stay_date").between(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon))))
    by_date = Window.partitionBy("property_id").orderBy("stay_date")
    rows = rows.withColumn("__n", F.row_number().over(by_date)).filter(F.col("__n") <= first)
    reason = (
        F.when(F.col("is_local_event") == 1, F.struct(F.lit(1).alias("p"), F.lit("event").alias("r")))
        .when(F.col("is_bank_holiday") == 1, F.struct(F.lit(2).alias("p"), F.lit("bank_holiday").alias("r")))
        .when(F.col("predicted_occ") >= 0.85, F.struct(F.lit(3).alias("p"), F.lit("high_demand").alias("r")))
        .when(F.col("data_quality") == "low", F.struct(F.lit(4).alias("p"), F.lit("low_quality").alias("r")))
    )
    rows = rows.withColumn("__why", reason).filter(F.col("__why").isNotNull())
    by_priority = Window.partitionBy("property_id").orderBy(F.col("__why.p"), F.col("stay_date"))
    rows = rows.withColumn("rank", F.row_number().over(by_priority)).filter(F.col("rank") <= k)
    return rows.select(
        "property_id", F.col("rank").cast("int").alias("rank"), "stay_date", F.col("__why.r").alias("reason"), "predicted_occ",
        "recommended_rate", F.coalesce(F.col("rate_tier"), F.lit("standard")).alias("rate_tier"),
    )


METRIC_COLUMNS = ["mae_operational", "mae_all_folds", "r2_mean", "occ_accuracy_pct"]


def latest_promoted_run(runs: DataFrame) -> DataFrame:
    """One row: the newest promoted run, with metrics of the newest promoted run that has them."""
    promoted = runs.filter(F.col("promoted"))
    measured = F.when(F.col("mae_operational").isNotNull(), F.struct("trained_at", "run_id", *METRIC_COLUMNS))
    picked = promoted.agg(
        F.max(F.struct("trained_at", "run_id", "stage2_regime")).alias("a"),
        F.max(measured).alias("m"),
    )
    return picked.select(
        F.col("a.run_id").alias("run_id"),
        F.col("a.trained_at").alias("trained_at"),
        F.col("a.stage2_regime").alias("stage2_regime"),
        F.col("m.run_id").alias("metrics_run_id"),
        *[F.col(f"m.{c}").alias(c) for c in METRIC_COLUMNS],
    )


def run_history(runs: DataFrame, limit: int = 10) -> DataFrame:
    """The newest runs, position 1 first, marking the most accurate (ties: newer)."""
    top = runs.orderBy(F.col("trained_at").desc(), F.col("run_id").desc()).limit(limit)
    w = Window.orderBy(F.col("trained_at").desc(), F.col("run_id").desc())
    best = Window.partitionBy(F.lit(1))
    key = F.when(F.col("occ_accuracy_pct").isNotNull(), F.struct("occ_accuracy_pct", "trained_at", "run_id"))
    top = top.withColumns({"position": F.row_number().over(w).cast("int"), "__best": F.max(key).over(best)})
    is_best = F.coalesce(F.col("__best.run_id") == F.col("run_id"), F.lit(False))
    return top.select("position", "run_id", "trained_at", "stage2_regime", "promoted", "mae_operational", "occ_accuracy_pct", is_best.alias("is_best"))


def valid_decisions(decisions: DataFrame) -> DataFrame:
    """Decisions whose trimmed, lower-cased action is accept, override or ignore (in that form)."""
    return decisions.withColumn("action", normalise_action("action")).filter(F.col("action").isin(*VALID_ACTIONS))


def invalid_decisions(decisions: DataFrame) -> DataFrame:
    act = normalise_action("action")
    return decisions.filter(act.isNull() | ~act.isin(*VALID_ACTIONS))


DECISION_COLUMNS = [
    "decision_id", "property_id", "stay_date", "prediction_id", "recommended_rate", "final_rate", "action", "override_reason",
    "user_name", "decided_at",
]


def record_decisions(decisions: DataFrame, current: DataFrame) -> DataFrame:
    """Valid decisions linked to the current forecast row of their night (or NULL)."""
    links = current.select("property_id", "stay_date", F.col("forecast_id").alias("prediction_id"))
    return valid_decisions(decisions).join(links, ["property_id", "stay_date"], "left").select(*DECISION_COLUMNS)


def decision_board(current: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each forecast night with its latest valid decision (ties: larger id), else pending."""
    latest = valid_decisions(decisions).groupBy("property_id", "stay_date").agg(
        F.max(F.struct("decided_at", "decision_id", "action", "final_rate")).alias("d")
    )
    board = current.select("property_id", "stay_date", "recommended_rate").join(latest, ["property_id", "stay_date"], "left")
    return board.select(
        "property_id", "stay_date", "recommended_rate",
        F.coalesce(F.col("d.action"), F.lit("pending")).alias("state"),
        F.col("d.decision_id").alias("decision_id"),
        F.col("d.final_rate").alias("final_rate"),
        F.col("d.decided_at").alias("decided_at"),
    )


def decision_counts(board: DataFrame) -> DataFrame:
    return board.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_nights"),
        *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("accept", "override", "ignore", "pending")],
    )


def decision_log(decisions: DataFrame, date_from: dt.date | None, date_to: dt.date | None, action: str | None = None, limit: int = 100) -> DataFrame:
    """Newest valid decisions per property, optionally by night range and action."""
    rows = valid_decisions(decisions)
    if date_from is not None:
        rows = rows.filter(F.col("stay_date") >= F.lit(date_from))
    if date_to is not None:
        rows = rows.filter(F.col("stay_date") <= F.lit(date_to))
    if action is not None:
        rows = rows.filter(F.col("action") == action)
    w = Window.partitionBy("property_id").orderBy(F.col("decided_at").desc(), F.col("decision_id").desc())
    rows = rows.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= limit)
    return rows.select(
        "property_id", "position", "decision_id", "stay_date", "action", "recommended_rate", "final_rate", "override_reason",
        "user_name", "decided_at",
    )


def merge_by_key(target: DataFrame, batch: DataFrame, key: list[str], update_cols: list[str], keep_cols: list[str]) -> DataFrame:
    """Upsert: target rows not in the batch, plus every batch row.

    On a matched key `update_cols` come from the batch (NULL included) and
    `keep_cols` stay as stored; unmatched batch rows are taken whole. Applying
    the same batch again gives the same table.
    """
    cols = update_cols + keep_cols
    t = target.select(*key, *[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("__in_t"))
    b = batch.select(*key, *[F.col(c).alias(f"b__{c}") for c in cols], F.lit(True).alias("__in_b"))
    j = t.join(b, key, "full_outer")
    in_b = F.coalesce(F.col("__in_b"), F.lit(False))
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    out = [F.when(in_b, F.col(f"b__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in update_cols]
    out += [F.when(in_t, F.col(f"t__{c}")).otherwise(F.col(f"b__{c}")).alias(c) for c in keep_cols]
    return j.select(*key, *out)


def append_new(store: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Store plus the new rows whose key is not stored yet; stored rows unchanged."""
    return store.unionByName(new.join(store.select(*key), key, "left_anti"))


def two_decimals(c: Column) -> Column:
    """Text with exactly two decimals after half-even rounding; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string("%.2f", round_even(c, 2)))


def export_rows(current: DataFrame) -> DataFrame:
    """Flat eight-column export (plus the property) with percentages as text."""
    return current.select(
        "property_id",
        "stay_date",
        F.date_format("stay_date", "EEE").alias("weekday"),
        two_decimals(F.col("predicted_occ") * 100.0).alias("occ_pct"),
        two_decimals(F.col("occ_low") * 100.0).alias("low_pct"),
        two_decimals(F.col("occ_high") * 100.0).alias("high_pct"),
        two_decimals(F.col("recommended_rate")).alias("rate"),
        "rate_tier",
        "data_quality",
    )


def seed_predictions(target: DataFrame, seed: DataFrame) -> DataFrame:
    """The forecast table plus a seed forecast for properties that have none stored yet."""
    return target.unionByName(seed.join(target.select("property_id").distinct(), "property_id", "left_anti"))


def slice_report(df: DataFrame, date_col: str, date_from: dt.date | None = None, date_to: dt.date | None = None, **equals) -> DataFrame:
    """Optional inclusive date bounds and equality filters (e.g. rate_tier='high')."""
    out = df
    if date_from is not None:
        out = out.filter(F.col(date_col) >= F.lit(date_from))
    if date_to is not None:
        out = out.filter(F.col(date_col) <= F.lit(date_to))
    for col, value in equals.items():
        if value is not None:
            out = out.filter(F.col(col) == F.lit(value))
    return out


def page(df: DataFrame, number: int, size: int = 14, order: str = "stay_date") -> DataFrame:
    """One page (1-based) of a property's date-ordered rows."""
    w = Window.partitionBy("property_id").orderBy(order)
    n = F.row_number().over(w)
    return df.withColumn("__n", n).filter((F.col("__n") > (number - 1) * size) & (F.col("__n") <= number * size)).drop("__n")


def thin(df: DataFrame, step: int = 7, order: str = "stay_date") -> DataFrame:
    """Every `step`-th row of each property's date-ordered rows, starting with the first (for charts)."""
    w = Window.partitionBy("property_id").orderBy(order)
    return df.withColumn("__n", F.row_number().over(w)).filter((F.col("__n") - 1) % step == 0).drop("__n")
