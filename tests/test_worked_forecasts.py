"""Training rows, validation, seasonal reports and explanations, on hand-worked figures."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.ml.linalg import Vectors

from roomcast.operators import models
from roomcast.plans import forecasting, seasonality

D = dt.date


def rows_by(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_training_rows_take_budget_proxy_or_default(spark):
    first = D(2025, 1, 6)  # a Monday
    nights = [(first + dt.timedelta(i), (i + 1) / 10) for i in range(9)] + [(D(2025, 1, 15), None), (D(2025, 2, 1), 0.0), (D(2025, 2, 2), 0.0)]
    occupancy = [("P", d, occ, d.year, d.month, d.weekday(), int(d.weekday() >= 4), 0) for d, occ in nights]
    budget = [("P", first, 0.5, 80.0, 0.6, 70.0, 88.0), ("P", D(2025, 1, 8), 0.4, 80.0, 0.5, 60.0, 60.0)]
    w = SimpleNamespace(
        occupancy=spark.createDataFrame(occupancy, "property_id string, stay_date date, occ_rate double, year int, month int, day_of_week int, is_weekend int, is_high_season int"),
        budget=spark.createDataFrame(budget, "property_id string, ly_date date, cs_occ double, cs_adr double, b_occ double, b_adr double, h_adr double"),
        rate_shop=spark.createDataFrame([("P", first, 100.0, 90.0)], "property_id string, shop_date date, own_rate double, compset_median double"),
        floors_of_history=spark.createDataFrame([("P", first, 95.0, "high")], "property_id string, night date, floor_price double, season string"),
        calendar=spark.createDataFrame([("P", D(2025, 1, 7), "bank_holiday")], "property_id string, night date, kind string"),
    )
    found = rows_by(forecasting.training_matrix_table(w), "stay_date")
    assert sorted(found) == [first + dt.timedelta(i) for i in range(9)]  # neither unknown nights nor a closed month
    monday, tuesday, wednesday, saturday, sunday, next_monday = (found[D(2025, 1, d)] for d in (6, 7, 8, 11, 12, 13))
    market = lambda r: (r.zone, r.cs_occ, r.cs_adr, r.b_occ, r.b_adr)
    assert market(monday) == ("A", 0.5, 80.0, 0.6, 70.0)
    assert market(next_monday) == ("B", 0.5, 80.0, 0.6, 70.0)  # the weekday's median
    assert market(tuesday) == ("B", 0.7, 75.0, 0.7, 75.0)  # no budgeted Tuesday
    assert (monday.price_pos, wednesday.price_pos, next_monday.price_pos) == (1.25, 0.75, None)
    assert (monday.floor_price, monday.season) == (95.0, "high")
    assert [(r.floor_price, r.season) for r in (tuesday, saturday, sunday)] == [(85.0, "low"), (79.0, "low"), (75.0, "low")]
    assert (next_monday.occ_lag_7, sunday.occ_lag_7, next_monday.occ_lag_28) == (0.1, None, None)
    assert tuesday.occ_roll7 is None and tuesday.is_bank_holiday == 1 and monday.is_bank_holiday == 0


def test_errors_are_those_of_clipped_predictions(spark):
    scored = spark.createDataFrame([(0.5, 0.6, 0.5), (0.9, 1.2, 0.9)], "occ_rate double, gbt_pred double, rf_pred double")
    found = rows_by(models.fold_metrics(scored, 2), "model")
    assert (found["boosted"].mae, found["boosted"].r2) == pytest.approx((0.1, 0.75))
    assert (found["blend"].mae, found["blend"].r2) == pytest.approx((0.06, 0.91))
    assert found["blend"].n_test == 2 and found["blend"].fold == 2


def test_features_rank_by_importance_within_a_model(spark):
    n = len(models.FEATURES)
    fitted = SimpleNamespace(
        boosted=SimpleNamespace(featureImportances=Vectors.sparse(n, {3: 0.7, 0: 0.3})),
        forest=SimpleNamespace(featureImportances=Vectors.sparse(n, {1: 1.0})),
    )
    found = models.importances(fitted, spark)
    top = [(r.model, r.feature, r.importance) for r in found.where("rank <= 2").orderBy("model", "rank").collect()]
    assert top == [("boosted", "is_high_season", 0.7), ("boosted", "month", 0.3), ("forest", "dow", 1.0), ("forest", "month", 0.0)]
    assert found.count() == 2 * n


def test_bookings_replace_the_budget_where_a_snapshot_has_the_night(spark):
    at = D(2026, 3, 30)
    w = SimpleNamespace(
        budget=spark.createDataFrame([("P", at, 0.4, 80.0, 0.6, 70.0), ("P", D(2026, 3, 31), 0.5, 81.0, 0.65, 71.0)], "property_id string, target_date date, cs_occ double, cs_adr double, b_occ double, b_adr double"),
        calendar=spark.createDataFrame([("P", at, "local_event")], "property_id string, night date, kind string"),
    )
    chosen = spark.createDataFrame([("P", 7, "high", at)], "property_id string, snapshot_id long, quality string, as_of date")
    books = spark.createDataFrame([(7, at, 0.33, 4.0, 0.1), (8, D(2026, 3, 31), 0.99, 0.0, 0.0)], "snapshot_id long, stay_date date, bob_occ double, pace_gap double, pickup_velocity double")
    floors = spark.createDataFrame([("P", at, 91.0, "low")], "property_id string, night date, floor_price double, season string")
    found = rows_by(forecasting.rescore_matrix(w, chosen, books, floors, 2), "stay_date")
    assert [(r.days_ahead, r.bob_occ, r.b_occ, r.floor_price, r.is_high_season) for _, r in sorted(found.items())] == [
        (0, 0.33, 0.6, 91.0, 0), (1, 0.65, 0.65, 85.0, 0), (2, None, 0.75, 85.0, 1),
    ]
    assert found[at].is_local_event == 1


def test_seasonal_effects_are_points_from_the_mean(spark, monkeypatch):
    nights = [D(2026, 1, 5) + dt.timedelta(i) for i in range(29)]  # four weeks from a Monday, and one night more
    rows = [("P", d, True, 0.1 if d.month == 1 else 0.3, 9.0 if i == 28 else 0.07 if d.weekday() >= 5 else 0.0) for i, d in enumerate(nights)]
    rows.append(("P", D(2025, 7, 1), False, 5.0, 5.0))  # history takes no part
    table = spark.createDataFrame(rows, "property_id string, stay_date date, is_forecast boolean, yearly double, weekly double")
    monkeypatch.setattr(seasonality, "decomposition_table", lambda w: table)
    found = rows_by(seasonality.seasonal_effects(spark, "unused"), "grain", "period")
    assert {k: r.effect_pp for k, r in found.items()} == {("month", 1): -10.0, ("month", 2): 10.0, **{("weekday", d): 5.0 if d >= 5 else -2.0 for d in range(7)}}
    assert {k for k, r in found.items() if r.is_peak} == {("month", 2), ("weekday", 5)}
    assert {k for k, r in found.items() if r.is_trough} == {("month", 1), ("weekday", 0)}
    assert {r.weekend_lift_pp for r in found.values()} == {7.0}


def test_weekly_trend_closes_on_sundays(spark, monkeypatch):
    nights = [D(2025, 12, 22) + dt.timedelta(i) for i in range(14)]
    rows = [("P", d, d.year == 2026, 0.8 if d.year == 2026 else 0.6 if d.day > 28 else 0.5) for d in nights]
    table = spark.createDataFrame(rows, "property_id string, stay_date date, is_forecast boolean, trend double")
    monkeypatch.setattr(seasonality, "decomposition_table", lambda w: table)
    past, ahead = seasonality.weekly_trend(spark, "unused").orderBy("week_ending").collect()
    assert (past.week_ending, past.is_forecast, ahead.week_ending, ahead.is_forecast) == (D(2025, 12, 28), False, D(2026, 1, 4), True)
    assert (past.trend_level, ahead.trend_level) == pytest.approx((0.5, 5 / 7))
    assert (ahead.start_level, ahead.end_level, ahead.forecast_end_level) == pytest.approx((0.5, 0.5, 5 / 7)) and ahead.direction == "up"


def test_models_agree_within_ten_points(spark, monkeypatch):
    night = "property_id string, stay_date date"
    seasonal = spark.createDataFrame([("P", D(2026, 1, d), 0.5) for d in (1, 2, 3)], f"{night}, yhat double")
    ensemble = spark.createDataFrame([("P", D(2026, 1, 1), 0.62), ("P", D(2026, 1, 2), 0.41), ("P", D(2026, 1, 9), 0.4)], f"{night}, stage1_occ double")
    w = SimpleNamespace(
        hotels=spark.createDataFrame([("P", 50)], "property_id string, capacity int"),
        occupancy=spark.createDataFrame([("P", D(2025, 1, 5), 0.5), ("P", D(2025, 1, 6), 0.6), ("P", D(2025, 2, 1), 0.9)], f"{night}, occ_rate double"),
    )
    monkeypatch.setattr(seasonality, "Workload", lambda *_: w)
    monkeypatch.setattr(seasonality, "seasonal_forecast_table", lambda *_: seasonal)
    monkeypatch.setattr(seasonality, "annual_forecast_table", lambda *_: ensemble)
    one, two = seasonality.model_agreement(spark, "unused").orderBy("stay_date").collect()
    assert (one.gap_pp, one.agree, one.confidence, one.ensemble_rooms) == (12.0, False, "low", 31)
    assert (two.gap_pp, two.agree, two.confidence, two.seasonal_rooms) == (9.0, True, "high", 25)
    assert (one.n_nights, one.n_agree, one.pct_agree, one.mean_gap_pp) == (2, 1, 50.0, 10.5) and one.occ_diff == pytest.approx(-0.12)
    (month,) = seasonality.monthly_model_comparison(spark, "unused").collect()
    assert (month.month, month.n_nights) == (D(2026, 1, 1), 2)
    assert (month.actual_last_year, month.seasonal_abs_diff, month.ensemble_abs_diff) == pytest.approx((0.55, 0.05, 0.035))
