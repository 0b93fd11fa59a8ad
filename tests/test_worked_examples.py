"""Report and forecast steps on a few rows made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from roomcast.operators import sentiment
from roomcast.plans import forecasting

JAN, FEB, MAR, APR, MAY = (dt.date(2024, m, 1) for m in range(1, 6))


def test_monthly_sentiment(spark):
    rows = [("H1", JAN, 0.5, 0.4, 0.0, 0.6, "positive", 5.0), ("H1", JAN, -0.1, 0.0, 0.3, 0.7, "negative", 2.0), ("H1", JAN, 0.0, 0.2, 0.1, 0.7, "neutral", None)]
    scored = spark.createDataFrame(rows, "property_id string, year_month date, compound double, pos double, neg double, neu double, label string, rating double")
    r = sentiment.monthly_sentiment(scored).first()
    assert (r.n_reviews, r.mean_compound, r.mean_pos, r.mean_neg, r.mean_rating) == (3, 0.133, 0.2, 0.133, 3.5)
    assert (r.pct_positive, r.pct_negative, r.pct_neutral) == (33.333, 33.333, 33.333)


def test_worst_months_are_the_lowest_since_the_given_one(spark):
    rows = [("H1", JAN, -0.9, 1), ("H1", FEB, -0.2, 4), ("H1", MAR, 0.1, 2), ("H1", APR, -0.2, 3)]
    monthly = spark.createDataFrame(rows, "property_id string, year_month date, mean_compound double, n_reviews long")
    found = sentiment.worst_months(monthly, FEB, k=2).orderBy("rank").collect()
    assert [(r.rank, r.year_month, r.n_reviews) for r in found] == [(1, FEB, 4), (2, APR, 3)]


def test_notable_reviews(spark):
    rows = [(1, 0.9, "a\nb"), (2, 0.9, "tie"), (3, -0.4, "x" * 250), (4, 0.1, "plain")]
    scored = spark.createDataFrame([(i, "H1", dt.datetime(2024, 1, i), c, "any", t) for i, c, t in rows], "review_id long, property_id string, reviewed_at timestamp, compound double, label string, review_text string")
    found = {r.kind: r for r in sentiment.notable_reviews(scored, scored, k=1).collect()}
    assert (found["most_positive"].review_id, found["most_positive"].text) == (1, "a b")
    assert (found["most_negative"].review_id, found["most_negative"].text) == (3, "x" * 200 + "...")


def test_occupancy_follows_sentiment_by_a_month(spark):
    months = [JAN, FEB, MAR, APR, MAY]
    monthly = spark.createDataFrame([("H1", m, s) for m, s in zip(months, (0.1, 0.3, 0.2, 0.5, 0.4))], "property_id string, year_month date, mean_compound double")
    occupancy = spark.createDataFrame([("H1", m, o) for m, o in zip(months, (50.0, 10.0, 30.0, 20.0, 50.0))], "property_id string, year_month date, occ_pct double")
    found = {r.lag: r for r in sentiment.lagged_correlation(monthly, occupancy).collect()}
    assert [(found[k].n_pairs, found[k].r, found[k].strength, found[k].is_best) for k in (0, 1, 2)] == [
        (5, -0.3536, "weak", False), (4, 1.0, "strong", True), (3, -0.3273, "weak", False)
    ]


def test_flagged_months_move_toward_the_baseline(spark):
    nights = spark.createDataFrame([("H1", 1, 0, 0.3), ("H1", 1, 1, 0.3), ("H1", 2, 0, 0.3)], "property_id string, month int, dow int, stage1_occ double")
    months = spark.createDataFrame([("H1", 1)], "property_id string, month int")
    baseline = spark.createDataFrame([("H1", 1, 0, 0.8), ("H1", 2, 0, 0.8)], "property_id string, month int, day_of_week int, mean_occ double")
    found = {(r.month, r.dow): r.stage1_occ for r in forecasting.correct_opening(nights, months, baseline).collect()}
    assert found == {(1, 0): pytest.approx(0.6), (1, 1): 0.3, (2, 0): 0.3}
