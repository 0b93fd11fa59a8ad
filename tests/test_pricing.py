"""Pricing policies on small rows the test builds, including odd ones."""

import pytest
from pyspark.sql import functions as F

COLS = "stage1_occ double, days_ahead int, pace_gap double, bob_occ double, pickup_velocity double, capacity int, floor_price double, is_bank_holiday int, is_local_event int"


def test_page_thin_and_slice(spark):
    import datetime as dt

    from roomcast.operators import serving

    rows = [("P", dt.date(2025, 1, 1) + dt.timedelta(days=i), "high" if i % 2 else "value") for i in range(30)]
    df = spark.createDataFrame(rows, "property_id string, stay_date date, rate_tier string")
    assert [r.stay_date.day for r in serving.page(df, 2, 14).orderBy("stay_date").collect()][:2] == [15, 16]
    assert serving.thin(df, 7).count() == 5
    assert serving.slice_report(df, "stay_date", dt.date(2025, 1, 10), dt.date(2025, 1, 19), rate_tier="high").count() == 5
    seeded = serving.seed_predictions(df.filter("stay_date < '2025-01-05'"), df.withColumn("property_id", F.lit("Q")).limit(3))
    assert seeded.filter("property_id = 'Q'").count() == 3
