"""Factors planted in made-up nights are found again."""

import datetime as dt

import numpy as np
import pytest

from roomcast.operators.factors import multiplicative_factors


def test_planted_factors_are_recovered(spark):
    nights = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(1000)]
    year = {2023: 0.4, 2024: 0.5, 2025: 0.45}
    month, weekday, holiday = 1 + 0.3 * np.sin(np.arange(13)), np.array([0.8, 0.9, 1.0, 1.0, 1.1, 1.3, 0.9]), (1.0, 1.25)
    marked = [i % 40 == 3 for i in range(1000)]
    occ = [year[d.year] * month[d.month] * weekday[d.weekday()] * holiday[h] for d, h in zip(nights, marked)]
    rows = [("A", d, float(o), int(h)) for d, o, h in zip(nights, occ, marked)] + [("closed", d, 0.0, 0) for d in nights[:40]] + [("one", nights[0], 0.7, 1)]
    found = multiplicative_factors(spark.createDataFrame(rows, "property_id string, stay_date date, occ_rate double, is_holiday int")).toPandas()
    a = found[found.property_id == "A"].sort_values("stay_date").reset_index(drop=True)
    assert np.abs(a.remainder).max() < 1e-4
    assert [a[c].mean() for c in ("yearly", "weekly", "holidays")] == pytest.approx([1, 1, 1])
    assert a.weekly[6] / a.weekly[1] == pytest.approx(weekday[5] / weekday[0], rel=1e-3)  # a Saturday and a Monday
    assert a.holidays[3] / a.holidays[4] == pytest.approx(1.25, rel=1e-3)
    assert a.trend[400] / a.trend[0] == pytest.approx(0.5 / 0.4, rel=1e-3)
    assert (found[found.property_id == "closed"].expected_occ == 0).all()
    assert found[found.property_id == "one"].expected_occ.tolist() == pytest.approx([0.7])
