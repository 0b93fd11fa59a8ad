"""Gap filling, lags and rolling means against plain-Python versions on generated series."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from roomcast.operators import timeseries


def rows_fill(values, limit):
    """Row-position interpolation, forward only, written out directly."""
    out = list(values)
    n = len(values)
    for i, v in enumerate(values):
        if v is not None:
            continue
        prev = next((j for j in range(i - 1, -1, -1) if values[j] is not None), None)
        nxt = next((j for j in range(i + 1, n) if values[j] is not None), None)
        if prev is None or i - prev > limit:
            out[i] = None
        elif nxt is None:
            out[i] = values[prev]
        else:
            out[i] = values[prev] + (values[nxt] - values[prev]) * (i - prev) / (nxt - prev)
    return out


def time_fill(dates, values, limit):
    out = list(values)
    n = len(values)
    for i, v in enumerate(values):
        if v is not None:
            continue
        prev = next((j for j in range(i - 1, -1, -1) if values[j] is not None), None)
        nxt = next((j for j in range(i + 1, n) if values[j] is not None), None)
        near_p = prev is not None and i - prev <= limit
        near_n = nxt is not None and nxt - i <= limit
        if near_p and near_n:
            span = (dates[nxt] - dates[prev]).days
            out[i] = values[prev] + (values[nxt] - values[prev]) * (dates[i] - dates[prev]).days / span
        elif near_p:
            out[i] = values[prev]
        elif near_n:
            out[i] = values[nxt]
    return out


def same(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-9)) for x, y in zip(a, b))


def test_contract_example(spark):
    vals = [None, 1.0, None, None, None, 5.0, None, None, None]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(vals)], "k string, i int, v double")
    got = [r.v for r in timeseries.interpolate_rows(df, ["k"], "i", "v", limit=2).orderBy("i").collect()]
    assert got == [None, 1.0, 2.0, 3.0, None, 5.0, 5.0, 5.0, None]


series = st.lists(st.one_of(st.none(), st.floats(0, 1, allow_nan=False)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(series, st.integers(1, 5))
def test_interpolate_rows_matches_python(spark, values, limit):
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(values)], "k string, i int, v double")
    got = [r.v for r in timeseries.interpolate_rows(df, ["k"], "i", "v", limit=limit).orderBy("i").collect()]
    assert same(got, rows_fill(values, limit))


@settings(max_examples=15, deadline=None)
@given(series, st.lists(st.integers(1, 3), min_size=40, max_size=40), st.integers(1, 5))
def test_interpolate_time_matches_python(spark, values, gaps, limit):
    dates, d = [], dt.date(2024, 1, 1)
    for g in gaps[: len(values)]:
        d = d + dt.timedelta(days=g)
        dates.append(d)
    df = spark.createDataFrame([("p", dates[i], v) for i, v in enumerate(values)], "k string, d date, v double")
    got = [r.v for r in timeseries.interpolate_time(df, ["k"], "d", "v", limit=limit).orderBy("d").collect()]
    assert same(got, time_fill(dates, values, limit))


def test_series_do_not_mix(spark):
    rows = [("a", i, float(i)) for i in range(5)] + [("b", i, None if i else 10.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    out = timeseries.add_lags(df, ["k"], "i", "v", (1,), prefix="lag_").orderBy("k", "i").collect()
    assert [r.lag_1 for r in out if r.k == "b"] == [None, 10.0, None, None, None]
