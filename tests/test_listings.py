"""Listings over model outputs, checked on rows the test builds against plain Python."""

import datetime as dt
import random

from roomcast.operators import seasonal


def made_up_reasons(seed=3):
    rng = random.Random(seed)
    rows = []
    for prop in ("A", "B"):
        for d in range(12):
            night = dt.date(2026, 1, 1) + dt.timedelta(days=d)
            n = rng.randint(1, 3)
            occ = round(rng.random(), 4)
            for rank in range(1, n + 1):
                pp = round(rng.uniform(-9, 9), 1)
                rows.append((prop, night, rank, f"reason {prop} {d} {rank}", pp, occ, 90.0 + d, "mid"))
    # one night whose forecast is missing
    rows.append(("C", dt.date(2026, 1, 2), 1, "reason C", 1.5, None, None, None))
    return rows


def test_agreement_summary_matches_python(spark):
    rng = random.Random(11)
    rows = []
    for prop in ("A", "B"):
        for d in range(40):
            gap = round(rng.uniform(0, 25), 1)
            rows.append((prop, dt.date(2026, 3, 1) + dt.timedelta(days=d), gap, gap < 10, "high" if gap < 10 else "low"))
    df = spark.createDataFrame(rows, "property_id string, stay_date date, gap_pp double, agree boolean, confidence string")
    got = {r.property_id: r for r in seasonal.agreement_summary(df).collect()}
    for prop in ("A", "B"):
        mine = [r for r in rows if r[0] == prop]
        n_agree = sum(r[3] for r in mine)
        r = got[prop]
        assert (r.n_nights, r.n_agree, r.n_high_confidence, r.n_low_confidence) == (40, n_agree, n_agree, 40 - n_agree)
        assert (r.first_night, r.last_night) == (mine[0][1], mine[-1][1])
        assert abs(r.mean_gap_pp - sum(x[2] for x in mine) / 40) < 1e-9
        assert abs(r.pct_agree - round(n_agree / 40 * 100, 1)) < 1e-9


def test_broadcast_only_within_both_bounds(spark):
    from roomcast.operators.joins import broadcast_if_bounded, data_size

    df = spark.createDataFrame([("a" * 10, 1, [1, 2]), ("b", None, None)], "s string, n int, xs array<int>")
    rows, size = data_size(df)
    assert rows == 2 and size == (10 + 4 + len("[1,2]")) + (1 + 4)  # a fixed-width value counts its width even when NULL
    assert "broadcast" in broadcast_if_bounded(df)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_bounded(df, max_bytes=5)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_bounded(df, max_rows=1)._jdf.queryExecution().analyzed().toString().lower()
