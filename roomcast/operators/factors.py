"""A multiplicative model of nightly occupancy: yearly level x month x weekday x holiday.

The factors of a property are fitted in turn, each so that the expected occupancy
adds up to the actual one over every group of nights, until none changes any more.
A property's nights are few (the calendar bounds them), so each is fitted by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6
TURNS = 2_000
GROUPS = ("trend", "yearly", "weekly", "holidays")


def fit_factors(actual: np.ndarray, groups: list[np.ndarray]) -> list[np.ndarray]:
    """Each night's factor for every grouping; all but the first average 1 over the nights.

    A group of nights without any occupancy has the factor 0.
    """
    codes = [np.unique(g, return_inverse=True)[1] for g in groups]
    sums = [np.bincount(c, actual) for c in codes]
    factors = [np.ones(len(s)) for s in sums]
    expected = np.ones(len(actual))
    for _ in range(TURNS):
        change = 0.0
        for factor, code, wanted in zip(factors, codes, sums):
            total = np.bincount(code, expected)
            step = np.divide(wanted, total, out=np.zeros_like(wanted), where=total > 0)
            change = max(change, np.abs(step - 1)[wanted > 0].max(initial=0.0))
            factor *= step
            expected *= step[code]
        if change < TOLERANCE:
            break
    nightly = [f[c] for f, c in zip(factors, codes)]
    for i in range(1, len(nightly)):
        mean = nightly[i].mean()
        if mean > 0:
            nightly[i] = nightly[i] / mean
            nightly[0] = nightly[0] * mean
        else:  # no occupancy at all
            nightly[i] = np.ones(len(actual))
    return nightly


def multiplicative_factors(nights: DataFrame) -> DataFrame:
    """Factors, expected occupancy and what remains, for nights with property_id, stay_date, occ_rate and is_holiday."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        date = pd.to_datetime(rows["stay_date"])
        groups = [date.dt.year, date.dt.month, date.dt.weekday, rows["is_holiday"]]
        found = fit_factors(rows["occ_rate"].to_numpy(np.float64), [g.to_numpy() for g in groups])
        expected = np.prod(found, 0)
        out = rows[["property_id", "stay_date", "occ_rate"]].assign(**dict(zip(GROUPS, found)))
        return out.assign(expected_occ=expected, remainder=rows["occ_rate"] - expected)

    doubles = ", ".join(f"{c} double" for c in ("occ_rate", *GROUPS, "expected_occ", "remainder"))
    nights = nights.where(F.col("occ_rate").isNotNull()).select("property_id", "stay_date", "occ_rate", "is_holiday")
    return nights.groupBy("property_id").applyInPandas(run, f"property_id string, stay_date date, {doubles}")
