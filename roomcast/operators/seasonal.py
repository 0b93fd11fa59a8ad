"""Per-property seasonal occupancy model: trend, yearly and weekly seasonality, holidays.

Following Taylor and Letham, "Forecasting at Scale" (The American
Statistician, 2018): a piecewise-linear trend with changepoints in the first
80% of the history, Fourier terms with periods 365.25 and 7 days, a holiday
indicator (each bank holiday and the day after) and an event regressor. The
priors are replaced by a ridge penalty and the simulated intervals by
quantiles of the history residuals.

The design row of a night is a Spark array expression, shared by fitting and
scoring. Fitting solves one small ridge system per property with
`applyInPandas` (a property's history is bounded by its calendar, a few
thousand nights); scoring joins the coefficient row and takes dot products in
Spark.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.columns import round_even

YEARLY_ORDER = 10
WEEKLY_ORDER = 3
CHANGEPOINTS = 10
CHANGEPOINT_RANGE = 0.8
# Ridge penalties by term group (the trend's intercept and slope are free).
# Changepoint deltas are penalised per night of history, which keeps the trend
# smooth however long the history; seasonal and holiday terms get a small fixed
# penalty, so rare indicators (a few holidays a year) are not shrunk away.
PENALTY_CHANGEPOINT_PER_NIGHT = 10.0
PENALTY_SEASONAL = 1.0
PENALTY_HOLIDAY = 1.0

# Positions of each component in the design row.
TREND = slice(0, 2 + CHANGEPOINTS)
YEARLY = slice(TREND.stop, TREND.stop + 2 * YEARLY_ORDER)
WEEKLY = slice(YEARLY.stop, YEARLY.stop + 2 * WEEKLY_ORDER)
HOLIDAY = slice(WEEKLY.stop, WEEKLY.stop + 1)
EVENT = slice(HOLIDAY.stop, HOLIDAY.stop + 1)
WIDTH = EVENT.stop


def design(date_col: str = "stay_date", t0: str = "t0", t1: str = "t1", holiday: str = "is_holiday", event: str = "is_event") -> Column:
    """The design row of a night as array<double>; t0/t1 are the property's first and last history day numbers."""
    day = F.datediff(F.col(date_col), F.lit("1970-01-01")).cast("double")
    t = (day - F.col(t0)) / F.greatest(F.col(t1) - F.col(t0), F.lit(1.0))
    terms = [F.lit(1.0), t]
    for j in range(1, CHANGEPOINTS + 1):
        s = CHANGEPOINT_RANGE * j / (CHANGEPOINTS + 1)
        terms.append(F.greatest(t - s, F.lit(0.0)))
    for k in range(1, YEARLY_ORDER + 1):
        angle = 2 * math.pi * k * day / 365.25
        terms += [F.sin(angle), F.cos(angle)]
    for k in range(1, WEEKLY_ORDER + 1):
        angle = 2 * math.pi * k * day / 7.0
        terms += [F.sin(angle), F.cos(angle)]
    terms += [F.col(holiday).cast("double"), F.col(event).cast("double")]
    return F.array(*terms)


def _penalties() -> tuple[np.ndarray, np.ndarray]:
    """(per-night, fixed) diagonal penalties of the design columns."""
    per_night = np.zeros(WIDTH)
    per_night[2 : TREND.stop] = PENALTY_CHANGEPOINT_PER_NIGHT
    fixed = np.zeros(WIDTH)
    fixed[YEARLY] = PENALTY_SEASONAL
    fixed[WEEKLY] = PENALTY_SEASONAL
    fixed[HOLIDAY] = PENALTY_HOLIDAY
    fixed[EVENT] = PENALTY_HOLIDAY
    return per_night, fixed


def ridge_solver(penalties: tuple[np.ndarray, np.ndarray], width: int):
    """The per-property solve, as a self-contained closure so that it ships to Python workers by value."""

    def solve(pdf):
        import numpy
        import pandas

        x = numpy.vstack(pdf["x"].to_numpy())
        y = pdf["y"].to_numpy(dtype=float)
        per_night, fixed = penalties
        a = x.T @ x + numpy.diag(per_night * len(y) + fixed) + numpy.eye(width) * 1e-9
        coef = numpy.linalg.solve(a, x.T @ y)
        return pandas.DataFrame({"property_id": [pdf["property_id"].iloc[0]], "coef": [coef.tolist()], "n_fit": [len(y)]})

    return solve


def with_history_span(history: DataFrame) -> DataFrame:
    """Per property: first and last history day numbers, and the last history date."""
    day = F.datediff(F.col("stay_date"), F.lit("1970-01-01")).cast("double")
    return history.groupBy("property_id").agg(F.min(day).alias("t0"), F.max(day).alias("t1"), F.max("stay_date").alias("history_end"))


def fit(history: DataFrame) -> DataFrame:
    """Ridge coefficients per property from (property_id, stay_date, y, is_holiday, is_event) rows."""
    span = with_history_span(history)
    rows = history.join(span, "property_id").select("property_id", design().alias("x"), F.col("y"))
    coef = rows.groupBy("property_id").applyInPandas(ridge_solver(_penalties(), WIDTH), "property_id string, coef array<double>, n_fit long")
    return coef.join(span, "property_id")


def _dot(x: Column, c: Column, part: slice) -> Column:
    xs = F.slice(x, part.start + 1, part.stop - part.start)
    cs = F.slice(c, part.start + 1, part.stop - part.start)
    return F.aggregate(F.zip_with(xs, cs, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predict(nights: DataFrame, model: DataFrame) -> DataFrame:
    """Components and fitted value for (property_id, stay_date, is_holiday, is_event) nights."""
    rows = nights.join(model, "property_id").withColumn("__x", design())
    x, c = F.col("__x"), F.col("coef")
    rows = rows.withColumns(
        {
            "trend": _dot(x, c, TREND),
            "yearly": _dot(x, c, YEARLY),
            "weekly": _dot(x, c, WEEKLY),
            "holidays": _dot(x, c, HOLIDAY) + _dot(x, c, EVENT),
        }
    )
    return rows.withColumn("yhat", F.col("trend") + F.col("yearly") + F.col("weekly") + F.col("holidays")).drop("__x", "coef")


def agreement_summary(agreement: DataFrame) -> DataFrame:
    """Per property: nights compared, first and last night, nights agreeing and their share, mean gap and confidence counts.

    `agreement` holds one row per property and night with `gap_pp` (points
    between the two forecasts), `agree` and `confidence` ('high' or 'low').
    """
    out = agreement.groupBy("property_id").agg(
        F.min("stay_date").alias("first_night"),
        F.max("stay_date").alias("last_night"),
        F.count(F.lit(1)).alias("n_nights"),
        F.count_if(F.col("agree")).alias("n_agree"),
        F.avg("gap_pp").alias("mean_gap_pp"),
        F.count_if(F.col("confidence") == "high").alias("n_high_confidence"),
        F.count_if(F.col("confidence") == "low").alias("n_low_confidence"),
    )
    return out.withColumn("pct_agree", round_even(F.col("n_agree") / F.col("n_nights") * 100.0, 1))
