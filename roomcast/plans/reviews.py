"""Guest review jobs: sentiment scores, monthly sentiment and its link to occupancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import round_even
from roomcast.operators import sentiment
from roomcast.plans.base import Workload, month_start


def scored_reviews(w: Workload) -> DataFrame:
    return sentiment.score_reviews(w.reviews, w.t.lexicon)


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment scores and label of each normalised review."""
    return scored_reviews(Workload(spark, folder))


def monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review count, mean sentiment, label percentages and stars per property."""
    return sentiment.monthly_sentiment(scored_reviews(Workload(spark, folder)))


def notable_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The five most positive and five most negative reviews per property."""
    w = Workload(spark, folder)
    return sentiment.notable_reviews(scored_reviews(w), w.reviews)


def worst_sentiment_months(spark: SparkSession, folder: str, since: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """The three months with the lowest mean sentiment since a given month, per property."""
    return sentiment.worst_months(sentiment.monthly_sentiment(scored_reviews(Workload(spark, folder))), since)


def sentiment_occupancy_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of monthly sentiment with occupancy 0, 1 and 2 months later, and the strongest lag."""
    w = Workload(spark, folder)
    monthly = sentiment.monthly_sentiment(scored_reviews(w))
    occ = w.occupancy.groupBy("property_id", month_start("stay_date").alias("year_month")).agg(
        round_even(F.avg("occ_rate") * 100.0, 1).alias("occ_pct")
    )
    return sentiment.lagged_correlation(monthly, occ)


def sentiment_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Overall sentiment per property: totals, date range, mean scores and label shares."""
    return sentiment.sentiment_overview(scored_reviews(Workload(spark, folder)))


def sentiment_report(spark: SparkSession, folder: str, path: str) -> str:
    """Write the sentiment report (overview, monthly figures, notable reviews, lag correlation) as JSON."""
    w = Workload(spark, folder)
    scored = scored_reviews(w)
    from roomcast.sources.store import write_report

    return write_report(
        {
            "overview": sentiment.sentiment_overview(scored),
            "monthly": sentiment.monthly_sentiment(scored),
            "notable": sentiment.notable_reviews(scored, w.reviews),
            "correlation": sentiment_occupancy_correlation(spark, folder),
        },
        path,
    )
