"""Report jobs over the cleaned tables: seasonality, distributions, market and data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import ROOM_TYPES, WEEKDAY_NAMES, round_even
from roomcast.operators import clean, reports
from roomcast.plans.base import Workload, day, month_start

LATEST_AS_OF = day("2025-12-31")


# ---------------------------------------------------------------------------
# Occupancy reports
# ---------------------------------------------------------------------------


def seasonal_baseline(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Mean occupancy per property by month and weekday, plus a weekday-only profile (month NULL)."""
    occ = Workload(spark, folder).occupancy
    return baseline_table(occ, year)


def baseline_table(occupancy: DataFrame, year: int) -> DataFrame:
    rows = occupancy.filter((F.col("year") == year) & F.col("occ_rate").isNotNull())
    out = rows.groupingSets(
        [["property_id", "month", "day_of_week"], ["property_id", "day_of_week"]], "property_id", "month", "day_of_week"
    ).agg(exact_mean("occ_rate").alias("mean_occ"), F.count(F.lit(1)).alias("n_nights"))
    return out.select("property_id", "month", "day_of_week", "mean_occ", "n_nights")


def exact_mean(col: str) -> F.Column:
    """Mean of a 6-decimal column: an exact decimal sum divided by the count in double.

    The sum does not depend on the order of rows (so not on the partitioning),
    and the one rounding step is a plain double division, so downstream
    half-even rounding sees the same value on any engine.
    """
    return F.sum(F.col(col).cast("decimal(24,12)")).cast("double") / F.count(F.col(col))


def anomalous_months(spark: SparkSession, folder: str, year: int = 2023, threshold: float = 0.20) -> DataFrame:
    """Months of a sparse early year whose mean occupancy is below the threshold."""
    occ = Workload(spark, folder).occupancy
    return anomalous_month_table(occ, year, threshold)


def anomalous_month_table(occupancy: DataFrame, year: int, threshold: float) -> DataFrame:
    rows = occupancy.filter((F.col("year") == year) & F.col("occ_rate").isNotNull())
    out = rows.groupBy("property_id", "month").agg(F.avg("occ_rate").alias("mean_occ"), F.count(F.lit(1)).alias("n_nights"))
    return out.filter(F.col("mean_occ") < threshold)


def monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean occupancy per property, in total and per room type, with night counts."""
    w = Workload(spark, folder)
    occ = w.occupancy
    base = occ.groupBy("property_id", "year", "month").agg(
        F.avg("occ_rate").alias("mean_occ"),
        F.count(F.lit(1)).alias("n_nights"),
        F.sum("is_interpolated").cast("long").alias("n_interpolated"),
    )
    nights = occ.select("property_id", "stay_date")
    rooms = clean.room_type_lines(w.t.occupancy_lines).join(nights, ["property_id", "stay_date"], "left_semi")
    per_room = (
        rooms.withColumns({"year": F.year("stay_date"), "month": F.month("stay_date")})
        .groupBy("property_id", "year", "month")
        .pivot("room_type", list(ROOM_TYPES))
        .agg(F.avg("occ"))
    )
    per_room = per_room.select("property_id", "year", "month", *[F.col(r).alias(f"{r.lower()}_occ") for r in ROOM_TYPES])
    out = base.join(per_room, ["property_id", "year", "month"], "left")
    return out.select(
        "property_id", "year", "month", "mean_occ", "n_nights", "n_interpolated", "db_occ", "db_sb_occ", "exec_occ", "tb_occ"
    )


def occupancy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of nightly occupancy per property, and the share of interpolated nights."""
    occ = Workload(spark, folder).occupancy
    stats = reports.profile(occ, ["property_id"], "occ_rate")
    share = occ.groupBy("property_id").agg((F.sum("is_interpolated") / F.count(F.lit(1))).alias("interpolated_share"))
    return stats.join(share, "property_id")


def occupancy_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of nightly occupancy per property."""
    return reports.histogram(Workload(spark, folder).occupancy, ["property_id"], "occ_rate", bins)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of nightly occupancy per property and month."""
    return reports.box_stats(Workload(spark, folder).occupancy, ["property_id", "month"], "occ_rate")


def occupancy_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean occupancy per property for each weekday (rows) and month (columns m01..m12)."""
    occ = Workload(spark, folder).occupancy.filter(F.col("occ_rate").isNotNull())
    months = list(range(1, 13))
    grid = occ.groupBy("property_id", "day_of_week").pivot("month", months).agg(F.avg("occ_rate"))
    return grid.select("property_id", "day_of_week", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def weekend_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend (Friday-Sunday) versus weekday occupancy per property, by month and overall (month NULL)."""
    occ = Workload(spark, folder).occupancy.filter(F.col("occ_rate").isNotNull())
    out = occ.groupingSets([["property_id", "month"], ["property_id"]], "property_id", "month").agg(
        F.avg(F.when(F.col("is_weekend") == 1, F.col("occ_rate"))).alias("weekend_occ"),
        F.avg(F.when(F.col("is_weekend") == 0, F.col("occ_rate"))).alias("weekday_occ"),
    )
    return out.select("property_id", "month", "weekend_occ", "weekday_occ", (F.col("weekend_occ") - F.col("weekday_occ")).alias("premium"))


def room_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean occupancy per room type per property, per month and overall (month NULL)."""
    rooms = clean.room_type_lines(Workload(spark, folder).t.occupancy_lines).filter(F.col("occ").isNotNull())
    rooms = rooms.withColumn("month", F.month("stay_date"))
    out = rooms.groupingSets(
        [["property_id", "room_type", "month"], ["property_id", "room_type"]], "property_id", "room_type", "month"
    ).agg(F.avg("occ").alias("mean_occ"), F.count(F.lit(1)).alias("n_nights"))
    return out.select("property_id", "room_type", "month", "mean_occ", "n_nights")


def period_contrast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Mean occupancy before and from a cutoff date per property, and the difference."""
    occ = Workload(spark, folder).occupancy.filter(F.col("occ_rate").isNotNull())
    before = F.col("stay_date") < F.lit(cutoff)
    out = occ.groupBy("property_id").agg(
        F.count(F.when(before, 1)).alias("n_before"),
        F.avg(F.when(before, F.col("occ_rate"))).alias("mean_before"),
        F.count(F.when(~before, 1)).alias("n_after"),
        F.avg(F.when(~before, F.col("occ_rate"))).alias("mean_after"),
    )
    return out.withColumn("diff", F.col("mean_after") - F.col("mean_before"))


OCCUPANCY_FEATURES = [
    "own_rate", "compset_median", "price_vs_compset", "bcom_rank_norm", "is_weekend", "is_high_season", "month",
    "is_bank_holiday", "is_local_event",
]


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of nightly occupancy with price and calendar features per property."""
    w = Workload(spark, folder)
    shop = w.rate_shop.select(
        "property_id", F.col("shop_date").alias("stay_date"), "own_rate", "compset_median", "price_vs_compset", "bcom_rank_norm"
    )
    rows = w.occupancy.select("property_id", "stay_date", "occ_rate", "is_weekend", "is_high_season", "month").join(
        shop, ["property_id", "stay_date"], "left"
    )
    rows = clean.attach_flags(rows, "stay_date", w.calendar, {"is_bank_holiday": "bank_holiday", "is_local_event": "local_event"})
    return reports.correlations(rows, ["property_id"], "occ_rate", OCCUPANCY_FEATURES)


def occupancy_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level quality checks of the cleaned occupancy table per property (report only)."""
    return occupancy_checks(Workload(spark, folder).occupancy)


def occupancy_checks(occ: DataFrame, interpolated_limit: float = 0.20) -> DataFrame:
    per_night = occ.groupBy("property_id", "stay_date").agg(F.count(F.lit(1)).alias("__c"))
    dups = per_night.groupBy("property_id").agg(
        F.count_if(F.col("__c") > 1).alias("duplicate_nights_observed"),
        (F.datediff(F.max("stay_date"), F.min("stay_date")) + 1 - F.count(F.lit(1))).alias("missing_nights_observed"),
    )
    stats = occ.groupBy("property_id").agg(
        F.count_if((F.col("occ_rate") < 0) | (F.col("occ_rate") > 1)).alias("occ_out_of_range_observed"),
        F.count_if(F.col("rooms_let") > F.col("tot_rooms")).alias("let_over_rooms_observed"),
        F.count_if(F.col("occ_rate").isNull()).alias("null_occ_observed"),
        F.count_if(F.col("is_interpolated") == 1).alias("interpolated_observed"),
        F.count(F.lit(1)).alias("__nights"),
    )
    wide = dups.join(stats, "property_id")
    names = ["duplicate_nights", "missing_nights", "occ_out_of_range", "let_over_rooms", "null_occ", "interpolated"]
    wide = wide.withColumns({f"{n}_passed": F.col(f"{n}_observed") == 0 for n in names[:-1]})
    wide = wide.withColumn("interpolated_passed", F.col("interpolated_observed") < interpolated_limit * F.col("__nights"))
    return reports.check_rows(wide, ["property_id"], names).select("property_id", "check", "observed", "passed")


# ---------------------------------------------------------------------------
# Budget, rate shop and rate card reports
# ---------------------------------------------------------------------------


def monthly_market(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly own versus competitor occupancy, ADR and price position from the budget sheet."""
    b = Workload(spark, folder).budget
    cols = ["h_occ", "cs_occ", "h_adr", "cs_adr", "b_occ", "b_adr", "price_vs_compset"]
    return b.groupBy("property_id", F.month("target_date").alias("month")).agg(*[F.avg(c).alias(c) for c in cols])


def monthly_rate_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean own rate, competitor median and ratio, and bank-holiday count per property."""
    s = Workload(spark, folder).rate_shop
    return s.groupBy("property_id", F.year("shop_date").alias("year"), F.month("shop_date").alias("month")).agg(
        F.avg("own_rate").alias("own_rate"),
        F.avg("compset_median").alias("compset_median"),
        F.avg("price_vs_compset").alias("price_vs_compset"),
        F.sum("is_bank_holiday").cast("long").alias("n_bank_holidays"),
        F.count(F.lit(1)).alias("n_nights"),
    )


def market_position(spark: SparkSession, folder: str) -> DataFrame:
    """Own rate against the competitor median per property: share above, mean difference, ranks."""
    s = Workload(spark, folder).rate_shop.filter(F.col("own_rate").isNotNull() & F.col("compset_median").isNotNull())
    return s.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_nights"),
        F.avg(F.when(F.col("own_rate") > F.col("compset_median"), 1.0).otherwise(0.0)).alias("share_above"),
        F.avg(F.col("own_rate") - F.col("compset_median")).alias("mean_diff"),
        F.median("price_rank").alias("median_rank"),
        F.count_if(F.col("price_rank") == 1).alias("n_rank_1"),
    )


def floor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean floor price and nights per property and season."""
    f = Workload(spark, folder).floors
    return f.groupBy("property_id", F.coalesce(F.col("season"), F.lit("none")).alias("season")).agg(
        F.min("floor_price").alias("min_floor"),
        F.max("floor_price").alias("max_floor"),
        F.avg("floor_price").alias("mean_floor"),
        F.count(F.lit(1)).alias("n_nights"),
    )


def rate_card_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each property's rate card as one row per room type and season, one column per weekday."""
    card = Workload(spark, folder).rate_card
    grid = card.groupBy("property_id", "room_type", "season").pivot("weekday", list(WEEKDAY_NAMES)).agg(F.max("floor_rate"))
    return grid.select("property_id", "room_type", "season", *[F.col(d).alias(d[:3].lower()) for d in WEEKDAY_NAMES])


# ---------------------------------------------------------------------------
# Booking reports
# ---------------------------------------------------------------------------


def monthly_bookings(spark: SparkSession, folder: str, as_of: dt.date = LATEST_AS_OF) -> DataFrame:
    """Monthly booking position per property from each property's latest snapshot."""
    rows = Workload(spark, folder).latest_pickup(as_of, keep_extra=True)
    adr = F.when(F.col("sold") > 0, F.col("revenue") / F.col("sold"))
    return rows.groupBy("property_id", month_start("stay_date").alias("month")).agg(
        F.avg("bob_sold").alias("bob_sold"),
        F.avg("bob_occ").alias("bob_occ"),
        F.avg(adr).alias("bob_adr"),
        F.avg("pickup_7d").alias("pickup_7d"),
        F.avg("pace_gap").alias("pace_gap"),
        F.min("bob_occ").alias("min_bob_occ"),
        F.max("bob_occ").alias("max_bob_occ"),
        F.count(F.lit(1)).alias("n_nights"),
    )


LEAD_BANDS = [(0, 7), (7, 14), (14, 30), (30, 60), (60, 90), (90, 999)]


def lead_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup velocity and pace per property in right-closed lead-time bands, over all snapshots."""
    rows = Workload(spark, folder).pickup
    d = F.col("days_ahead")
    band = None
    for lo, hi in LEAD_BANDS:
        cond = (d > lo) & (d <= hi)
        band = F.when(cond, f"{lo}-{hi}") if band is None else band.when(cond, f"{lo}-{hi}")
    rows = rows.withColumn("band", band).filter(F.col("band").isNotNull())
    return rows.groupBy("property_id", "band").agg(
        F.avg("pickup_velocity").alias("mean_velocity"),
        (F.count_if(F.col("pace_gap") > 0) / F.count(F.lit(1))).alias("share_ahead"),
        (F.count_if(F.col("pace_gap") < 0) / F.count(F.lit(1))).alias("share_behind"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts and shares of every column of the raw booking snapshots."""
    return reports.missing_report(Workload(spark, folder).t.booking_snapshots)


# ---------------------------------------------------------------------------
# Review reports
# ---------------------------------------------------------------------------


def monthly_review_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review volume and star ratings per property."""
    r = Workload(spark, folder).reviews
    return r.groupBy("property_id", "year_month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_rated"),
        round_even(F.avg("rating"), 3).alias("avg_rating"),
        F.avg("text_len").alias("avg_text_len"),
    )


def review_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Total reviews, date range and mean stars per property."""
    r = Workload(spark, folder).reviews
    return r.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.min("reviewed_at").alias("first_review"),
        F.max("reviewed_at").alias("last_review"),
        round_even(F.avg("rating"), 2).alias("avg_rating"),
    )
