"""Cleaning operators: raw exports in, one repaired row per key out.

All joins include `property_id`; all windows are partitioned by a property or a
snapshot, whose size the calendar bounds. The hotel dimension is joined by key
and left to the planner, which broadcasts it when its measured size is under
the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import (
    ROOM_TYPES,
    array_median,
    calendar_columns,
    cap,
    clip,
    floor_at_zero,
    null_nan,
    parse_number,
    parse_rank,
    round_even,
    safe_ratio,
    same_name,
    weekday_name,
)
from roomcast.operators.joins import broadcast_if_bounded
from roomcast.operators.timeseries import first_per_key, interpolate_rows, fill_forward_back, interpolate_time, keep_first, trailing_sum

# ---------------------------------------------------------------------------
# Occupancy (night-audit report lines)
# ---------------------------------------------------------------------------

OCCUPANCY_COLUMNS = [
    "property_id", "stay_date", "occ_rate", "occ_pct", "rooms_let", "avl", "tot_rooms",
    "year", "month", "day_of_week", "week_of_year", "is_weekend", "is_high_season", "is_interpolated",
]


def pick_lines(lines: DataFrame, room_type_filter, partition: list[str], within: list[str]) -> DataFrame:
    """One report line per key: the smallest report_file, then the smallest line_id.

    Re-exports overlap yearly exports, and a file can repeat a night.
    """
    return first_per_key(lines.filter(room_type_filter), [*partition, *within], [F.col("report_file"), F.col("line_id")])


def clean_occupancy(lines: DataFrame, hotels: DataFrame, limit: int = 30) -> DataFrame:
    """Daily hotel-total occupancy per property and night, gap-filled.

    Takes the 'Totals' line of each night on or after the opening date, clips
    occupancy to 0..1, caps rooms at capacity, interpolates NULL occupancy in
    elapsed days within `limit` rows, and adds calendar columns.
    """
    totals = lines.select(
        "property_id", "stay_date", "room_type", "report_file", "line_id", "occ_pct", "rooms_let", "avl", "tot_rooms"
    ).join(hotels.select("property_id", "capacity", "opened_on"), "property_id")
    totals = totals.filter(F.col("stay_date") >= F.col("opened_on"))
    picked = pick_lines(
        totals,
        F.lower(F.trim(F.col("room_type"))) == "totals",
        partition=["property_id"],
        within=["stay_date"],
    )
    capacity = F.col("capacity").cast("double")
    base = picked.select(
        "property_id",
        "stay_date",
        clip(null_nan(F.col("occ_pct")) / 100.0).alias("occ_raw"),
        floor_at_zero(null_nan(F.col("rooms_let"))).alias("rooms_let"),
        floor_at_zero(null_nan(F.col("avl"))).alias("avl"),
        F.least(F.coalesce(null_nan(F.col("tot_rooms")), capacity), capacity).alias("tot_rooms"),
    )
    filled = interpolate_time(base, ["property_id"], "stay_date", "occ_raw", limit=limit, out="occ_filled")
    occ = round_even("occ_filled", 6)
    out = filled.withColumns(
        {
            "occ_rate": occ,
            "occ_pct": occ * 100.0,
            "is_interpolated": F.when(F.col("occ_raw").isNull(), 1).otherwise(0),
            **calendar_columns("stay_date"),
        }
    )
    return out.select(*OCCUPANCY_COLUMNS)


def room_type_lines(lines: DataFrame) -> DataFrame:
    """Per property, night and room type, the chosen line's occupancy (occ_pct / 100 clipped)."""
    rt = F.upper(F.trim(F.col("room_type")))
    picked = pick_lines(
        lines.select("property_id", "stay_date", "room_type", "report_file", "line_id", "occ_pct").withColumn("rt", rt),
        rt.isin(*ROOM_TYPES),
        partition=["property_id"],
        within=["stay_date", "rt"],
    )
    return picked.select(
        "property_id", "stay_date", F.col("rt").alias("room_type"), clip(null_nan(F.col("occ_pct")) / 100.0).alias("occ")
    )


# ---------------------------------------------------------------------------
# Budget (day-by-day sheet)
# ---------------------------------------------------------------------------

BUDGET_MEASURES = ["cs_occ", "cs_adr", "h_occ", "h_adr", "h_rns", "h_rev", "b_occ", "b_adr", "b_rns", "b_rev"]
BUDGET_COLUMNS = [
    "property_id", "target_date", "ly_date", *BUDGET_MEASURES,
    "h_revpar", "cs_revpar", "price_vs_compset", "budget_occ_gap", "budget_adr_gap",
]


def clean_budget(
    budget: DataFrame,
    impute_cols: tuple[str, ...] = ("cs_occ", "cs_adr", "h_adr", "h_rns", "h_rev"),
    min_adr: float = 20.0,
    placeholder_cols: tuple[str, ...] = ("b_occ", "b_adr", "b_rns", "b_rev"),
    placeholder_month: int = 12,
) -> DataFrame:
    """Repaired budget rows per property and target night, with RevPAR and gaps.

    Order of repairs: month median then property median for NULLs; ADR typed in
    the wrong unit becomes the January median; zero placeholders in December
    become the mean of the other months; occupancies are capped at 1.
    """
    rows = budget.filter(F.col("target_date").isNotNull()).select(
        "property_id", "target_date", "ly_date", *[null_nan(F.col(c)).alias(c) for c in BUDGET_MEASURES]
    )
    rows = keep_first(rows, ["property_id"], ["target_date"], [F.col(c).asc_nulls_last() for c in BUDGET_MEASURES])
    rows = rows.withColumn("__m", F.month("target_date"))
    by_month = Window.partitionBy("property_id", "__m")
    by_property = Window.partitionBy("property_id")
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.median(c).over(by_month)) for c in impute_cols})
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.median(c).over(by_property)) for c in impute_cols})
    january_adr = F.median(F.when(F.col("__m") == 1, F.col("h_adr"))).over(by_property)
    rows = rows.withColumn("h_adr", F.when(F.col("h_adr") < min_adr, january_adr).otherwise(F.col("h_adr")))
    other_months = F.col("__m") != placeholder_month
    rows = rows.withColumns(
        {
            c: F.when(
                (F.col("__m") == placeholder_month) & (F.col(c) == 0),
                round_even(F.avg(F.when(other_months, F.col(c))).over(by_property), 2),
            ).otherwise(F.col(c))
            for c in placeholder_cols
        }
    )
    rows = rows.withColumns({c: cap(c, 1.0) for c in ("h_occ", "cs_occ", "b_occ")})
    rows = rows.withColumns(
        {
            "h_revpar": round_even(F.col("h_occ") * F.col("h_adr"), 2),
            "cs_revpar": round_even(F.col("cs_occ") * F.col("cs_adr"), 2),
            "price_vs_compset": round_even(safe_ratio("h_adr", "cs_adr"), 3),
            "budget_occ_gap": round_even(F.col("b_occ") - F.col("h_occ"), 4),
            "budget_adr_gap": round_even(F.col("b_adr") - F.col("h_adr"), 2),
        }
    )
    return rows.select(*BUDGET_COLUMNS)


# ---------------------------------------------------------------------------
# Rate shop (scraped competitor prices)
# ---------------------------------------------------------------------------

RATE_SHOP_COLUMNS = [
    "property_id", "shop_date", "own_rate", "compset_median", "n_competitors", "price_rank", "price_rank_total",
    "bcom_rank", "bcom_rank_total", "is_bank_holiday", "is_cultural_holiday", "price_vs_compset", "bcom_rank_norm",
]


def latest_scrapes(rate_shop: DataFrame) -> DataFrame:
    """One scrape per property and shopping night: the latest scraped_at wins.

    Identical repeats collapse; the remaining columns break ties so the choice
    is deterministic.
    """
    tie = [F.col(c).asc_nulls_last() for c in ("own_rate", "compset_median", "price_rank", "bcom_rank", "holiday_note")]
    return first_per_key(rate_shop, ["property_id", "shop_date"], [F.col("scraped_at").desc(), *tie])


def clean_rate_shop(rate_shop: DataFrame) -> DataFrame:
    """Numeric own and competitor prices, ranks and holiday flags per shopping night."""
    rows = latest_scrapes(rate_shop)
    prices = F.transform(F.col("competitor_prices"), lambda p: parse_number(p))
    rank, rank_total = parse_rank("price_rank")
    bcom, bcom_total = parse_rank("bcom_rank")
    note = F.lower(F.col("holiday_note"))
    out = rows.select(
        "property_id",
        "shop_date",
        parse_number("own_rate").alias("own_rate"),
        F.coalesce(parse_number("compset_median"), array_median(prices)).alias("compset_median"),
        F.size(F.filter(prices, lambda p: p.isNotNull())).alias("n_competitors"),
        rank.alias("price_rank"),
        rank_total.alias("price_rank_total"),
        bcom.alias("bcom_rank"),
        bcom_total.alias("bcom_rank_total"),
        F.when(note.contains("bank"), 1).otherwise(0).alias("is_bank_holiday"),
        F.when(note.contains("cultural"), 1).otherwise(0).alias("is_cultural_holiday"),
    )
    out = out.withColumns(
        {
            "price_vs_compset": round_even(safe_ratio("own_rate", "compset_median"), 3),
            "bcom_rank_norm": round_even(safe_ratio(F.col("bcom_rank").cast("double"), "bcom_rank_total"), 3),
        }
    )
    return out.select(*RATE_SHOP_COLUMNS)


def fill_rate_gaps(clean: DataFrame, limit: int = 7) -> DataFrame:
    """Row-wise interpolation of own rate and competitor median; rank carried forward then back."""
    df = clean.select("property_id", "shop_date", "own_rate", "compset_median", "price_rank")
    df = interpolate_rows(df, ["property_id"], "shop_date", "own_rate", limit=limit)
    df = interpolate_rows(df, ["property_id"], "shop_date", "compset_median", limit=limit)
    df = fill_forward_back(df, ["property_id"], "shop_date", "price_rank")
    return df.select("property_id", "shop_date", "own_rate", "compset_median", "price_rank")


def competitor_prices_long(rate_shop: DataFrame) -> DataFrame:
    """One numeric row per property, shopping night and competitor position."""
    rows = latest_scrapes(rate_shop).select("property_id", "shop_date", F.posexplode("competitor_prices").alias("pos", "raw"))
    return rows.select(
        "property_id",
        "shop_date",
        (F.col("pos") + 1).cast("int").alias("competitor"),
        parse_number("raw").alias("price"),
        F.coalesce(F.lower(F.trim(F.col("raw"))) == "sold out", F.lit(False)).alias("is_sold_out"),
    )


# ---------------------------------------------------------------------------
# Booking snapshots (pickup reports)
# ---------------------------------------------------------------------------

PICKUP_COLUMNS = [
    "snapshot_id", "property_id", "extract_date", "stay_date", "days_ahead", "available_rooms", "bob_sold",
    "bob_occ", "pickup_7d", "pickup_velocity", "stly_sold", "pace_gap",
]
_SNAPSHOT_MEASURES = ("capacity", "ooo", "sold", "revenue", "pickup_1d")


def label_snapshots(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Snapshot rows with the filing hotel's name and capacity, and whether the file's label matches it."""
    h = hotels.select("property_id", F.col("hotel_name"), F.col("capacity").cast("double").alias("hotel_capacity"))
    return snapshots.join(broadcast_if_bounded(h), "property_id", "left").withColumn(
        "is_valid", F.coalesce(same_name("hotel_label", "hotel_name"), F.lit(False))
    )


def quarantined_snapshots(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rows of snapshot files whose embedded hotel name does not match their property."""
    return label_snapshots(snapshots, hotels).filter(~F.col("is_valid")).drop("is_valid", "hotel_name", "hotel_capacity")


def _with_last_year(rows: DataFrame, occupancy: DataFrame, offset: int) -> DataFrame:
    """Last year's rooms sold beside each row.

    The occupancy side has one row per property and night; the join is left to
    the planner, which adaptive execution turns into a broadcast when the
    side's measured size is small and keeps as a sort-merge join otherwise.
    """
    last_year = occupancy.select("property_id", F.col("stay_date").alias("__ly_date"), F.col("rooms_let").alias("__ly_rooms"))
    return rows.withColumn("__ly_date", F.date_sub("stay_date", offset)).join(last_year, ["property_id", "__ly_date"], "left")


def booking_position(snapshots: DataFrame, hotels: DataFrame, occupancy: DataFrame | None = None, offset: int = 364) -> DataFrame:
    """Valid, deduplicated future nights of each snapshot with rooms available and on the books.

    With `occupancy`, last year's rooms sold (same weekday, `offset` days
    earlier) are joined first, before the per-snapshot windows: the
    deduplication, the 7-night pickup and the pace median then share one
    partitioning by snapshot, so the snapshot rows are shuffled twice at most
    (by property and night for the join, by snapshot for the windows), or once
    when adaptive execution broadcasts the occupancy side.
    Keeps `revenue` for reports built on top.
    """
    rows = label_snapshots(snapshots, hotels).filter(
        F.col("is_valid") & F.col("stay_date").isNotNull() & (F.col("stay_date") > F.col("extract_date"))
    )
    rows = rows.select(
        "snapshot_id", "property_id", "extract_date", "stay_date", "hotel_capacity",
        *[null_nan(F.col(c)).alias(c) for c in _SNAPSHOT_MEASURES],
    )
    if occupancy is not None:
        rows = _with_last_year(rows, occupancy, offset)
    rows = keep_first(rows, ["snapshot_id"], ["stay_date"], [F.col(c).asc_nulls_last() for c in _SNAPSHOT_MEASURES])
    available = F.coalesce(F.col("capacity"), F.col("hotel_capacity")) - F.coalesce(F.col("ooo"), F.lit(0.0))
    rows = rows.withColumn("available_rooms", available)
    occ = F.when(F.col("available_rooms") > 0, F.least(round_even(F.col("sold") / F.col("available_rooms"), 4), F.lit(1.0)))
    pickup_7d = trailing_sum(["snapshot_id"], "stay_date", "pickup_1d", 7)
    return rows.withColumns(
        {
            "days_ahead": F.datediff("stay_date", "extract_date"),
            "bob_sold": F.col("sold"),
            "bob_occ": occ,
            "pickup_7d": pickup_7d,
        }
    ).withColumn("pickup_velocity", round_even(safe_ratio("pickup_7d", "available_rooms"), 4))


def booking_pace(position: DataFrame, occupancy: DataFrame | None = None, offset: int = 364) -> DataFrame:
    """Same-weekday-last-year rooms sold beside the books, and the pace gap.

    `occupancy` is the cleaned daily table (not needed when `booking_position`
    already joined it). A night without last year's figure takes the median of
    the matched nights of the same snapshot and weekday.
    """
    joined = position if "__ly_rooms" in position.columns else _with_last_year(position, occupancy, offset)
    same_weekday = Window.partitionBy("snapshot_id", F.weekday("stay_date"))
    stly = F.coalesce(F.col("__ly_rooms"), F.median("__ly_rooms").over(same_weekday))
    return (
        joined.withColumn("stly_sold", stly)
        .withColumn("pace_gap", round_even(F.col("bob_sold") - F.col("stly_sold"), 1))
        .drop("__ly_date", "__ly_rooms")
    )


def clean_pickup(snapshots: DataFrame, hotels: DataFrame, occupancy: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Per valid snapshot and future night: booking position, 7-night pickup velocity and pace."""
    out = booking_pace(booking_position(snapshots, hotels, occupancy))
    cols = PICKUP_COLUMNS + (["revenue", "sold"] if keep_extra else [])
    return out.select(*cols)


def misfiled_snapshots(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Snapshot files holding rows of another hotel than the one they were filed under.

    Each row is judged by its own label; `hotel_label` is the first differing one.
    """
    labels = snapshots.groupBy("snapshot_id", "property_id", "hotel_label").agg(
        F.min("extract_date").alias("extract_date"), F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("n_rows")
    )
    labels = labels.join(hotels.select("property_id", "hotel_name"), "property_id", "left")
    other = F.col("hotel_name").isNull() | ~same_name("hotel_label", "hotel_name")
    per_file = labels.groupBy("snapshot_id").agg(
        F.min("property_id").alias("property_id"),
        F.min("extract_date").alias("extract_date"),
        F.min("source_file").alias("source_file"),
        F.min(F.when(other, F.col("hotel_label"))).alias("hotel_label"),
        F.min(F.trim(F.col("hotel_name"))).alias("expected_name"),
        F.sum("n_rows").alias("n_rows"),
    )
    return per_file.filter(F.col("hotel_label").isNotNull())


def latest_snapshot(snapshots: DataFrame, hotels: DataFrame, as_of: dt.date) -> DataFrame:
    """Per hotel, the newest usable snapshot known at `as_of`, and its staleness.

    Usable: label matches, extracted on or before `as_of`, received before the
    end of that day. Newest: latest extract_date, then received_at, then id.
    The aggregation is partial per task first, so a hotel with many files is
    combined map-side before the shuffle.
    """
    as_of_lit = F.lit(as_of)
    cutoff = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp")
    cands = label_snapshots(snapshots.select("snapshot_id", "property_id", "hotel_label", "extract_date", "received_at"), hotels)
    cands = cands.filter(F.col("is_valid") & (F.col("extract_date") <= as_of_lit) & (F.col("received_at") < cutoff))
    best = cands.groupBy("property_id").agg(
        F.max(F.struct("extract_date", "received_at", "snapshot_id")).alias("best")
    )
    out = hotels.select("property_id").join(best, "property_id", "left")
    staleness = F.datediff(as_of_lit, F.col("best.extract_date"))
    return out.select(
        "property_id",
        F.col("best.snapshot_id").alias("snapshot_id"),
        F.col("best.extract_date").alias("extract_date"),
        F.coalesce(staleness, F.lit(999)).alias("staleness_days"),
        F.when(staleness == 0, "high").when(staleness <= 2, "medium").otherwise("low").alias("quality"),
    )


def snapshot_rows(snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """Only the rows of the chosen snapshots (a semi join on snapshot_id)."""
    return snapshots.join(chosen.select("snapshot_id").filter(F.col("snapshot_id").isNotNull()), "snapshot_id", "left_semi")


# ---------------------------------------------------------------------------
# Rate card and calendar
# ---------------------------------------------------------------------------


def clean_rate_card(rate_cards: DataFrame) -> DataFrame:
    """Contracted floor rates by property, season, room type and weekday; unknown room types dropped."""
    rt = F.upper(F.trim(F.col("room_type")))
    rows = rate_cards.filter(rt.isin(*ROOM_TYPES)).select(
        "property_id",
        F.lower(F.trim(F.col("season"))).alias("season"),
        rt.alias("room_type"),
        "weekday",
        parse_number("rate_text", r"[£,\s]").alias("floor_rate"),
    )
    return rows.groupBy("property_id", "season", "room_type", "weekday").agg(F.max("floor_rate").alias("floor_rate"))


_DATE = r"([0-9]{2}-[0-9]{2}-[0-9]{4})"
_RANGE = rf"^{_DATE}\s*to\s*{_DATE}$"
_SINGLE = rf"^{_DATE}$"


def expand_calendar(entries: DataFrame, years: tuple[int, ...] | None = None) -> DataFrame:
    """Distinct (property, kind, night) from typed dates and inclusive ranges.

    Reversed ranges, free text and invalid dates give nothing. With `years`,
    a single date outside those years gives nothing either (ranges are kept
    whole).
    """
    text = F.trim(F.col("entry_text"))
    start = F.coalesce(
        F.when(text.rlike(_RANGE), F.try_to_date(F.regexp_extract(text, _RANGE, 1), "dd-MM-yyyy")),
        F.when(text.rlike(_SINGLE), F.try_to_date(text, "dd-MM-yyyy")),
    )
    end = F.coalesce(
        F.when(text.rlike(_RANGE), F.try_to_date(F.regexp_extract(text, _RANGE, 2), "dd-MM-yyyy")),
        F.when(text.rlike(_SINGLE), F.try_to_date(text, "dd-MM-yyyy")),
    )
    rows = entries.select("property_id", "kind", start.alias("s"), end.alias("e"), text.rlike(_SINGLE).alias("single")).filter(
        F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e"))
    )
    if years is not None:
        rows = rows.filter(~F.col("single") | F.year("s").isin(*years))
    return rows.select("property_id", "kind", F.explode(F.sequence("s", "e")).alias("night")).distinct()


def calendar_flags(calendar: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Per property and night, 0/1 flags for the calendar kinds given as {column: kind}.

    Aggregated per night first, so joining it never multiplies rows.
    """
    return calendar.filter(F.col("kind").isin(*kinds.values())).groupBy("property_id", "night").agg(
        *[F.max(F.when(F.col("kind") == k, 1).otherwise(0)).alias(c) for c, k in kinds.items()]
    )


def attach_flags(df: DataFrame, date_col: str, calendar: DataFrame, kinds: dict[str, str]) -> DataFrame:
    flags = calendar_flags(calendar, kinds).withColumnRenamed("night", date_col)
    out = df.join(flags, ["property_id", date_col], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in kinds})


def floor_calendar(
    hotels: DataFrame,
    calendar: DataFrame,
    rate_card: DataFrame,
    start: dt.date,
    end: dt.date,
    room: str = "DB",
) -> DataFrame:
    """Every night of [start, end] per hotel with its season and the reference room's floor price.

    Season: low if in a low-season range, else high if in a high-season range,
    else NULL. A missing season rate falls back to the low-season rate.
    """
    nights = hotels.select("property_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("night"))
    seasons = calendar_flags(calendar, {"in_low": "season_low", "in_high": "season_high"})
    rates = (
        rate_card.filter(F.col("room_type") == room)
        .groupBy("property_id", "weekday")
        .agg(
            F.max(F.when(F.col("season") == "low", F.col("floor_rate"))).alias("low_rate"),
            F.max(F.when(F.col("season") == "high", F.col("floor_rate"))).alias("high_rate"),
        )
    )
    df = nights.join(seasons, ["property_id", "night"], "left").withColumn("dow", weekday_name("night"))
    df = df.join(rates.withColumnRenamed("weekday", "dow"), ["property_id", "dow"], "left")
    season = F.when(F.col("in_low") == 1, "low").when(F.col("in_high") == 1, "high")
    df = df.withColumn("season", season)
    season_rate = F.when(F.col("season") == "high", F.col("high_rate")).otherwise(F.col("low_rate"))
    cal = calendar_columns("night")
    return df.select(
        "property_id",
        "night",
        "dow",
        "season",
        F.coalesce(season_rate, F.col("low_rate")).alias("floor_price"),
        F.when(F.col("season").isNull() | (season_rate.isNull() & F.col("low_rate").isNotNull()), 1).otherwise(0).alias("is_fallback"),
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["is_weekend"].alias("is_weekend"),
    )


# ---------------------------------------------------------------------------
# Guest reviews
# ---------------------------------------------------------------------------

TEXT_ALIASES = ("text", "reviewText", "review", "body")
TITLE_ALIASES = ("title", "reviewTitle")
RATING_ALIASES = ("rating", "bubbleRating", "score")
DATE_ALIASES = ("publishedDate", "date", "reviewDate", "createdAt")
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def _first_text(v, aliases) -> F.Column:
    return F.coalesce(*[F.nullif(F.try_variant_get(v, f"$.{a}", "string"), F.lit("")) for a in aliases])


def _rating(v, alias: str) -> F.Column:
    def num(path):
        return F.nullif(F.try_variant_get(v, path, "double"), F.lit(0.0))

    return F.coalesce(num(f"$.{alias}"), num(f"$.{alias}.ratingValue"), num(f"$.{alias}.value"))


def normalise_reviews(reviews: DataFrame) -> DataFrame:
    """One dated, rated, normalised text per review from JSON with varying field names."""
    v = F.try_parse_json(F.col("payload"))
    parsed = reviews.select("review_id", "property_id", v.alias("v"))
    text = _first_text(F.col("v"), TEXT_ALIASES)
    title = _first_text(F.col("v"), TITLE_ALIASES)
    rating = F.coalesce(*[_rating(F.col("v"), a) for a in RATING_ALIASES])
    when_text = _first_text(F.col("v"), DATE_ALIASES)
    full = F.when(title.isNotNull(), F.concat(title, F.lit(". "), text)).otherwise(text)
    out = parsed.select(
        "review_id",
        "property_id",
        F.try_to_timestamp(when_text, F.lit(ISO_PATTERN)).alias("reviewed_at"),
        rating.alias("rating"),
        text.alias("__text"),
        F.btrim(full, F.lit(" .")).alias("review_text"),
    )
    out = out.filter(F.col("__text").isNotNull() & (F.col("review_text") != "") & F.col("reviewed_at").isNotNull())
    return out.select(
        "review_id",
        "property_id",
        "reviewed_at",
        F.trunc(F.col("reviewed_at").cast("date"), "month").alias("year_month"),
        "rating",
        "review_text",
        F.char_length("review_text").alias("text_len"),
    )


def outside_periods(rows: DataFrame, periods: DataFrame, date: str = "stay_date") -> DataFrame:
    """The rows whose night lies in none of their property's periods (property_id, first, last), both ends included.

    A period without a first or last day is open on that side; one that ends before
    it begins holds no night. Rows without a date are kept.
    """
    periods = broadcast_if_bounded(periods.select(F.col("property_id").alias("__property"), F.col("first").alias("__first"), F.col("last").alias("__last")))
    started = F.col("__first").isNull() | (F.col(date) >= F.col("__first"))
    over = F.col("__last").isNotNull() & (F.col(date) > F.col("__last"))
    return rows.join(periods, (F.col("property_id") == F.col("__property")) & F.col(date).isNotNull() & started & ~over, "left_anti")
