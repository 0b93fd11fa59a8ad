"""Lexicon-based review sentiment as a corpus job.

Scoring follows the rule-based method of Hutto and Gilbert, "VADER: A
Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text"
(ICWSM 2014): word valences from a lexicon, boosted by intensifiers, flipped
by negations within three words, shifted around 'but', emphasised by capitals
and exclamation marks, and normalised into a compound score in [-1, 1].

Every review is tokenised and exploded to one row per token; the lexicon is
joined by token (broadcast once its row count is checked); a window over the
review's tokens applies the context rules; and one aggregation per review
sums the scores. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.operators.joins import broadcast_if_bounded

# Constants of the published method: booster increment, negation scalar,
# capitals increment, exclamation increment (at most 4 marks), normalisation
# alpha, and the weights of 'but' on the words before and after it.
BOOST = 0.293
NEGATION_SCALAR = -0.74
CAPS_BOOST = 0.733
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
ALPHA = 15.0
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
# Weight of a booster one, two and three words before the scored word.
BOOST_DISTANCE = (1.0, 0.95, 0.9)

# Negation words (contractions ending in n't are recognised by pattern).
NEGATIONS = ("not", "no", "never", "nothing", "nowhere", "none", "neither", "nor", "cannot", "without", "hardly")
# Intensifiers, beyond any zero-valence lexicon entries that are not negations.
BOOSTERS = ("very", "extremely", "really", "so", "incredibly", "absolutely", "totally", "quite")

POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

MAX_BROADCAST_LEXICON = 2_000_000


def score_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compound, positive, negative and neutral scores and a label for each review.

    `reviews` has review_id, property_id, reviewed_at, year_month, rating and review_text.
    """
    lex = lexicon.select(F.lower(F.trim("token")).alias("word"), F.col("valence").cast("double").alias("valence"))
    lex = broadcast_if_bounded(lex.groupBy("word").agg(F.avg("valence").alias("valence")), MAX_BROADCAST_LEXICON)
    modifiers = lexicon.filter(F.col("valence") == 0).select(F.lower(F.trim("token")).alias("word"))

    text = F.col("review_text")
    base = reviews.select(
        "review_id",
        "property_id",
        "reviewed_at",
        "year_month",
        "rating",
        F.least(F.size(F.split(text, "!", -1)) - 1, F.lit(MAX_EXCLAMATIONS)).alias("n_excl"),
        (F.upper(text) == text).alias("all_caps"),
        F.split(F.trim(text), r"\s+").alias("tokens"),
    )
    tokens = base.select(
        "review_id", "all_caps", F.posexplode("tokens").alias("pos", "raw")
    ).withColumn("raw", F.regexp_replace("raw", r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$", "")).filter(F.col("raw") != "")
    tokens = tokens.withColumn("word", F.lower("raw"))
    tokens = tokens.join(lex, "word", "left").join(
        broadcast_if_bounded(modifiers.withColumn("is_mod", F.lit(True)), MAX_BROADCAST_LEXICON), "word", "left"
    )
    is_negation = F.col("word").isin(*NEGATIONS) | F.col("word").endswith("n't")
    is_booster = (F.col("word").isin(*BOOSTERS) | F.coalesce(F.col("is_mod"), F.lit(False))) & ~is_negation
    tokens = tokens.withColumns({"is_neg": is_negation, "is_boost": is_booster})

    w = Window.partitionBy("review_id").orderBy("pos")
    whole = Window.partitionBy("review_id")
    v = F.when(~F.col("is_boost") & ~F.col("is_neg"), F.coalesce(F.col("valence"), F.lit(0.0))).otherwise(0.0)
    sign = F.signum(v)
    shouted = (F.col("raw") == F.upper("raw")) & (F.col("raw") != F.lower("raw")) & ~F.col("all_caps")
    s = v + F.when(shouted & (v != 0), sign * CAPS_BOOST).otherwise(0.0)
    for k, weight in enumerate(BOOST_DISTANCE, start=1):
        s = s + F.when((v != 0) & F.coalesce(F.lag("is_boost", k).over(w), F.lit(False)), sign * BOOST * weight).otherwise(0.0)
    negated = F.lit(False)
    for k in (1, 2, 3):
        negated = negated | F.coalesce(F.lag("is_neg", k).over(w), F.lit(False))
    s = F.when(negated, s * NEGATION_SCALAR).otherwise(s)
    first_but = F.min(F.when(F.col("word") == "but", F.col("pos"))).over(whole)
    s = F.when(first_but.isNull(), s).when(F.col("pos") < first_but, s * BEFORE_BUT).when(F.col("pos") > first_but, s * AFTER_BUT).otherwise(s)
    scored = tokens.withColumn("s", s)

    per_review = scored.groupBy("review_id").agg(
        F.sum("s").alias("total"),
        F.sum(F.when(F.col("s") > 0, F.col("s") + 1.0).otherwise(0.0)).alias("pos_sum"),
        F.sum(F.when(F.col("s") < 0, F.col("s") - 1.0).otherwise(0.0)).alias("neg_sum"),
        F.count_if(F.col("s") == 0).alias("neu_count"),
        F.count(F.lit(1)).alias("n_tokens"),
    )
    out = base.drop("tokens").join(per_review, "review_id", "left")
    ep = F.col("n_excl") * EXCLAMATION_BOOST
    total = F.coalesce(F.col("total"), F.lit(0.0))
    total = F.when(total > 0, total + ep).when(total < 0, total - ep).otherwise(total)
    compound = F.least(F.greatest(total / F.sqrt(total * total + ALPHA), F.lit(-1.0)), F.lit(1.0))
    pos_sum = F.coalesce(F.col("pos_sum"), F.lit(0.0))
    neg_sum = F.coalesce(F.col("neg_sum"), F.lit(0.0))
    pos_sum2 = F.when(pos_sum > F.abs(neg_sum), pos_sum + ep).otherwise(pos_sum)
    neg_sum2 = F.when(pos_sum > F.abs(neg_sum), neg_sum).otherwise(neg_sum - ep)
    denom = pos_sum2 + F.abs(neg_sum2) + F.coalesce(F.col("neu_count"), F.lit(0))
    out = out.withColumns(
        {
            "compound": F.round(compound, 4),
            "pos": F.round(F.coalesce(F.try_divide(pos_sum2, denom), F.lit(0.0)), 3),
            "neg": F.round(F.coalesce(F.try_divide(F.abs(neg_sum2), denom), F.lit(0.0)), 3),
            "neu": F.round(F.coalesce(F.try_divide(F.col("neu_count").cast("double"), denom), F.lit(0.0)), 3),
        }
    )
    label = F.when(F.col("compound") >= POSITIVE_AT, "positive").when(F.col("compound") <= NEGATIVE_AT, "negative").otherwise("neutral")
    return out.select(
        "review_id", "property_id", "reviewed_at", "year_month", "rating", "compound", "pos", "neg", "neu",
        label.alias("label"), F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
    )


def monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Per property and month: review count, mean scores, label percentages and mean stars (3 places)."""
    lab = F.col("label")
    return scored.groupBy("property_id", "year_month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.round(F.avg("compound"), 3).alias("mean_compound"),
        F.round(F.avg("pos"), 3).alias("mean_pos"),
        F.round(F.avg("neg"), 3).alias("mean_neg"),
        *[F.round(F.avg(F.when(lab == x, 100.0).otherwise(0.0)), 3).alias(f"pct_{x}") for x in ("positive", "negative", "neutral")],
        F.round(F.avg("rating"), 3).alias("mean_rating"),
    )


def display_text(c, width: int = 200):
    """Newlines become spaces; text longer than `width` is cut and ends in '...'."""
    flat = F.regexp_replace(c, r"[\r\n]+", " ")
    return F.when(F.char_length(flat) > width, F.concat(F.substring(flat, 1, width), F.lit("..."))).otherwise(flat)


def notable_reviews(scored: DataFrame, texts: DataFrame, k: int = 5) -> DataFrame:
    """The k most positive and k most negative reviews per property, each list in ascending score order."""
    top = Window.partitionBy("property_id").orderBy(F.col("compound").desc(), F.col("review_id"))
    bottom = Window.partitionBy("property_id").orderBy(F.col("compound").asc(), F.col("review_id"))
    ranked = scored.select("review_id", "property_id", "reviewed_at", "compound", "label").withColumns(
        {"__top": F.row_number().over(top), "__bottom": F.row_number().over(bottom)}
    )
    pos = ranked.filter(F.col("__top") <= k).withColumn("kind", F.lit("most_positive"))
    neg = ranked.filter(F.col("__bottom") <= k).withColumn("kind", F.lit("most_negative"))
    both = pos.unionByName(neg).join(texts.select("review_id", "review_text"), "review_id")
    asc = Window.partitionBy("property_id", "kind").orderBy(F.col("compound").asc(), F.col("review_id"))
    return both.select(
        "property_id", "kind", F.row_number().over(asc).alias("position"), "review_id", "reviewed_at", "compound", "label",
        display_text(F.col("review_text")).alias("text"),
    )


def worst_months(monthly: DataFrame, since, k: int = 3) -> DataFrame:
    """The k months with the lowest mean compound score since `since`, per property."""
    w = Window.partitionBy("property_id").orderBy(F.col("mean_compound").asc(), F.col("year_month"))
    rows = monthly.filter(F.col("year_month") >= F.lit(since)).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return rows.select("property_id", "rank", "year_month", "mean_compound", "n_reviews")


def strength(r):
    a = F.abs(r)
    return F.when(a > 0.7, "strong").when(a > 0.4, "moderate").when(a > 0.2, "weak").otherwise("negligible")


def lagged_correlation(monthly: DataFrame, occupancy_monthly: DataFrame, lags: tuple[int, ...] = (0, 1, 2), min_months: int = 3) -> DataFrame:
    """Pearson correlation of monthly sentiment with occupancy 0, 1 and 2 rows (months present) later.

    Months are paired by an inner join; lags count rows of the joined series.
    The strongest lag has the largest |r|, ties to the shorter lag.
    """
    from roomcast.operators.reports import pearson

    joined = monthly.select("property_id", "year_month", "mean_compound").join(occupancy_monthly, ["property_id", "year_month"])
    w = Window.partitionBy("property_id").orderBy("year_month")
    joined = joined.withColumns({f"occ_{k}": F.lead("occ_pct", k).over(w) for k in lags})
    aggs = [F.count(F.lit(1)).alias("n_months")]
    for k in lags:
        n, r = pearson(F.col("mean_compound"), F.col(f"occ_{k}"))
        aggs += [n.alias(f"n_{k}"), r.alias(f"r_{k}")]
    wide = joined.groupBy("property_id").agg(*aggs).filter(F.col("n_months") >= min_months)
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"n_{k}").alias("n_pairs"), F.col(f"r_{k}").alias("r")) for k in lags]))
    long = wide.select("property_id", "n_months", stacked.alias("s")).select("property_id", "n_months", "s.lag", "s.n_pairs", "s.r")
    best = Window.partitionBy("property_id").orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("lag"))
    long = long.withColumn("__b", F.row_number().over(best))
    return long.select(
        "property_id", "lag", "n_months", "n_pairs", F.round("r", 4).alias("r"), strength(F.col("r")).alias("strength"),
        ((F.col("__b") == 1) & F.col("r").isNotNull()).alias("is_best"),
    )


def sentiment_overview(scored: DataFrame) -> DataFrame:
    """Per property: reviews, date range, mean compound (3 places) and stars (2), count and percent (1) per label."""
    lab = F.col("label")
    n = F.count(F.lit(1))
    return scored.groupBy("property_id").agg(
        n.alias("n_reviews"),
        F.min("reviewed_at").alias("first_review"),
        F.max("reviewed_at").alias("last_review"),
        F.round(F.avg("compound"), 3).alias("mean_compound"),
        F.round(F.avg("rating"), 2).alias("mean_rating"),
        *[F.count_if(lab == x).alias(f"n_{x}") for x in ("positive", "negative", "neutral")],
        *[F.round(F.count_if(lab == x) / n * 100.0, 1).alias(f"pct_{x}") for x in ("positive", "negative", "neutral")],
    )
