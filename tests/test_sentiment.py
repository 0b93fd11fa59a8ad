"""Review sentiment against a plain-Python version of the same rules, on reviews the test builds."""

import datetime as dt
import math
import re

import pytest

from roomcast.operators import sentiment as S

# A made-up lexicon for the test: a few valenced words and zero-valence modifiers.
LEXICON = [("good", 1.9), ("great", 3.1), ("bad", -2.5), ("dirty", -2.2), ("very", 0.0), ("not", 0.0), ("extremely", 0.0)]

# Made-up review texts for the test, with capitals, negation, 'but', boosters and exclamation marks.
TEXTS = [
    "good",
    "not good",
    "very good hotel",
    "the room was GOOD but the bar was dirty!!",
    "Extremely bad, not great",
    "nothing here",
    "GREAT GREAT",
    "bad!!!!!!",
    "good good good but bad",
]


def python_score(text, lex):
    words = [re.sub(r"^[^\w']+|[^\w']+$", "", t) for t in text.split()]
    words = [w for w in words if w]
    low = [w.lower() for w in words]
    mods = {k for k, v in lex.items() if v == 0}
    neg = [w in S.NEGATIONS or w.endswith("n't") for w in low]
    boost = [(w in S.BOOSTERS or w in mods) and not n for w, n in zip(low, neg)]
    all_caps = text.upper() == text
    but = low.index("but") if "but" in low else None
    scores = []
    for i, w in enumerate(low):
        v = lex.get(w, 0.0) if not boost[i] and not neg[i] else 0.0
        sign = (v > 0) - (v < 0)
        s = v
        if v != 0 and words[i].isupper() and not all_caps:
            s += sign * S.CAPS_BOOST
        for k, weight in enumerate(S.BOOST_DISTANCE, start=1):
            if v != 0 and i - k >= 0 and boost[i - k]:
                s += sign * S.BOOST * weight
        if any(i - k >= 0 and neg[i - k] for k in (1, 2, 3)):
            s *= S.NEGATION_SCALAR
        if but is not None:
            s = s * S.BEFORE_BUT if i < but else s * S.AFTER_BUT if i > but else s
        scores.append(s)
    total = sum(scores)
    ep = min(text.count("!"), S.MAX_EXCLAMATIONS) * S.EXCLAMATION_BOOST
    total = total + ep if total > 0 else total - ep if total < 0 else total
    return max(-1.0, min(1.0, total / math.sqrt(total * total + S.ALPHA)))


@pytest.fixture(scope="module")
def scored(spark):
    reviews = spark.createDataFrame(
        [(i, "H1", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), 4.0, t) for i, t in enumerate(TEXTS)],
        "review_id long, property_id string, reviewed_at timestamp, year_month date, rating double, review_text string",
    )
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    return {r.review_id: r for r in S.score_reviews(reviews, lex).collect()}


def test_compound_matches_python(scored):
    lex = dict(LEXICON)
    for i, t in enumerate(TEXTS):
        assert scored[i].compound == pytest.approx(round(python_score(t, lex), 4), abs=1e-4), t


def test_labels_and_shares(scored):
    assert scored[0].label == "positive" and scored[1].label == "negative" and scored[5].label == "neutral"
    for r in scored.values():
        assert r.pos + r.neg + r.neu == pytest.approx(1.0, abs=2e-3) or r.n_tokens == 0


def test_overview_and_report(spark, scored, tmp_path):
    import json
    import os

    from roomcast.sources.store import write_report

    rows = list(scored.values())
    df = spark.createDataFrame(rows)
    ov = S.sentiment_overview(df).collect()[0]
    assert ov.n_reviews == len(TEXTS)
    assert ov.n_positive + ov.n_negative + ov.n_neutral == len(TEXTS)
    path = write_report({"overview": S.sentiment_overview(df), "monthly": S.monthly_sentiment(df)}, str(tmp_path / "report"))
    assert sorted(os.listdir(path)) == ["monthly", "overview"]
    part = os.path.join(path, "overview")
    lines = [json.loads(line) for f in os.listdir(part) if f.endswith(".json") for line in open(os.path.join(part, f))]
    assert [(row["property_id"], row["n_reviews"]) for row in lines] == [("H1", len(TEXTS))]
