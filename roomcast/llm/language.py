"""Language identification by error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, a naive
Bayes over character n-grams, tells texts of the languages whose bit is set from
texts of the others. A text's language is the one whose codeword loses least
against the classifiers' answers, each weighted by how well it separates the
languages; a small lead over the second best flags the text as ambiguous.

A text further from its language's codeword, or with stranger n-grams, than
labelled texts of its length are may be in none of the languages. How far those lie
is measured on texts that the measuring model hasn't seen.

The n-gram counts cover every training text. They are kept in `SLOTS` hashed
slots per language, so the model's size depends on the number of languages only.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.memory import free_at_once
from roomcast.llm.words import CHUNK_BYTES
from roomcast.sources.tables import table_path

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
GRAMS = 3  # n-grams of one to so many letters
UNKNOWN = "und"
SMOOTHING = 0.5
REACH = 3  # times the distance from the median of labelled texts to their lowest hundredth; what lies lower is in no known language
ENOUGH = 20  # labelled texts of a language and length from which that is measured
LEAD = 0.1  # of the probability; a smaller lead over the second language is ambiguous


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: its lower case if a letter, 0 if a combining mark (left out), else a space."""
    table = np.full(0x110000, 0x20, dtype=np.uint32)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))
        if kind[0] == "L":
            table[c] = ord(chr(c).lower()[0])
        elif kind[0] == "M":
            table[c] = 0
    return table


def slots(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased letters, words set apart by one space; nothing for a text without a letter."""
    for a in range(0, len(text), CHUNK_BYTES):
        points = _letters()[np.frombuffer(f" {text[a : a + CHUNK_BYTES]} ".encode("utf-32-le"), dtype=np.uint32)]
        space = points == 0x20
        points = points[(points != 0) & ~(space & np.roll(space, 1))]
        if len(points) and (points != 0x20).any():
            h = np.zeros(len(points) + 1, dtype=np.uint32)
            for n in range(1, GRAMS + 1):
                h = h[:-1] * np.uint32(0x01000193) + points[n - 1 :] + np.uint32(1)
                yield (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


def labelled(docs: DataFrame) -> DataFrame:
    """half (0 or 1, by the text), lang and text of the documents that have both."""
    return docs.where("lang is not null and text is not null").select(F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"), "lang", "text")


def count_grams(docs: DataFrame) -> DataFrame:
    """(half, lang, slot, n) over all documents that have a language, each in one half of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        counts: dict[tuple[int, str], np.ndarray] = {}
        for b in batches:
            for key, texts in b.groupby(["half", "lang"])["text"]:
                n = counts.setdefault(key, np.zeros(SLOTS, np.int64))
                for found in slots(" ".join(texts)):
                    n += np.bincount(found, minlength=SLOTS)
        for (half, lang), n in counts.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"half": half, "lang": lang, "slot": used, "n": n[used]})

    part = labelled(docs).mapInPandas(run, "half int, lang string, slot int, n bigint")
    return part.groupBy("half", "lang", "slot").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language, no two columns equal or opposite.

    Up to six languages get every split into two sides; more get random balanced
    splits, 12 per doubling, which keep any two codewords far apart.
    """
    if languages < 2:
        return np.zeros((languages, 0), dtype=np.int8)
    if languages <= 6:
        bits = np.array([[(s >> i) & 1 for s in range(1, 2 ** (languages - 1))] for i in range(languages)], dtype=np.int8).reshape(languages, -1)
    else:
        order = np.random.default_rng(languages).random((languages, 12 * int(np.ceil(np.log2(languages))))).argsort(0)
        bits = (order < languages // 2).astype(np.int8)
    return np.unique(2 * bits - 1, axis=1)


class Model:
    """The fitted binary classifiers and the codewords they answer to."""

    def __init__(self, counts: pd.DataFrame, limits: pd.DataFrame | None = None):
        """`counts` has lang, slot and n; `limits` is what `measure` gives, without it no text is too far away."""
        counts = counts.groupby(["lang", "slot"], as_index=False)["n"].sum()
        self.limits = {} if limits is None else {lang: g.sort_values("length") for lang, g in limits.groupby("lang")}
        self.least: dict[tuple[str, int], np.ndarray] = {}
        self.languages = sorted(counts["lang"].unique())
        grid = np.full((len(self.languages), SLOTS), 0.0)
        grid[np.searchsorted(self.languages, counts["lang"]), counts["slot"]] = counts["n"]
        share = (grid + SMOOTHING * grid.sum(1, keepdims=True) / 1e6) / (grid.sum(1, keepdims=True) * (1 + SMOOTHING * SLOTS / 1e6))
        self.code = codewords(len(self.languages))
        # A side of a bit is the even mixture of its languages, whatever their share of the corpus.
        side = lambda sign: ((self.code.T == sign) @ share) / np.maximum(1, (self.code == sign).sum(0))[:, None]
        self.weight = np.log(side(1) / side(-1)).T.astype(np.float32) if len(self.languages) > 1 else np.zeros((SLOTS, 0), np.float32)
        # Expected answer per gram of each language, and from it how well a bit separates the two sides.
        expected = share @ self.weight
        margin = (expected * self.code).min(0) if self.code.shape[1] else np.zeros(0)
        self.trust = np.maximum(margin, 0.05 * max(1e-9, margin.max(initial=0))).astype(np.float64)
        self.trust /= max(1e-9, self.trust.sum())
        # The last column tells how much more often a gram occurs in the languages than if all were as frequent.
        usual = np.log(share.mean(0) * SLOTS) if self.languages else np.zeros(SLOTS)
        self.weight = np.column_stack([self.weight, usual.astype(np.float32)])
        # Whole rows of eight floats are the quickest to gather and add.
        self.weight = np.ascontiguousarray(np.pad(self.weight, ((0, 0), (0, -self.weight.shape[1] % 8))))

    def decode(self, text: str | None) -> tuple[int, np.ndarray, int, np.ndarray]:
        """(nearest language, each one's probability, grams, the text's nearness to the codeword and to the languages' grams)."""
        total, n = np.zeros(self.weight.shape[1]), 0
        for found in slots(text or ""):
            total += np.ones(len(found), np.float32) @ self.weight.take(found, 0)
            n += len(found)
        if not n or not self.languages:
            return 0, np.zeros(0), 0, np.zeros(2)
        bits = self.code.shape[1]
        answer = total[:bits] / np.sqrt(n)  # evidence grows with the text, less than its overlapping grams suggest
        loss = (np.logaddexp(0, -answer * self.code) * self.trust).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(chance.argmax())
        return best, chance, n, np.array([(total[:bits] * self.code[best] * self.trust).sum(), total[bits]]) / n

    def lowest(self, lang: str, length: int) -> np.ndarray:
        """The least nearness of a text in the language whose number of grams has `length` bits."""
        if lang not in self.limits:
            return np.full(2, -np.inf)
        if (lang, length) not in self.least:
            self.least[lang, length] = self._lowest(self.limits[lang], length)
        return self.least[lang, length]

    @staticmethod
    def _lowest(known: pd.DataFrame, length: int) -> np.ndarray:
        middle = known.iloc[int((known["length"] - length).abs().argmin())]
        scatter = 2 ** ((known["length"] - length) / 2)  # halves with four times the text; the widest of all lengths counts
        return np.array([middle[c][1] - REACH * max(s * (mid - low) for s, (low, mid) in zip(scatter, known[c])) for c in ("code", "grams")])

    def predict(self, text: str | None) -> tuple[str, float, bool, bool]:
        """(nearest language, probability, ambiguous, as near to it as labelled texts are)."""
        best, chance, n, near = self.decode(text)
        if not n:
            return UNKNOWN, 0.0, True, False
        lead = chance[best] - np.delete(chance, best).max(initial=0.0)
        near_enough = (near >= self.lowest(self.languages[best], n.bit_length())).all()
        return self.languages[best], float(chance[best]), bool(lead < LEAD), bool(near_enough)


def measure(texts: DataFrame, model: Model) -> DataFrame:
    """How near labelled texts lie to their language, by lang and length (bits of the number of grams): lowest hundredth and median."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        for b in batches:
            found = [(lang, *shared.value.decode(t)) for lang, t in zip(b["lang"], b["text"])]
            out = [(lang, n.bit_length(), *near) for lang, best, _, n, near in found if n and shared.value.languages[best] == lang]
            yield pd.DataFrame(out, columns=["lang", "length", "code", "grams"])

    near = texts.select("lang", "text").mapInPandas(run, "lang string, length int, code double, grams double")
    return near.groupBy("lang", "length").agg(*(F.percentile_approx(c, [0.01, 0.5]).alias(c) for c in ("code", "grams")), F.count(F.lit(1)).alias("n")).where(F.col("n") >= ENOUGH)


def fit(docs: DataFrame) -> Model:
    """Learn from all documents with text and language; the counts sent here are bounded by languages times SLOTS."""
    counts = count_grams(docs).toPandas()
    return Model(counts, measure(labelled(docs).where("half = 1"), Model(counts[counts["half"] == 0])).toPandas())


def predict(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the columns `keep`, lang_pred, score (0 to 1), whether the decision is `ambiguous`, and `near`.

    A null text or one without a letter is `und` with score 0. Any other gets the
    nearest language; if it isn't `near`, it may well be in none of the known ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        for b in batches:
            found = [shared.value.predict(t) for t in b["text"]]
            yield b[[*keep]].assign(**{c: [f[i] for f in found] for i, c in enumerate(("lang_pred", "score", "ambiguous", "near"))})

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInPandas(run, f"{fields}, lang_pred string, score double, ambiguous boolean, near boolean")


def hash_fold(folds: int) -> F.Column:
    """A document's fold, from its id's text alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three of four folds; the fourth is held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = fit(docs.where(hash_fold(4) != 2))
    return predict(docs, model).select("doc_id", F.coalesce(hash_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous", "near")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose text is in a language the labelled ones teach; one without a label gets the language found.

    A text unlike those labelled stays if its own label names the language found.
    """
    found = predict(docs, fit(docs), ("doc_id", "text", "lang", "source", "n_chars"))
    agreed = F.coalesce(F.col("lang") == F.col("lang_pred"), F.lit(False))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("near") | agreed))
    return known.select("doc_id", "text", F.coalesce("lang", "lang_pred").alias("lang"), "source", "n_chars")
