"""Toxicity scores from a bidirectional recurrent network with attention.

A text is read in overlapping windows of words. Each word enters the network by
what it is (a vector of its own if it is common) and by how it is spelt (the mean
vector of its hashed beginnings and runs of three bytes), so an unseen or disguised
spelling still tells something. Gated recurrent units read the window in both directions, attention
weighs their states, and the weighted mean gives the window's score. A text is as
toxic as its worst window, wherever that stands and however long the text is.
A-Z count as lower case.

The network learns from whole-text labels: of each labelled text only the window
that looks worst at the time is corrected, over and over. It learns from at most
`SAMPLE` different texts of each label, drawn by a hash of the text.

Null texts and texts without words are one empty window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.language import hash_fold
from roomcast.llm.words import hash_spans, in_chunks, word_spans
from roomcast.session import materialise
from roomcast.sources.tables import table_path

WINDOW, STEP = 32, 24  # words in a window, and between the starts of two
SAMPLE = 2_000  # texts learnt from for each label, at most
SAMPLE_BYTES = 10_000  # longer texts are not learnt from
THRESHOLD = 0.3
FORGET = 0.3  # share of words read by their spelling only while learning
COMMON = 4  # texts learnt from that hold a word, at least, for it to get a vector of its own
GRAM_BITS = 15  # of the hashed slots for parts of words
LONGEST = 8  # bytes of a word's beginning
DOUBT = 4  # texts as usual that are added to those with a word before they are compared
WIDTH, HIDDEN = 8, 8
UPDATES, LOOKS, BATCH, RATE, WORD_RATE = 600, 3, 32, 0.005, 1.0
TOGETHER = 1_024  # windows scored at a time


class Vocabulary:
    """The distinct words of some texts, with their spelling, and each text's words as numbers of them."""

    def __init__(self, texts: list[bytes]):
        data, start, end, self.first = word_spans(texts)
        self.code, self.word = pd.factorize(hash_spans(data, start, end))
        at = np.zeros(len(self.word), np.int64)
        at[self.code[::-1]] = np.arange(len(self.code))[::-1]  # where each stands first
        # A word's spelling: its beginnings of two to `LONGEST` bytes, and its runs of three.
        start, end = start[at], end[at]
        parts = [(np.arange(len(at)), hash_spans(data, start, np.minimum(end, start + n))) for n in range(2, LONGEST + 1)]
        own = np.repeat(np.arange(len(at)), np.maximum(0, end - start - 2))
        inner = np.arange(len(own)) - np.searchsorted(own, own) + start[own]
        parts.append((own, hash_spans(data, inner, inner + 3) ^ np.uint64(1 << 63)))
        own, gram = (np.concatenate(p) for p in zip(*parts))
        self.gram = (gram[np.argsort(own, kind="stable")] >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
        self.size = np.bincount(own, minlength=len(at))
        self.begin = np.cumsum(self.size) - self.size

    def only(self, some: np.ndarray) -> Vocabulary:
        """Some of the distinct words; the texts are left out."""
        out = object.__new__(Vocabulary)
        out.word, out.size = self.word[some], self.size[some]
        out.begin = np.cumsum(out.size) - out.size
        out.gram = self.gram[np.arange(out.size.sum()) + np.repeat(self.begin[some] - out.begin, out.size)]
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(a row of word numbers per window, -1 where a text is shorter than one; index of each text's first window)."""
        n = np.diff(self.first)
        count = np.maximum(1, -(-(n - WINDOW) // STEP) + 1)
        first = np.cumsum(count) - count
        nth = np.arange(count.sum()) - np.repeat(first, count)
        last = np.repeat(np.maximum(0, n - WINDOW), count)  # the last window ends with the text
        at = np.repeat(self.first[:-1], count) + np.minimum(nth * STEP, last)
        place = at[:, None] + np.arange(WINDOW)
        inside = place < np.repeat(self.first[1:], count)[:, None]
        return np.where(inside, np.append(self.code, -1)[np.minimum(place, len(self.code))], -1), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights by name; those of the two reading directions lie together in the first axis."""

    def __init__(self, common: np.ndarray, seed: int = 5):
        """`common` has the hashes of the words that get a vector of their own."""
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.common = np.sort(common)
        self.w = {
            "word": np.zeros((len(common) + 1, WIDTH), np.float32), "gram": np.zeros((1 << GRAM_BITS, WIDTH), np.float32),
            "inner": draw(2, 2 * WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32), "back": draw(2, HIDDEN, 3 * HIDDEN),
            "look": draw(2 * HIDDEN, HIDDEN), "weigh": draw(HIDDEN, 1)[:, 0], "out": draw(2 * HIDDEN, 1)[:, 0], "level": np.full(1, -2, np.float32),
        }

    def slots(self, word: np.ndarray) -> np.ndarray:
        """Where the vectors of words lie; the last is that of all words that aren't common."""
        at = np.searchsorted(self.common, word)
        return np.where(np.append(self.common, np.uint64(0))[at] == word, at, len(self.common))

    def inputs(self, v: Vocabulary, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(vectors of the distinct words, what they give each gate), a last row for no word keeps a state as it is."""
        w, slots = self.w, self.slots(v.word) if slots is None else slots
        spelt = np.add.reduceat(w["gram"][v.gram], v.begin) / v.size[:, None] if len(v.size) else np.zeros((0, WIDTH))
        x = np.concatenate([w["word"][slots], spelt], 1).astype(np.float32)
        none = np.zeros((2, 1, 3 * HIDDEN), np.float32)
        none[..., :HIDDEN] = -60
        return x, np.concatenate([x @ w["inner"] + w["bias"][:, None], none], 1)

    def forward(self, gates: np.ndarray, codes: np.ndarray, keep: bool = False) -> tuple:
        """(scores before the last squashing, and with `keep` all that `backward` needs)."""
        w, n = self.w, len(codes)
        h = np.zeros((2, n, HIDDEN), np.float32)
        states, steps = np.empty((2, WINDOW, n, HIDDEN), np.float32), []
        for t in range(WINDOW):
            x = np.stack([gates[0][codes[:, t]], gates[1][codes[:, WINDOW - 1 - t]]])
            u = h @ w["back"]
            zr = sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            c = np.tanh(x[..., 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
            if keep:
                steps.append((h, z, r, c, u[..., 2 * HIDDEN :]))
            h = h + z * (c - h)
            states[0, t], states[1, WINDOW - 1 - t] = h
        s = np.concatenate([states[0], states[1]], -1)
        a = np.tanh(s @ w["look"])
        e = np.where(codes.T < 0, -60, a @ w["weigh"])
        e = np.exp(e - e.max(0))
        e /= e.sum(0)
        pooled = np.einsum("tn,tnh->nh", e, s)
        return pooled @ w["out"] + w["level"], (steps, s, a, e, pooled)

    def backward(self, codes: np.ndarray, kept: tuple, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """(gradients of the weights but those of the inputs, gradient of each window's gate inputs) from that of the scores."""
        w, (steps, s, a, e, pooled) = self.w, kept
        g = {"out": slope @ pooled, "level": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * w["out"]
        to_e = np.einsum("nh,tnh->tn", to_pooled, s)
        to_score = e * (to_e - (e * to_e).sum(0))
        to_a = to_score[..., None] * w["weigh"] * (1 - a * a)
        g["weigh"], g["look"] = np.einsum("tn,tnh->h", to_score, a), np.einsum("tns,tnh->sh", s, to_a)
        to_s = e[..., None] * to_pooled + to_a @ w["look"].T
        to_h, g["back"] = np.zeros_like(steps[0][0]), np.zeros_like(w["back"])
        to_x = np.zeros((2, len(codes), WINDOW, 3 * HIDDEN), np.float32)
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, c, u = steps[t]
            to_h = to_h + np.stack([to_s[t, :, :HIDDEN], to_s[WINDOW - 1 - t, :, HIDDEN:]])
            to_c = to_h * z * (1 - c * c)
            gate = np.concatenate([to_h * (c - h) * z * (1 - z), to_c * u * r * (1 - r), to_c], -1)
            to_x[0, :, t], to_x[1, :, WINDOW - 1 - t] = gate
            gate[..., 2 * HIDDEN :] *= r
            g["back"] += h.transpose(0, 2, 1) @ gate
            to_h = to_h * (1 - z) + gate @ w["back"].transpose(0, 2, 1)
        return g, to_x

    def gradients(self, v: Vocabulary, codes: np.ndarray, labels: np.ndarray, known: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of some windows; distinct words that aren't `known` are read by their spelling only."""
        used, codes = np.unique(codes, return_inverse=True)
        codes = codes.reshape(-1, WINDOW) - (used[0] < 0)  # -1 stays no word
        v, known = v.only(used[used >= 0]), True if known is None else known[used[used >= 0]]
        slots = np.where(known, self.slots(v.word), len(self.common))
        x, gates = self.inputs(v, slots)
        score, kept = self.forward(gates, codes, keep=True)
        g, to_x = self.backward(codes, kept, ((sigmoid(score) - labels) / len(labels)).astype(np.float32))
        order = np.argsort(codes.ravel(), kind="stable")
        first = np.searchsorted(codes.ravel()[order], np.arange(len(x)))
        start = np.searchsorted(codes.ravel()[order], 0)
        to_x = np.add.reduceat(to_x.reshape(2, -1, 3 * HIDDEN)[:, order], first, axis=1) if start < len(order) else to_x[:, :0, 0]
        g["inner"], g["bias"] = x.T @ to_x, to_x.sum(1)
        to_word = (to_x @ self.w["inner"].transpose(0, 2, 1)).sum(0)
        per = np.repeat(to_word[:, WIDTH:] / v.size[:, None], v.size, axis=0)
        summed = lambda slot, values, n: np.stack([np.bincount(slot, c, n) for c in values.T], 1)
        return g | {"word": summed(slots, to_word[:, :WIDTH], len(self.common) + 1), "gram": summed(v.gram, per, 1 << GRAM_BITS)}

    def scores(self, v: Vocabulary, codes: np.ndarray) -> np.ndarray:
        gates = self.inputs(v)[1]
        return np.concatenate([self.forward(gates, codes[a : a + TOGETHER])[0] for a in range(0, len(codes), TOGETHER)])

    def predict(self, texts: Iterable[str | None]) -> np.ndarray:
        """Each text's toxicity between 0 and 1: that of its worst window."""
        out = [np.zeros(0)]
        for chunk in in_chunks(texts):
            v = Vocabulary(chunk)
            codes, first = v.windows()
            out.append(sigmoid(np.maximum.reduceat(self.scores(v, codes).astype(np.float64), first)))
        return np.concatenate(out)


def learn(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> Network:
    """A network fitted to texts with labels 0 and 1."""
    v = Vocabulary(texts)
    codes, first = v.windows()
    owner = np.repeat(np.arange(len(texts)), np.diff(v.first))
    pairs = np.unique(np.stack([owner, v.code]), axis=1)
    held, bad = np.bincount(pairs[1], minlength=len(v.word)), np.bincount(pairs[1], labels[pairs[0]], len(v.word))
    net = Network(v.word[held >= COMMON])
    if not len(texts):
        return net
    # A common word starts from how much more often texts with it are labelled 1 than others; so do its parts, and the windows.
    usual = np.clip(labels.mean(), 0.01, 0.99)
    start = lambda n, bad: np.log((bad + DOUBT * usual) / (n - bad + DOUBT * (1 - usual)) / usual * (1 - usual)) * (n >= COMMON)
    odds = start(held, bad)
    net.w["word"][net.slots(v.word), 0] = odds
    net.w["gram"][:, 0] = start(*(np.bincount(v.gram, np.repeat(n, v.size), 1 << GRAM_BITS) for n in (held, bad)))
    looks = np.append(odds, 0)[codes].max(1)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(codes))))
    moments, turn, r = {k: (np.zeros_like(a), np.zeros_like(a)) for k, a in net.w.items()}, 0, np.random.default_rng(seed)
    epochs = -(-UPDATES * BATCH // len(texts))
    for epoch in range(epochs):
        if epoch % -(-epochs // LOOKS) == 0:
            looks = net.scores(v, codes) if epoch else looks
            worst = np.lexsort((looks, owner))[np.append(first[1:], len(codes)) - 1]
        order = r.permutation(len(texts))
        rate = RATE * min(1, 2 * (1 - epoch / epochs))
        for a in range(0, len(order), BATCH):
            some, turn = order[a : a + BATCH], turn + 1
            for k, slope in net.gradients(v, codes[worst[some]], labels[some], r.random(len(v.word)) >= FORGET).items():
                m, s = moments[k]
                if k in ("word", "gram"):  # what many texts share must move first, or rare words are learnt by heart
                    net.w[k] -= (WORD_RATE * slope + 1e-4 * net.w[k]).astype(np.float32)
                    continue
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                net.w[k] -= (rate * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-5)).astype(np.float32)
    return net


def sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of at most `SAMPLE` different texts with each label, none longer than `SAMPLE_BYTES`.

    `labels` has doc_id and toxic; rows without a label or text are left out.
    """
    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES)
    known = short.select("doc_id", F.xxhash64("text").alias("hash")).join(labels.select("doc_id", F.col("toxic").cast("int")), "doc_id")
    known = known.groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    zero, one = (known.where(F.col("toxic") == label).orderBy("hash").limit(SAMPLE) for label in (0, 1))
    chosen = materialise(zero.union(one).select("doc_id", "toxic"))
    return short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from the labelled ones of the documents, in one task, as the sample is bounded."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches]).sort_values(["text", "toxic"])
        yield pd.DataFrame({"network": [pickle.dumps(learn([t.encode() for t in known["text"]], known["toxic"].to_numpy(np.float64)))]})

    made = sample(docs, labels).repartition(1).mapInPandas(run, "network binary").first()
    return pickle.loads(made["network"]) if made else learn([], np.zeros(0))


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Per document: doc_id and its toxicity `score` between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": shared.value.predict(b["text"])})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of three of four folds; the fourth is held out."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    held_out = F.coalesce(hash_fold(4) == 2, F.lit(False))
    found = score(docs, fit(docs.where(~held_out), labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
