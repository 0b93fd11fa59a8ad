"""Document fingerprints by winnowing.

Every run of `gram` code points is hashed; of every `window` neighbouring
hashes the smallest is kept, the rightmost of equals. Two texts that share a
passage of at least `gram + window - 1` code points therefore share a kept hash,
wherever the passage stands, and its positions say where.

Null texts count as empty and have an empty fingerprint; a text shorter than
`gram` is one gram, and a text with fewer grams than `window` keeps its smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.words import mix
from roomcast.sources.tables import table_path

GRAM = 20
WINDOW = 16
PART = 1 << 20  # code points hashed at a time, which bounds the memory for very long texts

_STEP = np.uint64(0xD1342543DE82EF95)
_LOW = np.uint64(0xFFFFFFFF)


def _keys(points: np.ndarray, gram: int, start: int) -> np.ndarray:
    """For each gram its 32-bit hash above the reversed position, so that the smallest key is the rightmost smallest hash."""
    h, have, size = None, 0, 1
    power = points.astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(1)
    factor, n = _STEP, len(points) - gram + 1
    with np.errstate(over="ignore"):
        while True:  # double the run's length; take the lengths that `gram` is the sum of
            if gram & size:
                part = power[have : have + n]
                h = part.copy() if h is None else h * factor + part
                have += size
            if 2 * size > gram:
                break
            power = power[:-size] * factor + power[size:]
            factor, size = factor * factor, 2 * size
        at = np.arange(start, start + n, dtype=np.uint64)
        return (mix(h) & ~_LOW) | (_LOW - at)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(kept 32-bit hashes, their positions in code points) in text order."""
    points = np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(points))
    grams = len(points) - gram + 1
    window = min(window, grams)
    kept = []
    for a in range(0, grams - window + 1, PART):
        b = min(a + PART, grams - window + 1)  # windows a..b-1 need grams a..b+window-2
        low = _keys(points[a : b + window - 2 + gram], gram, a)
        size = 1
        while size < window:
            step = min(size, window - size)
            low = np.minimum(low[:-step], low[step:])
            size += step
        kept.append(low[np.flatnonzero(np.diff(low, prepend=~low[:1]))])
    low = np.concatenate(kept)
    low = low[np.flatnonzero(np.diff(low, prepend=~low[:1]))]
    return (low >> np.uint64(32)).astype(np.uint32), (_LOW - (low & _LOW)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes among all distinct hashes of two fingerprints' sorted distinct hashes; 1 for two empty ones."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 1.0 if not len(both) else shared / (len(both) - shared)


def fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """One row per document: its id, kept `hashes` and their `positions`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [winnow(t, gram, window) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "hashes": [h.astype(np.int64) for h, _ in found], "positions": [p for _, p in found]})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, f"doc_id {kind}, hashes array<bigint>, positions array<bigint>")


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out by ascending id, each part followed by the next part's first document.

    The parts' bounds are quantiles of the ids alone. Adds `part` and `follows`
    (true on the repeated document); after the last part comes the first document.
    """
    shares = [i / parts for i in range(1, parts)]
    low, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * parts) if shares else F.lit(None)).first()
    if low is None:
        return docs.withColumns({"part": F.lit(0), "follows": F.lit(False)})
    cuts = sorted(set(cuts or []) - {low})
    n = len(cuts) + 1
    bounds = F.array(*(F.lit(c) for c in cuts)) if cuts else F.array().cast("array<bigint>")
    part = F.size(F.filter(bounds, lambda c: c <= F.col("doc_id")))
    first = F.col("doc_id").isin(low, *cuts)
    home = F.struct(part.alias("part"), F.lit(False).alias("follows"))
    before = F.struct(F.pmod(part - 1, F.lit(n)).alias("part"), F.lit(True).alias("follows"))
    dealt = docs.withColumn("to", F.explode(F.when(first, F.array(home, before)).otherwise(F.array(home))))
    return dealt.select("doc_id", "text", "to.part", "to.follows").repartitionById(n, "part").sortWithinPartitions("part", "follows", "doc_id", "text")


def compare_with_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each document and an edited version whose last quarter comes from the next document's start.

    `near_edited` and `near_next` are the fingerprint's likeness to that of the
    edited text and of the next document. Rows without an id take no part; rows
    with the same id follow each other by text.
    """
    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def row(doc_id: int, text: str, own: np.ndarray, distinct: np.ndarray, after: str, next_: np.ndarray) -> tuple:
        tail = len(text) // 4
        edited = text[: len(text) - tail] + after[:tail]
        changed = winnow(edited, gram, window)[0]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, own.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(), likeness(distinct, np.unique(changed)), likeness(distinct, next_)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the document whose successor has not come yet
        for b in batches:
            out = []
            for doc_id, text, follows in zip(b["doc_id"], b["text"], b["follows"]):
                if held is None and follows:
                    continue
                own = winnow(text, gram, window)[0]
                distinct = np.unique(own)
                if held is not None:
                    out.append(row(*held, text, distinct))
                held = None if follows else (doc_id, text, own, distinct)
            yield pd.DataFrame(out, columns=names)

    return in_order(slim, parts).drop("part").mapInPandas(run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How near each document's fingerprint is to that of an edited version and of its neighbour."""
    return compare_with_edits(spark.read.parquet(table_path(folder, "documents")))
