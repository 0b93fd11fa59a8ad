"""Document scores from prediction by partial matching.

A trie of byte contexts, up to `ORDER` bytes long, holds how often each byte
followed. A byte is predicted by the longest known context; if it never followed
there, the model escapes to the next shorter context, where the bytes already
ruled out are excluded. A document's score is the sum over its bytes of the
log10 probability, beside the score of a plain word-frequency model.

A text is read as its words, A-Z lower-cased, with one space between and an end
mark. Null texts count as empty: the end mark alone.

All training texts are counted and no count is left out, however rare. The counts
stay in Spark: the cost of a byte after its context is worked out there, once for
each that occurs in any text, and joined to the blocks of documents that hold it,
as are the word counts. Only the counts of single bytes and of pairs of bytes are
shared with all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.language import hash_fold
from roomcast.llm.memory import free_at_once
from roomcast.llm.words import hashed_words, in_chunks
from roomcast.session import materialise
from roomcast.sources.tables import table_path

ORDER = 5
NEAR = 2  # bytes of context up to which counts are kept apart from the longer ones
BLOCK_BYTES = 17_000_000  # text scored together
MERGE = 500_000  # keys at least that a tally holds before it merges equal ones
HELD = 4_000_000  # words and contexts counted by a task before it hands them on
TASK = 500_000  # contexts with their next byte worked out together
END = b"\n"
END_WORD = 0
WORD_ROW, CONTEXT_ROW = range(2)

_PAD = END * ORDER


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(every byte with the `ORDER` before it as one number, last byte lowest; where each text's begin)."""
    parts = [_PAD + b" ".join(t.lower().split()) + END for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    start = np.cumsum(size) - size
    packed = data.astype(np.uint64)
    for j in range(1, ORDER + 1):
        packed[j:] |= data[:-j].astype(np.uint64) << np.uint64(8 * j)
    keep = np.ones(len(data), dtype=bool)
    for j in range(ORDER):
        keep[start + j] = False
    return packed[keep], start - ORDER * np.arange(len(parts))


def summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's counts; how often each occurs if no counts are given."""
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if n is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


class Tally:
    """Counts of 64-bit keys, merged now and then."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, keys: np.ndarray, counted: bool = True) -> None:
        """Add keys as often as they occur, or just as known to occur if not `counted`."""
        distinct, n = summed(keys)
        self.parts.append((distinct, n.astype(np.int32) if counted else np.zeros(len(n), np.int32)))
        self.size += len(distinct)
        if self.size > 2 * max(len(self.parts[0][0]), MERGE):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in order and their counts, which stay in the tally."""
        if len(self.parts) > 1:
            keys, n = (np.concatenate(p) for p in zip(*self.parts))
            self.parts = []
            self.parts = [summed(keys, n)]
            self.size = len(self.parts[0][0])
        return self.parts[0] if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def deal(docs: DataFrame, training: Column) -> tuple[DataFrame, int]:
    """The documents with `training` and their `block`, and the number of blocks, each of about `BLOCK_BYTES` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), block.alias("block")), blocks


def count(dealt: DataFrame, blocks: int) -> DataFrame:
    """(block, kind, key, n): the words and contexts of each block, and how often its training documents have them, which may be never.

    Each task counts one block. It hands on what it has counted before it holds
    more than `HELD` keys, so a key may have several rows.
    """

    def counted(tallies: dict[tuple[int, int], Tally]) -> Iterator[pd.DataFrame]:
        while tallies:
            (block, kind), tally = tallies.popitem()
            keys, n = tally.merge()  # in order, so that like keys lie side by side and take less room when written
            for a in range(0, len(keys), 500_000):
                yield pd.DataFrame({"block": block, "kind": kind, "key": keys[a : a + 500_000].view(np.int64), "n": n[a : a + 500_000].astype(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        tallies: dict[tuple[int, int], Tally] = {}
        for b in batches:
            for (block, training), texts in b.groupby(["block", "training"])["text"]:
                words, seen = (tallies.setdefault((block, kind), Tally()) for kind in (WORD_ROW, CONTEXT_ROW))
                for chunk in in_chunks(texts):
                    words.add(np.append(hashed_words(chunk)[0], np.full(len(chunk), END_WORD, dtype=np.uint64)), training)
                    seen.add(contexts(chunk)[0], training)
                    if sum(t.size for t in tallies.values()) > HELD and sum(len(t.merge()[0]) for t in tallies.values()) > HELD:
                        yield from counted(tallies)
                        words, seen = (tallies.setdefault((block, kind), Tally()) for kind in (WORD_ROW, CONTEXT_ROW))
        yield from counted(tallies)

    texts = dealt.select("block", "text", "training").repartitionById(blocks, "block")
    return texts.mapInPandas(run, "block int, kind int, key bigint, n bigint")


def find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values at the wanted keys, zero where a key is missing; the keys are sorted."""
    if not len(keys):
        return np.zeros((len(wanted), *values.shape[1:]))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found.reshape(-1, *[1] * (values.ndim - 1)), values[at], 0)


class Trie:
    """Levels of the context trie as sorted arrays; a level's keys are a context and the byte after it."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = []
        below = None
        for level, (key, n) in enumerate(levels):
            context, first = np.unique(key >> np.uint64(8), return_index=True)
            add = lambda values: np.add.reduceat(values, first) if len(first) else np.zeros(0)
            excluded = np.zeros(len(context)) if below is None else add(find(below[0], key & np.uint64((1 << 8 * level) - 1), below[1]))
            self.levels.append((key, n, context, np.stack([add(n), add(np.ones(len(n))), excluded], 1)))
            below = key, n

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """log10 probability of each last byte after the bytes before it."""
        out, open_ = np.zeros(len(packed)), np.ones(len(packed), dtype=bool)
        ruled_out, excluded = np.zeros(len(packed)), np.zeros(len(packed))
        for level in range(ORDER, -1, -1):
            key, n, context, stats = self.levels[level]
            own = packed & np.uint64((1 << 8 * (level + 1)) - 1)
            seen = find(key, own, n)
            followed, kinds, below = find(context, own >> np.uint64(8), stats).T
            escape = np.maximum(0, kinds - ruled_out)
            total = np.maximum(0, followed - excluded) + escape
            use = open_ & (total > 0)
            share = np.where(seen > 0, seen, np.maximum(escape, 0.5)) / np.maximum(total, 0.5)
            out[use] += np.log10(share[use])
            open_ &= ~(use & (seen > 0))
            ruled_out, excluded = kinds, below
        return out - np.where(open_, np.log10(np.maximum(1, 256 - ruled_out)), 0)


def costs(seen: DataFrame) -> DataFrame:
    """(key, value): the log10 probability of each context's last byte, from the counts (key, n) of all; a count may be 0.

    Contexts that end in the same `NEAR` + 1 bytes are worked out in one task, which
    thus has all longer contexts that matter to them. The counts after `NEAR` bytes
    are sent to the tasks that have such contexts; those after fewer bytes, at most
    one for each pair of bytes, to all.
    """
    spark = seen.sparkSession
    tail = lambda size: F.col("key").bitwiseAND(F.lit((1 << 8 * size) - 1))
    short = materialise(seen.where("n > 0").groupBy(tail(NEAR + 1).alias("key")).agg(F.sum("n").alias("n")))
    rows = [short.groupBy(tail(size).alias("key")).agg(F.sum("n").alias("n")).toPandas() for size in range(1, NEAR + 1)]
    shared = spark.sparkContext.broadcast([summed(r["key"].to_numpy(np.uint64), r["n"].to_numpy(np.float64)) for r in rows])

    last = F.shiftright(tail(NEAR + 2), 8)  # the context's last bytes, one more than `NEAR`
    task = F.pmod(F.xxhash64(last), F.lit(1 + seen.count() // TASK)).cast("int")
    full = seen.select(task.alias("task"), F.lit(ORDER).alias("level"), "key", "n")
    near = F.shiftright(tail(NEAR + 1), 8)
    asked = full.select("task", near.alias("near")).distinct()
    lower = short.withColumn("near", near).join(asked, "near").select("task", F.lit(NEAR).alias("level"), "key", "n")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        free_at_once()
        key, n, whole = rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy(np.float64), rows["level"].to_numpy() == ORDER
        taught = whole & (n > 0)
        longer = [summed(key[taught] & np.uint64((1 << 8 * (level + 1)) - 1), n[taught]) for level in range(NEAR + 1, ORDER + 1)]
        trie = Trie([*shared.value, summed(key[~whole], n[~whole]), *longer])
        return pd.DataFrame({"key": key[whole].astype(np.int64), "value": trie.log10(key[whole])})

    return full.union(lower).groupBy("task").applyInPandas(run, "key bigint, value double")


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score all documents by what the training documents teach.

    Per document: doc_id, n_tokens and n_known (words and the end mark, in all and
    seen in training), train_tokens, base_score (word frequencies) and score.
    """
    dealt, blocks = deal(docs, training)
    counted = materialise(count(dealt, blocks), "zstd")
    totals = materialise(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), "zstd")
    words = totals.where(F.col("kind") == WORD_ROW)
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    cost = costs(totals.where(F.col("kind") == CONTEXT_ROW).select("key", "n"))
    values = words.select("kind", "key", F.col("n").cast("float").alias("value")).union(cost.select(F.lit(CONTEXT_ROW), "key", F.col("value").cast("float")))
    answers = counted.select("block", "kind", "key").join(values, ["kind", "key"])
    rest = np.log10(total + 0.5 * (distinct + 1))

    def run(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        free_at_once()
        tables = []
        kinds, keys, values = (known[c].to_numpy() for c in ("kind", "key", "value"))
        for kind in (WORD_ROW, CONTEXT_ROW):
            own = np.flatnonzero(kinds == kind)
            own = own[np.argsort(keys[own].view(np.uint64))]
            tables.append((keys[own].view(np.uint64), values[own]))
        (key, n), (context, cost) = tables
        end = find(key, np.array([END_WORD], dtype=np.uint64), n)[0]
        out = []
        for chunk in in_chunks(texts["text"]):
            found, first = hashed_words(chunk)
            seen = find(key, found, n)
            base, hits = (np.append(0, np.cumsum(v)) for v in (np.log10(seen + 0.5) - rest, seen > 0))
            size = np.diff(first) + 1
            packed, start = contexts(chunk)
            code, distinct = pd.factorize(packed)
            matched = np.add.reduceat(find(context, distinct, cost)[code], start)
            out.append(np.stack([size, np.diff(hits[first]) + (end > 0), np.diff(base[first]) + np.log10(end + 0.5) - rest, matched], 1))
        values = np.concatenate(out) if out else np.zeros((0, 4))
        frame = pd.DataFrame({"doc_id": texts["doc_id"].to_numpy(), "n_tokens": values[:, 0].astype(np.int64), "n_known": values[:, 1].astype(np.int64)})
        return frame.assign(train_tokens=int(total), base_score=values[:, 2], score=values[:, 3])

    kind = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    texts = dealt.select("block", "doc_id", "text").repartition(blocks, "block")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(run, kind)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by four of five folds of them; the fifth is held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(hash_fold(5) == 1, F.lit(False))
    return score(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
