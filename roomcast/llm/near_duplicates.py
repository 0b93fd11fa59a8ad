"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct five-word shingles; two are linked when
they share at least three quarters of all the shingles that either has.

1. Documents with the same set are one class, whatever their number.
2. Each class gets a sketch of `BINS` values. In every round each shingle is
   thrown into a random bin, where the smallest value of the earliest round
   stays; in later rounds it is thrown into one bin after the other, so every
   bin is filled. Two sketches agree in a bin as often as the sets overlap.
3. Classes whose sketches agree on all values of one of `BANDS` bands are
   compared. First each with the most central class it shares a band with;
   classes found linked are then treated as one, and only pairs between different
   groups are left to compare, each where the sets of a bucket lie together. A
   large group of near copies thus gives a link per member, not one per pair.
4. A link counts only if the full sets confirm it.

Null texts and texts without words have an empty set and no links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.components import connected_components, joined_by
from roomcast.llm.memory import free_at_once
from roomcast.llm.words import mix, shingle_sets
from roomcast.operators.joins import broadcast_if_bounded
from roomcast.session import materialise
from roomcast.sources.tables import table_path

PERCENT = 75  # shared shingles of all shingles
BINS = 128
BANDS = 32  # of four values each: two sets at the limit miss all bands once in 200,000 times
NEAR = 74  # equal sketch values of 128 from which sets are compared in full; four deviations below the limit
BLOCK = 2_000  # classes of a bucket compared at a time
BLOCK_BYTES = 16_000_000  # of their shingles
TASK = 20_000  # rows of many buckets compared by one task

_ROUND = np.random.default_rng(11).integers(0, 2**64, 2 * BINS, dtype=np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The `BINS` sketch values of a set that isn't empty."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = max(1, min(BINS, -(-BINS * 6 // len(shingles))))  # rounds thrown at once; more than needed change nothing
    low = np.uint64((1 << 55) - 1)
    for first in range(0, 2 * BINS, step):
        rounds = np.arange(first, min(first + step, 2 * BINS))
        h = mix(shingles[None, :] ^ _ROUND[rounds][:, None])
        at = np.where(rounds[:, None] < BINS, (h >> np.uint64(55)) % np.uint64(BINS), (rounds[:, None] - BINS).astype(np.uint64))
        value = (rounds[:, None].astype(np.uint64) << np.uint64(55)) | (h & low)
        np.minimum.at(bins, at.ravel().astype(np.int64), value.ravel())
        if bins.max() >> np.uint64(55) < np.uint64(2 * BINS):
            break
    return mix(bins)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, `same` (equal for equal sets), its `bands` and a byte of each sketch value."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        place = _ROUND[: BINS // BANDS] | np.uint64(1)
        for b in batches:
            out = []
            for doc_id, s in zip(b["doc_id"], shingle_sets(b["text"])):
                if len(s):
                    values = sketch(s)
                    bands = mix((values.reshape(BANDS, -1) * place).sum(1) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
                    out.append((doc_id, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands, values.astype(np.uint8).tobytes()))
                else:
                    out.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "same", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>, sketch binary")


def full_sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle sets of the wanted documents: doc_id and `set`, its sorted hashes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "set": [s.tobytes() for s in shingle_sets(b["text"])]})

    texts = docs.select("doc_id", "text").join(broadcast_if_bounded(materialise(wanted)), "doc_id", "left_semi")
    return materialise(texts.mapInPandas(read, "doc_id bigint, set binary").dropDuplicates(["doc_id"]))


def confirm(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of the pairs (a, b) of documents whose full shingle sets overlap enough."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        for b in batches:
            keep = []
            for x, y in zip(b["x"], b["y"]):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield b.loc[keep, ["a", "b"]]

    with_sets = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return with_sets.select("a", "b", "x", "y").mapInPandas(compare, "a bigint, b bigint")


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(-1)


def pivot_pairs(members: DataFrame, known: DataFrame) -> DataFrame:
    """For each class the most central pivot of its buckets whose sketch is near enough.

    A bucket's pivot is its class that meets most others over all buckets: of a
    text and its edited copies, the text itself.
    """
    rank = F.struct("weight", F.col("doc_id").alias("pivot"))
    pivots = members.join(known.select("doc_id", "weight"), "doc_id").groupBy("band").agg(F.max(rank).alias("p"))
    pairs = members.join(pivots, "band").where("doc_id <> p.pivot").select("doc_id", "p.pivot", "p.weight").distinct()
    sketch_of = known.select("doc_id", "sketch")
    pairs = pairs.join(sketch_of.toDF("doc_id", "x"), "doc_id").join(sketch_of.toDF("pivot", "y"), "pivot")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        for b in batches:
            if len(b):
                x, y = (np.frombuffer(b"".join(b[c]), np.uint8).reshape(-1, BINS) for c in "xy")
                yield b.loc[_alike(x, y) >= NEAR, ["doc_id", "pivot", "weight"]]

    near = pairs.select("doc_id", "pivot", "weight", "x", "y").mapInPandas(run, "doc_id bigint, pivot bigint, weight bigint")
    best = near.groupBy("doc_id").agg(F.max_by("pivot", F.struct("weight", "pivot")).alias("pivot"))
    return best.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()


def _candidates(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Rows, sorted by cell and group, with the later rows of their cell but of other groups that have a near sketch.

    A pair that shares several buckets is a candidate in the first of them only.
    """
    cell, at, block, crossing, place = (rows[c].to_numpy() for c in ("cell", "at", "block", "crossing", "place"))
    s = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, BINS)
    bands = np.stack(rows["bands"].to_numpy())
    new_cell = np.append(cell[1:] != cell[:-1], True)
    new_group = new_cell | np.append(at[1:] != at[:-1], True)
    later, stop = (np.flatnonzero(new)[np.cumsum(new) - new] + 1 for new in (new_group, new_cell))
    for i in np.flatnonzero(later < stop):
        hit = later[i] + np.flatnonzero(_alike(s[later[i] : stop[i]], s[i]) >= NEAR)
        if crossing[i]:  # pairs within a block have a cell of their own
            hit = hit[block[hit] != block[i]]
        hit = hit[~(bands[hit, : place[i]] == bands[i, : place[i]]).any(1)]
        if len(hit):
            yield i, hit


def _overlaps(x: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share enough with the set x; all sorted and not empty."""
    size = np.array([len(o) for o in others])
    values = np.concatenate(others)
    found = x[np.minimum(np.searchsorted(x, values), len(x) - 1)] == values
    shared = np.add.reduceat(found, np.cumsum(size) - size, dtype=np.int64)
    return 100 * shared >= percent * (len(x) + size - shared)


def remaining_links(members: DataFrame, known: DataFrame, groups: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that join all groups which share a bucket and hold linked classes.

    A bucket is cut into blocks of at most about `BLOCK` classes and `BLOCK_BYTES`
    of shingles, and each pair of blocks is a cell of its own. The sketches tell
    which classes of a cell have a candidate in another group. The full sets of
    those are then compared where they lie together, and a pair only while nothing
    links its groups, so a cell gives fewer links than it has classes.
    """
    at = members.join(groups, members["doc_id"] == groups["node"], "left").select("band", "place", "doc_id", F.coalesce("component", "doc_id").alias("at"))
    at = materialise(at.join(known.select("doc_id", "n_shingles"), "doc_id"))
    size = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") * 8 / BLOCK_BYTES)
    mixed = at.groupBy("band").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.ceil(size).cast("int").alias("blocks")).where("low <> high")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    spread = at.join(mixed.select("band", "blocks"), "band").withColumn("block", block)
    cell = lambda o: F.struct(F.xxhash64("band", F.least("block", o), F.greatest("block", o)).alias("cell"), (F.col("block") != o).alias("crossing"))
    cells = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), cell))
    spread = materialise(spread.withColumn("c", cells).select("doc_id", "n_shingles", "at", "block", "place", "c.cell", "c.crossing"))
    names = ["cell", "doc_id", "n_shingles", "at", "block", "crossing", "place"]
    schema = "cell bigint, doc_id bigint, n_shingles bigint, at bigint, block int, crossing boolean, place int"
    sketch_of = known.select("doc_id", "sketch", "bands")

    def with_candidates(rows: pd.DataFrame) -> pd.DataFrame:
        free_at_once()
        rows = rows.sort_values(["cell", "at"], kind="stable")
        wanted = np.zeros(len(rows), dtype=bool)
        for i, hit in _candidates(rows):
            wanted[i] = wanted[hit] = True
        return rows.loc[wanted, names]

    tasks = F.pmod("cell", F.lit(1 + spread.count() // TASK)).cast("int")
    left = spread.join(sketch_of, "doc_id").select(tasks.alias("task"), *names, "sketch", "bands")
    left = materialise(left.groupBy("task").applyInPandas(with_candidates, schema))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        free_at_once()
        rows = rows.sort_values(["cell", "at"], kind="stable")
        ids, now = rows["doc_id"].to_numpy(), rows["at"].to_numpy().copy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["set"]]
        out = []
        for i, hit in _candidates(rows):
            hit = hit[now[hit] != now[i]]
            while len(hit):
                some, hit = hit[:64], hit[64:]
                for j in some[_overlaps(sets[i], [sets[j] for j in some], percent)]:
                    if now[j] != now[i]:
                        now[now == now[j]] = now[i]
                        out.append((ids[i], ids[j]))
                hit = hit[now[hit] != now[i]]
        return pd.DataFrame(np.array(out, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])

    held = left.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = F.pmod(F.xxhash64("cell"), F.lit(1 + held * 8 // BLOCK_BYTES)).cast("int")
    sets = full_sets(left.select("doc_id").distinct(), docs)
    rows = left.join(sketch_of, "doc_id").join(sets, "doc_id").select(tasks.alias("task"), *names, "sketch", "bands", "set")
    return rows.groupBy("task").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (it is that one)."""
    known = materialise(sketches(docs))
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("f")
    classes = known.where("same is not null").groupBy("same").agg(first)
    classes = materialise(classes.select("same", F.col("f.doc_id").alias("first"), "f.n_shingles", "f.bands", "f.sketch"))
    rows = classes.select(F.posexplode("bands").alias("place", "band"), F.col("first").alias("doc_id"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialise(rows.join(shared, "band"))
    sketch_of = classes.select(F.col("first").alias("doc_id"), "n_shingles", "bands", "sketch")
    sketch_of = materialise(sketch_of.join(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id"))

    links = materialise(confirm(materialise(pivot_pairs(members, sketch_of)), docs))
    groups = materialise(connected_components(links))
    groups = materialise(joined_by(groups, materialise(remaining_links(members, sketch_of, groups, docs))))

    found = classes.select("same", "first").join(groups, F.col("first") == F.col("node"), "left").select("same", F.coalesce("component", "first").alias("component_id"))
    named = known.select("doc_id", "n_shingles", "same").join(found, "same", "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near duplicates, and of each group of them the one with the smallest id."""
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(broadcast_if_bounded(materialise(gone)), "doc_id", "left_anti").dropDuplicates(["doc_id"]).select("doc_id", "text", "lang", "source", "n_chars")
