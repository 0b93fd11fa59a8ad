"""Short codes for vectors: the nearest entry of a small codebook for each part of a vector.

Components become whole numbers, so every distance and mean is exact and the codes
don't depend on how the rows are partitioned. Vectors are cut into equal parts, and
each part position has its own codebook, which starts from the vectors with the
smallest ids and is improved in a fixed number of rounds.

Vectors are gathered into flat groups. Within one, the parts at each position are
sorted along a Hilbert curve and cut into blocks of `BLOCK`; a block keeps the least
and greatest value of each component and their sums. From such a box alone follows
which entries can be the nearest of any part in it. Only these are compared with the
parts, and where a single one is left, the block's sums go to it as they are. The
groups are written once and read in every round; what a round sends back has the
size of the codebooks.

Vectors that are null or hold null or non-finite components are left out. Each length
of vector has its own codebooks; one that doesn't divide by the number of parts is
filled up with zeros. Components beyond `MOST` times a unit count as that much. Equal
ids are ordered by their vectors, null ids come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.llm.neighbours import hilbert
from roomcast.operators.joins import broadcast_if_bounded
from roomcast.session import materialise
from roomcast.sources.tables import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
UNIT = 256  # whole numbers to one
MOST = 1 << 18
GROUP = 32_768  # vectors gathered together
BLOCK = 16  # parts with a box of their own


def whole(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Components in units, a row of parts per vector."""
    n, length = vectors.shape
    width = max(1, -(-length // parts))
    out = np.zeros((n, parts * width), np.int32)
    out[:, :length] = np.clip(np.floor(vectors.astype(np.float64) * UNIT), -MOST * UNIT, MOST * UNIT)
    return out.reshape(n, parts, width)


def curve_order(values: np.ndarray) -> np.ndarray:
    """The order of rows of whole numbers along a Hilbert curve through at most eight of their components."""
    some = values[:, :8].astype(np.int64)
    low, high = some.min(0), some.max(0)
    bits = min(8, 62 // some.shape[1])
    return np.argsort(hilbert(((some - low) << bits) // (high - low + 1), bits), kind="stable")


class Blocks:
    """The parts of some vectors at one position, sorted along a curve, in blocks with boxes and sums."""

    def __init__(self, flat: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray, n: int):
        self.flat, self.low, self.high, self.total, self.n = flat, low, high, total, n

    @classmethod
    def build(cls, values: np.ndarray) -> Blocks:
        """From sorted parts; the last block is filled up with its last part, which its sums leave out."""
        n, width = values.shape
        fill = -n % BLOCK
        flat = np.concatenate([values, np.repeat(values[-1:], fill, 0)]).reshape(-1, BLOCK, width)
        total = flat.sum(1, dtype=np.int64)
        total[-1] -= fill * values[-1].astype(np.int64)
        return cls(flat, flat.min(1), flat.max(1), total, n)

    def shortlist(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(block, entry) of each entry that may be the nearest of a part in the block, in that order."""
        low, high, e = self.low[:, None].astype(np.int64), self.high[:, None].astype(np.int64), entries[None]
        near = (np.maximum(np.maximum(low - e, e - high), 0) ** 2).sum(-1)
        far = (np.maximum(np.abs(e - low), np.abs(e - high)) ** 2).sum(-1)
        return np.nonzero(near <= far.min(1, keepdims=True))

    def assign(self, entries: np.ndarray, some: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(nearest entry, squared distance) of each part, the lower entry of equally near ones; `some` are pairs from the shortlist."""
        block, entry = self.shortlist(entries) if some is None else some
        reach = int(max(self.high.max(), entries.max())) - int(min(self.low.min(), entries.min()))
        kind = np.int32 if reach * reach * entries.shape[1] < 1 << 31 else np.int64
        distance = np.zeros((len(block), BLOCK), kind)
        for c in range(entries.shape[1]):
            d = self.flat[block, :, c].astype(kind) - entries[entry, c].astype(kind)[:, None]
            distance += d * d
        first = np.flatnonzero(np.diff(block, prepend=-1))
        best = np.minimum.reduceat(distance, first)
        per = np.diff(np.append(first, len(block)))
        which = np.where(distance == np.repeat(best, per, 0), entry[:, None], len(entries))
        return np.minimum.reduceat(which, first), best.astype(np.int64)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sums of the parts nearest to it, and at the end how many they are."""
        k, width = entries.shape
        size = np.full(len(self.flat), BLOCK)
        size[-1] = self.n - BLOCK * (len(self.flat) - 1)
        block, entry = self.shortlist(entries)
        alone = np.bincount(block, minlength=len(self.flat)) == 1
        out = np.zeros((k, width + 1), np.int64)
        whole_block = alone[block]
        np.add.at(out, entry[whole_block], np.column_stack([self.total, size])[block[whole_block]])
        if not alone.all():
            nearest = self.assign(entries, (block[~whole_block], entry[~whole_block]))[0]
            inside = np.arange(BLOCK) < size[~alone, None]
            nearest, parts = nearest[inside], self.flat[~alone][inside]
            out += np.stack([*(np.bincount(nearest, c, k) for c in parts.T), np.bincount(nearest, minlength=k)], 1).astype(np.int64)
        return out


STORED = "flat binary, low binary, high binary, total binary"


def gather(vectors: DataFrame, parts: int) -> DataFrame:
    """Flat groups of at most `GROUP` vectors of one length: their ids and labels, and per part position the sorted order and blocks."""

    def pack(length: int, rows: pd.DataFrame) -> dict:
        values = whole(np.stack(rows["vector"].to_numpy()), parts)
        orders = [curve_order(values[:, p]) for p in range(parts)]
        blocks = [Blocks.build(values[o, p]) for p, o in enumerate(orders)]
        joined = {c: np.stack([getattr(b, c) for b in blocks]).tobytes() for c in ("flat", "low", "high", "total")}
        return {"length": length, "vec_id": rows["vec_id"].tolist(), "label": rows["label"].tolist(), "place": np.stack(orders).astype(np.int32).tobytes()} | joined

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, pd.DataFrame] = {}
        for b in batches:
            b["vec_id"] = b["vec_id"].astype("Int64").astype(object).where(b["vec_id"].notna(), None)
            for length, rows in b.groupby(b["vector"].map(len)):
                rows = pd.concat([held.pop(length), rows]) if length in held else rows
                while len(rows) >= GROUP:
                    yield pd.DataFrame([pack(length, rows[:GROUP])])
                    rows = rows[GROUP:]
                if len(rows):
                    held[length] = rows
        for length, rows in held.items():
            yield pd.DataFrame([pack(length, rows)])

    return vectors.select("vec_id", "label", "vector").mapInPandas(run, f"length int, vec_id array<bigint>, label array<string>, place binary, {STORED}")


def _positions(row: pd.Series, parts: int) -> list[Blocks]:
    """The blocks of a stored group, one for each part position."""
    n, width = len(row["vec_id"]), max(1, -(-row["length"] // parts))
    read = lambda c, kind, *shape: np.frombuffer(row[c], kind).reshape(parts, -1, *shape, width)
    return [Blocks(*each, n) for each in zip(read("flat", np.int32, BLOCK), read("low", np.int32), read("high", np.int32), read("total", np.int64))]


def first_entries(vectors: DataFrame, parts: int, entries: int) -> dict[int, np.ndarray]:
    """For each length the codebooks to start from: the parts of the vectors with the smallest ids."""
    rank = F.row_number().over(Window.partitionBy("length").orderBy(F.asc_nulls_last("vec_id"), F.xxhash64("vector")))
    first = vectors.select("vec_id", "vector", F.size("vector").alias("length")).withColumn("rank", rank).where(F.col("rank") <= entries)
    rows = first.select("length", "rank", "vector").toPandas().sort_values("rank")
    return {int(n): whole(np.stack(g["vector"].to_numpy()), parts).transpose(1, 0, 2).astype(np.int64) for n, g in rows.groupby("length")}


def improved(groups: DataFrame, books: dict[int, np.ndarray], parts: int) -> dict[int, np.ndarray]:
    """The codebooks with every entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    shared = groups.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for b in batches:
            for _, row in b.iterrows():
                book = shared.value[row["length"]]
                new = np.stack([blocks.sums(e) for blocks, e in zip(_positions(row, parts), book)])
                found[row["length"]] = found.get(row["length"], 0) + new
        for length, sums in found.items():
            yield pd.DataFrame({"length": length, "place": np.arange(sums.size), "value": sums.ravel()})

    rows = groups.drop("label", "place").mapInPandas(run, "length int, place int, value bigint")
    sums = rows.groupBy("length", "place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    out = {}
    for length, book in books.items():
        total = sums.loc[sums["length"] == length, "value"].to_numpy().reshape(*book.shape[:2], -1)
        n = total[..., -1:]
        out[length] = np.where(n > 0, total[..., :-1] // np.maximum(n, 1), book)
    return out


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code the vectors of (vec_id, label, vector).

    Per vector: vec_id, label, code (two hex digits per part), error (squared distance
    to the coded vector) and codebooks_sha256, the digest of the entries it refers to.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "vector").where(F.col("vector").isNotNull() & usable)
    groups = materialise(gather(vectors, parts))
    books = first_entries(vectors, parts, entries)
    for _ in range(rounds):
        books = improved(groups, books, parts)
    digests = {n: hashlib.sha256(",".join(map(str, b.ravel().tolist())).encode()).hexdigest() for n, b in books.items()}
    shared = groups.sparkSession.sparkContext.broadcast((books, digests))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books, digests = shared.value
        for b in batches:
            for _, row in b.iterrows():
                n, error = len(row["vec_id"]), 0
                codes = np.empty((n, parts), np.uint8)
                orders = np.frombuffer(row["place"], np.int32).reshape(parts, n)
                for p, (blocks, book) in enumerate(zip(_positions(row, parts), books[row["length"]])):
                    nearest, distance = (a.reshape(-1)[:n] for a in blocks.assign(book))
                    codes[orders[p], p] = nearest
                    error = error + distance[np.argsort(orders[p])]
                text = codes.tobytes().hex()
                code = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pd.DataFrame({"vec_id": row["vec_id"], "label": row["label"], "code": code, "error": error, "codebooks_sha256": digests[row["length"]]})

    stored = groups.select("length", "vec_id", "label", "place", *(c.split()[0] for c in STORED.split(", ")))
    return stored.mapInPandas(run, "vec_id bigint, label string, code string, error bigint, codebooks_sha256 string")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    found = materialise(encode(rows.select("vec_id", "label", F.col("embedding").alias("vector"))))
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    known = found.join(broadcast_if_bounded(materialise(by_label)), F.col("label").eqNullSafe(F.col("of")))
    return known.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
