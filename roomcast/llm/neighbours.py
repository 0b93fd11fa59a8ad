"""Approximate nearest neighbours by shifted space-filling curves.

Each of `CURVES` random projections of the vectors, shifted by a random amount,
is walked by a Hilbert curve, which puts near vectors near each other in line.
A curve's line is cut into ranges; a query is compared with all vectors of its
own range and the two beside it, and the best of all curves are merged. Ranges
are shares of the line, not fixed lengths, because in many dimensions a share of
all vectors is about as near as the nearest. A range is split over tasks by its own
size, as equal vectors all lie in one range however many they are.

Vectors are compared with those of their own length; each length has its own
curves and ranges. Null and zero vectors and those holding null or non-finite
components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from roomcast.session import materialise
from roomcast.sources.tables import table_path

NEAREST = 10
CURVES = 32
RANGES = 100
LEAST = 256  # vectors in a range
DIMENSIONS, BITS = 8, 6  # of the projected grid
PART = 20_000  # vectors of a range compared by one task
TOGETHER = 64  # queries compared in one matrix product
PAIRS = 50_000  # distances worked out together


def hilbert(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of grid cells given as whole numbers below 2**bits, one row each."""
    x = cells.T.astype(np.int64).copy()
    for b in range(bits - 1, 0, -1):  # undo the turns of each scale, largest first
        low = (1 << b) - 1
        for axis in x:
            turned = (axis >> b) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b) & 1
    return key


class Curves:
    """Random projections and shifts, the same for the same vector length."""

    def __init__(self, length: int, scale: float, curves: int = CURVES):
        random = np.random.default_rng(length)
        dims = min(DIMENSIONS, length)
        self.turn = [np.linalg.qr(random.normal(size=(length, dims)))[0] for _ in range(curves)]
        self.shift = random.random((curves, dims))
        self.scale = scale  # typical size of a component; the grid covers four of them either way

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row of curve positions per curve."""
        grid = [(v @ t) for v, t in ((vectors, t) for t in self.turn)]
        cells = [np.clip((np.tanh(g / (1.5 * self.scale)) + 1 + s) / 3 * (1 << BITS), 0, (1 << BITS) - 1) for g, s in zip(grid, self.shift)]
        return np.stack([hilbert(c) for c in cells])


def best_of(queries: np.ndarray, asking: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, ids, distances): the k nearest others of each query but itself, ties to the smaller id.

    A matrix product tells which others can be among them; the distances of those
    are then worked out by themselves, as the product rounds more.
    """
    square = np.einsum("ij,ij->i", others, others)
    out = [(asking[:0], ids[:0], square[:0])]
    for a in range(0, len(queries), TOGETHER):
        some, who = queries[a : a + TOGETHER], asking[a : a + TOGETHER]
        own = np.einsum("ij,ij->i", some, some)
        rough = square - 2 * (some @ others.T) + own[:, None]
        rough[who[:, None] == ids] = np.inf
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(others) > k else np.full(len(some), np.inf)
        q, at = np.nonzero((rough <= (limit + 1e-12 * (own + square.max()))[:, None]) & (who[:, None] != ids))
        score = np.empty(len(q))
        for b in range(0, len(q), PAIRS):
            apart = others[at[b : b + PAIRS]] - some[q[b : b + PAIRS]]
            score[b : b + PAIRS] = np.sqrt((apart**2).sum(1))
        order = np.lexsort((ids[at], score, q))
        best = order[np.arange(len(q)) - np.searchsorted(q, q) < k]  # q is in order before and after
        out.append((who[q[best]], ids[at[best]], score[best]))
    return tuple(map(np.concatenate, zip(*out)))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, curves: int = CURVES, ranges: int = RANGES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest other vectors found, of the same length, by Euclidean distance in double precision.

    `vectors` has vec_id and embedding. Equal distances rank by vec_id.
    """
    spark = vectors.sparkSession
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    kind = np.float32 if single else np.float64  # as sent to the tasks; compared in double precision
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(sound & F.col("vec_id").isNotNull())
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x) / F.size("embedding")
    sizes = usable.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.avg(F.sqrt(square)).alias("scale")).collect()
    shape = "query_id bigint, vec_id bigint, score double"
    if not sizes:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    walks = {r["length"]: Curves(r["length"], r["scale"], curves) for r in sizes}

    def by_length(b: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
        yield from b.groupby(b["embedding"].map(len))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for length, part in by_length(b):
                yield pd.DataFrame({"length": length, "keys": list(walks[length].keys(np.stack(part["embedding"])).T)})

    # Each curve's cuts: at most `ranges` numbers, from all vectors of the length.
    parts = {r["length"]: int(max(1, min(ranges, r["n"] // LEAST))) for r in sizes}
    keys = usable.select("embedding").mapInPandas(place, "length int, keys array<bigint>").select("length", F.posexplode("keys").alias("curve", "key"))
    shares = sorted({i / n for n in parts.values() for i in range(1, n)}) or [1.0]
    own = {length: np.searchsorted(shares, [i / n for i in range(1, n)] or [shares[-1]]) for length, n in parts.items()}
    rows = keys.groupBy("length", "curve").agg(F.percentile_approx("key", shares, 100 * ranges).alias("cuts")).collect()
    share = {r["length"]: r["n"] / parts[r["length"]] for r in sizes}
    cuts, splits = {}, {}
    for r in rows:
        walk = r["length"], r["curve"]
        cuts[walk], times = np.unique(np.array(r["cuts"])[own[r["length"]]], return_counts=True)
        # A cut that occurs n times has about n shares of the vectors after it.
        splits[walk] = 1 + (np.append(1, times) * share[r["length"]] // PART).astype(int)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every vector once per curve, into one split of its range; queries into every split of three ranges."""
        for b in batches:
            for length, part in ((n, g.iloc[a : a + 4000]) for n, g in by_length(b) for a in range(0, len(g), 4000)):
                vectors = np.stack(part["embedding"])
                ids, asks, packed = part["vec_id"].to_numpy(), part["asks"].to_numpy(bool), np.array([v.tobytes() for v in vectors.astype(kind)], dtype=object)
                for curve, key in enumerate(walks[length].keys(vectors)):
                    parted = splits[length, curve]
                    at = np.searchsorted(cuts[length, curve], key, side="right")
                    split = (ids * 2654435761 >> 7) % parted[at]
                    yield pd.DataFrame({"length": length, "curve": curve, "range": at, "split": split, "asks": False, "vec_id": ids, "vector": packed})
                    for step in (-1, 0, 1):
                        to = at + step
                        there = np.flatnonzero(asks & (to >= 0) & (to < len(parted)))
                        for s in range(parted[to[there]].max() if len(there) else 0):
                            go = there[parted[to[there]] > s]
                            yield pd.DataFrame({"length": length, "curve": curve, "range": to[go], "split": s, "asks": True, "vec_id": ids[go], "vector": packed[go]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks, ids = rows["asks"].to_numpy(bool), rows["vec_id"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["vector"]), dtype=kind).reshape(len(rows), -1).astype(np.float64)
        if asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best_of(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k))))

    dealt = usable.mapInPandas(deal, "length int, curve int, range int, split int, asks boolean, vec_id bigint, vector binary")
    found = dealt.groupBy("length", "curve", "range", "split").applyInPandas(compare, shape)
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)  # at most k per curve, range and split
    ranked = materialise(found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b")))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "b.vec_id", "b.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 100 == 0)
