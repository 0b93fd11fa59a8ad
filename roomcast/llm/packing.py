"""Packing tokenised documents into sequences of fixed length.

Documents are tokenised once, into pieces no longer than a sequence. Pieces are
packed partition by partition, best fit decreasing. Dual feasible functions give
a lower bound on the number of sequences that any packing of a partition needs;
a partition that meets its bound is done, and the others put the pieces of their
unfilled sequences back, exchange them with each other and pack again.

Piece lengths are small whole numbers, so a partition is packed by counts per
length and per free room, and its memory doesn't grow with the text.

A null text counts as empty: it is one piece that holds the end mark only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.bpe import encoder
from roomcast.llm.memory import free_at_once
from roomcast.session import materialise
from roomcast.sources.tables import table_path

LENGTH = 1024
END = 2
ROUNDS = 3
BIN_PIECES = 200_000  # pieces packed together, on average
BIN_BITS, PART_BITS = 22, 38  # of a sequence's number, for its place in a partition and the partition


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Per piece: doc_id, piece, start, length and the checksum of its ids.

    Only documents longer than `length` are cut, into pieces of that length
    after a first one that may be shorter. `tokenizer` is a file that every
    worker can read.
    """
    mark = np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at_once()
        for b in batches:
            out = []
            for doc_id, ids in zip(b["doc_id"], encoder(tokenizer).encode([t or "" for t in b["text"]])):
                ids = ids.tobytes() + mark
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                out += [(doc_id, i, a, z - a, zlib.crc32(ids[4 * a : 4 * z])) for i, (a, z) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def lower_bound(count: np.ndarray) -> int:
    """Sequences that any packing needs for `count[l]` pieces of each length l.

    For every threshold k up to half a sequence: a piece longer than the sequence
    less k counts as a whole one, one of at least k as its length, a shorter one
    as nothing. No sequence can then hold more than its length.
    """
    full = len(count) - 1
    sizes = np.arange(full + 1)
    n, mass = np.cumsum(count[::-1])[::-1], np.cumsum((count * sizes)[::-1])[::-1]
    k = np.arange(0, full // 2 + 1)
    above = np.append(n, 0)[full - k + 1]
    middle = mass[k] - np.append(mass, 0)[full - k + 1]
    # The rounding function: a piece of x sequences counts floor((j + 1) x) of j, unless (j + 1) x is whole.
    j = np.arange(1, 21)[:, None]
    scaled = (j + 1) * sizes / full
    rounded = np.where(scaled == np.floor(scaled), sizes / full, np.floor(scaled) / j)
    return int(max((above + np.ceil(middle / full)).max(initial=0), np.ceil((rounded * count).sum(1) - 1e-6).max()))


def best_fit(lengths: np.ndarray, full: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit decreasing: (bin of each piece, its place in the bin, room used per bin).

    Bins with the same room left are interchangeable, so all pieces of one length
    that go into bins of one room are placed at once.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(full + 1)]  # open bins by room left
    opened, at = 0, 0
    for size, n in zip(*np.unique(-lengths, return_counts=True)):
        size, left = -int(size), int(n)
        while left:
            free = next((r for r in range(size, full) if room[r]), full)
            if free == full:
                per = full // size
                new = -(-left // per)
                chosen = list(range(opened, opened + new))
                opened += new
            else:
                per = free // size
                new = min(len(room[free]), -(-left // per))
                chosen = room[free][-new:]
                del room[free][-new:]
            filled = np.minimum(per, left - per * np.arange(new))
            which = np.repeat(np.arange(new), filled)
            here = order[at : at + len(which)]
            bins[here] = np.array(chosen)[which]
            place[here] = full - free + size * (np.arange(len(which)) - per * which)
            at, left = at + len(which), left - len(which)
            for b, f in zip(chosen, filled.tolist()):
                room[free - f * size].append(b)
    used = np.zeros(opened, np.int64)
    np.add.at(used, bins, lengths)
    return bins, place, used


def packer(full: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition; pieces of unfilled sequences come back unplaced if another packing might save one."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, place, used = best_fit(lengths, full)
        gap = len(used) - lower_bound(np.bincount(lengths, minlength=full + 1))
        again = (used < full)[bins] if gap > 0 and not last else np.zeros(len(rows), dtype=bool)
        return rows.assign(bin=np.where(again, -1, bins), offset=np.where(again, -1, place))

    return run


def pack(pieces: DataFrame, full: int = LENGTH, rounds: int = ROUNDS) -> DataFrame:
    """Give each piece its `sequence_id` and `offset`; pieces have whole lengths from 1 to `full`.

    Pieces as long as a sequence are one already. The others are packed in
    partitions of about `BIN_PIECES`; each round packs what the one before put
    back, dealt out anew.
    """
    rows = materialise(pieces.withColumn("row", F.monotonically_increasing_id()))
    kind = "row bigint, length bigint, part int, bin bigint, offset bigint"
    open_ = rows.where(F.col("length") < full).select("row", "length")
    left, placed = open_.count(), []
    for i in range(rounds):
        if not left:
            break
        parts, last = -(-left // BIN_PIECES), i == rounds - 1
        dealt = open_.withColumn("part", (F.pmod(F.xxhash64("row", F.lit(i)), F.lit(parts))).cast("int"))
        tried = materialise(dealt.groupBy("part").applyInPandas(packer(full, last), kind))
        # Below zero, where the sequences that a single piece fills have none; round, partition and bin make it unique.
        sequence = -1 - (F.lit(i << BIN_BITS + PART_BITS) + F.shiftleft(F.col("part").cast("long"), BIN_BITS) + F.col("bin"))
        placed.append(tried.where("bin >= 0").select("row", sequence.alias("sequence_id"), "offset"))
        open_ = tried.where("bin < 0").select("row", "length")
        left = open_.count()
    alone = rows.where(F.col("length") >= full).withColumns({"sequence_id": F.col("row"), "offset": F.lit(0).cast("long")})
    for p in placed:
        alone = alone.unionByName(rows.join(p, "row").select(alone.columns))
    return alone.drop("row")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document stands in packed sequences of 1,024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark, spark.read.parquet(table_path(folder, "documents")), folder, path)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(pieces(docs, path)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
