"""Mixing sources to target weights by systematic sampling.

A source's documents are laid end to end, each as long as the number of copies
expected of it. One random offset starts a ruler with marks at every whole
number, and a document is taken once per mark that falls on it. Ordering by size
spreads the marks evenly over short and long documents, so the words taken
differ from the target by little more than one document's.

The running sum is made in two steps: documents are range-partitioned, each
partition adds up its own, and only the partitions' totals are carried over. A
source that holds most of the corpus is therefore spread over many tasks.

Null texts have size 0; a null source is a source of its own, ordered last. A
source without words has target 0 and none of its documents is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roomcast.llm.words import WORD
from roomcast.operators.joins import broadcast_if_bounded
from roomcast.session import materialise
from roomcast.sources.tables import table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
UNIT = 1 << 30  # expected copies are counted in whole fractions of one, so sums don't depend on their order


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> dict[str | None, float]:
    """Words wanted of each source: `share` of all words by weight, at most `most` times the source's own.

    The weights repeat over the sources in code-point order, null last. What a
    source can't take is shared by weight among those below their limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    want = dict.fromkeys(order, 0.0)
    rest, open_ = share * sum(sizes.values()), [s for s in order if sizes[s] > 0]
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        for s in full or open_:
            want[s] = most * sizes[s] if full else weight[s] * unit
        rest -= sum(want[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    return want


def sample(docs: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target (its source's) and `copies`, the times it is taken.

    The same documents and seed give the same copies, however they are partitioned.
    """
    spark = docs.sparkSession
    slim = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    dealt = materialise(slim.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))

    # One row per partition and source in it: at most partitions plus sources.
    sums = dealt.groupBy("part", "source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).toPandas()
    sums["source"] = sums["source"].astype(object).where(sums["source"].notna(), None)
    sizes: dict[str | None, int] = {}
    for source, size in zip(sums["source"], sums["size"]):
        sizes[source] = sizes.get(source, 0) + int(size)
    want = targets(sizes, weights, share, most)
    rows, before = [], {}
    for part, source, n in sorted(zip(sums["part"], sums["source"], sums["n"]), key=lambda r: r[0]):
        step = round(UNIT * want[source] / sizes[source]) if sizes[source] else 0
        rows.append((int(part), source, sizes[source], float(want[source]), step, before.get(source, 0)))
        before[source] = before.get(source, 0) + step * int(n)
    plan = spark.createDataFrame(rows, "part int, source string, source_size long, target double, step long, before long")

    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))
    within = W.partitionBy("part", "source").orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id").rowsBetween(W.unboundedPreceding, 0)
    same = (dealt["part"] == plan["part"]) & dealt["source"].eqNullSafe(plan["source"])
    known = dealt.join(broadcast_if_bounded(plan), same).select("doc_id", dealt["part"], dealt["source"], "size", "source_size", "target", "step", "before")
    end = F.col("before") + F.sum("step").over(within) + offset
    marks = F.floor(end / UNIT) - F.floor((end - F.col("step")) / UNIT)
    return known.withColumn("copies", marks).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = sample(spark.read.parquet(table_path(folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed to the sources' weights; one taken twice stands there twice."""
    copies = sample(docs).where("copies > 0").select("doc_id", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
    return docs.join(copies, "doc_id").select("doc_id", "text", "lang", "source", "n_chars")
