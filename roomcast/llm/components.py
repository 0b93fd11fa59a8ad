"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; a component is named by its smallest node.

    In each round every node joins the one that comes first within two links, in
    an order drawn anew, and joined nodes become one. A star is one node after a
    round, and a chain shrinks by a share. No group is gathered in one place:
    rounds are aggregations and joins only.
    """
    left = materialise(links.select("a", "b").where("a <> b").distinct())
    known = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    turn = 0
    while not left.isEmpty():

        def rank(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))

        both = left.union(left.select("b", "a")).toDF("at", "other")
        one = both.groupBy("at").agg(F.min(rank("other")).alias("r")).select("at", F.least("r", rank("at")).alias("r"))
        two = both.join(one.withColumnRenamed("at", "other"), "other").groupBy("at").agg(F.min("r").alias("r"))
        first = materialise(two.select("at", F.col("r.node").alias("to")))
        known = known.join(first, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        moved = left.join(first.toDF("a", "na"), "a").join(first.toDF("b", "nb"), "b").where("na <> nb")
        left = materialise(moved.select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct())
        turn += 1
    names = known.groupBy("at").agg(F.min("node").alias("component"))
    return known.join(names, "at").select("node", "component")


def joined_by(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components `groups` after further links between their nodes; nodes new to them may occur."""
    named = links
    for end in ("a", "b"):
        named = named.join(groups.toDF(end, "to"), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    between = materialise(connected_components(named))
    moved = groups.join(between.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return moved.unionByName(between.join(groups, "node", "left_anti"))
