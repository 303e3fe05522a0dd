"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpointed

#: Tasks that share the links of one node.
SALTS = 16


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _part(of: str) -> Column:
    return F.pmod(F.xxhash64(of), F.lit(SALTS)).cast("int").alias("part")


def _for_each_part() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns a and b) that is not its component's least.

    Rounds of two steps hang every node's larger and then its smaller
    neighbours under the least of them, until nothing moves.  A node's links are
    dealt over SALTS parts, each with a copy of its least neighbour, so a node
    that links reach from everywhere does not hold up one task.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("root", "node")).toDF("at", "other")
        least = both.groupBy("at").agg(F.min("other").alias("least"), F.max("other").alias("most")).where("most > at")
        least = least.select("at", F.least("at", "least").alias("root"), _for_each_part())
        large = both.where("other > at").select("at", "other", _part("other")).join(least, ["at", "part"]).select(F.col("other").alias("node"), "root").distinct()
        under = large.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        torn = under.where("most > least").select("node", "least", _for_each_part())
        moved = large.select("node", "root", _part("root")).join(torn, ["node", "part"]).where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = checkpointed(under.select("node", F.col("least").alias("root")).union(moved).distinct())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links
