"""A Merkle tree over all rows of a dataset, and proofs that rows belong to it.

Rows are the leaves of one tree per group, and the trees' roots are the leaves
of a last one, whose root stands for the whole dataset.  Whoever holds that root
can check any row with the row's proof: the digests beside its path to the root.

Leaves are dealt to blocks of 2**LEVELS neighbours.  A block works out which
nodes its leaves' proofs lack that it cannot derive itself, fetches those once,
derives the nodes they share, and expands each leaf's proof on its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpointed

LEVELS = 12
_NODE = "tree string, level int, node long, digest string"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so no two rows read the same; NULL is told from empty."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def width(leaves: int, level: int) -> int:
    """Nodes on a level of a tree; two nodes make one of the next, and a last odd one makes one by itself."""
    return -(-leaves // (1 << level))


def height(leaves: int) -> int:
    return max(0, int(leaves) - 1).bit_length()


def missing_nodes(leaves: Iterable[int], size: int) -> list[tuple[int, int]]:
    """(level, node) of all nodes that the proofs of ``leaves`` need together and that cannot be derived from them."""
    known, missing = set(leaves), []
    for level in range(height(size)):
        beside = {node ^ 1 for node in known} - known
        missing += [(level, node) for node in sorted(beside) if node < width(size, level)]
        known = {node >> 1 for node in known}
    return missing


def grown(nodes: dict[tuple[int, int], str], levels: range, size: int) -> None:
    """Add every node above the given ones that follows from them."""
    for level in levels:
        for node in {n >> 1 for at, n in nodes if at == level}:
            children = [nodes.get((level, n)) for n in (2 * node, 2 * node + 1) if n < width(size, level)]
            if None not in children:
                nodes[level + 1, node] = digest(*children)


def path(leaf: int, size: int) -> list[tuple[int, int]]:
    """The node beside each step from a leaf to the root, where there is one."""
    return [(level, (leaf >> level) ^ 1) for level in range(height(size)) if (leaf >> level) ^ 1 < width(size, level)]


def folded(leaf_digest: str, leaf: int, size: int, proof: str) -> str:
    """The root that a leaf's digest and its proof (digests from the leaf up, end to end) lead to."""
    at = 0
    for level in range(height(size)):
        node = leaf >> level
        if node ^ 1 >= width(size, level):
            leaf_digest = digest(leaf_digest)
            continue
        beside, at = proof[at : at + 64], at + 64
        leaf_digest = digest(beside, leaf_digest) if node & 1 else digest(leaf_digest, beside)
    return leaf_digest


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, order, digest, ...) with their ``leaf`` number in the tree and its ``size``, by order and digest.

    Rows are sorted across the cluster and numbered within each partition, from the counts of the partitions before.
    """
    rows = checkpointed(rows.repartitionByRange("tree", "order", "digest").withColumn("part", F.spark_partition_id()))
    parts = Window.partitionBy("tree")
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(parts).alias("size")
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("order", "digest")) - 1
    return rows.withColumn("within", within).join(counts, ["tree", "part"]).withColumn("leaf", F.col("before") + F.col("within")).drop("part", "before", "within")


def _upper_nodes(leaves: DataFrame) -> DataFrame:
    """Every node from the tops of the leaves' blocks up.  Those below follow from a block's own leaves."""

    def grow(level: int):
        def of(block: pd.DataFrame) -> pd.DataFrame:
            size, tree = int(block["size"].iloc[0]), block["tree"].iloc[0]
            nodes = {(level, n): d for n, d in zip(block["node"], block["digest"], strict=True)}
            top = min(level + LEVELS, height(size))
            grown(nodes, range(level, top), size)
            kept = [(tree, at, n, size, d) for (at, n), d in nodes.items() if at > level and (level or at == top)]
            return pd.DataFrame(kept, columns=["tree", "level", "node", "size", "digest"])

        return of

    largest = leaves.agg(F.max("size")).first()[0] or 0
    found, below = None, leaves.select("tree", F.lit(0).alias("level"), F.col("leaf").alias("node"), "size", "digest")
    for level in range(0, max(1, height(largest)), LEVELS):
        below = below.where(F.col("level") == level)
        blocks = below.groupBy("tree", F.shiftright("node", LEVELS).alias("block"))
        below = checkpointed(blocks.applyInPandas(grow(level), "tree string, level int, node long, size long, digest string"))
        found = below if found is None else found.union(below)
    return found.select("tree", "level", "node", "digest")


def _proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` as (tree, order, leaf, size, digest, claimed) with their ``proof`` and their tree's ``root``."""
    block = F.shiftright("leaf", LEVELS)
    first, last = F.min("leaf").alias("first"), F.max("leaf").alias("last")

    def lacked(batches):
        for blocks in batches:
            rows = [
                (tree, block, level, node)
                for tree, block, first, last, size in blocks.itertuples(index=False)
                for level, node in missing_nodes(range(first, last + 1), size)
            ]
            yield pd.DataFrame(rows, columns=["tree", "block", "level", "node"])

    blocks = leaves.groupBy("tree", block.alias("block")).agg(first, last, F.max("size").alias("size"))
    # Many blocks lack the same high node: each 2**LEVELS neighbouring ones have their own copy of it.
    lacking = blocks.mapInPandas(lacked, "tree string, block long, level int, node long").withColumn("reader", F.shiftright("block", LEVELS))
    span = F.col("level") - 2 * LEVELS
    reader = F.when(span < 0, F.array(F.expr(f"shiftright(node, {2 * LEVELS} - level)"))).otherwise(
        F.expr(f"sequence(shiftleft(node ^ 1L, level - {2 * LEVELS}), shiftleft((node ^ 1L) + 1, level - {2 * LEVELS}) - 1)")
    )
    nodes = _upper_nodes(leaves).where(F.col("level") >= LEVELS).withColumn("reader", F.explode(reader))
    fetched = lacking.join(nodes, ["tree", "level", "node", "reader"]).select("tree", "block", "level", "node", "digest")

    def expand(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="block")
        if rows.empty:
            return rows.assign(proof=None, root=None)
        size = int(rows["size"].iloc[0])
        nodes = {(0, n): d for n, d in zip(rows["leaf"], rows["digest"], strict=True)}
        nodes |= {(level, n): d for level, n, d in zip(fetched["level"], fetched["node"], fetched["digest"], strict=True)}
        grown(nodes, range(height(size)), size)
        return rows.assign(proof=["".join([nodes[at] for at in path(n, size)]) for n in rows["leaf"]], root=nodes[height(size), 0])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema) + ", proof string, root string"
    return leaves.withColumn("block", block).groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(expand, schema)


def audit(rows: DataFrame) -> DataFrame:
    """Prove every row of a dataset and check what is claimed of it.

    ``rows`` has group (string), order (long), digest (see :func:`leaf_digest`)
    and claimed: the digest of the row as it is now.  Returns group, order,
    digest, subroot (the root of its group's tree), root, proof (digests end
    to end, from the leaf to the root), folded_root (what the claimed digest
    leads to) and verified.  NULL groups make a tree of their own, which comes
    first; NULL orders come first in a tree.  Rows that repeat an order are
    leaves of their own, by digest.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = _proofs(_placed(rows.select(tree.alias("tree"), "order", "digest", "claimed"))).withColumnRenamed("root", "subroot")
    leaves = checkpointed(leaves)

    subroots = leaves.groupBy("tree").agg(F.first("subroot").alias("digest"), F.max("leaf").alias("last"))
    number = F.row_number().over(Window.orderBy("tree")) - 1
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "last", "digest", number.cast("long").alias("leaf"))
    trees = checkpointed(trees.withColumn("size", F.count("*").over(Window.partitionBy("tree"))))
    # A large tree's rows meet as many copies of its own proof as it has blocks.
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright("last", LEVELS)))
    above = _proofs(trees).select(F.col("of").alias("tree"), copies.alias("block"), F.struct("leaf", "size", "proof", "root").alias("above"))

    @F.pandas_udf("string")
    def lead_to(claimed: pd.Series, leaf: pd.Series, size: pd.Series, proof: pd.Series, above: pd.DataFrame) -> pd.Series:
        steps = zip(claimed, leaf, size, proof, above["leaf"], above["size"], above["proof"], strict=True)
        return pd.Series([folded(folded(c, n, s, p), n2, s2, p2) for c, n, s, p, n2, s2, p2 in steps], dtype=object)

    both = leaves.withColumn("block", F.shiftright("leaf", LEVELS)).join(above, ["tree", "block"])
    return both.select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("group"), "order", "digest", "subroot", F.col("above.root").alias("root"),
        F.concat("proof", "above.proof").alias("proof"), lead_to("claimed", "leaf", "size", "proof", "above").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
