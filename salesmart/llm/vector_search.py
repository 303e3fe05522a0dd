"""Approximate nearest neighbours from balanced posting lists.

Vectors are kept in lists around centroids.  A vector near a border is copied
into every list that is almost as near as its nearest.  A query finds its
nearest centroids by walking a graph of them that fits in memory, and searches
the nearest lists that hold enough vectors and those not much farther.  Long
lists are cut into parts that different tasks search, so none has to fit into one.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpointed

LIST_ROWS = 250
MAX_LISTS = 4096
NEIGHBOURS = 24
#: One entry point to the graph for so many lists.
LISTS_PER_ENTRY = 8
#: A vector also joins lists up to this many times as far as its nearest, and a query searches them.
BORDER_RATIO, SEARCH_RATIO = 1.08, 1.35
MAX_COPIES = 6
PART_ROWS = 4096


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from differences, so equal vectors are exactly 0 apart."""
    out = np.empty((len(x), len(y)))
    for i, row in enumerate(x):
        d = y - row
        out[i] = np.sqrt(np.einsum("ij,ij->i", d, d))
    return out


def connected_graph(d: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each point's neighbours in a connected graph, and entry points to it, from all distances ``d``.

    A point is joined to its nearest and to those it is among the nearest of.
    Where that leaves parts without a link, as tight clusters do, the closest
    points of two parts are joined too.  Every part has an entry point; the
    others are each as far as possible from those before, so that small remote
    groups have one as well.
    """
    n = len(d)
    tied = np.zeros((n, n), bool)
    np.put_along_axis(tied, np.argsort(d, 1, kind="stable")[:, : NEIGHBOURS + 1], True, 1)
    tied |= tied.T
    part = np.full(n, -1)
    for first in range(n):
        new = np.array([first] if part[first] < 0 else [], np.int64)
        while len(new):
            part[new] = first
            new = np.flatnonzero(tied[new].any(0) & (part < 0))
    entries = np.unique(part).tolist()

    joined = part == 0
    gap, via = d[joined].min(0), np.flatnonzero(joined)[d[joined].argmin(0)]
    while not joined.all():
        at = np.where(joined, np.inf, gap).argmin()
        tied[at, via[at]] = tied[via[at], at] = True
        new = np.flatnonzero(part == part[at])
        joined[new] = True
        closer = d[new].min(0) < gap
        gap, via = np.where(closer, d[new].min(0), gap), np.where(closer, new[d[new].argmin(0)], via)

    gap = d[entries].min(0)
    while len(entries) < max(16, n // LISTS_PER_ENTRY) and gap.max() > 0:
        entries.append(int(gap.argmax()))
        gap = np.minimum(gap, d[entries[-1]])
    return [np.flatnonzero(row) for row in tied], np.array(entries)


@dataclass
class Centroids:
    """List centres, the connected graph that joins each to its nearest, and entry points to it."""

    centres: np.ndarray
    graph: list[np.ndarray]
    entries: np.ndarray
    #: Rows of each list, and the vectors among them that have it as their nearest.
    sizes: np.ndarray
    own: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12) -> Centroids:
        """k-means whose distances grow with a list's size, so that lists stay of similar length."""
        random = np.random.default_rng(7)
        distinct = np.unique(sample, axis=0)
        centres = distinct[random.permutation(len(distinct))[: max(1, lists)]].astype(float)
        penalty = np.zeros(len(centres))
        for _ in range(rounds):
            square = (centres**2).sum(1)
            near = np.concatenate([((square - 2 * x @ centres.T) + penalty).argmin(1) for x in np.array_split(sample, max(1, len(sample) // 4096))])
            sizes = np.bincount(near, minlength=len(centres))
            sums = np.zeros_like(centres)
            np.add.at(sums, near, sample)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
            spread = np.mean(((sample - centres[near]) ** 2).sum(1))
            penalty = 0.1 * spread * np.clip(sizes / max(1.0, len(sample) / len(centres)) - 1, -1, 3)
        return cls(centres, *connected_graph(distances(centres, centres)), *np.zeros((2, len(centres)), np.int64))

    def lists_of(self, x: np.ndarray) -> list[np.ndarray]:
        """The lists each vector is kept in: the nearest, and others that are almost as near."""
        d = np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * x @ self.centres.T + (self.centres**2).sum(1), 0))
        order = np.argsort(d, 1, kind="stable")[:, :MAX_COPIES]
        near = np.take_along_axis(d, order, 1)
        return [o[: max(1, int((n <= BORDER_RATIO * n[0]).sum()))] for o, n in zip(order, near, strict=True)]

    def search(self, query: np.ndarray, least: int) -> list[int]:
        """The nearest lists that together hold ``least`` vectors, and all within SEARCH_RATIO of the last of them.

        Only a vector's nearest list counts it, so copies of one near a border do not stand for several.
        """
        seen = set(self.entries.tolist())
        frontier = list(zip(np.linalg.norm(self.centres[self.entries] - query, axis=1).tolist(), self.entries.tolist(), strict=True))
        heapq.heapify(frontier)
        found: list[tuple[float, int]] = []
        needed: list[tuple[float, int]] = []  # the nearest lists found that hold enough, farthest first
        held = 0
        while frontier:
            d, at = heapq.heappop(frontier)
            # The walk goes on while the graph still offers lists within the ratio.
            if held >= least and d > SEARCH_RATIO * -needed[0][0]:
                break
            found.append((d, at))
            heapq.heappush(needed, (-d, at))
            held += int(self.own[at])
            while held - self.own[needed[0][1]] >= least:
                held -= int(self.own[heapq.heappop(needed)[1]])
            new = [int(v) for v in self.graph[at] if v not in seen]
            seen.update(new)
            if new:
                for v, dv in zip(new, np.linalg.norm(self.centres[new] - query, axis=1).tolist(), strict=True):
                    heapq.heappush(frontier, (dv, v))
        return [at for d, at in found if d <= SEARCH_RATIO * -needed[0][0]]


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of vectors that have a direction: none NULL, zero or with parts that are not numbers."""
    v = F.col("embedding").cast("array<double>")
    fine = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, max_sample: int = 40_000) -> DataFrame:
    """The ``k`` nearest other vectors found for each vector that ``is_query`` selects.

    ``vectors`` has vec_id and embedding.  Centroids are fitted on at most about
    ``max_sample`` vectors; every vector is in at least one list.  Returns
    query_id, rank from 1, vec_id and score (Euclidean distance); ties go to the
    smaller vec_id.  Vectors that are NULL, zero, hold NULL or non-finite parts,
    or have another length than most take no part.  Rows that repeat a vec_id
    are one vector.
    """
    usable = _usable(vectors)
    lengths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if lengths is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    width, n = lengths["width"], lengths["n"]
    usable = usable.where(F.size("vector") == width)
    kept = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= int(min(1.0, max_sample / n) * 1_000_003)
    sample = np.array(usable.where(kept).select("vector").toArrow()["vector"].to_pylist(), float).reshape(-1, width)
    index = Centroids.fit(sample, min(MAX_LISTS, max(1, n // LIST_ROWS), max(1, len(sample) // 8)))

    @F.pandas_udf("array<int>")
    def lists_of(x: pd.Series) -> pd.Series:
        return pd.Series([v.astype(np.int32) for v in index.lists_of(np.stack(x))], dtype=object) if len(x) else pd.Series([], dtype=object)

    posted = checkpointed(usable.select("*", F.posexplode(lists_of("vector")).alias("place", "list")))
    own = F.count_distinct(F.when(F.col("place") == 0, F.col("vec_id")))
    for row in posted.groupBy("list").agg(F.count("*").alias("n"), own.alias("own")).collect():  # one row for each of at most MAX_LISTS lists
        index.sizes[row["list"]], index.own[row["list"]] = row["n"], row["own"]

    @F.pandas_udf("array<int>")
    def searched(x: pd.Series) -> pd.Series:
        return pd.Series([np.array(index.search(np.asarray(v), 4 * k), np.int32) for v in x], dtype=object)

    asked = checkpointed(usable.where(is_query).withColumn("list", F.explode(searched("vector"))))
    asked_sizes = np.zeros_like(index.sizes)
    for row in asked.groupBy("list").agg(F.count("*").alias("n")).collect():
        asked_sizes[row["list"]] = row["n"]
    parts, asked_parts = (F.array(*(F.lit(int(-(-s // PART_ROWS) or 1)) for s in sizes)) for sizes in (index.sizes, asked_sizes))

    def dealt(rows: DataFrame, own: str, other: str, own_parts: Column, other_parts: Column) -> DataFrame:
        """Each row in its own part, met by every part of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.get(own_parts, F.col("list"))).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.get(other_parts, F.col("list")) - 1))
        )

    def best(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            candidates = candidates.drop_duplicates("vec_id").sort_values("vec_id")
            ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"])
            for query, vector in zip(queries["vec_id"], queries["vector"], strict=True):
                d = distances(np.asarray(vector)[None], vectors)[0]
                d[ids == query] = np.inf
                order = np.argsort(d, kind="stable")[:k]
                out += [(query, int(ids[i]), float(d[i])) for i in order if d[i] < np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["list", "part", "asked_part"]
    found = (
        dealt(posted, "part", "asked_part", parts, asked_parts).groupBy(*keys)
        .cogroup(dealt(asked, "asked_part", "part", asked_parts, parts).groupBy(*keys))
        .applyInPandas(best, "query_id long, vec_id long, score double").distinct()
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
