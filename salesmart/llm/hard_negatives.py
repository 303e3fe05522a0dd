"""Mine hard negatives: other-label vectors almost as near an anchor as its positives.

Candidates are stored as Parquet in the order of a Hilbert curve, label by label,
so that a row group holds vectors that lie close together.  Parquet keeps the
least and greatest value of every column in a row group, here of every dimension.
From these, interval arithmetic bounds the scores that an anchor can have with a
row group, and only row groups that may hold one of the wanted rows are read.
Results are exact, however few are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpointed

#: The curve runs through the dimensions that vary most, with so many bits for each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Encoded size of a row group, a few thousand vectors.
ROW_GROUP_BYTES = 1 << 18
#: Anchors that are compared with a row group together, and anchors in a task.
ANCHORS_AT_ONCE, ANCHORS_PER_TASK = 256, 1024


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where points on a grid (a row of whole numbers below 2**bits each) lie on the Hilbert curve through it."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns and flips of each level
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


class Best:
    """The ``k`` highest scores of each of ``n`` searches, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.search, self.id = np.zeros((2, 0), np.int64)
        self.score = np.zeros(0)
        #: The last score and id that still count: anything better gets in.
        self.bar, self.bar_id = np.full(n, -np.inf), np.full(n, np.iinfo(np.int64).max)

    def admits(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether each score (a row for each search) would get in."""
        bar = self.bar[search][:, None]
        return (score > bar) | ((score == bar) & (ids < self.bar_id[search][:, None]))

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        search, score, ids = np.r_[self.search, search], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, search))
        search = search[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        kept = rank < self.k
        self.search, self.score, self.id = search[kept], score[order][kept], ids[order][kept]
        last = rank[kept] == self.k - 1
        self.bar[self.search[last]], self.bar_id[self.search[last]] = self.score[last], self.id[last]


class Zones:
    """The row groups of the candidates with the least and greatest value of each column."""

    def __init__(self, files: list[str]):
        self.groups, low, high = [], [], []
        for name in files:
            store, path = fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", name))
            file = pq.ParquetFile(store.open_input_file(path))
            for k in range(file.metadata.num_row_groups):
                stats = [file.metadata.row_group(k).column(c).statistics for c in range(file.metadata.num_columns)]
                self.groups.append((file, k))
                low.append([s.min for s in stats])
                high.append([s.max for s in stats])
        low, high = np.array(low, float), np.array(high, float)
        self.first_id, self.labels = low[:, 0], (low[:, 1], high[:, 1])
        self.low, self.high = low[:, 2:], high[:, 2:]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score each anchor can have in each row group."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def read(self, zone: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a row group."""
        file, k = self.groups[zone]
        ids, labels, *vectors = (c.to_numpy() for c in file.read_row_group(k).columns)
        return ids, labels, np.array(vectors, float)


def search(anchors: np.ndarray, zones: Zones, of: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, wanted_zone: np.ndarray, wanted_row) -> Best:
    """The best ``k`` candidates for each search, scored by ``anchors[of]``, from ``low`` to ``high``.

    ``wanted_zone`` (a row for each search) says which row groups may hold
    wanted rows, and ``wanted_row(of, ids, labels)`` which rows are.
    """
    best = Best(len(of), k)
    least, most = zones.bounds(anchors)
    for zone in np.argsort(-most.max(0), kind="stable"):
        reach = np.minimum(most[of, zone], high)
        open_ = wanted_zone[:, zone] & (reach >= low) & (least[of, zone] <= high)
        open_ &= best.admits(np.arange(len(of)), reach[:, None], zones.first_id[zone])[:, 0]
        if not open_.any():
            continue
        ids, labels, vectors = zones.read(zone)
        who = np.flatnonzero(open_)
        needed, row = np.unique(of[who], return_inverse=True)
        score = (anchors[needed] @ vectors)[row]
        fits = (score >= low[who, None]) & (score <= high[who, None]) & best.admits(who, score, ids) & wanted_row(of[who], ids, labels)
        i, j = np.nonzero(fits)
        best.add(who[i], score[i, j], ids[j])
    return best


def mine(vectors: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives for the vectors that ``is_anchor`` selects, by inner product.

    ``vectors`` has vec_id, embedding and label; a component x counts as
    floor(scale * x), which makes scores whole numbers, exact up to 2**53.  An
    anchor's positives are the best ``positives`` other rows of its label.  For
    each, the best ``negatives`` rows of other labels are returned whose score
    is within ``window``, in percent of the positive's.  Ties go to the smaller
    vec_id.  Candidates are written to ``folder``, which all executors share.

    Rows without vec_id or label take no part, nor do vectors that are NULL,
    have NULL or non-finite components, or another length than most.  Of rows
    that repeat a vec_id the least counts.
    """
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform(v, lambda x: F.floor(x * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & fine)
    least = F.min(F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes"), is_anchor.alias("anchor")))
    rows = checkpointed(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least.alias("row")).select("vec_id", "row.*"))
    length = rows.groupBy(F.size("codes").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if length is None or not length["width"]:
        return rows.sparkSession.createDataFrame([], schema)
    width = length["width"]
    rows = rows.where(F.size("codes") == width)

    spread = rows.select(F.posexplode("codes").alias("at", "x")).groupBy("at").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("spread"))
    widest = spread.orderBy(F.desc("spread"), "at").limit(CURVE_DIMENSIONS).toPandas()
    axes, low, high = (widest[c].to_numpy() for c in ("at", "low", "high"))

    @F.pandas_udf("long")
    def curve(codes: pd.Series) -> pd.Series:
        if codes.empty:
            return pd.Series([], dtype="int64")
        cells = (np.stack(codes)[:, axes] - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)
        return pd.Series(hilbert(cells, CURVE_BITS))

    order = ["label", "curve", "vec_id"]
    placed = checkpointed(rows.withColumn("curve", curve("codes")))
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", *(F.get("codes", F.lit(k)).alias(f"c{k}") for k in range(width)))
    blocks.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    files = sorted(rows.sparkSession.read.parquet(folder).inputFiles())

    def negatives_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        zones = None
        for batch in batches:
            zones = zones or Zones(files)
            for at in range(0, len(batch), ANCHORS_AT_ONCE):
                yield of_some(batch.iloc[at : at + ANCHORS_AT_ONCE], zones)

    def of_some(batch: pd.DataFrame, zones: Zones) -> pd.DataFrame:
        own_id, own_label, anchors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), np.stack(batch["codes"]).astype(float)
        first, last = zones.labels
        label = own_label[:, None]
        everyone, everything = np.arange(len(batch)), np.full(len(batch), np.inf)
        near = search(
            anchors, zones, everyone, -everything, everything, positives, (first <= label) & (label <= last),
            lambda of, ids, labels: (labels == own_label[of, None]) & (ids != own_id[of, None]),
        )
        score = near.score.astype(np.int64)
        from_, to = -(-window[0] * score // 100), window[1] * score // 100
        hard = search(
            anchors, zones, near.search, from_.astype(float), to.astype(float), negatives, ((first != label) | (last != label))[near.search],
            lambda of, ids, labels: labels != own_label[of, None],
        )
        rank = np.arange(len(hard.search)) - np.searchsorted(hard.search, hard.search) + 1
        found = own_id[near.search[hard.search]], near.id[hard.search], rank, hard.id, score[hard.search], hard.score.astype(np.int64)
        return pd.DataFrame(dict(zip(columns, found, strict=True)))

    anchors = placed.where("anchor")
    tasks = max(1, -(-anchors.count() // ANCHORS_PER_TASK))
    return anchors.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("vec_id", "label", "codes").mapInPandas(negatives_of, schema)
