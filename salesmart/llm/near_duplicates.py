"""Find near-copies of documents by the five-word shingles they share.

1. Each distinct shingle set gets a SetSketch: per register the smallest of its
   shingles' exponential hash values, kept only as a truncated power of a base.
   Sets agree in a register about as often as they share shingles.
2. Sets that agree in a whole band of registers meet in a bucket.  There, the
   registers and the set sizes give the likeliest similarity of each pair, and
   those that may be similar enough are tied together.
3. Tied sets are compared shingle by shingle, and only links that hold on the
   full sets count.  Components of these links are the groups of near-copies.

Equal sets are one set throughout, so thousands of copies cost no more than
one.  A bucket or tied group of any size is cut into blocks that are compared
pairwise by different tasks; a task returns a tree of its links, never all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from salesmart.llm.components import connected
from salesmart.sources.tables import checkpointed

WORDS = 5
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.1
#: Added to every register so that small sets, whose least hash values are large, are not truncated.
_RAISED = 25
#: Four standard deviations of the estimated similarity.
MARGIN = 0.11
#: Most rows of a block and, unless single rows are larger, about the most bytes of their shingles.
BLOCK, BLOCK_BYTES = 512, 16 << 20
MAX_CACHED_WORDS = 500_000
SALTS = 16
_FACTORS = np.random.default_rng(20).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Shingle sets of whole texts as sorted 64-bit hashes."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        for w in (w for w in set(words) if w not in self.known):
            self.known[w] = xxh3_64_intdigest(w)
        h = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(h))
        mixed = np.full(len(h) - size + 1, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ h[k : len(h) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """REGISTERS one-byte registers of a non-empty set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS[:, None] * shingles[k : k + 1024]).min(1), out=least)
    x = -np.log1p(-np.minimum((least.astype(float) + 0.5) / 2.0**64, 1 - 1e-16))
    return np.clip(np.floor(_RAISED - np.log(np.maximum(x, 1e-300)) / np.log(BASE)), 0, 255).astype(np.uint8)


def may_reach(similarity: float, more: np.ndarray, less: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the likeliest similarity of each pair, given how its registers and sizes compare, is at least ``similarity``."""
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def log_likelihood(j: float) -> np.ndarray:
        a, b = chance(u - v * j), chance(v - u * j)
        return more * np.log(a) + less * np.log(b) + (REGISTERS - more - less) * np.log(np.maximum(1 - a - b, 1e-9))

    possible = np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b)
    return possible & (log_likelihood(similarity + 0.002) >= log_likelihood(similarity - 0.002))


def tree(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links from each node to the least of its component, for links between ``a`` and ``b``."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        x, y = find(x), find(y)
        if x != y:
            root[max(x, y)] = min(x, y)
    ends = [(x, find(x)) for x in list(root)]
    return [x for x, r in ends if x != r], [r for x, r in ends if x != r]


def in_blocks(members: DataFrame, group: str, size: Column | None = None) -> DataFrame:
    """``members`` with ``meet`` and ``side``: each pair of a group's rows has a common ``meet`` with few rows.

    Groups of more than BLOCK rows, or of more than BLOCK_BYTES where ``size`` tells
    the bytes of a row, are cut into blocks.  A pair of blocks meets
    with one on side 0 and one on side 1; a block meets itself on side 2.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n"), F.sum(F.lit(0) if size is None else size).alias("_bytes")).where("_n > 1")
    blocks = F.least("_n", F.greatest(F.ceil(F.col("_n") / BLOCK), F.ceil(F.col("_bytes") / BLOCK_BYTES))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    side = F.when(F.col("_own") == F.col("_other"), 2).otherwise((F.col("_own") > F.col("_other")).cast("int"))
    return (
        members.join(sizes, group).withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")))
        .withColumn("_other", other).withColumn("side", side.cast("long"))
        .withColumn("meet", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
    )


def compared(met: DataFrame, columns: list[str], links: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Apply ``links`` to whole meets, several at a time, and return its trees as (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def found(rows: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in tree(*links(rows))], ["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            meet = rows["meet"].to_numpy()
            last = int(np.searchsorted(meet, meet[-1])) if len(meet) else 0
            if last:
                yield found(rows.slice(0, last))
            held = rows.slice(last)
        if held is not None and held.num_rows:
            yield found(held)

    return met.select("meet", "side", *columns).repartition("meet").sortWithinPartitions("meet").mapInArrow(run, "a long, b long")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def tied(similarity: float) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Pairs of a meet whose sketches allow at least ``similarity``."""

    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        meet, side, node, size = (rows[c].to_numpy() for c in ("meet", "side", "node", "n_shingles"))
        registers, a, b = _matrix(rows["registers"], REGISTERS), [], []
        left, apart = np.arange(len(meet)), 0
        while len(left):
            apart += 1
            left = left[left + apart < len(meet)]
            left = left[meet[left] == meet[left + apart]]
            for k in range(0, len(left), 20_000):
                x = left[k : k + 20_000]
                x = x[(side[x] == 2) | (side[x] != side[x + apart])]
                y = x + apart
                more, less = (registers[x] > registers[y]).sum(1), (registers[x] < registers[y]).sum(1)
                keep = may_reach(similarity, more, less, size[x], size[y])
                a.append(node[x[keep]])
                b.append(node[y[keep]])
        return np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)])

    return links


def linked(percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Pairs of a meet that share at least ``percent`` of their shingles, counted on the full sets."""

    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        meet, side, node = (rows[c].to_numpy() for c in ("meet", "side", "node"))
        raw = rows["shingles"].to_pylist()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        starts = np.flatnonzero(np.r_[True, meet[1:] != meet[:-1]])
        for s, e in zip(starts, [*starts[1:], len(meet)], strict=True):
            sets = [np.frombuffer(x, np.uint64) for x in raw[s:e]]
            sizes = np.array([len(x) for x in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            column = np.cumsum(times > 1) - 1
            shared = times[which] > 1
            owner, which = owner[shared], column[which[shared]]
            order = np.argsort(which, kind="stable")
            owner, which = owner[order], which[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for first in range(0, int(which[-1]) + 1 if len(which) else 0, 4096):
                part = slice(*np.searchsorted(which, (first, first + 4096)))
                has = np.zeros((len(sets), min(4096, int(which[-1]) + 1 - first)), np.float32)
                has[owner[part], which[part] - first] = 1
                common += has @ has.T
            common = common.astype(np.int64)
            similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
            similar &= (side[s:e, None] == 2) | (side[s:e, None] != side[s:e])
            x, y = np.nonzero(np.triu(similar, 1))
            a.append(node[s + x])
            b.append(node[s + y])
        return np.concatenate(a), np.concatenate(b)

    return links


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingler()
    for batch in batches:
        sizes, digests, registers = [], [], []
        for text in batch["text"].to_pylist():
            s = shingles(text)
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
            registers.append(sketch(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (sizes, digests)), pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights, band = np.uint64(256) ** np.arange(BAND_REGISTERS, dtype=np.uint64), np.arange(BANDS, dtype=np.uint64) << np.uint64(48)
    for batch in batches:
        registers = _matrix(pa.chunked_array([batch["registers"]]), REGISTERS).reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
        keys = (registers * weights).sum(2, dtype=np.uint64) + band
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().astype(np.int64)), pa.array(np.repeat(batch["node"].to_numpy(), BANDS))], ["bucket", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingler()
    for batch in batches:
        sets = pa.array([shingles(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["group"], batch["node"], sets], ["group", "node", "shingles"])


def group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document's group of near-copies.

    ``docs`` has doc_id and text.  Documents are linked when the shingles they
    share are at least ``percent`` of those either has; a text of fewer than
    WORDS words is one shingle, and one without words is linked with nothing.
    Returns doc_id, n_shingles, component_id (the least doc_id that links
    reach) and kept (whether that is the document itself).  Rows that repeat an
    id count as one document.  Rows without an id are kept and have no component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = checkpointed(texts.mapInArrow(_sketched, "doc_id long, n_shingles long, digest binary, registers binary"))
    sets = checkpointed(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    )
    buckets = sets.select("node", "registers").mapInArrow(_bucketed, "bucket long, node long")
    met = in_blocks(buckets, "bucket").select("meet", "side", "node").join(sets.select("node", "n_shingles", "registers"), "node")
    ties = connected(compared(met, ["node", "n_shingles", "registers"], tied(percent / 100 - MARGIN)))
    members = ties.select("node", F.col("root").alias("group")).union(ties.select("root", "root").distinct())
    full = texts.join(members, F.col("doc_id") == F.col("node")).select("group", "node", "text")
    full = checkpointed(full.mapInArrow(_full_sets, "group long, node long, shingles binary"))
    links = connected(compared(in_blocks(full, "group", F.octet_length("shingles")), ["node", "shingles"], linked(percent)))
    # Every set's component, copied once per salt so that no set's copies have to meet in one task.
    found = sets.select("digest", "node").join(links, "node", "left").select(F.col("digest").alias("_digest"), F.coalesce("root", "node").alias("_root"))
    salted = found.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    own = (F.col("digest") == F.col("_digest")) & (F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)) == F.col("_salt"))
    component = F.coalesce("_root", "doc_id")
    return rows.drop("registers").join(salted, own, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the least id; same columns."""
    copies = group(docs, percent).where("not kept").select(F.col("doc_id").alias("_copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy_id"], "left_anti")
