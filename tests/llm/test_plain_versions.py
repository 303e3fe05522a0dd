"""Text operators against plain Python versions of what they compute, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import archives, components, fingerprints, html_text, mixing, near_duplicates, packing, sharding

TEXTS = [None, "", " \n\t", "one", "Été à Paris, 東京 and 🙂 again. " * 40, "the river ran past the old market " * 900, "one"]


def _least_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for link in links for x in link}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {x: new if r == old else r for x, r in root.items()}
    return root


@pytest.mark.parametrize(
    "links",
    [
        [(0, k) for k in range(1, 400)],
        [(k, 400) for k in range(400)],
        [(k, 200) for k in range(400)],
        [(k, k + 1) for k in range(60)],
        [(random.Random(k).randrange(300), random.Random(-k - 1).randrange(300)) for k in range(250)],
    ],
    ids=["least in the middle", "greatest in the middle", "star", "chain", "random"],
)
def test_components_equal_plain_merging(spark, links):
    got = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in _least_reachable(links).items() if x != r}


def test_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    """Near-copies that all differ, compared in many small blocks, by rows or by bytes."""
    words = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join([*words[: 5 * i], f"x{i}", *words[5 * i + 1 :]])) for i in range(40)] + [(100, "something else entirely, and nothing like it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, value in (("BLOCK", 4), ("BLOCK_BYTES", 10_000)):
        with monkeypatch.context() as small:
            small.setattr(near_duplicates, name, value)
            assert {r.doc_id: r.component_id for r in near_duplicates.group(docs).collect()} == {**dict.fromkeys(range(40), 0), 100: 100}


def test_source_targets_equal_a_plain_fill(spark):
    r = random.Random(2)
    sizes = {f"s{k:02}": r.choice([0, 3, 40, 500, 9000]) for k in range(11)} | {None: 70}
    weights = dict(zip(sizes, [5, 2, 1] * 4, strict=True))
    due, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= 2 * sizes[s]}
        for s in full or open_:
            due[s] = 2 * sizes[s] if full else level * weights[s]
        left -= sum(due[s] for s in full)
        open_ = open_ - full if full else set()
    sized = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {row.source: row.target for row in mixing.source_targets(sized, (5, 2, 1), 1.5, 2).collect()}
    assert got == {s: pytest.approx(t) for s, t in due.items()}


def test_pieces_hold_the_tokens_of_their_place(spark):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ends = dict.fromkeys(range(len(TEXTS)), 0)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]
    for r in packing.pack(docs).orderBy("doc_id", "start").collect():
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert list(ends.values()) == [len(x) for x in ids]


def test_archived_digests_are_those_of_the_pages(spark, scratch_dir):
    pages = spark.createDataFrame([(k, "http://x.example/", t) for k, t in enumerate(TEXTS)], "page_id long, url string, html string")
    got = {r.page_id: r.payload_digest for r in archives.read(archives.write(pages, f"file:{scratch_dir}/archives")).collect()}
    assert got == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(TEXTS)}
    assert archives.read(archives.write(pages.limit(0), f"file:{scratch_dir}/none")).count() == 0


def _scalar_jump(key: int, shards: int) -> int:
    at, ahead = -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards_equal_the_scalar_jump(spark):
    keys = np.random.default_rng(7).integers(0, 2**64, 3000, dtype=np.uint64)
    for shards in (1, 2, 24, 1000):
        assert sharding.jump(keys, shards).tolist() == [_scalar_jump(int(k), shards) for k in keys]
    rows = [*enumerate(TEXTS), (None, "x"), (None, None)]
    got = sharding.assign(spark.createDataFrame(rows, "doc_id long, text string"), 24).collect()
    raw = [(i, (t or "").encode()) for i, t in rows]
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted((i or -1, len(t) + 8, zlib.crc32(t)) for i, t in raw)
    assert len({r["shard"] for r in got if r.doc_id is None}) == 1


def _plain_fingerprint(text: str | None) -> str:
    raw = (text or "").encode()
    counts = [0] * 256
    for start in range(len(raw)):
        window = [*raw[start : start + 5], 0, 0, 0, 0]
        for k, (a, b, c) in enumerate(fingerprints.TRIPLETS):
            h = (window[a] + 257 * k) * 0x9E3779B1 % 2**32
            h = (h ^ window[b]) * 0x85EBCA6B % 2**32
            h = (h ^ h >> 15 ^ window[c]) * 0xC2B2AE35 % 2**32
            counts[h >> 24] += 1
    bounds = [sorted(counts)[k] for k in (63, 127, 191)]
    quarters = [sum(n > b for b in bounds) for n in counts]
    packed = [64 * a + 16 * b + 4 * c + d for a, b, c, d in zip(*(quarters[k::4] for k in range(4)), strict=True)]
    return bytes([min(255, round(8 * np.log2(len(raw) + 1))), *packed]).hex()


def test_fingerprints_equal_plain_counting():
    assert [fingerprints.digest(t) for t in TEXTS] == [_plain_fingerprint(t) for t in TEXTS]


def test_every_layout_of_a_host_counts(spark):
    """Twelve layouts on one host, each on three pages; in one of the three, a long notice outweighs the article."""
    page = '<html><body><div class="{0}"><h1>Head</h1><p>{1}</p></div><div class="{2}"><p>{3}</p></div></body></html>'
    names = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta", "iota", "kappa", "lambda", "mu"]
    rows = []
    for k, name in enumerate(names):
        rows += [(3 * k + n, "http://x.example/", page.format(name, "word " * 50, f"{name}-hint", "short")) for n in range(2)]
        rows.append((3 * k + 2, "http://x.example/", page.format(name, "brief", f"{name}-hint", "a long hint " * 90)))
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[3 * k + 2] == "Head\nbrief" and got[3 * k] == got[3 * k + 1] == "Head\n" + " ".join(["word"] * 50) for k in range(12))
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_later_stages_take_odd_rows(spark):
    """NULL and empty texts, NULL sources, repeated rows and tables without rows pass the last three stages of the corpus."""
    rows = [(i, t, "en", None if i % 2 else "s", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 5]
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == docs.columns and all(n <= (4 if i == 4 else 2) for i, n in copies.items()) and {4, 5} <= {*copies}
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.where("start = 0").count() == len(rows) + 1
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), "").agg(F.count("*")).first()[0] == 0
