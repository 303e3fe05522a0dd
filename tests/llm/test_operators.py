"""Text operators on small rows built here, against brute force, exact round trips and held-out accuracy.

All texts, pages and labels are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import struct
import zipfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import archives, fingerprints, html_text, mixing, near_duplicates, packing, quality, sharding, toxicity, vector_search
from salesmart.llm.frames import labelled_sample

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _bucket int"
WORDS = ["river", "stone", "garden", "winter", "letter", "market", "silver", "candle", "forest", "window", "harbor", "morning"]


def _prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ly", "er"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs in every column but the id, empty and long texts, copies, a near-copy and a clashing extra column."""
    base = _prose(1, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    texts = [None, "", " \n\t", "one", "one", _prose(1, 200), _prose(1, 200).upper(), " ".join(near), _prose(2), _prose(3, 20_000)]
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_near_copies_equal_brute_force(spark, odd_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group(odd_docs).collect()}
    sets = {}
    for r in odd_docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates.without_copies(odd_docs).columns == odd_docs.columns
    assert near_duplicates.group(odd_docs.limit(0)).count() == 0


def test_training_documents_that_share_four_fifths_are_copies(spark):
    words = [f"w{i}" for i in range(54)]
    changed = [*words[:20], "other", *words[21:]]  # 45 of 55 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, _prose(1))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_mix_meets_its_targets(spark, odd_docs):
    rows = {r.doc_id: r for r in mixing.mix(odd_docs).collect()}
    assert len(rows) == odd_docs.count() and rows[0].size == 0
    assert all(r.taken <= 2 * r.size for r in rows.values())
    by_source = {r.source: rows[r.doc_id] for r in odd_docs.collect()}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * sum(r.source_size for r in by_source.values()))
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50 + 1).cast("int")).alias("text"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"))
    sums = mixing.mix(many).join(many.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 50 for r in sums)
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_every_token_is_packed_once(spark, odd_docs):
    rows = packing.pack(odd_docs.union(odd_docs.where("doc_id = 8"))).orderBy("sequence_id", "offset").collect()
    ends, totals = {}, {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        totals[r.doc_id] = totals.get(r.doc_id, 0) + r.length
    assert all(e <= packing.CAPACITY and e & (e - 1) == 0 for e in ends.values())
    assert totals == {r.doc_id: r.doc_tokens * (2 if r.doc_id == 8 else 1) for r in rows}
    assert totals[0] == totals[1] == 1
    assert packing.pack(odd_docs.limit(0)).count() == 0


def test_word_ids_join_to_those_of_the_whole_text():
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    words = packing.WordTokenizer(definition)
    texts = [_prose(4), "", "  two  spaces\n\tand\u00a0others ", "It's 2024: \u00c9t\u00e9, e\u0301t\u00e9... %%%.", "a\0b \0 c", "<|endoftext|> x<|endoftext|>y", None, _prose(4)]
    for text in texts:
        assert words.ids(text).tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_new_shards_take_rows_only_into_themselves(spark, odd_docs):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump(keys, 24), sharding.jump(keys, 25)
    assert set(before) == set(range(24)) and ((after == before) | (after == 24)).all()
    assert abs((after == 24).mean() - 1 / 25) < 0.01
    slots: dict[int, list[int]] = {}
    for r in sharding.assign(odd_docs, 3).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints_follow_the_text(spark):
    a, b = _prose(5, 300), _prose(6, 300)
    rows = spark.createDataFrame([(a, a[:-200] + b[:200], "0 1 2 % # " * 200), (None, "", a)], "a string, near string, far string")
    got = rows.select(*(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col(c))).alias(c) for c in ("a", "near", "far"))).collect()
    assert got[0].a == 1 and 1 > got[0].near > got[0].far >= 0
    assert got[1].near == 1


def test_scores_tell_held_out_documents_apart(spark):
    insults = ["grobbler", "grobblish", "grobbled", "grobbling"]
    rows = []
    for i in range(400):
        words = _prose(i, 40).split()
        if toxic := i % 4 == 0:
            words[5::12] = [random.Random(i).choice(insults)] * len(words[5::12])
        junk = i % 5 == 0
        rows.append((i, " ".join(w + ("@@@" if junk else "") for w in words), int(toxic), int(not junk)))
    table = spark.createDataFrame([*rows, (999, None, None, None)], "doc_id long, text string, toxic int, quality int")
    docs, labels = table.select("doc_id", "text"), table.drop("text")
    both = table.select("doc_id", "toxic", "quality", toxicity.fit(docs, labels).score(F.col("text")).alias("t"), quality.fit(docs, labels).score(F.col("text")).alias("q")).collect()
    known = [r for r in both if r.toxic is not None]
    assert np.mean([(r.t >= 0.3) == r.toxic for r in known]) > 0.95
    assert np.mean([(r.q >= 0.7) == r.quality for r in known]) > 0.95
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in both)
    assert toxicity.fit(docs, labels.limit(0)).score is not None


def test_a_word_is_judged_by_its_most_telling_beginning():
    joined, at, _ = toxicity.spelled(["grobbl"])
    gram, _ = toxicity.hashes(joined, at[:6])
    none = toxicity.Ratios(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    evidence = toxicity.Evidence(toxicity.Ratios(np.sort(gram), np.full(6, 1.5, np.float32)), none)
    evidence.learn(["grobbl" + "ishness" * 3, "river", "a", "grob"])
    assert [evidence.known[w] for w in ("grobbl" + "ishness" * 3, "river", "a", "grob")] == [1.5, 0, 0, 1.2]


def test_no_spelling_is_dropped_from_the_model(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(40_000)]
    table = spark.createDataFrame([(i, " ".join(words[i::400]), i % 2) for i in range(400)], "doc_id long, text string, toxic int")
    evidence = toxicity.fit(table.select("doc_id", "text"), table.drop("text")).evidence
    learned = [w for i in labelled_sample(table, "toxic", 400).toPandas()["doc_id"] for w in words[i::400]]
    grams = np.unique(toxicity.hashes(*toxicity.spelled(learned)[:2])[0])
    assert np.isfinite(evidence.grams.of(grams, np.nan)).all()


def test_host_consensus_finds_the_article(spark):
    page = '<html><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><div class="text p{}"><h1>Head</h1><p>A &amp; b\n c<p>{}</div><div class="comments"><p>Nice</div><footer>End</footer>'
    rows = [(i, "http://x.example/a", page.format(i, "word " * 50)) for i in range(5)]
    rows += [(5, "http://x.example/b", page.format(5, "d") + "<div class=promo2><p>" + "long notice " * 80 + "</div>"), (6, None, None), (7, "http://x.example/c", "")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head\nA & b c\n" + " ".join(["word"] * 50)
    assert (got[5], got[6], got[7]) == ("Head\nA & b c\nd", "", "")


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><article><h1>Head</h1><p>{}</p></article></body>',
        '<body><div class="content no-comments"><h1>Head</h1><p>{}</p></div></body>',
        '<body><article><h2 id="related-work">Head</h2><p>{}</p></article></body>',
        '<body><article><section id="search-methods"><h2>Head</h2><p>{}</p></section></article></body>',
    ],
)
def test_names_that_mention_boilerplate_do_not_drop_an_article(page):
    text = "word " * 50 + "end"
    blocks = html_text.Blocks(page.format(text).replace("</body>", '<div class="sidebar"><p>Aside</p></div></body>'))
    assert blocks.within(blocks.best()) == f"Head\n{text}"


@pytest.mark.parametrize(
    "page",
    [
        '<article><header><h1>Head</h1></header><p>Lead</p><div class="entry-content"><p>{0}</p><p>{0}</p></div></article>',
        '<div class="text"><h1>Head</h1><p>Lead</p><section><p>{0}</p></section><section><p>{0}</p></section></div>',
        '<div class="text"><h1>Head</h1><p>Lead</p><ul><li>{0}</li><li>{0}</li></ul></div>',
    ],
)
def test_text_beside_the_largest_container_is_kept(page):
    text = "word " * 50 + "end"
    blocks = html_text.Blocks(f"<body><nav><p>Menu</p></nav>{page.format(text)}<footer>End</footer></body>")
    assert blocks.within(blocks.best()) == f"Head\nLead\n{text}\n{text}"


def test_names_of_topics_and_unknown_elements_keep_their_text():
    long = "<p>" + "A long paragraph about pans and pots. " * 6 + "</p>"
    page = (
        f'<div class="post">{long}<p id="search-methods-2">Methods</p><ul><li id="related-work">Work</li></ul><div class="cookie-recipe"><p>Mix butter.</p></div>'
        f'<p>two <ruby>k<rt>v</rt></ruby> three <my-term>four</my-term></p>{long}<div class="related-stories"><a href="x">Another</a></div>'
        '<div class="user-comments"><p>Great!</p></div><p class="ad">Buy</p></div>'
    )
    blocks = html_text.Blocks(page)
    assert blocks.within(blocks.best()).split("\n")[1:-1] == ["Methods", "Work", "Mix butter.", "two kv three four"]


@pytest.mark.parametrize("share", [0.001, 0.999, 1.0, 1.5, 2.0])
def test_no_part_of_a_source_holds_most_of_its_documents(spark, share):
    """Whatever share of a source is due, its documents are ranked in many even parts."""
    sized = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(3).cast("long").alias("size"))
    targets = spark.createDataFrame([("s", 60_000, 60_000 * share)], "_source string, source_size long, target double")
    parts = mixing.ranked(sized, targets, 1).groupBy("bucket").count()
    assert parts.agg(F.max("count")).first()[0] < 100


def test_archives_give_back_every_page(spark, scratch_dir):
    body = "<p>" + "same " * 40
    pages = spark.createDataFrame([(3, "u", body), (1, None, body), (2, "u", "short"), (5, "u", "short"), (4, "ü v", None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in archives.read(archives.write(pages, f"file:{scratch_dir}/archives")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 6)}
    assert bytes(got[1].payload).decode() == body and got[3].payload_bytes == len(body) and got[4].payload_bytes == 0


def test_archives_of_other_writers_are_read(spark, scratch_dir):
    """Two WARC files with a CDXJ index; the records are made up for the test."""
    sha1 = base64.b32encode(hashlib.sha1(b"two").digest()).decode()
    http = b"HTTP/1.1 200 OK\r\n\r\ntwo"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:0>\r\nWARC-Target-URI: v\r\nWARC-Payload-Digest: sha1:{sha1}\r\nContent-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n"
    records = {"a.warc.gz": archives.warc_record(1, "u", b"one", None), "b.warc.gz": gzip.compress(head.encode() + http + b"\r\n\r\n")}
    with zipfile.ZipFile(f"{scratch_dir}/other.wacz", "w") as z:
        for name, record in records.items():
            z.writestr(f"archive/{name}", record)
        index = "".join(f'x 2024 {{"offset": "0", "length": "{len(record)}", "filename": "{name}"}}\n' for name, record in records.items())
        z.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
    got = archives.read(spark.createDataFrame([(f"file://{scratch_dir}/other.wacz",)], "archive string")).collect()
    assert {(r.page_id, r.url, bytes(r.payload)) for r in got} == {(1, "u", b"one"), (None, "v", b"two")}
    legend = b" CDX N b a m s k r M S V g\nx 2024 u text/html 200 d - - 7 5 a.warc.gz\n"
    assert list(archives.index_entries(legend)) == [("a.warc.gz", 5, 7)]


def test_zip64_directory_is_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("big", "w", force_zip64=True) as f:
            f.write(b"abc")
    raw = out.getvalue()
    end = raw.rfind(b"PK\x05\x06")
    length, start = struct.unpack_from("<II", raw, end + 12)
    far = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, length, start) + struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
    raw = raw[:end] + far + raw[end : end + 12] + b"\xff" * 8 + raw[end + 20 :]
    at, n = archives.stored_members(pa.PythonFile(io.BytesIO(raw), "r"))["big"]
    assert raw[at : at + n] == b"abc"


def test_neighbours_reach_recall_of_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(1500, 8)).round(2)
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2100, [0.0] * 8), (2200, [float("nan")] * 8)]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        found = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        assert len(found) == 10
        hits += len(set(found) & set(np.argsort(d, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(100, 110))


def test_every_cluster_is_reached_with_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 40)
    r = np.random.default_rng(5)
    x = np.repeat(r.normal(size=(20, 16)) * 100, 1200, 0) + r.normal(size=(24_000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found: dict[int, set[int]] = {}
    for row in vector_search.nearest(rows, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = [len(found[q] & set(np.argsort(((x - x[q]) ** 2).sum(1))[1:11].tolist())) for q in range(0, 24_000, 100)]
    assert np.mean(hits) >= 9 and min(hits) > 0


def test_members_of_a_small_remote_group_get_all_their_neighbours(spark):
    r = np.random.default_rng(6)
    x = np.r_[r.normal(size=(1500, 8)), r.normal(size=(5, 8)) * 0.01 + 1000, np.full((4, 8), -1000.0)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(rows, (F.col("vec_id") % 100 == 0) | (F.col("vec_id") >= 1500)).groupBy("query_id").count().collect()
    assert {row["query_id"]: row["count"] for row in got} == dict.fromkeys([*range(0, 1500, 100), *range(1500, 1509)], 10)
