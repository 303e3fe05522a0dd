"""The models behind the text scores against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import quality, toxicity


def _plain_ratio(counts: dict[str, tuple[int, ...]], gram: str) -> float:
    """The log-likelihood ratio of ``gram`` by interpolated Kneser-Ney, straight from the definition."""

    def backoff(suffix: str) -> float:
        n = len(suffix)
        if not n:
            return 1 / toxicity.LETTERS
        lefts: dict[str, set[str]] = {}
        for g in counts:
            lefts.setdefault(g[-n:], set()).add(g[-n - 1])
        same = {s: len(x) for s, x in lefts.items() if s[:-1] == suffix[:-1]}
        return (max(same[suffix] - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(same) * backoff(suffix[1:])) / sum(same.values())

    def likelihood(kind: int) -> float:
        of = {g: c[kind] + c[kind + 2] for g, c in counts.items() if g[:-1] == gram[:-1] and c[kind] + c[kind + 2]}
        total = sum(of.values())
        if not total:
            return backoff(gram[1:])
        return max(of.get(gram, 0) - toxicity.DISCOUNT, 0) / total + toxicity.DISCOUNT * len(of) / total * backoff(gram[1:])

    return math.log(likelihood(0) / likelihood(1))


def test_ratios_equal_plain_kneser_ney(spark):
    r = random.Random(4)
    grams = {"".join(r.choices("ab", k=toxicity.ORDER - 1)) + r.choice("abc") for _ in range(150)}
    counts = {g: tuple(r.choice([0, 0, 1, 3]) for _ in range(4)) for g in sorted(grams)}
    rows = spark.createDataFrame([(g, *c) for g, c in counts.items()], "gram string, t0 long, o0 long, t1 long, o1 long")
    got = {row["gram"]: row["both"] for row in toxicity._ratios(rows)[0].collect()}
    assert got.keys() == {g for g, c in counts.items() if sum(c)}
    assert got == pytest.approx({g: _plain_ratio(counts, g) for g in got}, abs=1e-5)


def test_forms_are_held_without_an_object_for_each_number(spark):
    x = np.random.default_rng(3).normal(size=(2000, quality.FORMS)).astype(np.float32)
    forms = spark.createDataFrame([(v.tolist(),) for v in x], "x array<float>").coalesce(1).cache()
    assert quality.held(forms.limit(0)).shape == (0, quality.FORMS)
    tracemalloc.start()
    try:
        got = quality.held(forms)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(np.sort(got, axis=0), np.sort(x.astype(float), axis=0))
    assert most < 3 * got.nbytes


def test_risk_over_all_texts_and_its_gradient_equal_plain_sums(spark):
    r = np.random.default_rng(2)
    x, w = r.normal(size=(300, quality.FORMS)).astype(np.float32), r.normal(size=quality.FORMS + 1) / 10
    forms = spark.createDataFrame([(v.tolist(),) for v in x], "x array<float>").repartition(7)
    got = quality.summed(forms, lambda block: quality.called_bad(block, w))

    def loss(w: np.ndarray) -> float:
        return sum(math.log1p(math.exp(float(v @ w[:-1] + w[-1]))) for v in x.astype(float))

    assert got[0] == pytest.approx(loss(w))
    for k in (0, 5, quality.FORMS):
        step = np.zeros_like(w)
        step[k] = 1e-5
        assert got[1 + k] == pytest.approx((loss(w + step) - loss(w - step)) / 2e-5, abs=1e-3)


def test_texts_outside_the_block_in_memory_count(spark):
    """The block holds one kind of bad text only; the other kind is told apart through the sums over all texts."""
    r = np.random.default_rng(3)
    good = r.normal(size=(200, quality.FORMS)) * 0.1
    seen, unseen = good.copy(), good.copy()
    seen[:, 0] += 2
    unseen[:, 1] += 2
    everything = np.r_[good, seen, unseen]
    model = quality.QualityModel(np.zeros(quality.FORMS), np.ones(quality.FORMS), np.zeros(quality.FORMS), 0.0)
    for _ in range(quality.ROUNDS):
        whole = quality.called_bad(everything, np.r_[model.weights, model.bias]) / len(everything)
        model = quality.lower_risk(model, good, np.r_[good, seen], whole, 1 / 3)
    assert model.probability(good).mean() > 0.8 > 0.3 > model.probability(unseen).mean()


def test_filtering_stages_keep_clean_rows_whole(spark, tmp_path):
    """NULL and empty texts, repeated rows and a table without rows pass through both filters of the corpus."""
    clean = "The river runs past the old market, where boats wait for the morning."
    docs = [(i, f"{clean} Day {i}.", None, "s") for i in range(60)] + [(100, None, "en", None), (101, "", "en", "s"), (3, f"{clean} Day 3.", None, "s")]
    docs += [(i, "@@ ## || " * 30, "en", "s") for i in range(200, 240)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labels = table.select("doc_id", F.lit(0).alias("toxic"), (F.col("doc_id") < 100).cast("int").alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, table, str(tmp_path))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(d[0] for d in docs)
    good = [r.doc_id for r in corpus_pipeline.keep_good(spark, table, str(tmp_path)).collect()]
    assert {*range(60)} <= {*good} and good.count(3) == 2 and not {*good} & {*range(200, 240)}
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_good):
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0
