"""Hard negatives against brute force on vectors made here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbour_after_neighbour(dimensions, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    place = hard_negatives.hilbert(grid, bits)
    assert sorted(place) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def _plain(rows, window=(50, 95)):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, a) in usable.items():
        if anchor % 3:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(-s, i) for s, i, other in scored if other != label and window[0] * -positive <= 100 * -s <= window[1] * -positive][:3]
            found += [(anchor, p, rank, i, -positive, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(found)


def test_equals_brute_force_with_odd_and_repeated_vectors(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(hard_negatives, "ROW_GROUP_BYTES", 2048)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 16)
    r = np.random.default_rng(5)
    rows = [(i, [float(x) for x in r.normal(size=6) * 0.3 + (i % 4 == np.arange(6))], int(r.integers(3))) for i in range(400)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(400, 700)]  # one very common vector
    rows += [(900, None, 1), (903, [math.nan] * 6, 1), (906, [None] * 6, 1), (909, [1.0] * 6, None), (912, [1.0], 1), (915, [], 1), (918, [0.0] * 6, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("curve", F.lit("extra"))
    got = hard_negatives.mine(frame, F.col("vec_id") % 3 == 0, f"{scratch_dir}/candidates")
    assert sorted(map(tuple, got.collect())) == _plain(rows)
    again = hard_negatives.mine(frame.union(frame), F.col("vec_id") % 3 == 0, f"{scratch_dir}/repeated")
    assert again.count() == got.count()
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 3 == 0, f"{scratch_dir}/none").count() == 0
