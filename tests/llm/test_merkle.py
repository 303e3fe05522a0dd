"""The dataset's Merkle tree against one folded level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle


def _fold(level):
    """The root over ``level`` and each leaf's siblings from the bottom up."""
    proofs, nodes = [[] for _ in level], [(d, [k]) for k, d in enumerate(level)]
    while len(nodes) > 1:
        pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for k, (_, leaves) in enumerate(pair):
                for leaf in leaves:
                    proofs[leaf] += [d for j, (d, _) in enumerate(pair) if j != k]
        nodes = [(sha256("".join(d for d, _ in pair).encode()).hexdigest(), [n for _, leaves in pair for n in leaves]) for pair in pairs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("levels", [2, 12])  # small blocks make trees of many tiers
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    groups = {None: 1, "": 2, "b": 77, "é": 5, "a": 16}
    rows = [(g, None if k == 3 else k - k % 2 * (g == "b"), f"{g}{k}", k % 5 == 1) for g, n in groups.items() for k in range(n)]
    frame = spark.createDataFrame(rows, "group string, order long, value string, changed boolean")
    frame = frame.select("group", "order", merkle.leaf_digest(F.col("value")).alias("digest"), merkle.leaf_digest(F.when(~F.col("changed"), F.col("value"))).alias("claimed"))
    got = sorted(((r.group, r.order, r.digest, r.subroot, r.root, r.proof, r.verified) for r in merkle.audit(frame).collect()), key=repr)

    changed = {r.digest for r in frame.collect() if r.digest != r.claimed}
    trees = {g: sorted((-1 if r.order is None else r.order, r.digest) for r in frame.collect() if r.group == g) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    folded = {g: _fold([d for _, d in leaves]) for g, leaves in trees.items()}
    root, above = _fold([subroot for subroot, _ in folded.values()])
    want = [
        (g, None if order < 0 else order, d, folded[g][0], root, "".join(folded[g][1][k] + above[n]), d not in changed)
        for n, (g, leaves) in enumerate(trees.items()) for k, (order, d) in enumerate(leaves)
    ]
    assert got == sorted(want, key=repr)


def test_an_empty_dataset_has_no_proofs(spark):
    assert merkle.audit(spark.createDataFrame([], "group string, order long, digest string, claimed string")).count() == 0


def test_missing_nodes_are_the_fewest_that_prove_some_leaves():
    assert merkle.missing_nodes(range(8), 8) == []
    assert merkle.missing_nodes([0, 1, 5], 7) == [(0, 4), (1, 1), (1, 3)]
    assert merkle.missing_nodes([6], 7) == [(1, 2), (2, 0)]


def test_leaf_digests_tell_null_from_text(spark):
    row = spark.range(1).select(merkle.leaf_digest(F.lit(12), F.lit(None).cast("string"), F.lit("é")).alias("d")).first()
    assert row.d == sha256("2:12-2:é".encode()).hexdigest()
