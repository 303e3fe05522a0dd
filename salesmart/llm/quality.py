"""Quality scores learned from trusted good texts and unlabelled web text.

Good texts are easy to vouch for, bad ones come in endless kinds.  The
classifier therefore sees only trusted positives and unlabelled texts, and
minimises the non-negative unbiased risk: the loss of calling unlabelled
texts bad, less what the good texts among them account for, never below zero.
How many unlabelled texts are good (the class prior) comes from the share of
good ones among the labelled.

Every unlabelled text counts.  The risk is lowered on some of them, corrected
by what the gradient over all of them differs by, and that is measured again
after each round.

The features describe form, not topic: which kinds of characters follow each
other, how long words and lines are, and how often words and lines repeat.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import labelled_sample, stored

#: Kinds of bytes: each listed group is one kind, in this order; bytes above 127 (accented letters) count as lower case.
_KINDS = ("", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()-", "|", "/\\@_=+", "<>{}[]", "#$%&*~^`")
_KIND_OF = np.ones(256, np.uint8)
_KIND_OF[:32] = 0
for _kind, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes.encode())] = _kind
FORMS = len(_KINDS) ** 2 + 9
#: How often the gradient over all texts is measured.
ROUNDS = 3


def form(texts: pd.Series) -> np.ndarray:
    """FORMS numbers describing the form of each whole text; NULL counts as empty."""
    out = np.zeros((len(texts), FORMS), np.float32)
    k = len(_KINDS)
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        kinds = _KIND_OF[np.frombuffer(raw, np.uint8)].astype(np.int64)
        pairs = np.bincount(kinds[:-1] * k + kinds[1:], minlength=k * k) if len(kinds) > 1 else np.zeros(k * k)
        out[i, : k * k] = np.sqrt(pairs / max(1, len(kinds) - 1))
        words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
        n, distinct = max(1, len(words)), len(set(words))
        repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
        out[i, k * k :] = (
            np.log1p(len(raw)), np.log1p(len(words)), len(raw) / n / 10, distinct / n, distinct / n**0.7, repeats / n,
            len(set(lines)) / max(1, len(lines)), np.log1p(len(words) / max(1, len(lines))), not words,
        )
    return out


@dataclass
class QualityModel:
    """A linear score over standardised form features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.standard(x) @ self.weights + self.bias, -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that ``text`` is good; NULL text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series(model.probability(form(texts)).astype(float))

        return quality(text)


def called_bad(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Summed over the rows of ``x``: the logistic loss of calling them bad, then its gradient by the weights ``w`` and their last, the bias."""
    z = x @ w[:-1] + w[-1]
    s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return np.r_[np.logaddexp(0, z).sum(), x.T @ s, s.sum()]


def lower_risk(
    model: QualityModel, good: np.ndarray, unlabelled: np.ndarray, whole: np.ndarray, prior: float, steps: int = 500, rate: float = 0.02, ridge: float = 1e-3
) -> QualityModel:
    """``model`` after ``steps`` down the non-negative positive-unlabelled risk under logistic loss.

    ``whole`` is the mean of ``called_bad`` over all unlabelled texts at
    ``model``; what those given differ by is added to their risk throughout.
    While the estimated risk on bad texts is below zero, which only happens by
    overfitting, steps climb it back instead of lowering the total.
    """
    p, u = model.standard(good), model.standard(unlabelled)
    start = w = np.r_[model.weights, model.bias]
    missed = whole - called_bad(u, w) / len(u)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        on_good, on_all = called_bad(p, w) / len(p), called_bad(u, w) / len(u) + missed
        bad_risk = on_all[0] + missed[1:] @ (w - start) - prior * on_good[0]
        if bad_risk >= 0:
            # The loss of calling good texts bad and that of calling them good differ by their score alone.
            g = on_all[1:] - prior * np.r_[p.mean(0), 1.0]
        else:
            g = prior * on_good[1:] - on_all[1:]
        g[:-1] += ridge * w[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w = w - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return replace(model, weights=w[:-1], bias=float(w[-1]))


def summed(forms: DataFrame, numbers: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``forms`` (column x) of the numbers that ``numbers`` sums over a block of them."""

    def partial(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + numbers(batch.column(0).flatten().to_numpy().reshape(-1, FORMS).astype(float))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    rows = forms.select("x").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("at")["value"].to_numpy()


def held(forms: DataFrame) -> np.ndarray:
    """All ``forms`` (column x) as one block, without an object for each number on the way."""
    return forms.select("x").toArrow()["x"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, FORMS)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 1_000_000, max_good: int = 20_000, block: int = 20_000) -> QualityModel:
    """Learn what good text looks like.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality.  The class
    prior comes from at most about ``max_labelled`` labelled rows, and at most
    about ``max_good`` of the good ones are trusted examples.  All texts serve
    as unlabelled ones; about ``block`` of them, chosen by a hash of their ids,
    are held in memory between the rounds over all.  Without good labelled
    texts every score is 0.5.
    """
    unknown = QualityModel(np.zeros(FORMS), np.ones(FORMS), np.zeros(FORMS), 0.0)
    sample = labelled_sample(labels, "quality", max_labelled)
    counts = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, labelled = counts.get(1, 0), sum(counts.values())
    if not good:
        return unknown
    prior = min(max(good / labelled, 0.01), 0.99)

    @F.pandas_udf("array<float>")
    def form_of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(form(texts)))

    def chosen(most: int, n: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_003)) < int(min(1.0, most / max(1, n)) * 1_000_003)

    trusted = sample.where((F.col("label") == 1) & chosen(max_good, good)).select("doc_id", F.lit(True).alias("trusted"))
    forms = stored(docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left").select("doc_id", "trusted", form_of("text").alias("x")), "forms")
    n = forms.count()
    p, u = (held(x) for x in (forms.where("trusted"), forms.where(chosen(block, n))))
    if not len(p) or not len(u):
        return unknown
    mean, square = summed(forms, lambda x: np.r_[x.sum(0), (x * x).sum(0)]).reshape(2, -1) / n
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3, np.zeros(FORMS), float(np.log(prior / (1 - prior))))
    for _ in range(ROUNDS):
        whole = summed(forms, lambda x, m=model: called_bad(m.standard(x), np.r_[m.weights, m.bias])) / n
        model = lower_risk(model, p, u, whole, prior)
    return model
