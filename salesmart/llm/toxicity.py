"""Toxicity scores from two Kneser-Ney language models, one per class.

Insults are rare and get respelled and extended, so whole-word lists miss most
of them.  Both models therefore spell words: they predict each letter from the
ORDER - 1 before it.  Their counts of ORDER letters are per class; below that,
both back off to the same continuation counts, taken over every document, so a
spelling that either class has hardly seen counts equally for both.

A word's evidence is the difference of its two log-likelihoods divided by its
length, taken at the beginning of the word where it is largest, as an insult
stays one under any ending.  A document's score is a logistic function of how
strong its words' evidence is, on average and at its strongest, fitted on
documents whose words were scored by models that had not counted them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import labelled_sample, stored

ORDER = 8
#: The shortest beginning of a longer word that may speak for it.
LEAST_LETTERS = 5
DISCOUNT = 0.75
LETTERS = 500
START, END = "\x02", "\x03"
VOCABULARY_PER_FLUSH = 300_000
#: Words whose n-grams are worked out together.
WORDS_AT_ONCE = 30_000
FEATURES = 6
#: A word counts as suspicious when toxic documents make each of its letters e^0.5 times as likely.
SUSPICIOUS = 0.5

_WORD = re.compile(r"\w+")
_PARTS = ("first", "second", "both")


def spelled(words: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The words end to end with their borders, where each n-gram starts, and each word's number of n-grams."""
    joined = "".join([f"{START * (ORDER - 1)}{w}{END}" for w in words])
    grams = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(grams + ORDER - 1)
    at = np.arange(grams.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), grams)
    assert not len(words) or ends[-1] == len(joined)
    return joined, at, grams


def hashes(joined: str, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the n-grams that start at ``at``, and of their contexts (all but the last letter)."""
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    state = np.zeros(len(at), np.uint64)
    context = state
    for k in range(ORDER):
        context = state
        state = (state ^ points[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state, context


@dataclass
class Ratios:
    """Log-likelihood ratios by 64-bit hash, in the order of the hashes; as many as there are."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, h: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        """The ratio of each hash, or ``otherwise`` where there is none."""
        if not len(self.keys):
            return np.broadcast_to(otherwise, h.shape)
        at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
        return np.where(self.keys[at] == h, self.values[at], otherwise)


@dataclass
class Evidence:
    """What is known of every n-gram and every context, and the evidence of the words worked out so far."""

    grams: Ratios
    contexts: Ratios
    known: dict[str, float] = field(default_factory=dict)

    def learn(self, words: list[str]) -> None:
        """Work out the evidence of ``words`` together and remember it."""
        if not words:
            return
        joined, at, n = spelled(words)
        gram, context = hashes(joined, at)
        gram, first, of = np.unique(gram, return_index=True, return_inverse=True)  # sorted keys are found much faster
        value = self.grams.of(gram, self.contexts.of(context[first], 0.0)).astype(float)[of]
        starts = np.cumsum(n) - n
        letters = np.arange(len(value)) - np.repeat(starts, n) + 1
        total = np.cumsum(value)
        means = (total - np.repeat(total[starts] - value[starts], n)) / letters
        may_speak = (letters >= LEAST_LETTERS) | (letters == np.repeat(n, n))
        # Rounded, as the running total depends on which words are learned together.
        best = np.maximum.reduceat(np.where(may_speak, means, -np.inf), starts).round(9)
        self.known.update(zip(words, best.tolist(), strict=True))

    def features(self, texts: pd.Series) -> np.ndarray:
        """A row of FEATURES numbers for each text; zeros for a text without words."""
        out = np.zeros((len(texts), FEATURES))
        at, words, new = 0, [], {}
        for i, text in enumerate(texts):
            words.append(set(_WORD.findall(text.lower())) if text else set())
            new.update(dict.fromkeys([w for w in words[-1] if w not in self.known]))
            if len(new) > WORDS_AT_ONCE or i + 1 == len(texts):
                self.learn(list(new))
                out[at : i + 1] = self._described(words)
                at, words, new = i + 1, [], {}
                if len(self.known) > VOCABULARY_PER_FLUSH:
                    self.known.clear()
        return out

    def _described(self, words: list[set[str]]) -> np.ndarray:
        """The features of texts with these words, all of them known."""
        out = np.zeros((len(words), FEATURES))
        n = np.fromiter(map(len, words), np.int64, len(words))
        some = np.flatnonzero(n)
        if not len(some):
            return out
        n = n[some]
        value = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), float, n.sum())
        starts = np.cumsum(n) - n
        value = value[np.lexsort((-value, np.repeat(some, n)))]  # the strongest evidence of each text first
        top = np.zeros((len(some), 8))
        for k in range(8):
            top[n > k, k] = value[starts[n > k] + k]
        suspicious = np.add.reduceat((value > SUSPICIOUS).astype(float), starts)
        out[some] = np.c_[np.add.reduceat(value, starts) / n, top[:, 0], top[:, :3].sum(1) / 3, top.sum(1) / 8, np.log1p(suspicious), np.log1p(n)]
        return out


@dataclass
class ToxicityModel:
    """Evidence tables and the logistic function over the features."""

    evidence: Evidence
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that ``text`` is toxic; NULL text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(probability(model.evidence.features(texts), model.weights))

        return toxicity(text)


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and a last intercept of a ridge-penalised logistic regression, by Newton's method."""
    if not len(y):
        return np.zeros(x.shape[1] + 1)
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - mean) / scale, np.ones(len(x))]
    penalty = np.diag([ridge] * x.shape[1] + [1e-3])
    w = np.zeros(z.shape[1])
    for _ in range(25):
        p = probability(z[:, :-1], w)
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (p - y) + penalty @ w)
    return np.r_[w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum()]


def count_spellings(batches):
    """Per batch of documents: each n-gram with the documents' words it occurs in, by class and half of the sample."""
    seen: dict[str, None] = {}
    classes = [Counter() for _ in range(4)]

    def flush() -> Iterator[pa.RecordBatch]:
        words = sorted(seen)  # words that begin alike share n-grams
        for k in range(0, len(words), WORDS_AT_ONCE):
            some = words[k : k + WORDS_AT_ONCE]
            joined, at, n = spelled(some)
            gram, _ = hashes(joined, at)
            _, first, of = np.unique(gram, return_index=True, return_inverse=True)
            columns = [np.bincount(of, np.repeat([float(c[w]) for w in some], n), len(first)).astype(np.int64) for c in classes]
            yield pa.RecordBatch.from_arrays(
                [pa.array([joined[i : i + ORDER] for i in at[first]]), *map(pa.array, columns)], ["gram", "t0", "o0", "t1", "o1"]
            )
        seen.clear()
        for c in classes:
            c.clear()

    for batch in batches:
        for text, label, half in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = set(_WORD.findall(text.lower()))
            seen.update(dict.fromkeys(words))
            if label is not None:
                classes[2 * half + (not label)].update(words)
            if len(seen) > VOCABULARY_PER_FLUSH:
                yield from flush()
    if seen:
        yield from flush()


def shared_backoff(grams: DataFrame) -> DataFrame:
    """(suffix, backoff): the probability of a letter after ORDER - 2 others by interpolated continuation counts.

    All ``grams`` count, but only suffixes of ``wanted`` ones are returned.
    """
    counts, longer = {}, grams.select(F.col("gram").alias("suffix"), "wanted")
    for n in range(ORDER - 1, 0, -1):  # each suffix is one letter longer on the left in as many ways as it has lefts
        shorter = longer.groupBy(F.substring("suffix", 2, n).alias("suffix"))
        # Two steps read every length's counts, so they are stored rather than worked out twice.
        longer = counts[n] = stored(shorter.agg(F.count("*").alias("lefts"), F.max("wanted").alias("wanted")), "suffixes")
    level = None
    for n in range(1, ORDER):
        same_context = Window.partitionBy(F.substring("suffix", 1, n - 1))
        counted = counts[n].withColumns({"total": F.sum("lefts").over(same_context), "kinds": F.count("*").over(same_context)}).where("wanted")
        if level is None:
            counted = counted.withColumn("lower", F.lit(1.0 / LETTERS))
        else:
            lower = level.select(F.col("suffix").alias("rest"), F.col("backoff").alias("lower"))
            counted = counted.join(lower, F.substring("suffix", 2, n - 1) == F.col("rest"))
        p = (F.greatest(F.col("lefts") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")
        level = counted.select("suffix", p.cast("float").alias("backoff"))
    return level


def _ratios(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios by n-gram and by context, for the models of each half of the sample and of both."""
    # Half A's model scores half B's documents, so a gram is wanted wherever either class has counted it.
    grams = grams.withColumn("wanted", F.col("t0") + F.col("o0") + F.col("t1") + F.col("o1") > 0)
    backoff = shared_backoff(grams)
    for c in "to":
        grams = grams.withColumn(f"{c}2", F.col(f"{c}0") + F.col(f"{c}1"))
    kinds = [f"{c}{k}" for k in range(3) for c in "to"]
    sums = [F.sum(c).alias(f"{c}_sum") for c in kinds]
    types = [F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_types") for c in kinds]
    grams = grams.where("wanted").drop("wanted").withColumn("context", F.substring("gram", 1, ORDER - 1))
    contexts = grams.groupBy("context").agg(*sums, *types)

    def left(c: str) -> Column:
        return F.when(F.col(f"{c}_sum") > 0, DISCOUNT * F.col(f"{c}_types") / F.col(f"{c}_sum")).otherwise(1.0)

    def likelihood(c: str) -> Column:
        own = F.when(F.col(f"{c}_sum") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_sum")).otherwise(0.0)
        return own + left(c) * F.col("backoff")

    # The contexts' many columns come last, so that no shuffle carries them along.
    full = grams.withColumn("suffix", F.substring("gram", 2, ORDER - 1)).join(backoff, "suffix").drop("suffix").join(contexts, "context")
    return (
        full.select("gram", *(F.log(likelihood(f"t{k}") / likelihood(f"o{k}")).alias(_PARTS[k]) for k in range(3))),
        contexts.select(
            F.concat("context", F.lit(END)).alias("gram"),
            *(F.log(left(f"t{k}") / left(f"o{k}")).alias(_PARTS[k]) for k in range(3)),
        ),
    )


def _gathered(ratios: DataFrame, of_context: bool) -> dict[str, Ratios]:
    """All of ``ratios`` by hash, for each part of the sample.  They grow with the spellings in labelled documents."""

    @F.pandas_udf("long")
    def key(grams: pd.Series) -> pd.Series:
        return pd.Series(hashes("".join(grams), np.arange(len(grams)) * ORDER)[of_context].view(np.int64))

    rows = ratios.select(key("gram").alias("key"), *(F.col(p).cast("float") for p in _PARTS)).toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    return {p: Ratios(keys, rows[p].to_numpy()[order]) for p in _PARTS}


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 1_000_000, max_calibration: int = 20_000) -> ToxicityModel:
    """Learn to tell toxic documents from others.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Backoff counts
    cover every document; class counts cover a sample of at most about
    ``max_labelled`` labelled ones, and the logistic function is fitted on at
    most about ``max_calibration``.  NULL texts are skipped.  Without any
    labelled document every score is 0.5.
    """
    sample = labelled_sample(labels, "toxic", max_labelled).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    grams = stored(
        texts.join(F.broadcast(sample), "doc_id", "left").select("text", "label", "half")
        .mapInArrow(count_spellings, "gram string, t0 long, o0 long, t1 long, o1 long")
        .groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("t0", "o0", "t1", "o1"))),
        "spellings",
    )
    by_gram, by_context = _ratios(grams)
    grams_of, contexts_of = _gathered(by_gram, False), _gathered(by_context, True)
    first, second, both = (Evidence(grams_of[p], contexts_of[p]) for p in _PARTS)

    @F.pandas_udf("array<double>")
    def unseen(texts: pd.Series, half: pd.Series) -> pd.Series:
        from_first, from_second = first.features(texts), second.features(texts)
        return pd.Series(list(np.where((half == 1).to_numpy()[:, None], from_first, from_second)))

    fraction = min(1.0, max_calibration / max(1, sample.count()))
    some = sample.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_003)) < int(fraction * 1_000_003))
    rows = texts.join(F.broadcast(some), "doc_id").select(unseen("text", "half").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, FEATURES)
    return ToxicityModel(both, logistic(x, rows["label"].to_numpy(float)))
