"""Fixed-size fingerprints of texts that differ little where the texts differ little.

A text's byte triplets, taken over a sliding window of five bytes, are hashed
into 256 buckets.  The fingerprint holds, for each bucket, the quarter its count
falls in among all buckets, and the text's length on a logarithmic scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
#: Offsets of the triplets within the window.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
LENGTH_STEPS = 16
#: The largest difference: each bucket three quarters apart, and the length scale's whole range.
_LENGTH_WEIGHT = 0.5


def digest(text: str | None) -> str:
    """Hexadecimal fingerprint of the whole text; NULL counts as empty."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    spread = np.r_[raw, np.zeros(4, np.uint8)].astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for k, (a, b, c) in enumerate(TRIPLETS):
        n = len(raw)
        h = (spread[a : a + n] + np.uint32(257 * k)) * np.uint32(0x9E3779B1)
        h = (h ^ spread[b : b + n]) * np.uint32(0x85EBCA6B)
        h = (h ^ (h >> np.uint32(15)) ^ spread[c : c + n]) * np.uint32(0xC2B2AE35)
        counts += np.bincount(h >> np.uint32(24), minlength=BUCKETS)
    bounds = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > bounds).sum(1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(np.log2(len(raw) + 1) * LENGTH_STEPS / 2))
    return f"{length:02x}" + (quarters * np.array([64, 16, 4, 1], np.uint8)).sum(1, dtype=np.uint8).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``; equal texts have equal ones, and NULL has that of the empty text."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([digest(t) for t in texts], dtype=object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal)."""

    @F.pandas_udf("double")
    def between(left: pd.Series, right: pd.Series) -> pd.Series:
        if left.empty:
            return pd.Series([], dtype=float)
        x, y = (np.array([np.frombuffer(bytes.fromhex(v), np.uint8) for v in s]) for s in (left, right))
        apart = np.zeros(len(x))
        for shift in (0, 2, 4, 6):
            apart += np.abs((x[:, 1:] >> shift & 3).astype(int) - (y[:, 1:] >> shift & 3)).sum(1)
        lengths = np.minimum(np.abs(x[:, 0].astype(int) - y[:, 0]) / 128, 1)
        return pd.Series((1 - apart / (3 * BUCKETS)) * (1 - _LENGTH_WEIGHT * lengths))

    return between(a, b)
