"""Spread documents over numbered shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no
ring or table to keep.  When shards are appended, only the share of keys that
the new shards need moves, and only into them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import numbered
from salesmart.sources.tables import checkpointed

NUMBERING_BUCKETS = 1024


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard from 0 to ``shards`` - 1 of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(float) + 1
        ahead[moving] = np.minimum((shard[moving] + 1) * (2.0**31 / draw), shards).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, whose text form is hashed; all NULL keys share one shard."""

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return of(F.xxhash64(key.cast("string")))


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard, its place there, and its shard once one more is appended.

    Returns doc_id, size (UTF-8 bytes plus 8 for the id), text_crc32, shard,
    slot (gapless from 0 within the shard) and grown_shard.  NULL texts count
    as empty.  Rows that repeat a key share its shard and get slots of their own.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = checkpointed(docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"),
    ))
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(NUMBERING_BUCKETS))
    return numbered(placed, "shard", bucket, [F.col("doc_id"), F.col("text_crc32")], "slot")
