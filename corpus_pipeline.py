"""Turn landed documents into packed training sequences, one stage after the other.

Every stage takes (spark, docs, data_dir) and works on all documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import mixing, near_duplicates, packing, quality, toxicity
from salesmart.llm.queries import GOOD_FROM, TOXIC_FROM, table
from salesmart.sources.tables import new_run_dir

#: Documents that share this much of their shingles are near-copies.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below TOXIC_FROM."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least GOOD_FROM."""
    model = quality.fit(docs, table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.without_copies(docs, NEAR_COPY_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the copies that the source weights ask for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents.  Each stage's result is stored, so a lost executor repeats little."""
    docs = table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
