"""Each operator applied to a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import archives, html_text, licenses, mixing, near_duplicates, packing, quality, sharding, toxicity, vector_search
from salesmart.llm.frames import held_out
from salesmart.sources.tables import new_run_dir

TOXIC_FROM = 0.3
GOOD_FROM = 0.7
SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, for dropping abusive text before training."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, for dropping junk text before training."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix of all sources takes from each document."""
    return mixing.mix(table(spark, data_dir, "documents")).drop("copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return packing.pack(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there, for writing shards that can be added to later."""
    placed = sharding.assign(table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-copies and whether it is the one to keep."""
    return near_duplicates.group(table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every landed web page."""
    return html_text.extract(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed web page and return the catalogue of records as read back from the archives."""
    written = archives.write(table(spark, data_dir, "pages"), new_run_dir(spark, "archives"))
    return archives.read(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses and rights notices that every document states, for leaving out what may not be trained on."""
    found = licenses.scan(table(spark, data_dir, "documents").select("doc_id", "text"))
    base, detections = F.col("base"), F.col("detections")
    first, last = (reduce(F.transform(base, lambda d: d["first"])) for reduce in (F.array_min, F.array_max))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), first.cast("long").alias("first_word"), last.cast("long").alias("last_word"),
        licenses.labels(base).alias("base_labels"), licenses.labels(base, detections).alias("labels"), licenses.certainty(detections).alias("score"),
    )
