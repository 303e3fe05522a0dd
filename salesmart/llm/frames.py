"""Small DataFrame helpers that several of the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import new_run_dir

HELD_OUT_REMAINDER = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> DataFrame:
    """At most about ``most`` labelled rows as (doc_id, label), the same ones on every run.

    Rows without an id or a label, and held-out rows, are left out.  A row is
    kept when a hash of its id falls under the share that fits, so the sample
    has a known size and may be broadcast to wherever the texts are.
    """
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & ~held_out(doc_id))
    usable = usable.groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared folder and read back: as durable as a checkpoint and, in columns, much smaller."""
    folder = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def numbered(rows: DataFrame, group: str, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``: a gapless number from 0 within each ``group``.

    ``bucket`` cuts a group into parts that are numbered apart, each from the
    count of the parts before it, so no group has to fit into one task.
    """
    rows = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        rows.withColumn("_within", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_part")))
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_bucket", "_group", "_part", "_start", "_within")
    )
