"""Mix sources to target weights by whole copies and Pareto order sampling.

Each source is due a number of words.  Every document first gets the whole
copies that its source's share makes certain.  What is left of the target is
filled by a sample: each document draws random odds, which are divided by the
odds it is due to be included with, and those with the smallest quotients are
taken until the target is met.  Documents longer than what is left are due
less, as one of them alone would overshoot.

Draws are hashes of the document ids, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words of ``text`` as runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: int) -> DataFrame:
    """(source, source_size, target): words each source is due.

    Sources in code-point order, NULL last, take ``weights`` in turn.  Together
    they are due ``total_share`` of all words; none is due more than
    ``most_copies`` times its own, and what it cannot take the others share by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.get(turns, rank % len(weights)))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    # Sources in the order in which they reach their limit as the level rises; the level is words per unit of weight.
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    levels = sources.withColumn("most", F.col("source_size") * float(most_copies)).withColumn("level", level)
    common = F.max(F.when(F.col("level") < F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    target = F.coalesce(F.least(F.col("most"), common * F.col("weight")), F.col("most"))
    return levels.select("source", "source_size", target.alias("target"))


def ranked(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Sized documents in the order in which their source's sample takes them.

    Adds ``certain`` (whole copies), ``rest`` (words left for the sample), ``rank``
    (least first) and ``bucket``, which cuts a source's ranks into even parts.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = F.col("target") - F.col("certain") * F.col("source_size")

    def chance(of: Column) -> Column:
        return F.least(F.greatest(F.col("rest") / F.greatest(of, F.lit(1)), F.lit(1e-12)), F.lit(1 - 1e-12))

    def odds(p: Column) -> Column:
        return p / (1 - p)

    usual = chance(F.col("source_size"))
    # For a document longer than what is left, at most as likely as that it fits.
    due = F.least(usual, chance(F.col("size")))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    # Times the odds that most of a source's documents are due, which keeps their order and spreads them over all buckets.
    quotient = odds(F.col("draw")) / odds(F.col("due")) * odds(F.col("usual"))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("certain", F.floor(ratio + 1e-9)).withColumn("rest", F.greatest(rest, F.lit(0.0)))
        .withColumns({"usual": usual, "due": due, "draw": draw}).withColumn("rank", quotient / (1 + quotient))
        .withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS))
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most_copies: int = 2, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id, text and source.  Returns doc_id, size (words),
    source_size, target (of the source), copies and taken (words, repeats
    counted).  Empty and NULL texts have size 0.  Rows that repeat an id draw
    alike and count as documents of their own.
    """
    sized = checkpointed(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")))
    targets = source_targets(sized, weights, total_share, most_copies).select(F.col("source").alias("_source"), "source_size", "target")
    placed = ranked(sized, targets, seed)
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(F.col("source").alias("_source"), F.col("bucket").alias("_bucket")).agg(F.sum("size").alias("words"))
        .select("_source", "_bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    )
    ahead = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("start") + F.coalesce(F.sum("size").over(ahead), F.lit(0))
    # The last document is taken if that brings the source nearer to its target.
    sampled = (F.col("size") > 0) & (F.col("reached") + F.col("size") / 2 <= F.col("rest"))
    return (
        placed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
        .withColumn("reached", reached).withColumn("copies", F.col("certain") + sampled.cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`mix` takes it; same columns."""
    copies = mix(docs, **settings).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mixed_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*(docs[c] for c in docs.columns))
