"""Pairs of texts that differ by a typing error or two.

Cut into one more part than there may be errors, a text keeps at least one part
whole whatever the errors are, and the other text holds that part at most so
many places off.  Texts that share such a part are candidates, whose distance is
then worked out.  No pair is missed, and no text is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName

ERRORS = 2


def folded_text(text: ColumnOrName) -> Column:
    """Lower case, with one space for every run of white space and none at either end."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s ]+", " "))


def _part(k: Column, length: Column) -> tuple[Column, Column]:
    """Start and length of the k-th part of texts of ``length``."""
    start = F.floor(length * k / (ERRORS + 1)).cast("int")
    return start, F.floor(length * (k + 1) / (ERRORS + 1)).cast("int") - start


def similar_pairs(texts: DataFrame, text: str = "text") -> DataFrame:
    """(text, similar_text, distance) of all pairs of different texts at distance 1 to ERRORS, the smaller text first.

    The distance is the least number of characters to insert, delete or replace.
    """
    forms = texts.select(F.col(text).alias("form")).where(F.col("form") != "").distinct().withColumn("n", F.char_length("form"))
    parts = F.sequence(F.lit(0), F.lit(ERRORS))

    def own(k: Column) -> Column:
        start, size = _part(k, F.col("n"))
        return F.struct(F.col("n").alias("length"), k.alias("part"), F.substring("form", start + 1, size).alias("piece"))

    def probes(length: Column) -> Column:
        def of(k: Column) -> Column:
            start, size = _part(k, length)
            shifts = F.filter(F.sequence(F.lit(-ERRORS), F.lit(ERRORS)), lambda d: (start + d >= 0) & (start + d + size <= F.col("n")))
            return F.transform(shifts, lambda d: F.struct(length.alias("length"), k.alias("part"), F.substring("form", start + d + 1, size).alias("piece")))

        return F.flatten(F.transform(parts, of))

    # Texts look for others of their own length or up to ERRORS characters shorter.
    shorter = F.filter(F.sequence(F.col("n") - ERRORS, F.col("n")), lambda length: length > 0)
    stored = forms.select("form", F.explode(F.transform(parts, own)).alias("at")).select("at.*", F.col("form").alias("other"))
    looking = forms.select("form", "n", F.explode(F.array_distinct(F.flatten(F.transform(shorter, probes)))).alias("at")).select("form", "n", "at.*")
    near = looking.join(stored, ["length", "part", "piece"]).where((F.col("length") < F.col("n")) | (F.col("other") < F.col("form")))
    distance = F.levenshtein("form", "other", ERRORS)
    pairs = near.select("form", "other").distinct().withColumn("distance", distance).where(F.col("distance") > 0)
    return pairs.select(F.least("form", "other").alias("text"), F.greatest("form", "other").alias("similar_text"), "distance")
