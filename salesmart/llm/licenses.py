"""Find licenses and rights notices in texts by ordered signature rules.

A text is reduced to its words.  Each rule has a keyword, and only rules whose
keyword occurs in the text are tried, so most texts cost a few plain searches.
Most rules also need the letters "licen", without which their keywords are not
even looked for.
Signatures overlap, as "gnu lesser general public license" holds "general
public license".  Rules are therefore in order, and a detection that lies in one
of an earlier rule, or overlaps it in part, is dropped.

Everything is built from Spark's own functions and stays within each row.
"""

from __future__ import annotations

import json
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.license_rules import BASE, SIGNATURES, parsed

#: ASCII characters that separate words, once A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK, CLOSE = "\x01", "\x02"
STEM = "licen"
_RULES = "array<struct<keyword:string,rules:array<struct<rule:int,label:string,expression:string>>>>"
_FOUND = "array<struct<first:int,last:int,rule:int,label:string>>"


def word_text(text: Column) -> Column:
    """The words of ``text`` with one space between them; A-Z in lower case, NULL as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lower, SEPARATORS, " "))


def number_of_words(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def needs_stem(expression: str) -> bool:
    """Whether every match of ``expression`` has STEM in it: it stands outside all groups."""
    while (shorter := re.sub(r"\([^()]*\)\??", "", expression)) != expression:
        expression = shorter
    return STEM in expression


def rule_tables(lines: str) -> tuple[Column, Column]:
    """The rules of ``lines`` by keyword, as two constants: those that need STEM, and the others."""
    tables: tuple[dict[str, list], dict[str, list]] = ({}, {})
    for number, (label, keyword, expressions) in enumerate(parsed(lines)):
        whole_words = f"(?<![^ ])(?:{'|'.join(expressions)})(?![^ ])"
        table = tables[not all(map(needs_stem, expressions))]
        table.setdefault(keyword, []).append({"rule": number, "label": label, "expression": whole_words})
    stemmed, others = (F.from_json(F.lit(json.dumps([{"keyword": k, "rules": r} for k, r in t.items()])), _RULES) for t in tables)
    return stemmed, others


def places(words: Column, rule: Column) -> Column:
    """Where a rule's expression matches: the numbers of its first and last word, from 0.

    Matches are marked in the text, and the marked words then counted off.
    """
    marked = F.split(F.regexp_replace(words, rule["expression"], F.lit(f"{MARK}$0{CLOSE}")), " ")

    def numbers(is_marked) -> Column:
        return F.filter(F.transform(marked, lambda word, i: F.when(is_marked(word), i)), lambda i: i.isNotNull())

    spans = F.arrays_zip(numbers(lambda w: w.startswith(MARK)).alias("first"), numbers(lambda w: w.endswith(CLOSE)).alias("last"))
    found = F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"), rule["rule"].alias("rule"), rule["label"].alias("label")))
    return F.when(F.regexp_like(words, rule["expression"]), found).otherwise(F.array().cast(_FOUND))


def matches(words: Column, lines: str) -> Column:
    """Every match of every rule in ``lines``, overlapping ones included."""

    def of(rules: Column) -> Column:
        possible = F.flatten(F.transform(F.filter(rules, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"]))
        return F.flatten(F.transform(possible, lambda rule: places(words, rule)))

    stemmed, others = rule_tables(lines)
    return F.concat(F.when(F.contains(words, F.lit(STEM)), of(stemmed)).otherwise(F.array().cast(_FOUND)), of(others))


def resolved(found: Column) -> Column:
    """``found`` from left to right, without detections inside or across the end of one whose rule comes earlier."""
    none = F.lit(None).cast("struct<first:int,last:int,rule:int,label:string>")
    ordered = F.transform(
        F.array_sort(F.transform(found, lambda d: F.struct(d["first"].alias("first"), (-d["last"]).alias("back"), d["rule"].alias("rule"), d["label"].alias("label")))),
        lambda d: F.struct(d["first"].alias("first"), (-d["back"]).alias("last"), d["rule"].alias("rule"), d["label"].alias("label")),
    )

    def add(state: Column, d: Column) -> Column:
        kept, open_ = state["kept"], state["open"]
        apart = open_.isNull() | (d["first"] > open_["last"])
        better = apart | (d["rule"] < open_["rule"])
        return F.struct(
            F.when(apart & open_.isNotNull(), F.concat(kept, F.array(open_))).otherwise(kept).alias("kept"),
            F.when(better, d).otherwise(open_).alias("open"),
        )

    start = F.struct(F.array().cast(_FOUND).alias("kept"), none.alias("open"))
    return F.aggregate(ordered, start, add, lambda s: F.when(s["open"].isNull(), s["kept"]).otherwise(F.concat(s["kept"], F.array(s["open"]))))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licenses and notices that each whole text states.

    Adds ``n_words``; ``base``, every place of the BASE phrases; and
    ``detections``, the resolved matches of all signatures.  Both are arrays of
    (first, last, rule, label) with word numbers from 0.  NULL texts and texts
    without words have none.  Rows are handled each on its own, so repeated
    ones give equal results; columns of ``docs`` with these names are replaced.
    """
    words = F.col("_words")
    return (
        docs.withColumn("_words", word_text(F.col(text)))
        .withColumns({"n_words": number_of_words(words), "base": matches(words, BASE), "detections": resolved(matches(words, SIGNATURES))})
        .drop("_words")
    )


def labels(*found: Column) -> Column:
    """The distinct labels of detections, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(d, lambda x: x["label"]) for d in found)))), ",")


def certainty(detections: Column) -> Column:
    """From 0 (nothing found) towards 1: the more words the longest signature has, the surer."""
    longest = F.coalesce(F.array_max(F.transform(detections, lambda d: d["last"] - d["first"] + 1)), F.lit(0))
    return longest / (longest + 2.0)
