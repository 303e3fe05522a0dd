"""License scans against a plain search for the base phrases, and on signatures that overlap.  All texts are made up."""

from __future__ import annotations

import random
import re

from salesmart.llm import licenses
from salesmart.llm.license_rules import BASE, SIGNATURES, parsed

PIECES = ["CC BY", "cc-by", "all rights", "reserved", "All Rights Reserved.", "general public license", "General\n Public", "License", "été", "x", "naïve", "2", "--"]


def test_base_phrases_equal_a_plain_search(spark):
    r = random.Random(3)
    texts = [None, "", " \n-", "reserved", "all rights reserved " * 3000] + [" ".join(r.choices(PIECES, k=r.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {x.doc_id: (x.n_words, sorted((d.first, d.last, d.label) for d in x.base)) for x in licenses.scan(docs).collect()}
    phrases = {label: words[0].split() for label, _, words in parsed(BASE)}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, k + len(p) - 1, label) for k in range(len(words)) for label, p in phrases.items() if words[k : k + len(p)] == p]
        assert got[i] == (len(words), sorted(places))
    assert licenses.scan(docs.limit(0)).count() == 0


def test_specific_signatures_win_over_what_they_contain(spark):
    texts = {
        "Licensed under the GNU Lesser General Public License, Version 2.1 or later.": "lgpl-2.1",
        "See http://www.apache.org/licenses/LICENSE-2.0 for details": "apache-2.0",
        "Released under the MIT license. CC BY-SA 4.0": "cc-by-sa,mit",
        "Distributed under the Foo Bar license": "license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Submit it with permission to the committee": "",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.found for r in licenses.scan(docs).select("text", licenses.labels(licenses.F.col("detections")).alias("found")).collect()} == texts


def test_prefilters_never_rule_out_a_match():
    """Every expression, written out in its shortest and longest form, holds its keyword."""
    for label, keyword, expressions in parsed(SIGNATURES):
        for expression in expressions:
            for optional in ("", r"\1"):
                text = expression
                while (shorter := re.sub(r"\((?:\?:)?([^()]*)\)\?", optional, text)) != text:
                    text = shorter
                plain = re.sub(r"\((?:\?:)?([^()|]*)[^()]*\)", r"\1", text)
                assert keyword in plain or keyword in text, (label, expression)
            assert not licenses.needs_stem(expression) or "licen" in expression
