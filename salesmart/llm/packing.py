"""Pack tokenised documents into training sequences without padding.

Harmonic packing sorts pieces into classes of capacity/1, capacity/2,
capacity/4 and so on; a bin of the n-th part takes exactly n pieces.  Bins of
one class never look at another's, so any worker can fill any of them.  As
documents may be cut, each is cut into pieces that are exactly as long as their
class, longest first, and every bin is full.  The pieces left over in a class
make shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import numbered
from salesmart.sources.tables import checkpointed

CAPACITY = 4096
END_OF_TEXT = 2
MAX_CACHED_WORDS = 800_000
NUMBERING_BUCKETS = 1024
_CLASSES = CAPACITY.bit_length()


class WordTokenizer:
    """Token ids of whole texts, remembering each word's ids.

    The vocabulary splits at white space and drops it, so a text's ids are
    those of its words in turn.  New words are encoded together in one call,
    with a NUL after each, whose id tells where the next word begins.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        self.mark = self._encoded("\0")[0]

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._encoded(" \0 ".join(words) + " \0")
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (np.flatnonzero(ids == self.mark) * ids.itemsize).tolist(), strict=True):
            self.known[word] = raw[start:end]
            start = end + ids.itemsize

    def ids(self, text: str | None) -> np.ndarray:
        if text and "\0" in text:
            return self._encoded(text)
        words = (text or "").replace("\n", " ").split(" ")
        distinct = set(words)
        new = [w for w in distinct if w not in self.known]
        if new:
            if len(self.known) > MAX_CACHED_WORDS:
                self.known.clear()
                new = list(distinct)
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a Python worker, whose known words serve all tasks that run there."""
    return WordTokenizer(definition)


def cuts(length: int) -> list[int]:
    """Piece lengths of a document: as many whole sequences as fit, then falling powers of two."""
    rest = length % CAPACITY
    return [CAPACITY] * (length // CAPACITY) + [1 << b for b in range(_CLASSES - 2, -1, -1) if rest >> b & 1]


def pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and cut every document; see :func:`pack` for the columns."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition)
        for batch in batches:
            out: list[list] = [[] for _ in range(5)]
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, start = np.append(words.ids(text), np.array([END_OF_TEXT], "<u4")), 0
                for n in cuts(len(ids)):
                    for column, value in zip(out, (doc_id, start, n, zlib.crc32(ids[start : start + n].tobytes()), len(ids)), strict=True):
                        column.append(value)
                    start += n
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most CAPACITY tokens.

    ``docs`` has doc_id and text; ``tokenizer`` is a definition file, by default
    word_bpe_49k.json in the folder TOKENIZER_DIR names.  Each document's ids end
    with END_OF_TEXT, so a NULL or empty text is one token long.  Returns per
    piece doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    Rows that repeat a document are packed each on its own.
    """
    cut = checkpointed(pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(NUMBERING_BUCKETS))
    placed = numbered(cut, "length", bucket, [F.col("doc_id"), F.col("start")], "place")
    totals = cut.groupBy(F.col("length").alias("_length")).agg(F.count("*").alias("total"))
    per_bin = F.lit(CAPACITY) / F.col("length")
    whole = F.floor(F.col("total") / per_bin) * per_bin
    # Left-over pieces: the block of a power of two pieces that holds this one starts at the bits the two numbers share.
    left, at = (F.col("total") - F.col("whole")).cast("long"), (F.col("place") - F.col("whole")).cast("long")
    block = F.floor(F.log2(F.greatest(left.bitwiseXOR(at), F.lit(1)).cast("double")) + 1e-9).cast("int") + 1
    first = F.when(F.col("place") < F.col("whole"), F.floor(F.col("place") / per_bin) * per_bin).otherwise(
        F.col("whole") + F.call_function("shiftleft", F.call_function("shiftright", left, block), block)
    ).cast("long")
    return (
        placed.join(F.broadcast(totals), F.col("length") == F.col("_length"))  # one row for each of the 13 classes
        .withColumn("whole", whole).withColumn("first", first)
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") * CAPACITY * 2 + F.col("length")).alias("sequence_id"),
            ((F.col("place") - F.col("first")) * F.col("length")).alias("offset"),
        )
    )
