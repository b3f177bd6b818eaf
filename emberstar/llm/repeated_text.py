"""Text that repeats across documents, found by hashing lines and long sentences.

Every line is hashed, however short.  A line of several sentences is cut around those of :data:`LONG`
words or more.  A short rest at the end of a line counts only together with what stands before it, so
common words after a text of its own stay.  Longer stretches are also cut after words whose checksum is
the lowest nearby.  These places depend on a few words around them, so they fall alike inside any shared
passage, whatever its punctuation; each two neighbouring pieces are a unit, which keeps chance repeats of
a few words.  Each unit's digest ignores case and spacing.  Of equal
units the one earliest by document id and position stays, and the others are removed, their offsets in
the original text retained.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from emberstar.llm.spans import joined, masked
from emberstar.llm.storing import packed, stored

#: Words of a sentence that is a unit of its own.
LONG = 8
#: Words that a part of a line has at least to count without the text before it, and words on each
#: side that a cut inside a stretch is compared with.
LEAST = 5

#: Scripts written without spaces, from Thai to Chinese: each letter with its marks counts as a word.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
MARKS = "".join(c for c in map(chr, [*range(0x0E00, 0x10A0), *range(0x1780, 0x1800), 0x3099, 0x309A]) if unicodedata.category(c)[0] == "M")
WORD = re.compile(rf"[{UNSPACED}][{MARKS}]*|[^\s{UNSPACED}]+")
LINE = re.compile(r"[^\n]+")
STOPS = frozenset(".!?\u3002\uff01\uff1f")
UNITS = "array<struct<digest:binary,start:int,end:int>>"
ARROW_UNITS = pa.list_(pa.struct([("digest", pa.binary()), ("start", pa.int32()), ("end", pa.int32())]))


def borders(words: list[str]) -> list[int]:
    """Where the units of a line start, and its end: around long sentences."""
    out, start = [0], 0
    for end in [i for i, w in enumerate(words, 1) if w[-1] in STOPS or i == len(words)]:
        if end - start >= LONG:
            out += [start, end] if start - out[-1] >= LEAST else [end]
        start = end
    return out if out[-1] == len(words) else [*out, len(words)]


def cuts(words: list[str]) -> list[int]:
    """Places inside a stretch of words, after those with the lowest checksum among their neighbours."""
    marks = [crc32(w.encode()) for w in words] if len(words) > 2 * LEAST else []
    return [i + 1 for i in range(LEAST, len(marks) - LEAST)
            if marks[i] < marks[i - 1] and marks[i] <= marks[i + 1]
            and marks[i] < min(marks[i - LEAST : i]) and marks[i] <= min(marks[i + 1 : i + LEAST + 1])]


def parts(words: list[str]) -> Iterator[tuple[int, int]]:
    """First word and end of each unit of a line."""
    before = 0
    for start, end in pairwise(borders(words)):
        places = [start, *(start + i for i in cuts(words[start:end])), end]
        if len(places) == 2:
            yield before if end - start < LEAST else start, end
        else:
            yield from zip(places, places[2:])
        before = places[-2]


def units(text: str) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and end of each unit; those of one line may overlap."""
    for line in LINE.finditer(text):
        found = list(WORD.finditer(text, *line.span()))
        words = [m[0].lower() for m in found]
        for start, end in parts(words) if words else ():
            yield xxhash.xxh3_128_digest(" ".join(words[start:end]).encode()), found[start].start(), found[end - 1].end()


def with_units(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text_key, text)`` as ``doc_id, text_key, units``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("digest", "start", "end"), u, strict=True)) for u in units(t.as_py() or "")] for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, ARROW_UNITS)],
                                             ["doc_id", "text_key", "units"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key bigint, units {UNITS}")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated units cut from ``text``, and ``removed``: their ``(start, end)`` in the original.

    Null texts stay null.  Rows that repeat both id and text count as one document and are cut alike;
    documents without an id come last in the order.
    """
    rows = packed(docs)
    found = stored(with_units(rows.select("doc_id", "text_key", "text"))
                   .select("doc_id", "text_key", F.explode("units").alias("u")).select("doc_id", "text_key", "u.*"), "text-units")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    firsts = stored(found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .where("first <> last").select("digest", "first"), "repeated-units")
    later = found.join(firsts, "digest").where(place != F.col("first"))
    cuts = later.groupBy("doc_id", "text_key").agg(joined(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("removed"))
    cuts = stored(cuts, "removed-units").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "removed")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    removed = F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>"))
    rows = rows.join(cuts, same, "left").withColumn("removed", removed)
    new = {"text": masked(F.col("text"), F.col("removed"), "")}
    kept = [c for c in docs.columns if c != "removed"]
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in kept), "removed")
