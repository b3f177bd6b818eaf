"""Benchmark passages inside training documents, found by winnowing.

Both sides are hashed in grams of :data:`GRAM` words, and of every :data:`WINDOW` consecutive words
only the gram with the smallest hash is kept.  A shared run of WINDOW words has the same smallest
gram on both sides, so joining the kept grams meets every such run; each meeting is then extended
word by word, and counts once the shared run reaches WINDOW words.  A benchmark text with fewer words
is one short window, looked for at every position.

Words are runs of digits, ASCII letters in lower case and all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from emberstar.llm.storing import stored, text_blocks

#: Words that a shared run needs.
WINDOW = 10
#: Words in a fingerprinted gram.
GRAM = 5
#: Bits of the filter that spares the shuffle most document grams; its size does not depend on the data.
FILTER_BITS = 23

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
BASE = np.uint64(0x9E3779B97F4A7C15)

GRAM_TYPE = "array<struct<print:bigint,start:int,gram:string,before:array<string>,after:array<string>>>"
ARROW_GRAMS = pa.list_(pa.struct([
    ("print", pa.int64()), ("start", pa.int32()), ("gram", pa.string()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
]))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in lower-cased bytes."""
    edge = np.diff(IN_WORD[data].astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word's bytes."""
    out = np.zeros(len(starts), np.uint64)
    live, at = np.arange(len(starts)), starts
    while len(live):
        out[live] = out[live] * BASE + data[at] + np.uint64(1)
        more = at + 1 < ends[live]
        live, at = live[more], at[more] + 1
    return mixed(out)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; different sizes give different hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * BASE + words[i : i + n]
    return mixed(out) | np.uint64(1)


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    n = len(values) - size + 1
    out = values[:n]
    for i in range(1, size):
        out = pick(out, values[i : i + n])
    return out


def winnowed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of the grams that are smallest in some window; ``text`` numbers each word's text."""
    if len(text) < WINDOW:
        return np.zeros(0, np.int64)
    each = WINDOW - GRAM + 1
    low = sliding(np.minimum, hashes, each)
    low = np.where(text[: len(low)] == text[WINDOW - 1 :], low, np.uint64(0))
    reached = sliding(np.maximum, np.pad(low, each - 1), each)
    return np.flatnonzero(reached == hashes)


def kept_grams(texts: pa.Array, short: list[int], wanted: np.ndarray | None) -> Iterator[tuple[int, list]]:
    """(number of words, grams) of each text.

    ``short`` lists the word counts below WINDOW to look for at every position; None stands for
    benchmark texts, where only a whole short text is a gram.  ``wanted`` is the filter of grams
    worth keeping, or None to keep all.
    """
    for _, offsets, data in text_blocks(texts):
        data = LOWER[data]
        starts, ends = words_of(data)
        # A word never spans two texts: cut those that touch at a border.
        cut = offsets[1:-1][(np.searchsorted(starts, offsets[1:-1], "left") > np.searchsorted(ends, offsets[1:-1], "right"))]
        if len(cut):
            cut = np.unique(cut)
            starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
        first = np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        hashes = word_hashes(data, starts, ends)
        prints = gram_hashes(hashes, GRAM)
        found = [(winnowed(prints, text), GRAM, WINDOW - GRAM, prints)]
        for size in range(1, WINDOW) if short is None else short:
            prints = gram_hashes(hashes, size) ^ np.uint64(2)
            at = np.arange(len(prints))
            at = at[text[at] == text[at + size - 1]]
            if short is None:
                at = at[np.diff(first)[text[at]] == size]
            found.append((at, size, 0, prints))
        grams: list[list] = [[] for _ in range(len(offsets) - 1)]
        for at, size, around, prints in found:
            if wanted is not None:
                slot = prints[at] >> np.uint64(64 - FILTER_BITS)
                at = at[(wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            for i in at.tolist():
                k = int(text[i])
                a, b = max(int(first[k]), i - around), min(int(first[k + 1]), i + size + around)
                near = [data[s:e].tobytes().decode() for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
                grams[k].append({
                    "print": int(prints[i].view(np.int64)), "start": i - int(first[k]),
                    "gram": " ".join(near[i - a : i - a + size]),
                    "before": near[: i - a][::-1], "after": near[i - a + size :],
                })
        yield from zip(np.diff(first).tolist(), grams, strict=True)


def with_grams(texts: DataFrame, short: list[int] | None, wanted: np.ndarray | None) -> DataFrame:
    """``texts (id, text)`` as ``id, text_key, n_words, grams``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, grams = [], []
            for n, g in kept_grams(batch.column(2), short, wanted):
                counts.append(n)
                grams.append(g)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(grams, ARROW_GRAMS)],
                ["id", "text_key", "n_words", "grams"])

    source = texts.select("id", F.xxhash64("text").alias("text_key"), "text")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, text_key bigint, n_words bigint, grams {GRAM_TYPE}")


def gram_filter(grams: DataFrame) -> np.ndarray:
    """A bit for each hash prefix among ``grams``, in 2^(FILTER_BITS - 3) bytes."""
    slot = grams.select(F.shiftrightunsigned("print", 64 - FILTER_BITS).alias("slot"))
    rows = (slot.selectExpr("int(slot >> 5) AS word", "shiftleft(1L, int(slot & 31)) AS bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return out.view(np.uint8)


def shared_run(a: str, b: str) -> Column:
    """How many leading elements of two arrays are equal."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Per row of ``docs``: ``id``, ``text_key``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark window, and ``items``
    lists the ids of the benchmark texts that the windows come from (null ids are left out).  Null
    and wordless texts on either side have no windows.  Rows repeated as a whole get equal rows.
    """
    items = with_grams(benchmark.select(F.col(item).alias("id"), F.col("text").alias("text")), None, None)
    items = stored(items.select("id", "n_words", F.explode("grams").alias("g")).select("id", "n_words", "g.*"), "benchmark-grams")
    short = [r[0] for r in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]
    found = stored(with_grams(docs.select(F.col(id).alias("id"), F.col("text").alias("text")), sorted(short),
                              gram_filter(items)), "document-grams")

    met = (
        found.where(F.size("grams") > 0).select("id", "text_key", F.explode("grams").alias("g")).select("id", "text_key", "g.*")
        .join(items.select("print", "gram", F.col("id").alias("item"), F.least("n_words", F.lit(WINDOW)).alias("need"),
                           F.col("before").alias("item_before"), F.col("after").alias("item_after")), ["print", "gram"])
        .withColumn("left", shared_run("before", "item_before"))
        .withColumn("right", shared_run("after", "item_after"))
        .withColumn("size", F.size(F.split("gram", " ")))
        .where("left + size + right >= need")
        .select("id", "text_key", "item", F.struct((F.col("start") - F.col("left")).alias("start"),
                                                  F.expr("start + size + right").alias("end")).alias("span"))
    )
    # One document's spans, merged in order of their start: words covered so far, and up to where.
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    def merge(to: Column, s: Column) -> Column:
        return F.struct(
            (to["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], to["end"]))).alias("words"),
            F.greatest(to["end"], s["end"]).alias("end"))

    hits = met.groupBy("id", "text_key").agg(
        F.aggregate(F.array_sort(F.collect_set("span")), zero, merge)["words"].cast("long").alias("n_hit"),
        F.collect_set("item").alias("items"))
    hits = stored(hits, "benchmark-hits").select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items")
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    none = F.array().cast(hits.schema["items"].dataType)
    return found.join(hits, same, "left").select(
        F.col("id").alias(id), "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"))


def without_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    hit = benchmark_overlap(docs, benchmark).where("n_hit > 0").select("doc_id", "text_key").distinct()
    hit = stored(hit, "overlapping-documents")
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["text_key"])
    return docs.join(hit, same, "left_anti")
