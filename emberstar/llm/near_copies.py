"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds the majority bit of its word shingles' hashes.  Two
fingerprints are linked when at most :data:`RADIUS` bits differ, and documents reachable over
links form one component.

**Finding every link.**  Each bit position gets one of the non-zero vectors of RADIUS + 1 bits, and
each such vector ``v`` defines a table whose mask keeps the positions with odd inner product with
``v``.  Two positions can rule out at most all but one of those vectors, so fingerprints that differ in RADIUS
positions agree under at least one mask: every link lies inside a bucket of some table.

**Linking inside a bucket without comparing pairs.**  Fingerprints at distance two or less share a
midpoint: a value that each of them equals or reaches by one flipped bit.  Each member of a bucket
names its midpoints, and whatever meets at a midpoint is linked to the smallest member there.  The
work is linear in the bucket's size, however many variants of one text it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from emberstar.llm.storing import packed, stored

RADIUS = 2
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def covering_masks() -> list[int]:
    """The masks of the tables; any RADIUS bit positions are left out by at least one of them."""
    vectors = (1 << (RADIUS + 1)) - 1
    return [
        sum(1 << i for i in range(64) if ((i % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as an unsigned number; a text without words has fingerprint 0."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), SEED)]
    else:
        hashes = [digest(b" ".join(w), SEED) for w in zip(*(words[i:] for i in range(shingle)), strict=False)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = np.array(hashes[i : i + (1 << 15)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", name: str = "bits") -> DataFrame:
    """``docs`` with the fingerprint as a signed long column."""

    @F.pandas_udf(LongType())
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text)))


def links(values: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``bits`` wherever RADIUS bits or fewer differ.

    Fingerprints that meet at a midpoint are all linked to the smallest of them, not to each other.
    """
    masks = covering_masks()
    bucket = F.array(*(F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("key"))
                       for i, m in enumerate(masks)))
    keyed = values.select("bits", F.explode(bucket).alias("at")).select("bits", "at.table", "at.key")
    shared = (keyed.groupBy("table", "key").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
              .where("low < high").select("table", "key"))
    flips = F.array(*(
        F.array(*(F.lit(signed(1 << i)) for i in range(64) if not m >> i & 1), F.lit(0).cast("long")) for m in masks
    ))
    midpoints = (
        keyed.join(shared, ["table", "key"])
        .select("bits", F.explode(F.element_at(flips, F.col("table") + 1)).alias("flip"))
        .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("midpoint"))
    )
    # A midpoint has 64 neighbours, so no list is longer than 65.
    met = midpoints.groupBy("midpoint").agg(F.collect_set("bits").alias("met")).where(F.size("met") > 1)
    return (met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges (a, b)``.

    Each round points every node to its smallest neighbour and that one's own choice, then
    contracts the edges.  Nodes are ordered by a hash, so a chain shrinks by a constant share a
    round.  Every round is stored.
    """
    edges = stored(edges.select(F.xxhash64("a").alias("x"), F.xxhash64("b").alias("y")), "links")
    # xxhash64 maps longs one to one, so the hashed ids stay distinct.
    nodes = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("y"), F.col("x")))
        step = stored(both.groupBy(F.col("x").alias("node")).agg(F.least("node", F.min("y")).alias("next")), "steps")
        jump = stored(
            step.join(step.select(F.col("node").alias("next"), F.col("next").alias("far")), "next")
            .select("node", F.col("far").alias("to")), "jumps")
        if nodes is None:
            nodes = jump
        else:
            moved = nodes.join(jump.select(F.col("node").alias("to"), F.col("to").alias("later")), "to", "left")
            nodes = moved.select("node", F.coalesce("later", "to").alias("to"))
        edges = stored(
            edges.join(jump.select(F.col("node").alias("x"), F.col("to").alias("a")), "x")
            .join(jump.select(F.col("node").alias("y"), F.col("to").alias("b")), "y")
            .where("a <> b").select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).distinct(),
            "links")
    if nodes is None:
        nodes = edges.select(F.col("x").alias("node"), F.col("y").alias("to"))
    return nodes.select("node", F.col("to").alias("component"))


def near_copies(docs: DataFrame, shingle: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_key``, ``bits``, ``component`` and ``component_id``.

    ``component`` tells groups apart even where different texts share an id.
    ``component_id`` is the smallest id among the documents reachable over links, the row's own
    included; rows with a null id are linked like any other and count for no smallest id.  Null and
    wordless texts have fingerprint 0.  Repeated rows each get their row.
    """
    marked = with_fingerprint(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), shingle)
    marked = stored(marked.select("doc_id", F.xxhash64("text").alias("text_key"), "bits"), "fingerprints")
    values = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    group = components(links(values.select("bits")))
    grouped = stored(
        values.withColumn("node", F.xxhash64("bits")).join(group, "node", "left")
        .select("bits", "first_id", F.coalesce("component", "node").alias("component")), "fingerprint-groups")
    first = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "first-ids")
    named = stored(grouped.join(first, "component").select("bits", "component", "component_id"), "fingerprint-components")
    return marked.join(named, "bits").select(
        F.col("doc_id").alias(id), "text_key", "bits", "component", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` without near copies: of each component, the document with the smallest id stays.

    Among rows that share that id, and where all ids are null, the one with the smallest hash of its
    text stays; of wholly repeated rows, one.
    """
    found = near_copies(docs, shingle)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    stay = stored(found.groupBy("component").agg(first.alias("first")).select("first.doc_id", "first.text_key"), "first-documents")
    rows = packed(docs).drop("text")
    same = rows["doc_id"].eqNullSafe(stay["doc_id"]) & (rows["text_key"] == stay["text_key"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
