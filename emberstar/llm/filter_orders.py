"""What a document filter removes, alone and after others: every order of applying a set of filters.

Each document is reduced to a mask with one bit for each filter that it fails, and documents are counted
per part and mask.  A recursive query then extends prefixes of filters by every filter not used yet and
reads that step's figures off the masks, so the texts are scanned once however many orders there are.

A null text counts as empty and a null language as the part ''.  A copy is a document whose text one with
a smaller id has; rows without an id, and repeats under the same id, are no copies.  A table without rows
gives no rows.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from emberstar.llm.storing import stored

#: The filters, in the order of their bits: few words, few different words, many capitals, markup, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = ascii_uppercase.encode()
MARKS = b"#$%&*|"


def failed_alone(text: str) -> int:
    """The bits of the filters that ``text`` fails by itself."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
             len(data.translate(None, MARKS)) < len(data))
    return sum(1 << i for i, f in enumerate(fails) if f)


def judged(text: Column) -> Column:
    """The bits that each text fails alone, and a digest that equal texts share."""

    @F.arrow_udf("struct<failed:int,digest:binary>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known = [t.as_py() or "" for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array(map(failed_alone, known), pa.int32()),
                 pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in known], pa.binary())],
                ["failed", "digest"])

    return judge(text)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and ``mask`` of failed filters.

    Copies are told from their original by counts of equal texts, first per document id and then per text,
    so a text that very many documents share reaches a task as a few rows.
    """
    flags = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), judged(F.col("text")).alias("of")).select(
        "doc_id", "part", "of.*")
    kind = ["digest", "failed", "part", "good", "toxic"]
    rows = texts.join(flags, "doc_id", "left").fillna(False, ["good", "toxic"])
    per_id = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    per_kind = per_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_without_id"))
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    counted = per_kind.withColumn("own", F.col("n_without_id") + F.when(original, F.col("n_first")).otherwise(0))
    halves = F.explode(F.array(
        F.struct(F.col("failed").alias("mask"), F.col("own").alias("docs")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("n") - F.col("own")).alias("docs"))))
    return counted.select("part", "good", "toxic", halves.alias("half")).groupBy("part", "half.mask").agg(
        F.sum("half.docs").alias("docs"),
        *(F.sum(F.when(F.col(c), F.col("half.docs")).otherwise(0)).alias(c) for c in ("good", "toxic")))


PREFIXES = """
WITH RECURSIVE parts AS (
  SELECT part, collect_list(struct(mask, docs, good, toxic)) AS cells FROM {cells} GROUP BY part
), steps AS (
  SELECT part, '' AS prefix, 0 AS step, 0 AS applied,
    0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM parts
  UNION ALL
  SELECT s.part, concat(s.prefix, substr({filters}, s.next + 1, 1)), s.step + 1, s.applied | s.bit,
    aggregate(p.cells, 0L, (n, c) -> n + if(c.mask & (s.applied | s.bit) = 0, c.docs, 0L)),
    aggregate(p.cells, 0L, (n, c) -> n + if(c.mask & s.bit != 0 AND c.mask & s.applied = 0, c.docs, 0L)),
    aggregate(p.cells, 0L, (n, c) -> n + if(c.mask & s.bit != 0 AND c.mask & s.applied != 0, c.docs, 0L)),
    aggregate(p.cells, 0L, (n, c) -> n + if(c.mask = s.bit, c.docs, 0L)),
    aggregate(p.cells, 0L, (n, c) -> n + if(c.mask & s.bit != 0 AND c.mask & s.applied = 0, c.good, 0L)),
    aggregate(p.cells, 0L, (n, c) -> n + if(c.mask & s.bit != 0 AND c.mask & s.applied = 0, c.toxic, 0L))
  FROM (
    SELECT part, prefix, step, applied, next, shiftleft(1, next) AS bit FROM steps
    LATERAL VIEW explode(filter(sequence(0, length({filters}) - 1), i -> shiftright(applied, i) & 1 = 0)) AS next
  ) s JOIN parts p ON p.part = s.part
)
SELECT * FROM steps WHERE step > 0 LIMIT ALL
"""
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def every_order(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The figures of every step of every order of ``filters``, from counts per part and mask; one letter is one filter.

    One row per ``part``, ``filter_order`` and ``step``; ``shapley`` sums what the step's filter removes over
    all orders.  Orders share their prefixes, which are worked out once.
    """
    prefixes = stored(cells.sparkSession.sql(PREFIXES, cells=cells, filters=filters), "filter_prefixes")
    whole = prefixes.where(F.col("step") == len(filters)).select("part", F.col("prefix").alias("filter_order"))
    steps = whole.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    found = steps.withColumn("prefix", F.expr("left(filter_order, step)")).join(
        prefixes.select("part", "prefix", *METRICS), ["part", "prefix"])
    letter = F.expr("right(prefix, 1)")
    shares = found.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return found.withColumn("letter", letter).join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", *METRICS, "shapley")


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``docs`` at each step of every order, per language."""
    return every_order(stored(failure_cells(docs, labels), "filter_cells"))
