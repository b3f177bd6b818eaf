"""Ranked search for the documents that match a set of questions best, by blocks of similar documents.

Documents are indexed in chunks.  In a chunk the documents that hold a term are its posting list; the list is
split into blocks of similar documents, and a block keeps the largest value that any of its documents has
for each term.  A question sums those values into a bound on the score of every document in the block, and
passes over the block only if the bound is below the score it already has for its last place.  So the
results are those of scoring every document.

Terms are runs of digits, ASCII letters in lower case and characters beyond ASCII.  A null or empty text has
none, and so matches nothing.  Among equal scores the smaller id comes first, a missing id last.  Questions
under one id are one question; repeated rows of it count once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from emberstar.llm.storing import stored

#: Places in a ranking.
TOP = 20
#: Documents in a block, on average.
BLOCK = 64
#: Values that a chunk of documents may hold, one for each document and term asked for.
CHUNK_VALUES = 12_000_000
#: Characters of question text searched for in one pass over the documents.
PASS_CHARS = 500_000
#: Blocks keep their values in steps of this, rounded up, so that they fit 16 bits.
COARSE = 32
#: No document's value for a term reaches this.
VALUES_END = 1_000_000
NO_ID = 2**63 - 1

FOLD = bytes(b | 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


class Question(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def with_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the document's number of terms, and which terms of ``vocabulary`` it holds how often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                held = Counter(vocabulary[w] for w in words if w in vocabulary)
                lengths.append(len(words))
                terms.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, length long, terms array<int>, counts array<long>")


def blocks_of(members: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``members`` of a posting list with similar documents side by side, and where each block starts."""
    n = -(-len(members) // BLOCK)
    if n == 1:
        return members, np.zeros(1, np.int64)
    own = sketches[members]
    nearest = np.argmax(own @ own[:: -(-len(members) // n)].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return members[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))


def best_of(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


class Chunk:
    """The index of some documents: their values, and each posting list in blocks with their summaries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, asked: list[np.ndarray]):
        self.ids, self.asked = ids, asked
        self.values = np.zeros((len(ids), len(asked)))
        self.values[rows, terms] = values
        coarse = np.zeros(self.values.shape, np.uint16)
        coarse[rows, terms] = -(-values // COARSE)
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (len(asked), 32))
        sketches = coarse.astype(np.float32) @ signs
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)
        order = np.argsort(terms, kind="stable")
        held, starts = np.unique(terms[order], return_index=True)
        self.lists = {}
        for term, members in zip(held.tolist(), np.split(rows[order], starts[1:])):
            members, first = blocks_of(members, sketches)
            summaries = np.maximum.reduceat(coarse[np.ix_(members, asked[term])], first)
            self.lists[term] = np.split(members, first[1:]), summaries

    def search(self, question: Question, found: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The best of ``found`` and of this chunk's documents."""
        bounds, blocks = [], []
        for term in question.terms.tolist():
            if term in self.lists:
                members, summaries = self.lists[term]
                at = np.searchsorted(self.asked[term], question.terms)
                bounds.append(summaries[:, at] @ (question.weights * COARSE))
                blocks += members
        if not blocks:
            return found
        bounds = np.concatenate(bounds)
        order = np.argsort(-bounds)
        # The most promising block sets the score to reach, then the others are looked at together.
        seen = np.zeros(len(self.ids), bool)
        for part in (order[:1], order[1:]):
            least = found[0][-1] if len(found[0]) == top else 0
            part = part[bounds[part] >= least]
            if len(part):
                new = np.unique(np.concatenate([blocks[i] for i in part]))
                new = new[~seen[new]]
                seen[new] = True
                scores = (self.values[np.ix_(new, question.terms)] @ question.weights).astype(np.int64)
                match = scores > 0
                found = best_of(np.append(found[0], scores[match]), np.append(found[1], self.ids[new[match]]), top)
        return found


def asked_together(questions: list[Question], terms: int) -> list[np.ndarray]:
    """For each term, all terms of the questions that hold it, in ascending order."""
    together: list[set[int]] = [set() for _ in range(terms)]
    for q in questions:
        for t in q.terms.tolist():
            together[t].update(q.terms.tolist())
    return [np.array(sorted(t), np.int64) for t in together]


def best_matches(indexed: DataFrame, questions: list[Question], terms: int, docs: int, length: int, top: int) -> DataFrame:
    """The best documents of every task for each question; ``docs`` and ``length`` describe the whole corpus."""
    size = max(1, CHUNK_VALUES // max(terms, 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = asked_together(questions, terms)
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = [none] * len(questions)
        for batch in chunks(batches, size):
            lists = batch.column("terms").combine_chunks()
            rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets))
            counts = batch.column("counts").combine_chunks().flatten().to_numpy()
            m = 75 + 25 * batch.column("length").to_numpy() * docs // length
            values = 1000 * VALUES_END * counts // (1000 * counts + 12 * m[rows])
            ids = batch.column("doc_id").combine_chunks().fill_null(NO_ID).to_numpy()
            chunk = Chunk(ids, rows, lists.flatten().to_numpy(), values, asked)
            found = [chunk.search(q, f, top) for q, f in zip(questions, found)]
        for question, (scores, ids) in zip(questions, found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([question.item_id] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                ["item_id", "doc_id", "score"])

    return indexed.where("length > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``size`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            free = size - sum(map(len, held))
            held.append(batch.slice(0, free))
            batch = batch.slice(free)
            if len(held[-1]) == free:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def weighed(items: dict[int | None, Counter[bytes]], vocabulary: dict[bytes, int], weights: np.ndarray) -> list[Question]:
    """The questions with the weight of each term, as numbers that add up exactly."""
    questions = []
    for item_id, words in items.items():
        terms = np.array(sorted(vocabulary[w] for w in words), np.int64)
        times = np.array([n for _, n in sorted((vocabulary[w], n) for w, n in words.items())], np.int64)
        own = weights[terms] * times
        exact = np.float64 if own.sum() * VALUES_END < 2**53 else np.int64
        questions.append(Question(item_id, terms, own.astype(exact)))
    return questions


def one_pass(docs: DataFrame, texts: DataFrame, top: int) -> DataFrame | None:
    """The best documents of every task for the questions in ``texts``; None if nothing can match."""
    items: dict[int | None, Counter[bytes]] = {}
    for item_id, text in texts.collect():
        items.setdefault(item_id, Counter()).update(terms_of(text))
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*items.values())))}
    indexed = stored(with_counts(docs, vocabulary), "term_counts")
    n, length = indexed.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    if not (n and vocabulary):
        return None
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
    return best_matches(indexed, weighed(items, vocabulary, weights), len(vocabulary), n, length, top)


def ranked_search(docs: DataFrame, questions: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each question.

    Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.  A pass over the documents answers about
    PASS_CHARS characters of questions, whose terms are all that the driver and the tasks hold of them.
    """
    texts = questions.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0).distinct()
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    own = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    schema = "item_id long, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(passes):
        part = one_pass(docs, texts.where(own == i), top)
        found = found if part is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
