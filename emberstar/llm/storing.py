"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from emberstar.session import fresh_dir, remove_dir

#: Bytes of text that the array code handles at a time; a longer single text is its own block.
BLOCK_BYTES = 500_000
#: Rows that travel to Python at a time while a table is written. Spark's own default of 10,000 long texts
#: would be held several times over, by the executor and by each of its Python workers.
BATCH_ROWS = 1_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Run what is executed inside with batches of BATCH_ROWS rows, or fewer if the session says so."""
    before = spark.conf.get(BATCH_SETTING)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return what was written.

    Cuts the lineage, so later jobs neither repeat the work nor depend on a lost executor.
    """
    path = fresh_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[list[str]]:
    """The folders that :func:`stored` writes inside, oldest first, for :func:`keep_last`."""
    token = _written.set([])
    try:
        yield _written.get()
    finally:
        _written.reset(token)


def keep_last(spark: SparkSession, tables: list[str]) -> None:
    """Remove all working tables but the last, once nothing reads them any more."""
    while len(tables) > 1:
        remove_dir(spark, tables.pop(0))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, a ``text_key`` that tells apart texts under one id, and all columns as ``row``.

    Filters work on these names and return ``row.*``, whatever else the documents' columns are called.
    """
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), row)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts as (index of the first, start offsets plus the end, UTF-8 bytes).

    Null texts count as empty.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last
