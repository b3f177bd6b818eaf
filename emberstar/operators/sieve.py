"""Telling rows that may hold one of some keys from rows that cannot, without shuffling them.

Steps such as dropping repeats or replaced rows concern few of the rows, yet a shuffle by key moves
every row whole.  Here only the hashes of the wanted keys are gathered, as bits of a table of bounded
size that every task can hold.  Rows whose bit is not set cannot hold a wanted key and stay where they
are; the others, among them a few that only share a bit, take the exact way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**28 bits, 256 in each row of the table: with more wanted keys, more rows take the exact way.
ROW_BITS = 20
WORDS = 4

_HASH = "_hash"


def _row(column: Column) -> Column:
    return F.shiftright(column, 8).bitwiseAND(F.lit(2**ROW_BITS - 1))


def _word(column: Column) -> Column:
    return F.shiftright(column, 6).bitwiseAND(F.lit(WORDS - 1)).cast("int")


def split(df: DataFrame, digest: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``digest`` is surely not in ``wanted``, and the rows where it may be.

    ``wanted`` has one column, digests of the same kind (``xxhash64``).  Both parts read ``df``, so it
    has to give the same rows each time.
    """
    found = wanted.toDF(_HASH)
    mark = F.expr(f"shiftleft(1L, cast({_HASH} & 63 as int))")
    names = [f"_bits{i}" for i in range(WORDS)]
    table = found.groupBy(_row(F.col(_HASH)).alias("_row")).agg(
        *[F.bit_or(F.when(_word(F.col(_HASH)) == i, mark).otherwise(F.lit(0))).alias(n) for i, n in enumerate(names)]
    )
    # The number of bits bounds this table, whatever the data's size.
    marked = df.withColumn(_HASH, digest).withColumn("_at", _row(F.col(_HASH))).join(
        F.broadcast(table), F.col("_at") == F.col("_row"), "left"
    )
    bits = F.array(*names)[_word(F.col(_HASH))]
    bit = F.getbit(bits, F.col(_HASH).bitwiseAND(F.lit(63)).cast("int"))
    possible = F.coalesce(bit == 1, F.lit(False))
    return marked.where(~possible).select(*df.columns), marked.where(possible).select(*df.columns)
