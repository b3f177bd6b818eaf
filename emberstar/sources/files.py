"""File readers and writers: CSV exports and extracts, partitioned and clustered Parquet, JDBC.

Readers always take a declared schema: inferring types re-reads the data, turns code columns
such as ``00`` into numbers and partition values such as ``01`` into integers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from emberstar import UNKNOWN

# CSV options that make a write/read round trip lossless for text: RFC 4180 doubled quotes, no
# whitespace trimming, empty strings written as "" and nulls as the conventional \N marker
# (with an empty null marker, Spark would read an empty string back as null).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


# A text that reads like the null marker gets one more backslash in the file.
def _texts(df: DataFrame, change) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: change(F.col(c)) for c in texts})


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """A CSV folder or file with a header, typed by ``schema`` (types are inferred only when no
    schema is given)."""
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return _texts(reader.csv(path), lambda c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` as one CSV folder with a header row."""
    opts = {**CSV_OPTIONS, **options}
    opts.pop("multiLine", None)
    _texts(df, lambda c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1")).write.mode(mode).options(**opts).csv(path)


def extract(df: DataFrame, n: int = 10_000, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows of ``df`` for hand-off or preview; ordered first when ``order_by`` is
    given (Spark then keeps a per-partition top-n instead of sorting everything)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def read_snapshot(df: DataFrame, run_date: dt.date | str, column: str = "export_date") -> DataFrame:
    """The rows of the export named by ``run_date``; the equality filter reaches the Parquet
    scan, so row groups (or partitions) of other exports are skipped."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return df.where(F.col(column) == F.lit(run_date))


KEPT = "__value"


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", many_folders: bool = False
) -> None:
    """Parquet with one directory level per column of ``by``, in that order.

    The rebalance hint lets adaptive execution split a hot partition value over several writer
    tasks instead of sending it all to one.  It goes by bytes, though, and would leave thousands of tiny
    folders to one task: with ``many_folders`` the rows are spread over all shuffle partitions, in the
    order of ``by``, so neighbouring folders are written together and a hot one is still split.
    Directory names cannot tell an empty text from null, so text keys are also kept in the files.
    """
    texts = {f"{c}{KEPT}": F.col(c) for c in by if isinstance(df.schema[c].dataType, StringType)}
    if many_folders:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = df.withColumns(texts).repartitionByRange(tasks, *by, F.xxhash64(*df.columns))
    else:
        spread = df.withColumns(texts).hint("rebalance", *by)
    spread.write.mode(mode).partitionBy(*by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet folder back with its declared schema and column order, so
    partition values such as ``01`` stay text."""
    kept = [StructField(f"{f.name}{KEPT}", f.dataType) for f in schema.fields if isinstance(f.dataType, StringType)]
    df = spark.read.schema(StructType(schema.fields + kept)).parquet(path)
    texts = {f.name.removesuffix(KEPT) for f in kept}
    return df.select(*(F.coalesce(f"{c}{KEPT}", c).alias(c) if c in texts else c for c in schema.fieldNames()))


def swap_unknown(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """``df`` with null in place of the unknown member and the unknown member in place of null, in every text
    column ``but`` those named.  Doing it twice gives the same rows again.

    Most texts of a cleaned row are the unknown member, and nulls take far less room in a shuffle.
    """
    texts = [f.name for f in df.schema.fields if f.dataType == StringType() and f.name not in but]
    return df.withColumns({
        c: F.when(F.col(c).isNull(), F.lit(UNKNOWN)).when(F.col(c) != UNKNOWN, F.col(c)) for c in texts
    })


MONTH = "incident_month"


def write_clustered(
    df: DataFrame,
    path: str,
    date_column: str = "incident_date",
    cluster_by: Sequence[str] = ("neighborhood_district", "battalion", "incident_date"),
    mode: str = "overwrite",
) -> None:
    """Parquet partitioned by the calendar month of ``date_column`` (null dates in their own
    partition) and range-clustered within each month by ``cluster_by``.

    Range partitioning samples the keys, so a hot district is split across tasks; sorting within
    partitions gives each file tight min/max statistics on the cluster keys, which lets Parquet
    skip row groups for lookups by district, battalion or date.
    """
    month = F.trunc(F.col(date_column), "month")
    keyed = swap_unknown(df.withColumn(MONTH, month), cluster_by)
    placed = keyed.repartitionByRange(MONTH, *cluster_by).sortWithinPartitions(MONTH, *cluster_by)
    swap_unknown(placed, cluster_by).write.mode(mode).partitionBy(MONTH).parquet(path)


def read_clustered(spark: SparkSession, path: str, schema: StructType, month: dt.date | str | None = None) -> DataFrame:
    """Read a clustered fact back with its schema; with ``month`` only that month's folder is
    listed and read."""
    full = StructType(schema.fields + [StructField(MONTH, DateType())])
    df = spark.read.schema(full).parquet(path)
    if month is not None:
        if isinstance(month, str):
            month = dt.date.fromisoformat(month)
        df = df.where(F.col(MONTH) == F.lit(month.replace(day=1)))
    return df.select(*schema.fieldNames())


LEVEL_BITS = 8


def _levels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How far along its key's order each key value lies, by rows, in steps of 2**-LEVEL_BITS.

    Meant for keys with few distinct values, such as dates and districts.
    """
    values = df.select(*[F.col(k).cast("string").alias(k) for k in keys]).unpivot([], list(keys), "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    ahead = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("value"))
    before = F.sum("rows").over(ahead) - F.col("rows")
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counted.select("column_name", "value", F.floor(before * 2**LEVEL_BITS / total).cast("int").alias("level"))


def write_by_any_key(df: DataFrame, path: str, keys: Sequence[str], files: int = 64) -> None:
    """Parquet in about ``files`` files, laid out so that a lookup by any one of ``keys`` reads few of them.

    Rows lie along a curve that takes one bit of each key's level in turn, so a file covers a small range of
    every key, not only of the first.
    """
    levels = _levels(df, keys)
    placed = df
    for i, key in enumerate(keys):
        of_key = levels.where(F.col("column_name") == key).select(F.col("value").alias(f"_v{i}"), F.col("level").alias(f"_l{i}"))
        placed = placed.join(of_key, F.col(key).cast("string").eqNullSafe(F.col(f"_v{i}")), "left")
    bits = [
        F.shiftleft(F.shiftright(f"_l{i}", b).bitwiseAND(F.lit(1)).cast("bigint"), b * len(keys) + len(keys) - 1 - i)
        for b in range(LEVEL_BITS) for i in range(len(keys))
    ]
    # Rows of one place on the curve may be many, so they can be split.
    curve = [reduce(Column.__add__, bits), F.xxhash64(*df.columns)]
    placed.repartitionByRange(files, *curve).select(*df.columns).write.parquet(path)


def files_by_key(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Which files under ``path`` hold each value of each key, and in how many rows: ``(column_name, value,
    file, rows)``, dates written yyyy-MM-dd."""
    stored = spark.read.schema(schema).parquet(path)
    values = stored.select(
        F.col("_metadata.file_name").alias("file"), *[F.col(k).cast("string").alias(k) for k in keys]
    ).unpivot(["file"], list(keys), "column_name", "value")
    return values.groupBy("column_name", "value", "file").agg(F.count(F.lit(1)).alias("rows"))


def read_by_key(
    spark: SparkSession, path: str, schema: StructType, index: DataFrame, key: str, value: dt.date | str | None
) -> DataFrame:
    """The rows whose ``key`` is ``value``, from only the files that :func:`files_by_key` lists for it."""
    wanted = (F.col("column_name") == key) & F.col("value").eqNullSafe(F.lit(None if value is None else str(value)))
    names = [r[0] for r in index.where(wanted).select("file").collect()]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{n}" for n in names]).where(F.col(key).eqNullSafe(F.lit(value)))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split_by: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A database table; with ``split_by`` and bounds it is read over ``partitions`` parallel
    connections, each fetching one range of the split column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_by is not None:
        reader = (
            reader.option("partitionColumn", split_by)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10_000,
    truncate: bool = True,
    column_types: str | None = None,
) -> None:
    """Append to or replace a database table.  Overwrite truncates instead of dropping, so the
    table keeps its keys and column definitions; each partition writes over its own
    connection in batches of ``batch_size``."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", str(truncate).lower())
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
