"""Dimension tables and key checks.

A dimension is ``(id, description)`` split from the distinct cleaned values of one coded column.
All dimensions come from one scan of the fact: the coded columns are unpivoted into
(dimension, value) pairs and deduplicated together, so the fact is read once, not once per
dimension, and map-side partial aggregation collapses the low-cardinality values before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberstar.functions.text import code_of, description_of

ID_MAX_CHARS = 5
DESCRIPTION_MAX_CHARS = 255


def dimension_name(column: str) -> str:
    return f"{column}_dimension"


def dimension(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """``(id, description)`` for each distinct value of ``column``.

    The split runs after the distinct, so two spellings of one code give two rows with the same
    id.  With ``ordered`` the rows are sorted by the whole value.
    """
    values = df.select(F.col(column).alias("_value")).distinct()
    if ordered:
        values = values.orderBy("_value")
    return values.select(code_of(F.col("_value")).alias("id"), description_of(F.col("_value")).alias("description"))


def dimensions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every listed column's dimension in one table ``(dimension, id, description)``."""
    long = df.select(*columns).unpivot([], list(columns), "_column", "_value").distinct()
    return long.select(
        F.concat(F.col("_column"), F.lit("_dimension")).alias("dimension"),
        code_of(F.col("_value")).alias("id"),
        description_of(F.col("_value")).alias("description"),
    )


def unique_dimension(df: DataFrame, column: str) -> DataFrame:
    """One row per id of ``column``: the description held by the most rows with that id, ties
    going to the smallest description in byte order.

    Rows are first counted per (id, description) with map-side combining, so a frequent id
    reaches the final aggregation as a handful of counts, never as its rows.
    """
    pairs = df.select(code_of(F.col(column)).alias("id"), description_of(F.col(column)).alias("description"))
    counted = pairs.groupBy("id", "description").agg(F.count(F.lit(1)).alias("_rows"))
    return counted.groupBy("id").agg(
        F.min_by("description", F.struct(F.negative("_rows"), F.col("description"))).alias("description")
    )


CHECK_REASONS = ("null_id", "repeated_id", "long_id", "long_description")


def check_dimension(
    dims: DataFrame,
    id_max_chars: int = ID_MAX_CHARS,
    description_max_chars: int = DESCRIPTION_MAX_CHARS,
    group: Sequence[str] = ("dimension",),
) -> DataFrame:
    """Rows of ``dims`` that break the dimension table's definition, with every reason broken.

    Reasons, in order: ``null_id``; ``repeated_id`` (another row of the same dimension has the
    same non-null id); ``long_id`` and ``long_description`` (more characters than allowed).
    """
    per_id = Window.partitionBy(*group, "id")
    repeated = F.col("id").isNotNull() & (F.count(F.lit(1)).over(per_id) > 1)
    checks = [
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(repeated, F.lit("repeated_id")),
        F.when(F.char_length("id") > id_max_chars, F.lit("long_id")),
        F.when(F.char_length("description") > description_max_chars, F.lit("long_description")),
    ]
    flagged = dims.select(*group, "id", "description", F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def check_keys(df: DataFrame, key: str = "id", batch: str = "export_date") -> DataFrame:
    """Per batch: rows, null keys, keys held by more than one row, the rows holding them, and
    keys already seen in an earlier batch.

    The rows are read once, into (batch, key) pairs that all five figures follow from.  A hot or
    null key is one pair per batch, however many rows hold it.
    """
    pairs = df.groupBy(batch, key).agg(F.count(F.lit(1)).alias("_rows"))
    first_seen = F.min(batch).over(Window.partitionBy(key))
    per_pair = pairs.select(
        batch, "_rows", F.col(key).isNull().alias("_null"), (F.col(batch) > first_seen).alias("_later")
    )

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

    repeated = ~F.col("_null") & (F.col("_rows") > 1)
    return per_pair.groupBy(batch).agg(
        F.sum("_rows").alias("rows"),
        rows_where(F.col("_null")).alias("null_ids"),
        F.count_if(repeated).cast("bigint").alias("repeated_ids"),
        rows_where(repeated).alias("rows_with_repeated_ids"),
        F.count_if(~F.col("_null") & F.col("_later")).cast("bigint").alias("carried_ids"),
    )


def with_keys(fact: DataFrame, columns: Sequence[str], suffix: str = "_id") -> DataFrame:
    """The fact with a foreign key ``<column>_id`` per coded column: the code half of its value."""
    return fact.withColumns({f"{c}{suffix}": code_of(F.col(c)) for c in columns})


def unique_dimensions(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every listed column's unique dimension in one table ``(dimension, id, description)``, one
    row per (dimension, id), built from one scan as :func:`unique_dimension` builds one."""
    long = fact.select(*columns).unpivot([], list(columns), "_column", "_value")
    pairs = long.select(
        "_column", code_of(F.col("_value")).alias("id"), description_of(F.col("_value")).alias("description")
    )
    counted = pairs.groupBy("_column", "id", "description").agg(F.count(F.lit(1)).alias("_rows"))
    best = counted.groupBy("_column", "id").agg(
        F.min_by("description", F.struct(F.negative("_rows"), F.col("description"))).alias("description")
    )
    return best.select(F.concat(F.col("_column"), F.lit("_dimension")).alias("dimension"), "id", "description")


def with_labels(fact: DataFrame, dims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fact with ``<column>_id`` and ``<column>_label`` for each coded column, resolved
    against unique dimensions ``(dimension, id, description)``.

    Each lookup is a left join on one row per id, so the fact keeps its row count (a null key
    finds no label).  The joins
    carry no broadcast hint: adaptive execution broadcasts a dimension once its measured size
    is below the broadcast threshold and keeps a shuffle join otherwise.
    """
    out = with_keys(fact, columns)
    for c in columns:
        d = dims.where(F.col("dimension") == f"{c}_dimension").select(
            F.col("id").alias(f"{c}_id"), F.col("description").alias(f"{c}_label")
        )
        out = out.join(d, f"{c}_id", "left")
    keys = [f"{c}_id" for c in columns]
    return out.select(*fact.columns, *keys, *[f"{c}_label" for c in columns])


def dimension_history(fact: DataFrame, columns: Sequence[str], batch: str = "export_date") -> DataFrame:
    """Every description that each code of the listed columns had, with the time it was valid.

    A batch's description of a code is that of :func:`unique_dimensions` over the batch alone; it stays
    valid until a later batch holds the code with another one.  Columns: dimension, id, description,
    ``valid_from`` and ``valid_to`` (the batch that replaced it, null while it is current).
    """
    long = fact.select(batch, *columns).unpivot([batch], list(columns), "_column", "_value")
    counted = long.groupBy(
        "_column", code_of(F.col("_value")).alias("id"), description_of(F.col("_value")).alias("description"), batch
    ).agg(F.count(F.lit(1)).alias("_rows"))
    shown = counted.groupBy("_column", "id", batch).agg(
        F.min_by("description", F.struct(F.negative("_rows"), F.col("description"))).alias("description")
    )
    in_time = Window.partitionBy("_column", "id").orderBy(batch)
    changed = shown.withColumn("_before", F.lag("description").over(in_time)).where(
        ~F.col("_before").eqNullSafe(F.col("description"))
    )
    return changed.select(
        F.concat(F.col("_column"), F.lit("_dimension")).alias("dimension"), "id", "description",
        F.col(batch).alias("valid_from"), F.lead(batch).over(in_time).alias("valid_to"),
    )


def with_labels_as_of(fact: DataFrame, history: DataFrame, columns: Sequence[str], at: str = "export_date") -> DataFrame:
    """The fact with ``<column>_id`` and ``<column>_label`` for each coded column, with the description that
    ``history`` has for the date ``at``; null where the code had none yet.

    A code's periods travel as one row, so every lookup is an equality join on the code that keeps the
    fact's row count, and the period is picked from the joined row.
    """
    periods = history.groupBy("dimension", "id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "description"))).alias("_periods")
    )
    out = with_keys(fact, columns)
    for c in columns:
        of_column = periods.where(F.col("dimension") == dimension_name(c)).select(
            F.col("id").alias(f"{c}_id"), F.col("_periods").alias(f"_{c}")
        )
        begun = F.filter(f"_{c}", lambda p: p["valid_from"] <= F.col(at))
        label = F.try_element_at(begun, F.lit(-1))["description"].alias(f"{c}_label")
        joined = out.join(of_column, f"{c}_id", "left")
        out = joined.select(*out.columns, label)
    return out.select(*fact.columns, *[f"{c}_id" for c in columns], *[f"{c}_label" for c in columns])


def code_drift(fact: DataFrame, columns: Sequence[str], threshold: float = 4.0, batch: str = "export_date") -> DataFrame:
    """How each code's share of the rows differs from the month before, by calendar month of ``batch``.

    A month is compared with the latest earlier month that has rows.  ``z`` is the difference in shares
    over its standard error if both months had the same share, ``drifted`` whether it reaches
    ``threshold`` either way, and ``distance`` half the sum of all differences in the dimension.
    """
    month = F.trunc(batch, "month").alias("month")
    long = fact.select(month, *columns).unpivot(["month"], list(columns), "_column", "_value")
    counted = long.groupBy("_column", "month", code_of(F.col("_value")).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per month: the calendar bounds it.
    in_time = Window.orderBy("month")
    months = fact.groupBy(month).agg(F.count(F.lit(1)).alias("_m")).select(
        "month", "_m", F.lag("_m").over(in_time).alias("_n"), F.lead("month").over(in_time).alias("_next")
    )
    known = counted.join(F.broadcast(months), "month")
    nothing = F.lit(0).cast("bigint")
    both = known.select("_column", "month", "id", "rows", nothing.alias("previous_rows")).unionByName(
        known.where(F.col("_next").isNotNull()).select(
            "_column", F.col("_next").alias("month"), "id", nothing.alias("rows"), F.col("rows").alias("previous_rows")
        )
    )
    pairs = both.groupBy("_column", "month", "id").agg(
        F.sum("rows").alias("rows"), F.sum("previous_rows").alias("previous_rows")
    ).join(F.broadcast(months.where(F.col("_n").isNotNull())), "month")
    share, previous = F.col("rows") / F.col("_m"), F.col("previous_rows") / F.col("_n")
    p = (F.col("rows") + F.col("previous_rows")) / (F.col("_m") + F.col("_n"))
    error = F.sqrt(p * (1 - p) * (1 / F.col("_m") + 1 / F.col("_n")))
    scored = pairs.select(
        F.concat(F.col("_column"), F.lit("_dimension")).alias("dimension"), "month", "id", "rows", "previous_rows",
        share.alias("share"), previous.alias("previous_share"),
        F.when(p < 1, F.try_divide(share - previous, error)).otherwise(0.0).alias("z"),
    )
    apart = F.sum(F.abs(F.col("share") - F.col("previous_share"))).over(Window.partitionBy("dimension", "month")) / 2
    return scored.withColumns({"drifted": F.abs("z") >= threshold, "distance": apart})


def orphaned_keys(fact: DataFrame, dims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keys in ``fact`` that their dimension lacks: ``(dimension, id, orphaned_rows)``, one row for
    each such key."""
    keys = with_keys(fact, columns).select(*[f"{c}_id" for c in columns]).unpivot(
        [], [f"{c}_id" for c in columns], "_column", "id"
    )
    keys = keys.select(F.concat(F.regexp_replace("_column", "_id$", ""), F.lit("_dimension")).alias("dimension"), "id")
    counted = keys.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("orphaned_rows"))
    return counted.join(dims.select("dimension", "id"), ["dimension", "id"], "left_anti")


def key_tests(
    staging: DataFrame, dims: DataFrame, columns: Sequence[str], key: str = "id", cursor: str = "incident_date"
) -> DataFrame:
    """The warehouse's key tests: one row ``(table_name, column_name, test, failures)`` per test, passed
    ones included.

    ``not_null`` counts rows without a value, ``unique`` the values held by more than one row, and
    ``relationships`` the staging rows whose code its dimension lacks.
    """
    names = [dimension_name(c) for c in columns]
    tests = [("staging", key, "not_null"), ("staging", cursor, "not_null"), ("staging", key, "unique")]
    tests += [("staging", c, "relationships") for c in columns]
    tests += [(name, "id", test) for name in names for test in ("not_null", "unique")]
    expected = staging.sparkSession.createDataFrame(tests, "table_name string, column_name string, test string")

    def result(table: Column, column: Column, test: str, failures: Column) -> list[Column]:
        return [table.alias("table_name"), column.alias("column_name"), F.lit(test).alias("test"), failures.alias("failures")]

    of_staging, of_id = F.lit("staging"), F.lit("id")
    nulls = staging.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in (key, cursor)]).unpivot(
        [], [key, cursor], "_column", "_nulls"
    )
    repeated = staging.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    orphans = orphaned_keys(staging, dims, columns).groupBy("dimension").agg(F.sum("orphaned_rows").alias("_rows"))
    ids = dims.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("_rows")).groupBy("dimension").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("_rows"))).alias("_nulls"),
        F.count_if(F.col("id").isNotNull() & (F.col("_rows") > 1)).alias("_repeated"),
    )
    found = [
        nulls.select(*result(of_staging, F.col("_column"), "not_null", F.col("_nulls"))),
        repeated.agg(F.count(F.lit(1)).alias("_ids")).select(*result(of_staging, F.lit(key), "unique", F.col("_ids"))),
        orphans.select(
            *result(of_staging, F.regexp_replace("dimension", "_dimension$", ""), "relationships", F.col("_rows"))
        ),
        ids.select(*result(F.col("dimension"), of_id, "not_null", F.col("_nulls"))),
        ids.select(*result(F.col("dimension"), of_id, "unique", F.col("_repeated"))),
    ]
    failures = reduce(DataFrame.unionByName, found)
    return expected.join(failures, ["table_name", "column_name", "test"], "left").fillna(0, ["failures"])
