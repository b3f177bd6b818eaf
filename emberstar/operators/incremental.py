"""Incremental loading: the date cursor, the upsert by id and the staging replay.

The staging table is maintained like this, one batch (a daily export) at a time, in batch order:

* if staging is missing or empty, it becomes the batch (first build: every row, null dates too);
* otherwise ``M`` is staging's largest date, the batch's *delta* is its rows dated strictly after
  ``M`` (after ``M - lookback`` with a lookback), and staging becomes its rows whose id is in no
  delta row (null ids never match) plus every delta row.

Applying batches one by one would take one Spark job per day of history.  Instead
:func:`replay` computes the same result for any number of batches in a fixed number of
shuffles, from two facts:

1. *Supersession.* A delta row survives to the end exactly when no later batch's delta holds
   its id.  So the final staging is the delta rows whose id is null or whose batch is the last
   batch whose delta holds that id: an aggregation of the last batch per id and a join back.
2. *Cursors.* With a strict cursor, a step only adds rows dated after ``M`` and removes rows
   dated at most ``M``, so staging's maximum after a step is ``max(M, max date of the batch)``:
   each batch's cursor is a running maximum over earlier batches' maxima, a window over a
   table of one row per batch.  With a lookback, a correction can move the row holding ``M``
   to an earlier date, so running maxima are only an upper bound; the true cursors follow from
   the deltas they imply, and the two are iterated to a fixed point (each round fixes at least
   the first wrong cursor; in practice one round confirms the first guess).

Tables of one row per batch are bounded by the number of days of history, not by data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberstar.operators import sieve
from emberstar.session import checkpoint_root

KEY = "id"
CURSOR = "incident_date"
BATCH = "export_date"

_SEQ = "_seq"
_FIRST = "_first"
_CUR = "_cursor"
_SRC = "_src"


def latest_cursor(target: DataFrame, cursor: str = CURSOR) -> Column:
    """The target's largest non-null cursor value as a scalar-subquery column (null when the
    target holds no dated row)."""
    return target.agg(F.max(cursor)).scalar()


def newer_than(source: DataFrame, target: DataFrame, cursor: str = CURSOR) -> DataFrame:
    """Rows of ``source`` dated strictly after the target's latest date.

    A target with no dated row is a first build: every source row is kept.  Null dates never
    qualify otherwise.
    """
    m = latest_cursor(target, cursor)
    return source.where(m.isNull() | (F.col(cursor) > m))


def upsert(target: DataFrame, delta: DataFrame, key: str = KEY) -> DataFrame:
    """Target rows whose key is in no delta row, plus every delta row.

    Null keys never match: target rows with a null key stay and delta rows with one are added,
    except that a null-key target row equal in every column to a delta row is replaced by it,
    so applying the same delta twice gives the same table.  Repeated delta keys are all kept.
    One anti join serves both: rows match on the key and, where that is null, on the whole row,
    which also spreads null-key rows over the join's partitions.
    """
    whole_row = F.when(F.col(key).isNull(), F.struct(*target.columns))
    replaced = delta.select(F.col(key).alias("_k"), whole_row.alias("_row"))
    same = F.col(key).eqNullSafe(F.col("_k")) & whole_row.eqNullSafe(F.col("_row"))
    return target.join(replaced, same, "left_anti").unionByName(delta)


def _sequenced(batches: DataFrame, staging: DataFrame | None, batch: str) -> DataFrame:
    """Incoming rows tagged ``_src = 1``; existing staging rows, if any, tagged ``_src = 0`` so
    they act as an already applied first build that precedes every batch."""
    incoming = batches.withColumn(_SRC, F.lit(1))
    if staging is None:
        return incoming
    return staging.withColumn(_SRC, F.lit(0)).unionByName(incoming)


def _batch_table(rows: DataFrame, batch: str, cursor: str) -> DataFrame:
    """One row per batch: its sequence number and its largest date.  Existing staging is one
    batch of its own (sequence 1)."""
    order_key = F.when(F.col(_SRC) == 0, F.lit(None)).otherwise(F.col(batch))
    per_batch = rows.groupBy(F.col(_SRC), order_key.alias("_batch")).agg(F.max(cursor).alias("_bmax"))
    seq = F.row_number().over(Window.orderBy(_SRC, "_batch"))
    return per_batch.select(seq.alias(_SEQ), _SRC, "_batch", "_bmax")


def _running_cursors(batches: DataFrame) -> DataFrame:
    """For each batch, the running maximum of earlier batches' largest dates."""
    earlier = Window.orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, -1)
    return batches.select(
        _SEQ,
        _SRC,
        "_batch",
        "_bmax",
        F.max("_bmax").over(earlier).alias(_CUR),
        (F.col(_SEQ) == 1).alias(_FIRST),
    )


def _attach(rows: DataFrame, cursors: DataFrame, batch: str) -> DataFrame:
    key = F.when(F.col(_SRC) == 0, F.lit(None)).otherwise(F.col(batch))
    small = cursors.select(
        _SEQ, F.col(_SRC).alias("_src_b"), F.col("_batch").alias("_batch_b"), _CUR, _FIRST
    )
    # One row per export: the calendar bounds it, so every task can hold it.
    joined = rows.join(
        F.broadcast(small), (F.col(_SRC) == F.col("_src_b")) & key.eqNullSafe(F.col("_batch_b")), "inner"
    )
    return joined.drop("_src_b", "_batch_b")


def _qualifies(cursor: str, lookback_days: int) -> Column:
    """Whether a row belongs to its batch's delta.  A batch whose cursor is null (nothing dated
    has been loaded yet) is treated like a first build."""
    bound = F.col(_CUR) if lookback_days == 0 else F.date_sub(F.col(_CUR), lookback_days)
    newer = F.coalesce(F.col(cursor) > bound, F.lit(False))
    return F.col(_FIRST) | F.col(_CUR).isNull() | newer


def _pairs(delta: DataFrame, key: str) -> DataFrame:
    """The (key, batch) pairs of the delta rows: ``_k``, ``_s``, their ``_rows`` and ``_by``, the later batch
    that replaces them, null if none does.

    A key is one pair per batch here, however many rows hold it.  A null key is never replaced; that
    is settled after the window, since a filter pushed below it would keep Spark from reusing the
    shuffle that the delta's rows come from.
    """
    pairs = delta.groupBy(key, _SEQ).agg(F.count(F.lit(1)).alias("_rows"))
    later = F.lead(_SEQ).over(Window.partitionBy(key).orderBy(_SEQ))
    return pairs.select(
        F.col(key).alias("_k"), F.col(_SEQ).alias("_s"), "_rows", F.when(F.col(key).isNotNull(), later).alias("_by")
    )


def _replaced(delta: DataFrame, key: str) -> DataFrame:
    """The pairs of :func:`_pairs` whose rows a later batch replaces."""
    return _pairs(delta, key).where(F.col("_by").isNotNull())


def _maybe_among(delta: DataFrame, pairs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The delta rows that are surely not among the ``pairs``, and those that may be.

    Most rows stay for good, so only the others need to be shuffled whole."""
    return sieve.split(delta, F.xxhash64(key, _SEQ), pairs.select(F.xxhash64("_k", "_s")))


def _surviving(delta: DataFrame, key: str, stored: bool = False, distinct: bool = False) -> DataFrame:
    """Delta rows not superseded by a later batch's delta holding the same key.

    Rows meet the replaced pairs by key and batch, so the rows of a hot key spread over its batches,
    and adaptive execution can split what is left of it: no aggregation sits between shuffle and join.
    Equal rows share their key and batch, so only pairs of several rows can hold repeats.
    """
    pairs = _pairs(delta, key)
    # Every pair has rows.  Asking for them here too makes both uses read the same columns, so Spark shuffles once.
    replaced = pairs.where("_by is not null and _rows > 0").select("_k", "_s")
    same = F.col(key).eqNullSafe(F.col("_k")) & (F.col(_SEQ) == F.col("_s"))
    if not stored:
        left = delta.join(replaced, same, "left_anti")
        return left.dropDuplicates() if distinct else left
    stay, others = _maybe_among(delta, pairs.where("_by is not null or _rows > 1") if distinct else replaced, key)
    left = others.join(replaced, same, "left_anti")
    return stay.unionByName(left.dropDuplicates() if distinct else left)


def _true_cursors(delta: DataFrame, batches: DataFrame, key: str, cursor: str) -> DataFrame:
    """Each batch's cursor computed from the deltas: the largest date among rows present in
    staging just before the batch, i.e. rows of an earlier batch not yet superseded."""
    pairs = delta.where(F.col(key).isNotNull()).groupBy(key, _SEQ).agg(F.max(cursor).alias("_d"))
    nxt = F.lead(_SEQ).over(Window.partitionBy(key).orderBy(_SEQ))
    keyed = pairs.select(_SEQ, nxt.alias("_sup"), "_d")
    unkeyed = (
        delta.where(F.col(key).isNull())
        .groupBy(_SEQ)
        .agg(F.max(cursor).alias("_d"))
        .select(_SEQ, F.lit(None).cast("int").alias("_sup"), "_d")
    )
    spans = (
        keyed.unionByName(unkeyed)
        .where(F.col("_d").isNotNull())
        .groupBy(_SEQ, "_sup")
        .agg(F.max("_d").alias("_d"))
    )
    last_seq = batches.agg(F.max(_SEQ)).scalar()
    # a row of batch s superseded at batch t is in staging before batches s+1 .. t
    until = F.coalesce(F.col("_sup"), last_seq)
    covered = spans.where(F.col(_SEQ) < until).select(
        F.explode(F.sequence(F.col(_SEQ) + 1, until)).alias(_SEQ), "_d"
    )
    present = covered.groupBy(_SEQ).agg(F.max("_d").alias("_true"))
    out = batches.join(present, _SEQ, "left")
    return out.select(_SEQ, _SRC, "_batch", "_bmax", F.col("_true").alias(_CUR), (F.col(_SEQ) == 1).alias(_FIRST))


def settled_cursors(
    batches: DataFrame,
    *,
    staging: DataFrame | None = None,
    lookback_days: int = 0,
    key: str = KEY,
    cursor: str = CURSOR,
    batch: str = BATCH,
    max_rounds: int | None = None,
) -> DataFrame:
    """The cursor that each batch meets when the batches are applied in order: one row per batch, to be
    passed on to :func:`replay` or :func:`lifetimes`.  Only the key, the date and the batch are read."""
    if lookback_days < 0:
        raise ValueError("lookback_days must be >= 0")
    used = (key, cursor, batch)
    rows = _sequenced(batches.select(*used), None if staging is None else staging.select(*used), batch)
    batch_table = _batch_table(rows, batch, cursor)
    cursors = _running_cursors(batch_table)
    if lookback_days == 0:
        return cursors
    checkpoint_root(batches.sparkSession)
    rounds = 0
    while True:
        cursors = cursors.checkpoint()
        delta = _attach(rows, cursors, batch).where(_qualifies(cursor, lookback_days))
        true = _true_cursors(delta, batch_table, key, cursor).checkpoint()
        changed = (
            cursors.alias("a")
            .join(true.alias("b"), _SEQ)
            .where(~F.col(f"a.{_CUR}").eqNullSafe(F.col(f"b.{_CUR}")))
            .limit(1)
            .count()
        )
        if not changed:
            return cursors
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError("cursor iteration did not settle")
        cursors = true


def taken(
    batches: DataFrame,
    cursors: DataFrame,
    *,
    lookback_days: int = 0,
    key: str = KEY,
    cursor: str = CURSOR,
    batch: str = BATCH,
    count_others: bool = False,
) -> DataFrame:
    """The rows that staging takes from their batches, given the ``cursors`` that the batches meet.

    With ``count_others`` the other rows come too, but hold only their key, date and batch, so that
    :func:`changes` can count them.
    """
    attached = _attach(_sequenced(batches, None, batch), cursors, batch)
    qualifies = _qualifies(cursor, lookback_days)
    if not count_others:
        return attached.where(qualifies).select(*batches.columns)
    kept = (key, cursor, batch)
    return attached.select(*[c if c in kept else F.when(qualifies, F.col(c)).alias(c) for c in batches.columns])


def replay(
    batches: DataFrame,
    *,
    staging: DataFrame | None = None,
    lookback_days: int = 0,
    key: str = KEY,
    cursor: str = CURSOR,
    batch: str = BATCH,
    cursors: DataFrame | None = None,
    stored: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Staging after applying every batch of ``batches`` in ascending ``batch`` order.

    ``staging`` is the table before the first batch (missing or empty means the first batch is a
    first build).  Returns rows with the input's columns.  With the ``cursors`` of the whole staging table,
    ``staging`` may be any part of it, and the same part comes back changed.  If all inputs are ``stored``
    tables, they are read more often, so that few rows are shuffled whole.  With ``distinct``, rows of a batch
    that are equal in every column count as one.
    """
    if cursors is None:
        cursors = settled_cursors(
            batches, staging=staging, lookback_days=lookback_days, key=key, cursor=cursor, batch=batch
        )
    delta = _attach(_sequenced(batches, staging, batch), cursors, batch).where(_qualifies(cursor, lookback_days))
    return _surviving(delta, key, stored, distinct).select(*batches.columns)


ADDED, REMOVED = "added_on", "removed_on"


def lifetimes(
    batches: DataFrame,
    *,
    staging: DataFrame | None = None,
    lookback_days: int = 0,
    key: str = KEY,
    cursor: str = CURSOR,
    batch: str = BATCH,
    cursors: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Every row that staging holds at some time while :func:`replay` applies ``batches``.

    Beside the input's columns, ``added_on`` is the batch that added the row, null for a row of the given
    ``staging``, and ``removed_on`` the batch that replaced it, null while it stays.  What a batch changed,
    and staging as it stood after any batch, follow from these two.  ``stored`` is as in :func:`replay`.
    """
    if cursors is None:
        cursors = settled_cursors(
            batches, staging=staging, lookback_days=lookback_days, key=key, cursor=cursor, batch=batch
        )
    delta = _attach(_sequenced(batches, staging, batch), cursors, batch).where(_qualifies(cursor, lookback_days))
    # One row per export: the calendar bounds it.
    removal = F.broadcast(cursors.select(F.col(_SEQ).alias("_by"), F.col("_batch").alias(REMOVED)))
    replaced = _replaced(delta, key).select("_k", "_s", "_by").join(removal, "_by")
    stay, others = _maybe_among(delta, replaced, key) if stored else (None, delta)
    held = others.join(replaced, F.col(key).eqNullSafe(F.col("_k")) & (F.col(_SEQ) == F.col("_s")), "left")
    if stored:
        held = stay.unionByName(held.select(*delta.columns, REMOVED), allowMissingColumns=True)
    return held.select(*batches.columns, F.when(F.col(_SRC) == 1, F.col(batch)).alias(ADDED), REMOVED)


def changes(
    batches: DataFrame,
    *,
    staging: DataFrame | None = None,
    lookback_days: int = 0,
    key: str = KEY,
    cursor: str = CURSOR,
    batch: str = BATCH,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """What each batch changes when :func:`replay` applies it, one row per batch.

    Columns: the batch, ``fact_rows`` (its rows), ``cursor_date`` (staging's latest date before it),
    ``delta_rows`` (rows it adds), ``replaced_rows`` (staging rows it removes) and ``staging_rows``
    (staging's rows after it).
    """
    if cursors is None:
        cursors = settled_cursors(
            batches, staging=staging, lookback_days=lookback_days, key=key, cursor=cursor, batch=batch
        )
    attached = _attach(_sequenced(batches, staging, batch), cursors, batch)
    taken = _qualifies(cursor, lookback_days)
    added = attached.groupBy(_SEQ).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(taken).alias("delta_rows")
    )
    removed = _replaced(attached.where(taken), key).groupBy(F.col("_by").alias(_SEQ)).agg(
        F.sum("_rows").alias("replaced_rows")
    )
    steps = cursors.join(added, _SEQ).join(removed, _SEQ, "left").fillna(0, ["replaced_rows"])
    total = F.sum(F.col("delta_rows") - F.col("replaced_rows")).over(Window.orderBy(_SEQ))
    steps = steps.withColumn("staging_rows", total).where(F.col(_SRC) == 1)
    return steps.select(
        F.col("_batch").alias(batch), "fact_rows", F.col(_CUR).alias("cursor_date"), "delta_rows", "replaced_rows",
        "staging_rows",
    )


def compare_lookbacks(
    batches: DataFrame, lookbacks: Sequence[int], key: str = KEY, cursor: str = CURSOR, batch: str = BATCH
) -> DataFrame:
    """What :func:`replay` loads and misses with each of ``lookbacks``, one row per value.

    ``loaded_rows`` are the delta rows of all batches and ``staging_rows`` those left in the end.  Distinct
    keys are ``missing_incidents`` if staging has no row of them, ``outdated_incidents`` if it only has rows of
    an earlier batch than their last, and else ``current_incidents``.
    """
    # A key with a single row is never replaced, like a row without a key, and needs no grouping by key.
    known = F.col(key).isNotNull()
    repeated = batches.where(known).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    single, others = sieve.split(batches.select(key, cursor, batch), F.xxhash64(key), repeated.select(F.xxhash64(key)))
    rows = single.select(F.lit(None).cast(batches.schema[key].dataType).alias(key), known.alias("_known"), cursor, batch)
    checkpoint_root(batches.sparkSession)
    rows = rows.unionByName(others.withColumn("_known", known)).checkpoint()
    last = rows.where(known).groupBy(key).agg(F.max(batch).alias("_last"))
    singles = rows.agg(F.count_if(F.col("_known") & ~known)).scalar()
    nothing = F.lit(0).cast("bigint")
    compared = []
    for days in lookbacks:
        cursors = settled_cursors(rows, lookback_days=days, key=key, cursor=cursor, batch=batch)
        held = lifetimes(rows.where(known), lookback_days=days, key=key, cursor=cursor, batch=batch, cursors=cursors)
        stays = F.col(REMOVED).isNull()
        per_key = held.groupBy(key).agg(
            F.count(F.lit(1)).alias("_loaded"), F.count_if(stays).alias("_staged"), F.max(F.when(stays, F.col(batch))).alias("_held")
        ).join(last, key, "full")
        compared.append(per_key.agg(
            F.lit(days).alias("lookback_days"),
            F.sum("_loaded").alias("loaded_rows"),
            F.sum("_staged").alias("staging_rows"),
            F.count_if(F.col("_held").isNull()).alias("missing_incidents"),
            F.count_if(F.col("_held") < F.col("_last")).alias("outdated_incidents"),
            F.count_if(F.col("_held") == F.col("_last")).alias("current_incidents"),
        ))
        alone = _attach(_sequenced(rows.where(~known), None, batch), cursors, batch).where(_qualifies(cursor, days))
        found = alone.agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_known").alias("_found"))
        compared.append(found.select(
            F.lit(days).alias("lookback_days"), F.col("_rows").alias("loaded_rows"), F.col("_rows").alias("staging_rows"),
            (singles - F.col("_found")).alias("missing_incidents"), nothing.alias("outdated_incidents"),
            F.col("_found").alias("current_incidents"),
        ))
    figures = ("loaded_rows", "staging_rows", "missing_incidents", "outdated_incidents", "current_incidents")
    return reduce(DataFrame.unionByName, compared).groupBy("lookback_days").agg(
        *[F.coalesce(F.sum(c), nothing).alias(c) for c in figures]
    )


def month_of(column: str = CURSOR) -> Column:
    """The first day of a date's calendar month."""
    return F.trunc(column, "month").alias("month")


def months_changed(held: DataFrame, earlier: DataFrame | None = None, cursor: str = CURSOR, batch: str = BATCH) -> DataFrame:
    """The months of staging that each batch touched: ``removed_rows`` of the month, ``added_rows``, and the
    ``month_rows`` it holds afterwards.

    ``held`` are the rows that came or went, as :func:`lifetimes` gives them; ``earlier`` is this report for
    the batches before them.  Null dates are a month of their own.
    """

    def counted(at: str, name: str) -> DataFrame:
        return held.where(F.col(at).isNotNull()).groupBy(F.col(at).alias(batch), month_of(cursor)).agg(
            F.count(F.lit(1)).alias(name)
        )

    steps = counted(REMOVED, "removed_rows").unionByName(counted(ADDED, "added_rows"), allowMissingColumns=True)
    changed = steps.groupBy(batch, "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("removed_rows", "added_rows")]
    )
    if earlier is not None:
        before = earlier.groupBy("month").agg(F.max_by("month_rows", batch).alias("added_rows"))
        changed = before.select(
            F.lit(None).cast("date").alias(batch), "month", F.lit(0).cast("bigint").alias("removed_rows"), "added_rows"
        ).unionByName(changed)
    since = Window.partitionBy("month").orderBy(F.asc_nulls_first(batch))
    running = changed.withColumn("month_rows", F.sum(F.col("added_rows") - F.col("removed_rows")).over(since))
    return running.where(F.col(batch).isNotNull())


def skipped_rows(batches: DataFrame, *, key: str = KEY, cursor: str = CURSOR, batch: str = BATCH) -> DataFrame:
    """Rows the strict cursor leaves out of each batch's delta, after the first build, with
    ``reason`` ('null_date' or 'not_newer') and ``cursor_date``, the staging maximum used."""
    rows = _sequenced(batches, None, batch)
    cursors = _running_cursors(_batch_table(rows, batch, cursor))
    attached = _attach(rows, cursors, batch)
    skipped = attached.where(~_qualifies(cursor, 0))
    reason = F.when(F.col(cursor).isNull(), F.lit("null_date")).otherwise(F.lit("not_newer"))
    return skipped.select(*batches.columns, reason.alias("reason"), F.col(_CUR).alias("cursor_date"))


def corrections(df: DataFrame, key: str = KEY, batch: str = BATCH, ignore: Sequence[str] = ("exported_at",)) -> DataFrame:
    """Every column that differs between two successive batches holding the same key.

    A column's values in a batch are the distinct non-null values of the key's rows there, as text in
    byte order, so a key repeated within a batch is covered.  Columns: the key, the batch,
    column_name, ``previous_<batch>``, old_values, new_values.  Rows without a key are left out.

    Few keys come in more than one batch, and only their rows are shuffled, once.
    """
    columns = [c for c in df.columns if c not in (key, batch, *ignore)]
    keyed = df.where(F.col(key).isNotNull())
    several = (F.min(batch) != F.max(batch)) | (F.count(batch) < F.count(F.lit(1)))
    resent = keyed.groupBy(key).agg(several.alias("_several")).where("_several").select(F.xxhash64(key))
    _, rows = sieve.split(keyed.drop(*ignore), F.xxhash64(key), resent)
    held = rows.repartition(key).groupBy(key, batch).agg(
        *[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns]
    )
    earlier = F.lag(F.struct(batch, *columns)).over(Window.partitionBy(key).orderBy(batch))
    pairs = held.withColumn("_old", earlier).where(F.col("_old").isNotNull())
    fields = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col("_old")[c].alias("old"), F.col(c).alias("new")) for c in columns
    ])
    changed = pairs.select(
        key, batch, F.col("_old")[batch].alias(f"previous_{batch}"),
        F.explode(F.filter(fields, lambda f: f["old"] != f["new"])).alias("_field"),
    )
    return changed.select(
        key, batch, F.col("_field.name").alias("column_name"), f"previous_{batch}",
        F.col("_field.old").alias("old_values"), F.col("_field.new").alias("new_values"),
    )


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
