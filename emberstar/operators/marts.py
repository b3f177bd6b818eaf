"""Aggregate marts: counts and losses per group key.

Every mart is one ``groupBy().agg()``: Spark combines partial aggregates on the map side, so only
one small buffer per group and partition crosses the shuffle, and a hot group (one district
holding a large share of rows) costs no more than a cold one.  ``unique_incidents`` is an exact
distinct count, which Spark plans as a two-level aggregation over (key, id) pairs; distinct
counts never add up across groups, so marts are always rebuilt from rows, not from other marts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberstar.operators import sieve

ID = "id"
DATE = "incident_date"
BATTALION = "battalion"
DISTRICT = "neighborhood_district"
PROPERTY_LOSS = "estimated_property_loss"
CONTENTS_LOSS = "estimated_contents_loss"

STANDARD_MEASURES = ("total_incidents", "unique_incidents", "total_property_loss", "total_contents_loss")


def measure(name: str) -> Column:
    """The column expression of one standard measure."""
    if name == "total_incidents":
        expr = F.count(F.lit(1))
    elif name == "unique_incidents":
        expr = F.count_distinct(F.col(ID))
    elif name == "total_property_loss":
        expr = F.coalesce(F.sum(PROPERTY_LOSS), F.lit(0)).cast("bigint")
    elif name == "total_contents_loss":
        expr = F.coalesce(F.sum(CONTENTS_LOSS), F.lit(0)).cast("bigint")
    else:
        raise ValueError(f"unknown measure {name!r}; known: {STANDARD_MEASURES}")
    return expr.alias(name)


def mart(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str] = STANDARD_MEASURES) -> DataFrame:
    """The named measures per group of ``keys``; null keys form their own group."""
    return df.groupBy(*keys).agg(*[measure(m) for m in measures])


def by_date(df: DataFrame) -> DataFrame:
    return mart(df, [DATE])


def by_battalion(df: DataFrame) -> DataFrame:
    return mart(df, [BATTALION])


def by_neighborhood(df: DataFrame) -> DataFrame:
    return mart(df, [DISTRICT])


def by_day_and_battalion(df: DataFrame) -> DataFrame:
    return mart(df, [DATE, BATTALION], ("total_incidents", "total_property_loss"))


def beside(mart: DataFrame, strict: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A mart's measures next to those of the same mart over other rows, prefixed ``strict_``.

    One row per group of either; a group that one of them lacks has 0 there.
    """
    measures = [c for c in mart.columns if c not in keys]
    both = mart.withColumn("_strict", F.lit(False)).unionByName(strict.withColumn("_strict", F.lit(True)))

    def figure(name: str, of_strict: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_strict") == of_strict, F.col(name))), F.lit(0))

    return both.groupBy(*keys).agg(
        *[figure(m, False).alias(m) for m in measures], *[figure(m, True).alias(f"strict_{m}") for m in measures]
    )


MART_KEYS: dict[str, tuple[str, ...]] = {
    "by_date": (DATE,),
    "by_battalion": (BATTALION,),
    "by_neighborhood": (DISTRICT,),
    "by_day_and_battalion": (DATE, BATTALION),
}
SHORT_MARTS = ("by_day_and_battalion",)
"""Marts that lack the measures in LONG_ONLY."""
LONG_ONLY = ("unique_incidents", "total_contents_loss")


def marts_changed(
    held: DataFrame, earlier: DataFrame | None = None, added: str = "added_on", removed: str = "removed_on", batch: str = "export_date"
) -> DataFrame:
    """The mart rows that each batch changed: a group's measures after every batch that changed any of them.

    ``held`` are the staging rows that came or went, each with the batch that ``added`` it (null if it was
    there before) and the one that ``removed`` it (null if it stays).  ``earlier`` is this report for the
    batches before them, from which the sums go on.  Columns: the batch, ``mart``, the keys of all marts
    (null where a mart does not group by them) and the measures, 0 for a group that vanished.

    A distinct incident enters a group with its first row there and leaves with its last.  Rows that a batch
    removes and rows it leaves alone never share an id, so the changed rows tell both.  An incident that has a
    single row comes and goes with it, so only those with several rows are followed by id.  Several steps
    read ``held``, so it should be stored.
    """
    keys = ["mart", DATE, BATTALION, DISTRICT]
    groups = F.explode(F.array(*[
        F.struct(
            F.lit(mart).alias("mart"),
            *[(F.col(k) if k in own else F.lit(None).cast(held.schema[k].dataType)).alias(k) for k in keys[1:]],
            (F.lit(None).cast(held.schema[ID].dataType) if mart in SHORT_MARTS else F.col(ID)).alias(ID),
        )
        for mart, own in MART_KEYS.items()
    ]))
    events = F.explode(F.filter(
        F.array(
            F.struct(F.col(added).alias("at"), F.lit(1).alias("sign")),
            F.struct(F.col(removed).alias("at"), F.lit(-1).alias("sign")),
        ),
        lambda e: (e["sign"] == 1) | e["at"].isNotNull(),
    ))

    def moves(rows: DataFrame) -> DataFrame:
        moved = rows.select("*", events.alias("_event")).select(groups.alias("_group"), "_event.*", PROPERTY_LOSS, CONTENTS_LOSS)
        return moved.select(
            *[F.col(f"_group.{k}").alias(k) for k in (*keys, ID)], "at", F.col("sign").cast("bigint").alias("total_incidents"),
            (F.col("sign") * F.col(PROPERTY_LOSS)).alias("total_property_loss"),
            (F.col("sign") * F.col(CONTENTS_LOSS)).alias("total_contents_loss"),
        )

    repeated = held.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    single, others = sieve.split(held, F.xxhash64(ID), repeated.select(F.xxhash64(ID)))
    per_id = moves(others).groupBy(*keys, ID, "at").agg(
        *[F.sum(m).alias(m) for m in STANDARD_MEASURES if m != "unique_incidents"]
    )
    so_far = Window.partitionBy(*keys, ID).orderBy(F.asc_nulls_first("at"))
    rows = F.sum("total_incidents").over(so_far)
    entered = (rows > 0).cast("bigint") - (rows - F.col("total_incidents") > 0).cast("bigint")
    both = moves(single).withColumn("unique_incidents", F.col("total_incidents")).unionByName(
        per_id.withColumn("unique_incidents", entered)
    )
    per_group = (
        both.withColumn("unique_incidents", F.when(F.col(ID).isNotNull(), F.col("unique_incidents")).otherwise(0))
        .where(F.col("at").isNotNull())
        .groupBy(*keys, F.col("at").alias(batch))
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in STANDARD_MEASURES])
    )
    shown = {m: F.col(m) for m in STANDARD_MEASURES}
    for m in LONG_ONLY:
        shown[m] = F.when(~F.col("mart").isin(*SHORT_MARTS), F.col(m))
    changed = per_group.where(F.greatest(*[F.abs(F.coalesce(c, F.lit(0))) for c in shown.values()]) > 0)
    if earlier is not None:
        before = latest_of(earlier, keys, batch).withColumn(batch, F.lit(None).cast(held.schema[added].dataType))
        changed = changed.unionByName(before.fillna(0, list(STANDARD_MEASURES)))
    since = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(batch))
    running = changed.withColumns({m: F.sum(m).over(since) for m in STANDARD_MEASURES}).where(F.col(batch).isNotNull())
    return running.select(batch, *keys, *[shown[m].alias(m) for m in STANDARD_MEASURES])


def latest_of(changes: DataFrame, keys: Sequence[str], batch: str = "export_date") -> DataFrame:
    """Each group's measures after the last batch that changed them; groups that vanished are left out."""
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*STANDARD_MEASURES), batch).alias("_last"))
    return last.select(*keys, "_last.*").where(F.col("total_incidents") > 0)


COLLATION = "UNICODE_CI_AI_RTRIM"
"""Groups text ignoring letter case, accents and trailing spaces, as a case- and
accent-insensitive database collation does; other spaces still count."""


def by_neighborhood_collated(df: DataFrame, collation: str = COLLATION) -> DataFrame:
    """The district mart with districts grouped under ``collation``.

    Each group is shown by its smallest member in byte order.
    """
    grouped = df.groupBy(F.collate(F.col(DISTRICT), collation).alias("_group")).agg(
        F.min(F.col(DISTRICT).cast("string")).alias(DISTRICT),
        *[measure(m) for m in STANDARD_MEASURES],
    )
    return grouped.select(DISTRICT, *STANDARD_MEASURES)


SKETCH_BITS = 14
"""Size of the distinct-count sketches, as a power of two: a relative deviation of about 0.8%, and
exact counts while a group is small."""


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Row count and estimated distinct non-null ``column`` values per group of ``keys``.

    Each group aggregates one HyperLogLog sketch, so only sketches of bounded size cross the shuffle.
    """
    # Sketches pass over empty texts, so values are hashed first.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    sketch = F.hll_sketch_agg(value, SKETCH_BITS)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name),
    )


def daily_ids(df: DataFrame) -> DataFrame:
    """One summary per date, null dates left out: its rows, and a sketch of its ids that can be merged."""
    hashed = F.when(F.col(ID).isNotNull(), F.xxhash64(ID))
    return df.where(F.col(DATE).isNotNull()).groupBy(DATE).agg(
        F.count(F.lit(1)).alias("total_incidents"), F.hll_sketch_agg(hashed, SKETCH_BITS).alias("ids")
    )


def distinct_in_windows(days: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Rows and estimated distinct ids in the last ``windows`` days up to each date of :func:`daily_ids`.

    An id on several days of a window counts once, as sketches are merged, not numbers added.  All dates are
    one window partition: a row of bounded size for each, so the calendar bounds it, not the data.
    """
    dated = days.withColumn("_day", F.unix_date(DATE))
    figures = []
    for n in sorted(set(windows)):
        span = Window.orderBy("_day").rangeBetween(1 - n, 0)
        merged = F.hll_sketch_estimate(F.hll_union_agg("ids").over(span)).cast("bigint")
        figures.append(F.struct(
            F.lit(n).alias("window_days"), F.sum("total_incidents").over(span).alias("total_incidents"),
            F.coalesce(merged, F.lit(0)).alias("approx_unique_incidents"),
        ))
    return dated.select(DATE, F.array(*figures).alias("_all")).select(DATE, F.explode("_all").alias("_one")).select(DATE, "_one.*")
