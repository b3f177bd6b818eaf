"""Dashboard datasets: the figures behind each chart, computed over the whole cleaned fact.

Each report takes cleaned incident rows, optionally narrowed first by :func:`in_date_range`,
and is a single aggregation whose output is bounded by the number of groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberstar.operators import sieve
from emberstar.operators.marts import BATTALION, DATE, DISTRICT, ID, PROPERTY_LOSS

DateLike = str | dt.date | None


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def in_date_range(df: DataFrame, start: DateLike, end: DateLike, column: str = DATE) -> DataFrame:
    """Rows whose ``column`` lies between ``start`` and ``end``, both inclusive.

    Null dates are left out.  The bounds are literals, so the filter reaches a Parquet scan and
    prunes date partitions of a stored fact.
    """
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        raise ValueError("both ends of the date range are required")
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def maybe_in_date_range(df: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """``in_date_range`` when a range is given; all rows, null dates included, otherwise."""
    if start is None and end is None:
        return df
    return in_date_range(df, start, end)


# 'POINT (lon lat)' with two plain decimal numbers, nothing else.
POINT_PATTERN = r"^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)\z"
_DECIMAL = "decimal(38,18)"


def _floor_div(value, cell):
    """floor(value / cell) for decimals of one scale, in exact arithmetic: the remainder ``pmod``
    is exact, so the division of an exact multiple is exact too."""
    return ((value - F.pmod(value, cell)) / cell).cast("bigint")


def location_grid(df: DataFrame, cell_size: str | Decimal = "0.01", point: str = "point") -> DataFrame:
    """Incidents per grid cell of ``cell_size`` degrees; unreadable locations are left out."""
    cell = F.lit(Decimal(str(cell_size))).cast(_DECIMAL)
    lon = F.regexp_extract(F.col(point), POINT_PATTERN, 1)
    lat = F.regexp_extract(F.col(point), POINT_PATTERN, 2)
    located = df.select(
        F.nullif(lon, F.lit("")).try_cast(_DECIMAL).alias("_lon"),
        F.nullif(lat, F.lit("")).try_cast(_DECIMAL).alias("_lat"),
    ).where(F.col("_lon").isNotNull() & F.col("_lat").isNotNull())
    return located.groupBy(
        _floor_div(F.col("_lon"), cell).alias("cell_x"),
        _floor_div(F.col("_lat"), cell).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("incidents"))


def location_pyramid(df: DataFrame, cell_size: str | Decimal = "0.01", levels: int = 8, point: str = "point") -> DataFrame:
    """The location grid at ``levels`` zoom levels: at each level after 0, cells are twice as wide and high.

    The rows are only read for level 0; a larger cell's number is that of its cells halved, rounded down.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    cells = location_grid(df, cell_size, point).select("*", level)
    return cells.groupBy(
        "level", F.expr("shiftright(cell_x, level)").alias("cell_x"), F.expr("shiftright(cell_y, level)").alias("cell_y")
    ).agg(F.sum("incidents").alias("incidents"))


def kpis(df: DataFrame) -> DataFrame:
    """Headline figures in one row: civilian injuries, incidents with a fire injury, incidents."""
    return df.agg(
        F.coalesce(F.sum("civilian_injuries"), F.lit(0)).cast("bigint").alias("civilian_injuries"),
        F.count_if(F.col("fire_injuries") > 0).cast("bigint").alias("incidents_with_fire_injuries"),
        F.count(F.lit(1)).alias("total_incidents"),
    )


def share_by(df: DataFrame, column: str = "city") -> DataFrame:
    """Each value's row count and its share of all rows.

    The total is a one-row sum over the grouped counts.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("incidents"))
    total = counts.agg(F.sum("incidents")).scalar()
    return counts.select(column, "incidents", (F.col("incidents") / total).cast("double").alias("share"))


def loss_by(df: DataFrame, column: str = BATTALION) -> DataFrame:
    """Summed property loss per value of ``column``."""
    return df.groupBy(column).agg(
        F.coalesce(F.sum(PROPERTY_LOSS), F.lit(0)).cast("bigint").alias("total_property_loss")
    )


def monthly_trend(df: DataFrame) -> DataFrame:
    """Incidents per calendar month (its first day); null dates are left out."""
    return (
        df.where(F.col(DATE).isNotNull())
        .groupBy(F.trunc(DATE, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def top_groups(df: DataFrame, column: str = DISTRICT, k: int = 10) -> DataFrame:
    """The ``k`` values of ``column`` with the most rows, ranked 1..k; ties go to the smaller
    value in byte order.  Spark plans the ordered limit as a per-partition top-k, not a sort."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("incidents"))
    top = counts.orderBy(F.desc("incidents"), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("incidents"), F.asc(column))).cast("int")
    return top.select(rank.alias("rank"), column, "incidents")


GRAINS = ("week", "month", "year")


def trend_by(df: DataFrame, grain: str = "month", keys: Sequence[str] = (DISTRICT, "primary_situation")) -> DataFrame:
    """Incidents per period start (weeks start on Monday) and ``keys``; null dates left out."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    period = F.date_trunc(grain, F.col(DATE)).cast("date").alias("period")
    return (
        df.where(F.col(DATE).isNotNull())
        .groupBy(period, *keys)
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


SITUATION = "primary_situation"
_CELL = ("week", "month", DISTRICT, SITUATION)
_LEVEL = ("grain", "period", "grouping", DISTRICT, SITUATION)


def _at_every_level(cells: DataFrame) -> DataFrame:
    """Each row once for every group that it counts in, with the group's ``_LEVEL`` in place of its ``_CELL``."""
    week, month = F.col("week"), F.col("month")
    none = F.lit(None)
    whole = F.struct(F.lit("all").alias("grain"), none.cast("date").alias("period"))
    starts = {"year": F.trunc(month, "year"), "month": month, "week": week}
    periods = F.array(whole, *[F.struct(F.lit(g).alias("grain"), start.alias("period")) for g, start in starts.items()])
    groups = F.array(*[
        F.struct(F.lit(i).alias("grouping"), *[(F.col(k) if k in keys else none.cast("string")).alias(k) for k in (DISTRICT, SITUATION)])
        for i, keys in enumerate([(DISTRICT, SITUATION), (DISTRICT,), (SITUATION,), ()])
    ])
    others = [c for c in cells.columns if c not in _CELL]
    dated = cells.select(*others, groups.alias("_groups"), F.explode(F.when(month.isNull(), F.array(whole)).otherwise(periods)).alias("_p"))
    return dated.select(*others, "_p.*", F.explode("_groups").alias("_g")).select(*others, "grain", "period", "_g.*")


def trend_levels(df: DataFrame) -> DataFrame:
    """Incidents per period, district and situation with every subtotal.

    ``grain`` is 'all', 'year', 'month' or 'week' (null dates count in 'all' only).  Within each period there
    are groups by both keys, by either, and by neither; a key that a group does not go by is null.

    Weeks within a month are the smallest cells, of which all groups consist.  Rows and losses add up from
    cells to groups, and so do the ids that have a single cell.  Only the few ids found in several cells are
    followed into every group, to count once there.
    """
    rows = df.select(
        ID, PROPERTY_LOSS, F.trunc(DATE, "week").alias("week"), F.trunc(DATE, "month").alias("month"), DISTRICT, SITUATION
    )
    placed = rows.where(F.col(ID).isNotNull()).select(ID, *_CELL).distinct()
    several = placed.groupBy(ID).agg(F.count(F.lit(1)).alias("cells")).where("cells > 1").select(F.xxhash64(ID))
    settled, others = sieve.split(placed, F.xxhash64(ID), several)

    one = F.lit(1).cast("bigint")
    counted = rows.select(*_CELL, one.alias("total_incidents"), F.col(PROPERTY_LOSS).alias("total_property_loss"))
    cells = counted.unionByName(settled.select(*_CELL, one.alias("unique_incidents")), allowMissingColumns=True)
    measures = ("total_incidents", "unique_incidents", "total_property_loss")
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    once = _at_every_level(others).distinct().select(*_LEVEL, one.alias("unique_incidents"))
    together = _at_every_level(cells.groupBy(*_CELL).agg(*sums)).unionByName(once, allowMissingColumns=True)
    return together.groupBy(*_LEVEL).agg(*sums).drop("grouping")
