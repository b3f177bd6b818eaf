"""The warehouse runs: batch load of one export, staging refresh with resume, marts, dashboard.

Tables live in a :class:`~emberstar.sources.store.TableStore`: every write is a new version
committed only after it has fully succeeded, so a failed or interrupted run leaves the previous
version of every table readable, and a repeated run finds its work already committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.operators import dimensions, incremental, marts, reports
from emberstar.operators.cleaning import clean, drop_rare_duplicates, normalize_names
from emberstar.operators.profile import CleaningProfile
from emberstar.session import fresh_dir
from emberstar.sources import files
from emberstar.sources.store import Commit, TableStore

FACT = "fact"
STAGING = "staging"
DIMENSIONS = "dimensions"
EXTRACT = "extract"
CHANGES = "staging_changes"
MONTHS = "staging_months"
MART_CHANGES = "mart_changes"
EXTRACT_ROWS = 10_000

STAGING_MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_by_date": marts.by_date,
    "mart_by_battalion": marts.by_battalion,
    "mart_by_neighborhood": marts.by_neighborhood,
    "mart_by_day_and_battalion": marts.by_day_and_battalion,
}


def open_store(spark: SparkSession, name: str, root: str | None = None) -> TableStore:
    """The store in folder ``root``, which later runs continue; without one, a fresh store."""
    return TableStore(spark, root or fresh_dir(spark, name))


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def load_export(
    store: TableStore,
    exports: DataFrame,
    profile: CleaningProfile,
    run_date: str | dt.date,
    extract_rows: int = EXTRACT_ROWS,
) -> DataFrame:
    """The batch load of one dated export.

    Reads only that export's rows, drops exact repeats, cleans them, publishes the fact, one
    dimension table per dimension column and a CSV extract of at most ``extract_rows`` fact
    rows.  Returns the published fact as stored.
    """
    snapshot = files.read_snapshot(exports, _date(run_date))
    fact = clean(snapshot, profile)
    meta = {"run_date": str(run_date)}
    commit = store.write(FACT, fact, meta)
    published = store.spark.read.parquet(commit.path)
    columns = [c.target_column for c in profile.dimension_columns]
    store.write(DIMENSIONS, dimensions.dimensions(published, columns), meta, partition_by=["dimension"])
    write_extract(store, published, extract_rows, meta)
    return published


def write_extract(store: TableStore, fact: DataFrame, n: int = EXTRACT_ROWS, meta: dict | None = None) -> str:
    """Write a CSV folder with a header holding at most ``n`` rows of ``fact``; returns its path.

    Each extract goes to a new folder and becomes current only once complete."""
    version, path = store.new_version(EXTRACT)
    files.write_csv(files.extract(fact, n).coalesce(1), path, mode="errorifexists")
    store.commit(EXTRACT, path, meta, version)
    return path


def read_extract(store: TableStore, schema) -> DataFrame:
    commit = store.current(EXTRACT)
    return files.read_csv(store.spark, commit.path, schema)


def applied_through(store: TableStore) -> dt.date | None:
    """The last export applied to staging, from the commit log."""
    commit = store.current(STAGING)
    if commit is None or not commit.meta.get("last_export"):
        return None
    return dt.date.fromisoformat(commit.meta["last_export"])


@dataclass(frozen=True)
class Arrivals:
    """Rows that have arrived of each export, the exports to apply now, and whether staging must be
    replayed from the first export."""

    counts: dict[dt.date, int]
    days: list[dt.date]
    replay: bool


def arrivals(
    store: TableStore,
    rows: DataFrame,
    until: str | dt.date | None = None,
    records: Collection[str] = (),
    lookback_days: int = 0,
) -> Arrivals:
    """Compare the exports in ``rows`` with what the commit log says was applied to staging.

    An applied export that has more rows now calls for a replay, and so do another lookback and a missing
    record of what applied exports changed.  A replay goes through the last export applied, even if
    ``until`` is earlier, so staging never goes back in time.
    """
    done = applied_through(store)
    meta = {} if done is None else store.current(STAGING).meta
    seen = meta.get("arrived", {})
    last = None if until is None else max(_date(until), done or _date(until))
    counted = rows.groupBy(incremental.BATCH).count()
    counts = {day: n for day, n in counted.collect() if day is not None and (last is None or day <= last)}
    replay = done is not None and (
        any(day <= done and n > seen.get(str(day), 0) for day, n in counts.items())
        or meta.get("lookback_days", 0) != lookback_days
        or any(not store.exists(r) or store.current(r).meta["last_export"] < str(done) for r in records)
    )
    return Arrivals(counts, sorted(day for day in counts if replay or done is None or day > done), replay)


@dataclass(frozen=True)
class Step:
    """Exports about to be applied to ``staging`` (None before the first), and the cursors they meet."""

    rows: DataFrame
    staging: DataFrame | None
    lookback_days: int
    cursors: DataFrame

    def changes(self) -> DataFrame:
        return incremental.changes(
            self.rows, staging=self.staging, lookback_days=self.lookback_days, cursors=self.cursors
        )

    def moved(self) -> DataFrame:
        """The rows that come to staging or leave it, with the columns that reports need."""
        held = incremental.lifetimes(
            self.rows, staging=self.staging, lookback_days=self.lookback_days, cursors=self.cursors, stored=True
        )
        columns = [marts.ID, marts.DATE, marts.BATTALION, marts.DISTRICT, marts.PROPERTY_LOSS, marts.CONTENTS_LOSS]
        times = [incremental.ADDED, incremental.REMOVED]
        return held.select(*columns, *times).where(F.coalesce(*times).isNotNull())


# Tables that tell what each export changed: made from a step, the rows it moves and the earlier record.
RECORDS: dict[str, Callable[[Step, DataFrame, DataFrame | None], DataFrame]] = {
    CHANGES: lambda step, moved, earlier: step.changes(),
    MONTHS: lambda step, moved, earlier: incremental.months_changed(moved, earlier),
    MART_CHANGES: lambda step, moved, earlier: marts.marts_changed(moved, earlier),
}


def refresh_staging(
    store: TableStore,
    batches: DataFrame,
    *,
    arrived: DataFrame | None = None,
    until: str | dt.date | None = None,
    lookback_days: int = 0,
    chunk_exports: int | None = None,
    rebuild_marts: bool = True,
    records: Collection[str] = (),
    profile: CleaningProfile | None = None,
) -> DataFrame | None:
    """Apply to staging every export of ``batches`` not applied yet, in order.

    ``batches`` are cleaned rows, or with a ``profile`` raw ones, of which only those that staging takes are cleaned.

    Staging is stored by calendar month, and only the months that an export touches are written again.

    Each commit records how many rows of every export had arrived.  If an export that was already
    applied has more rows now, such as a further shard of its day, staging is replayed from all of
    ``batches``, so the result never depends on the order of arrival.  ``arrived`` may hold the same
    rows before cleaning, which are cheaper to count.

    Exports after ``until`` are left for later.  With ``chunk_exports`` the pending exports are
    applied and committed in chunks of that many, so a stop loses at most one chunk of work; on
    the next run the commit log says where to continue, and every export is applied exactly once.
    A replay is one chunk: until it is complete, readers keep the staging table they had.
    Marts are rebuilt from the final staging.  ``records`` names the tables of :data:`RECORDS` to keep;
    a store that holds one keeps it up to date always.  Returns the committed staging table.
    """
    records = [r for r in RECORDS if r in records or store.exists(r)]
    new = arrivals(store, batches if arrived is None else arrived, until, records, lookback_days)
    counts, days = new.counts, new.days
    seen = {} if new.replay or not store.exists(STAGING) else store.current(STAGING).meta.get("arrived", {})
    size = chunk_exports if chunk_exports and not new.replay else max(len(days), 1)
    for i in range(0, len(days), size):
        chunk = days[i : i + size]
        rows = batches.where(F.col(incremental.BATCH).between(F.lit(chunk[0]), F.lit(chunk[-1])))
        current = None if new.replay else store.read(STAGING)
        cursors = None
        if profile is not None:
            # Cleaning changes neither ids nor dates, so raw rows tell which of them staging takes.
            rows = normalize_names(rows)
            store.write("cursors", incremental.settled_cursors(rows, staging=current, lookback_days=lookback_days))
            cursors = store.read("cursors")
            if CHANGES in records:
                rows = drop_rare_duplicates(rows)
                rows = incremental.taken(rows, cursors, lookback_days=lookback_days, count_others=True)
            else:
                rows = drop_rare_duplicates(incremental.taken(rows, cursors, lookback_days=lookback_days))
            rows = clean(rows, profile, dedupe=False)
        # The steps below read the rows several times.
        store.write("arriving", rows)
        rows = store.read("arriving")
        if cursors is None:
            cursors = incremental.settled_cursors(rows, staging=current, lookback_days=lookback_days)
        step = Step(rows, current, lookback_days, cursors)
        months = None
        if records or current is not None:
            store.write("moving", step.moved())
            moved = store.read("moving")
            for name in records:
                _continue_record(store, name, step, moved, chunk)
            if current is not None:
                months = [r[0] for r in moved.select(_month_name()).distinct().collect()]
                current = store.read(STAGING, months)
        staged = incremental.replay(rows, staging=current, lookback_days=lookback_days, cursors=cursors, stored=True)
        seen = {**seen, **{str(day): counts[day] for day in chunk}}
        meta = {"last_export": str(chunk[-1]), "arrived": seen, "lookback_days": lookback_days}
        store.write_parts(STAGING, staged, _month_name(), months, meta)
    if rebuild_marts and store.exists(STAGING):
        build_marts(store)
    return store.read(STAGING)


def _month_name() -> Column:
    return F.coalesce(F.date_format(incremental.CURSOR, "yyyy-MM"), F.lit("undated"))


def _continue_record(store: TableStore, name: str, step: Step, moved: DataFrame, chunk: list[dt.date]) -> None:
    """Continue a record by the exports of ``chunk``.  It is written ahead of staging, so a run that stops
    between the two finds the chunk unapplied and writes its part of the record anew."""
    earlier = store.read(name) if step.staging is not None else None
    if earlier is not None:
        earlier = earlier.where(F.col(incremental.BATCH) < F.lit(chunk[0]))
    new = RECORDS[name](step, moved, earlier)
    store.write(name, new if earlier is None else earlier.unionByName(new), meta={"last_export": str(chunk[-1])})


def build_marts(store: TableStore) -> None:
    """Rebuild the four marts from the committed staging table; each replaces its previous
    version only once fully written, and one already built from this staging stays."""
    staging, version = store.read(STAGING), store.current(STAGING).version
    meta = {"staging": version, "last_export": store.current(STAGING).meta["last_export"]}
    for name, build in STAGING_MARTS.items():
        built = store.current(name)
        if built is None or built.meta.get("staging") != version:
            store.write(name, build(staging), meta)


def publish_current_marts(store: TableStore) -> None:
    """Store each mart as ``current_mart_<name>``, read off the record of what exports changed."""
    last = store.current(MART_CHANGES)
    for name, keys in marts.MART_KEYS.items() if last else ():
        built = store.current(f"current_mart_{name}")
        if built is None or built.meta["changes"] != last.version:
            mart = marts.latest_of(store.read(MART_CHANGES).where(F.col("mart") == name), keys)
            measures = [m for m in mart.columns if name not in marts.SHORT_MARTS or m not in marts.LONG_ONLY]
            store.write(f"current_mart_{name}", mart.select(*measures), meta={"changes": last.version})


def catch_up(store: TableStore, exports: DataFrame, profile: CleaningProfile, steps: int = 1) -> DataFrame:
    """Apply every landed export that the warehouse has not applied yet, and publish the newest one.

    The last ``steps`` exports are published and applied one by one, so each leaves its own version of
    every table; those before them go into staging together.  Returns what each export applied since the
    warehouse began changed in staging.  Staging is committed after the export is published, so a stopped
    run does both again; a run without new exports writes nothing.
    """
    new = arrivals(store, exports, records=[CHANGES])
    if not new.counts:
        return incremental.changes(clean(exports, profile))
    newest, published, done = max(new.counts), store.current(EXTRACT), applied_through(store)
    pending = [day for day in new.days if done is None or day > done][-steps:]
    for day in pending or [newest]:
        if new.days or published is None or published.meta.get("run_date") != str(newest):
            load_export(store, exports, profile, day)
        refresh_staging(store, exports, profile=profile, until=day, records=[CHANGES])
    return store.read(CHANGES)


def export_of(commit: Commit) -> str | None:
    """The export after which a table's version was written."""
    return commit.meta.get("run_date") or commit.meta.get("last_export")


def keep_newest(store: TableStore, exports: int) -> dict[str, dict[str, Commit]]:
    """Expire what stood before the newest ``exports`` exports; returns each one's version of every table.

    An export counts if all of the fact, the dimensions, staging and the marts have a version of it.  Of
    several versions after one export, the last stays.
    """
    last = {
        table: {export_of(c): c for c in store.versions(table)}
        for table in (FACT, DIMENSIONS, STAGING, *STAGING_MARTS)
    }
    days = sorted(set.intersection(*(set(found) for found in last.values())) - {None})[-exports:]
    kept = {day: {table: found[day] for table, found in last.items()} for day in days}
    store.expire(lambda c: c in kept.get(export_of(c), {}).values())
    return kept


def daily_refresh(
    store: TableStore,
    exports: DataFrame,
    profile: CleaningProfile,
    run_date: str | dt.date,
) -> DataFrame:
    """One day's run: publish the dated export as the fact (with dimensions and extract), bring
    staging up to date with every export through ``run_date`` and rebuild the marts.  Repeating a day, or
    running an older day, leaves staging as it is, but for rows that have come late since."""
    fact = load_export(store, exports, profile, run_date)
    refresh_staging(store, exports, profile=profile, until=run_date)
    return fact


DASHBOARD: dict[str, Callable[[DataFrame], DataFrame]] = {
    "location_grid": reports.location_grid,
    "dashboard_kpis": reports.kpis,
    "city_share": lambda df: reports.share_by(df, "city"),
    "loss_by_battalion": lambda df: reports.loss_by(df, "battalion"),
    "monthly_trend": reports.monthly_trend,
    "top_districts": lambda df: reports.top_groups(df, "neighborhood_district", 10),
    "trend_by_period_district_situation": reports.trend_by,
}


def dashboard_refresh(store: TableStore, fact: DataFrame, start, end) -> DataFrame:
    """Recompute every dashboard dataset for one date range, each stored as its own table.

    The range's rows are stored once (the date filter reaches the fact's scan), and all seven
    datasets are aggregated from that stored copy instead of each recomputing the fact.
    Returns the stored headline figures.
    """
    meta = {"start": str(start), "end": str(end)}
    store.write("dashboard_rows", reports.in_date_range(fact, start, end), meta=meta)
    rows = store.read("dashboard_rows")
    for name, build in DASHBOARD.items():
        store.write(name, build(rows), meta=meta)
    return store.read("dashboard_kpis")
