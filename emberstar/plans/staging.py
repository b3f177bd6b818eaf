"""Staging jobs: the date cursor, the upsert, the replayed staging table and its marts.

Jobs that store tables keep them in ``root``, where a later call continues; without it each call
starts a fresh store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.operators import incremental, marts
from emberstar.operators.cleaning import clean, normalize_names
from emberstar.operators.dimensions import dimension_name
from emberstar.plans import warehouse
from emberstar.plans.inputs import DEFAULT_RUN_DATE, cleaned_incidents, cleaning_profile, raw_exports, stored_incidents

BATCH = incremental.BATCH


def _split(spark: SparkSession, sf_dir: str, run_date: str):
    fact = cleaned_incidents(spark, sf_dir)
    day = incremental.as_date(run_date)
    return fact.where(F.col(BATCH) < F.lit(day)), fact.where(F.col(BATCH) == F.lit(day))


def rows_newer_than_target(spark: SparkSession, sf_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows of the run date's export dated after the latest date of all earlier exports."""
    target, source = _split(spark, sf_dir, run_date)
    return incremental.newer_than(source, target)


def upsert_by_id(spark: SparkSession, sf_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Earlier exports merged with the run date's export by id."""
    target, source = _split(spark, sf_dir, run_date)
    return incremental.upsert(target, source)


def replayed_staging(spark: SparkSession, sf_dir: str, lookback_days: int = 0) -> DataFrame:
    """Staging after every landed export has gone through the date cursor and the upsert.

    Cleaning changes neither ids nor dates, so the landed rows are replayed and only those left are cleaned.
    """
    exports = normalize_names(raw_exports(spark, sf_dir))
    staged = incremental.replay(exports, lookback_days=lookback_days, stored=True, distinct=True)
    return clean(staged, cleaning_profile(spark, sf_dir), dedupe=False)


def refresh_staging_and_marts(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Replay every export into staging, store it, rebuild the four marts; returns staging."""
    store = warehouse.open_store(spark, "refresh", root)
    return warehouse.refresh_staging(store, raw_exports(spark, sf_dir), profile=cleaning_profile(spark, sf_dir))


def staging_load_with_lookback(spark: SparkSession, sf_dir: str, lookback_days: int = 3) -> DataFrame:
    """The staging replay with a lookback window on the date cursor."""
    return replayed_staging(spark, sf_dir, lookback_days)


def staging_with_lookback_marts(
    spark: SparkSession, sf_dir: str, lookback_days: int = 3, root: str | None = None
) -> DataFrame:
    """The four marts over staging loaded with a lookback, next to the figures of the strict date cursor.

    The lookback marts are stored as tables of their own; the published strict marts stay as they are.
    """
    store = warehouse.open_store(spark, "lookback", root)
    history = stored_incidents(spark, sf_dir)
    store.write("lookback_staging", incremental.replay(history, lookback_days=lookback_days, stored=True))
    store.write("strict_staging", incremental.replay(history, stored=True))
    lookback, strict = store.read("lookback_staging"), store.read("strict_staging")
    compared = []
    for name, build in warehouse.STAGING_MARTS.items():
        store.write(f"lookback_{name}", build(lookback))
        mart = store.read(f"lookback_{name}")
        keys = [c for c in mart.columns if c not in marts.STANDARD_MEASURES]
        figures = marts.beside(mart, build(strict), keys)
        compared.append(figures.withColumn("mart", F.lit(name.removeprefix("mart_"))))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), compared)
    measures = marts.STANDARD_MEASURES
    return together.select(
        "mart", marts.DATE, marts.BATTALION, marts.DISTRICT, *measures, *[f"strict_{m}" for m in measures]
    )


def late_rows_skipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the strict date cursor drops from each export after the first build, with why."""
    return incremental.skipped_rows(cleaned_incidents(spark, sf_dir))


def resume_refresh_after_stop(
    spark: SparkSession, sf_dir: str, chunk_exports: int = 128, root: str | None = None
) -> DataFrame:
    """The staging refresh committed in chunks of exports, resuming from the commit log.

    The first call stops after the first chunk of exports (as a stopped run would); the second
    call finds what was applied in the log and continues with the first export not applied.
    """
    store = warehouse.open_store(spark, "resume", root)
    batches, profile = raw_exports(spark, sf_dir), cleaning_profile(spark, sf_dir)
    first_days = batches.select(BATCH).distinct().orderBy(BATCH).limit(chunk_exports)
    stop_after = first_days.agg(F.max(BATCH)).first()[0]
    warehouse.refresh_staging(store, batches, until=stop_after, profile=profile, rebuild_marts=False)
    return warehouse.refresh_staging(store, batches, profile=profile, chunk_exports=chunk_exports)


def _staging_mart(spark: SparkSession, sf_dir: str, name: str, root: str | None) -> DataFrame:
    store = warehouse.open_store(spark, name, root)
    store.write(name, warehouse.STAGING_MARTS[name](replayed_staging(spark, sf_dir)))
    return store.read(name)


def staging_mart_by_date(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The published date mart over staging."""
    return _staging_mart(spark, sf_dir, "mart_by_date", root)


def staging_mart_by_battalion(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The published battalion mart over staging."""
    return _staging_mart(spark, sf_dir, "mart_by_battalion", root)


def staging_mart_by_neighborhood(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The published district mart over staging."""
    return _staging_mart(spark, sf_dir, "mart_by_neighborhood", root)


def staging_mart_by_day_and_battalion(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The published daily battalion mart over staging."""
    return _staging_mart(spark, sf_dir, "mart_by_day_and_battalion", root)


def daily_refresh(
    spark: SparkSession, sf_dir: str, run_date: str = DEFAULT_RUN_DATE, root: str | None = None
) -> DataFrame:
    """One day's run into the warehouse; returns the fact published for the run date."""
    store = warehouse.open_store(spark, "daily", root)
    return warehouse.daily_refresh(store, raw_exports(spark, sf_dir), cleaning_profile(spark, sf_dir), run_date)


def catch_up_warehouse(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Bring a lasting warehouse up to date; returns what each export applied so far changed."""
    store = warehouse.open_store(spark, "warehouse", root)
    return warehouse.catch_up(store, raw_exports(spark, sf_dir), cleaning_profile(spark, sf_dir))


def expire_old_versions(spark: SparkSession, sf_dir: str, root: str | None = None, keep: int = 2) -> DataFrame:
    """Bring a lasting warehouse up to date and free the space of its superseded tables.

    Every table stays readable as it stood after each of the newest ``keep`` exports; returns how many rows
    each of these versions holds.  Exports that an earlier run applied together left one version only.
    Versions that earlier runs wrote expire too, but their files are left for the storage's own clean-up.
    """
    if keep < 1:
        raise ValueError("keep at least one version")
    store, profile = warehouse.open_store(spark, "warehouse", root), cleaning_profile(spark, sf_dir)
    warehouse.catch_up(store, raw_exports(spark, sf_dir), profile, steps=keep)
    named = [dimension_name(c.target_column) for c in profile.dimension_columns]
    counts = [spark.createDataFrame([], "table_name string, export_date date, rows long")]
    for day, tables in warehouse.keep_newest(store, keep).items():
        export_date = F.lit(day).cast("date").alias("export_date")
        for table, commit in tables.items():
            rows, name = store.read_version(commit), F.lit(table.removeprefix("mart_"))
            if table == warehouse.DIMENSIONS:
                empty = spark.createDataFrame([(n, 0) for n in named], "table_name string, rows long")
                counts.append(empty.select("table_name", export_date, "rows"))
                rows, name = rows.groupBy("dimension"), F.col("dimension")
            counts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(name.alias("table_name"), export_date, "rows"))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "export_date").agg(F.sum("rows").alias("rows"))


def incident_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every field that a re-sent incident changed against the previous export holding its id."""
    return incremental.corrections(stored_incidents(spark, sf_dir))


def refresh_staging_by_month(
    spark: SparkSession, sf_dir: str, lookback_days: int = 3, root: str | None = None
) -> DataFrame:
    """Apply new exports to staging, stored by month, and report the months that each export touched.

    Months that no new export touches keep their files.
    """
    store = warehouse.open_store(spark, "staging_by_month", root)
    warehouse.refresh_staging(
        store, raw_exports(spark, sf_dir), profile=cleaning_profile(spark, sf_dir), lookback_days=lookback_days,
        rebuild_marts=False, records=[warehouse.MONTHS],
    )
    return store.read(warehouse.MONTHS)


def marts_from_changes(
    spark: SparkSession, sf_dir: str, lookback_days: int = 3, root: str | None = None
) -> DataFrame:
    """Keep the four marts current by what each export changes in staging; returns the mart rows that
    every export changed.

    The marts are stored as tables of their own, beside those rebuilt from staging.
    """
    store = warehouse.open_store(spark, "marts_from_changes", root)
    warehouse.refresh_staging(
        store, raw_exports(spark, sf_dir), profile=cleaning_profile(spark, sf_dir), lookback_days=lookback_days,
        rebuild_marts=False, records=[warehouse.MART_CHANGES],
    )
    warehouse.publish_current_marts(store)
    return store.read(warehouse.MART_CHANGES)


def choose_lookback(
    spark: SparkSession, sf_dir: str, lookbacks: Sequence[int] = (0, 1, 3, 7, 14, 30, 90, 365)
) -> DataFrame:
    """What the staging load would miss and load with each lookback window."""
    store = warehouse.open_store(spark, "choose_lookback")
    store.write("dates", stored_incidents(spark, sf_dir).select(incremental.KEY, incremental.CURSOR, BATCH))
    return incremental.compare_lookbacks(store.read("dates"), sorted(set(lookbacks)))
