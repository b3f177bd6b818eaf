"""Jobs over newly arrived export files: parse, quarantine, land and merge into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.plans import warehouse
from emberstar.plans.inputs import DEFAULT_FILE_DATE, cleaning_profile, raw_exports
from emberstar.sources import export_files, tables
from emberstar.sources.store import TableStore


def _parsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return export_files.parse_export_lines(tables.export_lines(spark, sf_dir))


def land(store: TableStore, lines: DataFrame, batch: int | str) -> None:
    """Append the valid rows of ``lines`` to the landed table and the invalid lines to the quarantine.

    Each table records ``batch``, so repeating a batch, also one stopped halfway, adds nothing twice.
    """
    parsed = export_files.parse_export_lines(lines)
    if not store.has_batch("quarantine", batch):
        store.append("quarantine", export_files.quarantine(parsed), batch)
    if not store.has_batch("landed", batch):
        store.append("landed", export_files.valid_rows(parsed), batch)


def land_new_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Land every file that an earlier run did not list, and return all landed rows.

    The files of a run are listed before they are landed; a run that was stopped is completed first.
    """
    listed = store.read_all("files")
    names = lines.select("file_name").distinct()
    new = names if listed is None else names.join(listed.select("file_name"), "file_name", "left_anti")
    if listed is None or not new.isEmpty():
        run = 1 if listed is None else listed.agg(F.max("run")).first()[0] + 1
        store.append("files", new.withColumn("run", F.lit(run)), run)
    files = store.read_all("files")
    for run in sorted(r[0] for r in files.select("run").distinct().collect()):
        if not (store.has_batch("quarantine", run) and store.has_batch("landed", run)):
            land(store, lines.join(files.where(F.col("run") == run).select("file_name"), "file_name", "left_semi"), run)
    return store.read_all("landed")


def ingest_export_files(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Land the arrived files: valid rows are appended to the landed table, which is returned, and
    invalid lines to the quarantine.  With a lasting ``root`` only new files are parsed."""
    return land_new_files(warehouse.open_store(spark, "ingest", root), tables.export_lines(spark, sf_dir))


def quarantine_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid record lines with the first reason each fails."""
    return export_files.quarantine(_parsed(spark, sf_dir))


def landed_rows(valid: DataFrame, like: DataFrame) -> DataFrame:
    """Valid parsed rows in the landed exports' shape: no file position, no production time."""
    return valid.select(
        *[
            F.col(c) if c in valid.columns else F.lit(None).cast(t).alias(c)
            for c, t in like.dtypes
        ]
    )


def land_new_files_and_merge(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Land the arrived files and merge each day into staging after the landed history.

    Invalid lines go to a quarantine table, valid rows join the export history, and staging is
    brought up to date one export day at a time; the marts are rebuilt at the end.
    """
    store = warehouse.open_store(spark, "land", root)
    history = raw_exports(spark, sf_dir)
    landed = landed_rows(land_new_files(store, tables.export_lines(spark, sf_dir)), history)
    exports = history.unionByName(landed)
    return warehouse.refresh_staging(store, exports, profile=cleaning_profile(spark, sf_dir))


def load_csv_files_to_warehouse(
    spark: SparkSession, sf_dir: str, run_date: str = DEFAULT_FILE_DATE, root: str | None = None
) -> DataFrame:
    """Load the CSV files named by one date: parse all shards, quarantine invalid lines, and publish the
    fact, its dimensions and the extract.  Returns the published fact."""
    store = warehouse.open_store(spark, "load_csv", root)
    day = run_date.replace("-", "")
    lines = tables.export_lines(spark, sf_dir).where(F.regexp_extract("file_name", export_files.FILE_DAY, 1) == day)
    parsed = export_files.parse_export_lines(lines)
    store.write("quarantine", export_files.quarantine(parsed))
    rows = landed_rows(export_files.valid_rows(parsed), raw_exports(spark, sf_dir))
    return warehouse.load_export(store, rows, cleaning_profile(spark, sf_dir), run_date)
