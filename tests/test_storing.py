"""Stored tables across runs: replacement, resumption, late arrivals, and values that survive storage."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberstar.operators import incremental, marts as mart_operators
from emberstar.operators.cleaning import clean
from emberstar.plans import ingest, marts, staging, warehouse
from emberstar.plans.inputs import cleaned_incidents, cleaning_profile, raw_exports
from emberstar.sources import files
from emberstar.sources.export_files import EXPORT_SCHEMA, parse_export_lines
from emberstar.sources.store import TableStore


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def recent(spark, sf_small):
    """The exports of 2025, few enough to replay again and again."""
    df = raw_exports(spark, sf_small).where(F.col("export_date") >= dt.date(2025, 3, 1)).cache()
    df.count()
    return df


def test_second_shard_of_an_applied_day(spark, sf_small, recent, scratch):
    cleaned = clean(recent, cleaning_profile(spark, sf_small))
    store = TableStore(spark, scratch)
    first = cleaned.where((F.col("export_date") != dt.date(2025, 4, 2)) | (F.col("id") % 2 == 0))
    warehouse.refresh_staging(store, first, rebuild_marts=False)
    whole = warehouse.refresh_staging(store, cleaned, rebuild_marts=False)
    assert rows(whole) == rows(incremental.replay(cleaned))
    version = store.current("staging").version
    warehouse.refresh_staging(store, cleaned, rebuild_marts=False)
    assert store.current("staging").version == version


def test_jobs_continue_in_one_root(spark, sf_small, scratch):
    reader = TableStore(spark, scratch)
    assert reader.read("mart_by_battalion") is None
    for _ in range(2):
        mart = marts.mart_by_battalion(spark, sf_small, root=scratch)
    assert reader.current("mart_by_battalion").version == 2
    assert rows(reader.read("mart_by_battalion")) == rows(mart) == rows(mart_operators.by_battalion(cleaned_incidents(spark, sf_small)))

    staging.refresh_staging_and_marts(spark, sf_small, root=scratch)
    version = reader.current("staging").version
    staging.daily_refresh(spark, sf_small, root=scratch)
    staging.daily_refresh(spark, sf_small, "2025-03-01", root=scratch)
    assert reader.current("staging").version == version

    landed = ingest.ingest_export_files(spark, sf_small, root=scratch).count()
    bad = reader.read_all("quarantine").count()
    assert ingest.ingest_export_files(spark, sf_small, root=scratch).count() == landed > 0
    assert reader.read_all("quarantine").count() == bad


def test_landing_stopped_between_its_tables(spark, sf_odd, scratch):
    lines = spark.read.parquet(f"{sf_odd}/export_lines.parquet")
    store = TableStore(spark, scratch)
    store.append("quarantine", parse_export_lines(lines).where("reason IS NOT NULL").select("file_name", "line_number", "line", "reason"), 7)
    for _ in range(2):
        ingest.land(store, lines, 7)
    parsed = parse_export_lines(lines)
    assert store.read_all("quarantine").count() == parsed.where("reason IS NOT NULL").count() > 0
    assert store.read_all("landed").count() == parsed.where("reason IS NULL").count()


def test_leftover_of_a_stopped_extract_does_not_block_the_next(spark, scratch):
    store = TableStore(spark, scratch)
    os.makedirs(f"{scratch}/extract/v00000001")
    warehouse.write_extract(store, spark.range(3).withColumn("text", F.lit("a")))
    assert warehouse.read_extract(store, spark.range(1).withColumn("text", F.lit("a")).schema).count() == 3


def test_every_text_survives_storage(spark, scratch):
    texts = ["\\N", "\\\\N", "N", "", None, " a ", 'q"\n,x', "\\"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    files.write_csv(df, f"{scratch}/csv")
    assert rows(files.read_csv(spark, f"{scratch}/csv", df.schema)) == rows(df)
    files.write_partitioned(df, f"{scratch}/parts", ["text"])
    assert rows(files.read_partitioned(spark, f"{scratch}/parts", df.schema)) == rows(df)


def test_lines_that_no_cast_may_stop(spark):
    # Made-up lines: each breaks one rule of the format.
    names = EXPORT_SCHEMA.fieldNames()

    def line(**values):
        return ",".join(str(values.get(n, "")) for n in names)

    cases = {
        line(id=1, alarm_dttm='"2025/05/01 10:59:59 AM"'): None,
        line(id=1, alarm_dttm='"2025/05/01 10:59:60 AM"'): "bad_timestamp",
        line(id=1, number_of_alarms=3_000_000_000): "bad_number",
        line(id=1) + '"x"\r\r': "field_count",
    }
    good = "incidents_20250501_0001.csv"
    data = [(good, 1, ",".join(f'"{n}"' for n in names)), ("notes.csv", 1, ",".join(names)), ("notes.csv", 2, line(id=1))]
    data += [(good, i + 2, text) for i, text in enumerate(cases)]
    parsed = parse_export_lines(spark.createDataFrame(data, "file_name string, line_number int, line string"))
    got = {(r.file_name, r.line): r.reason for r in parsed.collect()}
    assert got == {**{(good, text): reason for text, reason in cases.items()}, ("notes.csv", line(id=1)): "bad_date"}


def test_csv_files_of_one_date(spark, sf_small, scratch):
    fact = ingest.load_csv_files_to_warehouse(spark, sf_small, root=scratch)
    assert {r.export_date for r in fact.select("export_date").distinct().collect()} == {dt.date(2025, 5, 13)}
    lines = spark.read.parquet(f"{sf_small}/export_lines.parquet").where("file_name LIKE 'incidents_20250513%'")
    valid = parse_export_lines(lines).where("reason IS NULL").drop("file_name", "line_number", "line", "reason")
    assert fact.count() == valid.distinct().count() > 0
    assert ingest.load_csv_files_to_warehouse(spark, sf_small, "1999-01-01", root=scratch).count() == 0


def test_many_small_folders_are_written_by_several_tasks(spark, scratch):
    df = spark.range(60).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 20).cast("int")).alias("day"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("0"), F.col("id") % 3)).alias("place"), "id",
    )
    files.write_partitioned(df, f"{scratch}/many", ["day", "place"], many_folders=True)
    stored = files.read_partitioned(spark, f"{scratch}/many", df.schema)
    assert rows(stored) == rows(df)
    names = stored.select(F.col("_metadata.file_name")).distinct().collect()
    assert len({name.split("-")[1] for (name,) in names}) > 1
