"""Cleaning compiles well, and steps that shuffle few rows whole give the same rows as those that shuffle all."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from emberstar import UNKNOWN
from emberstar.operators import cleaning, incremental, sieve
from emberstar.plans import staging, warehouse
from emberstar.plans.inputs import cleaning_profile, raw_exports
from emberstar.sources import files
from emberstar.sources.store import TableStore


def test_cleaning_stays_within_what_the_jvm_optimises(spark, sf_small):
    fact = cleaning.clean(raw_exports(spark, sf_small), cleaning_profile(spark, sf_small), dedupe=False)
    plan = spark._jvm.PythonSQLUtils.explainString(fact._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert max(sizes, default=0) < 8000


def test_stored_replay_equals_plain_replay(spark):
    """Made-up exports of six days; ids below 5 come again, and some rows have no id."""
    day = lambda d: dt.date(2024, 1, 1 + d)
    rows = [(d * 100 + i if i else None, day(d), f"text {d} {i}", day(d)) for d in range(6) for i in range(8)]
    rows += [(i, day(d), f"again {d}", day(d)) for d in (2, 4) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, incident_date date, note string, export_date date").localCheckpoint()
    for step in (incremental.replay, incremental.lifetimes):
        assert Counter(step(df, stored=True).collect()) == Counter(step(df).collect())


def test_replay_drops_repeated_rows_without_shuffling_all(spark):
    """Made-up exports of six days, each sent twice in part; some repeated rows have no id, one differs in its note."""
    day = lambda d: dt.date(2024, 1, 1 + d)
    rows = [(d * 100 + i if i else None, day(d), f"text {d} {i}", day(d)) for d in range(6) for i in range(8)]
    rows += rows[::3] + rows[::8] + [(101, day(1), "other text", day(1))] + [(i, day(4), "again", day(4)) for i in (1, 1, 2)]
    df = spark.createDataFrame(rows, "id long, incident_date date, note string, export_date date").localCheckpoint()
    expected = Counter(incremental.replay(df.dropDuplicates()).collect())
    for stored in (False, True):
        assert Counter(incremental.replay(df, stored=stored, distinct=True).collect()) == expected


def test_lookback_staging_keeps_no_second_copy_of_the_history(spark, sf_small):
    staged = staging.staging_load_with_lookback(spark, sf_small)
    assert set(staged.inputFiles()) == set(raw_exports(spark, sf_small).inputFiles())


def test_refresh_stores_only_rows_that_staging_takes(spark, sf_small, scratch):
    raw, profile = raw_exports(spark, sf_small), cleaning_profile(spark, sf_small)
    cleaned = cleaning.clean(raw, profile).localCheckpoint()
    taken = cleaned.count() - incremental.skipped_rows(cleaned).count()
    store = TableStore(spark, f"{scratch}/plain")
    staged = warehouse.refresh_staging(store, raw, profile=profile, rebuild_marts=False)
    assert store.read("arriving").count() == taken < cleaned.count()
    assert Counter(staged.collect()) == Counter(incremental.replay(cleaned).collect())
    counted = TableStore(spark, f"{scratch}/counted")
    warehouse.refresh_staging(counted, raw, profile=profile, rebuild_marts=False, records=[warehouse.CHANGES])
    arriving = counted.read("arriving")
    assert (arriving.count(), arriving.where("exported_at is not null").count()) == (cleaned.count(), taken)
    assert Counter(counted.read(warehouse.CHANGES).collect()) == Counter(incremental.changes(cleaned).collect())


def test_swapped_texts_come_back(spark):
    df = spark.createDataFrame([(None, None), (UNKNOWN, UNKNOWN), ("", "a")], "a string, b string")
    swapped = files.swap_unknown(df, ["b"])
    assert [tuple(r) for r in swapped.collect()] == [(UNKNOWN, None), (None, UNKNOWN), ("", "a")]
    assert files.swap_unknown(swapped, ["b"]).collect() == df.collect()


def test_few_rows_are_held_for_wanted_ones_among_millions(spark):
    wanted, others = spark.range(3_000_000), spark.range(10**9, 10**9 + 100_000)
    absent, possible = sieve.split(others, F.xxhash64("id"), wanted.select(F.xxhash64("id")))
    assert possible.count() < 2_000
    absent, possible = sieve.split(spark.range(1_000), F.xxhash64("id"), wanted.select(F.xxhash64("id")))
    assert (absent.count(), possible.count()) == (0, 1_000)
