import datetime as dt
import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberstar.operators import incremental
from emberstar.operators.cleaning import clean
from emberstar.plans import warehouse
from emberstar.plans.inputs import cleaned_incidents, cleaning_profile, raw_exports
from emberstar.sources import files
from emberstar.sources.store import TableStore
from emberstar.sources.tables import export_lines
from emberstar.sources.export_files import parse_export_lines, quarantine, valid_rows


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return Counter(tuple(r) for r in df.collect())


def test_failed_write_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3))
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.write("t", spark.range(2))
    assert store.current("t").version == 2
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1]


def test_resume_after_stop_equals_uninterrupted(spark, sf_small, scratch):
    batches = cleaned_incidents(spark, sf_small)
    whole = TableStore(spark, os.path.join(scratch, "whole"))
    warehouse.refresh_staging(whole, batches)
    days = sorted(r[0] for r in batches.select("export_date").distinct().collect())

    store = TableStore(spark, os.path.join(scratch, "stopped"))
    warehouse.refresh_staging(store, batches, until=days[99], rebuild_marts=False)
    assert warehouse.applied_through(store) == days[99]
    # a write interrupted after the stop: files exist but were never committed
    half = store.read("staging").limit(5)
    half.write.parquet(f"{store.root}/staging/v99999999-interrupted")
    assert store.read("staging").count() > 5
    warehouse.refresh_staging(store, batches, chunk_exports=150)
    assert warehouse.applied_through(store) == days[-1]
    assert rows(store.read("staging")) == rows(whole.read("staging"))
    for name in warehouse.STAGING_MARTS:
        assert rows(store.read(name)) == rows(whole.read(name))
    version = store.current("staging").version
    warehouse.refresh_staging(store, batches)
    assert store.current("staging").version == version
    assert rows(store.read("staging")) == rows(whole.read("staging"))


def test_daily_refresh_repeat_and_older_day_change_nothing(spark, sf_small, scratch):
    store = TableStore(spark, scratch)
    exports, profile = raw_exports(spark, sf_small), cleaning_profile(spark, sf_small)
    fact = warehouse.daily_refresh(store, exports, profile, "2025-04-29")
    expected_fact = clean(exports.where(F.col("export_date") == dt.date(2025, 4, 29)), profile)
    assert rows(fact) == rows(expected_fact)
    staged = rows(store.read("staging"))
    assert staged == rows(incremental.replay(cleaned_incidents(spark, sf_small)))
    warehouse.daily_refresh(store, exports, profile, "2025-04-29")
    assert rows(store.read("staging")) == staged
    warehouse.daily_refresh(store, exports, profile, "2025-03-01")
    assert rows(store.read("staging")) == staged
    dims = store.read("dimensions")
    assert dims.select("dimension").distinct().count() == 25
    older_fact = clean(exports.where(F.col("export_date") == dt.date(2025, 3, 1)), profile)
    assert rows(store.read("fact")) == rows(older_fact)
    extract = warehouse.read_extract(store, older_fact.schema)
    assert rows(extract) == rows(older_fact)


def test_csv_extract_round_trip(spark, sf_odd, scratch):
    fact = cleaned_incidents(spark, sf_odd).where(F.col("export_date") <= dt.date(2024, 3, 1))
    store = TableStore(spark, scratch)
    warehouse.write_extract(store, fact, n=1_000_000)
    back = warehouse.read_extract(store, fact.schema)
    assert rows(back) == rows(fact)
    warehouse.write_extract(store, fact, n=7)
    small = rows(warehouse.read_extract(store, fact.schema))
    assert sum(small.values()) == min(7, fact.count())
    assert all(small[k] <= v for k, v in rows(fact).items() if k in small)


def test_clustered_fact_prunes_months(spark, sf_small, scratch):
    fact = cleaned_incidents(spark, sf_small)
    files.write_clustered(fact, scratch)
    back = files.read_clustered(spark, scratch, fact.schema)
    assert rows(back) == rows(fact)
    month = files.read_clustered(spark, scratch, fact.schema, "2025-01-01")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(incident_month" in plan and "= 2025-01-01" in plan
    assert rows(month) == rows(fact.where(F.trunc("incident_date", "month") == dt.date(2025, 1, 1)))


def _land_per_export(spark, base, table, key, folder):
    """Split a table into one parquet file per key value, written in key order (arrival order)."""
    data = pq.read_table(os.path.join(base, f"{table}.parquet"))
    values = sorted(set(data.column(key).to_pylist()))
    for i, v in enumerate(values):
        part = data.filter(pc.equal(data.column(key), v))
        pq.write_table(part, os.path.join(folder, f"{table}_{i:05d}.parquet"))
    return values
