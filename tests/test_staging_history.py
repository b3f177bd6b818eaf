"""What each export changed in staging and its marts, against exports applied one at a time."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberstar.operators import incremental, marts
from emberstar.plans import staging as staging_jobs
from emberstar.plans import warehouse
from emberstar.plans.inputs import cleaned_incidents, cleaning_profile, raw_exports
from emberstar.sources.store import TableStore

COLUMNS = ["id", "incident_date", "export_date", "battalion", "neighborhood_district", "estimated_property_loss", "estimated_contents_loss"]


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def literal_steps(fact, lookback):
    """(export, delta, staging rows removed, staging after it) for each export, oldest first."""
    by_day = {}
    for r in fact.select(*COLUMNS).collect():
        by_day.setdefault(r.export_date, []).append(r)
    staging = []
    for day in sorted(by_day):
        latest = max((r.incident_date for r in staging if r.incident_date), default=None)
        delta = [r for r in by_day[day] if latest is None or (r.incident_date and r.incident_date > latest - dt.timedelta(lookback))]
        ids = {r.id for r in delta if r.id is not None}
        removed = [r for r in staging if r.id in ids]
        staging = [r for r in staging if r.id not in ids] + delta
        yield day, delta, removed, staging


def month(r):
    return r.incident_date and r.incident_date.replace(day=1)


def literal_months(fact, lookback):
    for day, delta, removed, staging in literal_steps(fact, lookback):
        added, gone, held = (Counter(map(month, x)) for x in (delta, removed, staging))
        for m in {*added, *gone}:
            yield day, m, gone[m], added[m], held[m]


def literal_marts(fact, lookback):
    before = {}
    for day, _, _, staging in literal_steps(fact, lookback):
        groups = {}
        for r in staging:
            for mart, keys in marts.MART_KEYS.items():
                key = (mart, *(r[k] if k in keys else None for k in ("incident_date", "battalion", "neighborhood_district")))
                groups.setdefault(key, []).append(r)
        after = {}
        for key, held in groups.items():
            short = key[0] == "by_day_and_battalion"
            after[key] = (len(held), None if short else len({r.id for r in held} - {None}), sum(r.estimated_property_loss for r in held),
                          None if short else sum(r.estimated_contents_loss for r in held))
        for key in {*before, *after}:
            if before.get(key) != after.get(key):
                empty = (0, None, 0, None) if key[0] == "by_day_and_battalion" else (0, 0, 0, 0)
                yield (day, *key, *after.get(key, empty))
        before = after


@pytest.mark.parametrize("lookback", [0, 3])
def test_records_equal_exports_applied_in_turn(spark, sf_odd, scratch, lookback):
    fact = cleaned_incidents(spark, sf_odd)
    days = sorted(r[0] for r in fact.select("export_date").distinct().collect())
    fact = fact.where(F.col("export_date") <= days[80])
    records = [warehouse.CHANGES, warehouse.MONTHS, warehouse.MART_CHANGES]
    store = TableStore(spark, scratch)
    refresh = lambda until: warehouse.refresh_staging(
        store, fact, until=until, lookback_days=lookback, rebuild_marts=False, records=records)
    refresh(days[50])
    files = dict(store.current("staging").meta["parts"])
    staging = refresh(days[80])
    *_, (_, _, _, expected) = literal_steps(fact, lookback)
    assert rows(staging, *COLUMNS) == Counter(map(tuple, expected))
    assert rows(store.read(warehouse.MONTHS)) == Counter(literal_months(fact, lookback))
    assert rows(store.read(warehouse.MART_CHANGES)) == Counter(literal_marts(fact, lookback))
    # months that the later exports did not touch keep their files
    touched = {f"{m:%Y-%m}" if m else "undated" for d, m, *_ in literal_months(fact, lookback) if d > days[50]}
    now = store.current("staging").meta["parts"]
    assert {m for m in files if now.get(m) == files[m]} == {*files} - touched != set()
    warehouse.publish_current_marts(store)
    for name, build in warehouse.STAGING_MARTS.items():
        rebuilt = build(staging)
        assert rows(store.read(f"current_{name}"), *rebuilt.columns) == rows(rebuilt), name


def test_another_lookback_replays_staging(spark, sf_odd, scratch):
    fact = cleaned_incidents(spark, sf_odd)
    store = TableStore(spark, scratch)
    warehouse.refresh_staging(store, fact, rebuild_marts=False)
    assert rows(warehouse.refresh_staging(store, fact, lookback_days=7, rebuild_marts=False)) == rows(
        incremental.replay(fact, lookback_days=7))


def test_a_late_row_never_turns_staging_back(spark, sf_small, scratch, monkeypatch):
    exports, profile = raw_exports(spark, sf_small), cleaning_profile(spark, sf_small)
    exports = exports.where("export_date <= '2024-01-20'")
    missing = (F.col("export_date") == "2024-01-05") & (F.col("id") == exports.where("export_date = '2024-01-05'").agg(F.max("id")).first()[0])
    store = TableStore(spark, scratch)
    warehouse.daily_refresh(store, exports.where(~missing), profile, "2024-01-20")
    before = rows(store.read("staging"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "write_parts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.refresh_staging(store, cleaned_incidents(spark, sf_small).where("export_date <= '2024-01-20'"), chunk_exports=2)
    assert rows(store.read("staging")) == before
    warehouse.daily_refresh(store, exports, profile, "2024-01-05")
    whole = cleaned_incidents(spark, sf_small).where("export_date <= '2024-01-20'")
    assert warehouse.applied_through(store) == dt.date(2024, 1, 20)
    assert rows(store.read("staging")) == rows(incremental.replay(whole)) != before
    assert rows(store.read("mart_by_date")) == rows(marts.by_date(incremental.replay(whole)))


def test_lookbacks_compared(spark, sf_odd):
    fact = cleaned_incidents(spark, sf_odd)
    newest = {}
    for r in fact.select(*COLUMNS).collect():
        if r.id is not None:
            newest[r.id] = max(r.export_date, newest.get(r.id, r.export_date))
    expected = []
    for days in (0, 3, 365):
        loaded = 0
        for _, delta, _, staging in literal_steps(fact, days):
            loaded += len(delta)
        held = {}
        for r in staging:
            held[r.id] = max(r.export_date, held.get(r.id, r.export_date))
        held.pop(None, None)
        old = sum(d < newest[i] for i, d in held.items())
        expected.append((days, loaded, len(staging), len(newest) - len(held), old, len(held) - old))
    got = staging_jobs.choose_lookback(spark, sf_odd, [3, 0, 365, 3])
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_jobs_continue_their_tables(spark, sf_small, scratch):
    for job in (staging_jobs.refresh_staging_by_month, staging_jobs.marts_from_changes):
        root = os.path.join(scratch, job.__name__)
        first = rows(job(spark, sf_small, root=root))
        version = TableStore(spark, root).current("staging").version
        assert rows(job(spark, sf_small, root=root)) == first
        assert TableStore(spark, root).current("staging").version == version


def files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith((".parquet", ".csv"))}


def test_old_versions_expire(spark, sf_small, scratch):
    exports, profile = raw_exports(spark, sf_small), cleaning_profile(spark, sf_small)
    days = sorted(r[0] for r in exports.select("export_date").distinct().collect())[:9]
    store, sizes, held = TableStore(spark, scratch), [], {}
    for last in (5, 6, 7, 8):
        landed = exports.where(F.col("export_date") <= days[last])
        warehouse.catch_up(store, landed, profile, steps=2)
        held[str(days[last])] = {t: rows(store.read(t)) for t in ("fact", "dimensions", "staging", "mart_by_date")}
        kept = warehouse.keep_newest(store, 2)
        assert list(kept) == [str(d) for d in days[last - 1 : last + 1]]
        for day, tables in kept.items():
            for table, expected in held.get(day, {}).items():
                assert rows(TableStore(spark, scratch).read_version(tables[table])) == expected, (day, table)
        needed = {f for t in store._all_commits() for c in store.versions(t) for f in c.folders}
        data = {f for f in files_below(scratch) if "_commits" not in f}
        assert all(any(f.startswith(n + "/") for n in needed) for f in data)
        sizes.append(len(store.versions("staging")))
    assert sizes == [2] * 4
    # the whole history, replayed at once, gives the same tables
    batches = cleaned_incidents(spark, sf_small).where(F.col("export_date") <= days[8])
    assert rows(store.read("staging")) == rows(incremental.replay(batches))


def test_files_of_an_earlier_run_stay(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    old = store.write("t", spark.range(3))
    monkeypatch.setattr("emberstar.session._made", set())
    store = TableStore(spark, scratch)
    store.write("t", spark.range(4))
    middle = store.write("t", spark.range(5))
    store.write("t", spark.range(6))
    assert store.expire(lambda commit: False) == [old.path]
    assert os.path.exists(old.path) and not os.path.exists(middle.path)
    assert [c.version for c in TableStore(spark, scratch).versions("t")] == [4]
    assert store.expire(lambda commit: False) == [] and store.read("t").count() == 6


def test_expiry_job_counts_the_versions_left(spark, sf_odd, scratch):
    left = staging_jobs.expire_old_versions(spark, sf_odd, root=scratch, keep=3).collect()
    days = sorted(r[0] for r in raw_exports(spark, sf_odd).select("export_date").distinct().collect() if r[0])
    assert {r.export_date for r in left} == set(days[-3:]) and len(left) == 3 * 31 == len({r[:2] for r in left})
    batches = cleaned_incidents(spark, sf_odd)
    found = {tuple(r[:2]): r.rows for r in left}
    for day in days[-3:]:
        assert found["fact", day] == batches.where(F.col("export_date") == day).count()
        assert found["staging", day] == incremental.replay(batches.where(F.col("export_date") <= day)).count()


def test_checkpoint_folder_without_the_setting(tmp_path):
    """A session that was started without the setting still finds a folder for its tables."""
    import subprocess
    import sys

    code = (
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from emberstar.plans.warehouse import open_store\n"
        "store = open_store(spark, 'any')\n"
        "store.write('t', spark.range(3))\n"
        "assert store.read('t').count() == 3 and spark.range(2).checkpoint().count() == 2\n"
    )
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    empty = {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": folder}
    subprocess.run([sys.executable, "-c", code], check=True, cwd=tmp_path, env=environment | empty)
