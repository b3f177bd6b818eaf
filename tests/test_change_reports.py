"""Reports on what cleaning and the staging load changed, against hand-made and literal expectations."""

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from emberstar.operators import dimensions, incremental, marts
from emberstar.operators.lint import recoded_values
from emberstar.plans import staging as staging_jobs
from emberstar.plans import warehouse
from emberstar.plans.inputs import cleaned_incidents, cleaning_profile, raw_exports
from emberstar.sources.store import TableStore
from emberstar.sources.tables import code_rules, column_profiles

D = dt.date


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def literal_changes(pdf: pd.DataFrame) -> list[tuple]:
    """The staging load applied one export at a time, noting what each one changed."""
    staging, out = [], []
    by_day = {}
    for key, date, day in zip(pdf["id"], pdf["incident_date"], pdf["export_date"]):
        by_day.setdefault(day, []).append((None if pd.isna(key) else int(key), None if pd.isna(date) else date))
    for day in sorted(by_day):
        cursor = max((d for _, d in staging if d is not None), default=None)
        delta = [r for r in by_day[day] if cursor is None or (r[1] is not None and r[1] > cursor)]
        keys = {k for k, _ in delta if k is not None}
        kept = [r for r in staging if r[0] not in keys]
        replaced = len(staging) - len(kept)
        staging = kept + delta
        out.append((day, len(by_day[day]), cursor, len(delta), replaced, len(staging)))
    return out


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_changes_match_literal_load(spark, which, request):
    fact = cleaned_incidents(spark, request.getfixturevalue(which)).select("id", "incident_date", "export_date")
    got = sorted(tuple(r) for r in incremental.changes(fact).collect())
    assert got == literal_changes(fact.toPandas())


def test_catching_up_in_one_run_or_several(spark, sf_small, scratch):
    exports, profile = raw_exports(spark, sf_small), cleaning_profile(spark, sf_small)
    days = sorted(r[0] for r in exports.select("export_date").distinct().collect())
    steps = TableStore(spark, os.path.join(scratch, "steps"))
    warehouse.catch_up(steps, exports.where(F.col("export_date") <= days[100]), profile)
    assert steps.current("fact").meta["run_date"] == str(days[100])
    # a load that keeps no record of its own must continue the one that exists
    warehouse.refresh_staging(steps, cleaned_incidents(spark, sf_small), until=days[200])
    whole = TableStore(spark, os.path.join(scratch, "whole"))
    got = rows(warehouse.catch_up(steps, exports, profile))
    assert got == rows(warehouse.catch_up(whole, exports, profile))
    assert len(got) == len(days)
    for name in ["fact", "dimensions", "staging", *warehouse.STAGING_MARTS]:
        assert rows(steps.read(name)) == rows(whole.read(name)), name
    before = spark.read.parquet(whole.log_path).count()
    assert rows(warehouse.catch_up(whole, exports, profile)) == got
    assert spark.read.parquet(whole.log_path).count() == before


def test_catching_up_without_exports(spark, sf_small, scratch):
    nothing = raw_exports(spark, sf_small).limit(0)
    done = warehouse.catch_up(TableStore(spark, scratch), nothing, cleaning_profile(spark, sf_small))
    assert done.count() == 0
    assert done.columns == ["export_date", "fact_rows", "cursor_date", "delta_rows", "replaced_rows", "staging_rows"]


def test_corrections(spark):
    first, second, third = D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 5)
    at = dt.datetime(2025, 1, 1, 8, 30)
    df = spark.createDataFrame(
        [
            (1, first, at, "b", 5, at),
            (1, first, at, "a", 5, at),
            (1, third, None, "a", None, at),  # compared with the latest export that holds it
            (1, third, None, "a", None, at),
            (2, first, at, "A ", 5, at),
            (2, second, at, "A", 5, dt.datetime(2025, 1, 2)),  # a space counts, the export's own time does not
            (3, second, at, "x", 1, at),
            (None, first, at, "x", 1, at),
            (None, second, at, "y", 1, at),
        ],
        "id bigint, export_date date, alarm timestamp_ntz, city string, loss bigint, exported_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in incremental.corrections(df).collect())
    assert got == [
        (1, third, "alarm", first, ["2025-01-01 08:30:00"], []),
        (1, third, "city", first, ["a", "b"], ["a"]),
        (1, third, "loss", first, ["5"], []),
        (2, second, "city", first, ["A "], ["A"]),
    ]


def test_key_tests(spark):
    staging = spark.createDataFrame(
        [(1, None, "1 one"), (1, D(2025, 1, 1), "1 one"), (2, None, "2 two"), (None, D(2025, 1, 1), "2 two"),
         (None, D(2025, 1, 1), "3 three")],
        "id bigint, incident_date date, kind string",
    )
    dims = spark.createDataFrame(
        [("kind_dimension", "1", "one"), ("kind_dimension", "1", "ONE"), ("kind_dimension", "3", "three"),
         ("kind_dimension", None, "none")],
        "dimension string, id string, description string",
    )
    assert rows(dimensions.key_tests(staging, dims, ["kind"])) == Counter([
        ("staging", "id", "not_null", 2),
        ("staging", "incident_date", "not_null", 2),
        ("staging", "id", "unique", 1),
        ("staging", "kind", "relationships", 2),
        ("kind_dimension", "id", "not_null", 1),
        ("kind_dimension", "id", "unique", 1),
    ])
    passed = dimensions.key_tests(staging.limit(0), dims.limit(0), ["kind"])
    assert [r.failures for r in passed.collect()] == [0] * 6


def test_marts_beside_each_other(spark):
    schema = "battalion string, total_incidents bigint"
    loose = spark.createDataFrame([("B01", 3), (None, 2)], schema)
    strict = spark.createDataFrame([("B01", 1), ("B02", 4)], schema)
    assert rows(marts.beside(loose, strict, ["battalion"])) == Counter([("B01", 3, 1), (None, 2, 0), ("B02", 0, 4)])


def test_lookback_marts_are_stored_and_sum_to_their_staging(spark, sf_odd, scratch):
    store = TableStore(spark, scratch)
    store.write("mart_by_date", spark.range(1))
    got = staging_jobs.staging_with_lookback_marts(spark, sf_odd, root=scratch).toPandas()
    fact = cleaned_incidents(spark, sf_odd)
    for name, part in got.groupby("mart"):
        assert part["total_incidents"].sum() == incremental.replay(fact, lookback_days=3).count()
        assert part["strict_total_incidents"].sum() == incremental.replay(fact).count()
        assert TableStore(spark, scratch).read(f"lookback_mart_{name}").count() == (part["total_incidents"] > 0).sum()
    assert set(got["mart"]) == {"by_date", "by_battalion", "by_neighborhood", "by_day_and_battalion"}
    assert TableStore(spark, scratch).read("mart_by_date").columns == ["id"]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_recoded_values_match_rules_tried_one_by_one(spark, which, request):
    base = request.getfixturevalue(which)
    raw = raw_exports(spark, base)
    rule_rows = code_rules(spark, base).toPandas()
    labels = brute.rules_by_column(rule_rows)
    ids = {}
    for r in rule_rows.itertuples():
        ids.setdefault(r.column_name, []).append((r.rule_order, r.match_kind, r.pattern, r.rule_id))
    table = raw.toPandas()
    expected = {}
    for profile in brute.profiles(column_profiles(spark, base).toPandas()):
        name = profile["column_name"]
        for value, n in Counter(None if brute.is_null(v) else v for v in table[name]).items():
            cleaned = brute.clean_value(value, profile, labels.get(name, []))
            compared = brute.scrub(value, profile["scrub_before"])
            if compared is not None and profile["upper_case"]:
                compared = compared.upper()
            rule = brute.first_match(compared, ids.get(name, []))
            rule = int(rule) if not isinstance(rule, str) and rule is not None else None
            expected[name, value] = (brute.UNKNOWN if cleaned is None else cleaned, rule, n)
    got = recoded_values(raw, cleaning_profile(spark, base)).collect()
    assert {(r.column_name, r.value): (r.cleaned, r.rule_id, r.rows) for r in got} == expected
    assert len(got) == len(expected)
