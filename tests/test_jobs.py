import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from emberstar import UNKNOWN
from emberstar.operators import incremental
from emberstar.operators.cleaning import clean
from emberstar.plans import cleaning, ingest, marts, profiling
from emberstar.plans.inputs import cleaned_incidents, cleaning_profile
from emberstar.sources import tables
from emberstar.sources.export_files import parse_export_lines, valid_rows

KEYS = ["id", "export_date"]


def pandas_raw(spark, base):
    pdf = tables.incident_exports(spark, base).toPandas().astype(object)
    return pdf.where(pd.notna(pdf), None)


def bag(pdf, cols):
    def norm(v):
        return None if brute.is_null(v) else v

    return Counter(tuple(norm(v) for v in row) for row in pdf[cols].itertuples(index=False))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_scrub_and_recode_variants(spark, base):
    raw = pandas_raw(spark, base)
    profs = brute.profiles(tables.column_profiles(spark, base).toPandas())
    coded = [p for p in profs if not p["upper_case"]]
    rules_pdf = tables.code_rules(spark, base).toPandas()
    cols = KEYS + [p["column_name"] for p in coded]
    prefix, exact, mixed = (brute.rules_by_column(rules_pdf, k) for k in ("prefix", "exact", None))
    for job, make in [
        (cleaning.scrub_coded_columns, lambda v, p: brute.scrub(brute.scrub(v, p["scrub_before"]), p["scrub_after"])),
        (cleaning.recode_prefix_rules, lambda v, p: brute.first_match(v, prefix.get(p["column_name"], []))),
        (cleaning.recode_exact_rules, lambda v, p: brute.first_match(v, exact.get(p["column_name"], []))),
        (cleaning.recode_mixed_rules, lambda v, p: brute.first_match(v, mixed.get(p["column_name"], []))),
    ]:
        got = job(spark, base).toPandas()
        assert list(got.columns) == cols
        exp = raw[KEYS].copy()
        for p in coded:
            exp[p["column_name"]] = [make(v, p) for v in raw[p["column_name"]]]
        assert bag(got, cols) == bag(exp, cols), job.__name__


def test_derived_columns_and_fill(spark, base):
    raw = pandas_raw(spark, base)
    profs = {p["column_name"]: p for p in brute.profiles(tables.column_profiles(spark, base).toPandas())}
    rules = brute.rules_by_column(tables.code_rules(spark, base).toPandas())
    got = cleaning.derive_corrected_columns(spark, base).toPandas()
    renamed = [p for p in profs.values() if p["target_column"] != p["column_name"]]
    assert len(renamed) == 3
    exp = raw[KEYS + [p["column_name"] for p in renamed]].copy()
    for p in renamed:
        exp[p["target_column"]] = [brute.clean_value(v, p, rules.get(p["column_name"], [])) for v in raw[p["column_name"]]]
    assert bag(got, list(got.columns)) == bag(exp, list(got.columns))

    filled = cleaning.fill_unknown_strings(spark, base).toPandas()
    strings = [f.name for f in tables.incident_exports(spark, base).schema.fields if f.dataType.simpleString() == "string"]
    exp = raw.copy()
    for c in strings:
        exp[c] = [UNKNOWN if v is None else v for v in raw[c]]
    check = ["id", "incident_date", "civilian_injuries"] + strings
    assert bag(filled, check) == bag(exp, check)


def test_unmatched_values(spark, base):
    raw = pandas_raw(spark, base)
    profs = brute.profiles(tables.column_profiles(spark, base).toPandas())
    rules = brute.rules_by_column(tables.code_rules(spark, base).toPandas())
    exp = Counter()
    for p in profs:
        for v in raw[p["column_name"]]:
            s = brute.scrub(v, p["scrub_before"])
            if s is None:
                continue
            if p["upper_case"]:
                s = s.upper()
            if brute.first_match(s, rules.get(p["column_name"], [])) == s and not any(
                (k == "prefix" and s.startswith(pat)) or (k == "exact" and s == pat)
                for _, k, pat, _ in rules.get(p["column_name"], [])
            ):
                exp[(p["column_name"], s)] += 1
    got = {(r.column_name, r.value): r.rows for r in cleaning.unmatched_coded_values(spark, base).collect()}
    assert got == dict(exp)


def test_profile_columns(spark, base):
    raw = tables.incident_exports(spark, base)
    pdf = pandas_raw(spark, base)
    got = {r.column_name: r for r in profiling.profile_columns(spark, base).collect()}
    for f in raw.schema.fields:
        kind = f.dataType.simpleString()
        if kind in ("date", "timestamp_ntz"):
            assert f.name not in got
            continue
        r = got[f.name]
        values = [v for v in pdf[f.name] if v is not None]
        assert r["count"] == len(values)
        if kind == "string":
            assert r["min"] == (min(values, key=lambda s: s.encode()) if values else None)
            assert r["max"] == (max(values, key=lambda s: s.encode()) if values else None)
            assert r.mean is None and r.p50 is None
            continue
        ints = sorted(int(v) for v in values)
        assert r["min"] == str(ints[0]) and r["max"] == str(ints[-1])
        assert math.isclose(r.mean, sum(ints) / len(ints), rel_tol=1e-12)
        if len(ints) > 1:
            assert math.isclose(r.stddev, float(np.std(ints, ddof=1)), rel_tol=1e-9)
        for q, got_q in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert got_q in ints
            exact_rank = q * len(ints)
            ranks = [i for i, v in enumerate(ints) if v == got_q]
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * len(ints) + 1


def test_approximate_counts_within_bounds(spark, base):
    fact = cleaned_incidents(spark, base)
    exact = {r[0]: r[1] for r in fact.groupBy("incident_date").agg(F.count_distinct("id")).collect()}
    for r in marts.approx_unique_incidents_by_date(spark, base).collect():
        true = exact[r.incident_date]
        if true < 100:
            assert r.approx_unique_incidents == true
        else:
            assert abs(r.approx_unique_incidents - true) <= 0.05 * true
    raw = tables.incident_exports(spark, base)
    for r in profiling.coded_column_cardinality(spark, base).collect():
        true = raw.where(F.col(r.column_name).isNotNull()).select(r.column_name).distinct().count()
        assert r.rows == raw.where(F.col(r.column_name).isNotNull()).count()
        if true < 100:
            assert r.approx_distinct == true
        else:
            assert abs(r.approx_distinct - true) <= 0.05 * true


def test_landing_new_files(spark, base):
    got = ingest.land_new_files_and_merge(spark, base)
    history = cleaned_incidents(spark, base)
    landed = valid_rows(parse_export_lines(tables.export_lines(spark, base)))
    new_rows = ingest.landed_rows(landed, tables.incident_exports(spark, base))
    batches = history.unionByName(clean(new_rows, cleaning_profile(spark, base)))
    expected = incremental.replay(batches)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_keys_labels_and_orphans(spark):
    from emberstar.operators import dimensions as dims_ops

    fact = spark.createDataFrame([("11 a",), ("11  a",), ("12 b",), ("",)], "heat_source string")
    dims = dims_ops.unique_dimensions(fact, ["heat_source"])
    got = {r.id: r.description for r in dims.collect()}
    assert got == {"11": "a", "12": "b", "": ""}
    labelled = dims_ops.with_labels(fact, dims, ["heat_source"]).collect()
    assert len(labelled) == 4
    assert sorted((r.heat_source_id, r.heat_source_label) for r in labelled) == [("", ""), ("11", "a"), ("11", "a"), ("12", "b")]
    partial = dims.where("id <> '12'")
    orphans = dims_ops.orphaned_keys(fact, partial, ["heat_source"]).collect()
    assert [(r.dimension, r.orphaned_rows) for r in orphans] == [("heat_source_dimension", 1)]


def test_key_figures_of_hand_counted_exports(spark):
    from emberstar.operators.dimensions import check_keys

    ids = {"2025-01-01": [1, 1, 2, None, None], "2025-01-02": [1, 3, 3, 3, None], "2025-01-03": [None]}
    rows = [(i, day) for day, held in ids.items() for i in held]
    got = check_keys(spark.createDataFrame(rows, "id bigint, export_date string")).orderBy("export_date")
    assert got.columns == ["export_date", "rows", "null_ids", "repeated_ids", "rows_with_repeated_ids", "carried_ids"]
    assert [tuple(r) for r in got.collect()] == [
        ("2025-01-01", 5, 2, 1, 2, 0),
        ("2025-01-02", 5, 1, 1, 3, 1),
        ("2025-01-03", 1, 1, 0, 0, 0),
    ]
