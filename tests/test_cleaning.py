from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import brute
from emberstar import UNKNOWN
from emberstar.functions.rules import Rule, first_match
from emberstar.functions.text import code_of, description_of
from emberstar.operators import cleaning, sieve
from emberstar.operators.cleaning import drop_rare_duplicates
from emberstar.operators.profile import load_profile
from emberstar.sources import tables


def _norm(v):
    return None if brute.is_null(v) else v


def _rows(pdf: pd.DataFrame, cols) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in pdf[list(cols)].itertuples(index=False))


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_clean_matches_rule_by_rule_evaluation(spark, which, request):
    base = request.getfixturevalue(which)
    raw = tables.incident_exports(spark, base)
    prof_df = tables.column_profiles(spark, base)
    rules_df = tables.code_rules(spark, base)
    profile = load_profile(prof_df, rules_df)
    got = cleaning.clean(raw, profile).toPandas()

    pdf = raw.toPandas().astype(object)
    pdf = pdf.where(pd.notna(pdf), None)
    pdf = pdf.drop_duplicates()
    profs = brute.profiles(prof_df.toPandas())
    rules = brute.rules_by_column(rules_df.toPandas())
    expected = pdf.copy()
    for p in profs:
        values = [brute.clean_value(v, p, rules.get(p["column_name"], [])) for v in pdf[p["column_name"]]]
        expected[p["target_column"]] = values
    for c in cleaning.LOSS_COLUMNS:
        expected[c] = [0 if brute.is_null(v) or v < 0 else int(v) for v in pdf[c]]
    string_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    string_cols += [p["target_column"] for p in profs if p["target_column"] != p["column_name"]]
    for c in string_cols:
        expected[c] = [UNKNOWN if brute.is_null(v) else v for v in expected[c]]

    assert list(got.columns) == list(raw.columns) + [
        p["target_column"] for p in profs if p["target_column"] != p["column_name"]
    ]
    got = got.astype(object)
    assert len(got) == len(expected)
    cols = [c for c in got.columns if c not in ("alarm_dttm", "exported_at", "incident_date", "export_date")]
    assert _rows(got, cols) == _rows(expected, cols)


def test_first_match_mixed_kinds(spark):
    rules = [
        Rule(1, "exact", "112", "junk"),
        Rule(2, "prefix", "11", "eleven"),
        Rule(3, "prefix", "1", "one"),
        Rule(4, "exact", "1x", "never"),  # shadowed by prefix "1"
        Rule(5, "prefix", "", "anything"),
        Rule(6, "prefix", "11", "second eleven"),
    ]
    values = ["112", "112 x", "11", "1x", "2", "", None, "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(first_match(F.col("v"), rules)).collect()]
    exp = [brute.first_match(v, [(r.order, r.kind, r.pattern, r.label) for r in rules]) for v in values]
    assert got == exp
    assert got == ["junk", "eleven", "eleven", "one", "anything", "anything", None, "anything"]


def test_edge_values_of_scrub_and_split(spark):
    df = spark.createDataFrame(
        [("11 a b",), ("11",), ("11  a ",), ("",), (" x y",), (None,), ("7–x y",), ("9 x",)],
        "v string",
    )
    got = df.select(code_of(F.col("v")).alias("c"), description_of(F.col("v")).alias("d")).collect()
    assert [tuple(r) for r in got] == [
        ("11", "a b"),
        ("11", ""),
        ("11", "a "),
        ("", ""),
        ("", ""),
        (None, None),
        ("7–x", "y"),
        ("9 x", ""),
    ]


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([Row(**{"Heat Source": "a", "heat_source": "b"})])
    with pytest.raises(ValueError):
        cleaning.normalize_names(df)
    ok = spark.createDataFrame([Row(**{"Heat Source": "a", "Incident Date": "b"})])
    assert cleaning.normalize_names(ok).columns == ["heat_source", "incident_date"]


def test_fill_and_floor(spark):
    df = spark.createDataFrame(
        [(None, "", None, -5), ("x", " ", 3, None), (None, None, 7, 0)],
        "a string, b string, n int, loss bigint",
    )
    filled = cleaning.fill_unknown(df).collect()
    assert [tuple(r) for r in filled] == [(UNKNOWN, "", None, -5), ("x", " ", 3, None), (UNKNOWN, UNKNOWN, 7, 0)]
    floored = cleaning.floor_amounts(df, ["loss", "n"])
    assert dict(floored.dtypes)["loss"] == "bigint"
    assert [tuple(r) for r in floored.select("n", "loss").collect()] == [(0, 0), (3, 0), (7, 0)]


def test_rare_duplicates_leave_one_copy_and_other_rows_in_place(spark):
    values = "id int, text string"
    df = spark.createDataFrame([(i, None if i % 7 == 0 else f"t{i}") for i in range(200)] + [(3, "t3"), (7, None)] * 2, values)
    kept = drop_rare_duplicates(df)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, df.distinct().collect()))
    repeated = spark.createDataFrame([(3, "t3"), (7, None)], values)
    absent, possible = sieve.split(df, F.xxhash64("id", "text"), repeated.select(F.xxhash64("id", "text")))
    assert absent.count() >= 190
    assert {3, 7} <= {r.id for r in possible.collect()}
    assert absent.where("id in (3, 7)").count() == 0
