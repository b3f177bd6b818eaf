"""Label suggestions, windowed distinct counts, monthly profiles, lookups and labels of their day."""

import datetime as dt
import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberstar.operators import dimensions, lint, marts
from emberstar.plans import cleaning, profiling as profiling_jobs
from emberstar.plans.inputs import cleaned_incidents, raw_exports
from emberstar.plans.marts import unique_incidents_in_windows
from emberstar.sources.tables import code_rules

D = dt.date


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def kept(text):
    return "".join(c for c in text.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def digits(text):
    return "".join(c for c in text if unicodedata.category(c) == "Nd")


def nearest(unmatched, rules):
    """Every value compared with every candidate of its column."""
    out = []
    for column, value, n in unmatched:
        text = kept(value)
        candidates = [(0, 0, s, kept(t)) for c, kind, pattern, label in rules if c == column
                      for s, t in [(label, label)] + [(label, pattern)] * (kind == "exact")]
        candidates += [(1, -m, v, kept(v)) for c, v, m in unmatched if c == column and m > n]
        close = []
        for own, weight, suggestion, other in candidates:
            if not text or (digits(text) and digits(text) != digits(other)) or abs(len(text) - len(other)) > len(text) // 5:
                continue
            distance = edits(text, other)
            if distance <= len(text) // 5:
                close.append((distance, own, weight, suggestion.encode(), suggestion))
        best = min(close, default=None)
        out.append((column, value, n, best and best[4], best and best[0]))
    return Counter(out)


def test_planted_misspellings_find_their_label(spark):
    rules = [("a", "prefix", "11", "11 Kitchen fire"), ("a", "exact", "NONE", "U Undetermined"), ("a", "exact", "abc", "12 Alpha"),
             ("b", "prefix", "11", "11 Kitchn fire"), ("a", "prefix", "", "")]
    values = [("a", "11 - Kitchem fire", 3), ("a", "12 Kitchen fire", 1), ("a", "kitchen-fire", 9), ("a", "kitchen fir", 5), ("a", "none ", 2),
              ("a", "nome", 1), ("a", "ABC", 1), ("a", "--", 7), ("a", "", 1), ("a", "Éclair à la crème", 4), ("a", "éclair à la crêne", 1),
              ("a", "x" * 300, 2), ("a", "x" * 290 + "y" * 5, 1), ("b", "kitchn fire 11", 1), ("a", "ab", 1), ("a", "abcde", 1), ("a", "abXde", 3)]
    table = spark.createDataFrame(values, "column_name string, value string, rows bigint")
    known = spark.createDataFrame(rules, "column_name string, match_kind string, pattern string, label string")
    got = lint.suggested_labels(table, known)
    assert Counter(tuple(r) for r in got.collect()) == nearest(values, rules)
    assert lint.suggested_labels(table.limit(0), known).collect() == []


def test_suggestions_equal_comparing_all_pairs(spark, sf_odd):
    got = [tuple(r) for r in cleaning.suggest_labels(spark, sf_odd).collect()]
    rules = [(r.column_name, r.match_kind, r.pattern, r.label) for r in code_rules(spark, sf_odd).collect()]
    assert Counter(got) == nearest([r[:3] for r in got], rules)
    assert any(r[3] is not None for r in got)


def test_distinct_incidents_in_windows(spark, sf_small):
    days = {}
    for r in cleaned_incidents(spark, sf_small).where("incident_date IS NOT NULL").select("incident_date", "id").collect():
        days.setdefault(r.incident_date, []).append(r.id)
    got = {(r.incident_date, r.window_days): (r.total_incidents, r.approx_unique_incidents)
           for r in unique_incidents_in_windows(spark, sf_small, (365, 7, 7)).collect()}
    assert got.keys() == {(d, n) for d in days for n in (7, 365)}
    for (day, n), (total, unique) in got.items():
        ids = [i for d, held in days.items() if 0 <= (day - d).days < n for i in held]
        exact = len({*ids} - {None})
        assert total == len(ids)
        assert abs(unique - exact) <= (0.05 * exact if exact >= 100 else 0)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_monthly_profiles(spark, which, request):
    base = request.getfixturevalue(which)
    raw = raw_exports(spark, base)
    table = raw.select("export_date", "id", "number_of_alarms", "estimated_property_loss", "city").collect()
    got = {(r.column_name, r.month): r for r in profiling_jobs.profile_by_month(spark, base).collect()}
    months = {r.export_date.replace(day=1) for r in table}
    names = [c for c, t in raw.dtypes if t in ("int", "bigint", "string")]
    assert got.keys() == {(c, m) for c in names for m in {*months, None}}
    for name in ("id", "number_of_alarms", "estimated_property_loss", "city"):
        for month in {*months, None}:
            rows = [r[name] for r in table if month in (None, r.export_date.replace(day=1))]
            values = sorted(v for v in rows if v is not None)
            r = got[name, month]
            assert (r.rows, r.nulls, r["count"]) == (len(rows), len(rows) - len(values), len(values))
            assert (r.min, r.max) == ((str(values[0]), str(values[-1])) if values else (None, None))
            if name == "city" or not values:
                assert r.mean is r.stddev is r.p50 is None
                continue
            mean = sum(values) / len(values)
            assert math.isclose(r.mean, mean)
            if len(values) > 1:
                assert math.isclose(r.stddev, math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1)), rel_tol=1e-7)
            for q, value in zip((0.25, 0.5, 0.75), (r.p25, r.p50, r.p75)):
                low, high = bisect_left(values, value), bisect_right(values, value)
                assert low < high
                assert low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1


def test_labels_of_their_day(spark):
    days = [D(2025, 1, i) for i in range(1, 7)]
    texts = {0: ["1 one", "1 one", "1 ONE", "2 two"], 1: ["1 one"], 2: ["2 zwei"], 3: ["1 uno", "1 alpha"], 4: ["1 one", None], 5: ["2 zwei", ""]}
    fact = spark.createDataFrame([(days[d], t) for d, held in texts.items() for t in held], "export_date date, kind string")
    history = dimensions.dimension_history(fact, ["kind"])
    assert Counter(tuple(r)[1:] for r in history.where("id != ''").collect()) == Counter([
        ("1", "one", days[0], days[3]), ("1", "alpha", days[3], days[4]), ("1", "one", days[4], None),
        ("2", "two", days[0], days[2]), ("2", "zwei", days[2], None)])
    labelled = dimensions.with_labels_as_of(fact, history, ["kind"])
    periods = [tuple(r) for r in history.collect()]
    expected = Counter()
    for d, held in texts.items():
        for t in held:
            code = t and t.split()[0] if t else t
            valid = [p[2] for p in periods if p[1] == code and p[3] <= days[d] and (p[4] is None or days[d] < p[4])]
            expected[days[d], t, code, valid[0] if valid else None] += 1
    assert Counter(tuple(r) for r in labelled.collect()) == expected
    early = dimensions.with_labels_as_of(fact.select(F.lit(D(2024, 1, 1)).alias("export_date"), "kind"), history, ["kind"])
    assert {r.kind_label for r in early.collect()} == {None}


def test_sketches_of_days_merge(spark):
    rows = [(D(2025, 1, 1), 1), (D(2025, 1, 2), 1), (D(2025, 1, 4), 2), (D(2025, 1, 4), None), (None, 3)]
    days = marts.daily_ids(spark.createDataFrame(rows, "incident_date date, id bigint"))
    got = [tuple(r) for r in marts.distinct_in_windows(days, [1, 3]).orderBy("incident_date", "window_days").collect()]
    assert got == [(D(2025, 1, 1), 1, 1, 1), (D(2025, 1, 1), 3, 1, 1), (D(2025, 1, 2), 1, 1, 1), (D(2025, 1, 2), 3, 2, 1),
                   (D(2025, 1, 4), 1, 2, 1), (D(2025, 1, 4), 3, 3, 2)]
