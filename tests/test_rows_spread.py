"""Reports with many groups per incident: right for repeated and missing keys, and only a few incidents are
followed by id into every group."""

import datetime as dt
from collections import Counter

import pytest

from emberstar.operators import marts, reports

D = dt.date


@pytest.fixture()
def fixed_plans(spark):
    """Plans that stay as they are while they run, so that their operators' figures can be read afterwards."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def rows_made(plan, operator: str, metric: str = "numOutputRows") -> int:
    """The rows that all operators of that name made while ``plan`` ran."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply(metric).value() if plan.nodeName() == operator else 0
    return own + sum(rows_made(p, operator, metric) for p in below)


TREND = "id long, incident_date date, neighborhood_district string, primary_situation string, estimated_property_loss long"


def counted_one_by_one(rows):
    groups = {}
    for key, day, district, situation, loss in rows:
        periods = {("all", None)}
        if day:
            monday = day - dt.timedelta(day.weekday())
            periods |= {("year", D(day.year, 1, 1)), ("month", day.replace(day=1)), ("week", monday)}
        for period in periods:
            for i, (d, s) in enumerate([(district, situation), (district, None), (None, situation), (None, None)]):
                groups.setdefault((*period, i, d, s), []).append((key, loss))
    return Counter(
        (grain, period, d, s, len(held), len({k for k, _ in held} - {None}), sum(loss or 0 for _, loss in held))
        for (grain, period, _, d, s), held in groups.items()
    )


def test_trend_levels_of_repeated_and_missing_keys(spark):
    rows = [
        (1, D(2025, 1, 30), "north", "fire", 5), (1, D(2025, 1, 30), "north", "fire", 5),
        (2, D(2025, 1, 30), "north", "fire", 1), (2, D(2025, 2, 1), "north", "fire", 2),  # one week, two months
        (3, D(2024, 12, 31), "north", "smoke", 1), (3, D(2025, 1, 1), "south", "smoke", None),  # one week, two years
        (4, None, "north", "fire", 3), (4, D(2025, 1, 30), "north", "fire", 3),
        (5, D(2025, 1, 30), None, "fire", 4), (5, D(2025, 1, 30), "north", None, 4), (5, D(2025, 1, 30), None, None, None),
        (None, D(2025, 1, 30), "north", "fire", 7), (None, None, None, "", 7), (None, None, None, "", 7),
    ]
    got = reports.trend_levels(spark.createDataFrame(rows, TREND))
    assert Counter(tuple(r) for r in got.collect()) == counted_one_by_one(rows)
    assert reports.trend_levels(spark.createDataFrame([], TREND)).count() == 0


def test_trend_levels_follow_only_incidents_found_in_several_places(spark, fixed_plans):
    rows = [(i, D(2025, 1, 1 + i % 2), "north", "fire", 1) for i in range(3_000)]
    rows += rows[:1_000] + [(i, D(2025, 3, 1), "south", "fire", 1) for i in range(10)]
    levels = reports.trend_levels(spark.createDataFrame(rows, TREND))
    assert Counter(tuple(r) for r in levels.collect()) == counted_one_by_one(rows)
    assert rows_made(levels._jdf.queryExecution().executedPlan(), "Generate") < len(rows)


HELD = """id long, incident_date date, battalion string, neighborhood_district string, estimated_property_loss long,
    estimated_contents_loss long, added_on date, removed_on date"""


def test_mart_changes_follow_only_incidents_with_several_rows(spark, fixed_plans):
    first, second = D(2025, 1, 2), D(2025, 1, 3)
    held = [(i, first, "B01", "north", 1, 2, first, None) for i in range(3_000)]
    held += [(-1, first, "B01", "north", 5, 0, first, second), (-1, first, "B02", "north", 6, None, second, None)]
    held += [(-2, None, "B01", "south", 1, 1, first, None)] * 2 + [(None, None, "B01", None, 1, None, first, None)] * 2
    held += [(-3, first, "B02", "north", 9, 9, None, second)]  # there before, and gone without a new row
    changed = marts.marts_changed(spark.createDataFrame(held, HELD))
    got = {tuple(r) for r in changed.where("mart != 'by_date'").collect()}
    assert got == {
        (first, "by_battalion", None, "B01", None, 3_005, 3_002, 3_009, 6_002),
        (second, "by_battalion", None, "B01", None, 3_004, 3_001, 3_004, 6_002),
        (second, "by_battalion", None, "B02", None, 0, 0, -3, -9),
        (first, "by_neighborhood", None, None, "north", 3_001, 3_001, 3_005, 6_000),
        (second, "by_neighborhood", None, None, "north", 3_000, 3_000, 2_997, 5_991),
        (first, "by_neighborhood", None, None, "south", 2, 1, 2, 2),
        (first, "by_neighborhood", None, None, None, 2, 0, 2, 0),
        (first, "by_day_and_battalion", first, "B01", None, 3_001, None, 3_005, None),
        (second, "by_day_and_battalion", first, "B01", None, 3_000, None, 3_000, None),
        (second, "by_day_and_battalion", first, "B02", None, 0, None, -3, None),
        (first, "by_day_and_battalion", None, "B01", None, 4, None, 4, None),
    }
    changed.collect()
    moved = rows_made(changed._jdf.queryExecution().executedPlan(), "Exchange", "shuffleRecordsWritten")
    assert moved < 2 * len(held)
