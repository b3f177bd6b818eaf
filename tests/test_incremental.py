import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from emberstar.operators import incremental
from emberstar.plans.inputs import cleaned_incidents

D = dt.date


def sequential_replay(pdf: pd.DataFrame, lookback_days: int = 0) -> pd.DataFrame:
    """The staging load applied literally, one export at a time."""
    staging = None
    for day in sorted(pdf["export_date"].unique()):
        batch = pdf[pdf["export_date"] == day]
        if staging is None or len(staging) == 0:
            staging = batch.copy()
            continue
        dates = staging["incident_date"].dropna()
        if len(dates) == 0:
            delta = batch
        else:
            bound = max(dates) - dt.timedelta(days=lookback_days)
            delta = batch[batch["incident_date"].map(lambda d: d is not None and not pd.isna(d) and d > bound)]
        ids = set(delta["id"].dropna())
        kept = staging[~staging["id"].isin(ids) | staging["id"].isna()]
        staging = pd.concat([kept, delta])
    return staging


def as_counter(pdf: pd.DataFrame, cols) -> Counter:
    def norm(v):
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v

    return Counter(tuple(norm(v) for v in row) for row in pdf[list(cols)].itertuples(index=False))


SCHEMA = "id bigint, incident_date date, estimated_property_loss bigint, export_date date"


def test_hand_built_batches(spark):
    rows = [
        (1, D(2025, 1, 1), 10, D(2025, 1, 2)),
        (2, D(2025, 1, 2), 20, D(2025, 1, 2)),
        (None, None, 5, D(2025, 1, 2)),
        (3, D(2025, 1, 3), 30, D(2025, 1, 3)),  # new key, newer date: inserted
        (1, D(2025, 1, 3), 11, D(2025, 1, 3)),  # known key, newer date: replaces id 1
        (4, D(2025, 1, 2), 40, D(2025, 1, 3)),  # date equal to the cursor: skipped
        (5, D(2024, 12, 31), 50, D(2025, 1, 3)),  # late row: skipped
        (2, D(2025, 1, 2), 99, D(2025, 1, 3)),  # correction keeping its date: skipped
        (6, None, 60, D(2025, 1, 3)),  # null date: skipped after the first build
        (7, D(2025, 1, 4), 70, D(2025, 1, 4)),
        (7, D(2025, 1, 4), 71, D(2025, 1, 4)),  # repeated id in one delta: both kept
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in incremental.replay(df).select("id", "estimated_property_loss").collect())
    assert got == Counter([(2, 20), (None, 5), (3, 30), (1, 11), (7, 70), (7, 71)])
    skipped = incremental.skipped_rows(df).select("id", "reason", "cursor_date").collect()
    assert sorted((r.id, r.reason, r.cursor_date) for r in skipped if r.id is not None) == [
        (2, "not_newer", D(2025, 1, 2)),
        (4, "not_newer", D(2025, 1, 2)),
        (5, "not_newer", D(2025, 1, 2)),
        (6, "null_date", D(2025, 1, 2)),
    ]


def test_replay_on_existing_staging_equals_full_replay(spark):
    rows = [
        (1, D(2025, 1, 1), 10, D(2025, 1, 1)),
        (2, D(2025, 1, 2), 20, D(2025, 1, 2)),
        (1, D(2025, 1, 5), 12, D(2025, 1, 5)),
        (3, D(2025, 1, 4), 30, D(2025, 1, 6)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    full = Counter(tuple(r) for r in incremental.replay(df).collect())
    first = incremental.replay(df.where("export_date <= '2025-01-02'"))
    resumed = incremental.replay(df.where("export_date > '2025-01-02'"), staging=first)
    assert Counter(tuple(r) for r in resumed.collect()) == full
    again = incremental.replay(df.where("export_date = '2025-01-06'"), staging=resumed)
    assert Counter(tuple(r) for r in again.collect()) == full


def test_lookback_follows_a_cursor_that_moves_back(spark):
    # The only row at the newest date is corrected to an earlier date inside the lookback,
    # so the staging maximum falls back and a later row is judged against the lower cursor.
    rows = [
        (1, D(2025, 1, 10), 1, D(2025, 1, 10)),
        (2, D(2025, 1, 5), 2, D(2025, 1, 10)),
        (1, D(2025, 1, 8), 3, D(2025, 1, 11)),
        (3, D(2025, 1, 6), 4, D(2025, 1, 12)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = incremental.replay(df, lookback_days=3).toPandas()
    exp = sequential_replay(df.toPandas(), 3)
    cols = ["id", "estimated_property_loss"]
    assert as_counter(got, cols) == as_counter(exp, cols)
    assert sorted(got["estimated_property_loss"]) == [2, 3, 4]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("lookback", [0, 3])
def test_replay_matches_sequential_loop(spark, which, lookback, request):
    base = request.getfixturevalue(which)
    fact = cleaned_incidents(spark, base)
    cols = ["id", "call_number", "incident_date", "export_date", "estimated_property_loss", "battalion", "heat_source"]
    got = incremental.replay(fact, lookback_days=lookback).toPandas()
    exp = sequential_replay(fact.toPandas(), lookback)
    assert len(got) == len(exp)
    assert as_counter(got, cols) == as_counter(exp, cols)


def test_upsert_and_newer_than(spark):
    target = spark.createDataFrame(
        [(1, D(2025, 1, 1), 10, D(2025, 1, 1)), (None, D(2025, 1, 2), 1, D(2025, 1, 1))], SCHEMA
    )
    delta = spark.createDataFrame(
        [(1, D(2025, 1, 3), 11, D(2025, 1, 3)), (1, D(2025, 1, 3), 12, D(2025, 1, 3)), (None, None, 2, D(2025, 1, 3))],
        SCHEMA,
    )
    merged = incremental.upsert(target, delta)
    got = sorted(r.estimated_property_loss for r in merged.collect())
    assert got == [1, 2, 11, 12]
    assert sorted(r.estimated_property_loss for r in incremental.upsert(merged, delta).collect()) == got
    newer = incremental.newer_than(delta, target).collect()
    assert sorted(r.estimated_property_loss for r in newer) == [11, 12]
    empty = target.limit(0)
    assert incremental.newer_than(delta, empty).count() == 3


def test_hot_key_matches_sequential_loop(spark):
    # made-up batches in which one id holds most rows of every export
    rows = []
    for day in range(1, 6):
        for j in range(40):
            rows.append((99, D(2025, 1, day * 2 + j % 2), j, D(2025, 1, day * 2 + 1)))
        rows.append((day, D(2025, 1, day * 2 + 1), 1000 + day, D(2025, 1, day * 2 + 1)))
        rows.append((None, D(2025, 1, day * 2 + 1), 2000 + day, D(2025, 1, day * 2 + 1)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = incremental.replay(df).toPandas()
    exp = sequential_replay(df.toPandas())
    cols = ["id", "incident_date", "estimated_property_loss", "export_date"]
    assert as_counter(got, cols) == as_counter(exp, cols)
