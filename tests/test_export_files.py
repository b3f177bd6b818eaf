import datetime as dt
import os
import re
from collections import Counter

import pytest

from emberstar.sources import export_files
from emberstar.sources.tables import export_lines

INTS = {"id", "number_of_alarms", "estimated_property_loss", "estimated_contents_loss", "civilian_injuries", "fire_injuries"}


def split_strict(line: str):
    """RFC-style CSV split by hand; None when the line is not well formed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None  # unclosed quote
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(None if j == i else line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def classify(line: str, names: list[str]):
    if line.endswith("\r"):
        line = line[:-1]
    fields = split_strict(line)
    if fields is None or len(fields) != len(names):
        return "field_count", None
    rec = dict(zip(names, fields))
    for k in INTS:
        v = rec[k]
        if v is not None and not re.fullmatch(r"-?[0-9]+", v):
            return "bad_number", None
        if v is not None and not (-(2**63) <= int(v) < 2**63) or (k not in ("id", "estimated_property_loss", "estimated_contents_loss") and v is not None and not (-(2**31) <= int(v) < 2**31)):
            return "bad_number", None
    d = rec["incident_date"]
    if d is not None:
        try:
            if not re.fullmatch(r"\d{4}/\d{2}/\d{2}", d):
                raise ValueError
            dt.datetime.strptime(d, "%Y/%m/%d")
        except ValueError:
            return "bad_date", None
    t = rec["alarm_dttm"]
    if t is not None:
        try:
            if not re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} (AM|PM)", t):
                raise ValueError
            dt.datetime.strptime(t, "%Y/%m/%d %I:%M:%S %p")
        except ValueError:
            return "bad_timestamp", None
    return None, rec


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_parse_matches_hand_split(spark, sf):
    lines = export_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf))
    parsed = export_files.parse_export_lines(lines)
    rows = lines.toPandas()
    headers = {r.file_name: split_strict(r.line.rstrip("\r")) for r in rows.itertuples() if r.line_number == 1}
    expected_bad, expected_ok = Counter(), {}
    for r in rows.itertuples():
        if r.line_number == 1:
            continue
        reason, rec = classify(r.line, headers[r.file_name])
        if reason:
            expected_bad[(r.file_name, r.line_number, reason)] += 1
        else:
            expected_ok[(r.file_name, r.line_number)] = rec
    bad = export_files.quarantine(parsed).collect()
    assert Counter((b.file_name, b.line_number, b.reason) for b in bad) == expected_bad
    ok = export_files.valid_rows(parsed).collect()
    assert len(ok) == len(expected_ok)
    for row in ok:
        rec = expected_ok[(row.file_name, row.line_number)]
        assert row.call_number == rec["call_number"]
        assert row.address == rec["address"]
        assert row.heat_source == rec["heat_source"]
        assert row.id == (None if rec["id"] is None else int(rec["id"]))
        day = re.search(r"_(\d{8})_", row.file_name).group(1)
        assert row.export_date == dt.datetime.strptime(day, "%Y%m%d").date()
        if rec["alarm_dttm"] is not None:
            assert row.alarm_dttm == dt.datetime.strptime(rec["alarm_dttm"], "%Y/%m/%d %I:%M:%S %p")


def test_edge_lines(spark):
    header = ",".join(f'"{f.name}"' for f in export_files.EXPORT_SCHEMA.fields)
    blank = [""] * 41

    def line(**kw):
        vals = list(blank)
        for k, v in kw.items():
            vals[export_files.EXPORT_SCHEMA.fieldNames().index(k)] = v
        return ",".join(vals)

    # made-up records for the test
    rows = [
        ("incidents_20250501_0001.csv", 1, header),
        ("incidents_20250501_0001.csv", 2, line(id="7", address='"Pier ""9"""', city='""') + "\r"),
        ("incidents_20250501_0001.csv", 3, line(id="n/a")),
        ("incidents_20250501_0001.csv", 4, line(incident_date='"2025/13/45"')),
        ("incidents_20250501_0001.csv", 5, line(alarm_dttm='"2025/05/01 13:10:00 PM"')),
        ("incidents_20250501_0001.csv", 6, line(id="8") + ",,"),
        ("incidents_20250501_0001.csv", 7, '8,"unclosed'),
        ("incidents_20250501_0001.csv", 8, line(id="9", alarm_dttm='"2025/05/01 12:10:05 AM"', incident_date='"2025/05/01"')),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number int, line string")
    parsed = export_files.parse_export_lines(lines)
    reasons = {r.line_number: r.reason for r in parsed.collect()}
    assert reasons == {2: None, 3: "bad_number", 4: "bad_date", 5: "bad_timestamp", 6: "field_count", 7: "field_count", 8: None}
    ok = {r.line_number: r for r in export_files.valid_rows(parsed).collect()}
    assert ok[2].address == 'Pier "9"' and ok[2].city == "" and ok[2].battalion is None and ok[2].id == 7
    assert ok[8].alarm_dttm == dt.datetime(2025, 5, 1, 0, 10, 5) and ok[8].incident_date == dt.date(2025, 5, 1)
    assert ok[8].export_date == dt.date(2025, 5, 1)
