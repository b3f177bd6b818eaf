"""Plain-Python restatements of the cleaning rules, used as independent expectations in tests.

They evaluate rules one by one in order, exactly as the rule semantics are worded, with no map
lookups, so they check the compiled Spark expressions from the outside.
"""

from __future__ import annotations

import math

import pandas as pd

UNKNOWN = "U Undetermined"
STEPS = {
    "drop_dash": ("-", ""),
    "drop_space_dash": (" -", ""),
    "squeeze_spaces": ("  ", " "),
    "dot_comma": (".,", ","),
}


def is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT


def scrub(v, steps):
    if is_null(v):
        return None
    for s in steps:
        a, b = STEPS[s]
        v = v.replace(a, b)
    return v


def first_match(v, rules):
    """rules: iterable of (order, kind, pattern, label)."""
    if is_null(v):
        return None
    for _, kind, pattern, label in sorted(rules, key=lambda r: r[0]):
        if (kind == "prefix" and v.startswith(pattern)) or (kind == "exact" and v == pattern):
            return label
    return v


def clean_value(v, prof, rules):
    v = scrub(v, prof["scrub_before"])
    if prof["upper_case"] and v is not None:
        v = v.upper()
    v = first_match(v, rules)
    return scrub(v, prof["scrub_after"])


def rules_by_column(rules_pdf: pd.DataFrame, kind: str | None = None) -> dict:
    out: dict = {}
    for r in rules_pdf.itertuples():
        if kind is None or r.match_kind == kind:
            out.setdefault(r.column_name, []).append((r.rule_order, r.match_kind, r.pattern, r.label))
    return out


def profiles(prof_pdf: pd.DataFrame) -> list[dict]:
    rows = []
    for r in prof_pdf.sort_values("position").itertuples():
        rows.append(
            dict(
                column_name=r.column_name,
                target_column=r.target_column,
                scrub_before=list(r.scrub_before),
                scrub_after=list(r.scrub_after),
                upper_case=bool(r.upper_case),
            )
        )
    return rows
