"""The cleaning profile: per-column scrub steps, case folding and ordered code rules.

A profile is configuration, not data: it has one row per coded column and a few hundred rules,
and it decides the shape of the cleaning projection.  It is therefore read once on the driver
and compiled into column expressions that run inside the
executors' generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from emberstar.functions.rules import Rule


@dataclass(frozen=True)
class ColumnProfile:
    column_name: str
    target_column: str
    position: int
    scrub_before: tuple[str, ...] = ()
    scrub_after: tuple[str, ...] = ()
    upper_case: bool = False
    makes_dimension: bool = False


@dataclass(frozen=True)
class CleaningProfile:
    columns: tuple[ColumnProfile, ...]
    rules: dict[str, tuple[Rule, ...]] = field(default_factory=dict)

    def rules_for(self, column_name: str, kind: str | None = None) -> tuple[Rule, ...]:
        rules = self.rules.get(column_name, ())
        return tuple(r for r in rules if kind is None or r.kind == kind)

    @property
    def coded_columns(self) -> tuple[ColumnProfile, ...]:
        """Profiled columns that hold coded values (every profiled column that is not upper-cased
        free text such as a city name)."""
        return tuple(c for c in self.columns if not c.upper_case)

    @property
    def dimension_columns(self) -> tuple[ColumnProfile, ...]:
        return tuple(c for c in self.columns if c.makes_dimension)


def load_profile(profiles: DataFrame, rules: DataFrame | None = None) -> CleaningProfile:
    """Read a column profile table and a rule table into a :class:`CleaningProfile`.

    Both are configuration: they become part of the query plan, whatever the data's size.
    """
    prof_rows = profiles.collect()
    columns = tuple(
        sorted(
            (
                ColumnProfile(
                    column_name=r["column_name"],
                    target_column=r["target_column"] or r["column_name"],
                    position=r["position"],
                    scrub_before=tuple(r["scrub_before"] or ()),
                    scrub_after=tuple(r["scrub_after"] or ()),
                    upper_case=bool(r["upper_case"]),
                    makes_dimension=bool(r["makes_dimension"]),
                )
                for r in prof_rows
            ),
            key=lambda c: (c.position, c.column_name),
        )
    )
    by_column: dict[str, list[Rule]] = {}
    if rules is not None:
        cols = ["rule_id", "column_name", "rule_order", "match_kind", "pattern", "label"]
        for r in rules.select(*cols).collect():
            by_column.setdefault(r["column_name"], []).append(
                Rule(r["rule_order"], r["match_kind"], r["pattern"], r["label"], r["rule_id"])
            )
    return CleaningProfile(
        columns=columns,
        rules={k: tuple(sorted(v, key=lambda x: x.order)) for k, v in by_column.items()},
    )
