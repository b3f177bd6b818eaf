"""Ordered code rules, evaluated as constant map lookups.

A column's rules are an ordered list of ``(order, kind, pattern, label)``.  A value matches a
``prefix`` rule when it starts with the pattern (byte for byte, no word boundary, the empty
pattern matches everything) and an ``exact`` rule when it equals the pattern.  The label of the
first matching rule replaces the whole value; unmatched values and nulls stay.

Instead of a chain of ``CASE WHEN value LIKE ...`` tests (one string scan per rule), the rules
are grouped into one literal map per match shape: one for exact patterns and one per prefix
length ``n``, looked up with the value itself or its first ``n`` characters.  Each map returns the
rule's order; the smallest order among the hits is the first match, and a last map turns that
order into its label.  The expression stays inside whole-stage code generation, costs one lookup
per distinct pattern length instead of one test per rule, and keeps first-match semantics for
any interleaving of exact and prefix rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "prefix"
EXACT = "exact"


@dataclass(frozen=True)
class Rule:
    order: int
    kind: str
    pattern: str
    label: str
    rule_id: int | None = None


def _literal_map(entries: dict) -> Column:
    items = []
    for key, value in entries.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def first_match(col: Column, rules: Iterable[Rule]) -> Column:
    """``col`` recoded by the first matching rule; the value itself when no rule matches."""
    order, labels = _compile(col, rules)
    if order is None:
        return col
    return F.coalesce(F.try_element_at(_literal_map(labels), order), col)


def matching_rule(col: Column, rules: Iterable[Rule]) -> Column:
    """The order of the first rule matching ``col``; null when none matches (or ``col`` is null)."""
    order, _ = _compile(col, rules)
    return F.lit(None).cast("int") if order is None else order


def matching_rule_id(col: Column, rules: Iterable[Rule]) -> Column:
    """The id of the first rule matching ``col``; null when none matches (or ``col`` is null)."""
    ids = {rule.order: rule.rule_id for rule in rules}
    if not ids:
        return F.lit(None).cast("bigint")
    return F.try_element_at(_literal_map(ids), matching_rule(col, rules)).cast("bigint")


def _compile(col: Column, rules: Iterable[Rule]) -> tuple[Column | None, dict[int, str]]:
    rules = sorted(rules, key=lambda r: r.order)
    if not rules:
        return None, {}
    exact: dict[str, int] = {}
    by_length: dict[int, dict[str, int]] = {}
    labels: dict[int, str] = {}
    for rule in rules:
        if rule.kind == EXACT:
            table = exact
        elif rule.kind == PREFIX:
            table = by_length.setdefault(len(rule.pattern), {})
        else:
            raise ValueError(f"unknown match kind {rule.kind!r} in rule {rule}")
        if rule.pattern not in table:  # a repeated pattern never fires: the first one wins
            table[rule.pattern] = rule.order
            labels[rule.order] = rule.label
    hits = []
    if exact:
        hits.append(F.try_element_at(_literal_map(exact), col))
    for length, table in sorted(by_length.items()):
        hits.append(F.try_element_at(_literal_map(table), F.substring(col, 1, length)))
    winner = hits[0] if len(hits) == 1 else F.least(*hits)
    return winner, labels

