"""Column expressions for coded text: scrub steps, the code/label split and name normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text scrub steps a column profile may name, as (search, replacement) literal pairs.
# Each replaces every non-overlapping occurrence in one left-to-right pass, so
# "squeeze_spaces" turns three spaces into two.  Only the ASCII hyphen-minus counts as a dash.
SCRUB_STEPS: dict[str, tuple[str, str]] = {
    "drop_dash": ("-", ""),
    "drop_space_dash": (" -", ""),
    "squeeze_spaces": ("  ", " "),
    "dot_comma": (".,", ","),
}


def scrub(col: Column, steps: Iterable[str]) -> Column:
    """Apply the named scrub steps to ``col`` in order.  Nulls stay null; nothing is trimmed."""
    for step in steps:
        try:
            search, replacement = SCRUB_STEPS[step]
        except KeyError:
            raise ValueError(f"unknown scrub step {step!r}; known: {sorted(SCRUB_STEPS)}") from None
        col = F.replace(col, F.lit(search), F.lit(replacement))
    return col


# Whitespace is the six ASCII characters space, tab, line feed, carriage return, form feed and
# vertical tab; Java's \s and \S mean exactly these, so an en dash or no-break space is not
# whitespace.
_CODE_PATTERN = r"^(\S+)"
_DESCRIPTION_PATTERN = r"(?s)^\S+\s+(.*)$"


def code_of(col: Column) -> Column:
    """The leading run of non-whitespace characters; empty when the value is empty or starts
    with whitespace; null for null."""
    return F.regexp_extract(col, _CODE_PATTERN, 1)


def description_of(col: Column) -> Column:
    """Everything after the first whitespace run that follows the code, trailing spaces kept;
    empty when there is none (or the value starts with whitespace); null for null."""
    return F.regexp_extract(col, _DESCRIPTION_PATTERN, 1)


def snake_name(name: str) -> str:
    """A column name lower-cased with each space turned into ``_``."""
    return name.lower().replace(" ", "_")
