"""Cleaning operators: every step from a raw export row to a fact row.

All operators are DataFrame -> DataFrame functions usable with ``df.transform``.  The full pass,
:func:`clean`, is one ``dropDuplicates`` followed by a single projection, so Spark runs the
whole per-row cleaning inside one generated-code stage right after the deduplicating shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emberstar import UNKNOWN
from emberstar.functions.rules import EXACT, PREFIX, Rule, first_match
from emberstar.functions.text import scrub, snake_name
from emberstar.operators import sieve
from emberstar.operators.profile import CleaningProfile, ColumnProfile

LOSS_COLUMNS = ("estimated_property_loss", "estimated_contents_loss")


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_``; values are untouched.

    Fails when two names would become equal, instead of silently keeping one of them.
    """
    names = [snake_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column (nulls equal nulls)."""
    return df.dropDuplicates()


def drop_rare_duplicates(df: DataFrame) -> DataFrame:
    """As :func:`drop_exact_duplicates`, for large tables in which few rows repeat.

    Only rows that may share their hash with another row are shuffled whole and compared.  This reads
    ``df`` several times, so the result is best stored if several steps need it.
    """
    digest = F.xxhash64(*df.columns)
    digests = df.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_rows"))
    single, shared = sieve.split(df, digest, digests.where("_rows > 1").select("_digest"))
    return single.unionByName(shared.dropDuplicates())


def floored(col: Column) -> Column:
    """A non-negative amount: null and negative values become 0."""
    return F.greatest(col, F.lit(0))


def floor_amounts(df: DataFrame, columns: Sequence[str] = LOSS_COLUMNS) -> DataFrame:
    """Turn null and negative amounts in ``columns`` into 0, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: floored(F.col(c)).cast(types[c]) for c in columns})


def fill_unknown(df: DataFrame, sentinel: str = UNKNOWN, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls in string columns (all of them, or ``columns``) by ``sentinel``.

    Empty strings stay empty, and columns of other types keep their nulls.
    """
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType) and (wanted is None or field.name in wanted):
            exprs.append(F.coalesce(F.col(field.name), F.lit(sentinel)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def cleaned_value(col: Column, column: ColumnProfile, rules: Sequence[Rule]) -> Column:
    """One profiled column cleaned: scrub before, upper-case, first-match rules, scrub after."""
    col = scrub(col, column.scrub_before)
    if column.upper_case:
        col = F.upper(col)
    col = first_match(col, rules)
    return scrub(col, column.scrub_after)


def _profiled(df: DataFrame, profile: CleaningProfile) -> list[ColumnProfile]:
    missing = [c.column_name for c in profile.columns if c.column_name not in df.columns]
    if missing:
        raise ValueError(f"profiled columns missing from the input: {missing}")
    return list(profile.columns)


def scrub_columns(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Each coded column with its scrub-before then scrub-after steps, no rules, raw names."""
    return df.withColumns(
        {
            c.column_name: scrub(scrub(F.col(c.column_name), c.scrub_before), c.scrub_after)
            for c in _profiled(df, profile)
            if not c.upper_case
        }
    )


def recode_columns(df: DataFrame, profile: CleaningProfile, kind: str | None = None) -> DataFrame:
    """Each coded column recoded by its rules (only those of ``kind`` when given), no scrub."""
    if kind not in (None, PREFIX, EXACT):
        raise ValueError(f"unknown match kind {kind!r}")
    return df.withColumns(
        {
            c.column_name: first_match(F.col(c.column_name), profile.rules_for(c.column_name, kind))
            for c in _profiled(df, profile)
            if not c.upper_case
        }
    )


def canonicalize(df: DataFrame, column: str, aliases: Sequence[Rule]) -> DataFrame:
    """Upper-case ``column`` (full Unicode mapping) and replace known aliases by their code."""
    return df.withColumn(column, first_match(F.upper(F.col(column)), aliases))


def derive_corrected(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Add the cleaned copy of each column whose target name differs from its raw name.

    The raw column stays as it is; the copy holds the fully cleaned value with nulls kept.
    """
    return df.withColumns(
        {
            c.target_column: cleaned_value(F.col(c.column_name), c, profile.rules_for(c.column_name))
            for c in _profiled(df, profile)
            if c.target_column != c.column_name
        }
    )


def _apart(col: Column) -> Column:
    """``col`` unchanged, passed through a lambda.

    Without one, Spark compiles the lookups of all columns into a single method, which is too large for
    the JVM to optimise and runs several times slower.
    """
    return F.transform(F.array(col), lambda value: value)[0]


def clean(
    df: DataFrame,
    profile: CleaningProfile,
    *,
    dedupe: bool = True,
    sentinel: str = UNKNOWN,
    loss_columns: Sequence[str] = LOSS_COLUMNS,
) -> DataFrame:
    """The whole cleaning pass over raw export rows.

    1. drop rows repeated in every raw column (unless ``dedupe`` is off);
    2. normalise column names to snake case;
    3. clean every profiled column (scrub, case, rules, scrub); a column whose target name differs
       keeps its raw value and gets the cleaned copy appended under the target name;
    4. floor the loss amounts at 0;
    5. fill every remaining null string with ``sentinel``.

    Steps 2-5 are one projection.
    """
    if dedupe:
        df = drop_exact_duplicates(df)
    df = normalize_names(df)
    profiled = {c.column_name: c for c in _profiled(df, profile)}
    cleaned: dict[str, Column] = {}
    appended: list[tuple[str, Column]] = []
    for name, c in profiled.items():
        value = _apart(cleaned_value(F.col(name), c, profile.rules_for(name)))
        if c.target_column == name:
            cleaned[name] = value
        else:
            appended.append((c.target_column, value))
    types = dict(df.dtypes)
    out: list[Column] = []
    for field in df.schema.fields:
        name = field.name
        if name in cleaned:
            expr = cleaned[name]
        elif name in loss_columns:
            expr = floored(F.col(name)).cast(types[name])
        else:
            expr = F.col(name)
        if isinstance(field.dataType, StringType):
            expr = F.coalesce(expr, F.lit(sentinel))
        out.append(expr.alias(name))
    for name, value in appended:
        out.append(F.coalesce(value, F.lit(sentinel)).alias(name))
    return df.select(*out)
