"""Cleaning jobs: each runs one cleaning step, or the whole pass, over the landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.functions.rules import EXACT, PREFIX
from emberstar.functions.text import code_of, description_of
from emberstar.operators import cleaning
from emberstar.operators.lint import recoded_values, shadowed_rules, suggested_labels, unmatched_values
from emberstar.plans import warehouse
from emberstar.plans.inputs import cleaned_incidents, cleaning_profile, raw_exports
from emberstar.sources import tables

KEYS = ("id", "export_date")


def _coded_output(df: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    profile = cleaning_profile(spark, base_dir, with_rules=False)
    return df.select(*KEYS, *[c.column_name for c in profile.coded_columns])


def clean_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact: landed exports deduplicated and cleaned by the profile and code rules."""
    return cleaned_incidents(spark, sf_dir)


def normalize_column_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw exports with snake-case column names (a collision fails the job)."""
    return cleaning.normalize_names(raw_exports(spark, sf_dir))


def drop_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One copy of each raw export row, compared in every column."""
    return cleaning.drop_exact_duplicates(raw_exports(spark, sf_dir))


def scrub_coded_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each coded column after its scrub steps only."""
    profile = cleaning_profile(spark, sf_dir, with_rules=False)
    return _coded_output(cleaning.scrub_columns(raw_exports(spark, sf_dir), profile), spark, sf_dir)


def _recode(spark: SparkSession, sf_dir: str, kind: str | None) -> DataFrame:
    profile = cleaning_profile(spark, sf_dir)
    return _coded_output(cleaning.recode_columns(raw_exports(spark, sf_dir), profile, kind), spark, sf_dir)


def recode_prefix_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each coded column recoded by its prefix rules only, first match wins."""
    return _recode(spark, sf_dir, PREFIX)


def recode_exact_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each coded column recoded by its exact rules only."""
    return _recode(spark, sf_dir, EXACT)


def recode_mixed_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each coded column recoded by its full ordered rule list."""
    return _recode(spark, sf_dir, None)


def canonicalize_city(spark: SparkSession, sf_dir: str, column: str = "city") -> DataFrame:
    """City names upper-cased and mapped to short codes by the city alias rules."""
    profile = cleaning_profile(spark, sf_dir)
    out = cleaning.canonicalize(raw_exports(spark, sf_dir), column, profile.rules_for(column, EXACT))
    return out.select("id", "export_date", column)


def derive_corrected_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned copies of the misspelled columns under corrected names, beside the raw ones."""
    profile = cleaning_profile(spark, sf_dir)
    renamed = [c for c in profile.columns if c.target_column != c.column_name]
    out = cleaning.derive_corrected(raw_exports(spark, sf_dir), profile)
    return out.select(*KEYS, *[c.column_name for c in renamed], *[c.target_column for c in renamed])


def floor_loss_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both loss amounts with nulls and negatives turned into 0."""
    out = cleaning.floor_amounts(raw_exports(spark, sf_dir))
    return out.select(*KEYS, *cleaning.LOSS_COLUMNS)


def fill_unknown_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw exports with every null string replaced by the unknown member."""
    return cleaning.fill_unknown(raw_exports(spark, sf_dir))


def split_code_label(spark: SparkSession, sf_dir: str, column: str = "primary_situation") -> DataFrame:
    """A raw coded column split into its code and its description."""
    value = F.col(column)
    return raw_exports(spark, sf_dir).select(
        *KEYS, value.alias("value"), code_of(value).alias("code"), description_of(value).alias("description")
    )


def lint_cleaning_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rules that can never fire, each with the earliest rule that always wins over it."""
    return shadowed_rules(tables.code_rules(spark, sf_dir))


def unmatched_coded_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scrubbed raw values that no rule of their column recognizes, with their row counts."""
    profile = cleaning_profile(spark, sf_dir)
    return unmatched_values(raw_exports(spark, sf_dir), profile)


def audit_recoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What cleaning made of every raw coded value, by which rule, and in how many rows."""
    return recoded_values(raw_exports(spark, sf_dir), cleaning_profile(spark, sf_dir))


def suggest_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A proposed label for every coded value that no rule recognizes."""
    store = warehouse.open_store(spark, "suggest_labels")
    store.write("unmatched", unmatched_coded_values(spark, sf_dir))
    return suggested_labels(store.read("unmatched"), tables.code_rules(spark, sf_dir))
