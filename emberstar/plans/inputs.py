"""Inputs shared by the jobs: the landed exports, the cleaning profile and the cleaned fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberstar.operators.cleaning import clean, drop_rare_duplicates
from emberstar.operators.profile import CleaningProfile, load_profile
from emberstar.session import fresh_dir
from emberstar.sources import tables
from emberstar.sources.store import TableStore

DEFAULT_RUN_DATE = "2025-04-29"
DEFAULT_FILE_DATE = "2025-05-13"
DEFAULT_RANGE = ("2025-01-01", "2025-03-31")


def raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.incident_exports(spark, base_dir)


def cleaning_profile(spark: SparkSession, base_dir: str, with_rules: bool = True) -> CleaningProfile:
    rules = tables.code_rules(spark, base_dir) if with_rules else None
    return load_profile(tables.column_profiles(spark, base_dir), rules)


def cleaned_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed export row, deduplicated and cleaned into the fact's shape."""
    return clean(raw_exports(spark, base_dir), cleaning_profile(spark, base_dir))


def stored_incidents(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of :func:`cleaned_incidents`, cleaned once and stored, for jobs that read them several times
    or shuffle them whole.  Jobs that need only some ``columns`` get every row with these alone."""
    store = TableStore(spark, fresh_dir(spark, "cleaned"))
    rows = clean(drop_rare_duplicates(raw_exports(spark, base_dir)), cleaning_profile(spark, base_dir), dedupe=False)
    store.write("incidents", rows if columns is None else rows.select(*columns))
    return store.read("incidents")
