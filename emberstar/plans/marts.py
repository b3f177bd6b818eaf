"""Mart jobs over the cleaned fact: counts and losses per date, battalion and district.

Each mart is stored in ``root``, where it replaces the previous one, or in a fresh store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberstar.operators import marts
from emberstar.plans import warehouse
from emberstar.plans.inputs import cleaned_incidents


def _published(spark: SparkSession, name: str, mart: DataFrame, root: str | None) -> DataFrame:
    store = warehouse.open_store(spark, name, root)
    store.write(name, mart)
    return store.read(name)


def mart_by_date(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Incident counts and losses per incident date."""
    return _published(spark, "mart_by_date", marts.by_date(cleaned_incidents(spark, sf_dir)), root)


def mart_by_battalion(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Incident counts and losses per battalion."""
    return _published(spark, "mart_by_battalion", marts.by_battalion(cleaned_incidents(spark, sf_dir)), root)


def mart_by_neighborhood(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Incident counts and losses per neighborhood district."""
    return _published(spark, "mart_by_neighborhood", marts.by_neighborhood(cleaned_incidents(spark, sf_dir)), root)


def mart_by_day_and_battalion(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Incident count and property loss per incident date and battalion."""
    return _published(spark, "mart_by_day_and_battalion", marts.by_day_and_battalion(cleaned_incidents(spark, sf_dir)), root)


def mart_by_neighborhood_collated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The district mart with districts grouped ignoring case, accents and trailing spaces."""
    return marts.by_neighborhood_collated(cleaned_incidents(spark, sf_dir))


def approx_unique_incidents_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and an estimate of distinct incident ids per incident date."""
    return marts.approx_distinct_by(
        cleaned_incidents(spark, sf_dir), [marts.DATE], marts.ID, "approx_unique_incidents"
    )


def unique_incidents_in_windows(
    spark: SparkSession, sf_dir: str, windows: Sequence[int] = (7, 30, 365), root: str | None = None
) -> DataFrame:
    """Estimated distinct incidents over the last days up to every date, from one stored summary per date."""
    days = _published(spark, "daily_ids", marts.daily_ids(cleaned_incidents(spark, sf_dir)), root)
    return marts.distinct_in_windows(days, windows)
