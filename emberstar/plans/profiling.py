"""Exploration jobs over the raw exports: summaries, value counts and cardinalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.operators import profiling
from emberstar.plans import warehouse
from emberstar.plans.inputs import cleaning_profile, raw_exports


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each integer and text column."""
    return profiling.profile(raw_exports(spark, sf_dir))


def value_counts(spark: SparkSession, sf_dir: str, column: str = "first_unit_on_scene") -> DataFrame:
    """Rows per raw value of one column, null included, in value order."""
    return profiling.value_counts(raw_exports(spark, sf_dir), column)


def distinct_values(spark: SparkSession, sf_dir: str, columns=("battalion", "neighborhood_district")) -> DataFrame:
    """Distinct raw values of the battalion and district columns, null included."""
    return profiling.distinct_values(raw_exports(spark, sf_dir), list(columns), ordered=True)


def coded_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-null rows and estimated distinct raw values of each coded column."""
    profile = cleaning_profile(spark, sf_dir, with_rules=False)
    columns = [c.column_name for c in profile.coded_columns]
    return profiling.approx_cardinality(raw_exports(spark, sf_dir), columns)


def profile_by_month(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The profile of each raw column for every month of exports and, with a null month, for all of them.

    Only the stored monthly summaries are read for the longer period.
    """
    store = warehouse.open_store(spark, "profile_by_month", root)
    store.write("monthly_profile", profiling.summaries(raw_exports(spark, sf_dir), F.trunc("export_date", "month")))
    months = store.read("monthly_profile").withColumnRenamed("period", "month")
    whole = months.withColumn("month", F.lit(None).cast("date"))
    return profiling.merged_profile(months.unionByName(whole), "month")
