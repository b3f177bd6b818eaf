"""Readers for the warehouse's input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a base folder.  Reading is lazy;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_EXPORTS = "incident_exports"
EXPORT_LINES = "export_lines"
CODE_RULES = "code_rules"
COLUMN_PROFILES = "column_profiles"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def incident_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed export rows: one row per record line of a daily export."""
    return read_table(spark, base_dir, INCIDENT_EXPORTS)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV lines of export files that have arrived but are not yet landed."""
    return read_table(spark, base_dir, EXPORT_LINES)


def code_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered cleaning rules per raw column."""
    return read_table(spark, base_dir, CODE_RULES)


def column_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each coded column is cleaned: scrub steps, case, target name, dimension flag."""
    return read_table(spark, base_dir, COLUMN_PROFILES)
