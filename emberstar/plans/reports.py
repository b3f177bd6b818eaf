"""Dashboard jobs: the dataset behind each chart, optionally for a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberstar.operators import reports
from emberstar.plans.inputs import DEFAULT_RANGE, cleaned_incidents, stored_incidents


def _rows(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    return reports.maybe_in_date_range(cleaned_incidents(spark, sf_dir), start, end)


def incidents_in_date_range(spark: SparkSession, sf_dir: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Cleaned incidents dated between start and end, both inclusive."""
    return reports.in_date_range(cleaned_incidents(spark, sf_dir), start, end)


def location_grid(spark: SparkSession, sf_dir: str, start=None, end=None, cell_size="0.01") -> DataFrame:
    """Incidents per map grid cell."""
    return reports.location_grid(_rows(spark, sf_dir, start, end), cell_size)


def dashboard_kpis(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Civilian injuries, incidents with a fire injury and total incidents."""
    return reports.kpis(_rows(spark, sf_dir, start, end))


def city_share(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Each cleaned city's share of incidents."""
    return reports.share_by(_rows(spark, sf_dir, start, end), "city")


def loss_by_battalion(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Property loss per battalion."""
    return reports.loss_by(_rows(spark, sf_dir, start, end), "battalion")


def monthly_trend(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Incidents per calendar month."""
    return reports.monthly_trend(_rows(spark, sf_dir, start, end))


def top_districts(spark: SparkSession, sf_dir: str, start=None, end=None, k: int = 10) -> DataFrame:
    """The k districts with the most incidents, ranked."""
    return reports.top_groups(_rows(spark, sf_dir, start, end), "neighborhood_district", k)


def trend_by_period_district_situation(spark: SparkSession, sf_dir: str, start=None, end=None, grain: str = "month") -> DataFrame:
    """Incidents by period, district and primary situation."""
    return reports.trend_by(_rows(spark, sf_dir, start, end), grain)


def trend_at_every_level(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Incident trends by period, district and situation with all their subtotals."""
    return reports.trend_levels(reports.maybe_in_date_range(stored_incidents(spark, sf_dir), start, end))


def map_at_every_zoom(spark: SparkSession, sf_dir: str, start=None, end=None, cell_size="0.01", levels: int = 8) -> DataFrame:
    """Incidents per map cell at every zoom level."""
    return reports.location_pyramid(_rows(spark, sf_dir, start, end), cell_size, levels)
