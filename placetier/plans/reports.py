"""Dashboard jobs over the newest run's directory and map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetier.operators import directory, reports
from placetier.operators.nearest import nearest_gold_provider
from placetier.session import job
from placetier.sources import tables


def _newest_map(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    return directory.provider_map(
        providers, tables.ratings(spark, tables_dir), tables.locations(spark, tables_dir), d
    )


def _newest_directory(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    providers = tables.providers(spark, tables_dir)
    return directory.tiered_directory(providers, tables.ratings(spark, tables_dir), run_date or tables.newest_run(providers))


@job
def run_tier_counts_by_category(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Directory rows per category and tier for the newest run."""
    return reports.tier_counts_by_category(_newest_directory(spark, tables_dir, run_date))


@job
def run_radius_summary_by_tier(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Map rows within 35 miles, beyond, or without coordinates, per tier."""
    return reports.radius_summary_by_tier(_newest_map(spark, tables_dir, run_date))


@job
def run_distance_bands(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Histogram of map rows by 5-mile band from the centre."""
    return reports.distance_bands(_newest_map(spark, tables_dir, run_date))


@job
def run_nearest_providers_by_category(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The ten located map rows nearest the centre per category."""
    return reports.nearest_providers_by_category(_newest_map(spark, tables_dir, run_date))


@job
def run_top_rated_within_radius(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The five best-rated Gold providers within 35 miles per category."""
    return reports.top_rated_within_radius(_newest_map(spark, tables_dir, run_date))


@job
def run_geo_grid_density(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Located map rows per 0.1-degree grid cell."""
    return reports.geo_grid_density(_newest_map(spark, tables_dir, run_date))


@job
def run_co_located_providers(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Pairs of providers located within 0.05 miles of each other in the newest run."""
    providers = tables.providers(spark, tables_dir)
    geo = directory.provider_geo(tables.locations(spark, tables_dir), run_date or tables.newest_run(providers))
    return reports.co_located_providers(geo)


@job
def run_category_rating_stats(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Exact rating statistics per category of the newest directory."""
    return reports.category_rating_stats(_newest_directory(spark, tables_dir, run_date))


@job
def run_approx_rating_quantiles(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Approximate rating deciles per category of the newest directory."""
    return reports.approx_rating_quantiles(_newest_directory(spark, tables_dir, run_date))


@job
def run_nearest_gold_provider(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """For every located listing of the newest run below Gold, the nearest Gold provider of its category."""
    return nearest_gold_provider(_newest_map(spark, tables_dir, run_date))
