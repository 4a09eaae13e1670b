"""Directory and map jobs of one run: the Silver and Gold views as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetier.operators import directory as ops
from placetier.operators.ranking import latest_ratings
from placetier.session import job
from placetier.sources import tables


@job
def run_provider_map(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Gold map of the newest run: every listed provider row with its latest
    rating, tier, located rows, distance from the centre and 35-mile flag."""
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    return ops.provider_map(
        providers, tables.ratings(spark, tables_dir), tables.locations(spark, tables_dir), d
    )


@job
def run_tiered_directory(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Every provider row of the newest run with its latest rating and tier."""
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    return ops.tiered_directory(providers, tables.ratings(spark, tables_dir), d)


@job
def run_ratings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ratings row of every provider id over the whole history."""
    return latest_ratings(tables.ratings(spark, tables_dir))


@job
def run_provider_geo(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Distance from the centre for each located row of the newest run."""
    locations = tables.locations(spark, tables_dir)
    d = run_date or tables.newest_run(tables.providers(spark, tables_dir))
    return ops.provider_geo(locations, d)


@job
def run_canonical_providers(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest run's provider list, as the Silver provider view exposes it."""
    providers = tables.providers(spark, tables_dir)
    return ops.canonical_providers(providers, run_date or tables.newest_run(providers))


@job
def run_fill_missing_contacts(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest run's list rows with missing phone and website filled from found contacts."""
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    return ops.fill_missing_contacts(providers, tables.place_contacts(spark, tables_dir), d)
