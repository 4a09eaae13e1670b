"""Jobs over the details-service locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetier.operators import locations as ops
from placetier.session import job, new_work_dir
from placetier.sources import files, tables


@job
def run_quarantine_bad_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split locations into usable rows and a quarantine; return the stored quarantine."""
    clean, quarantine = ops.split_bad_locations(tables.locations(spark, tables_dir))
    root = new_work_dir(spark, "quarantine_bad_locations")
    files.write_parquet_replacing(clean, f"{root}/silver/locations_clean")
    return files.write_parquet_replacing(quarantine, f"{root}/quarantine/locations")


@job
def run_location_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers with several located rows in a run."""
    return ops.location_fanout_report(tables.locations(spark, tables_dir))


@job
def run_latest_location_per_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's located rows of its newest located run."""
    return ops.latest_location_per_provider(tables.locations(spark, tables_dir))
