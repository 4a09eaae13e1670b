"""Jobs over the provider lists of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.operators import providers as ops
from placetier.session import job, new_work_dir
from placetier.sources import files, tables


@job
def run_duplicate_provider_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed more than once within a run and their number of versions."""
    return ops.duplicate_provider_ids(tables.providers(spark, tables_dir))


@job
def run_provider_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last listing and number of runs per provider."""
    return ops.provider_lifecycle(tables.providers(spark, tables_dir))


@job
def run_provider_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers added, removed or changed between the two newest lists."""
    providers = tables.providers(spark, tables_dir)
    after, before = tables.newest_runs(providers, 2)
    return ops.provider_snapshot_changes(providers, before, after)


@job
def run_upsert_current_providers(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Current provider table after merging every run's list in run order.

    The older runs are merged in one step, then the newest run is merged
    twice (a rerun), each result stored as the new current table.
    """
    providers = tables.providers(spark, tables_dir)
    newest = run_date or tables.newest_run(providers)
    target = f"{new_work_dir(spark, 'upsert_current_providers')}/silver/providers_current"
    current = files.write_parquet_replacing(
        ops.merge_provider_list(None, providers.where(F.col("run_date") < newest)), target
    )
    for _ in range(2):
        current = files.write_parquet_replacing(
            ops.merge_provider_list(current, providers.where(F.col("run_date") == newest)), target
        )
    return current


@job
def run_providers_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned provider attributes with valid-from and valid-to runs."""
    return ops.providers_history_scd2(tables.providers(spark, tables_dir))


@job
def run_sample_providers_for_audit(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Reproducible sample of five listed providers per category of the newest run."""
    providers = tables.providers(spark, tables_dir)
    return ops.sample_providers_for_audit(providers, run_date or tables.newest_run(providers))


@job
def run_contact_fill_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List rows lacking phone or website before and after the fill, per run."""
    return ops.contact_fill_coverage(tables.providers(spark, tables_dir), tables.place_contacts(spark, tables_dir))


@job
def run_run_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, rated, located and contact rows per run."""
    return ops.run_coverage_report(
        tables.providers(spark, tables_dir),
        tables.ratings(spark, tables_dir),
        tables.locations(spark, tables_dir),
        tables.place_contacts(spark, tables_dir),
    )


@job
def run_column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank counts of every column of the five input tables."""
    names = ["providers", "ratings", "search_responses", "locations", "place_contacts"]
    return ops.column_quality_report({n: tables.read_table(spark, tables_dir, n) for n in names})
