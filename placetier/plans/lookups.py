"""Search-call jobs: building searches, classifying responses, fetched ratings, monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetier.operators import lookups as ops
from placetier.session import job
from placetier.sources import tables


@job
def run_build_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search text for every provider list row of every run."""
    return ops.build_search_query(tables.providers(spark, tables_dir))


@job
def run_build_search_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search request body for every provider list row of every run."""
    return ops.build_search_request(tables.providers(spark, tables_dir))


@job
def run_parse_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and first-hit fields of every logged search call."""
    return ops.parse_search_responses(tables.search_responses(spark, tables_dir))


@job
def run_lookup_rejects(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Calls of the newest searched run that found no match or failed."""
    calls = tables.search_responses(spark, tables_dir)
    return ops.lookup_rejects(calls, run_date or tables.newest_run(calls))


@job
def run_lookup_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and distinct providers per run and outcome."""
    return ops.lookup_status_summary(tables.search_responses(spark, tables_dir))


@job
def run_search_hit_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of every successful call, ranked, for match review."""
    return ops.search_hit_candidates(tables.search_responses(spark, tables_dir))


@job
def run_search_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful calls whose top hit's name does not start the search text."""
    return ops.search_name_mismatch(tables.search_responses(spark, tables_dir))


@job
def run_lookup_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List rows searched more than once in a run and how the first and last call ended."""
    return ops.lookup_retry_report(tables.search_responses(spark, tables_dir))


@job
def run_hourly_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and timeouts per UTC hour and outcome."""
    return ops.hourly_call_volume(tables.search_responses(spark, tables_dir))


@job
def run_repeated_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search texts sent more than once in a run."""
    return ops.repeated_search_queries(tables.providers(spark, tables_dir))
