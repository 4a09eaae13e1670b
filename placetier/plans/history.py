"""Jobs over the landed ratings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetier.operators import history as ops
from placetier.operators.clusters import provider_match_clusters
from placetier.operators.ranking import rank_by_recency, ratings_as_of
from placetier.session import job, new_work_dir
from placetier.sources import files, tables


@job
def run_ratings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rating per provider as it stood after the median landed run."""
    ratings = tables.ratings(spark, tables_dir)
    return ratings_as_of(ratings, tables.middle_run(ratings))


@job
def run_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier of every listed provider at every run, from ratings landed by then."""
    return ops.tier_history(tables.providers(spark, tables_dir), tables.ratings(spark, tables_dir))


@job
def run_tier_changes(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Providers whose tier differs between the median list run and the newest one."""
    providers = tables.providers(spark, tables_dir)
    return ops.tier_changes(
        providers, tables.ratings(spark, tables_dir), tables.middle_run(providers), run_date or tables.newest_run(providers)
    )


@job
def run_stale_ratings(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Providers of the newest list whose latest rating is missing or over 90 days old."""
    providers = tables.providers(spark, tables_dir)
    return ops.stale_ratings(providers, tables.ratings(spark, tables_dir), run_date or tables.newest_run(providers), 90)


@job
def run_unrated_providers(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Providers of the newest list that were never rated."""
    providers = tables.providers(spark, tables_dir)
    return ops.unrated_providers(providers, tables.ratings(spark, tables_dir), run_date or tables.newest_run(providers))


@job
def run_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated ids that appear on no provider list."""
    return ops.orphan_ratings(tables.providers(spark, tables_dir), tables.ratings(spark, tables_dir))


@job
def run_reviews_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-count change between consecutive rating days of each provider."""
    return ops.reviews_growth(tables.ratings(spark, tables_dir))


@job
def run_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last, mean and spread of each provider's daily ratings."""
    return ops.rating_trend(tables.ratings(spark, tables_dir))


@job
def run_ratings_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly providers, daily winners and mean rating."""
    return ops.ratings_monthly(tables.ratings(spark, tables_dir))


@job
def run_dedupe_ratings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the history to distinct lookups, write it, and return the stored table."""
    compacted = ops.dedupe_ratings_history(tables.ratings(spark, tables_dir))
    target = f"{new_work_dir(spark, 'dedupe_ratings_history')}/silver/ratings_compacted"
    return files.write_parquet_replacing(compacted, target)


@job
def run_places_shared_by_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places matched by several different providers."""
    return ops.places_shared_by_providers(tables.ratings(spark, tables_dir))


@job
def run_approx_distinct_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct providers per landed run."""
    return ops.approx_distinct_providers(tables.ratings(spark, tables_dir))


@job
def run_late_landings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-fetched rows and their lag per landing partition."""
    return ops.late_landings_report(tables.ratings(spark, tables_dir))


@job
def run_quarantine_bad_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the history into clean and quarantined rows; return the stored quarantine."""
    clean, quarantine = ops.split_bad_ratings(tables.ratings(spark, tables_dir))
    root = new_work_dir(spark, "quarantine_bad_ratings")
    files.write_parquet_replacing(clean, f"{root}/silver/ratings_clean")
    return files.write_parquet_replacing(quarantine, f"{root}/quarantine/ratings")


@job
def run_provider_match_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of provider ids linked through shared matched places."""
    return provider_match_clusters(tables.ratings(spark, tables_dir))


@job
def run_tier_mix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed providers per run and tier, tiers as of each run's landings."""
    return ops.tier_mix_by_run(tables.providers(spark, tables_dir), tables.ratings(spark, tables_dir))


@job
def run_rank_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed ratings row with its number, from each provider's newest row to its oldest."""
    return rank_by_recency(tables.ratings(spark, tables_dir))
