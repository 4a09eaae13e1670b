"""Reports over the landed ratings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetier.functions.tiers import tier
from placetier.operators.ranking import daily_winners, latest_ratings, latest_ratings_by_run

RATINGS_COLUMNS = [
    "provider_id",
    "rating",
    "reviews_count",
    "rating_source",
    "places_id",
    "fetched_at",
    "source",
    "run_date",
]


def listed_ids(providers: DataFrame, run_date: str | None = None) -> DataFrame:
    """Distinct non-NULL (run_date, provider_id) pairs of the lists (of one run if given)."""
    rows = providers.where(F.col("provider_id").isNotNull())
    if run_date is not None:
        rows = rows.where(F.col("run_date") == F.lit(run_date))
    return rows.select("run_date", "provider_id").distinct()


def tier_history(providers: DataFrame, ratings: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Tier of every listed provider at every run, from ratings landed by that run.

    ``runs`` restricts the result to some runs; the history is still read once.
    """
    listed = providers.where(F.col("provider_id").isNotNull())
    if runs is not None:
        listed = listed.where(F.col("run_date").isin(runs))
    pairs = listed.select("run_date", "provider_id").distinct()
    as_of = latest_ratings_by_run(ratings, pairs)
    return as_of.select(
        "run_date",
        "provider_id",
        "rating",
        "reviews_count",
        tier(F.col("rating"), F.col("reviews_count")).alias("tier"),
    )


def tier_changes(providers: DataFrame, ratings: DataFrame, before_run: str, after_run: str) -> DataFrame:
    """Providers on both lists whose tier differs between two runs.

    One pass: the as-of history of the two runs is pivoted per provider with
    conditional aggregates.
    """
    history = tier_history(providers, ratings, [before_run, after_run])
    is_before, is_after = F.col("run_date") == before_run, F.col("run_date") == after_run
    per_id = history.groupBy("provider_id").agg(
        F.max(F.when(is_before, F.col("tier"))).alias("tier_before"),
        F.max(F.when(is_after, F.col("tier"))).alias("tier_after"),
        F.max(F.when(is_before, F.col("rating"))).alias("rating_before"),
        F.max(F.when(is_after, F.col("rating"))).alias("rating_after"),
    )
    return per_id.where(
        F.col("tier_before").isNotNull() & F.col("tier_after").isNotNull()
        & (F.col("tier_before") != F.col("tier_after"))
    ).select("provider_id", "tier_before", "tier_after", "rating_before", "rating_after")


def stale_ratings(providers: DataFrame, ratings: DataFrame, run_date: str, max_age_days: int = 90) -> DataFrame:
    """Listed providers of a run whose latest rating is missing, undated or older than the limit."""
    ids = listed_ids(providers, run_date).select("provider_id")
    latest = latest_ratings(ratings).select("provider_id", F.col("fetched_at").alias("last_fetched_at"))
    days = F.datediff(F.to_date(F.lit(run_date)), F.col("last_fetched_at"))
    return (
        ids.join(latest, "provider_id", "left")
        .where(F.col("last_fetched_at").isNull() | (days > max_age_days))
        .select("provider_id", "last_fetched_at", days.cast("int").alias("days_since"))
    )


def unrated_providers(providers: DataFrame, ratings: DataFrame, run_date: str) -> DataFrame:
    """Listed providers of a run with no ratings row at all, and their list rows."""
    rows = (
        providers.where((F.col("run_date") == F.lit(run_date)) & F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rated = ratings.where(F.col("provider_id").isNotNull()).select("provider_id").distinct()
    return rows.join(rated, "provider_id", "left_anti")


def orphan_ratings(providers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated ids that no provider list of any run contains."""
    per_id = (
        ratings.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("last_fetched_at"))
    )
    listed = providers.where(F.col("provider_id").isNotNull()).select("provider_id").distinct()
    return per_id.join(listed, "provider_id", "left_anti")


def reviews_growth(ratings: DataFrame) -> DataFrame:
    """Review-count change between a provider's consecutive rating days.

    The window holds one row per provider and day, so its size is bounded by
    the number of days, whatever the number of rows per day.
    """
    winners = daily_winners(ratings)
    w = Window.partitionBy("provider_id").orderBy("fetched_at")
    prev_day = F.lag("fetched_at").over(w)
    prev_count = F.lag("reviews_count").over(w)
    return winners.select(
        "provider_id",
        "fetched_at",
        "reviews_count",
        prev_day.alias("prev_fetched_at"),
        (F.col("reviews_count") - prev_count).alias("reviews_delta"),
    )


def rating_trend(ratings: DataFrame) -> DataFrame:
    """Per provider: days rated, first and last daily rating, mean and sample deviation."""
    winners = daily_winners(ratings)
    return winners.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min(F.struct("fetched_at", "rating"))["rating"].alias("first_rating"),
        F.max(F.struct("fetched_at", "rating"))["rating"].alias("last_rating"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )


def ratings_monthly(ratings: DataFrame) -> DataFrame:
    """Per calendar month of fetched_at: providers, daily winners, rated winners, mean rating."""
    winners = daily_winners(ratings).withColumn("month", F.trunc("fetched_at", "month"))
    return winners.groupBy("month").agg(
        F.countDistinct("provider_id").alias("providers"),
        F.count(F.lit(1)).alias("winners"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
    )


def dedupe_ratings_history(ratings: DataFrame) -> DataFrame:
    """Distinct lookups (NULL equal to NULL) with their first landing run and copy count."""
    keys = ["provider_id", "rating", "reviews_count", "rating_source", "places_id", "fetched_at"]
    return ratings.groupBy(*keys).agg(
        F.min("run_date").alias("first_run_date"), F.count(F.lit(1)).alias("copies")
    )


def places_shared_by_providers(ratings: DataFrame) -> DataFrame:
    """Matched places linked to two or more distinct provider ids."""
    links = ratings.where(F.col("provider_id").isNotNull() & F.col("places_id").isNotNull())
    per_pair = links.groupBy("places_id", "provider_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        per_pair.groupBy("places_id")
        .agg(
            F.count(F.lit(1)).alias("providers"),
            F.sum("rows").alias("rows"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("providers") >= 2)
    )


def approx_distinct_providers(ratings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct provider ids per landed run."""
    return ratings.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("provider_id", rsd=relative_sd).alias("providers"),
    )


def late_landings_report(ratings: DataFrame) -> DataFrame:
    """Per landing partition: rows fetched before the landing date and how late."""
    lag = F.datediff(F.to_date("run_date"), F.col("fetched_at"))
    late = F.col("fetched_at") < F.to_date("run_date")
    return ratings.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("fetched_at").isNull(), F.lit(1))).alias("null_fetched"),
    )


def rating_reason() -> F.Column:
    """First broken rule of a ratings row, NULL for a valid row."""
    rating = F.col("rating")
    bad_rating = rating.isNotNull() & (F.isnan(rating) | (rating < 1.0) | (rating > 5.0))
    return (
        F.when(F.col("provider_id").isNull(), F.lit("no_provider"))
        .when(bad_rating, F.lit("bad_rating"))
        .when(F.col("reviews_count") < 0, F.lit("bad_count"))
        .when(F.col("fetched_at").isNull(), F.lit("no_date"))
        .when(F.col("fetched_at") > F.to_date("run_date"), F.lit("future_fetch"))
    )


def split_bad_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason)."""
    tagged = ratings.select(*RATINGS_COLUMNS, rating_reason().alias("reason"))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean, tagged.where(F.col("reason").isNotNull())


def tier_mix_by_run(providers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listed providers per run and tier, with tiers as they stood at that run.

    A dashboard trend of the directory's quality mix; built on ``tier_history``
    so every run sees only ratings landed by then.
    """
    return (
        tier_history(providers, ratings)
        .groupBy("run_date", "tier")
        .agg(F.count(F.lit(1)).alias("providers"), F.count("rating").alias("rated"))
    )
