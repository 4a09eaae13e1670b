"""Reports and merges over the provider lists of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetier.functions.text import is_blank
from placetier.operators.directory import join_one_per_id

ATTRIBUTES = ["display_name", "category", "website", "phone", "city"]


def duplicate_provider_ids(providers: DataFrame) -> DataFrame:
    """Ids listed two or more times in a run, with the number of distinct versions.

    Two-level aggregation (per version, then per id): NULL attributes compare
    equal, and a hot id is combined map-side at both levels.
    """
    versions = (
        providers.where(F.col("provider_id").isNotNull())
        .groupBy("run_date", "provider_id", *ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy("run_date", "provider_id")
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") >= 2)
    )


def provider_lifecycle(providers: DataFrame) -> DataFrame:
    """First and last listing run, number of runs and of list rows per id."""
    per_run = (
        providers.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", "run_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return per_run.groupBy("provider_id").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("_rows").alias("rows"),
    )


def provider_snapshot_changes(providers: DataFrame, before_run: str, after_run: str) -> DataFrame:
    """Ids added, removed, or with a different set of versions between two lists."""
    versions = (
        providers.where(F.col("provider_id").isNotNull() & F.col("run_date").isin(before_run, after_run))
        .groupBy("provider_id", *ATTRIBUTES)
        .agg(
            F.max(F.col("run_date") == before_run).alias("_in_before"),
            F.max(F.col("run_date") == after_run).alias("_in_after"),
        )
    )
    per_id = versions.groupBy("provider_id").agg(
        F.max("_in_before").alias("_b"),
        F.max("_in_after").alias("_a"),
        F.max(F.col("_in_before") != F.col("_in_after")).alias("_diff"),
    )
    change = (
        F.when(~F.col("_b"), F.lit("added"))
        .when(~F.col("_a"), F.lit("removed"))
        .when(F.col("_diff"), F.lit("changed"))
    )
    return per_id.select("provider_id", change.alias("change")).where(F.col("change").isNotNull())


def merge_provider_list(current: DataFrame | None, run_list: DataFrame) -> DataFrame:
    """Merge one or more runs' lists into the current provider table.

    For each id the rows of its newest run win (distinct versions, with
    ``last_seen_run``); ids not in the batch keep their rows. Where the table has
    rows of the same run already, the batch replaces them, so a corrected list can be
    merged again. The newest run per id is found by an
    aggregation and joined back, so no id's rows are ever gathered in one
    window.
    """
    batch = (
        run_list.where(F.col("provider_id").isNotNull())
        .select("provider_id", *ATTRIBUTES, F.col("run_date").alias("last_seen_run"))
        .distinct()
    )
    rows = batch.withColumn("_merged", F.lit(True))
    if current is not None:
        rows = rows.unionByName(current.withColumn("_merged", F.lit(False)))
    newest = rows.groupBy("provider_id").agg(F.max(F.struct("last_seen_run", "_merged")).alias("_newest"))
    current_rows = F.struct("last_seen_run", "_merged") == F.col("_newest")
    return join_one_per_id(rows, newest, "inner").where(current_rows).select("provider_id", *ATTRIBUTES, "last_seen_run")


def providers_history_scd2(providers: DataFrame) -> DataFrame:
    """Versioned attribute history (type 2): one row per id, version and period.

    A version is a distinct attribute tuple of an id. Its period runs over
    consecutive listings of the id (the id's own runs, so a skipped run does
    not break it); ``valid_to`` is the id's first listing run without that
    version, NULL while the version is current.
    """
    listings = providers.where(F.col("provider_id").isNotNull()).select("provider_id", "run_date").distinct()
    seq = listings.withColumn(
        "_k", F.row_number().over(Window.partitionBy("provider_id").orderBy("run_date"))
    )
    nxt = seq.select("provider_id", F.col("_k").alias("_kn"), F.col("run_date").alias("valid_to"))
    versions = (
        providers.where(F.col("provider_id").isNotNull())
        .select("provider_id", "run_date", *ATTRIBUTES)
        .distinct()
        .join(seq, ["provider_id", "run_date"])
    )
    island = F.col("_k") - F.row_number().over(
        Window.partitionBy("provider_id", *ATTRIBUTES).orderBy("_k")
    )
    periods = (
        versions.withColumn("_island", island)
        .groupBy("provider_id", *ATTRIBUTES, "_island")
        .agg(F.min("run_date").alias("valid_from"), F.max("_k").alias("_last_k"))
    )
    return (
        periods.join(nxt, (periods["provider_id"] == nxt["provider_id"]) & (nxt["_kn"] == periods["_last_k"] + 1), "left")
        .select(
            periods["provider_id"],
            *ATTRIBUTES,
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def sample_providers_for_audit(providers: DataFrame, run_date: str, per_category: int = 5, seed: int = 17) -> DataFrame:
    """A reproducible sample of listed providers of a run, ``per_category`` per category.

    Each distinct (category, provider_id) gets a pseudo-random key, the MD5 of
    ``"<id>:<seed>"`` in hex, so the same inputs give the same sample however
    the data is partitioned, and any engine with MD5 can reproduce it. The per-category top-n is planned with a partial
    top-n per map task, so a very large category costs little.
    """
    listed = (
        providers.where((F.col("run_date") == F.lit(run_date)) & F.col("provider_id").isNotNull())
        .groupBy("category", "provider_id")
        .agg(F.min("display_name").alias("display_name"))
        .withColumn("_key", F.md5(F.concat(F.col("provider_id"), F.lit(f":{seed}"))))
    )
    w = Window.partitionBy("category").orderBy("_key", "provider_id")
    return (
        listed.withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= per_category)
        .select("category", "sample_rank", "provider_id", "display_name")
    )


def contact_fill_coverage(providers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per run: list rows missing phone or website before and after the fill (one pass)."""
    found = (
        contacts.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", "run_date")
        .agg(F.min("website").alias("_found_website"), F.min("phone").alias("_found_phone"))
    )
    joined = join_one_per_id(providers, found, keys=("provider_id", "run_date"))

    def missing(c):
        return c.isNull() | (c == "")

    def after(own: str, found_col: str):
        return F.when(missing(F.col(own)), F.coalesce(F.col(found_col), F.col(own))).otherwise(F.col(own))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return joined.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(missing(F.col("phone"))).alias("missing_phone_before"),
        count_if(missing(F.col("website"))).alias("missing_website_before"),
        count_if(missing(after("phone", "_found_phone"))).alias("missing_phone_after"),
        count_if(missing(after("website", "_found_website"))).alias("missing_website_after"),
    )


def run_coverage_report(
    providers: DataFrame, ratings: DataFrame, locations: DataFrame, contacts: DataFrame, landing_source: str = "google_places"
) -> DataFrame:
    """Per list run: list rows, distinct ids, landed ratings, located rows and contact rows."""
    lists = providers.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("list_rows"), F.countDistinct("provider_id").alias("providers")
    )
    rated = (
        ratings.where(F.col("source") == landing_source).groupBy("run_date").agg(F.count(F.lit(1)).alias("rated_rows"))
    )
    located = (
        locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("located_rows"))
    )
    found = contacts.groupBy("run_date").agg(F.count(F.lit(1)).alias("contact_rows"))
    out = lists.join(rated, "run_date", "left").join(located, "run_date", "left").join(found, "run_date", "left")
    return out.select(
        "run_date", "list_rows", "providers",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rated_rows", "located_rows", "contact_rows"]],
    )


def column_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and blank strings of every column of one table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), F.lit(1))).alias(f"n_{f.name}"))
        if f.dataType.typeName() == "string":
            aggs.append(F.count(F.when(is_blank(F.col(f.name)), F.lit(1))).alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                           F.col(f"e_{f.name}").alias("empties")) for f in df.schema.fields])
    ).alias("_c")
    return wide.select(F.lit(table_name).alias("table_name"), "_rows", stacked).select(
        "table_name", "_c.column_name", F.col("_rows").alias("rows"), "_c.nulls", "_c.empties"
    )


def column_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_quality`` of several tables, stacked."""
    parts = [column_quality(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
