"""First row per key by an ordering, and the "latest rating" rules built on it.

Top-1 per key is done as ``groupBy(key).agg(min(struct(order..., payload...)))``
rather than a window: the aggregate runs a partial ``min`` in every map task
before the shuffle, so a hot key (for instance a placeholder id holding a
large share of all rows) reaches the reducer as one row per map task instead
of all its rows. Struct comparison is field by field, ascending, NULLs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetier.schemas import RATINGS_LATEST_COLUMNS
from placetier.session import cut_lineage


def newest_first_nulls_last(date_col: Column) -> list[Column]:
    """Two ascending sort keys that order a date newest first with NULLs last."""
    return [date_col.isNull(), -F.unix_date(date_col)]


def pick_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first by ``order``.

    ``order`` columns sort ascending with NULLs first; use
    ``newest_first_nulls_last`` for descending dates. NULL keys form one group.
    Rows tied on all of ``order`` and ``payload`` are identical in the output.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best._p{i}").alias(p) for i, p in enumerate(payload)])


def rating_order() -> list[Column]:
    """Latest-rating order: newest fetched_at (NULL last), then smallest
    rating_source, places_id, rating, reviews_count with NULLs first."""
    return newest_first_nulls_last(F.col("fetched_at")) + [
        F.col("rating_source"),
        F.col("places_id"),
        F.col("rating"),
        F.col("reviews_count"),
    ]


def numbered(df: DataFrame, key: str, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """The rows of ``df`` with their number within ``key``, from 1, in the order of ``order``.

    The rows are dealt to ranges by key and order, so a hot key spreads over as many ranges as
    its rows need. They are numbered within their range; a row's number is then its place there plus the
    key's rows in earlier ranges. Rows without a key form one group; rows tied on all of ``order`` get
    consecutive numbers.
    """
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)]
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), *fields)
    dealt = rows.repartitionByRange("key", *[f"o{i}" for i in range(len(order))])
    # Stored, since a range's bounds are sampled and must not change between the two reads.
    ranged = cut_lineage(dealt.withColumn("range", F.spark_partition_id()))
    own = Window.partitionBy("key", "range").orderBy(*[f"o{i}" for i in range(len(order))])
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy("key", "range")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("key").alias("_key"), F.col("range").alias("_range"), F.sum("n").over(earlier).alias("before"))
        .where("before is not null")
    )
    # Only the first key of a range can have rows in earlier ones: one row for each range at most.
    placed = ranged.withColumn("place", F.row_number().over(own)).join(
        F.broadcast(before), F.col("key").eqNullSafe(F.col("_key")) & (F.col("range") == F.col("_range")), "left"
    )
    number = (F.col("place") + F.coalesce("before", F.lit(0))).cast("bigint")
    return placed.select("row.*", number.alias(name))


def rank_by_recency(ratings: DataFrame) -> DataFrame:
    """All ratings rows with ``rn``: each provider's rows from newest (1) to oldest.

    Ties follow the latest-rating order, then source and run_date; the row with rn 1 is the provider's latest rating.
    """
    return numbered(ratings, "provider_id", [*rating_order(), F.col("source"), F.col("run_date")])


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The newest ratings row of every provider_id over the whole history.

    Rows of any source and run_date compete; the NULL id forms one group. A
    newer row wins even when its rating is NULL, so an older rating is never
    carried forward, and only the day of fetched_at counts.
    """
    return pick_first(
        ratings,
        ["provider_id"],
        rating_order(),
        ["rating", "reviews_count", "rating_source", "fetched_at"],
    ).select(*RATINGS_LATEST_COLUMNS)


def ratings_as_of(ratings: DataFrame, as_of_run: str) -> DataFrame:
    """Latest rating per provider as it stood once run ``as_of_run`` was landed.

    Only landings with run_date <= as_of_run count (ISO dates order as strings),
    even when a later landing carries an older fetched_at.
    """
    return latest_ratings(ratings.where(F.col("run_date") <= F.lit(as_of_run)))


def daily_winners(ratings: DataFrame) -> DataFrame:
    """One row per provider and fetched_at day: the first of that day's rows by
    smallest rating_source, places_id, rating, reviews_count (NULLs first).

    Rows with a NULL provider_id or fetched_at are left out.
    """
    valid = ratings.where(F.col("provider_id").isNotNull() & F.col("fetched_at").isNotNull())
    order = [F.col("rating_source"), F.col("places_id"), F.col("rating"), F.col("reviews_count")]
    return pick_first(valid, ["provider_id", "fetched_at"], order, ["rating", "reviews_count"])


def latest_ratings_by_run(ratings: DataFrame, listed: DataFrame) -> DataFrame:
    """As-of latest rating for many (run_date, provider_id) pairs in one pass.

    ``listed`` holds distinct (run_date, provider_id) pairs. For each pair the
    result carries the latest rating among ratings rows with run_date <= that
    run, without recomputing the history once per run:

    1. pre-aggregate the history to the best row per (provider_id, landing run);
    2. union those with the listed pairs and run a cumulative ``min`` of the
       rating struct over each provider's rows in run order (landings before
       listings on the same date);
    3. keep the listed rows.

    Each provider's window holds at most two rows per run, so its size is
    bounded by the number of runs, not by the volume of ratings.
    """
    order = rating_order()
    payload = ["rating", "reviews_count", "rating_source", "fetched_at"]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    per_landing = (
        ratings.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", "run_date")
        .agg(F.min(F.struct(*fields)).alias("_best"))
        .withColumn("_listed", F.lit(False))
    )
    wanted = listed.select(
        "provider_id",
        "run_date",
        F.lit(None).cast(per_landing.schema["_best"].dataType).alias("_best"),
        F.lit(True).alias("_listed"),
    )
    w = (
        Window.partitionBy("provider_id")
        .orderBy("run_date", "_listed")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_landing.unionByName(wanted).withColumn("_asof", F.min("_best").over(w))
    return running.where("_listed").select(
        "run_date",
        "provider_id",
        *[F.col(f"_asof._p{i}").alias(p) for i, p in enumerate(payload)],
    )
