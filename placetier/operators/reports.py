"""Dashboard reports over one run's directory and map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetier.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE
from placetier.session import cut_lineage


def tier_counts_by_category(directory: DataFrame) -> DataFrame:
    """Directory rows per category (exact text, NULL one value) and tier."""
    return directory.groupBy("category", "tier").agg(F.count(F.lit(1)).alias("rows"))


def radius_summary_by_tier(map_rows: DataFrame) -> DataFrame:
    """Per tier: rows within the radius, beyond it, and without coordinates."""
    return map_rows.groupBy("tier").agg(
        F.count(F.when(F.col("within_35_miles"), F.lit(1))).alias("within"),
        F.count(F.when(F.col("distance_mi") > 35, F.lit(1))).alias("beyond"),
        F.count(F.when(F.col("distance_mi").isNull(), F.lit(1))).alias("no_coordinates"),
    )


def distance_bands(map_rows: DataFrame, width_mi: float = 5.0) -> DataFrame:
    """Histogram of map rows by distance band (NULL band for rows without distance)."""
    band = (F.lit(width_mi) * F.floor(F.col("distance_mi") / width_mi)).cast("double")
    return map_rows.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("tier") == "Gold", F.lit(1))).alias("gold_rows"),
    )


def nearest_providers_by_category(map_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` located map rows nearest the centre in each category.

    ``row_number() <= n`` is planned with a partial per-partition top-n before
    the shuffle, so a very large category sends at most n rows per map task.
    """
    w = Window.partitionBy("category").orderBy(
        F.col("distance_mi").asc_nulls_first(),
        F.col("provider_id").asc_nulls_first(),
        F.col("display_name").asc_nulls_first(),
        F.col("lat").asc_nulls_first(),
        F.col("lon").asc_nulls_first(),
    )
    ranked = map_rows.where(F.col("distance_mi").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top_n).select(
        "category", "rank", "provider_id", "display_name", "tier", "distance_mi"
    )


def top_rated_within_radius(map_rows: DataFrame, top_n: int = 5) -> DataFrame:
    """Best-rated Gold providers within the radius, ``top_n`` per category."""
    gold = (
        map_rows.where((F.col("tier") == "Gold") & F.col("within_35_miles"))
        .select("category", "provider_id", "display_name", "rating", "reviews_count")
        .distinct()
    )
    w = Window.partitionBy("category").orderBy(
        F.col("rating").desc_nulls_first(),
        F.col("reviews_count").desc_nulls_first(),
        F.col("provider_id").asc_nulls_first(),
        F.col("display_name").asc_nulls_first(),
    )
    ranked = gold.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top_n).select(
        "category", "rank", "provider_id", "display_name", "rating", "reviews_count"
    )


def geo_grid_density(map_rows: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Located map rows per grid cell: rows, Gold rows and distinct providers."""
    per = 1.0 / cell_deg
    located = map_rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(
        (F.floor(F.col("lat") * per) / per).alias("cell_lat"),
        (F.floor(F.col("lon") * per) / per).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("tier") == "Gold", F.lit(1))).alias("gold_rows"),
        F.countDistinct("provider_id").alias("providers"),
    )


def _median_ranks(n: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """0-based ranks of the two middle values and the interpolation weight."""
    half = (n - 1) / 2.0
    return F.floor(half), F.ceil(half), half - F.floor(half)


def exact_medians(counts: DataFrame, key: str = "category", value: str = "rating") -> DataFrame:
    """Exact median (linear interpolation) of ``value`` per ``key`` from a
    table of (key, value, _cnt) counts of distinct non-NULL values.

    The counts are range-partitioned by key and value. Each partition ranks its own
    rows, and the partitions' totals tell how many come before them, so no
    group is gathered in one task.
    """
    placed = cut_lineage(counts.repartitionByRange(key, value).withColumn("_part", F.spark_partition_id()))
    totals = placed.groupBy("_part", key).agg(F.sum("_cnt").alias("_total"))
    group = Window.partitionBy(key)
    offsets = totals.select(
        F.col("_part").alias("_p"),
        F.col(key).alias("_k"),
        (F.sum("_total").over(group.orderBy("_part")) - F.col("_total")).alias("_offset"),
        F.sum("_total").over(group).alias("_n"),
    )
    joined = placed.join(offsets, (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")))
    through = F.col("_offset") + F.sum("_cnt").over(Window.partitionBy("_part", key).orderBy(value))
    low, high, weight = _median_ranks(F.col("_n"))

    def holds(rank: F.Column) -> F.Column:
        return (F.col("_through") - F.col("_cnt") <= rank) & (rank < F.col("_through"))

    middle = joined.withColumn("_through", through).where(holds(low) | holds(high))
    picked = middle.groupBy(key).agg(
        F.max(F.when(holds(low), F.col(value))).alias("_low"),
        F.max(F.when(holds(high), F.col(value))).alias("_high"),
        F.max(weight).alias("_weight"),
    )
    return picked.select(key, (F.col("_low") + F.col("_weight") * (F.col("_high") - F.col("_low"))).alias("median"))


def category_rating_stats(directory: DataFrame) -> DataFrame:
    """Rows, rated rows, mean and exact median rating per category.

    The directory is reduced once to counts per (category, rating value) and
    stored; every statistic comes from those counts, and the median is found
    by ``exact_medians``, so no category's ratings are gathered in one task
    however large it is.
    """
    counts = cut_lineage(directory.groupBy("category", "rating").agg(F.count(F.lit(1)).alias("_cnt")))
    stats = counts.groupBy("category").agg(
        F.sum("_cnt").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("rating").isNotNull(), F.col("_cnt")).otherwise(0)).cast("bigint").alias("rated"),
        (F.sum(F.col("rating") * F.col("_cnt")) / F.sum(F.when(F.col("rating").isNotNull(), F.col("_cnt")))).alias(
            "mean_rating"
        ),
    )
    medians = exact_medians(counts.where(F.col("rating").isNotNull())).withColumnRenamed("category", "_k")
    return stats.join(medians, F.col("category").eqNullSafe(F.col("_k")), "left").select(
        "category", "rows", "rated", "mean_rating", F.col("median").alias("median_rating")
    )


def approx_rating_quantiles(directory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating deciles per category (mergeable sketches, rank error ~1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_cat = directory.where(F.col("rating").isNotNull()).groupBy("category").agg(
        F.percentile_approx("rating", qs, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("rated"),
    )
    q_arr = F.array(*[F.lit(q) for q in qs])
    return per_cat.select(
        "category", F.posexplode(F.arrays_zip(q_arr.alias("q"), F.col("_values").alias("v"))).alias("_i", "_z"), "rated"
    ).select("category", F.col("_z.q").alias("q"), F.col("_z.v").alias("rating_q"), "rated")


def co_located_providers(geo: DataFrame, max_miles: float = 0.05) -> DataFrame:
    """Pairs of different providers with located rows within ``max_miles`` of each other.

    Exact and without comparing all pairs: points on the unit sphere are put into a
    three-dimensional grid whose cells are as wide as the search distance, and
    each is compared only with points of its own cell and the 26 around it. Poles
    and the antimeridian are places like any other there.
    Repeated rows of a provider at one point are collapsed first.
    """
    # The straight line between two points on the sphere, with a margin for rounding.
    cell = 2 * math.sin(min(max_miles * METERS_PER_MILE / EARTH_RADIUS_M, math.pi) / 2) * 1.01
    lat, lon = F.radians("lat"), F.radians("lon")
    position = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    pts = (
        geo.where(F.col("provider_id").isNotNull())
        .select("provider_id", "lat", "lon")
        .distinct()
        .withColumns({axis: F.floor(value / cell) for axis, value in position.items()})
    )
    probes = pts.select(F.col("provider_id").alias("b_id"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), *position)
    for axis in position:
        probes = probes.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    cand = pts.join(probes, [*position]).where(F.col("provider_id") < F.col("b_id"))
    phi1, phi2 = F.radians("lat"), F.radians("b_lat")
    h = F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(
        F.sin(F.radians(F.col("b_lon") - F.col("lon")) / 2), 2
    )
    dist = F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h))) / F.lit(METERS_PER_MILE)
    return (
        cand.select(F.col("provider_id").alias("provider_a"), F.col("b_id").alias("provider_b"), dist.alias("d"))
        .where(F.col("d") <= max_miles)
        .groupBy("provider_a", "provider_b")
        .agg(F.min("d").alias("min_distance_mi"))
    )
