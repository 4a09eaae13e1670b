"""The nearest provider of a kind, found in cells that grow until they hold one."""

from __future__ import annotations

from math import asin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetier.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE, haversine_miles
from placetier.functions.text import strip_white_space
from placetier.operators.business import has_own_id
from placetier.session import cut_lineage

#: Side of the first cells in Earth radii (about two miles), and how much larger each next ones are.
FIRST_SIDE, GROWTH = 0.0005, 4


def _cell(lat: Column, lon: Column, side: float) -> list[Column]:
    """The cube that holds a point of the unit sphere; cubes know neither poles nor a date line."""
    phi, theta = F.radians(lat), F.radians(lon)
    return [F.floor(c / side) for c in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))]


def nearest_points(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For each (kind, lat, lon) of ``points`` the nearest of ``targets`` (kind, target_id, lat, lon) of the same kind.

    Returns kind, lat, lon, target_id (ties: the smallest) and distance_mi; points without a target of their kind have no row. All
    targets within a cell's side lie in the cell of a point or next to it, so one found that near is the nearest. Only points without one go on to larger cells.
    """
    left = cut_lineage(points.join(targets.select("kind").distinct(), "kind", "left_semi").distinct())
    targets, found, side = cut_lineage(targets.distinct()), [], FIRST_SIDE
    names = ["x", "y", "z"]
    while left.limit(1).count():
        own = [c.alias(n) for c, n in zip(_cell(F.col("lat"), F.col("lon"), side), names)]
        dealt = targets.select("kind", "target_id", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *own)
        near = left.select("kind", "lat", "lon", *own)
        for name in names:
            near = near.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
        distance = haversine_miles(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        best = near.join(dealt, ["kind", *names]).groupBy("kind", "lat", "lon").agg(F.min(F.struct(distance.alias("distance_mi"), "target_id")).alias("best"))
        # The arc over a straight line of the cell's side; the last cells hold the whole sphere.
        sure = 2 * EARTH_RADIUS_M * asin(side / 2) / METERS_PER_MILE * (1 - 1e-9) if side < 2 else float("inf")
        settled = cut_lineage(best.where(F.col("best.distance_mi") <= sure).select("kind", "lat", "lon", "best.target_id", "best.distance_mi"))
        found.append(settled)
        left = cut_lineage(left.join(settled, ["kind", "lat", "lon"], "left_anti"))
        side *= GROWTH
    result = points.sparkSession.createDataFrame([], "kind string, lat double, lon double, target_id string, distance_mi double")
    for settled in found:
        result = result.unionByName(settled)
    return result


def nearest_gold_provider(provider_map: DataFrame) -> DataFrame:
    """For every located map row below Gold the nearest Gold provider of its category, NULL if there is none.

    Case and surrounding white space of a category do not matter; a missing one matches nothing.
    """
    located = cut_lineage(provider_map.where(F.col("lat").isNotNull()).withColumn("kind", F.lower(strip_white_space(F.col("category")))))
    gold = located.where((F.col("tier") == "Gold") & has_own_id()).select("kind", F.col("provider_id").alias("target_id"), "lat", "lon")
    others = located.where(F.col("tier") != "Gold").drop("distance_mi")
    nearest = nearest_points(others.where(F.col("kind").isNotNull()).select("kind", "lat", "lon"), gold.where(F.col("kind").isNotNull()))
    return others.join(nearest, ["kind", "lat", "lon"], "left").select(
        "provider_id", "display_name", "category", "tier", "lat", "lon",
        F.col("target_id").alias("gold_provider_id"), F.col("distance_mi").alias("gold_distance_mi"),
    )
