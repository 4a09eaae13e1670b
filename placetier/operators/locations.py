"""Location checks and per-provider location reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetier.operators.directory import join_one_per_id
from placetier.schemas import LOCATION_COLUMNS


def location_reason() -> F.Column:
    """First failed check of a location row, NULL for a usable row."""
    lat, lon = F.col("lat"), F.col("lon")
    out_of_range = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | F.isnan(lat) | F.isnan(lon)
    return (
        F.when(lat.isNull() & lon.isNull(), F.lit("no_coordinates"))
        .when(lat.isNull() | lon.isNull(), F.lit("one_coordinate"))
        .when(out_of_range, F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("null_island"))
    )


def split_bad_locations(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with their reason)."""
    tagged = locations.select(*LOCATION_COLUMNS, location_reason().alias("reason"))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def location_fanout_report(locations: DataFrame) -> DataFrame:
    """Ids with two or more located rows in a run, and their distinct places."""
    located = locations.where(
        F.col("provider_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return (
        located.groupBy("run_date", "provider_id")
        .agg(F.count(F.lit(1)).alias("located_rows"), F.countDistinct("place_id").alias("distinct_places"))
        .where(F.col("located_rows") >= 2)
    )


def latest_location_per_provider(locations: DataFrame) -> DataFrame:
    """Each id's located rows of its newest run that has any, repeats kept."""
    located = locations.where(
        F.col("provider_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("provider_id", "run_date", "place_id", "lat", "lon")
    newest = located.groupBy("provider_id").agg(F.max("run_date").alias("newest_run"))
    return join_one_per_id(located, newest, "inner").where(F.col("run_date") == F.col("newest_run")).drop("newest_run")
