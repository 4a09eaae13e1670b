"""Silver and Gold directory steps: provider list, tiers, distances, the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetier.functions.geo import (
    CENTER_LAT,
    CENTER_LON,
    EARTH_RADIUS_M,
    RADIUS_MILES,
    coordinates_invalid,
    haversine_miles,
    within_radius,
)
from placetier.functions.tiers import tier
from placetier.operators.ranking import latest_ratings, latest_ratings_by_run
from placetier.schemas import LOCATION_COLUMNS, PROVIDER_COLUMNS, PROVIDER_MAP_COLUMNS


def canonical_providers(providers: DataFrame, run_date: str) -> DataFrame:
    """The provider list of one run as Silver exposes it: five columns,
    no deduplication, repeated rows and NULL ids kept."""
    return providers.where(F.col("run_date") == F.lit(run_date)).select(*PROVIDER_COLUMNS)


def with_tier(directory: DataFrame) -> DataFrame:
    return directory.withColumn("tier", tier(F.col("rating"), F.col("reviews_count")))


def join_one_per_id(listed: DataFrame, found: DataFrame, how: str = "left", keys: tuple[str, ...] = ("provider_id",)) -> DataFrame:
    """Join of list rows to a table aggregated to one row per provider_id (or other ``keys``), by default a left join.

    An aggregated table is already spread by id, and Spark cannot split a hot id's rows in a join
    that reuses this. With a hash of the id as second key, both sides are shuffled for the join and it can.
    """
    theirs = [f"_found_{k}" for k in keys]
    other = found.withColumnsRenamed(dict(zip(keys, theirs)))
    same = F.xxhash64(*keys) == F.xxhash64(*theirs)
    for mine, other_key in zip(keys, theirs):
        same &= F.col(mine) == F.col(other_key)
    return listed.join(other, same, how).drop(*theirs)


def tiered_directory(providers: DataFrame, ratings: DataFrame, run_date: str) -> DataFrame:
    """Every provider row of a run with its latest rating (all runs count) and tier.

    A left join keeps unrated providers; ratings of unlisted ids drop out; a
    NULL id matches nothing. The latest-rating side is unique per key, so the
    join never multiplies provider rows.
    """
    latest = latest_ratings(ratings).select("provider_id", "rating", "reviews_count")
    listed = canonical_providers(providers, run_date)
    joined = join_one_per_id(listed, latest)
    return with_tier(joined.select(*PROVIDER_COLUMNS, "rating", "reviews_count"))


def conform_locations(locations: DataFrame) -> DataFrame:
    """Typed location rows: lat and lon as double, the rest as text."""
    casts = {"lat": "double", "lon": "double"}
    return locations.select(*[F.col(c).cast(casts.get(c, "string")).alias(c) for c in LOCATION_COLUMNS])


def located_rows(locations: DataFrame) -> DataFrame:
    """Rows with both coordinates; a row with a single coordinate is dropped."""
    return locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def fail_on_invalid_coordinates(located: DataFrame, what: str = "located row") -> DataFrame:
    """Make the job fail if any row has a latitude or longitude out of range.

    The check is a filter rather than a projection, so it runs even when a
    later step prunes the coordinate columns.
    """
    message = F.concat(
        F.lit(f"invalid coordinate in {what}: provider_id="),
        F.coalesce(F.col("provider_id"), F.lit("NULL")),
        F.lit(" lat="),
        F.col("lat").cast("string"),
        F.lit(" lon="),
        F.col("lon").cast("string"),
    )
    check = F.when(coordinates_invalid(F.col("lat"), F.col("lon")), F.raise_error(message))
    return located.where(F.coalesce(check.cast("boolean"), F.lit(True)))


def provider_geo(
    locations: DataFrame,
    run_date: str,
    center_lat: float = CENTER_LAT,
    center_lon: float = CENTER_LON,
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Distance in miles from the centre for every located row of a run.

    Repeats are kept. The job fails if a located row has an impossible coordinate.
    """
    rows = located_rows(locations.where(F.col("run_date") == F.lit(run_date)))
    rows = fail_on_invalid_coordinates(rows, f"run {run_date}")
    return rows.select(
        "provider_id",
        "lat",
        "lon",
        haversine_miles(F.col("lat"), F.col("lon"), center_lat, center_lon, radius_m).alias("distance_mi"),
    )


def add_map_columns(directory: DataFrame, geo: DataFrame, radius_mi: float = RADIUS_MILES) -> DataFrame:
    """Left join of directory rows to located rows on provider_id plus the radius flag.

    A provider with several located rows gets one map row per located row; one
    with none gets a single row with NULL coordinates and a false flag.
    """
    joined = directory.join(geo, on="provider_id", how="left")
    return joined.withColumn("within_35_miles", within_radius(F.col("distance_mi"), radius_mi)).select(
        *PROVIDER_MAP_COLUMNS
    )


def gathered_map(directory: DataFrame, geo: DataFrame) -> DataFrame:
    """The rows of ``add_map_columns`` in one partition, to be written as one file.

    An id with many list rows and many located rows has a map row for each pair of them. So both tables move
    to that partition before they are joined, not the map rows.
    """
    return add_map_columns(directory.repartition(1), geo.repartition(1))


def provider_map(
    providers: DataFrame,
    ratings: DataFrame,
    locations: DataFrame,
    run_date: str,
    radius_mi: float = RADIUS_MILES,
) -> DataFrame:
    """The Gold map of one run: directory, coordinates, distance and radius flag."""
    directory = tiered_directory(providers, ratings, run_date)
    geo = provider_geo(locations, run_date)
    return add_map_columns(directory, geo, radius_mi)


def fill_missing_contacts(providers: DataFrame, contacts: DataFrame, run_date: str) -> DataFrame:
    """Fill a list row's missing phone and website from contacts found for that run.

    A value that is non-NULL and non-empty stays (a blank one counts as
    present); otherwise it becomes the smallest non-NULL value found for the
    same provider_id and run, or stays as it was. Found contacts are reduced
    to one row per provider before the join, so list rows are never multiplied.
    """
    listed = providers.where(F.col("run_date") == F.lit(run_date))
    found = (
        contacts.where((F.col("run_date") == F.lit(run_date)) & F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.min("website").alias("_found_website"), F.min("phone").alias("_found_phone"))
    )
    joined = join_one_per_id(listed, found)

    def fill(own: str, found_col: str):
        missing = F.col(own).isNull() | (F.col(own) == "")
        return F.when(missing, F.coalesce(F.col(found_col), F.col(own))).otherwise(F.col(own)).alias(own)

    return joined.select(
        "provider_id",
        "display_name",
        "category",
        fill("website", "_found_website"),
        fill("phone", "_found_phone"),
        "city",
        "run_date",
    )


def invalid_coordinate_runs(locations: DataFrame) -> DataFrame:
    """Runs whose located rows include an impossible coordinate, with how many."""
    located = located_rows(locations)
    return (
        located.where(coordinates_invalid(F.col("lat"), F.col("lon")))
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("invalid_rows"))
    )


def provider_maps_all_runs(
    providers: DataFrame,
    ratings: DataFrame,
    locations: DataFrame,
    radius_mi: float = RADIUS_MILES,
    failed: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Map rows of every list run in one job, plus the runs that failed.

    Every run uses the latest rating over the whole history (computed once),
    joins its own located rows on (provider_id, run_date), and gets a
    run_date column. A run with an impossible coordinate among its located
    rows is left out of the maps and listed in the failed runs instead; the
    per-run failure table is tiny and joins by broadcast. Pass ``failed`` to
    reuse a stored copy of it.
    """
    if failed is None:
        failed = invalid_coordinate_runs(locations)
    latest = latest_ratings(ratings).select("provider_id", "rating", "reviews_count")
    listed = providers.join(failed.select("run_date"), "run_date", "left_anti").select(*PROVIDER_COLUMNS, "run_date")
    directory = with_tier(join_one_per_id(listed, latest))
    # Located rows of a failed run cannot match: its provider rows are already gone.
    geo = located_rows(locations).select(
        "provider_id",
        "run_date",
        "lat",
        "lon",
        haversine_miles(F.col("lat"), F.col("lon")).alias("distance_mi"),
    )
    maps = (
        directory.join(geo, ["provider_id", "run_date"], "left")
        .withColumn("within_35_miles", within_radius(F.col("distance_mi"), radius_mi))
        .select(*PROVIDER_MAP_COLUMNS, "run_date")
    )
    return maps, failed


def resolve_place_details(matches: DataFrame, details: DataFrame, run_date: str, source: str) -> DataFrame:
    """Location rows for a run's matched places from stored place details.

    ``matches`` has provider_id and places_id; ``details`` has place_id, the
    address columns, lat, lon and run_date. Each place uses its newest details
    record (ties broken by the largest values, so the choice is stable). Every
    distinct matched (provider, place) pair gives one row, with NULL address
    and coordinates when no details are known.
    """
    fields = ["formatted_address", "street", "city", "state", "postal_code", "lat", "lon"]
    newest = (
        details.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.max(F.struct(F.col("run_date").alias("_run"), *fields)).alias("_d"))
        .select("place_id", *[F.col(f"_d.{c}").alias(c) for c in fields])
    )
    pairs = (
        matches.where(F.col("places_id").isNotNull())
        .select("provider_id", F.col("places_id").alias("place_id"))
        .distinct()
    )
    return pairs.join(newest, "place_id", "left").select(
        "provider_id",
        "place_id",
        *fields,
        F.lit(source).alias("source"),
        F.lit(run_date).alias("run_date"),
    )


def map_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Providers in two exported maps whose tier, rating or radius flag differs; a missing value differs from any other.

    A provider's rows in a map share tier and rating; its radius flag is true if it is in any of them.
    """

    def states(rows: DataFrame, when: str) -> DataFrame:
        # All rows are read: a map with an impossible coordinate has to fail.
        flag = F.max("within_35_miles").alias(f"within_{when}")
        grouped = rows.groupBy("provider_id").agg(F.max("tier").alias(f"tier_{when}"), F.max("rating").alias(f"rating_{when}"), flag)
        return grouped.where(F.col("provider_id").isNotNull())

    columns = ["tier", "rating", "within"]
    both = states(before, "before").join(states(after, "after"), "provider_id")
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in columns]
    return both.where(~(same[0] & same[1] & same[2])).select("provider_id", *[f"{c}_{when}" for c in columns for when in ("before", "after")])


def listings_as_of_runs(
    providers: DataFrame, ratings: DataFrame, fetched: DataFrame, locations: DataFrame, run_dates: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tiered list rows of several runs, each as it was when the run was refreshed, their located rows, and the runs whose map fails.

    ``ratings`` count for every run, rows of ``fetched`` from their own run on. The first two have run_date; ``map_of_runs`` joins them. The third
    has run_date and invalid_rows of runs with an impossible coordinate, which have no list rows here.
    """
    run_locations = locations.where(F.col("run_date").isin(run_dates))
    failed = invalid_coordinate_runs(run_locations)
    listed = providers.where(F.col("run_date").isin(run_dates)).join(failed.select("run_date"), "run_date", "left_anti")
    # The landed history comes before every run.
    history = ratings.withColumn("run_date", F.lit("")).unionByName(fetched)
    pairs = listed.where(F.col("provider_id").isNotNull()).select("run_date", "provider_id").distinct()
    rated = latest_ratings_by_run(history, pairs).select("run_date", "provider_id", "rating", "reviews_count")
    geo = located_rows(run_locations).select(
        "provider_id", "run_date", "lat", "lon", haversine_miles(F.col("lat"), F.col("lon")).alias("distance_mi")
    )
    directory = with_tier(listed.join(rated, ["run_date", "provider_id"], "left"))
    return directory.select(*PROVIDER_COLUMNS, "rating", "reviews_count", "tier", "run_date"), geo, failed


def map_of_runs(directory: DataFrame, geo: DataFrame) -> DataFrame:
    """Map rows with run_date of list rows and located rows of several runs."""
    maps = directory.join(geo, ["run_date", "provider_id"], "left").withColumn("within_35_miles", within_radius(F.col("distance_mi")))
    return maps.select(*PROVIDER_MAP_COLUMNS, "run_date")
