"""Bronze, Silver and Gold layers as catalog schemas, tables and views.

The views are plain Spark SQL over catalog tables, so any Spark client can
query the Silver and Gold layers by name; they compute the same rows as the
DataFrame jobs in ``placetier.operators.directory``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.functions.geo import CENTER_LAT, CENTER_LON, EARTH_RADIUS_M, METERS_PER_MILE, RADIUS_MILES
from placetier.functions.tiers import GOLD_MIN_REVIEWS, GOLD_RATING, SILVER_RATING
from placetier.sources import files
from placetier.sources.history import same_path, sql_string, table_location


@dataclass(frozen=True)
class Layers:
    """Schema names of the three layers."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


def ensure_layers(spark: SparkSession, root: str, layers: Layers = Layers()) -> None:
    """Create the three schemas if absent (repeatable)."""
    for name in (layers.bronze, layers.silver, layers.gold):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_string(f'{root}/{name}')}")


def register_parquet_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point the table ``name`` at the Parquet folder or file ``path`` (create or move).

    A move is one change in the catalog: readers find the old rows or the new ones, never no table. Only
    a table whose columns changed is dropped and created again.
    """
    location = table_location(spark, name)
    if location is not None and not same_path(spark, location, path):
        if spark.table(name).dtypes == spark.read.parquet(path).dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(path)}")
        else:
            spark.sql(f"DROP TABLE {name}")
            location = None
    if location is None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {sql_string(path)}")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def view_statements(layers: Layers, run_date: str, ratings_table: str, locations_table: str, providers_table: str) -> list[str]:
    """CREATE OR REPLACE VIEW statements, Silver first, for one run."""
    s, g = layers.silver, layers.gold
    d = sql_string(run_date)
    distance = (
        f"{2.0 * EARTH_RADIUS_M!r} * asin(sqrt(least(1.0, "
        f"pow(sin(radians({CENTER_LAT!r} - lat) / 2), 2) "
        f"+ cos(radians(lat)) * cos(radians({CENTER_LAT!r})) * pow(sin(radians({CENTER_LON!r} - lon) / 2), 2)"
        f"))) / {METERS_PER_MILE!r}"
    )
    invalid = "lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 OR isnan(lat) OR isnan(lon)"
    return [
        f"""CREATE OR REPLACE VIEW {s}.providers_v AS
            SELECT provider_id, display_name, category, website, phone, city, run_date
            FROM {providers_table} WHERE run_date = {d}""",
        f"""CREATE OR REPLACE VIEW {s}.providers_latest_v AS
            SELECT provider_id, display_name, category, website, phone FROM {s}.providers_v""",
        f"""CREATE OR REPLACE VIEW {s}.ratings_latest_v AS
            SELECT provider_id, best.rating AS rating, best.reviews_count AS reviews_count,
                   best.rating_source AS rating_source, best.fetched_at AS fetched_at
            FROM (
              SELECT provider_id,
                     min(named_struct('undated', fetched_at IS NULL, 'age', -unix_date(fetched_at),
                                      'rating_source', rating_source, 'places_id', places_id,
                                      'rating', rating, 'reviews_count', reviews_count,
                                      'fetched_at', fetched_at)) AS best
              FROM {ratings_table}
              GROUP BY provider_id
            ) ranked""",
        f"""CREATE OR REPLACE VIEW {s}.locations_v AS
            SELECT CAST(provider_id AS STRING) AS provider_id, CAST(place_id AS STRING) AS place_id,
                   CAST(formatted_address AS STRING) AS formatted_address, CAST(street AS STRING) AS street,
                   CAST(city AS STRING) AS city, CAST(state AS STRING) AS state,
                   CAST(postal_code AS STRING) AS postal_code, CAST(lat AS DOUBLE) AS lat,
                   CAST(lon AS DOUBLE) AS lon, CAST(source AS STRING) AS source,
                   CAST(run_date AS STRING) AS run_date
            FROM {locations_table}""",
        f"""CREATE OR REPLACE VIEW {s}.provider_geo_v AS
            SELECT provider_id, lat, lon, {distance} AS distance_mi
            FROM {s}.locations_v
            WHERE lat IS NOT NULL AND lon IS NOT NULL
              AND CASE WHEN {invalid}
                       THEN raise_error(concat('invalid coordinate for provider_id=', coalesce(provider_id, 'NULL')))
                       ELSE TRUE END""",
        f"""CREATE OR REPLACE VIEW {g}.provider_directory_tiered_v AS
            SELECT p.provider_id, p.display_name, p.category, p.website, p.phone, r.rating, r.reviews_count,
                   CASE WHEN r.rating >= {GOLD_RATING!r} AND r.reviews_count >= {GOLD_MIN_REVIEWS}
                          THEN 'Gold'
                        WHEN r.rating >= {SILVER_RATING!r}
                             AND (r.rating < {GOLD_RATING!r} OR r.reviews_count < {GOLD_MIN_REVIEWS})
                          THEN 'Silver'
                        ELSE 'Bronze' END AS tier
            FROM {s}.providers_latest_v p
            LEFT JOIN {s}.ratings_latest_v r
              ON p.provider_id = r.provider_id AND xxhash64(p.provider_id) = xxhash64(r.provider_id)""",
        f"""CREATE OR REPLACE VIEW {g}.provider_map_v AS
            SELECT d.provider_id, d.display_name, d.category, d.website, d.phone, d.rating, d.reviews_count,
                   d.tier, g.lat, g.lon, g.distance_mi,
                   coalesce(g.distance_mi <= {RADIUS_MILES!r}, FALSE) AS within_35_miles
            FROM {g}.provider_directory_tiered_v d
            LEFT JOIN {s}.provider_geo_v g ON d.provider_id = g.provider_id""",
    ]


def publish_layer_views(
    spark: SparkSession,
    root: str,
    run_date: str,
    ratings_table: str,
    locations_table: str,
    providers_table: str,
    layers: Layers = Layers(),
) -> DataFrame:
    """Create the layers if needed and replace the views, Silver first; returns the map view."""
    ensure_layers(spark, root, layers)
    for statement in view_statements(layers, run_date, ratings_table, locations_table, providers_table):
        spark.sql(statement)
    return spark.table(f"{layers.gold}.provider_map_v")


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Store all rows of ``df`` as the table ``name``, replacing its rows.

    Each version gets a folder of its own beside ``path``; then the table is pointed at it. A stop at
    any point leaves the old version or the new one readable. Old versions are kept for a retention job.
    """
    version = files.version_path(path)
    files.write_parquet(df, version)
    register_parquet_table(spark, name, version)
    return spark.table(name)


def row_count_gate(df: DataFrame, run_date: str, min_rows: int = 1) -> DataFrame:
    """One row (run_date, map_rows); evaluating it fails when the count is below ``min_rows``."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("_n")).select(
        F.lit(run_date).alias("run_date"),
        F.when(
            F.col("_n") < min_rows,
            F.raise_error(F.lit(f"provider map of run {run_date} has fewer than {min_rows} rows")),
        )
        .otherwise(F.col("_n"))
        .cast("bigint")
        .alias("map_rows"),
    )
