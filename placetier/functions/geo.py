"""Great-circle distance from a fixed centre, computed inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downtown centre of the directory, as (latitude, longitude) in degrees.
CENTER_LAT = 44.9778
CENTER_LON = -93.2650
# Mean Earth radius of the GRS 80 ellipsoid, in metres.
EARTH_RADIUS_M = 6371008.8
# Metres in an international mile.
METERS_PER_MILE = 1609.344
# Radius of the "nearby" flag, in miles.
RADIUS_MILES = 35.0


def coordinates_invalid(lat: Column, lon: Column) -> Column:
    """True when a latitude is outside [-90, 90] or a longitude outside [-180, 180].

    NaN and infinities count as invalid; NULLs give NULL (they are filtered separately).
    """
    bad_lat = (lat < -90.0) | (lat > 90.0) | F.isnan(lat)
    bad_lon = (lon < -180.0) | (lon > 180.0) | F.isnan(lon)
    return bad_lat | bad_lon


def geo_point(lon: Column, lat: Column) -> Column:
    """A point as ``struct<lon double, lat double>``, longitude first; it fails
    on a latitude outside [-90, 90], a longitude outside [-180, 180] or NaN."""
    lon_d, lat_d = lon.cast("double"), lat.cast("double")
    point = F.struct(lon_d.alias("lon"), lat_d.alias("lat"))
    return F.when(
        coordinates_invalid(lat_d, lon_d),
        F.raise_error(F.concat(F.lit("invalid point: lon="), lon_d.cast("string"), F.lit(" lat="), lat_d.cast("string"))),
    ).otherwise(point)


def distance_m(
    lat: Column,
    lon: Column,
    center_lat: float | Column = CENTER_LAT,
    center_lon: float | Column = CENTER_LON,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Haversine distance in metres between (lat, lon) and a second point.

    ``2 R asin(sqrt(h))`` with ``h = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)``.
    ``h`` is capped at 1 so that rounding near the antipode cannot give NaN; a
    NULL coordinate gives NULL (the cap is a CASE, not ``least``, which would
    turn NULL into 1).
    """
    c_lat = center_lat if isinstance(center_lat, Column) else F.lit(center_lat)
    c_lon = center_lon if isinstance(center_lon, Column) else F.lit(center_lon)
    phi1 = F.radians(lat)
    phi2 = F.radians(c_lat)
    dphi = F.radians(c_lat - lat)
    dlmb = F.radians(c_lon - lon)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    capped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(capped))


def meters_to_miles(meters: Column) -> Column:
    """Metres to international miles, unrounded."""
    return meters / F.lit(METERS_PER_MILE)


def haversine_miles(
    lat: Column,
    lon: Column,
    center_lat: float | Column = CENTER_LAT,
    center_lon: float | Column = CENTER_LON,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Haversine distance in miles from (lat, lon) to the centre, unrounded."""
    return meters_to_miles(distance_m(lat, lon, center_lat, center_lon, radius_m))


def within_radius(distance_mi: Column, radius_mi: float = RADIUS_MILES) -> Column:
    """Inclusive radius test; an unknown distance reads as false, never NULL."""
    return F.coalesce(distance_mi <= radius_mi, F.lit(False))
