"""Column-level building blocks; every function returns a JVM-side ``Column``."""

from placetier.functions.geo import (
    CENTER_LAT,
    CENTER_LON,
    EARTH_RADIUS_M,
    METERS_PER_MILE,
    RADIUS_MILES,
    coordinates_invalid,
    distance_m,
    geo_point,
    haversine_miles,
    meters_to_miles,
    within_radius,
)
from placetier.functions.search import (
    RATING_SOURCE,
    call_status,
    first_hit_fields,
    search_request,
    search_text,
    variant_kind,
)
from placetier.functions.tiers import tier

__all__ = [
    "CENTER_LAT",
    "CENTER_LON",
    "EARTH_RADIUS_M",
    "METERS_PER_MILE",
    "RADIUS_MILES",
    "RATING_SOURCE",
    "call_status",
    "coordinates_invalid",
    "distance_m",
    "geo_point",
    "first_hit_fields",
    "haversine_miles",
    "meters_to_miles",
    "search_request",
    "search_text",
    "tier",
    "variant_kind",
    "within_radius",
]
