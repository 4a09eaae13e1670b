"""Declared schemas of the input tables and of the published outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def columns(spec: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` with the flat types above; all nullable."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

PROVIDERS = columns(
    "provider_id string, display_name string, category string, website string, "
    "phone string, city string, run_date string"
)
PROVIDER_COLUMNS = ["provider_id", "display_name", "category", "website", "phone"]
PROVIDER_LIST_COLUMNS = PROVIDER_COLUMNS + ["city"]

RATINGS = columns(
    "provider_id string, rating double, reviews_count bigint, rating_source string, "
    "places_id string, fetched_at date, source string, run_date string"
)
# Columns of one run's ratings file, in file order.
RATINGS_FILE_COLUMNS = [
    "provider_id",
    "rating",
    "reviews_count",
    "rating_source",
    "places_id",
    "fetched_at",
]
RATINGS_FILE = columns(
    "provider_id string, rating double, reviews_count bigint, rating_source string, "
    "places_id string, fetched_at date"
)
RATINGS_LATEST_COLUMNS = ["provider_id", "rating", "reviews_count", "rating_source", "fetched_at"]

SEARCH_RESPONSES = columns(
    "request_id bigint, provider_id string, run_date string, text_query string, "
    "requested_at timestamp, http_status int, body string"
)

LOCATIONS = columns(
    "provider_id string, place_id string, formatted_address string, street string, "
    "city string, state string, postal_code string, lat double, lon double, "
    "source string, run_date string"
)
LOCATION_COLUMNS = [f.name for f in LOCATIONS.fields]

PLACE_CONTACTS = columns(
    "provider_id string, place_id string, website string, phone string, run_date string"
)

DETAILS_RESPONSES = columns(
    "request_id bigint, provider_id string, place_id string, run_date string, "
    "requested_at timestamp, http_status int, body string"
)

PROVIDER_MAP = columns(
    "provider_id string, display_name string, category string, website string, phone string, "
    "rating double, reviews_count bigint, tier string, lat double, lon double, "
    "distance_mi double, within_35_miles boolean"
)
PROVIDER_MAP_COLUMNS = [f.name for f in PROVIDER_MAP.fields]

INPUT_TABLES = {
    "providers": PROVIDERS,
    "ratings": RATINGS,
    "search_responses": SEARCH_RESPONSES,
    "locations": LOCATIONS,
    "place_contacts": PLACE_CONTACTS,
    "details_responses": DETAILS_RESPONSES,
}
