"""Search text, request bodies and classification of logged search responses.

Responses are parsed once into Spark's VARIANT type (``parsed_body``), so
the JSON is decoded inside the JVM and every later field access is a cheap
path lookup. A body that is not valid JSON parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetier.functions.geo import CENTER_LAT, CENTER_LON
from placetier.functions.text import strip_white_space

# City used in the search text when a list row has none.
DEFAULT_CITY = "Minnesota"
# State code that ends every search text.
STATE_SUFFIX = "MN"
# Radius of the location-bias circle sent with each search, in metres.
BIAS_RADIUS_M = 50000
# Label written into rating_source for ratings taken from the search service.
RATING_SOURCE = "google_places_v1"


def search_text(
    display_name: Column,
    city: Column,
    fallback_city: str = DEFAULT_CITY,
    suffix: str = STATE_SUFFIX,
) -> Column:
    """``name city MN`` stripped of white space at both ends.

    A NULL name counts as empty. A NULL or empty city becomes the fallback, but
    a blank city (e.g. one space) stays, and inner spaces are never collapsed.
    """
    city_part = F.when(city.isNull() | (city == ""), F.lit(fallback_city)).otherwise(city)
    raw = F.concat(F.coalesce(display_name, F.lit("")), F.lit(" "), city_part, F.lit(" " + suffix))
    return strip_white_space(raw)


def search_request(
    text_query: Column,
    center_lat: float = CENTER_LAT,
    center_lon: float = CENTER_LON,
    radius_m: int = BIAS_RADIUS_M,
) -> Column:
    """Request body struct: ``textQuery`` plus a location-bias circle.

    The circle only biases the search; it is unrelated to the radius flag of
    the map. ``to_json`` of this struct is the JSON body that is sent.
    """
    center = F.struct(
        F.lit(float(center_lat)).alias("latitude"), F.lit(float(center_lon)).alias("longitude")
    )
    circle = F.struct(center.alias("center"), F.lit(int(radius_m)).cast("int").alias("radius"))
    return F.struct(
        text_query.alias("textQuery"), F.struct(circle.alias("circle")).alias("locationBias")
    )


def parsed_body(body: Column) -> Column:
    """A response body as VARIANT; NULL unless all of it is one JSON value.

    The parser ignores what follows a complete value, so the body is parsed as the first of
    two array elements: text after it then breaks the array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    whole = F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2
    return F.when(whole, F.variant_get(pair, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value.

    One of ``object``, ``array``, ``string``, ``integer``, ``number``,
    ``boolean``, ``null`` (a JSON null), or SQL NULL when the value is absent.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def _kind_or_absent(v: Column) -> Column:
    return F.coalesce(variant_kind(v), F.lit("absent"))


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (a cheap cast, no schema walk)."""
    return F.try_variant_get(v, "$", "struct<places:variant>").isNotNull()


def first_hit(v: Column) -> Column:
    """The first element of ``places`` as VARIANT (SQL NULL when there is none)."""
    return F.variant_get(v, "$.places[0]", "variant")


def call_status(ok_http: Column, v: Column, first: Column | None = None) -> Column:
    """``ok``, ``no_match`` or ``error`` for a call, from its HTTP status and parsed body.

    error: no or non-2xx status, a body that is not a JSON object, or a first
    hit whose rating is not a number or whose userRatingCount is not an
    integer. no_match: places absent, null or empty, or a first hit that is
    null, not an object, or has no keys. ok otherwise. Pass ``first`` (from
    ``first_hit``) when it is already a column, so it is extracted once.
    """
    if first is None:
        first = first_hit(v)
    first_kind = _kind_or_absent(first)
    first_has_keys = F.size(F.try_variant_get(first, "$", "map<string,variant>")) > 0
    rating_kind = _kind_or_absent(F.variant_get(first, "$.rating", "variant"))
    count_kind = _kind_or_absent(F.variant_get(first, "$.userRatingCount", "variant"))
    bad_rating = (first_kind == "object") & ~rating_kind.isin("absent", "null", "integer", "number")
    bad_count = (first_kind == "object") & ~count_kind.isin("absent", "null", "integer")
    is_error = ~F.coalesce(ok_http, F.lit(False)) | ~is_object(v) | bad_rating | bad_count
    is_match = (first_kind == "object") & F.coalesce(first_has_keys, F.lit(False))
    return (
        F.when(is_error, F.lit("error"))
        .when(~is_match, F.lit("no_match"))
        .otherwise(F.lit("ok"))
    )


def typed_value(v: Column, kinds: tuple[str, ...], sql_type: str) -> Column:
    """Value of ``v`` as ``sql_type`` when its JSON kind is one of ``kinds``, else NULL."""
    return F.when(variant_kind(v).isin(*kinds), F.variant_get(v, "$", sql_type))


def hit_fields(hit: Column) -> dict[str, Column]:
    """Typed fields of one hit; a missing key or a wrongly typed value gives NULL."""
    return {
        "place_id": typed_value(F.variant_get(hit, "$.id", "variant"), ("string",), "string"),
        "hit_name": typed_value(F.variant_get(hit, "$.displayName.text", "variant"), ("string",), "string"),
        "rating": typed_value(F.variant_get(hit, "$.rating", "variant"), ("integer", "number"), "double"),
        "reviews_count": typed_value(
            F.variant_get(hit, "$.userRatingCount", "variant"), ("integer",), "bigint"
        ),
        "hit_lat": typed_value(
            F.variant_get(hit, "$.location.latitude", "variant"), ("integer", "number"), "double"
        ),
        "hit_lon": typed_value(
            F.variant_get(hit, "$.location.longitude", "variant"), ("integer", "number"), "double"
        ),
    }


def first_hit_fields(v: Column, first: Column | None = None) -> dict[str, Column]:
    """places_id, rating and reviews_count of the first hit of a parsed body."""
    f = hit_fields(first_hit(v) if first is None else first)
    return {"places_id": f["place_id"], "rating": f["rating"], "reviews_count": f["reviews_count"]}
