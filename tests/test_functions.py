"""Edge cases of the column functions: tiers, search text, response status, distance."""

import json

import pytest
from pyspark.sql import functions as F

from placetier.functions import call_status, first_hit_fields, haversine_miles, search_text, tier, within_radius
from placetier.functions.search import hit_fields, parsed_body


@pytest.mark.parametrize(
    "rating,count,expected",
    [
        (3.8, 30, "Gold"),
        (3.8, 29, "Silver"),
        (5.0, 0, "Silver"),
        (3.79, 500, "Silver"),
        (3.0, 0, "Silver"),
        (3.5, None, "Silver"),
        (3.8, None, "Bronze"),
        (5.0, None, "Bronze"),
        (2.99, 500, "Bronze"),
        (None, 500, "Bronze"),
        (None, None, "Bronze"),
    ],
)
def test_tier_rules(spark, rating, count, expected):
    df = spark.createDataFrame([(rating, count)], "rating double, reviews_count bigint")
    assert df.select(tier(F.col("rating"), F.col("reviews_count"))).first()[0] == expected


def test_search_text(spark):
    rows = [
        ("Alder", "Duluth", "Alder Duluth MN"),
        ("Alder", None, "Alder Minnesota MN"),
        ("Alder", "", "Alder Minnesota MN"),
        (None, None, "Minnesota MN"),
        ("\tAlder", "Duluth", "Alder Duluth MN"),
        ("Alder", " ", "Alder   MN"),
        (" Café  Nord　", "Ely", "Café  Nord　 Ely MN"),
        ("Line\nBreak", "Ely", "Line\nBreak Ely MN"),
    ]
    df = spark.createDataFrame(rows, "display_name string, city string, expected string")
    got = df.select(search_text(F.col("display_name"), F.col("city")).alias("q"), "expected").collect()
    assert [r.q for r in got] == [r.expected for r in got]


# Response bodies below are made up for the test.
RESPONSES = [
    (200, '{"places":[{"id":"g1","rating":4,"userRatingCount":0}]}', "ok", ("g1", 4.0, 0)),
    (200, '{"places":[{"id":"g1"},{"id":"g2","rating":5}]}', "ok", ("g1", None, None)),
    (200, '{"places":[{"location":{}}]}', "ok", (None, None, None)),
    (200, '{"places":[{"id":"g1","rating":null,"userRatingCount":null}]}', "ok", ("g1", None, None)),
    (200, "{}", "no_match", None),
    (200, '{"places":null}', "no_match", None),
    (200, '{"places":[]}', "no_match", None),
    (200, '{"places":[null]}', "no_match", None),
    (200, '{"places":[{}]}', "no_match", None),
    (200, '{"places":[{"id":"g1","id":"g2"}]}', "ok", ("g2", None, None)),
    (200, ' {"places":[{"id":"g1"}]}\n', "ok", ("g1", None, None)),
    (200, '{"places":[{"id":"g1"}]} trailing', "error", None),
    (200, '{"places":[{"id":"g1"}]}] trailing', "error", None),
    (200, '{"places":[{"id":"g1"}]},{}', "error", None),
    (200, "", "error", None),
    (200, "{oops", "error", None),
    (200, "[]", "error", None),
    (200, "null", "error", None),
    (200, None, "error", None),
    (None, None, "error", None),
    (502, '{"places":[{"id":"g1","rating":4.5}]}', "error", None),
    (404, "<html>not found</html>", "error", None),
    (200, '{"places":[{"id":"g1","rating":"high"}]}', "error", None),
    (200, '{"places":[{"id":"g1","rating":4.1,"userRatingCount":"12"}]}', "error", None),
    (200, '{"places":[{"id":"g\\u00e9","rating":4.5,"userRatingCount":12}]}', "ok", ("gé", 4.5, 12)),
]


def test_call_status_and_first_hit(spark):
    df = spark.createDataFrame([(s, b) for s, b, _, _ in RESPONSES], "http_status int, body string")
    v = parsed_body(F.col("body"))
    fields = first_hit_fields(v)
    got = df.select(
        call_status(F.col("http_status").between(200, 299), v).alias("status"),
        *[c.alias(n) for n, c in fields.items()],
    ).collect()
    for row, (_, body, status, values) in zip(got, RESPONSES):
        assert row.status == status, body
        if values is not None:
            assert (row.places_id, row.rating, row.reviews_count) == values, body


def test_hit_fields_wrong_types_give_null(spark):
    hit = json.dumps({"id": 7, "displayName": {"text": 3}, "rating": "4", "userRatingCount": 1.5,
                      "location": {"latitude": "x", "longitude": -93.2}})
    df = spark.createDataFrame([(hit,)], "h string")
    row = df.select(*[c.alias(n) for n, c in hit_fields(F.parse_json("h")).items()]).first()
    assert row.asDict() == {"place_id": None, "hit_name": None, "rating": None, "reviews_count": None,
                            "hit_lat": None, "hit_lon": -93.2}


def test_distance_cases(spark):
    rows = [(44.9778, -93.265), (44.9778, -92.265), (-44.9778, 86.735), (None, -93.0), (45.4778, -93.265)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(haversine_miles(F.col("lat"), F.col("lon"))).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-9)
    assert got[1] == pytest.approx(48.875, abs=1e-3)
    assert got[2] == pytest.approx(12436.8155, abs=1e-3)
    assert got[3] is None
    assert got[4] == pytest.approx(34.5467, abs=1e-4)


def test_distance_symmetry_and_zero(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=30, deadline=None)
    @given(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))
    def check(lat, lon):
        df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
        there = df.select(haversine_miles(F.col("lat"), F.col("lon"))).first()[0]
        back = df.select(haversine_miles(F.lit(44.9778), F.lit(-93.265), lat, lon)).first()[0]
        same = df.select(haversine_miles(F.col("lat"), F.col("lon"), lat, lon)).first()[0]
        assert there == pytest.approx(back, rel=1e-9, abs=1e-9)
        assert same == pytest.approx(0.0, abs=1e-6)

    check()


def test_within_radius(spark):
    df = spark.createDataFrame([(35.0,), (35.0001,), (None,)], "d double")
    assert [r[0] for r in df.select(within_radius(F.col("d"))).collect()] == [True, False, False]


def test_geo_point_and_units(spark):
    from placetier.functions import distance_m, geo_point, meters_to_miles

    df = spark.createDataFrame([(-93.265, 44.9778)], "lon double, lat double")
    p = df.select(geo_point(F.col("lon"), F.col("lat")).alias("p")).first().p
    assert (p.lon, p.lat) == (-93.265, 44.9778)
    bad = spark.createDataFrame([(44.9778, -93.265)], "lon double, lat double")
    with pytest.raises(Exception, match="invalid point"):
        bad.select(geo_point(F.col("lon"), F.col("lat"))).collect()
    row = df.select(
        distance_m(F.lit(44.9778), F.lit(-92.265)).alias("m"),
        meters_to_miles(F.lit(1609.344)).alias("mi"),
    ).first()
    assert row.m / 1609.344 == pytest.approx(48.875, abs=1e-3) and row.mi == 1.0
