"""Reports on one small made-up history, with results worked out by hand."""

import datetime as dt
import json

import pytest

from placetier import schemas
from placetier.operators import history, locations, lookups, providers, reports

from .helpers import norm_rows

R1, R2 = "2024-01-01", "2024-02-12"


def day(text):
    return dt.date.fromisoformat(text)


# Two lists: a is repeated, b gets a second version, c leaves, e joins, one row has no id.
LISTS = [("a", "A", R1), ("a", "A", R1), ("b", "B", R1), ("c", "C", R1), (None, "N", R1), ("a", "A", R2), ("b", "B2", R2), ("b", "B", R2), ("e", "E", R2), (None, "N", R2)]
# Repeats, two rows of one day, late and future fetches, missing and impossible values.
RATINGS = [
    ("a", 4.0, 40, "s", "g1", day(R1), "gp", R1), ("a", 4.0, 40, "s", "g1", day(R1), "gp", R1), ("a", 2.0, 50, "s", "g2", day("2024-02-10"), "gp", R2),
    ("a", 5.0, 10, "z", "g2", day("2024-02-10"), "gp", R2), ("b", None, None, "s", "g1", day(R2), "gp", R2), (None, 3.0, 1, "s", "g1", day(R1), "gp", R1),
    ("x", 6.0, 1, "s", None, None, "bf", R2), ("c", 3.5, -1, "s", "g3", day("2024-02-13"), "gp", R2), ("d", None, None, "s", "g4", None, "gp", R2),
    ("d", 3.0, 1, "s", "g4", day("2024-02-13"), "gp", R2),
]
LOCATIONS = [
    ("a", "g1", 45.0, -93.0, R1), ("a", "g1", 45.0, -93.0, R1), ("a", "g2", 0.0, 0.0, R1), ("b", "g3", None, 1.0, R1), ("b", "g3", None, None, R2),
    ("c", "g4", 95.0, 1.0, R2), (None, "g5", 1.0, 1.0, R1), ("a", "g9", 46.0, -93.0, R2),
]


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame([(i, n, "Yoga", None, None, "Ely", d) for i, n, d in LISTS], schemas.PROVIDERS)


@pytest.fixture(scope="module")
def rated(spark):
    return spark.createDataFrame(RATINGS, schemas.RATINGS)


@pytest.fixture(scope="module")
def located(spark):
    return spark.createDataFrame([(i, g, *[None] * 5, lat, lon, "s", d) for i, g, lat, lon, d in LOCATIONS], schemas.LOCATIONS)


def check(df, *expected):
    assert norm_rows(df.collect()) == norm_rows(expected)


def test_history_reports(listed, rated):
    check(history.tier_changes(listed, rated, R1, R2), ("a", "Gold", "Bronze", 4.0, 2.0))
    check(history.stale_ratings(listed, rated, R2, 1), ("a", day("2024-02-10"), 2), ("e", None, None))
    check(history.unrated_providers(listed, rated, R2), ("e", 1))
    check(history.orphan_ratings(listed, rated), ("x", 1, None), ("d", 2, day("2024-02-13")))
    check(history.places_shared_by_providers(rated), ("g1", 2, 3, day(R2)))
    check(history.late_landings_report(rated), ("gp", R1, 3, 0, None, 0), ("gp", R2, 6, 2, 2, 1), ("bf", R2, 1, 0, None, 1))
    check(
        history.tier_history(listed, rated),
        (R1, "a", 4.0, 40, "Gold"), (R1, "b", None, None, "Bronze"), (R1, "c", None, None, "Bronze"),
        (R2, "a", 2.0, 50, "Bronze"), (R2, "b", None, None, "Bronze"), (R2, "e", None, None, "Bronze"),
    )
    check(history.tier_mix_by_run(listed, rated), (R1, "Gold", 1, 1), (R1, "Bronze", 2, 0), (R2, "Bronze", 3, 1))
    _, bad = history.split_bad_ratings(rated)
    check(bad.select("provider_id", "reason"), (None, "no_provider"), ("x", "bad_rating"), ("c", "bad_count"), ("d", "no_date"), ("d", "future_fetch"))


def test_daily_winners_reports(rated):
    c13 = day("2024-02-13")
    check(
        history.reviews_growth(rated),
        ("a", day(R1), 40, None, None), ("a", day("2024-02-10"), 50, day(R1), 10), ("b", day(R2), None, None, None), ("c", c13, -1, None, None), ("d", c13, 1, None, None),
    )
    check(
        history.rating_trend(rated),
        ("a", 2, 4.0, 2.0, 3.0, 2**0.5), ("b", 1, None, None, None, None), ("c", 1, 3.5, 3.5, 3.5, None), ("d", 1, 3.0, 3.0, 3.0, None),
    )
    check(history.ratings_monthly(rated), (day("2024-01-01"), 1, 1, 1, 4.0), (day("2024-02-01"), 4, 4, 3, 8.5 / 3))


def test_list_reports(listed):
    check(providers.duplicate_provider_ids(listed), (R1, "a", 2, 1), (R2, "b", 2, 2))
    check(providers.provider_lifecycle(listed), ("a", R1, R2, 2, 3), ("b", R1, R2, 2, 3), ("c", R1, R1, 1, 1), ("e", R2, R2, 1, 1))
    check(providers.provider_snapshot_changes(listed, R1, R2), ("b", "changed"), ("c", "removed"), ("e", "added"))
    check(lookups.repeated_search_queries(listed), (R1, "A Ely MN", 2, 1))


def test_run_reports(spark, listed, rated, located):
    found = [("a", "g1", "w", None, R1), ("b", "g1", None, "p", R2), (None, "g1", "w", "p", R1), ("c", "g1", "w", "p", R2)]
    contacts = spark.createDataFrame(found, schemas.PLACE_CONTACTS)
    check(providers.contact_fill_coverage(listed, contacts), (R1, 5, 5, 5, 5, 3), (R2, 5, 5, 5, 3, 5))
    check(providers.run_coverage_report(listed, rated, located, contacts, "gp"), (R1, 5, 3, 3, 4, 2), (R2, 5, 3, 6, 2, 2))


def test_location_reports(located):
    check(locations.location_fanout_report(located), (R1, "a", 3, 2))
    check(locations.latest_location_per_provider(located), ("a", R2, "g9", 46.0, -93.0), ("c", R2, "g4", 95.0, 1.0))
    _, bad = locations.split_bad_locations(located)
    check(bad.select("provider_id", "run_date", "reason"), ("a", R1, "null_island"), ("b", R1, "one_coordinate"), ("b", R2, "no_coordinates"), ("c", R2, "out_of_range"))


def test_call_reports(spark):
    now = dt.datetime(2024, 1, 1, 12)

    def hit(**fields):  # a made-up answer
        return json.dumps({"places": [{"id": "g", **fields}]})

    rows = [
        (1, "a", R1, "Ash Gym Ely MN", now, 200, hit(displayName={"text": " ASH gym "})), (2, "b", R1, "Birch Ely MN", now, 200, hit(displayName={"text": "Oak"})),
        (3, "b", R1, "Birch Ely MN", now - dt.timedelta(hours=1), None, None), (4, None, R1, "Cedar Ely MN", now, 200, hit(rating=4)), (5, None, R1, "Elm MN", now, 200, "{}"),
    ]
    calls = spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)
    check(lookups.search_name_mismatch(calls), (2, "b", R1, "Birch Ely MN", "Oak"), (4, None, R1, "Cedar Ely MN", None))
    none = (None,) * 3
    check(lookups.search_hit_candidates(calls), (1, 1, "g", " ASH gym ", None, *none), (2, 1, "g", "Oak", None, *none), (4, 1, "g", None, 4.0, *none))
    check(lookups.lookup_retry_report(calls), (R1, "b", "Birch Ely MN", 2, "error", "ok"))
    check(lookups.lookup_rejects(calls, R1), (3, "b", "Birch Ely MN", "error"), (5, None, "Elm MN", "no_match"))


def test_map_reports(spark):
    places = [("p", "x", "Gold", 44.97, -93.21, 3.0), ("p", "x", "Silver", 44.95, -93.25, 40.0), ("q", "X", "Gold", 45.01, -93.21, 35.0), ("r", None, "Bronze", None, None, None)]
    rows = [(i, "n", c, None, None, 4.0, 1, t, lat, lon, mi, mi is not None and mi <= 35) for i, c, t, lat, lon, mi in places]
    table = spark.createDataFrame(rows, schemas.PROVIDER_MAP)
    check(reports.tier_counts_by_category(table), ("x", "Gold", 1), ("x", "Silver", 1), ("X", "Gold", 1), (None, "Bronze", 1))
    check(reports.radius_summary_by_tier(table), ("Gold", 2, 0, 0), ("Silver", 0, 1, 0), ("Bronze", 0, 0, 1))
    check(reports.nearest_providers_by_category(table), ("x", 1, "p", "n", "Gold", 3.0), ("x", 2, "p", "n", "Silver", 40.0), ("X", 1, "q", "n", "Gold", 35.0))
    check(reports.top_rated_within_radius(table), ("x", 1, "p", "n", 4.0, 1), ("X", 1, "q", "n", 4.0, 1))
    check(reports.distance_bands(table), (0.0, 1, 1), (35.0, 1, 1), (40.0, 1, 0), (None, 1, 0))
    check(reports.geo_grid_density(table), (44.9, -93.3, 2, 1, 1), (45.0, -93.3, 1, 1, 1))
    check(reports.geo_grid_density(table, 0.3).select("rows", "providers"), (2, 1), (1, 1))
