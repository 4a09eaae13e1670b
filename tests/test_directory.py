"""The golden directory case, latest-rating ties, and the map's join rules."""

import datetime as dt

import pytest

from placetier import schemas
from placetier.operators import directory
from placetier.operators.ranking import latest_ratings, latest_ratings_by_run, ratings_as_of
from placetier.sources import files

D = "2024-01-02"


def day(s):
    return dt.date.fromisoformat(s) if s else None


def providers_df(spark, rows):
    return spark.createDataFrame([(*r, None, D) for r in rows], schemas.PROVIDERS)


def ratings_df(spark, rows):
    return spark.createDataFrame(
        [(p, r, c, s, g, day(f), "google_places", run or (f or D)) for p, r, c, s, g, f, *rest in rows
         for run in [rest[0] if rest else None]],
        schemas.RATINGS,
    )


def locations_df(spark, rows):
    return spark.createDataFrame(
        [(p, None, None, None, None, None, None, lat, lon, "places_details", D) for p, lat, lon in rows],
        schemas.LOCATIONS,
    )


@pytest.fixture
def golden(spark):
    # Made-up rows, named for what their ratings show; one name has quotes and a comma.
    providers = providers_df(spark, [
        ("a1", "Newest rating exactly at both Gold limits", "Pilates", None, ""),
        ("a2", "One review short of Gold", "Sauna", "", None),
        ("a3", "Newest rating missing", "Boxing", "a3.example", "ext. 3"),
        ("a4", 'Dogwood Yoga, "North"', "Fitness", "", "555-010-0104"),
        ("a5", "Elm Studio", "Fitness", "https://elm.example", None),
    ])
    ratings = ratings_df(spark, [
        ("a1", 3.5, 10, "search", "g1", "2024-01-01"),
        ("a2", 4.6, 29, "search", "g2", "2024-01-01"),
        ("a3", 4.9, 200, "search", "g3", "2024-01-01"),
        ("a1", 3.8, 30, "search", "g1", "2024-01-02"),
        ("a3", None, None, "search", "g3", "2024-01-02"),
        ("a4", 4.5, None, "search", "g4", "2024-01-02"),
        ("zz", 5.0, 99, "search", "g9", "2024-01-02"),
    ])
    locations = locations_df(spark, [
        ("a1", 44.9778, -93.265), ("a2", 45.4778, -93.265), ("a3", 45.4878, -93.265), ("a4", 44.9778, None),
    ])
    return providers, ratings, locations


def test_golden_map(spark, golden):
    out = directory.provider_map(*golden, D).orderBy("provider_id").collect()
    got = [(r.provider_id, r.rating, r.reviews_count, r.tier, None if r.distance_mi is None else round(r.distance_mi, 4),
            r.within_35_miles) for r in out]
    assert got == [
        ("a1", 3.8, 30, "Gold", 0.0, True),
        ("a2", 4.6, 29, "Silver", 34.5467, True),
        ("a3", None, None, "Bronze", 35.2376, False),
        ("a4", 4.5, None, "Bronze", None, False),
        ("a5", None, None, "Bronze", None, False),
    ]
    assert out[3].display_name == 'Dogwood Yoga, "North"' and out[3].website == ""


@pytest.mark.parametrize(
    "rows,winner",
    [
        ([("k", 1.0, 1, "a", "g1", "2024-01-01"), ("k", 2.0, 1, "b", "g1", "2024-01-02")], "b"),
        ([("k", 1.0, 1, "b", "g1", "2024-01-02"), ("k", 2.0, 1, "a", "g1", "2024-01-02")], "a"),
        ([("k", 1.0, 1, "a", "g1", "2024-01-02"), ("k", 2.0, 1, None, "g1", "2024-01-02")], None),
        ([("k", 1.0, 1, "a", "g1", None), ("k", 2.0, 1, "b", "g1", "2024-01-01")], "b"),
    ],
)
def test_latest_tie_breaks(spark, rows, winner):
    got = latest_ratings(ratings_df(spark, rows)).collect()
    assert len(got) == 1 and got[0].rating_source == winner


def test_latest_places_id_tie_break(spark):
    rows = [("k", 9.0, 1, "a", "g2", "2024-01-02"), ("k", 1.0, 1, "a", "g1", "2024-01-02")]
    assert latest_ratings(ratings_df(spark, rows)).first().rating == 1.0


def test_latest_one_row_per_key_any_order(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.5, None]), st.sampled_from([0, 7, None]),
        st.sampled_from(["x", "y", None]), st.sampled_from(["g1", "g2", None]),
        st.sampled_from(["2024-01-01", "2024-01-02", None]),
    )

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=12), st.randoms())
    def check(rows, rnd):
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        a = sorted(map(tuple, latest_ratings(ratings_df(spark, rows)).collect()), key=repr)
        b = sorted(map(tuple, latest_ratings(ratings_df(spark, shuffled)).collect()), key=repr)
        assert a == b
        assert len(a) == len({r[0] for r in rows})

    check()


def test_as_of_by_run_matches_per_run(spark):
    rows = [
        ("k", 1.0, 1, "a", "g1", "2024-01-01", "2024-01-01"),
        ("k", 2.0, 1, "a", "g1", "2024-01-03", "2024-01-03"),
        ("k", 3.0, 1, "a", "g1", "2024-01-02", "2024-01-05"),
        ("j", 4.0, 1, "a", "g1", "2024-01-04", "2024-01-04"),
    ]
    ratings = ratings_df(spark, rows)
    runs = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"]
    pairs = spark.createDataFrame([(r, p) for r in runs for p in ["k", "j", "m"]], "run_date string, provider_id string")
    together = {(r.run_date, r.provider_id): r.rating for r in latest_ratings_by_run(ratings, pairs).collect()}
    for r in runs:
        single = {x.provider_id: x.rating for x in ratings_as_of(ratings, r).collect()}
        for p in ["k", "j", "m"]:
            assert together[(r, p)] == single.get(p), (r, p)


def test_fan_out_and_null_ids(spark):
    providers = providers_df(spark, [("a1", "A", "c", None, None), (None, "N", "c", None, None)])
    ratings = ratings_df(spark, [(None, 5.0, 99, "s", "g", "2024-01-01")])
    locations = spark.createDataFrame(
        [("a1", None, None, None, None, None, None, 45.0, -93.0, "places_details", D),
         ("a1", None, None, None, None, None, None, 45.1, -93.0, "places_details", D),
         (None, None, None, None, None, None, None, 45.1, -93.0, "places_details", D)],
        schemas.LOCATIONS,
    )
    out = directory.provider_map(providers, ratings, locations, D).collect()
    assert sorted((r.provider_id or "") for r in out) == ["", "a1", "a1"]
    null_row = [r for r in out if r.provider_id is None][0]
    assert null_row.rating is None and null_row.lat is None


def test_swapped_coordinates_fail(spark):
    providers = providers_df(spark, [("a1", "A", "c", None, None)])
    locations = locations_df(spark, [("a1", -93.265, 44.9778)])
    with pytest.raises(Exception, match="invalid coordinate"):
        directory.provider_map(providers, ratings_df(spark, []), locations, D).collect()


def test_fill_missing_contacts(spark):
    providers = spark.createDataFrame(
        [("a1", "A", "c", None, "", None, D), ("a1", "A", "c", " ", "555", None, D), (None, "N", "c", None, None, None, D)],
        schemas.PROVIDERS,
    )
    contacts = spark.createDataFrame(
        [("a1", "g", "https://b.example", None, D), ("a1", "g", "https://a.example", "556", D),
         (None, "g", "https://n.example", "1", D)],
        schemas.PLACE_CONTACTS,
    )
    out = directory.fill_missing_contacts(providers, contacts, D).collect()
    assert [(r.website, r.phone) for r in out if r.provider_id == "a1"] == [("https://a.example", "556"), (" ", "555")]
    assert [(r.website, r.phone) for r in out if r.provider_id is None] == [(None, None)]


def test_the_one_file_export_moves_list_rows_and_located_rows_not_their_pairs(spark, scratch):
    # Made-up run in which one id has 60 list rows and 50 places.
    listed = spark.range(61).selectExpr("if(id < 60, 'p', 'q') as provider_id", "cast(id as string) as display_name", *["cast(null as string) as " + c for c in ("category", "website", "phone")], "4.5D as rating", "40L as reviews_count", "'Gold' as tier")
    geo = spark.range(50).selectExpr("'p' as provider_id", "44D as lat", "-93D + id / 1000 as lon", "cast(id as double) as distance_mi")
    rows = directory.gathered_map(listed, geo)
    assert rows.rdd.getNumPartitions() == 1
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Repartition")
    path = files.export_single_csv(rows, f"{scratch}/map.csv", gathered=True)
    found = files.read_csv(spark, path, schemas.PROVIDER_MAP)
    assert found.count() == 3001 and not found.exceptAll(directory.add_map_columns(listed, geo)).count()
