"""Queries without a SQL statement, checked against brute force or their error bounds."""

import json
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from placetier import schemas
from placetier.operators import providers, reports
from placetier.operators.clusters import connected_components
from placetier.operators.history import approx_distinct_providers
from placetier.operators.lookups import parse_search_responses
from placetier.plans import directory as directory_jobs
from placetier.plans import providers as provider_jobs
from placetier.plans import reports as report_jobs
from placetier.sources import tables


def test_approx_distinct_within_five_percent(spark, sf0001):
    ratings = tables.ratings(spark, sf0001)
    approx = {r.run_date: r.providers for r in approx_distinct_providers(ratings).collect()}
    exact = {r.run_date: r.n for r in ratings.groupBy("run_date").agg(F.countDistinct("provider_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 1e-9, k


def test_approx_distinct_large_group(spark):
    df = spark.range(200000).select(F.concat(F.lit("pr"), F.col("id").cast("string")).alias("provider_id"),
                                    F.lit("2024-01-01").alias("run_date"))
    got = approx_distinct_providers(df).first().providers
    assert abs(got - 200000) <= 0.05 * 200000


def test_approx_quantiles_rank_error(spark, sf0001):
    out = report_jobs.run_approx_rating_quantiles(spark, sf0001).collect()
    directory = directory_jobs.run_tiered_directory(spark, sf0001).where(F.col("rating").isNotNull()).toPandas()
    for r in out:
        vals = sorted(directory.loc[(directory.category.isna() if r.category is None else directory.category == r.category), "rating"])
        n = len(vals)
        assert r.rated == n
        below = sum(v < r.rating_q for v in vals)
        at_most = sum(v <= r.rating_q for v in vals)
        target = r.q * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1, (r.category, r.q)


def test_co_located_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(120):
        lat = 44.9 + rnd.random() * 0.01
        lon = -93.3 + rnd.random() * 0.01
        rows.append((f"p{i % 60:03d}", lat, lon))
    rows.append(("z1", 0.0, 0.0))
    rows.append(("z2", 0.0, 0.0))
    rows.append(("e1", 10.0, 179.9998))
    rows.append(("e2", 10.0, -179.9998))
    geo = spark.createDataFrame(rows, "provider_id string, lat double, lon double")
    got = {(r.provider_a, r.provider_b): r.min_distance_mi for r in reports.co_located_providers(geo).collect()}

    def miles(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h))) / 1609.344

    want = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0]:
                d = miles(a, b)
                if d <= 0.05:
                    want[(a[0], b[0])] = min(d, want.get((a[0], b[0]), d))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert ("e1", "e2") in got and ("z1", "z2") in got


def test_connected_components_brute_force(spark):
    rnd = random.Random(5)
    edges = [(f"n{rnd.randrange(40):02d}", f"n{rnd.randrange(40):02d}") for _ in range(35)]
    edges += [(f"c{i}", f"c{i+1}") for i in range(30)]
    both = [(a, b) for a, b in edges if a != b] + [(b, a) for a, b in edges if a != b]
    df = spark.createDataFrame(both, "src string, dst string").distinct()
    got = {r.node: r.label for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in both:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in {a for a, _ in both}:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in comps.values() for n in ms}
    assert got == want


def test_sample_is_reproducible_and_bounded(spark, sf0001):
    a = sorted(map(tuple, provider_jobs.run_sample_providers_for_audit(spark, sf0001).collect()), key=repr)
    b = sorted(map(tuple, provider_jobs.run_sample_providers_for_audit(spark, sf0001).collect()), key=repr)
    assert a == b and a
    per_cat = pd.Series([r[0] for r in a]).value_counts(dropna=False)
    assert per_cat.max() <= 5


def test_scd2_rebuilds_every_listing(spark):
    runs = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    rows = [
        ("a", "A", "c", None, "1", None, runs[0]),
        ("a", "A", "c", None, "1", None, runs[1]),
        ("a", "A", "c", None, "2", None, runs[2]),
        ("a", "A", "c", None, "1", None, runs[3]),
        ("b", "B", "c", None, None, None, runs[0]),
        ("b", "B", "c", None, None, None, runs[2]),
        ("b", "B", "c", None, "9", None, runs[2]),
    ]
    df = spark.createDataFrame(rows, schemas.PROVIDERS)
    out = providers.providers_history_scd2(df).collect()
    got = sorted(((r.provider_id, r.phone, r.valid_from, r.valid_to) for r in out), key=repr)
    assert got == sorted([
        ("a", "1", runs[0], runs[2]),
        ("a", "2", runs[2], runs[3]),
        ("a", "1", runs[3], None),
        ("b", None, runs[0], None),
        ("b", "9", runs[2], None),
    ], key=repr)


def test_compacted_history_keeps_latest(spark, odd_dir):
    from placetier.operators.history import dedupe_ratings_history
    from placetier.operators.ranking import latest_ratings

    from .helpers import norm_rows

    ratings = tables.ratings(spark, odd_dir)
    compacted = dedupe_ratings_history(ratings)
    assert compacted.agg(F.sum("copies")).first()[0] == ratings.count()
    assert norm_rows(latest_ratings(compacted).collect()) == norm_rows(latest_ratings(ratings).collect())


def test_merge_twice_is_a_no_op(spark):
    rows = [
        ("a", "A", "c", None, "1", None, "2024-01-01"),
        ("a", "A2", "c", None, "1", None, "2024-01-03"),
        ("b", "B", "c", None, None, None, "2024-01-01"),
        ("a", "A", "c", None, "1", None, "2024-01-02"),
        (None, "N", "c", None, None, None, "2024-01-03"),
    ]
    df = spark.createDataFrame(rows, schemas.PROVIDERS)
    once = providers.merge_provider_list(None, df.where("run_date < '2024-01-03'"))
    once = providers.merge_provider_list(once, df.where("run_date = '2024-01-03'"))
    twice = providers.merge_provider_list(once, df.where("run_date = '2024-01-03'"))
    late = providers.merge_provider_list(twice, df.where("run_date = '2024-01-01'"))
    want = {("a", "A2", "2024-01-03"), ("b", "B", "2024-01-01")}
    for got in (once, twice, late):
        assert {(r.provider_id, r.display_name, r.last_seen_run) for r in got.collect()} == want


def test_corrected_list_replaces_the_same_run(spark):
    schema = ", ".join(f"{c} string" for c in ["provider_id", *providers.ATTRIBUTES, "run_date"])
    blank = (None,) * (len(providers.ATTRIBUTES) - 1)
    first = spark.createDataFrame([("p1", "old", *blank, "2024-01-02"), ("p2", "kept", *blank, "2024-01-02")], schema)
    corrected = spark.createDataFrame([("p1", "new", *blank, "2024-01-02")], schema)
    merged = providers.merge_provider_list(providers.merge_provider_list(None, first), corrected)
    assert sorted((r[0], r[1]) for r in merged.collect()) == [("p1", "new"), ("p2", "kept")]


def test_seed_only_when_absent(spark, sf0001, scratch):
    import os

    from placetier.plans.refresh import seed_providers_if_absent

    # Made-up list: one row with all values, one with only an id.
    default_rows = [("seed-full", "Quarry Lane Pilates", "Pilates", "http://q.example/a?b=1", "+1 555 010 0199"), ("seed-bare", None, None, None, None)]

    listed = tables.providers(spark, sf0001)
    d = tables.newest_run(listed)
    target = f"{scratch}/{d}/providers.csv"
    present = seed_providers_if_absent(listed, d, default_rows, target)
    assert present.count() == listed.where(F.col("run_date") == d).count()
    assert not os.path.exists(target)
    missing_run = "1999-01-01"
    seeded = seed_providers_if_absent(listed, missing_run, default_rows, f"{scratch}/{missing_run}/providers.csv")
    assert sorted(r.provider_id for r in seeded.collect()) == ["seed-bare", "seed-full"]
    before = open(f"{scratch}/{missing_run}/providers.csv", "rb").read()
    seed_providers_if_absent(listed, missing_run, default_rows[:1], f"{scratch}/{missing_run}/providers.csv")
    assert open(f"{scratch}/{missing_run}/providers.csv", "rb").read() == before


def test_exact_medians_match_numpy(spark):
    import numpy as np

    from placetier.operators.reports import exact_medians

    rnd = random.Random(11)
    groups = {
        "big": [round(rnd.gauss(0, 1000), 3) for _ in range(3000)] + [5.5] * 400,
        "even": [float(x) for x in range(1, 201)],
        "one": [7.25],
        "gap": [x * 1e-9 for x in range(100)] + [1e12 + x for x in range(100)],
        "same": [2.0] * 50,
        "neg": [-(x ** 1.5) for x in range(1, 300)],
        None: [rnd.uniform(-5, 5) for _ in range(301)],
    }
    rows = [(k, v) for k, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "category string, rating double")
    counts = df.groupBy("category", "rating").agg(F.count(F.lit(1)).alias("_cnt"))
    got = {r.category: r.median for r in exact_medians(counts).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k] == pytest.approx(float(np.median(vals)), rel=1e-12, abs=1e-12), k


def test_co_located_at_poles_date_line_and_crowded_address(spark):
    from itertools import combinations

    from placetier.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE
    from placetier.operators.reports import co_located_providers

    step = 0.0004
    places = [(lat, lon) for lat in (90.0, 90 - step, -90.0, step - 90) for lon in (-180.0, -60.0, 60.0)]
    places += [(10.0, 180.0), (10.0, -180.0), (10.0, step - 180), (10.0, 179.9)] + [(45.0, -93.0)] * 12
    rows = [(f"p{i:02d}", lat, lon) for i, (lat, lon) in enumerate(places)]

    def miles(a, b):
        (p, x), (q, y) = [tuple(map(math.radians, r[1:])) for r in (a, b)]
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h)) / METERS_PER_MILE

    expected = {(a[0], b[0]) for a, b in combinations(rows, 2) if miles(a, b) <= 0.05}
    found = co_located_providers(spark.createDataFrame(rows, "provider_id string, lat double, lon double")).collect()
    assert {(r["provider_a"], r["provider_b"]) for r in found} == expected and len(found) == len(expected)
