"""Maps that are completed, compared, released in parts or caught up, against plain restatements."""

import json

import pytest
from pyspark.sql import functions as F

from placetier import schemas
from placetier.operators import directory
from placetier.operators.lookups import fetched_ratings
from placetier.plans import jobs
from placetier.plans.refresh import Warehouse
from placetier.sources import files, tables

from .helpers import norm_rows

D = "2025-12-29"


def test_changes_between_two_maps(spark):
    def rows(*values):
        return spark.createDataFrame([(i, *[None] * 4, r, 1, t, None, None, None, w) for i, t, r, w in values], schemas.PROVIDER_MAP)

    before = rows(("same", "Gold", 4.0, True), ("same", "Gold", 4.0, False), ("tier", "Gold", 4.0, True), ("null", "Bronze", None, True), ("moved", "Gold", 4.0, False), ("gone", "Gold", 4.0, True), (None, "Gold", 4.0, True))
    after = rows(("same", "Gold", 4.0, True), ("tier", "Silver", 4.0, True), ("null", "Bronze", 2.0, True), ("moved", "Gold", 4.0, False), ("moved", "Gold", 4.0, True), ("new", "Gold", 4.0, True), (None, "Silver", 4.0, True))
    expected = {("tier", "Gold", "Silver", 4.0, 4.0, True, True), ("null", "Bronze", "Bronze", None, 2.0, True, True), ("moved", "Gold", "Gold", 4.0, 4.0, False, True)}
    found = directory.map_changes(before, after)
    assert found.columns == ["provider_id", "tier_before", "tier_after", "rating_before", "rating_after", "within_before", "within_after"]
    assert set(map(tuple, found.collect())) == expected
    swapped = {(i, b, a, d, c, f, e) for i, a, b, c, d, e, f in expected}
    assert set(map(tuple, directory.map_changes(after, before).collect())) == swapped


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_caught_up_runs_equal_refreshes_on_their_days(spark, request, source, scratch):
    folder = request.getfixturevalue(source)
    wh, inputs = jobs.new_warehouse(spark, folder, "catch_up_test", history_format="parquet", copy_history=False)
    wh = Warehouse(scratch, history_format="parquet")
    ratings = tables.ratings(spark, folder)
    found = jobs.catch_up_refresh(spark, wh, inputs, ratings)
    failed = {r.run_date for r in spark.read.parquet(wh.path("reports", "pending_failed_runs")).collect()}
    landed = {r[0] for r in ratings.where("source = 'google_places'").select("run_date").distinct().collect()}
    pending = sorted({r[0] for r in inputs.search_responses.select("run_date").distinct().collect()} - landed)
    assert {r[0] for r in found.select("run_date").distinct().collect()} | failed == set(pending) and pending
    so_far = ratings
    for d in pending:
        fetched = fetched_ratings(inputs.search_responses, d).withColumn("source", F.lit("google_places")).withColumn("run_date", F.lit(d))
        so_far = so_far.unionByName(fetched)
        if d in (pending[0], pending[len(pending) // 2], pending[-1]):
            own = found.where(F.col("run_date") == d).drop("run_date")
            one_by_one = directory.provider_map(inputs.providers, so_far, inputs.locations, d)
            if d in failed:
                assert own.count() == 0
            else:
                assert norm_rows(own.collect()) == norm_rows(one_by_one.collect())
                assert norm_rows(files.read_csv(spark, wh.export_file(d), schemas.PROVIDER_MAP).collect()) == norm_rows(own.collect())
