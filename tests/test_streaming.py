"""Streaming jobs: results equal the batch jobs, restarts neither lose nor double-count."""

import datetime as dt

from pyspark.sql import functions as F

from placetier import schemas
from placetier.operators.lookups import hourly_call_volume, lookup_status_summary
from placetier.operators.ranking import latest_ratings
from placetier.streaming import jobs

from .helpers import norm_rows


def _ratings(spark):
    rows = [
        ("a", 3.0, 5, "s", "g1", dt.date(2024, 1, 1), "google_places", "2024-01-01"),
        ("a", 4.0, 6, "s", "g1", dt.date(2024, 1, 3), "google_places", "2024-01-03"),
        ("a", 5.0, 7, "s", "g1", dt.date(2024, 1, 2), "google_places_backfill", "2024-01-04"),
        (None, 2.0, 1, "s", "g9", None, "google_places", "2024-01-02"),
        ("b", None, None, None, "g2", dt.date(2024, 1, 2), "google_places", "2024-01-02"),
        ("b", 4.5, 40, "s", "g2", dt.date(2024, 1, 1), "google_places", "2024-01-04"),
    ]
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_stream_latest_ratings_with_restart(spark, scratch):
    ratings = _ratings(spark)
    feed, ckpt, out = f"{scratch}/feed", f"{scratch}/ckpt", f"{scratch}/out"
    for run in ["2024-01-01", "2024-01-02"]:
        ratings.where(F.col("run_date") == run).write.mode("append").parquet(feed)
    jobs.stream_latest_ratings(spark, feed, ckpt, out, max_files_per_trigger=1, state_partitions=4)
    jobs.stream_latest_ratings(spark, feed, ckpt, out, max_files_per_trigger=1, state_partitions=4)
    for run in ["2024-01-03", "2024-01-04"]:
        ratings.where(F.col("run_date") == run).write.mode("append").parquet(feed)
    got = jobs.stream_latest_ratings(spark, feed, ckpt, out, max_files_per_trigger=1, state_partitions=4)
    assert norm_rows(got.collect()) == norm_rows(latest_ratings(ratings).collect())


def test_a_batch_writes_only_the_buckets_it_touches(spark, scratch):
    import os

    def feed(*ids, day):
        rows = [(i, 4.0, day, "s", "g", dt.date(2024, 1, day), "google_places", f"2024-01-0{day}") for i in ids]
        spark.createDataFrame(rows, schemas.RATINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        return jobs.stream_latest_ratings(spark, f"{scratch}/feed", f"{scratch}/ckpt", f"{scratch}/out", state_partitions=4)

    names = [f"p{i}" for i in range(60)]
    feed(*names, day=1)
    got = feed("p7", day=2)
    assert {r.provider_id: r.reviews_count for r in got.collect()} == dict.fromkeys(names, 1) | {"p7": 2}
    touched = [len([b for b in os.listdir(f"{scratch}/out/batch={n}") if b.startswith("bucket=")]) for n in (0, 1)]
    assert touched[0] > 20 and touched[1] == 1


def test_merged_call_counts_equal_single_batches(spark, scratch):
    calls = _calls(spark)
    for i in range(1, 6):
        calls.where(F.col("request_id") == i).coalesce(1).write.mode("append").parquet(f"{scratch}/calls")
        got = jobs.stream_lookup_status(spark, f"{scratch}/calls", f"{scratch}/ckpt", f"{scratch}/state", merge_every=2)
    names = [name for name, _ in jobs.files.list_folders(spark, f"{scratch}/state/merged") if name.startswith("through=")]
    assert sorted(names) == ["through=1", "through=3"]
    assert norm_rows(got.collect()) == norm_rows(lookup_status_summary(calls).collect())


def test_directory_from_arriving_calls(spark, scratch):
    """Any order, repeats, a restart and calls of a run that has landed give the directory of the whole history."""
    from placetier.operators.directory import tiered_directory
    from placetier.operators.lookups import fetched_ratings

    d = "2025-10-08"
    # Made-up rows: the landed ratings of 2025-10-07 are replaced by that run's calls; c is rated by them alone.
    ids = ["a", "a", None, "b", "c", "e"]
    providers = spark.createDataFrame([(i, f"N{n}", None, None, None, None, d) for n, i in enumerate(ids)], schemas.PROVIDERS)
    landed = [("a", 5.0, 90, "2025-10-07"), ("b", 4.0, 50, "2025-10-07"), ("b", 3.1, 5, "2025-10-01"), ("e", 4.2, 31, "2025-10-01")]
    ratings = spark.createDataFrame([(i, r, n, "s", "g", dt.date.fromisoformat(run), "google_places", run) for i, r, n, run in landed], schemas.RATINGS)
    calls = _calls(spark)
    feed = f"{scratch}/feed"

    def deliver(*request_ids):
        for i in request_ids:
            calls.where(F.col("request_id") == i).coalesce(1).write.mode("append").parquet(feed)
        return jobs.stream_directory(spark, providers, ratings, d, feed, f"{scratch}/ckpt", f"{scratch}/tables", max_files_per_trigger=1, buckets=4)

    assert norm_rows(deliver(4).collect()) == norm_rows(tiered_directory(providers, ratings, d).collect())
    found = [deliver(5, 2), deliver(1, 3, 5)][-1]
    history = ratings.where("run_date != '2025-10-07'")
    for run in ("2025-10-07", "2025-10-08"):
        fetched = fetched_ratings(calls, run).withColumn("source", F.lit("google_places")).withColumn("run_date", F.lit(run))
        history = history.unionByName(fetched)
    assert norm_rows(found.collect()) == norm_rows(tiered_directory(providers, history, d).collect())
    tables = jobs.DirectoryStream(providers, ratings, d, "google_places", f"{scratch}/tables", 4)
    assert sorted(r.request_id for r in tables.rejects().collect()) == [2, 3, 4]


def _calls(spark):
    t = dt.datetime(2025, 10, 7, 3, 0)
    # Made-up logged calls, out of time order, with a timeout and a retry.
    rows = [
        (1, "a", "2025-10-07", "A MN", t + dt.timedelta(minutes=70), 200, '{"places":[{"id":"g1","rating":4}]}'),
        (2, "a", "2025-10-07", "A MN", t + dt.timedelta(minutes=5), None, None),
        (3, None, "2025-10-07", "B MN", t + dt.timedelta(minutes=65), 200, "{}"),
        (4, "c", "2025-10-08", "C MN", t + dt.timedelta(days=1), 502, "bad"),
        (5, "a", "2025-10-08", "A MN", t + dt.timedelta(minutes=1), 200, '{"places":[{"id":"g1"}]}'),
    ]
    return spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)


def test_stream_call_counts_with_restart(spark, scratch):
    calls = _calls(spark)
    feed = f"{scratch}/calls"
    calls.where("request_id <= 2").write.mode("append").parquet(feed)
    jobs.stream_lookup_status(spark, feed, f"{scratch}/c1", f"{scratch}/s1", max_files_per_trigger=1)
    jobs.stream_hourly_call_volume(spark, feed, f"{scratch}/c2", f"{scratch}/t2", max_files_per_trigger=1,
                                   state_partitions=4)
    calls.where("request_id > 2").write.mode("append").parquet(feed)
    status = jobs.stream_lookup_status(spark, feed, f"{scratch}/c1", f"{scratch}/s1", max_files_per_trigger=1)
    again = jobs.stream_lookup_status(spark, feed, f"{scratch}/c1", f"{scratch}/s1", max_files_per_trigger=1)
    hourly = jobs.stream_hourly_call_volume(spark, feed, f"{scratch}/c2", f"{scratch}/t2", max_files_per_trigger=1,
                                            state_partitions=4)
    assert norm_rows(status.collect()) == norm_rows(lookup_status_summary(calls).collect())
    assert norm_rows(again.collect()) == norm_rows(status.collect())
    assert norm_rows(hourly.collect()) == norm_rows(hourly_call_volume(calls).collect())
