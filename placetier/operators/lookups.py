"""Search calls: building the text and request, classifying logged responses,
and turning successful ones into ratings rows.

A response body is parsed once per call (``parsed_body``, a VARIANT) in a
projection that later steps refer to by name, so the JSON is decoded a single
time and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetier.functions.search import (
    RATING_SOURCE,
    call_status,
    first_hit,
    first_hit_fields,
    hit_fields,
    parsed_body,
    search_request,
    search_text,
    variant_kind,
)
from placetier.functions.text import strip_white_space
from placetier.schemas import RATINGS_FILE_COLUMNS


def with_search_text(providers: DataFrame) -> DataFrame:
    """Provider list rows with their search text (``name city MN``)."""
    return providers.withColumn("text_query", search_text(F.col("display_name"), F.col("city")))


def build_search_query(providers: DataFrame) -> DataFrame:
    """One row per list row, repeats kept: provider_id, run_date and its search text."""
    return with_search_text(providers).select("provider_id", "run_date", "text_query")


def build_search_request(providers: DataFrame) -> DataFrame:
    """One row per list row: provider_id, run_date and the request body struct."""
    return with_search_text(providers).select(
        "provider_id", "run_date", search_request(F.col("text_query")).alias("request")
    )


def classify_calls(calls: DataFrame) -> DataFrame:
    """Logged calls with ``status`` (ok, no_match, error), the parsed body
    ``_v`` and its first hit ``_first``; each is computed once per call."""
    parsed = calls.withColumn("_v", parsed_body(F.col("body"))).withColumn("_first", first_hit(F.col("_v")))
    status = call_status(F.col("http_status").between(200, 299), F.col("_v"), F.col("_first"))
    return parsed.withColumn("status", status)


def parse_calls(calls: DataFrame) -> DataFrame:
    """Every logged call with its status and, for ok calls, the first hit's
    places_id, rating (integers as double) and reviews_count; NULL otherwise.

    The body is parsed once; the call's other columns are kept.
    """
    classified = classify_calls(calls)
    fields = first_hit_fields(F.col("_v"), F.col("_first"))
    ok = F.col("status") == "ok"
    keep = [c for c in calls.columns if c != "body"]
    return classified.select(*keep, "status", *[F.when(ok, c).alias(name) for name, c in fields.items()])


def parse_search_responses(calls: DataFrame) -> DataFrame:
    """Status and first-hit fields of every logged call."""
    return parse_calls(calls).select(
        "request_id", "provider_id", "run_date", "status", "places_id", "rating", "reviews_count"
    )


def ratings_from_parsed(parsed: DataFrame, run_date: str, rating_source: str = RATING_SOURCE) -> DataFrame:
    """Ratings file rows from parsed calls of one run: one per ok call,
    repeats and retries kept, stamped with the source label and the run as fetched_at."""
    return parsed.where((F.col("run_date") == F.lit(run_date)) & (F.col("status") == "ok")).select(
        "provider_id",
        "rating",
        "reviews_count",
        F.lit(rating_source).alias("rating_source"),
        "places_id",
        F.to_date(F.lit(run_date)).alias("fetched_at"),
    )


def fetched_ratings(calls: DataFrame, run_date: str, rating_source: str = RATING_SOURCE) -> DataFrame:
    """Ratings file rows of one run straight from its logged calls."""
    run_calls = calls.where(F.col("run_date") == F.lit(run_date))
    return ratings_from_parsed(parse_calls(run_calls), run_date, rating_source).select(*RATINGS_FILE_COLUMNS)


def lookup_rejects(calls: DataFrame, run_date: str) -> DataFrame:
    """Calls of one run that found no match or failed."""
    classified = classify_calls(calls.where(F.col("run_date") == F.lit(run_date)))
    return classified.where(F.col("status") != "ok").select(
        "request_id", "provider_id", "text_query", "status"
    )


def lookup_status_summary(calls: DataFrame) -> DataFrame:
    """Calls and distinct providers per run and outcome."""
    return (
        classify_calls(calls)
        .groupBy("run_date", "status")
        .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("provider_id").alias("distinct_providers"))
    )


def search_hit_candidates(calls: DataFrame) -> DataFrame:
    """Every non-empty object hit of every ok call with its 1-based rank
    (NULL elements count towards the rank) and its typed fields."""
    # No filter on the status: Spark would move it to the scan and parse the body again for each of its conditions.
    places = F.when(F.col("status") == "ok", F.try_variant_get("_v", "$.places", "array<variant>"))
    hits = classify_calls(calls).select("request_id", F.posexplode(places).alias("_pos", "_hit"))
    hits = hits.where(
        (variant_kind(F.col("_hit")) == "object")
        & (F.size(F.try_variant_get("_hit", "$", "map<string,variant>")) > 0)
    )
    fields = hit_fields(F.col("_hit"))
    return hits.select(
        "request_id",
        (F.col("_pos") + 1).cast("int").alias("hit_rank"),
        *[c.alias(name) for name, c in fields.items()],
    )


def search_name_mismatch(calls: DataFrame) -> DataFrame:
    """Ok calls whose first hit's name, trimmed and lower-cased, is missing or
    not a prefix of the trimmed, lower-cased search text."""
    ok = classify_calls(calls).where(F.col("status") == "ok")
    hit_name = hit_fields(F.col("_first"))["hit_name"]
    named = ok.withColumn("hit_name", hit_name)
    wanted = F.lower(strip_white_space(F.col("text_query")))
    got = F.lower(strip_white_space(F.col("hit_name")))
    mismatch = F.col("hit_name").isNull() | ~F.startswith(wanted, got)
    return named.where(mismatch).select("request_id", "provider_id", "run_date", "text_query", "hit_name")


def lookup_retry_report(calls: DataFrame) -> DataFrame:
    """List rows searched more than once in a run: calls, and the status of
    the earliest and latest call (equal times ordered by request_id)."""
    classified = classify_calls(calls)
    key = F.struct("requested_at", "request_id", "status")
    return (
        classified.groupBy("run_date", "provider_id", "text_query")
        .agg(F.count(F.lit(1)).alias("calls"), F.min(key).alias("_first"), F.max(key).alias("_last"))
        .where(F.col("calls") >= 2)
        .select(
            "run_date",
            "provider_id",
            "text_query",
            "calls",
            F.col("_first.status").alias("first_status"),
            F.col("_last.status").alias("last_status"),
        )
    )


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    """Calls and timeouts per UTC hour of requested_at and outcome."""
    classified = classify_calls(calls)
    return classified.groupBy(
        F.date_trunc("hour", F.col("requested_at")).alias("window_start"), "status"
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).alias("timeouts"),
    )


def repeated_search_queries(providers: DataFrame) -> DataFrame:
    """Search texts built from two or more list rows of a run: the calls a cache would save."""
    return (
        with_search_text(providers)
        .groupBy("run_date", "text_query")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("provider_id").alias("distinct_providers"))
        .where(F.col("rows") >= 2)
    )
