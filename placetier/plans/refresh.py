"""The daily refresh: land a run's ratings, model Silver and Gold, check, export.

Folder layout under a warehouse root (any Hadoop-compatible path):

    data/bronze/<d>/ratings.csv/                     the run's fetched ratings (CSV files, one unless there are many rows)
    data/bronze/<d>/locations.csv/                   the run's fetched locations, where details calls are logged
    reports/lookup_rejects/run_date=<d>/             calls that found no match or failed
    bronze/ratings/source=<s>/run_date=<d>/          landed ratings history (CSV)
    bronze/locations/source=<s>/run_date=<d>/        landed details locations (CSV)
    bronze/_versions/locations_load-*/               versions of the typed snapshot of a run's locations
    gold/_versions/provider_map_tmp-*/               versions of the materialized map
    exports/provider_directory/<d>/provider_map.csv  the dashboard export

Every step replaces only its own outputs, so a refresh stopped after any step
and run again ends in the same state as one clean run; the export is renamed
into place only once complete, so an earlier export stays until then.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier import schemas
from placetier.functions.search import RATING_SOURCE
from placetier.operators.directory import conform_locations, fill_missing_contacts, gathered_map, resolve_place_details
from placetier.operators.details import parse_details, places_found
from placetier.operators.enrich import (
    LoggedCalls,
    OpenTransport,
    details_requests,
    found_contacts,
    place_details,
    responses_once,
    search_requests,
)
from placetier.operators.lookups import parse_calls, ratings_from_parsed
from placetier.sources import catalog, files, history
from placetier.sources.catalog import Layers

log = logging.getLogger(__name__)

RATINGS_SOURCE_LABEL = "google_places"
LOCATIONS_SOURCE_LABEL = "places_details"

STEPS = [
    "fetch_ratings",
    "land_ratings",
    "register_history",
    "land_locations",
    "publish_views",
    "gate_and_materialize",
    "export",
]


class StoppedAfter(Exception):
    """Raised when a refresh is asked to stop after a given step."""


@dataclass(frozen=True)
class Warehouse:
    """Where a refresh keeps its files and how it names its catalog objects."""

    root: str
    layers: Layers = field(default_factory=Layers)
    # File format of the landed ratings history: "csv" as fetched, or "parquet"
    # for faster scans of a large history. The day's ratings file stays CSV.
    history_format: str = "csv"
    # An existing ratings history (Parquet with source and run_date columns) that
    # the landed partitions overlay; it is read, never copied or changed.
    base_history: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def ratings_root(self) -> str:
        return self.path("bronze", "ratings")

    @property
    def locations_root(self) -> str:
        return self.path("bronze", "locations")

    def day_ratings_file(self, run_date: str) -> str:
        return self.path("data", "bronze", run_date, "ratings.csv")

    def calls_path(self, run_date: str) -> str:
        return self.path("bronze", "search_calls", f"run_date={run_date}")

    def rejects_path(self, run_date: str) -> str:
        return self.path("reports", "lookup_rejects", f"run_date={run_date}")

    def export_file(self, run_date: str) -> str:
        return self.path("exports", "provider_directory", run_date, "provider_map.csv")

    def table(self, layer: str, name: str) -> str:
        return f"{getattr(self.layers, layer)}.{name}"


@dataclass
class RefreshInputs:
    """Input tables of a refresh, and the services it may call instead of reading them."""

    providers: DataFrame
    search_responses: DataFrame | None
    locations: DataFrame | None
    providers_path: str
    # Becomes the run's provider list if it has none.
    default_providers: list[tuple] | None = None
    # Found contacts: they fill missing phones and websites of the list.
    contacts: DataFrame | None = None
    # Called once per list row instead of reading search_responses.
    search: OpenTransport | LoggedCalls | None = None
    # Called once per matched place instead of reading locations; what it finds fills missing contacts too.
    details: OpenTransport | LoggedCalls | None = None
    # Calls in flight at the same time.
    concurrency: int = 8


def seed_providers_if_absent(
    providers: DataFrame, run_date: str, default_rows: list[tuple], target_path: str
) -> DataFrame:
    """The run's provider list; only when it has none, write ``default_rows`` as that run's list.

    Existing input is never changed, and an existing seed file is never overwritten.
    """
    spark = providers.sparkSession
    listed = providers.where(F.col("run_date") == F.lit(run_date)).select(*schemas.PROVIDER_COLUMNS)
    if listed.limit(1).count() > 0:
        return listed
    seed = spark.createDataFrame(default_rows, schemas.columns(
        "provider_id string, display_name string, category string, website string, phone string"))
    if not files.path_exists(spark, target_path):
        files.export_single_csv(seed, target_path)
    return files.read_csv(spark, target_path, seed.schema)


def prepare_list(spark: SparkSession, wh: Warehouse, inputs: RefreshInputs, run_date: str) -> RefreshInputs:
    """Inputs with the run's provider list seeded and its contacts filled, as far as they ask for it."""
    listed = inputs.providers.where(F.col("run_date") == F.lit(run_date))
    seeding = inputs.default_providers is not None and listed.limit(1).count() == 0
    if not seeding and inputs.contacts is None:
        return inputs
    if seeding:
        seed = seed_providers_if_absent(
            listed, run_date, inputs.default_providers, wh.path("data", "bronze", run_date, "providers.csv")
        )
        listed = seed.withColumn("city", F.lit(None).cast("string")).withColumn("run_date", F.lit(run_date))
    if inputs.contacts is not None:
        listed = fill_missing_contacts(listed, inputs.contacts, run_date)
    path = wh.path("bronze", "provider_lists", f"run_date={run_date}")
    return replace(inputs, providers=files.write_parquet_replacing(listed, path), providers_path=path)


def search_calls(wh: Warehouse, inputs: RefreshInputs, run_date: str) -> DataFrame:
    """The run's search calls: logged ones, or those made now through the search service."""
    if inputs.search is None:
        return inputs.search_responses
    requests = search_requests(inputs.providers.where(F.col("run_date") == F.lit(run_date)))
    return responses_once(requests, inputs.search, inputs.concurrency, wh.path("bronze", "search_service", run_date))


def with_place_details(spark: SparkSession, wh: Warehouse, inputs: RefreshInputs, run_date: str) -> RefreshInputs:
    """Inputs with the run's locations and contacts: given ones, or those of the matched places from the details service."""
    if inputs.details is None:
        return inputs
    matches = spark.read.parquet(wh.calls_path(run_date)).where("status = 'ok'")
    folder = wh.path("bronze", "details_service", run_date)
    responses = responses_once(details_requests(matches, run_date), inputs.details, inputs.concurrency, folder)
    locations = resolve_place_details(matches, place_details(responses), run_date, LOCATIONS_SOURCE_LABEL)
    filled = fill_missing_contacts(inputs.providers, found_contacts(matches, responses, run_date), run_date)
    path = wh.path("bronze", "filled_lists", f"run_date={run_date}")
    return replace(inputs, locations=locations, providers=files.write_parquet_replacing(filled, path), providers_path=path)


def write_ratings_file(df: DataFrame, file_path: str) -> DataFrame:
    """Write one run's ratings as a single headered CSV with the fixed column
    order (header even with no rows, NULL as an empty field) and read it back."""
    files.export_single_csv(df.select(*schemas.RATINGS_FILE_COLUMNS), file_path)
    return files.read_csv(df.sparkSession, file_path, schemas.RATINGS_FILE)


def fetch_ratings_step(wh: Warehouse, calls: DataFrame, run_date: str) -> DataFrame:
    """Turn a run's logged calls into its ratings files and a rejects report.

    The calls are parsed once and stored; the ratings and the rejects
    report are both derived from that stored copy.
    """
    spark = calls.sparkSession
    run_calls = calls.where(F.col("run_date") == F.lit(run_date))
    stored = files.write_parquet_replacing(
        parse_calls(run_calls), wh.calls_path(run_date)
    )
    rejects = stored.where(F.col("status") != "ok").select("request_id", "provider_id", "text_query", "status")
    files.write_parquet_replacing(rejects, wh.rejects_path(run_date))
    outcomes = {r["status"]: r["calls"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("calls")).collect()}
    log.info("run %s lookups: %s; rejects at %s", run_date, outcomes, wh.rejects_path(run_date))
    ratings = ratings_from_parsed(stored, run_date, RATING_SOURCE).select(*schemas.RATINGS_FILE_COLUMNS)
    return files.read_csv(spark, files.write_csv_replacing(ratings, wh.day_ratings_file(run_date)), schemas.RATINGS_FILE)


def fetch_details_step(wh: Warehouse, calls: DataFrame, run_date: str) -> DataFrame:
    """Turn a run's logged details calls into its locations files, and report the failed ones.

    Returns the found places with their contacts. The calls are parsed once and stored.
    """
    parsed = parse_details(calls.where(F.col("run_date") == F.lit(run_date))).drop("body")
    stored = files.write_parquet_replacing(parsed, wh.path("bronze", "details_calls", f"run_date={run_date}"))
    # The folder name holds the run.
    stored = stored.withColumn("run_date", F.lit(run_date))
    failed = stored.where("not ok").select("request_id", "provider_id", "place_id", "http_status")
    report = files.write_parquet_replacing(failed, wh.path("reports", "details_rejects", f"run_date={run_date}"))
    log.info("run %s: %d details calls failed", run_date, report.count())
    found = places_found(stored, run_date)
    files.write_csv_replacing(found.select(*schemas.LOCATION_COLUMNS), wh.path("data", "bronze", run_date, "locations.csv"))
    return found


def land_ratings_step(spark: SparkSession, wh: Warehouse, run_date: str) -> str:
    """Replace the history partition of the run with the rows of its ratings file.

    They come from the stored calls that the file was written from, so large runs land in parallel.
    """
    rows = ratings_from_parsed(spark.read.parquet(wh.calls_path(run_date)), run_date, RATING_SOURCE)
    return history.land_partition(
        rows, wh.ratings_root, RATINGS_SOURCE_LABEL, run_date, schemas.RATINGS_FILE_COLUMNS, fmt=wh.history_format
    )


def register_history_step(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register the ratings history as ``bronze.ratings_ext``.

    Without a base history it is the table of landed partitions. With one,
    the landed partitions get their own table and ``ratings_ext`` is a view
    in which they replace the base rows of the same (source, run_date).
    """
    catalog.ensure_layers(spark, wh.root, wh.layers)
    files.make_folder(spark, wh.ratings_root)
    if wh.base_history is None:
        return history.register_history_table(
            spark, wh.table("bronze", "ratings_ext"), wh.ratings_root, schemas.RATINGS_FILE, fmt=wh.history_format
        )
    history.register_history_table(
        spark, wh.table("bronze", "ratings_landed"), wh.ratings_root, schemas.RATINGS_FILE, fmt=wh.history_format
    )
    catalog.register_parquet_table(spark, wh.table("bronze", "ratings_base"), wh.base_history)
    partitions = history.store_landed_partitions(spark, wh.ratings_root)
    catalog.register_parquet_table(spark, wh.table("bronze", "ratings_landed_partitions"), partitions)
    return history.register_history_view(
        spark,
        wh.table("bronze", "ratings_ext"),
        wh.table("bronze", "ratings_base"),
        wh.table("bronze", "ratings_landed"),
        wh.table("bronze", "ratings_landed_partitions"),
        [f.name for f in schemas.RATINGS.fields],
    )


LOCATION_FILE_COLUMNS = [c for c in schemas.LOCATION_COLUMNS if c not in ("source", "run_date")]


def land_locations_step(spark: SparkSession, wh: Warehouse, locations: DataFrame, run_date: str) -> DataFrame:
    """Land the run's details locations, then load them into the typed snapshot table.

    The snapshot is read back from the landed files with a declared schema
    (postal codes stay text), source and run_date taken from the folder names.
    """
    catalog.ensure_layers(spark, wh.root, wh.layers)
    run_rows = locations.where(F.col("run_date") == F.lit(run_date))
    history.land_run(run_rows, wh.locations_root, run_date, LOCATION_FILE_COLUMNS)
    return load_locations_snapshot(spark, wh, run_date)


def load_locations_snapshot(spark: SparkSession, wh: Warehouse, run_date: str) -> DataFrame:
    """Typed snapshot of one run's landed locations, replacing the previous snapshot."""
    landed = history.scan_history(spark, wh.locations_root, schemas.LOCATIONS)
    run_rows = conform_locations(landed.where(F.col("run_date") == F.lit(run_date)))
    return catalog.materialize(
        spark, run_rows, wh.table("bronze", "locations_load"), wh.path("bronze", "locations_load")
    )


def publish_views_step(spark: SparkSession, wh: Warehouse, inputs: RefreshInputs, run_date: str) -> DataFrame:
    catalog.ensure_layers(spark, wh.root, wh.layers)
    providers_table = wh.table("bronze", "providers")
    catalog.register_parquet_table(spark, providers_table, inputs.providers_path)
    return catalog.publish_layer_views(
        spark, wh.root, run_date,
        ratings_table=wh.table("bronze", "ratings_ext"),
        locations_table=wh.table("bronze", "locations_load"),
        providers_table=providers_table,
        layers=wh.layers,
    )


def gate_and_materialize_step(spark: SparkSession, wh: Warehouse, run_date: str) -> DataFrame:
    """Compute the map once into staging, fail if it is empty, then swap it in.

    The map is computed a single time; the gate counts the staged Parquet
    (from its metadata) and only a passing map becomes the Gold table.
    """
    map_view = spark.table(wh.table("gold", "provider_map_v"))
    version = files.version_path(wh.path("gold", "provider_map_tmp"))
    stored = files.write_parquet(map_view, version)
    catalog.row_count_gate(stored, run_date).collect()
    catalog.register_parquet_table(spark, wh.table("gold", "provider_map_tmp"), version)
    return spark.table(wh.table("gold", "provider_map_tmp"))


def export_step(spark: SparkSession, wh: Warehouse, run_date: str) -> str:
    """Write the map as one file, from the views that the stored map was computed from."""
    listed, geo = spark.table(wh.table("gold", "provider_directory_tiered_v")), spark.table(wh.table("silver", "provider_geo_v"))
    return files.export_single_csv(gathered_map(listed, geo), wh.export_file(run_date), gathered=True)


def read_export(spark: SparkSession, file_path: str) -> DataFrame:
    """Rows of an exported map file, typed as the map."""
    return files.read_csv(spark, file_path, schemas.PROVIDER_MAP)


def daily_refresh(
    spark: SparkSession,
    wh: Warehouse,
    inputs: RefreshInputs,
    run_date: str,
    until: str | None = None,
) -> DataFrame:
    """Run the refresh for ``run_date``; with ``until`` stop after that step.

    Returns the materialized Gold map. Fails before the export when the map
    is empty or a located row of the run has an impossible coordinate. Responses
    of the services are stored, so running again calls none of them again.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}; steps are {STEPS}")

    started = time.perf_counter()

    def done(step: str) -> None:
        log.info("run %s: %s done after %.1f s", run_date, step, time.perf_counter() - started)
        if until == step:
            raise StoppedAfter(step)

    inputs = prepare_list(spark, wh, inputs, run_date)
    fetch_ratings_step(wh, search_calls(wh, inputs, run_date), run_date)
    done("fetch_ratings")
    land_ratings_step(spark, wh, run_date)
    done("land_ratings")
    register_history_step(spark, wh)
    done("register_history")
    inputs = with_place_details(spark, wh, inputs, run_date)
    land_locations_step(spark, wh, inputs.locations, run_date)
    done("land_locations")
    publish_views_step(spark, wh, inputs, run_date)
    done("publish_views")
    gate_and_materialize_step(spark, wh, run_date)
    done("gate_and_materialize")
    export_step(spark, wh, run_date)
    done("export")
    return spark.table(wh.table("gold", "provider_map_tmp"))
