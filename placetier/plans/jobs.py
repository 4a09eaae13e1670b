"""Storage, catalog and refresh jobs of the daily pipeline, one per step and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier import schemas
from placetier.operators import business, directory
from placetier.operators.enrich import LoggedCalls, responses_once, search_requests
from placetier.operators.lookups import parse_calls, ratings_from_parsed
from placetier.plans import refresh
from placetier.plans.refresh import RefreshInputs, Warehouse
from placetier.session import job, new_work_dir
from placetier.sources import catalog, files, history, tables


def new_warehouse(
    spark: SparkSession, tables_dir: str, job_name: str, history_format: str = "csv", copy_history: bool = True
) -> tuple[Warehouse, RefreshInputs]:
    """A fresh warehouse over the input tables.

    With ``copy_history`` the ratings table is imported into the landed
    layout; without it the ratings table stays where it is as the base
    history that landed partitions overlay (nothing is copied).
    """
    base = None if copy_history else f"{tables_dir.rstrip('/')}/ratings.parquet"
    wh = Warehouse(new_work_dir(spark, job_name), history_format=history_format, base_history=base)
    if copy_history:
        history.land_history(tables.ratings(spark, tables_dir), wh.ratings_root, fmt=history_format)
    inputs = RefreshInputs(
        providers=tables.providers(spark, tables_dir),
        search_responses=tables.search_responses(spark, tables_dir),
        locations=tables.locations(spark, tables_dir),
        providers_path=f"{tables_dir.rstrip('/')}/providers.parquet",
    )
    return wh, inputs


@job
def run_fetch_ratings(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest searched run's ratings file (rows read back) and its rejects report."""
    calls = tables.search_responses(spark, tables_dir)
    wh = Warehouse(new_work_dir(spark, "fetch_ratings"))
    return refresh.fetch_ratings_step(wh, calls, run_date or tables.newest_run(calls))


@job
def run_land_ratings_partition(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """History after landing the newest searched run's fetched ratings twice (a rerun)."""
    wh, inputs = new_warehouse(spark, tables_dir, "land_ratings_partition", copy_history=False)
    d = run_date or tables.newest_run(inputs.search_responses)
    refresh.fetch_ratings_step(wh, inputs.search_responses, d)
    for _ in range(2):
        refresh.land_ratings_step(spark, wh, d)
    return history.history_with_landings(spark, tables.ratings(spark, tables_dir), wh.ratings_root, schemas.RATINGS)


@job
def run_write_ratings_file(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest landed run's ratings written as its ratings file and read back."""
    ratings = tables.ratings(spark, tables_dir).where(F.col("source") == refresh.RATINGS_SOURCE_LABEL)
    d = run_date or tables.newest_run(ratings)
    wh = Warehouse(new_work_dir(spark, "write_ratings_file"))
    rows = ratings.where(F.col("run_date") == d).select(*schemas.RATINGS_FILE_COLUMNS)
    return refresh.write_ratings_file(rows, wh.day_ratings_file(d))


@job
def run_load_locations_snapshot(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest list run's locations landed and loaded into the typed snapshot table."""
    wh = Warehouse(new_work_dir(spark, "load_locations_snapshot"))
    d = run_date or tables.newest_run(tables.providers(spark, tables_dir))
    return refresh.land_locations_step(spark, wh, tables.locations(spark, tables_dir), d)


@job
def run_publish_layer_views(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Register the landed history and the newest run's locations, publish the
    Silver and Gold views, and return the Gold map view."""
    wh, inputs = new_warehouse(spark, tables_dir, "publish_layer_views", copy_history=False)
    d = run_date or tables.newest_run(inputs.providers)
    refresh.register_history_step(spark, wh)
    refresh.land_locations_step(spark, wh, inputs.locations, d)
    return refresh.publish_views_step(spark, wh, inputs, d)


def _newest_map(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> tuple[str, DataFrame]:
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    return d, directory.provider_map(
        providers, tables.ratings(spark, tables_dir), tables.locations(spark, tables_dir), d
    )


@job
def run_materialize_provider_map(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Store the newest run's map as the Gold map table and return the stored rows."""
    _, map_rows = _newest_map(spark, tables_dir, run_date)
    wh = Warehouse(new_work_dir(spark, "materialize_provider_map"))
    catalog.ensure_layers(spark, wh.root, wh.layers)
    return catalog.materialize(spark, map_rows, wh.table("gold", "provider_map_tmp"), wh.path("gold", "provider_map_tmp"))


@job
def run_export_provider_map_csv(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Export the newest run's map as one CSV file and return its rows read back."""
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    listed = directory.tiered_directory(providers, tables.ratings(spark, tables_dir), d)
    map_rows = directory.gathered_map(listed, directory.provider_geo(tables.locations(spark, tables_dir), d))
    wh = Warehouse(new_work_dir(spark, "export_provider_map_csv"))
    path = files.export_single_csv(map_rows, wh.export_file(d), gathered=True)
    return refresh.read_export(spark, path)


@job
def run_row_count_gate(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Row count of the newest run's map; evaluating it fails when the map is empty."""
    d, map_rows = _newest_map(spark, tables_dir, run_date)
    return catalog.row_count_gate(map_rows, d)


@job
def run_seed_providers_if_absent(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest run's provider list, seeding an empty list only if it had none."""
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    wh = Warehouse(new_work_dir(spark, "seed_providers_if_absent"))
    return refresh.seed_providers_if_absent(providers, d, [], wh.path("data", "bronze", d, "providers.csv"))


@job
def run_daily_refresh(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Whole refresh for the newest searched run; returns the materialized Gold map.

    The ratings table is the base history; the run's fetched ratings are
    landed in Parquet and replace the base rows of that run's partition.
    """
    wh, inputs = new_warehouse(spark, tables_dir, "daily_refresh", history_format="parquet", copy_history=False)
    d = run_date or tables.newest_run(inputs.search_responses)
    return refresh.daily_refresh(spark, wh, inputs, d)


@job
def run_restart_daily_refresh(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """A refresh stopped after several steps and rerun; returns the exported rows.

    The newest searched run is refreshed with stops after landing, after
    publishing the views and after materializing, then run through; then
    stopped once more right after fetching and run through again.
    """
    wh, inputs = new_warehouse(
        spark, tables_dir, "restart_daily_refresh", history_format="parquet", copy_history=False
    )
    d = run_date or tables.newest_run(inputs.search_responses)
    for until in ["land_ratings", "publish_views", "gate_and_materialize", None, "fetch_ratings", None]:
        try:
            refresh.daily_refresh(spark, wh, inputs, d, until=until)
        except refresh.StoppedAfter:
            pass
    return refresh.read_export(spark, wh.export_file(d))


def backfill_provider_maps(
    providers: DataFrame, ratings: DataFrame, locations: DataFrame, export_root: str, failed_path: str
) -> DataFrame:
    """Recompute every run's map in one job and export one folder per successful run.

    Exports land at ``<export_root>/run_date=<r>/`` (headered CSV); runs with an
    impossible coordinate are written to ``failed_path`` instead. Returns the
    exported rows read back, with run_date.
    """
    spark = providers.sparkSession
    failed = files.write_parquet_replacing(directory.invalid_coordinate_runs(locations), failed_path)
    maps, _ = directory.provider_maps_all_runs(providers, ratings, locations, failed=failed)
    staged = files.staging_path(export_root)
    files.write_csv(maps, staged, partition_by=["run_date"])
    files.replace_folder(spark, staged, export_root)
    return files.read_csv(
        spark, export_root, schemas.columns(
            ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PROVIDER_MAP.fields) + ", run_date string"
        ),
        basePath=export_root,
    )


@job
def run_backfill_provider_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's provider map recomputed with the full ratings history."""
    wh = Warehouse(new_work_dir(spark, "backfill_provider_maps"))
    return backfill_provider_maps(
        tables.providers(spark, tables_dir),
        tables.ratings(spark, tables_dir),
        tables.locations(spark, tables_dir),
        wh.path("exports", "provider_directory_backfill"),
        wh.path("reports", "backfill_failed_runs"),
    )


@job
def run_details_to_locations(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Location rows for the places matched in the newest landed run, from stored details.

    The matched places are the places_id values landed for that run; their
    address and coordinates come from the newest details record of each place.
    The rows are written as the run's landed locations and returned read back.
    """
    ratings = tables.ratings(spark, tables_dir).where(F.col("source") == refresh.RATINGS_SOURCE_LABEL)
    d = run_date or tables.newest_run(ratings)
    matches = ratings.where(F.col("run_date") == d)
    rows = directory.resolve_place_details(
        matches, tables.locations(spark, tables_dir), d, refresh.LOCATIONS_SOURCE_LABEL
    )
    wh = Warehouse(new_work_dir(spark, "details_to_locations"))
    history.land_run(rows, wh.locations_root, d, refresh.LOCATION_FILE_COLUMNS)
    landed = history.scan_history(spark, wh.locations_root, schemas.LOCATIONS)
    return landed.select(*schemas.LOCATION_COLUMNS)


@job
def run_fetch_place_details(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Locations and contacts found by the newest run's logged details calls; writes its locations file and a report of failed calls."""
    calls = tables.details_responses(spark, tables_dir)
    wh = Warehouse(new_work_dir(spark, "fetch_place_details"))
    return refresh.fetch_details_step(wh, calls, run_date or tables.newest_run(calls))


@job
def run_live_refresh(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Whole refresh of the newest searched run through the two place services, which answer from the logged calls.

    Every list row is searched and the details of every matched place are asked for. They give the run's ratings, locations and missing contacts.
    """
    wh, inputs = new_warehouse(spark, tables_dir, "live_refresh", history_format="parquet", copy_history=False)
    d = run_date or tables.newest_run(inputs.search_responses)
    searches = inputs.search_responses.where(F.col("run_date") == d)
    details = tables.details_responses(spark, tables_dir).where(F.col("run_date") == d)
    live = refresh.replace(
        inputs, search_responses=None, locations=None, default_providers=[], search=LoggedCalls(searches), details=LoggedCalls(details, "place_id")
    )
    return refresh.daily_refresh(spark, wh, live, d)


@job
def run_publish_map_release(spark: SparkSession, tables_dir: str, run_date: str | None = None, max_rows: int = 1000) -> DataFrame:
    """The newest run's map exported as several files that replace the export of the run before it all at once; read back."""
    providers = tables.providers(spark, tables_dir)
    newest, *before = tables.newest_runs(providers, 2)
    folder = f"{new_work_dir(spark, 'publish_map_release')}/exports/provider_directory"
    for d in [*before, run_date or newest]:
        files.publish_release(_newest_map(spark, tables_dir, d)[1], folder, max_rows)
    return files.read_release(spark, folder, schemas.PROVIDER_MAP)


@job
def run_business_directory(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The newest run's map with one row for each business; list rows without an id of their own go to a review table."""
    providers = tables.providers(spark, tables_dir)
    d = run_date or tables.newest_run(providers)
    review = f"{new_work_dir(spark, 'business_directory')}/review/run_date={d}"
    files.write_parquet_replacing(business.rows_to_review(providers, d), review)
    return business.business_directory(providers, tables.ratings(spark, tables_dir), tables.locations(spark, tables_dir), d)


@job
def run_wrong_hit_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated places whose name fits another provider matched to the same place better."""
    return business.wrong_hit_candidates(
        tables.ratings(spark, tables_dir), tables.providers(spark, tables_dir), tables.search_responses(spark, tables_dir)
    )


class Stopped(Exception):
    """Ends a job on purpose, to start it again."""


@job
def run_resume_lookups(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Search every list row of the newest searched run, stop when half of the answers are stored, and go on; answers come from the logged calls.

    ``attempt`` tells whether an answer was stored before the stop (1) or after it (2).
    """
    calls = tables.search_responses(spark, tables_dir)
    d = run_date or tables.newest_run(calls)
    listed = tables.providers(spark, tables_dir).where(F.col("run_date") == d)
    service, folder = LoggedCalls(calls.where(F.col("run_date") == d)), new_work_dir(spark, "resume_lookups")
    part_rows = max(1, listed.count() // 8)

    def stop_halfway(stored: int, parts: int) -> None:
        if 2 * stored >= parts > 1:
            raise Stopped(f"{stored} of {parts} parts are answered")

    try:
        responses_once(search_requests(listed), service, 8, folder, part_rows, stop_halfway)
    except Stopped:
        pass
    return responses_once(search_requests(listed), service, 8, folder, part_rows).select(
        "provider_id", "text_query", "http_status", "body", "attempt"
    )


@job
def run_complete_provider_map(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The refreshed map of the newest searched run, in which list rows without an id of their own show their own search hit."""
    providers, calls = tables.providers(spark, tables_dir), tables.search_responses(spark, tables_dir)
    d = run_date or tables.newest_run(calls)
    refreshed = run_daily_refresh(spark, tables_dir, run_date=d)
    return refreshed.where(business.has_own_id()).unionByName(business.placed_by_own_search(providers, calls, d))


@job
def run_provider_directory_diff(spark: SparkSession, tables_dir: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """Providers whose tier, rating or radius flag changed between the map exports of the two newest runs."""
    providers, ratings, locations = (f(spark, tables_dir) for f in (tables.providers, tables.ratings, tables.locations))
    newest = tables.newest_runs(providers, 2)
    runs = before or newest[-1], after or newest[0]
    maps = [directory.provider_map(providers, ratings.where(F.col("run_date") <= d), locations, d) for d in runs]
    return directory.map_changes(*maps)


def catch_up_refresh(spark: SparkSession, wh: Warehouse, inputs: RefreshInputs, ratings: DataFrame) -> DataFrame:
    """Refresh all runs whose calls are logged but not landed, each as if on its day; returns their maps.

    The calls are parsed once and land as one ratings partition for each run. All maps are computed in one job, then each
    run's export is written. Failed lookups, and runs without a map, are reported.
    """
    searched = {r[0] for r in inputs.search_responses.select("run_date").distinct().collect()}
    landed = {r[0] for r in ratings.where(F.col("source") == refresh.RATINGS_SOURCE_LABEL).select("run_date").distinct().collect()}
    pending = sorted(searched - landed)
    calls = files.write_parquet_replacing(
        parse_calls(inputs.search_responses.where(F.col("run_date").isin(pending))), wh.path("bronze", "pending_calls")
    )
    rejects = calls.where("status != 'ok'").select("run_date", "request_id", "provider_id", "text_query", "status")
    files.write_parquet_replacing(rejects, wh.path("reports", "pending_rejects"))
    for d in pending:
        history.land_partition(
            ratings_from_parsed(calls, d), wh.ratings_root, refresh.RATINGS_SOURCE_LABEL, d, schemas.RATINGS_FILE_COLUMNS, fmt="parquet"
        )
    fetched = history.scan_history(spark, wh.ratings_root, schemas.RATINGS, fmt="parquet")
    listed, geo, failed = directory.listings_as_of_runs(inputs.providers, ratings, fetched, inputs.locations, pending)
    listed = files.write_parquet_replacing(listed, wh.path("gold", "pending_directory"))
    geo = files.write_parquet_replacing(geo, wh.path("silver", "pending_geo"))
    stored = files.write_parquet_replacing(directory.map_of_runs(listed, geo), wh.path("gold", "pending_maps"), partition_by=["run_date"])
    stored = stored.select(*schemas.PROVIDER_MAP_COLUMNS, "run_date")
    done = {r[0] for r in stored.select("run_date").distinct().collect()}
    reasons = dict(failed.collect())
    report = [(d, reasons.get(d, 0)) for d in pending if d not in done]
    files.write_parquet_replacing(
        spark.createDataFrame(report, "run_date string, invalid_rows bigint"), wh.path("reports", "pending_failed_runs")
    )
    for d in sorted(done):
        of_run = [df.where(F.col("run_date") == d).drop("run_date") for df in (listed, geo)]
        files.export_single_csv(directory.gathered_map(*of_run), wh.export_file(d), gathered=True)
    return stored


@job
def run_catch_up_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maps of all runs whose search calls are logged but not landed yet, each as it would have been on its day."""
    wh, inputs = new_warehouse(spark, tables_dir, "catch_up_refresh", history_format="parquet", copy_history=False)
    return catch_up_refresh(spark, wh, inputs, tables.ratings(spark, tables_dir))
