"""Command line: run one job or the daily refresh.

    python -m placetier list
    python -m placetier job NAME TABLES_DIR OUTPUT_DIR [--format parquet|csv] [--run-date YYYY-MM-DD]
    python -m placetier refresh TABLES_DIR WAREHOUSE_DIR [--run-date YYYY-MM-DD]
        [--until STEP] [--history-format csv|parquet] [--base-history PATH]
        [--seed-list CSV] [--fill-contacts] [--search-url URL] [--details-url URL]

``job`` runs ``run_NAME`` from ``placetier.plans`` and writes its result to
OUTPUT_DIR, which must not exist yet. ``refresh`` runs the daily refresh into a warehouse folder that
keeps its history between runs (the first run imports the ratings table).
Submit with ``spark-submit -m placetier ...`` or run under a local master.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import placetier.plans as plans
from placetier.session import build_session, configure


def available_jobs() -> dict[str, object]:
    """Every ``run_<name>`` job in ``placetier.plans``, by name."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"placetier.plans.{info.name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    from pyspark.sql import functions as F

    from placetier import schemas
    from placetier.operators.enrich import details_transport, http_transport
    from placetier.plans.refresh import RefreshInputs, Warehouse, daily_refresh
    from placetier.sources import files, history, tables

    wh = Warehouse(args.warehouse, history_format=args.history_format, base_history=args.base_history)
    seed = args.seed_list and files.scan_csv_by_header(spark, args.seed_list, schemas.PROVIDER_COLUMNS).collect()
    inputs = RefreshInputs(
        providers=tables.providers(spark, args.tables),
        search_responses=tables.search_responses(spark, args.tables),
        locations=tables.locations(spark, args.tables),
        providers_path=f"{args.tables.rstrip('/')}/providers.parquet",
        default_providers=seed,
        contacts=tables.place_contacts(spark, args.tables) if args.fill_contacts else None,
        search=args.search_url and http_transport(args.search_url, args.key_variable),
        details=args.details_url and details_transport(args.details_url, args.key_variable),
    )
    if args.base_history is None and not files.path_exists(spark, wh.ratings_root):
        history.land_history(tables.ratings(spark, args.tables), wh.ratings_root, fmt=args.history_format)
    run_date = args.run_date or tables.newest_run(inputs.search_responses)
    dt.date.fromisoformat(run_date)
    result = daily_refresh(spark, wh, inputs, run_date, until=args.until)
    tiers = result.groupBy("tier").agg(F.count(F.lit(1)).alias("rows")).collect()
    print(f"refreshed {run_date}: " + ", ".join(f"{r.tier}={r.rows}" for r in sorted(tiers)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="placetier")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name")
    job.add_argument("tables")
    job.add_argument("output")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    job.add_argument("--run-date", help="the run to report on, for jobs of a single run (default: from the data)")
    ref = sub.add_parser("refresh", help="run the daily refresh")
    ref.add_argument("tables")
    ref.add_argument("warehouse")
    ref.add_argument("--run-date")
    ref.add_argument("--until")
    ref.add_argument("--history-format", default="parquet", choices=["csv", "parquet"])
    ref.add_argument(
        "--base-history",
        help="existing ratings history (Parquet) to overlay instead of importing TABLES_DIR/ratings.parquet",
    )
    ref.add_argument("--seed-list", help="CSV that becomes the run's provider list if it has none (a short list)")
    ref.add_argument("--fill-contacts", action="store_true", help="fill missing phones and websites from place_contacts")
    ref.add_argument("--search-url", help="search service to call instead of reading logged calls; needs --run-date")
    ref.add_argument("--details-url", help="place-details service to call instead of reading locations")
    ref.add_argument("--key-variable", default="PLACES_API_KEY", help="workers' environment variable with the API key")
    args = parser.parse_args(argv)
    if args.command == "refresh" and args.search_url and not args.run_date:
        parser.error("--search-url needs --run-date")
    import logging

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    if args.command == "list":
        for name, fn in available_jobs().items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = configure(SparkSession.getActiveSession() or build_session())
    if args.command == "job":
        jobs = available_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        if args.run_date and "run_date" not in inspect.signature(jobs[args.name]).parameters:
            parser.error(f"{args.name} is not a job of a single run")
        df = jobs[args.name](spark, args.tables, **({"run_date": args.run_date} if args.run_date else {}))
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            from placetier.sources.files import CSV_WRITE_OPTIONS

            writer.options(**CSV_WRITE_OPTIONS).csv(args.output)
        else:
            writer.parquet(args.output)
        print(f"wrote {args.name} to {args.output}")
    else:
        from placetier.plans.refresh import StoppedAfter

        try:
            run_refresh(spark, args)
        except StoppedAfter as stop:
            print(f"stopped after {stop}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
