"""Forecast daily prices for many tickers and audit the forecasts."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickgrove.functions.dates import ALL_HISTORY
from tickgrove.operators.watchlists import create_single_watchlist
from tickgrove.plans.audit import run_audit, run_backfill, run_catch_up
from tickgrove.plans.csv_audit import run_csv_audit
from tickgrove.plans.file_import import (
    import_price_files,
    imported_market,
    refresh_macro_table,
)
from tickgrove.plans.inference import run_inference
from tickgrove.plans.ingest import (
    diff_versions,
    get_latest_version,
    run_ingest,
    run_missed_ingests,
    get_storage_history,
    stored_market,
)
from tickgrove.plans.nightly import run_night
from tickgrove.plans.records import import_forecast_log, import_ledger
from tickgrove.plans.registry import save_models
from tickgrove.plans.repair import run_repair
from tickgrove.plans.takeover import take_over_ledger, take_over_log
from tickgrove.plans.training import delivered_market, run_retraining, run_training
from tickgrove.plans.upkeep import repair_series, compact_series, verify_series
from tickgrove.queries.catalog import get_all_queries
from tickgrove.session import build_session
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.history_csv import (
    read_export_folder,
    stream_landing_folder,
    write_export_folder,
)
from tickgrove.sources.log_csv import publish_ledger_csv, publish_log_csv
from tickgrove.sources.store import Store, format_run_name
from tickgrove.streaming.audit import start_audit
from tickgrove.streaming.outcomes import (
    mark_complete_through,
    start_outcomes,
    add_delivery_event_time,
    add_log_event_time,
)
from tickgrove.streaming.prices import (
    start_daily_bars,
    start_file_import,
    start_folder_watch,
    start_latest_indicators,
)
from tickgrove.streaming.requests import start_on_demand_forecasts

log = logging.getLogger(__name__)

PRICE_SOURCES = {
    "ingested": stored_market,
    "delivered": delivered_market,
    "files": imported_market,
}

OPTIONS = {
    "--feeds": dict(required=True, help="folder of input tables"),
    "--store": dict(required=True, help="folder of the tables that the jobs keep"),
    "--as-of": dict(
        required=True, type=date.fromisoformat, help="the night's date, as yyyy-MM-dd"
    ),
    "--run": dict(
        required=True,
        type=int,
        help="the run's number; repeat it to finish a run that stopped",
    ),
    "--tickers": dict(
        help="comma-separated tickers (default: all lists in the watchlists feed)"
    ),
    "--prices": dict(
        choices=PRICE_SOURCES, default="ingested", help="which prices to train on"
    ),
    "--models": dict(
        required=True, help="a store's models folder, or Parquet with one row per tree"
    ),
    "--prices-from": dict(
        help="a store whose ingested prices to use (default: all deliveries in the feeds)"
    ),
    "--folder": dict(required=True, help="folder of SYMBOL_history.csv files"),
    "--landing": dict(
        required=True, help="folder in which NUMBER_SYMBOL_history.csv files land"
    ),
    "--every": dict(
        help="keep running, at an interval such as '5 minutes' (default: stop when caught up)"
    ),
    "--output": dict(required=True, help="folder to write to"),
    "--log-csv": dict(help="forecast log as a CSV file or folder"),
    "--ledger-csv": dict(help="audit ledger as a CSV file or folder"),
    "--log-folder": dict(
        required=True, help="folder of forecast log CSV files, each with its own header"
    ),
    "--ledger-folder": dict(
        required=True, help="folder of audit ledger CSV files, each with its own header"
    ),
    "--buckets": dict(
        required=True,
        type=int,
        help="how many parts the tickers are spread over, about one per GB",
    ),
    "--since": dict(
        required=True, type=int, help="the number of a published version, or 0 for none"
    ),
    "name": dict(choices=get_all_queries(), metavar="name", help="one of: %(choices)s"),
}

Command = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]


def create_store(spark: SparkSession, args: Namespace) -> None:
    """Create a store with the given number of buckets. Other commands create a small store if none exists."""
    Store.create(spark, args.store, args.buckets)


def nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ingest, training and audit in order."""
    return run_night(
        *_open_feeds_and_store(spark, args),
        _load_watchlists(spark, args),
        args.as_of,
        args.run,
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest five years of prices and publish them as a version."""
    return run_ingest(
        *_open_feeds_and_store(spark, args),
        _load_watchlists(spark, args),
        args.as_of,
        args.run,
    )


def ingest_missed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run, in order, every scheduled nightly ingest that is missing from the store."""
    return run_missed_ingests(
        *_open_feeds_and_store(spark, args), _load_watchlists(spark, args)
    )


def versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the latest published versions, with their total and newly written bar counts."""
    return get_storage_history(Store(spark, args.store)).orderBy(
        "version_no", ascending=False
    )


def changes(spark: SparkSession, args: Namespace) -> None:
    """Write the bars that were added, removed or restated since a version as Parquet to a new folder."""
    store = Store(spark, args.store)
    latest_version = get_latest_version(store)
    diff_versions(store, args.since, latest_version).write.parquet(args.output)
    log.info("These changes lead to version %d.", latest_version)


def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the series whose stored bars differ from what was ingested."""
    return verify_series(Store(spark, args.store)).filter("fault <> 'none'")


def mend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore corrupted series from the feeds."""
    return repair_series(*_open_feeds_and_store(spark, args))


def repack(spark: SparkSession, args: Namespace) -> None:
    """Compact the series that force scans to read mostly superseded files."""
    log.info(
        "Writes that are no longer scanned: %s",
        compact_series(Store(spark, args.store)),
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit, save and validate one forest per ticker, and log its forecast."""
    source = PRICE_SOURCES[args.prices]
    period = ALL_HISTORY if args.prices == "files" else None
    return run_training(
        *_open_feeds_and_store(spark, args),
        _load_watchlists(spark, args),
        args.as_of,
        args.run,
        source,
        period=period,
    )


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the tickers that have no valid model or whose forecasts underperform."""
    feeds, store = _open_feeds_and_store(spark, args)
    return run_retraining(feeds, store, store.ledger.read(), args.as_of, args.run)


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report corrupted models and retrain the tickers whose latest model is corrupted."""
    return run_repair(*_open_feeds_and_store(spark, args), args.as_of, args.run)


def infer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run inference with stored models and write the forecasts as text."""
    feeds = Feeds(spark, args.feeds)
    store = Store(spark, args.prices_from) if args.prices_from else None
    return run_inference(
        feeds,
        args.models,
        _load_watchlists(spark, args),
        args.as_of,
        args.output,
        store,
    )


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the forecasts that came due in the last month."""
    return run_audit(*_open_feeds_and_store(spark, args), args.as_of, args.run)


def audit_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit a CSV forecast log against a CSV ledger, allowing mixed schemas, and publish the updated ledger."""
    feeds, store = _open_feeds_and_store(spark, args)
    audited_df = run_csv_audit(
        feeds, store, args.log_folder, args.ledger_folder, args.as_of, args.run
    )
    log.info("Audit ledger: %s", publish_ledger_csv(store.ledger.read(), args.output))
    return audited_df


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the forecasts that came due before the last month."""
    return run_backfill(*_open_feeds_and_store(spark, args), args.as_of, args.run)


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Catch up on missed nightly audits."""
    return run_catch_up(*_open_feeds_and_store(spark, args))


def import_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a folder of CSV price files and show the quarantined lines."""
    store = Store(spark, args.store)
    run_name = format_run_name(args.run)
    import_price_files(read_export_folder(spark, args.folder), store, run_name)
    refresh_macro_table(store, run_name)
    return store.quarantine.read_written(run_name)


def import_records(spark: SparkSession, args: Namespace) -> None:
    """Initialise a store with the forecast log, audit ledger and models from the feeds."""
    feeds, store = _open_feeds_and_store(spark, args)
    import_forecast_log(store, feeds.read("forecast_log"))
    import_ledger(store, feeds.read("audit_ledger"))
    save_models(store, feeds.read("forest_trees"))


def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialise a store from a CSV forecast log and audit ledger, and count the rejected lines."""
    store = Store(spark, args.store)
    if args.log_csv:
        take_over_log(store, args.log_csv)
    if args.ledger_csv:
        take_over_ledger(store, args.ledger_csv)
    return store.import_counts.read()


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a store's price series, forecast log and audit ledger as CSV."""
    store = Store(spark, args.store)
    write_export_folder(
        store.series.read().withColumnRenamed("symbol", "ticker"),
        f"{args.output}/prices",
    )
    log.info(
        "Forecast log: %s",
        publish_log_csv(store.forecast_log.read(), f"{args.output}/forecast_log"),
    )
    log.info(
        "Audit ledger: %s",
        publish_ledger_csv(store.ledger.read(), f"{args.output}/ledger"),
    )


def watch_bars(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Merge incoming price deliveries into the bar table."""
    feeds, store = _open_feeds_and_store(spark, args)
    return start_daily_bars(feeds.stream("price_bars"), store, args.every)


def watch_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Import CSV price files as they arrive in the landing folder."""
    return start_file_import(
        stream_landing_folder(spark, args.landing), Store(spark, args.store), args.every
    )


def watch_folder(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Watch a folder and import CSV price files whenever they are added or replaced."""
    return start_folder_watch(args.folder, Store(spark, args.store), args.every)


def watch_indicators(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep each ticker's latest indicators up to date."""
    feeds, store = _open_feeds_and_store(spark, args)
    return start_latest_indicators(feeds.stream("price_bars"), store, args.every)


def watch_closes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Audit forecasts as their closing prices arrive."""
    feeds, store = _open_feeds_and_store(spark, args)
    return start_audit(
        feeds.stream("price_bars", batch_bytes=None),
        store,
        args.as_of,
        args.run,
        args.every,
    )


def settle(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Audit or expire the forecasts that are due, assuming the feeds are complete through the as-of date."""
    feeds, store = _open_feeds_and_store(spark, args)
    mark_complete_through(store, args.as_of)
    forecast_log_df = add_log_event_time(
        feeds.stream("forecast_log", batch_bytes=None), feeds.read("nightly_runs")
    )
    deliveries_df = add_delivery_event_time(
        feeds.stream("price_bars", batch_bytes=None), feeds.read("fetch_log")
    )
    return start_outcomes(forecast_log_df, deliveries_df, store, args.run)


def watch_requests(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Serve on-demand forecast requests as they arrive."""
    feeds, store = _open_feeds_and_store(spark, args)
    return start_on_demand_forecasts(
        feeds.stream("fetch_log"), feeds, args.models, store, args.every
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet to a new folder."""
    query_fn = get_all_queries()[args.name]
    query_kwargs = (
        {"as_of": args.as_of}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    query_fn(spark, args.feeds, **query_kwargs).write.parquet(args.output)


_RUN_OPTIONS = ("--feeds", "--store", "--as-of", "--run")

COMMANDS: dict[Command, Sequence[str]] = {
    create_store: ("--store", "--buckets"),
    nightly: (*_RUN_OPTIONS, "--tickers"),
    ingest: (*_RUN_OPTIONS, "--tickers"),
    ingest_missed: ("--feeds", "--store", "--tickers"),
    versions: ("--store",),
    changes: ("--store", "--since", "--output"),
    verify: ("--store",),
    mend: ("--feeds", "--store"),
    repack: ("--store",),
    train: (*_RUN_OPTIONS, "--tickers", "--prices"),
    retrain: _RUN_OPTIONS,
    repair: _RUN_OPTIONS,
    infer: ("--feeds", "--models", "--as-of", "--output", "--tickers", "--prices-from"),
    audit: _RUN_OPTIONS,
    audit_csv: (*_RUN_OPTIONS, "--log-folder", "--ledger-folder", "--output"),
    backfill: _RUN_OPTIONS,
    catch_up: ("--feeds", "--store"),
    import_files: ("--folder", "--store", "--run"),
    import_records: ("--feeds", "--store"),
    import_csv: ("--store", "--log-csv", "--ledger-csv"),
    export_csv: ("--store", "--output"),
    watch_bars: ("--feeds", "--store", "--every"),
    watch_files: ("--landing", "--store", "--every"),
    watch_folder: ("--folder", "--store", "--every"),
    watch_indicators: ("--feeds", "--store", "--every"),
    watch_closes: (*_RUN_OPTIONS, "--every"),
    settle: _RUN_OPTIONS,
    watch_requests: ("--feeds", "--store", "--models", "--every"),
    query: ("name", "--feeds", "--as-of", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tickgrove", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=False)


def _open_feeds_and_store(spark: SparkSession, args: Namespace) -> tuple[Feeds, Store]:
    return Feeds(spark, args.feeds), Store(spark, args.store)


def _load_watchlists(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.tickers is None:
        return Feeds(spark, args.feeds).read("watchlists")
    return create_single_watchlist(spark, args.tickers)
