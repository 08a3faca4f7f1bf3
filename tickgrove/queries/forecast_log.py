"""Queries that append to, export, import and summarize the forecast log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickgrove.operators import log_review
from tickgrove.operators.audit import with_first_flag
from tickgrove.plans import records
from tickgrove.plans.inference import forecast_listed_tickers
from tickgrove.plans.takeover import take_over_log
from tickgrove.queries.common import AS_OF, write_landing_file, create_store
from tickgrove.schemas import LOG_ENTRY
from tickgrove.session import materialize, new_shared_path
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.log_csv import publish_log_csv, read_log_csv


def append_forecast_log(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Append forecasts from the stored models to the log as a new run and return the full log."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    records.import_forecast_log(store, feeds.read("forecast_log"))
    watchlists = feeds.read("watchlists")
    inference_results = forecast_listed_tickers(
        feeds, feeds.path("forest_trees"), watchlists, as_of
    )
    forecasts = materialize(inference_results.filter("status = 'ok'"))
    records.append_forecasts(
        store,
        forecasts,
        watchlists,
        records.get_next_run_seq(store.forecast_log.read()),
    )
    return store.forecast_log.read().drop("log_id")


def export_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV and read it back. Arrival order is preserved only by row position."""
    csv_export = publish_log_csv(
        Feeds(spark, data_dir).read("forecast_log"), new_shared_path(spark, "log-csv")
    )
    return read_log_csv(spark, csv_export)


def import_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a CSV forecast log in file order, skipping malformed lines, and flag the rows used for auditing."""
    store = create_store(spark)
    take_over_log(
        store, write_landing_file(Feeds(spark, data_dir), "forecast_log_lines")
    )
    return with_first_flag(store.forecast_log.read()).selectExpr(
        "log_id AS line_no", *LOG_ENTRY, "is_first"
    )


def top_forecast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten predicted gainers and top ten predicted losers per forecast date and horizon."""
    return log_review.get_top_movers(Feeds(spark, data_dir).read("forecast_log"))


def rerun_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate forecasts per ticker and date and measure how they differ. Only the first is audited."""
    return log_review.find_rerun_conflicts(Feeds(spark, data_dir).read("forecast_log"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count models trained and forecasts logged and audited per nightly run, to detect stalled pipeline stages."""
    tables = ("nightly_runs", "forecast_log", "forest_trees", "audit_ledger")
    return log_review.summarize_runs(*map(Feeds(spark, data_dir).read, tables))
