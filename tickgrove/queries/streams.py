"""Streaming queries. Each runs a job over all available input and returns the table that the job maintains."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.functions.dates import Period
from tickgrove.plans.records import import_ledger, get_next_run_seq
from tickgrove.queries.common import AS_OF, create_store, create_store_with_records
from tickgrove.schemas import BAR_VALUES, EVALUATION
from tickgrove.session import new_shared_path
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.history_csv import land_files, stream_landing_folder
from tickgrove.streaming.audit import (
    open_forecasts,
    start_audit,
    start_open_forecasts,
    start_run_scorecard,
)
from tickgrove.streaming.outcomes import (
    mark_complete_through,
    read_forecast_outcomes,
    start_outcomes,
    add_delivery_event_time,
    add_log_event_time,
)
from tickgrove.streaming.prices import (
    start_daily_bars,
    start_file_import,
    start_latest_indicators,
)
from tickgrove.streaming.requests import start_on_demand_forecasts


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bar table maintained from overlapping, late and duplicate deliveries."""
    store = create_store(spark)
    start_daily_bars(
        Feeds(spark, data_dir).stream("price_bars"), store
    ).awaitTermination()
    return store.bars.read().select(
        "ticker", "bar_date", *BAR_VALUES, "bar_id", "first_bar_id"
    )


def stream_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the latest valid files from a landing folder and summarize each symbol's series."""
    landing_dir = new_shared_path(spark, "landing")
    store = create_store(spark)
    land_files(Feeds(spark, data_dir).read("history_files"), landing_dir)
    start_file_import(
        stream_landing_folder(spark, landing_dir), store
    ).awaitTermination()
    return (
        store.file_series.read()
        .groupBy("symbol", "file_id")
        .agg(
            F.count("*").alias("bar_count"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.max_by("close_price", "bar_date").alias("last_close"),
        )
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest technical indicators, updated as bars arrive."""
    store = create_store(spark)
    start_latest_indicators(
        Feeds(spark, data_dir).stream("price_bars"), store
    ).awaitTermination()
    return store.indicators.read().drop("recent_bars")


def stream_audit(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Audit each forecast against the first close delivered for its target date and return the evaluations."""
    feeds = Feeds(spark, data_dir)
    store = create_store_with_records(feeds)
    # Backlog files have no guaranteed order, so read them as one micro-batch and let delivery IDs set the order.
    deliveries = feeds.stream("price_bars", batch_bytes=None)
    start_audit(
        deliveries, store, as_of, get_next_run_seq(feeds.read("forecast_log"))
    ).awaitTermination()
    return store.ledger.read_written("stream-*").select(*EVALUATION, "bar_id")


def stream_forecast_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one outcome per forecast: audited if its close arrived within a month of the target date, else lapsed."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    import_ledger(store, feeds.read("audit_ledger"))
    mark_complete_through(store, as_of)
    runs = feeds.read("nightly_runs")
    has_arrived = Period(through=as_of).has_instant(F.col("arrived_at"))
    log = add_log_event_time(feeds.stream("forecast_log", batch_bytes=None), runs)
    deliveries = add_delivery_event_time(
        feeds.stream("price_bars", batch_bytes=None), feeds.read("fetch_log")
    )
    start_outcomes(
        log.filter(has_arrived),
        deliveries.filter(has_arrived),
        store,
        get_next_run_seq(runs),
    ).awaitTermination()
    return read_forecast_outcomes(store).select(
        *(
            "eval_id",
            "outcome",
            "decided_on",
            "log_id",
            "prediction_date",
            "target_date",
            "ticker",
            "horizon",
        ),
        *(
            "current_price",
            "predicted_price",
            "bar_id",
            "actual_price",
            "mae_usd",
            "mae_pct",
            "direction_correct",
        ),
    )


def stream_open_forecasts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream both forecasts and prices, and return the forecasts still awaiting a close."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    log = feeds.stream("forecast_log")
    deliveries = feeds.stream("price_bars")
    start_open_forecasts(
        log, deliveries, feeds.read("audit_ledger"), store, as_of
    ).awaitTermination()
    return open_forecasts(store)


def stream_run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live scorecard for each audit run and horizon."""
    store = create_store(spark)
    start_run_scorecard(
        Feeds(spark, data_dir).stream("audit_ledger"), store
    ).awaitTermination()
    return store.live_scorecards.read()


def stream_on_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per on-demand request, using its fetched bars and the ticker's latest stored model."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    start_on_demand_forecasts(
        feeds.stream("fetch_log"), feeds, feeds.path("forest_trees"), store
    ).awaitTermination()
    return store.answers.read()
