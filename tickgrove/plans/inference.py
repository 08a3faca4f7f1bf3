"""On-demand inference from stored models. Does not modify the models or the forecast log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.dates import INFERENCE_MONTHS, Period
from tickgrove.operators.bars import get_daily_bars
from tickgrove.operators.features import build_feature_matrix, get_inference_features
from tickgrove.operators.forecasts import score_requests
from tickgrove.operators.reports import answer_lines
from tickgrove.operators.responses import ON_DEMAND_SPAN
from tickgrove.operators.serving_skew import REQUEST_KEY, compute_serving_skew
from tickgrove.operators.watchlists import (
    TickerFilter,
    get_first_occurrences,
    get_listed_tickers,
    create_single_watchlist,
    build_ticker_filter,
)
from tickgrove.plans.ingest import stored_market
from tickgrove.plans.registry import load_latest_models
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.report_files import write_report
from tickgrove.sources.store import Store
from tickgrove.sources.tables import CommitLog


def forecast_listed_tickers(
    feeds: Feeds,
    model_folder: str,
    watchlists: DataFrame,
    as_of: date,
    store: Store | None = None,
) -> DataFrame:
    """Return one result per listed ticker, using two years of bars and its latest model. ``status`` explains failures.

    Prices are read from ``store`` if given, otherwise from all deliveries in the feed. Unlisted tickers are filtered
    out when prices, fundamentals and models are read.
    """
    requests = get_listed_tickers(watchlists)
    period = Period.trailing(as_of, INFERENCE_MONTHS)
    ticker_filter = build_ticker_filter(requests)
    market = (
        stored_market(feeds, store, period, ticker_filter)
        if store
        else feeds.market(period, ticker_filter)
    )
    return score_requests(
        requests,
        get_inference_features(market),
        load_latest_models(feeds.spark, model_folder, ticker_filter),
    )


def run_inference(
    feeds: Feeds,
    model_folder: str,
    tickers: DataFrame | str,
    as_of: date,
    report_folder: str,
    store: Store | None = None,
) -> DataFrame:
    """Return the results of `forecast_listed_tickers` and write them to a text report in watchlist order.

    ``tickers`` is a DataFrame of watchlists or a single comma-separated string.
    """
    watchlists = (
        create_single_watchlist(feeds.spark, tickers)
        if isinstance(tickers, str)
        else tickers
    )
    forecasts = materialize(
        forecast_listed_tickers(feeds, model_folder, watchlists, as_of, store)
    )
    reports = CommitLog(feeds.spark, report_folder)
    lines = answer_lines(forecasts).join(get_first_occurrences(watchlists), "ticker")
    write_report(
        reports, lines, f"inference-{reports.version() + 1}", "mention", "part_no"
    )
    return forecasts


def get_on_demand_requests(fetch_log: DataFrame) -> DataFrame:
    """Return ``fetch_id, ticker`` for each on-demand forecast request."""
    return fetch_log.filter(F.col("span") == ON_DEMAND_SPAN).select(*REQUEST_KEY)


def build_served_features(
    feeds: Feeds, requests: DataFrame, ticker_filter: TickerFilter
) -> DataFrame:
    """Build each request's features from its own response alone. Only the requests' ``fetch_id`` range is read."""
    min_fetch_id, max_fetch_id = requests.agg(
        F.min("fetch_id"), F.max("fetch_id")
    ).first()
    deliveries = feeds.read("price_bars").filter(
        F.col("fetch_id").between(min_fetch_id, max_fetch_id)
    )
    bars = get_daily_bars(deliveries, keys=REQUEST_KEY).join(
        requests, REQUEST_KEY, "left_semi"
    )
    return get_inference_features(
        feeds.market(only=ticker_filter).with_bars(bars), REQUEST_KEY
    )


def measure_serving_skew(feeds: Feeds, model_folder: str) -> DataFrame:
    """Run `compute_serving_skew` for every on-demand request against all data delivered so far for its ticker."""
    requests = get_on_demand_requests(feeds.read("fetch_log"))
    ticker_filter = build_ticker_filter(requests)
    models = load_latest_models(feeds.spark, model_folder, ticker_filter)
    return compute_serving_skew(
        build_served_features(feeds, requests, ticker_filter),
        build_feature_matrix(feeds.market(only=ticker_filter)),
        models,
    )
