"""Accuracy metrics for audited forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.functions.dates import Period
from tickgrove.operators import scorecards
from tickgrove.operators.audit import with_error_metrics
from tickgrove.operators.backtest import backtest_watchlists, build_candidate_trades
from tickgrove.operators.bars import get_daily_closes, get_date_range
from tickgrove.operators.corporate_actions import (
    action_days,
    rescore_for_corporate_actions,
)
from tickgrove.operators.intervals import compute_forecast_intervals
from tickgrove.operators.macro import get_daily_macro
from tickgrove.operators.watchlists import explode_watchlists
from tickgrove.queries.common import AS_OF
from tickgrove.sources.feeds import Feeds


def ticker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time accuracy per ticker and horizon, compared with a no-change baseline."""
    return scorecards.build_ticker_scorecard(_read_evaluations(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's rolling error and win rate over 20 audited forecasts, to detect model degradation."""
    return scorecards.compute_rolling_accuracy(_read_evaluations(spark, data_dir))


def direction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of predicted versus actual direction for each horizon."""
    return scorecards.build_direction_confusion_matrix(
        _read_evaluations(spark, data_dir)
    )


def accuracy_by_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast accuracy by VIX band and earnings season."""
    macro = get_daily_macro(Feeds(spark, data_dir).read("macro_bars"))
    return scorecards.build_market_state_scorecard(
        _read_evaluations(spark, data_dir), macro
    )


def watchlist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard for each watchlist from the shared audit ledger."""
    entries = explode_watchlists(Feeds(spark, data_dir).read("watchlists"))
    return scorecards.build_watchlist_scorecard(
        _read_evaluations(spark, data_dir), entries
    )


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest forecast errors per audit run and horizon."""
    return scorecards.get_largest_errors(_read_evaluations(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of forecast errors per horizon and month."""
    return scorecards.estimate_error_quantiles(_read_evaluations(spark, data_dir))


def backtest_forecast_signals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare compounded returns per watchlist: holding only tickers forecast to rise versus holding all."""
    feeds = Feeds(spark, data_dir)
    log = feeds.read("forecast_log")
    closes = get_daily_closes(
        feeds.read("price_bars"),
        Period(get_date_range(log, "prediction_date").after, as_of),
    )
    return backtest_watchlists(
        build_candidate_trades(log, closes),
        explode_watchlists(feeds.read("watchlists")),
    )


def corporate_action_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore audited forecasts that span a split or payout so the action isn't counted as model error."""
    feeds = Feeds(spark, data_dir)
    ledger = feeds.read("audit_ledger")
    ledger_period = Period(
        *ledger.agg(F.min("prediction_date"), F.max("target_date")).first()
    )
    return rescore_for_corporate_actions(
        ledger, action_days(feeds.read("price_bars"), ledger_period)
    )


def calibrate_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's 90% prediction interval from previously audited errors and check its coverage."""
    feeds = Feeds(spark, data_dir)
    return compute_forecast_intervals(
        feeds.read("forecast_log"), feeds.read("audit_ledger")
    )


def _read_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_error_metrics(Feeds(spark, data_dir).read("audit_ledger"))
