"""Queries for technical indicators, model features and the training set."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.functions.dates import INFERENCE_MONTHS, TRAINING_MONTHS, Period
from tickgrove.operators import features, labels
from tickgrove.operators.bars import get_daily_bars
from tickgrove.operators.fundamentals import get_latest_fundamentals, join_fundamentals
from tickgrove.operators.macro import get_daily_macro, join_macro
from tickgrove.operators.watchlists import get_listed_tickers
from tickgrove.plans.feature_table import (
    build_feature_table,
    materialize_market,
    update_feature_table,
)
from tickgrove.plans.file_import import imported_market
from tickgrove.plans.ingest import run_ingest, stored_market
from tickgrove.queries.common import (
    AS_OF,
    FIRST_RUN,
    create_store,
    create_store_from_files,
    build_training_features,
    build_training_rows,
)
from tickgrove.sources.feeds import Feeds


def ticker_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest EPS, revenue per share and revenue growth, with neutral defaults."""
    return get_latest_fundamentals(Feeds(spark, data_dir).read("ticker_info"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 20- and 200-bar moving averages of the close and its distance from the 200-bar average."""
    return _select_indicators(
        spark, data_dir, "ma_5", "ma_20", "ma_200", "distance_to_ma200"
    )


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and 5-bar volatility for each bar."""
    return _select_indicators(spark, data_dir, "daily_return", "volatility_5")


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday return, range, overnight gap, relative volume and calendar flags for each trading day."""
    columns = (
        "intraday_return",
        "day_range",
        "gap",
        "volume_ratio",
        "day_of_week",
        "earnings_season",
    )
    return _select_indicators(spark, data_dir, *columns)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and its average gain and loss for each bar."""
    return _select_indicators(spark, data_dir, "avg_gain", "avg_loss", "rsi_14")


def macro_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the S&P 500 return and VIX close to each bar by date."""
    feeds = Feeds(spark, data_dir)
    bars = join_macro(
        get_daily_bars(feeds.read("price_bars")),
        get_daily_macro(feeds.read("macro_bars")),
    )
    return bars.select("ticker", "bar_date", "sp500_return", "vix_close")


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price-to-earnings, price-to-sales and revenue growth for each bar, using the latest fundamentals."""
    feeds = Feeds(spark, data_dir)
    bars = join_fundamentals(
        get_daily_bars(feeds.read("price_bars")),
        get_latest_fundamentals(feeds.read("ticker_info")),
    )
    return bars.select("ticker", "bar_date", "pe_ratio", "ps_ratio", "revenue_growth")


def feature_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the 19 model features from five years of bars per ticker."""
    return build_training_features(Feeds(spark, data_dir), as_of)


def features_from_history_files(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build training features from a directory of CSV price history files."""
    feeds = Feeds(spark, data_dir)
    store = create_store_from_files(feeds.read("history_files"))
    return features.build_feature_matrix(
        imported_market(feeds, store, Period.trailing(as_of, TRAINING_MONTHS))
    )


def features_from_ingested_store(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build model features from ingested bars, using the store's bucketing to avoid a shuffle."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    run_ingest(feeds, store, feeds.read("watchlists"), as_of, FIRST_RUN)
    return features.build_feature_matrix(
        stored_market(feeds, store, Period.trailing(as_of, TRAINING_MONTHS))
    )


def latest_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each ticker's latest complete feature row, used as input to the nightly forecast."""
    return features.get_latest_features(
        build_training_features(Feeds(spark, data_dir), as_of)
    )


def inference_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build on-demand inference features per ticker, using two years of history and a stricter completeness check."""
    return features.get_inference_features(
        Feeds(spark, data_dir).market(Period.trailing(as_of, INFERENCE_MONTHS))
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the feature table from bars fetched before ``as_of``, apply later fetches and return the upserts."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    period = Period.trailing(as_of, TRAINING_MONTHS)
    previous_day = as_of - timedelta(days=1)
    prior_fetches = feeds.read("fetch_log").filter(
        Period(through=previous_day).has_instant(F.col("fetched_at"))
    )
    raw_bars = feeds.read("price_bars")
    old_bars = get_daily_bars(
        raw_bars.join(prior_fetches, "fetch_id", "left_semi"), period
    )
    new_bars = get_daily_bars(
        raw_bars.join(prior_fetches, "fetch_id", "left_anti"), period
    )
    market = feeds.market(period).with_bars(old_bars)
    market = materialize_market(market)
    build_feature_table(market, store, f"through-{previous_day}")
    return update_feature_table(market, new_bars, store, f"through-{as_of}")


def training_set(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return complete feature rows with forward returns, holding out each ticker's latest 20 for validation."""
    return labels.get_training_set(build_training_rows(Feeds(spark, data_dir), as_of))


def series_status(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report whether each ticker in the watchlists or price feed has enough data for training."""
    feeds = Feeds(spark, data_dir)
    return labels.get_training_eligibility(
        build_training_rows(feeds, as_of), get_listed_tickers(feeds.read("watchlists"))
    )


def _select_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    bars = get_daily_bars(Feeds(spark, data_dir).read("price_bars"))
    return features.with_indicators(bars).select("ticker", "bar_date", *columns)
