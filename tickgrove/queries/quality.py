"""Data quality queries for the price feed and its derived features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickgrove.functions.dates import Period, utc_date
from tickgrove.operators import feature_profile, feed_quality, fundamentals
from tickgrove.operators.bars import get_daily_bars, get_date_range
from tickgrove.operators.labels import get_training_set
from tickgrove.queries.common import AS_OF, build_training_features, build_training_rows
from tickgrove.sources.feeds import Feeds


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid bars per ticker."""
    return feed_quality.summarize_bar_quality(Feeds(spark, data_dir).read("price_bars"))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days with no bar. These gaps distort row-based windows and leave forecasts unaudited."""
    feeds = Feeds(spark, data_dir)
    return feed_quality.find_missing_sessions(
        feeds.read("price_bars"), feeds.read("macro_bars")
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing price revisions across fetches: restatements, late fills and withdrawals."""
    return feed_quality.find_close_revisions(Feeds(spark, data_dir).read("price_bars"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and ticker-day counts in the raw feed per month, per year and overall."""
    return feed_quality.summarize_feed_coverage(
        Feeds(spark, data_dir).read("price_bars")
    )


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valuation ratios from point-in-time and latest fundamentals to expose look-ahead bias."""
    feeds = Feeds(spark, data_dir)
    ticker_info = feeds.read("ticker_info")
    since_first_lookup = Period(
        after=get_date_range(ticker_info, utc_date("fetched_at")).after
    )
    return fundamentals.compute_point_in_time_valuation(
        get_daily_bars(feeds.read("price_bars"), since_first_lookup), ticker_info
    )


def incomplete_row_causes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the nulls that exclude rows from training after the warm-up period, per ticker and feature."""
    return feature_profile.count_missing_features(
        build_training_features(Feeds(spark, data_dir), as_of)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return approximate quantiles for each feature across all tickers."""
    return feature_profile.estimate_feature_quantiles(
        build_training_features(Feeds(spark, data_dir), as_of)
    )


def feature_drift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Measure drift in recent feature values against the training range, beyond which a forest can't extrapolate."""
    return feature_profile.compute_feature_drift(
        get_training_set(build_training_rows(Feeds(spark, data_dir), as_of))
    )
