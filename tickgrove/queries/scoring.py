"""Scoring queries for stored models: inference, validation and explainability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.operators import scoring
from tickgrove.operators.features import complete_rows, get_latest_features
from tickgrove.operators.forecasts import (
    compare_model_versions,
    backfill_forecasts,
    validate_models,
)
from tickgrove.operators.models import (
    summarize_models,
    get_latest_models,
    filter_valid_models,
)
from tickgrove.operators.scorecards import compare_holdout_to_live
from tickgrove.operators.watchlists import create_single_watchlist
from tickgrove.plans.inference import (
    forecast_listed_tickers,
    measure_serving_skew,
    run_inference,
)
from tickgrove.plans.ingest import run_ingest
from tickgrove.plans.registry import save_models
from tickgrove.queries.common import (
    AS_OF,
    FIRST_RUN,
    create_store,
    build_training_features,
    build_training_rows,
)
from tickgrove.schemas import FORECAST_RESPONSE, HOLDOUT_ERRORS
from tickgrove.session import new_shared_path
from tickgrove.sources.feeds import Feeds


def publish_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every run's models to the registry, then read back and summarize each ticker's latest version."""
    store = create_store(spark)
    save_models(store, Feeds(spark, data_dir).read("forest_trees"))
    return summarize_models(store.models.read())


def infer_from_stored_models(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run on-demand inference for each watchlist ticker using its latest stored model."""
    feeds = Feeds(spark, data_dir)
    report_dir = new_shared_path(spark, "inference")
    return run_inference(
        feeds, feeds.path("forest_trees"), feeds.read("watchlists"), as_of, report_dir
    )


def infer_ticker_list(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, tickers: str | None = None
) -> DataFrame:
    """Forecast a comma-separated ticker list (default: the longest watchlist), reading only those tickers' data."""
    feeds = Feeds(spark, data_dir)
    if tickers is None:
        tickers = (
            feeds.read("watchlists")
            .selectExpr("max_by(ticker_spec, (length(ticker_spec), list_id))")
            .first()[0]
        )
    return forecast_listed_tickers(
        feeds,
        feeds.path("forest_trees"),
        create_single_watchlist(spark, tickers or ""),
        as_of,
    )


def infer_from_ingested_store(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Ingest prices, dividends, splits and capital gains, then forecast each watchlist ticker from the stored data."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    watchlists = feeds.read("watchlists")
    run_ingest(feeds, store, watchlists, as_of, FIRST_RUN)
    forecasts = run_inference(
        feeds,
        feeds.path("forest_trees"),
        watchlists,
        as_of,
        new_shared_path(spark, "inference"),
        store,
    )
    count_filters = dict(
        stored_bars="true",
        dividend_days="dividends <> 0",
        split_days="stock_splits <> 0",
        gain_days="capital_gains <> 0",
    )
    bars_by_ticker = (
        store.series.read()
        .filter("kind = 'ticker'")
        .groupBy(F.col("symbol").alias("ticker"))
    )
    counts = bars_by_ticker.agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in count_filters.items()
        )
    )
    return (
        forecasts.join(counts, "ticker", "left")
        .fillna(0, list(count_filters))
        .select("ticker", *count_filters, *FORECAST_RESPONSE)
    )


def score_history(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score every complete feature row with its ticker's latest stored model."""
    feeds = Feeds(spark, data_dir)
    features = complete_rows(build_training_features(feeds, as_of))
    return scoring.with_predicted_prices(
        scoring.score_series(features, _load_latest_valid_models(feeds))
    ).drop("close_price")


def holdout_error(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the MAE of each ticker's latest stored model on its last 20 labelled rows, in percent and USD."""
    feeds = Feeds(spark, data_dir)
    metrics = validate_models(
        build_training_rows(feeds, as_of), _load_latest_valid_models(feeds)
    )
    return metrics.select("ticker", "model_run_seq", "current_price", *HOLDOUT_ERRORS)


def model_version_comparison(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each ticker's stored model versions on the same holdout set to show whether retraining helped."""
    feeds = Feeds(spark, data_dir)
    return compare_model_versions(
        build_training_rows(feeds, as_of), feeds.read("forest_trees")
    )


def holdout_vs_live_error(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare holdout error with audited live error to find models that perform worse in production."""
    return compare_holdout_to_live(
        holdout_error(spark, data_dir, as_of),
        Feeds(spark, data_dir).read("audit_ledger"),
    )


def rebuild_missing_forecasts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill forecasts for dates missing from the log, using the model version active on each date."""
    feeds = Feeds(spark, data_dir)
    forecast_log, trees, runs = map(
        feeds.read, ("forecast_log", "forest_trees", "nightly_runs")
    )
    return backfill_forecasts(
        build_training_features(feeds, as_of), forecast_log, trees, runs
    )


def forecast_spread(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the spread of per-tree predictions for each ticker's latest forecast."""
    feeds = Feeds(spark, data_dir)
    return scoring.compute_forecast_spread(
        get_latest_features(build_training_features(feeds, as_of)),
        _load_latest_valid_models(feeds),
    )


def forecast_contributions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each ticker's latest forecast into a base return and per-feature contributions."""
    feeds = Feeds(spark, data_dir)
    return scoring.compute_feature_contributions(
        get_latest_features(build_training_features(feeds, as_of)),
        _load_latest_valid_models(feeds),
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that changed since each on-demand forecast was served and the effect on its predictions."""
    feeds = Feeds(spark, data_dir)
    return measure_serving_skew(feeds, feeds.path("forest_trees"))


def _load_latest_valid_models(feeds: Feeds) -> DataFrame:
    return filter_valid_models(get_latest_models(feeds.read("forest_trees")))
