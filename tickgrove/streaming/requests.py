"""Streaming query that serves on-demand forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickgrove.operators.forecasts import score_requests
from tickgrove.operators.watchlists import build_ticker_filter
from tickgrove.plans.inference import get_on_demand_requests, build_served_features
from tickgrove.plans.registry import load_latest_models
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.store import Store
from tickgrove.streaming.sink import start_stream


def start_on_demand_forecasts(
    fetches: DataFrame,
    feeds: Feeds,
    model_folder: str,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request exactly once, using the bars fetched for it and the latest model for its ticker.

    Features are computed per request, not per ticker, so requests for a hot ticker are spread across the cluster.
    Each batch reads the prices within its ``fetch_id`` range, and the fundamentals and models for its tickers.
    """

    def score_batch(batch: DataFrame, commit_name: str) -> None:
        min_fetch_id, max_fetch_id = batch.agg(
            F.min("fetch_id"), F.max("fetch_id")
        ).first()
        if min_fetch_id is None:
            return
        in_range = F.col("fetch_id").between(min_fetch_id, max_fetch_id)
        requests = materialize(
            batch.distinct().join(
                store.answers.read().filter(in_range), "fetch_id", "left_anti"
            )
        )
        ticker_filter = build_ticker_filter(requests)
        models = load_latest_models(feeds.spark, model_folder, ticker_filter)
        store.answers.append(
            score_requests(
                requests, build_served_features(feeds, requests, ticker_filter), models
            ),
            commit_name,
        )

    return start_stream(
        get_on_demand_requests(fetches),
        score_batch,
        store.checkpoint("on_demand_forecasts"),
        interval,
    )
