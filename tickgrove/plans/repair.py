"""Repair the model registry by retraining tickers whose latest model is corrupt. Existing versions are not modified."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.dates import TRAINING_MONTHS, Period
from tickgrove.operators.features import build_feature_matrix, get_latest_features
from tickgrove.operators.forest import NIGHTLY_FOREST_SETTINGS, ForestSettings
from tickgrove.operators.labels import label_and_split
from tickgrove.operators.models import MODEL_KEY
from tickgrove.operators.scoring import score_latest, with_predicted_prices
from tickgrove.operators.watchlists import build_ticker_filter
from tickgrove.plans.records import begin_run
from tickgrove.plans.registry import load_registry
from tickgrove.plans.training import fit_and_store
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.store import Store, format_run_name

log = logging.getLogger(__name__)


def run_repair(
    feeds: Feeds,
    store: Store,
    as_of: date,
    run_seq: int,
    settings: ForestSettings = NIGHTLY_FOREST_SETTINGS,
) -> DataFrame:
    """Store a new model, as version ``run_seq``, for every trainable ticker whose latest model is corrupt.

    Returns the stored report, which lists each corrupt model with its ``fault``, the first tree with that fault and
    the ``outcome``: ``retrained``, ``superseded`` if it was not the ticker's latest model, or ``unserved`` if the
    ticker has too little data and is left without a usable model. There is no fallback to an older version. Prices
    are read only for the tickers that need retraining.
    """
    begin_run(store, run_seq, as_of)
    commit_name = format_run_name(run_seq)
    if not store.model_repairs.has(commit_name):
        prior_registry = load_registry(store).before(run_seq)
        corrupt_models = materialize(
            prior_registry.newest().damaged().select(*MODEL_KEY)
        )
        if not corrupt_models.isEmpty():
            market = feeds.market(
                Period.trailing(as_of, TRAINING_MONTHS),
                build_ticker_filter(corrupt_models),
            )
            fit_and_store(
                label_and_split(build_feature_matrix(market)), store, run_seq, settings
            )
        retrained = store.models_index.read_written(commit_name).selectExpr(
            "ticker", "'retrained' AS outcome"
        )
        outcomes = corrupt_models.join(retrained, "ticker", "left").fillna(
            {"outcome": "unserved"}
        )
        report = (
            prior_registry.damaged()
            .join(outcomes, MODEL_KEY, "left")
            .fillna({"outcome": "superseded"})
        )
        store.model_repairs.append(
            report.withColumn("repair_run_seq", F.lit(run_seq)), commit_name
        )

    report = store.model_repairs.read_written(commit_name)
    if unserved_count := report.filter("outcome = 'unserved'").count():
        log.warning(
            "%d tickers are left without a usable model; see %s.",
            unserved_count,
            store.model_repairs.path,
        )
    return report


def forecast_from_registry(feeds: Feeds, store: Store, as_of: date) -> DataFrame:
    """Return the model index with ``in_use`` and, for active models, prices predicted from the latest complete row."""
    registry = load_registry(store)
    latest_models = registry.newest()
    active_models = latest_models.sound().select(
        *MODEL_KEY, F.lit(True).alias("in_use")
    )
    market = feeds.market(
        Period.trailing(as_of, TRAINING_MONTHS), build_ticker_filter(active_models)
    )
    latest_features = materialize(get_latest_features(build_feature_matrix(market)))
    scored = with_predicted_prices(
        score_latest(
            latest_features, latest_models.sound_trees(), latest_features.count()
        )
    )
    forecasts = scored.selectExpr(
        "ticker", "model_run_seq AS run_seq", "pred_1d", "pred_5d"
    )
    return (
        registry.index.join(active_models, MODEL_KEY, "left")
        .join(forecasts, MODEL_KEY, "left")
        .fillna({"in_use": False})
    )
