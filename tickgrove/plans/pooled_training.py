"""Train a single pooled model shared by all tickers."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.dates import TRAINING_MONTHS, Period
from tickgrove.operators.features import build_feature_matrix
from tickgrove.operators.forecasts import (
    select_rows_to_score,
    build_validated_forecasts,
)
from tickgrove.operators.forest import ForestSettings
from tickgrove.operators.labels import label_and_split, train_rows
from tickgrove.operators.pooled_forest import POOLED_FOREST, fit_pooled_forest
from tickgrove.schemas import HORIZONS
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.store import Store, format_run_name


def run_pooled_training(
    feeds: Feeds,
    store: Store,
    as_of: date,
    run_seq: int,
    settings: ForestSettings = POOLED_FOREST,
) -> DataFrame:
    """Fit and save the pooled forest, then use the saved model to forecast every ticker with a complete feature row.

    Tickers without a holdout set have null error metrics. If the training set is empty, no model is saved and no
    forecasts are returned.
    """
    market = feeds.market(Period.trailing(as_of, TRAINING_MONTHS))
    labeled_df = materialize(
        label_and_split(build_feature_matrix(market)).filter("split IS NOT NULL")
    )
    train_df = train_rows(labeled_df)
    scoring_df = select_rows_to_score(labeled_df)
    if train_df.isEmpty():
        return build_validated_forecasts(
            scoring_df.withColumns(
                {f"return_{h}": F.lit(0.0) for h in HORIZONS}
            ).filter("false")
        )
    model_commit = store.pooled_models.commit(
        format_run_name(run_seq),
        lambda commit: fit_pooled_forest(train_df, settings).save(commit.path),
    )
    return build_validated_forecasts(
        PipelineModel.load(model_commit.path).transform(scoring_df)
    )
