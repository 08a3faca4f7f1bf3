"""Build price forecasts and holdout error metrics from scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.functions.accuracy import trend
from tickgrove.functions.arithmetic import reproducible_mean
from tickgrove.functions.dates import add_business_days
from tickgrove.operators.features import complete_rows
from tickgrove.operators.keyed import salt, prepare_for_skew_join
from tickgrove.operators.models import (
    NO_FAULT,
    ModelRegistry,
    filter_valid_models,
    with_effective_model,
)
from tickgrove.operators.scoring import (
    MAX_BROADCAST_ROWS,
    score_in_file_batches,
    score_latest,
    score_series,
    with_predicted_prices,
)
from tickgrove.schemas import FORECAST_RESPONSE, FEATURES, HORIZONS, TARGETS
from tickgrove.session import materialize

# Hot tickers are salted, with one model replica per this many requests.
REQUESTS_PER_SHARD = 1_000


def to_forecasts(scored: DataFrame) -> DataFrame:
    """Convert scored rows to forecasts with prices, target dates and trends, using the feature date, not the run date."""
    renamed = with_predicted_prices(scored).withColumnsRenamed(
        {"bar_date": "prediction_date", "close_price": "current_price"}
    )
    prediction_date = F.col("prediction_date")
    current_price = F.col("current_price")
    target_dates = {
        f"target_date_{horizon}": add_business_days(prediction_date, days)
        for horizon, days in HORIZONS.items()
    }
    trends = {
        f"trend_{horizon}": trend(F.col(f"pred_{horizon}"), current_price)
        for horizon in HORIZONS
    }
    return renamed.withColumns({**target_dates, **trends})


def score_requests(
    requests: DataFrame, inputs: DataFrame, models: ModelRegistry
) -> DataFrame:
    """Return one response per request by scoring its input row. ``models`` holds one model per ticker.

    All columns of ``requests``, including ``ticker``, form the join key with ``inputs``. A request that can't be
    scored gets the status ``no_model``, ``damaged_model`` or ``no_features`` and doesn't affect the others.
    """
    trees = models.sound_trees()
    if requests.columns != ["ticker"]:
        inputs, trees = salt(inputs, trees, requests, ["ticker"], REQUESTS_PER_SHARD)
    forecasts = to_forecasts(score_latest(inputs, trees))
    model_faults = prepare_for_skew_join(models.index.select("ticker", "fault"))
    status_sql = f"""CASE WHEN fault IS NULL THEN 'no_model' WHEN fault <> '{NO_FAULT}' THEN 'damaged_model'
                      WHEN model_run_seq IS NULL THEN 'no_features' ELSE 'ok' END"""
    responses = requests.join(model_faults, "ticker", "left").join(
        forecasts, requests.columns, "left"
    )
    return responses.withColumn("status", F.expr(status_sql)).selectExpr(
        *requests.columns, *FORECAST_RESPONSE
    )


def return_mae_aggregates() -> list[Column]:
    """Build the aggregates ``mae_1d_pct`` and ``mae_5d_pct``: 100 times the mean absolute error in returns."""
    return [
        (
            100 * reproducible_mean(F.expr(f"abs(target_{horizon} - return_{horizon})"))
        ).alias(f"mae_{horizon}_pct")
        for horizon in HORIZONS
    ]


def select_rows_to_score(split_df: DataFrame) -> DataFrame:
    """Select the holdout rows and the latest row, which is the input to the forecast."""
    filtered = split_df.filter("split IN ('test', 'latest')")
    return filtered.selectExpr("ticker", "bar_date", "train_rows", *FEATURES, *TARGETS)


def build_validated_forecasts(scored: DataFrame) -> DataFrame:
    """Compute each ticker's forecast and holdout MAE, in percent and USD, from scored `select_rows_to_score` rows."""
    keys = [
        key
        for key in ("ticker", "train_rows", "model_run_seq")
        if key in scored.columns
    ]
    latest_aggs = [
        F.max_by(name, "bar_date").alias(name)
        for name in ("bar_date", "close_price", "return_1d", "return_5d")
    ]
    forecasts = to_forecasts(
        scored.groupBy(*keys).agg(*latest_aggs, *return_mae_aggregates())
    )
    return forecasts.withColumns(
        {f"mae_{h}_usd": F.expr(f"current_price * mae_{h}_pct / 100") for h in HORIZONS}
    )


def validate_models(
    split_df: DataFrame,
    trees: DataFrame,
    forest_size: int | None = None,
    is_materialized: bool = False,
    is_file_backed: bool = False,
) -> DataFrame:
    """Run `build_validated_forecasts` for trainable tickers that have a model in ``trees`` (one per ticker).

    Set ``is_materialized`` if ``split_df`` is stored and cheap to count, which lets `score_series` broadcast its rows.
    Set ``is_file_backed`` if ``trees`` is read directly from files; materialized rows that exceed the broadcast
    limit are then scored with `score_in_file_batches`.
    """
    trainable = select_rows_to_score(split_df).filter("train_rows > 0")
    row_count = trainable.count() if is_materialized else None
    if is_materialized and is_file_backed and row_count > MAX_BROADCAST_ROWS:
        return build_validated_forecasts(
            score_in_file_batches(trainable, trees, MAX_BROADCAST_ROWS)
        )
    return build_validated_forecasts(
        score_series(trainable, trees, forest_size=forest_size, row_count=row_count)
    )


def compare_model_versions(split_df: DataFrame, trees: DataFrame) -> DataFrame:
    """Rank each ticker's stored model versions by holdout error, breaking ties in favour of the newer version.

    A corrupt version has null error metrics and ranks after all valid ones.
    """
    holdout = select_rows_to_score(split_df.filter("split = 'test'"))
    keys = ["ticker", "model_run_seq"]
    eval_rows = materialize(
        holdout.join(
            trees.selectExpr("ticker", "run_seq AS model_run_seq").distinct(), "ticker"
        )
    )
    metrics = (
        score_series(eval_rows, filter_valid_models(trees))
        .groupBy(*keys)
        .agg(*return_mae_aggregates())
    )
    version_metrics = (
        eval_rows.select(*keys)
        .distinct()
        .join(metrics, keys, "left")
        .withColumnRenamed("model_run_seq", "run_seq")
    )
    total_mae = F.expr("mae_1d_pct + mae_5d_pct")
    rank_window = Window.partitionBy("ticker").orderBy(
        total_mae.asc_nulls_last(), F.desc("run_seq")
    )
    return version_metrics.withColumns(
        {
            "is_newest": F.col("run_seq")
            == F.max("run_seq").over(Window.partitionBy("ticker")),
            "version_rank": F.row_number().over(rank_window),
        }
    )


def backfill_forecasts(
    features: DataFrame, forecast_log: DataFrame, trees: DataFrame, runs: DataFrame
) -> DataFrame:
    """Forecast the complete rows missing from the log, using the model in effect on each date if it is valid."""
    logged_keys = forecast_log.selectExpr(
        "ticker", "prediction_date AS bar_date"
    ).distinct()
    missing_rows = with_effective_model(complete_rows(features), trees, runs).join(
        logged_keys, ["ticker", "bar_date"], "left_anti"
    )
    forecasts = to_forecasts(score_series(missing_rows, filter_valid_models(trees)))
    return forecasts.select(
        "ticker",
        "prediction_date",
        "model_run_seq",
        "current_price",
        "pred_1d",
        "pred_5d",
    )
