"""Accuracy summaries over evaluations (ledger rows with their error metrics)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgrove.functions.accuracy import price_direction, percent_error
from tickgrove.functions.arithmetic import QUANTILE_ACCURACY
from tickgrove.functions.dates import earnings_season
from tickgrove.operators.keyed import get_top_n_rows, with_trailing_window_columns
from tickgrove.operators.macro import VOLATILITY_INDEX
from tickgrove.schemas import HORIZONS

VIX_BAND_WIDTH = 5
UNKNOWN_BAND = -1


def build_scorecard(
    evaluations: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``audited``, ``mean_mae_pct``, ``win_rate`` and any extra aggregates per key, weighting rows equally."""
    return evaluations.groupBy(*keys).agg(
        F.count("*").alias("audited"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.avg("mae_pct").alias("mean_mae_pct"),
        (100 * F.avg("direction_correct")).alias("win_rate"),
    )


def horizon_scorecard(evaluations: DataFrame) -> DataFrame:
    """Build the scorecard per horizon, pooled over all tickers."""
    return build_scorecard(evaluations, ["horizon"], tickers=F.count_distinct("ticker"))


def build_ticker_scorecard(evaluations: DataFrame) -> DataFrame:
    """Build the scorecard per ticker and horizon, comparing the error with a no-change baseline."""
    is_scored = F.isnotnull("mae_pct")
    return build_scorecard(
        evaluations,
        ["ticker", "horizon"],
        scored=F.count("mae_pct"),
        mean_mae_usd=F.avg(F.when(is_scored, F.col("mae_usd"))),
        no_change_mae_pct=F.avg(
            F.when(
                is_scored, percent_error(F.col("actual_price"), F.col("current_price"))
            )
        ),
    ).select(
        *(
            "ticker",
            "horizon",
            "audited",
            "win_rate",
            "scored",
            "mean_mae_pct",
            "mean_mae_usd",
            "no_change_mae_pct",
        ),
        F.try_divide("mean_mae_pct", "no_change_mae_pct").alias("error_ratio"),
    )


def build_watchlist_scorecard(evaluations: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the scorecard per watchlist and horizon, pre-aggregating by ticker to avoid fanning out ledger rows."""
    ticker_totals = evaluations.groupBy("ticker", "horizon").agg(
        F.count("*").alias("audited"),
        F.count("mae_pct").alias("scored"),
        F.sum("mae_pct").alias("error_sum"),
        F.sum("direction_correct").alias("wins"),
    )
    watchlist_tickers = entries.select("list_id", "ticker").distinct()
    return (
        watchlist_tickers.join(ticker_totals, "ticker")
        .groupBy("list_id", "horizon")
        .agg(
            F.count("*").alias("tickers"),
            F.sum("audited").alias("audited"),
            F.expr("try_divide(sum(error_sum), sum(scored)) AS mean_mae_pct"),
            F.expr("100 * sum(wins) / sum(audited) AS win_rate"),
        )
    )


def build_market_state_scorecard(evaluations: DataFrame, macro: DataFrame) -> DataFrame:
    """Build the scorecard per horizon, volatility band and earnings season as of the prediction date.

    The broadcast side has one row per calendar day.
    """
    vix_bands = macro.filter(F.col("symbol") == VOLATILITY_INDEX).selectExpr(
        "bar_date AS prediction_date",
        f"floor(close_price / {VIX_BAND_WIDTH}) * {VIX_BAND_WIDTH} AS vix_band",
    )
    enriched = evaluations.join(
        F.broadcast(vix_bands), "prediction_date", "left"
    ).withColumns(
        {
            "vix_band": F.coalesce("vix_band", F.lit(UNKNOWN_BAND)),
            "earnings_season": earnings_season(F.col("prediction_date")),
        }
    )
    return build_scorecard(enriched, ["horizon", "vix_band", "earnings_season"])


def compute_rolling_accuracy(
    evaluations: DataFrame, window_size: int = 20
) -> DataFrame:
    """Compute the rolling error and win rate over the last ``window_size`` evaluations per ticker and horizon."""

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - window_size, 0)
        return {
            "span_rows": F.count("*").over(trailing_window).cast("int"),
            "rolling_mae_pct": F.avg("mae_pct").over(trailing_window),
            "rolling_win_rate": 100 * F.avg("direction_correct").over(trailing_window),
        }

    df = evaluations.select(
        "eval_id",
        "ticker",
        "horizon",
        "prediction_date",
        "mae_pct",
        "direction_correct",
    )
    keys = ["ticker", "horizon"]
    order_by = ["prediction_date", "eval_id"]
    df = with_trailing_window_columns(
        df, keys, order_by, window_size - 1, build_metrics, F.year("prediction_date")
    )
    return df.drop("mae_pct", "direction_correct")


def build_direction_confusion_matrix(evaluations: DataFrame) -> DataFrame:
    """Count forecasts by horizon, predicted and actual direction, with their share of each predicted direction."""
    current_price = F.col("current_price")
    counts = (
        evaluations.filter("predicted_price IS NOT NULL AND actual_price IS NOT NULL")
        .groupBy(
            "horizon",
            price_direction(F.col("predicted_price"), current_price).alias(
                "predicted_direction"
            ),
            price_direction(F.col("actual_price"), current_price).alias(
                "actual_direction"
            ),
        )
        .agg(F.count("*").alias("forecasts"))
    )
    prediction_window = Window.partitionBy("horizon", "predicted_direction")
    return counts.withColumn(
        "share", F.col("forecasts") / F.sum("forecasts").over(prediction_window)
    )


def get_largest_errors(evaluations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest percentage errors per audit run and horizon."""
    keys = ["run_seq", "horizon"]
    scored = evaluations.filter("mae_pct IS NOT NULL")
    largest_errors = get_top_n_rows(scored, keys, [F.desc("mae_pct"), "eval_id"], top_n)
    return largest_errors.select(
        *keys,
        "place",
        "eval_id",
        "ticker",
        "predicted_price",
        "actual_price",
        "mae_pct",
    )


def estimate_error_quantiles(evaluations: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 percentage error per horizon and target month."""
    quantiles = F.percentile_approx("mae_pct", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        evaluations.filter("mae_pct IS NOT NULL")
        .groupBy("horizon", F.trunc("target_date", "month").alias("target_month"))
        .agg(F.count("*").alias("scored"), quantiles.alias("at"))
        .selectExpr(
            "horizon",
            "target_month",
            "scored",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def compare_holdout_to_live(holdout: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the holdout error with the audited live error per ticker and horizon, both measured on returns."""
    stack_args = ", ".join(f"'{horizon}', mae_{horizon}_pct" for horizon in HORIZONS)
    holdout_errors = holdout.selectExpr(
        "ticker", f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, holdout_pct)"
    )
    error = F.expr(
        "100 * abs(try_divide(actual_price - predicted_price, current_price))"
    )
    live = ledger.groupBy("ticker", "horizon").agg(
        F.count(error).alias("live_rows"), F.avg(error).alias("live_pct")
    )
    return holdout_errors.join(live, ["ticker", "horizon"], "left").withColumns(
        {
            "live_rows": F.coalesce("live_rows", F.lit(0)),
            "error_ratio": F.try_divide("live_pct", "holdout_pct"),
        }
    )
