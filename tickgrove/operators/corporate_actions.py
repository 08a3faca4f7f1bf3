"""Adjustments for splits and payouts, which change the close without changing the value of a holding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.accuracy import direction_correct, percent_error
from tickgrove.functions.dates import ALL_HISTORY, Period
from tickgrove.operators.bars import get_daily_bars
from tickgrove.schemas import CORPORATE_ACTIONS


def action_days(deliveries: DataFrame, period: Period = ALL_HISTORY) -> DataFrame:
    """``ticker, bar_date, split, payout`` for the bars with a positive split, dividend or capital gain."""
    bars = get_daily_bars(
        deliveries.select("ticker", "bar_ts", "bar_id", *CORPORATE_ACTIONS), period
    )
    return bars.filter(F.greatest(*CORPORATE_ACTIONS) > 0).selectExpr(
        "ticker",
        "bar_date",
        "IF(stock_splits > 0, stock_splits, 1D) AS split",
        "greatest(dividends, 0D) + greatest(capital_gains, 0D) AS payout",
    )


def rescore_for_corporate_actions(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute unadjusted and adjusted accuracy metrics for audited forecasts that span one of the `action_days`.

    Both sides of the join have a bounded number of rows per ticker and calendar day, and actions are rare.
    """
    current = F.col("current_price")
    predicted = F.col("predicted_price")
    actual = F.col("actual_price")
    adjusted = (actual + F.col("payout")) * F.col("split_factor")
    return (
        ledger.join(actions, "ticker")
        .filter("bar_date > prediction_date AND bar_date <= target_date")
        .groupBy("eval_id", "ticker", "horizon", current, predicted, actual)
        .agg(
            F.count("*").alias("action_days"),
            F.product("split").alias("split_factor"),
            F.sum("payout").alias("payout"),
        )
        .select(
            *("eval_id", "ticker", "horizon", "action_days", "split_factor", "payout"),
            adjusted.alias("adjusted_actual"),
            percent_error(actual, predicted).alias("mae_pct"),
            percent_error(adjusted, predicted).alias("adjusted_mae_pct"),
            direction_correct(current, predicted, actual).alias("direction_correct"),
            direction_correct(current, predicted, adjusted).alias(
                "adjusted_direction_correct"
            ),
        )
    )
