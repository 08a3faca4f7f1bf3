"""Backtest a long-only strategy based on the one-day forecasts, ignoring transaction costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.functions.arithmetic import simple_return
from tickgrove.operators.audit import get_first_forecasts
from tickgrove.operators.features import date_ordered_window


def build_candidate_trades(log: DataFrame, closes: DataFrame) -> DataFrame:
    """Return each day's first forecast with its close-to-close ``trade_return`` and a ``bought`` flag.

    Non-positive closes are ignored. A ticker is bought if its forecast exceeds the price logged with it.
    """
    close = F.col("close_price")
    forward_returns = closes.filter(close > 0).select(
        "ticker",
        F.col("bar_date").alias("prediction_date"),
        F.lead("bar_date").over(date_ordered_window()).alias("exit_date"),
        simple_return(F.lead(close).over(date_ordered_window()), close).alias(
            "trade_return"
        ),
    )
    signals = get_first_forecasts(log).selectExpr(
        "ticker", "prediction_date", "pred_1d > current_price AS bought"
    )
    return signals.join(forward_returns, ["ticker", "prediction_date"]).filter(
        "bought IS NOT NULL AND exit_date IS NOT NULL"
    )


def backtest_watchlists(trades: DataFrame, watchlist_entries: DataFrame) -> DataFrame:
    """Compute equal-weighted daily and compounded returns per watchlist and exit date, for bought and for all tickers.

    Each window partition covers one watchlist and has at most one row per calendar day.
    """
    daily_returns = (
        watchlist_entries.select("list_id", "ticker")
        .distinct()
        .join(trades, "ticker")
        .groupBy("list_id", "exit_date")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("bought").alias("bought"),
            F.expr(
                "coalesce(avg(trade_return) FILTER (WHERE bought), 0D) AS signal_return"
            ),
            F.avg("trade_return").alias("hold_return"),
        )
    )
    cumulative_window = Window.partitionBy("list_id").orderBy("exit_date")
    portfolio_values = {
        f"{strategy}_value": F.product(1 + F.col(f"{strategy}_return")).over(
            cumulative_window
        )
        for strategy in ("signal", "hold")
    }
    return daily_returns.withColumns(portfolio_values).withColumn(
        "peak_value",
        F.greatest(F.max("signal_value").over(cumulative_window), F.lit(1.0)),
    )
