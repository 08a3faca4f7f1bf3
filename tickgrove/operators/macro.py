"""Enrich bars with macro features from the market index and its volatility index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.functions.dates import ALL_HISTORY, Period
from tickgrove.functions.indicators import daily_return
from tickgrove.operators.bars import get_daily_bars

INDEX, VOLATILITY_INDEX = MACRO_SYMBOLS = ("SP500", "VIX")

# Feature -> (source symbol, calm-market default that training uses when the entire series is missing).
MACRO_DEFAULTS = {"sp500_return": (INDEX, 0.0), "vix_close": (VOLATILITY_INDEX, 15.0)}


def get_daily_macro(
    deliveries_df: DataFrame, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return ``symbol, bar_date, close_price`` with one row per macro series and day."""
    macro_df = deliveries_df.filter(F.col("symbol").isin(*MACRO_SYMBOLS))
    return get_daily_bars(macro_df, period, keys=["symbol"]).select(
        "symbol", "bar_date", "close_price"
    )


def pivot_macro_by_date(macro_df: DataFrame) -> DataFrame:
    """Pivot to one row per date in either series. The index return uses the index's calendar, not a ticker's."""
    close = F.col("close_price")
    is_index = F.col("symbol") == INDEX
    returns_df = macro_df.withColumn(
        "daily_return",
        daily_return(close, Window.partitionBy("symbol").orderBy("bar_date")),
    )
    return returns_df.groupBy("bar_date").agg(
        F.max(F.when(is_index, close)).alias("sp500_close"),
        F.max(F.when(is_index, F.col("daily_return"))).alias("sp500_return"),
        F.max(F.when(F.col("symbol") == VOLATILITY_INDEX, close)).alias("vix_close"),
    )


def find_missing_macro_series(macro_df: DataFrame) -> DataFrame:
    """Return the ``symbol`` of each macro series with no rows. Training uses default values for these."""
    expected_symbols_df = macro_df.sparkSession.range(1).select(
        F.explode(F.lit(list(MACRO_SYMBOLS))).alias("symbol")
    )
    return expected_symbols_df.subtract(macro_df.select("symbol"))


def join_macro(
    bars_df: DataFrame, macro_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Left join ``sp500_return`` and ``vix_close`` on the exact date; unmatched dates get null.

    If a series has no rows, every bar gets its default, or null if ``strict``. The broadcast side has one row per
    calendar day, regardless of the number of tickers and deliveries.
    """
    joined_df = bars_df.join(
        F.broadcast(pivot_macro_by_date(macro_df).select("bar_date", *MACRO_DEFAULTS)),
        "bar_date",
        "left",
    )
    if strict:
        return joined_df
    available_symbols = (
        macro_df.filter(F.col("symbol").isin(*MACRO_SYMBOLS))
        .agg(F.collect_set("symbol"))
        .scalar()
    )
    return joined_df.withColumns(
        {
            feature: F.when(
                F.array_contains(available_symbols, symbol), F.col(feature)
            ).otherwise(default)
            for feature, (symbol, default) in MACRO_DEFAULTS.items()
        }
    )
