"""Deduplicate overlapping provider deliveries into one bar per series and UTC day.

The raw rows can be heavily skewed toward popular tickers. `get_daily_bars` pre-aggregates by series and day before
any shuffle; after that a series has at most one row per calendar day, which bounds every per-ticker window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.dates import ALL_HISTORY, Period, utc_date
from tickgrove.operators.keyed import (
    newest_rows,
    get_latest_rows_by_sorting,
    get_earliest_rows,
)


def get_date_range(
    df: DataFrame, date_col: Column | str, extra_days: int = 0
) -> Period:
    """Return the period from the first date to ``extra_days`` after the last, to prune price history before a join."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return (
        ALL_HISTORY
        if min_date is None
        else Period(min_date - timedelta(1), max_date + timedelta(extra_days))
    )


def normalize_deliveries(
    deliveries: DataFrame, period: Period = ALL_HISTORY
) -> DataFrame:
    """Filter deliveries to the period, replace ``bar_ts`` with ``bar_date`` and convert NaN to null."""
    value_exprs = [
        f"nanvl({name}, NULL) AS {name}" if data_type == "double" else name
        for name, data_type in deliveries.dtypes
        if name != "bar_ts"
    ]
    in_period = deliveries.filter(period.has_instant(F.col("bar_ts")))
    return in_period.withColumn("bar_date", utc_date("bar_ts")).selectExpr(
        "bar_date", *value_exprs
    )


def get_daily_bars(
    deliveries: DataFrame,
    period: Period = ALL_HISTORY,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Deduplicate to one bar per series and day in the period, taking all columns from the latest delivery."""
    return newest_rows(
        normalize_deliveries(deliveries, period), [*keys, "bar_date"], "bar_id"
    )


def get_daily_closes(deliveries: DataFrame, period: Period = ALL_HISTORY) -> DataFrame:
    """Return the close from the latest delivery per ticker and day, even if it is null."""
    return get_daily_bars(
        deliveries.select("ticker", "bar_ts", "bar_id", "close_price"), period
    )


def get_non_null_closes(
    deliveries: DataFrame, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return all deliveries in the period that have a non-null close."""
    closes = normalize_deliveries(
        deliveries.select("ticker", "bar_ts", "bar_id", "close_price"), period
    )
    return closes.filter("close_price IS NOT NULL")


def get_first_closes(deliveries: DataFrame, period: Period = ALL_HISTORY) -> DataFrame:
    """Return the first delivered close per ticker and day, before any restatement."""
    return get_earliest_rows(
        get_non_null_closes(deliveries, period), ["ticker", "bar_date"], "bar_id"
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge bars that have ``first_bar_id``. The result is independent of batch boundaries and batch order."""
    return get_latest_rows_by_sorting(
        bars, ["ticker", "bar_date"], "bar_id", first_bar_id=F.min("first_bar_id")
    )


def prepare_bar_batch(deliveries: DataFrame) -> DataFrame:
    """Convert a batch of deliveries to bars that `merge_bars` can merge with the stored bars."""
    return merge_bars(
        normalize_deliveries(deliveries).withColumn("first_bar_id", F.col("bar_id"))
    )
