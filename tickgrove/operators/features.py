"""Definitions of the 19 model features, shared by training, inference and the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgrove.functions import indicators
from tickgrove.functions.arithmetic import relative_distance
from tickgrove.functions.dates import day_of_week, earnings_season
from tickgrove.operators.fundamentals import join_fundamentals
from tickgrove.operators.keyed import newest_rows
from tickgrove.operators.macro import join_macro
from tickgrove.operators.watchlists import with_lookup_join_hint
from tickgrove.schemas import BAR_VALUES, FEATURES
from tickgrove.session import materialize

# The longest lookback window of any feature: a bar affects its own row and the next 199.
MAX_WINDOW_ROWS = 200


@dataclass(frozen=True)
class MarketData:
    """Feature inputs: bars and macro closes (one row per series and day) and fundamentals (one row per ticker)."""

    bars: DataFrame
    macro: DataFrame
    fundamentals: DataFrame

    def with_bars(self, bars: DataFrame) -> MarketData:
        """Return a copy with ``bars`` replaced."""
        return replace(self, bars=bars)


def date_ordered_window(keys: Sequence[str] = ("ticker",)) -> WindowSpec:
    """Return a window over each series in date order. Windows with this spec share one shuffle and one sort."""
    return Window.partitionBy(*keys).orderBy("bar_date")


def whole(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_indicators(bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add the features that depend only on the series' own bars. Catalyst prunes any the caller doesn't select."""
    window = date_ordered_window(keys)
    open_price, high, low, close, volume, bar_date = map(
        F.col, [*BAR_VALUES, "bar_date"]
    )
    average_gain, average_loss = indicators.average_gain_loss(close, 14, window)
    daily_return = indicators.daily_return(close, window)
    window_features = {
        "ma_5": indicators.moving_average(close, 5, window),
        "ma_20": indicators.moving_average(close, 20, window),
        "ma_200": indicators.moving_average(close, MAX_WINDOW_ROWS, window),
        "daily_return": daily_return,
        "volatility_5": indicators.rolling_volatility(daily_return, 5, window),
        "gap": indicators.overnight_gap(open_price, close, window),
        "volume_ratio": indicators.volume_ratio(volume, 15, window),
        "avg_gain": average_gain,
        "avg_loss": average_loss,
    }
    row_features = {
        "intraday_return": indicators.intraday_return(open_price, close),
        "day_range": indicators.day_range(high, low),
        "day_of_week": day_of_week(bar_date),
        "earnings_season": earnings_season(bar_date),
        "rsi_14": indicators.rsi(F.col("avg_gain"), F.col("avg_loss")),
        "distance_to_ma200": relative_distance(close, F.col("ma_200")),
    }
    return bars.withColumns(window_features).withColumns(row_features)


def build_feature_matrix(market: MarketData, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per bar: ``ticker``, ``bar_date``, the ``carry`` columns and the features, which may be null."""
    with_macro = join_macro(with_indicators(market.bars), market.macro)
    # The bars are already partitioned by ticker. A hash join also preserves their date order for later windows.
    with_fundamentals = join_fundamentals(
        with_macro, market.fundamentals.hint("shuffle_hash")
    )
    return with_fundamentals.selectExpr("ticker", "bar_date", *carry, *FEATURES)


def is_complete() -> Column:
    """Return a predicate that is true when all 19 features are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def complete_rows(features: DataFrame) -> DataFrame:
    """Filter to rows with no null or NaN features.

    Each feature has its own predicate. Spark's optimizer propagates a multi-column predicate, such as ``dropna``, to
    every combination of column aliases; for 19 renamed features, the resulting half a million exhaust its memory.
    """
    return features.filter(
        is_complete() & F.expr(" AND ".join(f"NOT isnan({name})" for name in FEATURES))
    )


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return each ticker's latest complete row, with ``days_behind``, its lag behind the ticker's latest bar."""
    with_complete_date = features.withColumn(
        "complete_date", F.when(is_complete(), F.col("bar_date"))
    )
    days_behind = F.datediff(F.max("bar_date"), F.max("complete_date"))
    latest = newest_rows(
        with_complete_date, ["ticker"], "complete_date", days_behind=days_behind
    )
    return latest.filter("complete_date IS NOT NULL").drop("complete_date")


def get_inference_features(
    market: MarketData, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest row per series that passes the stricter validation used for inference.

    Macro values are not defaulted, and the bar itself must be complete: dividends and splits must be non-null, as
    must capital gains if the series ever reports them.
    """
    reports_gains = F.count("capital_gains").over(whole(date_ordered_window(keys))) > 0
    has_actions = F.expr("dividends IS NOT NULL AND stock_splits IS NOT NULL")
    bars = market.bars.withColumn(
        "finished", has_actions & (F.isnotnull("capital_gains") | ~reports_gains)
    )
    df = join_macro(with_indicators(bars, keys), market.macro, strict=True).filter(
        "finished"
    )
    valid_df = df.selectExpr(
        *keys, "bar_date", *(name for name in FEATURES if name in df.columns)
    ).dropna()
    # Valuation ratios are non-null whenever the close is, so they are only needed for the selected row.
    with_fundamentals = join_fundamentals(
        newest_rows(valid_df, keys, "bar_date"), market.fundamentals
    )
    return with_fundamentals.selectExpr(*keys, "bar_date", *FEATURES)


def changed_features(market: MarketData, new_bars: DataFrame) -> DataFrame:
    """Return the feature rows to upsert for ``new_bars``, with ``action`` set to insert or update.

    A bar is ``touched`` if it is new or supersedes a stored bar with different values. A row is ``affected`` if its
    longest lookback window contains a touched bar. Features are computed only over the affected rows and the
    lookback window before each touched bar.
    """
    values = F.struct(*BAR_VALUES)
    existing = market.bars.select(
        "ticker", "bar_date", F.col("bar_id").alias("old_id"), values.alias("old")
    )
    incoming = new_bars.select(
        "ticker", "bar_date", F.col("bar_id").alias("new_id"), values.alias("new")
    )
    incoming_tickers = with_lookup_join_hint(
        materialize(incoming.select("ticker").distinct()), "ticker"
    )
    merged = (
        existing.join(incoming_tickers, "ticker", "left_semi")
        .unionByName(incoming, allowMissingColumns=True)
        # Repartition by ticker so the aggregation and the windows below share one shuffle.
        .repartition("ticker")
        .groupBy("ticker", "bar_date")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("old_id", "old", "new_id", "new")
            )
        )
        .withColumn("bar", F.expr("IF(old_id IS NULL OR new_id > old_id, new, old)"))
        .selectExpr(
            "ticker",
            "bar_date",
            "bar.*",
            "IF(old_id IS NULL, 'insert', 'update') AS action",
            "NOT (bar <=> old) AS touched",
        )
    )
    window = date_ordered_window()
    change_count = F.count_if("touched").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lag_count = F.lag(change_count, MAX_WINDOW_ROWS, 0).over(window)
    lead_count = F.coalesce(
        F.lead(change_count, MAX_WINDOW_ROWS - 1).over(window),
        F.max(change_count).over(whole(window)),
    )
    flagged = merged.withColumns(
        {"affected": change_count > lag_count, "needed": lead_count > lag_count}
    )
    features = build_feature_matrix(
        market.with_bars(flagged.filter("needed")), carry=["action", "affected"]
    )
    return features.filter("affected").drop("affected")


def feature_vector() -> Column:
    """Return the features as an array of 32-bit floats, in the order the models expect."""
    return F.expr(f"array({', '.join(f'float({name})' for name in FEATURES)})")
