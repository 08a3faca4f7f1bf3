"""Technical indicators over a series of daily bars.

``window`` must be partitioned by series and ordered by date. Rolling windows are measured in bars, not days, include
the current bar, and return null unless the frame is full and contains no nulls.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickgrove.functions.arithmetic import relative_distance, simple_return

# Replaces an average loss of exactly 0 in the relative strength index to avoid division by zero.
ZERO_LOSS = 1e-9

_BLOCK_BARS = 20


def moving_average(value: Column, num_bars: int, window: WindowSpec) -> Column:
    """Compute the mean of the last ``num_bars`` values.

    Spark recomputes a sliding frame for every row, so long windows are built from lagged 20-bar sums: 30 steps for
    200 bars. Unlike a difference of cumulative sums, the result does not depend on values outside the frame.
    """
    num_blocks, remainder = divmod(num_bars, _BLOCK_BARS)
    partial_sums = (
        [_over_full_window(F.sum(value), value, remainder, window)] if remainder else []
    )
    if num_blocks:
        block_sum = _over_full_window(F.sum(value), value, _BLOCK_BARS, window)
        partial_sums += [
            F.lag(block_sum, offset).over(window)
            for offset in range(remainder, num_bars, _BLOCK_BARS)
        ]
    return reduce(add, partial_sums) / num_bars


def daily_return(close: Column, window: WindowSpec) -> Column:
    """Compute the return since the previous bar, regardless of the days between them. Gaps are never filled."""
    return simple_return(close, F.lag(close).over(window))


def rolling_volatility(returns: Column, num_bars: int, window: WindowSpec) -> Column:
    """Compute the sample standard deviation of the last ``num_bars`` returns, not annualised."""
    return _over_full_window(F.stddev_samp(returns), returns, num_bars, window)


def intraday_return(open_price: Column, close: Column) -> Column:
    """Compute the return from open to close."""
    return relative_distance(close, open_price)


def day_range(high: Column, low: Column) -> Column:
    """Compute the daily high-low range as a fraction of the low."""
    return relative_distance(high, low)


def overnight_gap(open_price: Column, close: Column, window: WindowSpec) -> Column:
    """Compute the return from the previous bar's close to the current bar's open."""
    return relative_distance(open_price, F.lag(close).over(window))


def volume_ratio(volume: Column, num_bars: int, window: WindowSpec) -> Column:
    """Compute the ratio of volume to its moving average over the last ``num_bars`` bars."""
    return F.try_divide(volume, moving_average(volume.cast("double"), num_bars, window))


def average_gain_loss(
    close: Column, num_bars: int, window: WindowSpec
) -> tuple[Column, Column]:
    """Compute the unsmoothed average gain and loss over the last ``num_bars`` bars. A null change counts as 0."""
    change = close - F.lag(close).over(window)
    zero = F.lit(0.0)
    gain = F.greatest(zero, change)
    loss = F.greatest(zero, -change)
    return moving_average(gain, num_bars, window), moving_average(
        loss, num_bars, window
    )


def rsi(average_gain: Column, average_loss: Column) -> Column:
    """Compute the relative strength index. A flat series gives 0, not 50."""
    loss = F.when(average_loss == 0, ZERO_LOSS).otherwise(average_loss)
    return 100 - 100 / (1 + average_gain / loss)


def _over_full_window(
    aggregate: Column, value: Column, num_bars: int, window: WindowSpec
) -> Column:
    frame = window.rowsBetween(1 - num_bars, 0)
    return F.when(F.count(value).over(frame) == num_bars, aggregate.over(frame))
