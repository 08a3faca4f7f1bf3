"""Column expressions for identifying and scoring individual price forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickgrove.functions.dates import iso_date


def eval_id(prediction_date: Column, ticker: Column, horizon: Column) -> Column:
    """Build a forecast's audit key: ``yyyy-MM-dd_ticker_horizon``."""
    return F.concat_ws("_", iso_date(prediction_date), ticker, horizon)


def trend(predicted: Column, current: Column) -> Column:
    """Return ``up`` if the predicted price exceeds the current price, else ``down`` (including no change)."""
    return F.when(predicted > current, "up").otherwise("down")


def price_direction(price: Column, current: Column) -> Column:
    """Return 1, 0 or -1 when ``price`` is above, equal to or below ``current``. A null price gives 0."""
    return F.when(price > current, 1).when(price < current, -1).otherwise(0)


def direction_correct(current: Column, predicted: Column, actual: Column) -> Column:
    """Return 1 if the predicted and actual moves have the same direction, else 0. Flat matches only flat."""
    return (
        price_direction(predicted, current) == price_direction(actual, current)
    ).cast("int")


def price_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error in currency units."""
    return F.abs(actual - predicted)


def percent_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a percentage of the actual price."""
    return F.try_divide(100 * price_error(actual, predicted), actual)


def classify_revision(old_close: Column, new_close: Column) -> Column:
    """Classify a provider's revision of a closing price as ``filled``, ``withdrawn`` or ``restated``."""
    return (
        F.when(old_close.isNull(), "filled")
        .when(new_close.isNull(), "withdrawn")
        .otherwise("restated")
    )
