"""Arithmetic expressions that return null for a null operand or a zero divisor, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000

_COARSE_GRID = 2.0**-20
_FINE_GRID = 2.0**-60


def simple_return(price: Column, base: Column) -> Column:
    """Compute ``price / base - 1``."""
    return F.try_divide(price, base) - 1


def relative_distance(value: Column, base: Column) -> Column:
    """Compute ``(value - base) / base``."""
    return F.try_divide(value - base, base)


def return_to_price(price: Column, predicted_return: Column) -> Column:
    """Convert a predicted return to a predicted price."""
    return price * (1 + predicted_return)


def reproducible_sum(value: Column) -> Column:
    """Sum returns with a bitwise-identical result regardless of row order after a shuffle.

    Each value is split into two parts on fixed binary grids, whose sums are exact for up to 16,384 terms (Demmel and
    Nguyen, "Fast Reproducible Floating-Point Summation", 2013). Identical models therefore tie exactly, and a rerun
    never changes a trend or a rank. With more terms, the accuracy matches that of an ordinary sum.
    """
    coarse_part = F.rint(value / _COARSE_GRID) * _COARSE_GRID
    return (
        F.sum(coarse_part)
        + F.sum(F.rint((value - coarse_part) / _FINE_GRID)) * _FINE_GRID
    )


def reproducible_mean(value: Column) -> Column:
    """Compute the mean of the non-null values using `reproducible_sum`."""
    return F.try_divide(reproducible_sum(value), F.count(value))
