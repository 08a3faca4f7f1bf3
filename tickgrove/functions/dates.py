"""Date expressions that are independent of the session time zone and the current time."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Lookback window for each job, in months.
TRAINING_MONTHS = 60
INFERENCE_MONTHS = 24
AUDIT_MONTHS = 1

# Months in which most companies report quarterly results.
EARNINGS_MONTHS = (1, 4, 7, 10)

# Ukrainian weekday names for reports, Monday to Sunday.
WEEKDAY_NAMES = (
    "Понеділок",
    "Вівторок",
    "Середа",
    "Четвер",
    "П'ятниця",
    "Субота",
    "Неділя",
)


@dataclass(frozen=True)
class Period:
    """A date range from ``after`` (exclusive) to ``through`` (inclusive). ``None`` leaves that end unbounded."""

    after: date | None = None
    through: date | None = None

    @classmethod
    def trailing(cls, as_of: date, months: int) -> Period:
        """Return the ``months`` calendar months ending on ``as_of``, clamping the start day to its month's end."""
        year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
        day = min(as_of.day, calendar.monthrange(year, month + 1)[1])
        return cls(date(year, month + 1, day), as_of)

    def has_date(self, date_col: Column) -> Column:
        """Check whether a date is within the period."""
        condition = (
            F.lit(True) if self.after is None else date_col > _date_literal(self.after)
        )
        return (
            condition
            if self.through is None
            else condition & (date_col <= _date_literal(self.through))
        )

    def has_instant(self, timestamp: Column) -> Column:
        """Check whether a timestamp's UTC date is within the period. Supports Parquet predicate pushdown."""
        condition = (
            F.lit(True)
            if self.after is None
            else timestamp >= _midnight_after(self.after)
        )
        return (
            condition
            if self.through is None
            else condition & (timestamp < _midnight_after(self.through))
        )


ALL_HISTORY = Period()


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Local midnight east of UTC falls on the previous day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def add_business_days(date_col: Column, count: int) -> Column:
    """Add ``count`` weekdays to a date. Holidays are not skipped; weekend dates count as the preceding Friday."""
    if count < 1:
        raise ValueError("count must be at least 1")
    offsets = []
    for weekday in range(7):
        weeks, target_weekday = divmod(min(weekday, calendar.FRIDAY) + count, 5)
        offsets.append(7 * weeks + target_weekday - weekday)
    return F.date_add(
        date_col, F.get(F.expr(f"array{tuple(offsets)}"), day_of_week(date_col))
    )


def day_of_week(date_col: Column) -> Column:
    """Return the day of the week, from Monday (0) to Sunday (6)."""
    return F.weekday(date_col)


def earnings_season(
    date_col: Column, months: Sequence[int] = EARNINGS_MONTHS
) -> Column:
    """Return 1 if the date is in an earnings month, else 0."""
    return F.month(date_col).isin(*months).cast("int")


def iso_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")


def day_label(date_col: Column, weekday_names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Format a date as its weekday name followed by ``(dd.MM)``."""
    return F.concat(
        F.get(F.lit(list(weekday_names)), day_of_week(date_col)),
        F.date_format(date_col, " (dd.MM)"),
    )


def _date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def _midnight_after(day: date) -> Column:
    return F.timestamp_seconds(
        F.lit(calendar.timegm(day.timetuple()) + SECONDS_PER_DAY)
    )
