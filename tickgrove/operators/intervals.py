"""Split conformal prediction intervals for price forecasts, calibrated on each ticker's own audited errors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgrove.operators.audit import get_first_forecasts, unpivot_horizons
from tickgrove.schemas import DOUBLE, LONG

_SERIES_KEY = ["ticker", "horizon"]


def compute_forecast_intervals(
    log_df: DataFrame, ledger_df: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Compute a ``coverage_pct`` interval for each day's first forecast, and whether it ``covered`` the actual close.

    Errors are relative to the price at forecast time. Only errors from earlier runs are used, to avoid look-ahead bias.
    The interval is null if there are too few. A task holds one ticker and horizon at a time, with at most one forecast
    and one error per day.
    """
    if not 0 < coverage_pct < 100:
        raise ValueError("percent must lie between 0 and 100")
    forecast_cols = ["eval_id", *_SERIES_KEY, "prediction_date", "predicted_price"]
    forecasts_df = unpivot_horizons(get_first_forecasts(log_df)).filter(
        "predicted_price IS NOT NULL AND current_price > 0"
    )
    forecasts_df = forecasts_df.select(*forecast_cols, "current_price", "run_seq")
    relative_error = F.expr(
        "try_divide(abs(actual_price - predicted_price), current_price) AS error"
    )
    errors_df = (
        ledger_df.filter("current_price > 0")
        .select(*_SERIES_KEY, "run_seq", relative_error)
        .dropna()
    )

    def calibrate(forecasts: pa.Table, errors: pa.Table) -> pa.Table:
        errors = errors.sort_by("run_seq")
        margins = pa.array(
            iter_conformal_margins(errors["error"].to_pylist(), coverage_pct),
            pa.float64(),
        )
        history_counts = np.searchsorted(
            errors["run_seq"].to_numpy(), forecasts["run_seq"].to_numpy()
        )
        return forecasts.append_column(
            "history_rows", pa.array(history_counts)
        ).append_column("margin", margins.take(history_counts))

    schema = (
        StructType(list(forecasts_df.schema))
        .add("history_rows", LONG)
        .add("margin", DOUBLE)
    )
    calibrated_df = (
        forecasts_df.groupBy(*_SERIES_KEY)
        .cogroup(errors_df.groupBy(*_SERIES_KEY))
        .applyInArrow(calibrate, schema)
    )
    lower_bound, upper_bound = (
        f"predicted_price {sign} margin * current_price" for sign in "-+"
    )
    return calibrated_df.join(
        ledger_df.select("eval_id", "actual_price"), "eval_id", "left"
    ).selectExpr(
        *forecast_cols,
        "history_rows",
        "margin",
        f"{lower_bound} AS low_price",
        f"{upper_bound} AS high_price",
        f"actual_price BETWEEN {lower_bound} AND {upper_bound} AS covered",
    )


def iter_conformal_margins(
    errors: Iterable[float], coverage_pct: int
) -> Iterator[float | None]:
    """Yield the conformal quantile of the first n errors, for n = 0, 1, 2, ...

    This is the error at ascending rank ceil((n + 1) * coverage_pct / 100), or None if there is no such rank.
    Spark's percentile over an expanding window would re-sort the history for each row; two heaps take O(log n) per row.
    """
    lower_heap, upper_heap = [], []
    yield None
    for count, error in enumerate(errors, 1):
        heappush(upper_heap, -heappushpop(lower_heap, -error))
        rank = -(-(count + 1) * coverage_pct // 100)
        while upper_heap and len(lower_heap) < rank:
            heappush(lower_heap, -heappop(upper_heap))
        yield -lower_heap[0] if rank <= count else None
