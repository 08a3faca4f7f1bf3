"""Evaluate logged forecasts against realised closing prices, auditing each forecast once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.accuracy import (
    direction_correct,
    eval_id,
    percent_error,
    price_error,
    classify_revision,
)
from tickgrove.functions.dates import ALL_HISTORY, Period, add_business_days
from tickgrove.operators.bars import get_date_range
from tickgrove.operators.keyed import get_earliest_rows, prepare_for_skew_join
from tickgrove.schemas import EVALUATION, HORIZONS, OPEN_FORECAST

# Maximum gap between a prediction date and its target date.
MAX_HORIZON_SPAN = timedelta(days=7)


def get_first_forecasts(log: DataFrame) -> DataFrame:
    """Return the earliest log row per ticker and prediction date. Reruns for the same date are never audited."""
    return get_earliest_rows(log, ["ticker", "prediction_date"], "log_id")


def with_first_flag(log: DataFrame) -> DataFrame:
    """Add ``is_first``, which flags the rows that `get_first_forecasts` returns."""
    key_columns = ["ticker", "prediction_date"]
    first_log_ids = prepare_for_skew_join(
        log.groupBy(*key_columns).agg(F.min("log_id").alias("first_log_id"))
    )
    return log.join(first_log_ids, key_columns).selectExpr(
        *log.columns, "log_id = first_log_id AS is_first"
    )


def filter_log_by_target_period(log: DataFrame, target_period: Period) -> DataFrame:
    """Return the log rows that may have a target date in the period, using a filter that supports predicate pushdown."""
    prediction_period = Period(
        target_period.after and target_period.after - MAX_HORIZON_SPAN,
        target_period.through,
    )
    return log.filter(prediction_period.has_date(F.col("prediction_date")))


def get_target_period(log: DataFrame) -> Period:
    """Return a period that covers every target date in the log."""
    return get_date_range(log, "prediction_date", MAX_HORIZON_SPAN.days)


def unpivot_horizons(log: DataFrame) -> DataFrame:
    """Unpivot each log row into one row per ``horizon``, with ``predicted_price``, ``target_date`` and ``eval_id``."""
    prediction_date = F.col("prediction_date")
    horizons = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.col(f"pred_{horizon}").alias("predicted_price"),
            add_business_days(prediction_date, days).alias("target_date"),
        )
        for horizon, days in HORIZONS.items()
    ]
    unpivoted = log.select("*", F.inline(F.array(*horizons))).drop(
        *(f"pred_{horizon}" for horizon in HORIZONS)
    )
    return unpivoted.withColumn(
        "eval_id", eval_id(prediction_date, F.col("ticker"), F.col("horizon"))
    )


def exclude_audited(
    forecasts: DataFrame, ledger: DataFrame, target_period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the unpivoted forecasts with a target date in the period whose ``eval_id`` is not in the ledger.

    ``eval_id`` starts with the prediction date, so the ledger scan can skip rows that are too old to match.
    """
    if target_period.after is not None:
        ledger = ledger.filter(
            F.col("eval_id") >= (target_period.after - MAX_HORIZON_SPAN).isoformat()
        )
    return forecasts.filter(target_period.has_date(F.col("target_date"))).join(
        ledger, "eval_id", "left_anti"
    )


def get_unaudited_forecasts(
    log: DataFrame, ledger: DataFrame, target_period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the forecasts with a target date in the period that have not been audited yet."""
    return exclude_audited(
        unpivot_horizons(
            get_first_forecasts(filter_log_by_target_period(log, target_period))
        ),
        ledger,
        target_period,
    )


def evaluate_forecasts(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Score the forecasts that have a close on their exact target date; the others remain open.

    ``closes`` has one row per ticker and day. The result has the ledger's columns plus the lineage columns
    ``log_id``, ``logged_run_seq`` and the close's ``bar_id``.
    """
    matched = forecasts.join(
        _closes_by_target_date(closes, "actual_price"), ["ticker", "target_date"]
    )
    scored = with_error_metrics(matched.filter("actual_price IS NOT NULL"))
    return scored.selectExpr(
        *EVALUATION, "log_id", "run_seq AS logged_run_seq", "bar_id"
    )


def with_error_metrics(df: DataFrame) -> DataFrame:
    """Add ``mae_usd``, ``mae_pct`` and ``direction_correct``, computed from current, predicted and actual prices."""
    current = F.col("current_price")
    predicted = F.col("predicted_price")
    actual = F.col("actual_price")
    return df.withColumns(
        {
            "mae_usd": price_error(actual, predicted),
            "mae_pct": percent_error(actual, predicted),
            "direction_correct": direction_correct(current, predicted, actual),
        }
    )


def classify_unaudited_forecasts(
    forecasts: DataFrame, closes: DataFrame, lookback: Period
) -> DataFrame:
    """Add a ``status`` explaining why each forecast is open. An audit over ``lookback`` would score the ``due`` rows."""
    target_date = F.col("target_date")
    status = (
        F.when(Period(after=lookback.through).has_date(target_date), "pending")
        .when(F.isnull("bar_id"), "no_bar")
        .when(F.isnull("actual_price"), "no_close")
        .when(lookback.has_date(target_date), "due")
        .otherwise("lapsed")
    )
    joined = forecasts.join(
        _closes_by_target_date(closes, "actual_price"),
        ["ticker", "target_date"],
        "left",
    )
    return joined.select(*OPEN_FORECAST, status.alias("status"))


def assign_audit_runs(
    evaluations: DataFrame, runs: DataFrame, lookback_months: int
) -> DataFrame:
    """Add ``run_seq``: the first run, at or after the one that logged the forecast, whose lookback covers its target.

    Rows that no run could have audited are dropped. The broadcast side has one row per calendar day, listing the runs
    in the following ``lookback_months``.
    """
    lookback_expr = f"explode(sequence(date_add(add_months(run_date, -{lookback_months}), 1), run_date)) AS target_date"
    runs_by_date = (
        runs.selectExpr("run_seq", lookback_expr)
        .groupBy("target_date")
        .agg(F.collect_list("run_seq").alias("runs"))
    )
    return (
        evaluations.join(F.broadcast(runs_by_date), "target_date")
        .selectExpr(
            *evaluations.columns,
            "array_min(filter(runs, run -> run >= logged_run_seq)) AS run_seq",
        )
        .filter("run_seq IS NOT NULL")
    )


def find_restated_closes(ledger: DataFrame, closes: DataFrame) -> DataFrame:
    """Return ledger rows whose close has changed since the audit, flagging those where ``direction_correct`` flips."""
    current = F.col("current_price")
    predicted = F.col("predicted_price")
    audited_close = F.col("actual_price")
    latest_close = F.col("close_now")
    verdict_changes = direction_correct(
        current, predicted, audited_close
    ) != direction_correct(current, predicted, latest_close)
    joined = ledger.join(
        _closes_by_target_date(closes, "close_now").drop("bar_id"),
        ["ticker", "target_date"],
        "left",
    )
    return joined.filter(~audited_close.eqNullSafe(latest_close)).select(
        "eval_id",
        "ticker",
        "target_date",
        audited_close,
        latest_close,
        classify_revision(audited_close, latest_close).alias("kind"),
        verdict_changes.alias("verdict_changes"),
    )


def _closes_by_target_date(closes: DataFrame, price_alias: str) -> DataFrame:
    return closes.selectExpr(
        "ticker", "bar_date AS target_date", f"close_price AS {price_alias}", "bar_id"
    )
