"""Queries that audit forecasts against actual closing prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickgrove.functions.dates import AUDIT_MONTHS, Period
from tickgrove.operators import audit, scorecards
from tickgrove.operators.bars import get_daily_closes, get_date_range
from tickgrove.plans.audit import run_audit, run_backfill, run_catch_up
from tickgrove.plans.records import get_next_run_seq
from tickgrove.plans.takeover import take_over_ledger
from tickgrove.queries.common import (
    AS_OF,
    write_landing_file,
    create_store,
    create_store_with_records,
    compute_nightly_evaluations,
)
from tickgrove.schemas import EVALUATION
from tickgrove.session import new_shared_path
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.log_csv import publish_ledger_csv, read_ledger_csv


def audit_forecasts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly audit and return the rows appended to the ledger."""
    feeds = Feeds(spark, data_dir)
    run_seq = get_next_run_seq(feeds.read("forecast_log"))
    return run_audit(feeds, create_store_with_records(feeds), as_of, run_seq).select(
        *EVALUATION
    )


def audit_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill audits for forecasts older than the nightly lookback window and return the new ledger rows."""
    feeds = Feeds(spark, data_dir)
    run_seq = get_next_run_seq(feeds.read("forecast_log"))
    return run_backfill(feeds, create_store_with_records(feeds), as_of, run_seq).select(
        *EVALUATION
    )


def audit_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume auditing after an outage, assigning each forecast to the nightly run in which it was due."""
    feeds = Feeds(spark, data_dir)
    return run_catch_up(feeds, create_store_with_records(feeds)).select(
        *EVALUATION, "run_seq"
    )


def unaudited_forecasts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return forecasts that are not yet in the ledger, with the reason each is unaudited."""
    feeds = Feeds(spark, data_dir)
    log = feeds.read("forecast_log")
    closes = get_daily_closes(feeds.read("price_bars"), audit.get_target_period(log))
    forecasts = audit.get_unaudited_forecasts(log, feeds.read("audit_ledger"))
    return audit.classify_unaudited_forecasts(
        forecasts, closes, Period.trailing(as_of, AUDIT_MONTHS)
    )


def horizon_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the nightly audit's mean absolute percentage error and directional win rate per horizon."""
    return scorecards.horizon_scorecard(
        compute_nightly_evaluations(Feeds(spark, data_dir), as_of)
    )


def publish_audit_ledger(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish existing and new ledger rows as CSV with a common schema, then read them back."""
    feeds = Feeds(spark, data_dir)
    existing = audit.with_error_metrics(feeds.read("audit_ledger"))
    combined = existing.unionByName(
        compute_nightly_evaluations(feeds, as_of), allowMissingColumns=True
    )
    return read_ledger_csv(
        spark, publish_ledger_csv(combined, new_shared_path(spark, "ledger-csv"))
    )


def import_audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a CSV ledger, deduplicating to the first valid line per key, and return the stored rows."""
    store = create_store(spark)
    take_over_ledger(
        store, write_landing_file(Feeds(spark, data_dir), "audit_ledger_lines")
    )
    return store.ledger.read().select(*EVALUATION, "line_no", "repeats")


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts whose close changed after the audit and flag whether ``direction_correct`` would change."""
    feeds = Feeds(spark, data_dir)
    ledger = feeds.read("audit_ledger")
    return audit.find_restated_closes(
        ledger,
        get_daily_closes(
            feeds.read("price_bars"), get_date_range(ledger, "target_date")
        ),
    )
