"""Queries that build the human-readable forecast and audit reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.operators import messages, reports
from tickgrove.operators.watchlists import explode_watchlists
from tickgrove.plans.inference import forecast_listed_tickers
from tickgrove.queries.common import (
    AS_OF,
    FIRST_RUN,
    create_store,
    compute_nightly_evaluations,
)
from tickgrove.queries.scoring import holdout_error
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.report_files import write_list_reports, write_report
from tickgrove.sources.store import format_run_name


def forecast_digest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write each watchlist's forecast report using the stored models and return the report lines."""
    feeds = Feeds(spark, data_dir)
    watchlists = feeds.read("watchlists")
    forecasts = forecast_listed_tickers(
        feeds, feeds.path("forest_trees"), watchlists, as_of
    ).filter("status = 'ok'")
    holdout_mae = holdout_error(spark, data_dir, as_of).select(
        "ticker", "mae_1d_pct", "mae_5d_pct"
    )
    lines = materialize(
        reports.forecast_digest(
            explode_watchlists(watchlists),
            forecasts.join(holdout_mae, "ticker", "left"),
        )
    )
    write_list_reports(
        create_store(spark).forecast_report, lines, format_run_name(FIRST_RUN)
    )
    return lines


def forecast_report_messages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Store each watchlist's forecast report as chat messages of at most 4,000 characters, and return them."""
    lines = forecast_digest(spark, data_dir, as_of)
    messages_table = create_store(spark).forecast_messages
    messages_table.replace(messages.list_messages(lines), format_run_name(FIRST_RUN))
    tickers_agg = F.expr(
        "sort_array(collect_list(struct(line_no, ticker)) FILTER (WHERE kind = 'current')).ticker AS tickers"
    )
    messages_agg = F.expr(
        "sort_array(collect_list(struct(chunk_no, chunk_text))).chunk_text AS messages"
    )
    report_summary = lines.groupBy("list_id").agg(
        F.count("*").alias("line_count"), tickers_agg
    )
    return report_summary.join(
        messages_table.read().groupBy("list_id").agg(messages_agg), "list_id"
    )


def audit_digest(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the nightly audit report and return its lines."""
    lines = _build_audit_digest(Feeds(spark, data_dir), as_of)
    write_report(
        create_store(spark).audit_report, lines, format_run_name(FIRST_RUN), "line_no"
    )
    return lines


def audit_report_messages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the nightly audit report as chat messages of at most 4,000 characters."""
    return messages.chunk_lines(_build_audit_digest(Feeds(spark, data_dir), as_of))


def report_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pending reports at line boundaries into messages of at most 4,000 characters."""
    return messages.chunk_reports(
        Feeds(spark, data_dir).read("report_texts"), ["report_id"]
    )


def _build_audit_digest(feeds: Feeds, as_of: date) -> DataFrame:
    return reports.audit_digest(materialize(compute_nightly_evaluations(feeds, as_of)))
