"""Audit job for a forecast log and ledger stored as CSV files whose schemas have evolved over time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.keyed import get_earliest_rows
from tickgrove.plans.audit import audit_log
from tickgrove.schemas import EVALUATION, LOG_CSV
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.folders import Folder
from tickgrove.sources.headed_csv import read_by_header
from tickgrove.sources.store import Store, format_run_name

log = logging.getLogger(__name__)

# Columns required to audit a forecast and to identify one that has already been audited.
LOG_KEYS = ("date", "ticker", "current_price")
LEDGER_KEYS = ("eval_id",)


def run_csv_audit(
    feeds: Feeds,
    store: Store,
    log_folder: str,
    ledger_folder: str,
    as_of: date,
    run_seq: int,
) -> DataFrame:
    """Import the CSV ledger into the store, audit the CSV log against it, and return the newly audited rows.

    Imported rows keep their original values, including extra columns, and use their file number as ``run_seq``. They
    are deduplicated by key, keeping the first line. A missing ledger folder is treated as empty. Invalid lines are
    written to the store's ``rejected_lines``. If a file in either folder is missing a key column,
    `headed_csv.InvalidHeaderError` reports it and nothing is written.

    Reruns are idempotent, even after an interruption. Late-arriving files are picked up by the next run.
    """
    commit_name = f"csv-{format_run_name(run_seq)}"
    lines_by_target = {
        "forecast_log": read_by_header(store.spark, log_folder, LOG_CSV, LOG_KEYS)
    }
    if Folder(store.spark, ledger_folder).exists():
        lines_by_target["ledger"] = read_by_header(
            store.spark, ledger_folder, EVALUATION, LEDGER_KEYS
        )
        valid_lines = (
            lines_by_target["ledger"]
            .filter("reason IS NULL")
            .selectExpr(*EVALUATION, "file_no AS run_seq", "line_no", "extra")
        )
        deduplicated = get_earliest_rows(valid_lines, ["eval_id"], "line_no")
        store.ledger.extend(
            lambda existing: deduplicated.join(existing, "eval_id", "left_anti"),
            f"{commit_name}-ledger",
        )
    else:
        log.warning("%s does not exist and counts as empty.", ledger_folder)

    for target, lines in lines_by_target.items():
        rejected = lines.filter("reason IS NOT NULL").withColumn(
            "target", F.col("file_path")
        )
        if store.rejected_lines.append_any(rejected, f"{commit_name}-{target}"):
            log.warning(
                "Some lines of the %s were set aside in %s.",
                target,
                store.rejected_lines.path,
            )

    valid_lines = lines_by_target["forecast_log"].filter("reason IS NULL")
    entries = valid_lines.selectExpr(
        "line_no AS log_id", "file_no AS run_seq", *LOG_CSV
    )
    return audit_log(
        feeds,
        store,
        entries.withColumnRenamed("date", "prediction_date"),
        as_of,
        run_seq,
        commit_name,
    )
