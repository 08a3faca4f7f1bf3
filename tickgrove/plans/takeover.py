"""Import an existing CSV forecast log or audit ledger. Invalid lines are quarantined and do not fail the import.

Imported rows are assigned to run 0 and precede all rows that the store adds. A missing file is treated as empty, an
unreadable file fails before anything is written, and repeating an import is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.record_lines import (
    SKIPPED,
    count_lines_by_status,
    parse_ledger_lines,
    parse_log_lines,
)
from tickgrove.plans.records import seed_table
from tickgrove.session import materialize
from tickgrove.sources.folders import Folder
from tickgrove.sources.log_csv import read_lines
from tickgrove.sources.store import Store
from tickgrove.sources.tables import Table

log = logging.getLogger(__name__)


def take_over_log(store: Store, path: str) -> None:
    """Seed the store's forecast log with a file's valid lines, using each line number as the ``log_id``."""
    _import_file(
        store,
        store.forecast_log,
        path,
        lambda lines: parse_log_lines(lines).withColumn("log_id", F.col("line_no")),
    )


def take_over_ledger(store: Store, path: str) -> None:
    """Seed the store's ledger with the first valid line per key, so that later audits skip those forecasts."""
    _import_file(store, store.ledger, path, parse_ledger_lines)


def _import_file(
    store: Store, table: Table, path: str, parse: Callable[[DataFrame], DataFrame]
) -> None:
    if not Folder(store.spark, path).exists():
        log.warning("%s does not exist and counts as empty.", path)
        return
    table_name = table.path.rpartition("/")[2]
    parsed = materialize(parse(read_lines(store.spark, path)))
    seed_table(table, parsed.filter("reason IS NULL").withColumn("run_seq", F.lit(0)))
    store.rejected_lines.append(
        parsed.filter(F.col("reason") != SKIPPED).withColumn(
            "target", F.lit(table_name)
        ),
        table_name,
    )
    store.import_counts.append(
        count_lines_by_status(parsed).withColumn("target", F.lit(table_name)),
        table_name,
    )
