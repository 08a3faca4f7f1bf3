"""Streaming queries that track logged forecasts and record their evaluations in the ledger."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickgrove.functions.dates import AUDIT_MONTHS, Period
from tickgrove.operators.audit import (
    evaluate_forecasts,
    get_unaudited_forecasts,
    with_error_metrics,
)
from tickgrove.operators.bars import (
    get_first_closes,
    get_date_range,
    get_non_null_closes,
)
from tickgrove.operators.keyed import get_earliest_rows
from tickgrove.operators.scorecards import build_scorecard
from tickgrove.operators.watchlists import build_ticker_filter
from tickgrove.session import materialize
from tickgrove.sources.store import Store
from tickgrove.streaming.sink import start_stream


def utc_today() -> date:
    return datetime.now(UTC).date()


def start_audit(
    deliveries: DataFrame,
    store: Store,
    as_of: date,
    run_seq: int,
    interval: str | None = None,
    today: Callable[[], date] = utc_today,
) -> StreamingQuery:
    """Audit each logged forecast against the first close received for its target date. Assumes ordered deliveries.

    Pending forecasts are those in the log but not in the ledger, so they survive a restart without separate state, and
    a restated close is ignored because its forecast is no longer pending. A forecast logged after its close has been
    processed is left to the nightly audit.

    The lookback window ends on ``as_of``. If ``interval`` is set, it advances with the latest close, but never past
    ``today()``. Closes dated after the window are buffered in the store until it covers them, in this or a later run.
    """
    high_water_mark = as_of

    def audit_batch(closes: DataFrame, commit_name: str) -> None:
        nonlocal high_water_mark
        lookback = Period(
            Period.trailing(high_water_mark, AUDIT_MONTHS).after,
            max(as_of, today()) if interval else as_of,
        )
        store.early_closes.append_any(
            closes.filter(Period(after=lookback.through).has_date(F.col("bar_date"))),
            commit_name,
        )
        due_closes = closes.unionByName(store.early_closes.read()).filter(
            lookback.has_date(F.col("bar_date"))
        )
        targets = get_date_range(due_closes, "bar_date")
        if targets.through:
            store.ledger.extend(
                partial(
                    _build_new_evaluations,
                    store.forecast_log.read(),
                    due_closes,
                    targets,
                    run_seq,
                ),
                commit_name,
            )
            high_water_mark = max(high_water_mark, targets.through)

    if store.early_closes.version():
        audit_batch(
            store.early_closes.read().limit(0), f"stream-start-{store.ledger.version()}"
        )
    closes = deliveries.select("ticker", "bar_ts", "bar_id", "close_price")
    recent_closes = closes.filter(
        Period(after=Period.trailing(as_of, AUDIT_MONTHS).after).has_instant(
            F.col("bar_ts")
        )
    )
    checkpoint = store.checkpoint("audit")
    return start_stream(
        recent_closes,
        lambda batch, name: audit_batch(materialize(get_first_closes(batch)), name),
        checkpoint,
        interval,
    )


def start_open_forecasts(
    log: DataFrame,
    deliveries: DataFrame,
    ledger: DataFrame,
    store: Store,
    as_of: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table of forecasts awaiting a close. The two input streams may interleave in any order.

    Dates that have a close are tracked in a store table, so executors hold no state. Each batch's forecasts are checked
    against that table's partitions for their target months, and its closes against the matching open forecasts.
    """
    targets = Period(after=Period.trailing(as_of, AUDIT_MONTHS).after)
    join_keys = ["ticker", "target_date"]

    def upsert_batch(batch: DataFrame, commit_name: str) -> None:
        store.closed_days.append(
            batch.filter("log_id IS NULL").select(*join_keys).distinct(), commit_name
        )
        newly_closed = store.open_forecasts.read(
            store.closed_days.read_written(commit_name)
        ).withColumn("closed", F.lit(True))
        log_entries = batch.filter("log_id IS NOT NULL").select(*log.columns)
        unaudited = materialize(
            get_unaudited_forecasts(log_entries, ledger, targets).withColumn(
                "closed", F.lit(False)
            )
        )
        pending = unaudited.join(
            store.closed_days.read(unaudited.select(*join_keys)), join_keys, "left_anti"
        )
        store.open_forecasts.append(
            pending.select(*newly_closed.columns).union(newly_closed), commit_name
        )

    closes = get_non_null_closes(deliveries, targets).selectExpr(
        "ticker", "bar_date AS target_date"
    )
    events = log.unionByName(closes, allowMissingColumns=True)
    return start_stream(
        events, upsert_batch, store.checkpoint("open_forecasts"), interval
    )


def open_forecasts(store: Store) -> DataFrame:
    """Return the forecasts still awaiting a close, as maintained by `start_open_forecasts`."""
    return store.open_forecasts.read().filter("NOT closed").drop("closed")


def start_run_scorecard(
    ledger: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain a scorecard per audit run and horizon as ledger rows arrive. State grows by two rows per nightly run."""
    scorecards = build_scorecard(with_error_metrics(ledger), ["run_seq", "horizon"])
    checkpoint = store.checkpoint("run_scorecard")
    return start_stream(
        scorecards, store.live_scorecards.append, checkpoint, interval, aggregated=True
    )


def _build_new_evaluations(
    log: DataFrame, closes: DataFrame, targets: Period, run_seq: int, ledger: DataFrame
) -> DataFrame:
    """Build the new ledger rows for ``closes``, reading only their tickers and dates from the ledger and the log."""
    ticker_filter = build_ticker_filter(closes)
    pending = get_unaudited_forecasts(
        ticker_filter(log), ticker_filter(ledger), targets
    )
    return evaluate_forecasts(
        pending, get_earliest_rows(closes, ["ticker", "bar_date"], "bar_id")
    ).withColumn("run_seq", F.lit(run_seq))
