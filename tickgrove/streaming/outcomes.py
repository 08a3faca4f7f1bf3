"""Stateful streaming query that settles each forecast exactly once, as either audited against its close or lapsed.

Forecasts and closes may arrive in either order. They are matched in keyed state, with one entry per ticker group and
14-day range of target dates. A forecast's *deadline* is the start of the day one calendar month after its target date.
Event time is each row's arrival time, never the wall clock, and the watermark follows the slower of the two streams.
An outcome is written only after the watermark passes every row that could change it, so results do not depend on batch
boundaries or on how the streams interleave. Once the watermark passes a date's deadline, its rows are evicted, which
bounds the state to about a month of dates per ticker.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickgrove.functions.dates import AUDIT_MONTHS, SECONDS_PER_DAY, utc_date
from tickgrove.operators.audit import (
    exclude_audited,
    unpivot_horizons,
    with_error_metrics,
)
from tickgrove.operators.bars import normalize_deliveries, get_date_range
from tickgrove.schemas import DOUBLE, LONG, OPEN_FORECAST, struct
from tickgrove.sources.folders import NO_MAX_FILE_AGE_OPTIONS, Folder
from tickgrove.sources.store import Store
from tickgrove.streaming.sink import start_stream

# Rows are stored in state as JSON payloads, which are never parsed in Python.
_FORECAST = struct(**OPEN_FORECAST, current_price=DOUBLE)
_CLOSE = struct(bar_id=LONG, actual_price=DOUBLE)

# Target dates per state entry. Each response repeats a month of closes, and per-call overhead far exceeds per-row cost.
_ENTRY_DAYS = 14

# Ticker groups per store bucket. Tickers share state entries for the same reason. Checkpoints depend on this value.
_GROUPS_PER_BUCKET = 8

# Within a ticker and target date, each forecast uses its key as its slot, and the close uses this one.
_CLOSE_SLOT = ""

_EVENT_SCHEMA = "struct<ticker: string, target_day: int, deadline: long, slot: string, micros: long, row_id: long, row: string>"
_STATE_SCHEMA = f"earliest array<{_EVENT_SCHEMA}>, settled array<string>"
_DECISION_SCHEMA = "forecast string, close string, decided_micros long"


class _Event(NamedTuple):
    ticker: str
    target_day: int
    deadline: int
    slot: str
    micros: int
    row_id: int
    row: str


def add_log_event_time(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the start time of each row's run. Rows with no matching run are dropped."""
    return log.join(runs.selectExpr("run_seq", "started_at AS arrived_at"), "run_seq")


def add_delivery_event_time(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the fetch time of each row's request. Rows with no matching request are dropped."""
    return deliveries.join(
        fetch_log.selectExpr("fetch_id", "fetched_at AS arrived_at"), "fetch_id"
    )


def mark_complete_through(store: Store, through: date) -> None:
    """Mark input as complete through this UTC date, so that the watermark advances even while a stream is idle."""
    markers = _get_completion_marker_folder(store)
    if not markers.has(f"{through}.txt"):
        markers.publish(f"{through}.txt", f"{through}\n")


def start_outcomes(
    log: DataFrame,
    deliveries: DataFrame,
    store: Store,
    run_seq: int,
    interval: str | None = None,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Settle forecasts from the log stream against the deliveries stream. Both must have an ``arrived_at`` column.

    The earliest row per forecast and the earliest close are used, with ties broken by lowest id. If both arrived before
    the deadline, the forecast is written to the ledger; otherwise to ``lapses``. Existing keys are skipped, so logging
    a forecast again after its state was evicted does not create a duplicate.

    Each stream may be out of order by up to ``lateness``; rows later than that are dropped.
    """
    _get_completion_marker_folder(store).create()
    markers = store.spark.readStream.options(**NO_MAX_FILE_AGE_OPTIONS).text(
        _get_completion_marker_folder(store).uri()
    )
    # Encode each marker as a long-expired close. Filtering it out would also stop it from advancing the watermark.
    end_of_day = _day_start_micros(F.date_add(F.to_date("value"), 1))
    heartbeats = markers.select(
        _build_event_columns(
            F.lit(""), F.lit(date(1900, 1, 1)), F.lit(_CLOSE_SLOT), end_of_day, F.lit(0)
        )
    )

    def with_watermark(events: DataFrame) -> DataFrame:
        # Spark drops rows exactly at the watermark, but the next batch may have more rows with the same timestamp.
        df = events.unionByName(heartbeats).withColumn(
            "clock", F.timestamp_micros(F.col("micros") + 1000)
        )
        return df.withWatermark(
            "clock", f"{lateness // timedelta(milliseconds=1) + 1} milliseconds"
        )

    decisions = (
        with_watermark(_to_forecast_events(log))
        .unionByName(with_watermark(_to_close_events(deliveries)))
        .withColumn("entry", F.floor(F.col("target_day") / _ENTRY_DAYS))
        .withColumn(
            "group", F.pmod(F.xxhash64("ticker"), store.buckets * _GROUPS_PER_BUCKET)
        )
        .groupBy("group", "entry")
        .applyInPandasWithState(
            _settle_forecasts,
            _DECISION_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def write_outcomes(batch: DataFrame, commit_name: str) -> None:
        outcomes = _parse_decisions(batch).withColumn("run_seq", F.lit(run_seq))
        targets = get_date_range(outcomes, "target_date")
        if targets.through is None:
            return
        audited = with_error_metrics(outcomes.where("bar_id IS NOT NULL"))
        store.ledger.extend(
            lambda ledger: exclude_audited(audited, ledger, targets), commit_name
        )
        lapsed = exclude_audited(
            outcomes.where("bar_id IS NULL"), store.ledger.read(), targets
        )
        store.lapses.extend(
            lambda lapses: exclude_audited(lapsed, lapses, targets), commit_name
        )

    return start_stream(
        decisions,
        write_outcomes,
        store.checkpoint("outcomes"),
        interval,
        aggregated=True,
    )


def read_forecast_outcomes(store: Store) -> DataFrame:
    """Read all outcomes written by `start_outcomes`, with the ledger columns, ``decided_on`` and ``outcome``."""
    audited = (
        store.ledger.read()
        .where("decided_on IS NOT NULL")
        .withColumn("outcome", F.lit("audited"))
    )
    return audited.unionByName(
        store.lapses.read().withColumn("outcome", F.lit("lapsed")),
        allowMissingColumns=True,
    )


def _get_completion_marker_folder(store: Store) -> Folder:
    return Folder(store.spark, f"{store.folder}/complete_days")


def _day_start_micros(day: Column) -> Column:
    return F.unix_date(day).cast(LONG) * (SECONDS_PER_DAY * 10**6)


def _build_event_columns(
    ticker: Column,
    target_date: Column,
    slot: Column,
    micros: Column,
    row_id: Column,
    *payload_cols: str,
) -> list[Column]:
    return [
        ticker.alias("ticker"),
        F.unix_date(target_date).alias("target_day"),
        _day_start_micros(F.add_months(target_date, AUDIT_MONTHS)).alias("deadline"),
        slot.alias("slot"),
        micros.alias("micros"),
        row_id.cast(LONG).alias("row_id"),
        (F.to_json(F.struct(*payload_cols)) if payload_cols else F.lit("")).alias(
            "row"
        ),
    ]


def _to_forecast_events(log: DataFrame) -> DataFrame:
    ticker, target_date, eval_id, log_id = map(
        F.col, ("ticker", "target_date", "eval_id", "log_id")
    )
    event_cols = _build_event_columns(
        ticker,
        target_date,
        eval_id,
        F.unix_micros("arrived_at"),
        log_id,
        *_FORECAST.names,
    )
    return unpivot_horizons(log).select(event_cols).dropna()


def _to_close_events(deliveries: DataFrame) -> DataFrame:
    """Build close events. Those past their deadline (nearly all of a five-year response) are dropped pre-shuffle."""
    closes = normalize_deliveries(
        deliveries.select("ticker", "bar_ts", "bar_id", "close_price", "arrived_at")
    ).dropna()
    ticker, bar_date, bar_id = map(F.col, ("ticker", "bar_date", "bar_id"))
    event_cols = _build_event_columns(
        ticker,
        bar_date,
        F.lit(_CLOSE_SLOT),
        F.unix_micros("arrived_at"),
        bar_id,
        *_CLOSE.names,
    )
    return (
        closes.withColumnRenamed("close_price", "actual_price")
        .select(event_cols)
        .where("micros < deadline")
    )


def _settle_forecasts(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit outcomes finalized by the watermark, retain pending dates in state, and set the next timeout."""
    watermark_micros, (stored_events, settled_slots) = (
        1000 * state.getCurrentWatermarkMs(),
        (state.get if state.exists else ([], [])),
    )
    new_events = (
        row
        for batch in batches
        for row in zip(*(batch[name].tolist() for name in _Event._fields))
    )

    settled_slots, decisions, retained_events, timeouts = set(settled_slots), [], [], []
    for (*_, deadline), earliest_by_slot in _get_earliest_events(
        chain(stored_events, new_events)
    ).items():
        close = earliest_by_slot.get(_CLOSE_SLOT)
        pending_timeouts = [deadline] if deadline >= watermark_micros else []
        for slot in earliest_by_slot.keys() - {_CLOSE_SLOT} - settled_slots:
            forecast = earliest_by_slot[slot]
            due_micros = max(forecast.micros, close.micros if close else deadline)
            if due_micros >= watermark_micros:
                pending_timeouts.append(due_micros)
            else:
                settled_slots.add(slot)
                decisions.append(
                    (forecast.row, close.row, due_micros)
                    if due_micros < deadline
                    else (forecast.row, None, deadline)
                )
        if pending_timeouts:
            retained_events += earliest_by_slot.values()
            timeouts += pending_timeouts

    if retained_events:
        state.update(
            (
                list(map(tuple, retained_events)),
                [
                    event.slot
                    for event in retained_events
                    if event.slot in settled_slots
                ],
            )
        )
        state.setTimeoutTimestamp(max(min(timeouts) // 1000, 1))
    else:
        state.remove()
    if decisions:
        yield pd.DataFrame(decisions, columns=["forecast", "close", "decided_micros"])


def _get_earliest_events(
    rows: Iterable[tuple],
) -> dict[tuple[str, int, int], dict[str, _Event]]:
    """Return the earliest event per slot, grouped by ticker, target date and deadline."""
    grouped_events = defaultdict(dict)
    for event in map(_Event._make, rows):
        earliest_by_slot = grouped_events[
            event.ticker, event.target_day, event.deadline
        ]
        earliest_by_slot[event.slot] = min(
            event, earliest_by_slot.get(event.slot, event)
        )
    return grouped_events


def _parse_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.select(
        F.from_json("forecast", _FORECAST).alias("forecast"),
        F.from_json("close", _CLOSE).alias("close"),
        utc_date(F.timestamp_micros("decided_micros")).alias("decided_on"),
    ).select("forecast.*", "close.*", "decided_on")
