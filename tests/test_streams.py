"""Each streaming query receives its input in several batches, is interrupted mid-batch and restarted, and must
produce the same rows as the reference SQL over the full input."""

import os
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.made_up import TODAY, append_to_feed, bar, make_log_row, last_weekdays
from tickgrove.queries import streams_sql
from tickgrove.queries.common import create_store_with_records
from tickgrove.schemas import EVALUATION
from tickgrove.streaming.audit import (
    open_forecasts,
    start_audit,
    start_open_forecasts,
    start_run_scorecard,
)
from tickgrove.streaming.requests import start_on_demand_forecasts


@pytest.fixture
def arriving(make_feeds):
    """Return initially empty feeds to use as streaming sources."""
    return make_feeds()


@pytest.fixture
def thirds(odd, arriving):
    """Return a factory that, given an `odd` table name, builds a function appending one third of it to `arriving`."""

    def make_batch_appender(table_name):
        rows = odd.read(table_name).toArrow().to_pylist()
        random.Random(table_name).shuffle(rows)
        return lambda batch: append_to_feed(
            arriving.folder,
            table_name,
            rows[batch * len(rows) // 3 : (batch + 1) * len(rows) // 3],
        )

    return make_batch_appender


@pytest.fixture
def run_with_stops(stop_before_commit):
    """Run a stream over three batches. The second fails before its commit; the third is replayed after its commit."""

    def run(start_query, append_batch, table):
        append_batch(0)
        start_query().awaitTermination()

        append_batch(1)
        stop_before_commit(Path(table.path).name)
        with pytest.raises(StreamingQueryException, match="stopped in"):
            start_query().awaitTermination()

        append_batch(2)
        start_query().awaitTermination()
        version_before_replay = table.version()
        last_commit = max(
            Path(table.path).parent.glob("checkpoints/*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        start_query().awaitTermination()
        assert table.version() == version_before_replay

    return run


def test_stream_with_trigger_interval_keeps_processing_new_files(
    odd, arriving, store, thirds
):
    query = start_run_scorecard(
        arriving.stream("audit_ledger"), store, interval="100 milliseconds"
    )
    try:
        for batch in range(3):
            thirds("audit_ledger")(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.live_scorecards.read(), odd.folder, streams_sql.STREAM_RUN_SCORECARD
    )


def test_audit(odd, arriving, thirds, run_with_stops):
    store = create_store_with_records(odd)
    # Batches are in delivery order. Each resolves some forecasts, and the last also restates closes.
    batch_filters = ["fetch_id = 1", "fetch_id BETWEEN 2 AND 8", "fetch_id > 8"]

    def append_batch(batch):
        append_to_feed(
            arriving.folder,
            "price_bars",
            odd.read("price_bars").filter(batch_filters[batch]).toArrow().to_pylist(),
        )

    run_with_stops(
        lambda: start_audit(arriving.stream("price_bars"), store, TODAY, 9),
        append_batch,
        store.ledger,
    )
    audited_df = store.ledger.read().filter("run_seq = 9").select(*EVALUATION, "bar_id")
    assert_matches_sql(audited_df, odd.folder, streams_sql.STREAM_AUDIT)


def test_early_arriving_close_is_audited_once_its_date_is_reached(make_feeds):
    yesterday = TODAY - timedelta(1)
    feeds = make_feeds(
        forecast_log=[make_log_row(1, "T", yesterday)],
        price_bars=[bar("T", TODAY, 99.0)],
    )
    store = create_store_with_records(feeds)
    ledger_snapshots = []
    for run_seq, as_of in enumerate([yesterday, yesterday, TODAY, TODAY]):
        start_audit(
            feeds.stream("price_bars"), store, as_of, run_seq
        ).awaitTermination()
        ledger_snapshots.append(
            store.ledger.read().select("run_seq", "actual_price").collect()
        )
        if run_seq == 0:
            append_to_feed(feeds.folder, "price_bars", [bar("T", TODAY, 55.0)])
    assert ledger_snapshots == [[], [], [(2, 99)], [(2, 99)]]


def test_running_audit_advances_as_of_date_but_not_past_today(make_feeds):
    days = last_weekdays(4)
    feeds = make_feeds(
        forecast_log=[make_log_row(i, "T", day) for i, day in enumerate(days)]
    )
    store = create_store_with_records(feeds)
    query = start_audit(
        feeds.stream("price_bars"),
        store,
        days[1],
        9,
        "100 milliseconds",
        today=lambda: days[2],
    )
    try:
        for day in days[1:]:
            append_to_feed(feeds.folder, "price_bars", [bar("T", day, 99.0)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.target_date for row in store.ledger.read().collect()) == days[1:3]


@pytest.mark.parametrize("first", ["forecast_log", "price_bars"])
def test_open_forecasts_use_no_state_operators_regardless_of_arrival_order(
    arriving, store, first
):
    log_stream = arriving.stream("forecast_log")
    price_stream = arriving.stream("price_bars")
    query = start_open_forecasts(
        log_stream,
        price_stream,
        arriving.read("audit_ledger"),
        store,
        TODAY,
        "100 milliseconds",
    )
    try:
        for i, ticker in enumerate("ABC"):
            rows_by_table = {
                "forecast_log": [make_log_row(i, ticker, date(2025, 7, 17))],
                "price_bars": [bar(ticker, TODAY, 1.0)],
            }
            for table_name in sorted(rows_by_table, key=first.__ne__):
                append_to_feed(arriving.folder, table_name, rows_by_table[table_name])
                query.processAllAvailable()
                assert query.lastProgress.stateOperators == []
    finally:
        query.stop()
    assert sorted(row.eval_id for row in open_forecasts(store).collect()) == [
        f"2025-07-17_{t}_5d" for t in "ABC"
    ]


def test_open_forecasts(odd, arriving, store, thirds, run_with_stops):
    append_forecasts = thirds("forecast_log")
    append_prices = thirds("price_bars")

    def start_query():
        log_stream = arriving.stream("forecast_log")
        price_stream = arriving.stream("price_bars")
        return start_open_forecasts(
            log_stream, price_stream, odd.read("audit_ledger"), store, TODAY
        )

    run_with_stops(
        start_query,
        lambda batch: (append_forecasts(batch), append_prices(batch)),
        store.open_forecasts,
    )
    assert_matches_sql(
        open_forecasts(store), odd.folder, streams_sql.STREAM_OPEN_FORECASTS
    )


def test_run_scorecard(odd, arriving, store, thirds, run_with_stops):
    def start_query():
        return start_run_scorecard(arriving.stream("audit_ledger"), store)

    run_with_stops(start_query, thirds("audit_ledger"), store.live_scorecards)
    assert_matches_sql(
        store.live_scorecards.read(), odd.folder, streams_sql.STREAM_RUN_SCORECARD
    )


def test_on_demand_forecasts_deduplicate_requests(odd, arriving, store, run_with_stops):
    def append_batch(batch):
        cumulative_requests_df = odd.read("fetch_log").filter(
            f"fetch_id <= {13 + 2 * batch}"
        )
        append_to_feed(
            arriving.folder, "fetch_log", cumulative_requests_df.toArrow().to_pylist()
        )

    def start_query():
        return start_on_demand_forecasts(
            arriving.stream("fetch_log"), odd, odd.path("forest_trees"), store
        )

    run_with_stops(start_query, append_batch, store.answers)
    assert_matches_sql(
        store.answers.read(), odd.folder, streams_sql.STREAM_ON_DEMAND_FORECASTS
    )
