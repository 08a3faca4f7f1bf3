"""Test backfilling missed nightly runs: one shared scan of the deliveries must give each run its own results."""

from datetime import date, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import append_to_feed, bar, fetch, midnight, last_weekdays
from tickgrove.operators.watchlists import create_single_watchlist
from tickgrove.plans.ingest import run_missed_ingests
from tickgrove.queries.ingest import ingest_successive_nights
from tickgrove.queries.ingest_sql import INGEST_SUCCESSIVE_NIGHTS
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.store import Store

EARLIER = date(2025, 7, 1)
LONG_AGO = date(2019, 1, 2)
NIGHTLY_RUNS = [
    dict(run_seq=run, run_date=day, started_at=midnight(day))
    for run, day in enumerate(last_weekdays(3), 1)
]
MANY_TICKERS = [f"T{number}" for number in range(20)]


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"), buckets=2)


def make_full_run_feeds(run_seq):
    """Return the fetch log rows and price bars for a run that requests every ticker in `MANY_TICKERS`."""
    requests = [
        fetch(100 + i, ticker, run_seq=run_seq) for i, ticker in enumerate(MANY_TICKERS)
    ]
    return requests, [
        bar(request["ticker"], EARLIER, 1, fetch_id=request["fetch_id"])
        for request in requests
    ]


def versions(store):
    return store.snapshots.read().select(
        "run_seq", "symbol", "fetch_id", "bar_count", "last_close"
    )


def test_backfill_shares_one_delivery_scan_across_runs(
    spark, make_feeds, store, monkeypatch
):
    bars = [
        bar("A", EARLIER, 1),
        bar("A", EARLIER, 2, fetch_id=2),
        bar("B", EARLIER, 5, fetch_id=3),
    ]
    null_key_bars = [
        bar(None, EARLIER, 7),
        bar("A", EARLIER, 8, fetch_id=None),
        bar("A", EARLIER, 9, bar_ts=None),
    ]
    requests = [
        fetch(1, "A"),
        fetch(2, "A", run_seq=3),
        fetch(3, "B"),
        fetch(4, "B", run_seq=3),
    ]
    expired_bar = bar("B", LONG_AGO, 6, fetch_id=4)
    feeds = make_feeds(
        price_bars=[*bars, *bars, *null_key_bars, expired_bar],
        fetch_log=requests * 2,
        nightly_runs=NIGHTLY_RUNS,
    )
    read_calls, original_read = [], Feeds.read
    monkeypatch.setattr(
        Feeds,
        "read",
        lambda self, name: read_calls.append(name) or original_read(self, name),
    )

    for _ in range(2):
        report_df = run_missed_ingests(
            feeds, store, create_single_watchlist(spark, "A,B")
        )
    assert_same_rows(
        report_df.select("run_seq", "succeeded_tickers"), [(1, 2), (2, 0), (3, 2)]
    )
    assert_same_rows(
        versions(store), [(1, "A", 1, 1, 1), (1, "B", 3, 1, 5), (3, "A", 2, 1, 2)]
    )
    # One read for the shared scan, plus one to load the bars for each of the two successful runs.
    assert read_calls.count("price_bars") == 3


def test_subsequent_backfill_picks_up_late_rows_and_new_watchlist_tickers(
    spark, make_feeds, store
):
    bars = [
        bar("A", EARLIER, 1),
        bar("NEW", EARLIER, 2, fetch_id=2),
        bar("B", EARLIER, 3, fetch_id=3),
    ]
    feeds = make_feeds(
        price_bars=bars,
        fetch_log=[fetch(1, "A"), fetch(2, "NEW"), fetch(3, "B")],
        nightly_runs=NIGHTLY_RUNS[:1],
    )
    run_missed_ingests(feeds, store, create_single_watchlist(spark, "A,B"))
    append_to_feed(feeds.folder, "nightly_runs", NIGHTLY_RUNS[1:])
    append_to_feed(feeds.folder, "fetch_log", [fetch(4, "B", run_seq=3)])
    append_to_feed(
        feeds.folder,
        "price_bars",
        [bar("A", EARLIER + timedelta(1), 4), bar("B", EARLIER, 5, fetch_id=4)],
    )
    run_missed_ingests(feeds, store, create_single_watchlist(spark, "A,B,NEW"))
    assert_same_rows(
        versions(store).filter("run_seq > 1"),
        [(3, "A", 1, 2, 4), (3, "B", 4, 1, 5), (3, "NEW", 2, 1, 2)],
    )
