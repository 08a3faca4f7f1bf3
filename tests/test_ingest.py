from datetime import date

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, snapshot_files
from tests.made_up import (
    TODAY,
    append_to_feed,
    bar,
    fetch,
    make_macro_bars,
    last_weekdays,
)
from tickgrove.operators.bars import prepare_bar_batch
from tickgrove.operators.watchlists import create_single_watchlist
from tickgrove.plans.ingest import (
    merge_deliveries,
    publish_past_versions,
    read_version_by_run,
    run_ingest,
)
from tickgrove.queries.ingest_sql import MERGE_DAILY_BARS


def add_price_fetch(feeds, fetch_id, ticker, close_prices, run_seq):
    append_to_feed(
        feeds.folder, "fetch_log", [fetch(fetch_id, ticker, run_seq=run_seq)]
    )
    bars = [
        bar(ticker, day, close, fetch_id=fetch_id)
        for day, close in zip(last_weekdays(len(close_prices)), close_prices)
    ]
    append_to_feed(feeds.folder, "price_bars", bars)


def closes(series_df):
    return sorted(
        (row.symbol, row.close_price)
        for row in series_df.filter("kind = 'ticker'").collect()
    )


def test_response_overwrites_series_and_retains_earlier_versions(
    spark, make_feeds, store
):
    feeds = make_feeds()
    add_price_fetch(feeds, 1, "A", [1, 2, 3], run_seq=1)
    add_price_fetch(feeds, 2, "B", [7], run_seq=1)
    run_ingest(feeds, store, create_single_watchlist(spark, "A,B"), TODAY, 1)
    add_price_fetch(feeds, 3, "A", [4], run_seq=2)
    results_df = run_ingest(
        feeds, store, create_single_watchlist(spark, "A, C"), TODAY, 2
    )

    assert_same_rows(results_df, [(2, "A", True, 1, 1), (2, "C", False, 0, 0)])
    assert (
        closes(store.series.read())
        == closes(read_version_by_run(store, 2))
        == [("A", 4), ("B", 7)]
    )
    assert closes(read_version_by_run(store, 1)) == [
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("B", 7),
    ]


def test_no_version_is_published_when_no_ticker_succeeds(spark, make_feeds, store):
    results_df = run_ingest(
        make_feeds(macro_bars=make_macro_bars(last_weekdays(2))),
        store,
        create_single_watchlist(spark),
        TODAY,
        1,
    )
    assert_same_rows(results_df, [(1, "AAPL", False, 0, 0)])
    assert (store.series.read().count(), store.snapshots.commits()) == (4, [])


def test_response_outside_period_still_overwrites_series(spark, make_feeds, store):
    feeds = make_feeds()
    watchlist = create_single_watchlist(spark, "A,B")
    add_price_fetch(feeds, 1, "A", [1, 2], run_seq=1)
    add_price_fetch(feeds, 2, "B", [7], run_seq=1)
    run_ingest(feeds, store, watchlist, TODAY, 1)
    append_to_feed(feeds.folder, "fetch_log", [fetch(3, "A", run_seq=2)])
    append_to_feed(
        feeds.folder, "price_bars", [bar("A", date(2019, 1, 2), 9, fetch_id=3)]
    )
    run_ingest(feeds, store, watchlist, TODAY, 2)
    assert closes(store.series.read()) == [("B", 7)]
    assert store.snapshots.read().filter("run_seq = 2").select(
        "symbol", "source_run_seq"
    ).collect() == [("B", 1)]


def test_single_ticker_appends_do_not_rewrite_or_shuffle_other_buckets(
    make_feeds, store
):
    days, tickers = last_weekdays(1300), "ABCDEFGHT"
    feeds = make_feeds(
        price_bars=[bar(ticker, day, day.day) for ticker in tickers for day in days]
    )
    bars_df = prepare_bar_batch(feeds.read("price_bars"))
    first_commit = store.bars.append(bars_df, "history")
    history_files = snapshot_files(first_commit.path)
    for night in range(18):
        last_commit = store.bars.append(
            bars_df.filter("ticker = 'T'"), f"night-{night}"
        )

    updated_bucket = last_commit.live[-1].group
    unchanged_segments = [
        segment for segment in first_commit.live if segment.group != updated_bucket
    ]
    assert snapshot_files(first_commit.path) == history_files and store.bars.named(
        "compaction-*"
    )
    assert (
        [
            segment
            for segment in store.bars.segments()
            if segment.group != updated_bucket
        ]
        == unchanged_segments
        != []
    )
    expected = [(ticker, day, day.day) for ticker in tickers for day in days]
    assert_same_rows(
        store.bars.read().select("ticker", "bar_date", "close_price"), expected
    )
    scan_plan, merge_plan = (
        store.bars.read()
        ._jdf.queryExecution()
        .optimizedPlan()
        .children()
        .apply(child_index)
        for child_index in (0, 1)
    )
    assert "Aggregate" not in scan_plan.toString()
    assert all(
        f"part={updated_bucket}" in path
        for path in merge_plan.collectLeaves().head().relation().inputFiles()
    )


def test_publish_past_versions_is_atomic_and_idempotent(
    make_feeds, store, stop_before_commit
):
    feeds = make_feeds()
    add_price_fetch(feeds, 1, "A", [1], run_seq=1)
    add_price_fetch(feeds, 2, "A", [], run_seq=2)
    add_price_fetch(feeds, 3, "B", [7], run_seq=3)
    stop_before_commit("snapshots")
    with pytest.raises(InterruptedError):
        publish_past_versions(feeds, store)
    assert read_version_by_run(store, 1).isEmpty()

    add_price_fetch(feeds, 4, "A", [2], run_seq=4)
    assert [publish_past_versions(feeds, store) for _ in range(2)] == [[1, 3, 4], []]
    assert closes(read_version_by_run(store, 3)) == [("A", 1), ("B", 7)]
    assert closes(read_version_by_run(store, 4)) == [("A", 2), ("B", 7)]
    assert closes(store.past_series.read()) == [("A", 1), ("A", 2), ("B", 7)]


def test_duplicate_and_late_loads_leave_bars_unchanged(odd, store):
    deliveries_df = odd.read("price_bars")
    merge_deliveries(deliveries_df, store)
    merge_deliveries(deliveries_df, store)
    assert len(store.bars.named("load-*")) == 3
    store.bars.append(prepare_bar_batch(deliveries_df.filter("fetch_id = 1")), "late")
    assert_matches_sql(
        store.bars.read().drop("first_bar_id"), odd.folder, MERGE_DAILY_BARS
    )
