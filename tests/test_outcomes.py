"""Test the forecast outcomes stream, restarting the query for each batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up import TODAY, append_to_feed, bar, fetch, make_log_row, midnight
from tickgrove.cli import main
from tickgrove.queries.streams_sql import STREAM_FORECAST_OUTCOMES
from tickgrove.sources.store import Store
from tickgrove.streaming.outcomes import (
    mark_complete_through,
    read_forecast_outcomes,
    start_outcomes,
    add_delivery_event_time,
    add_log_event_time,
)

MADE = date(2025, 5, 1)
TARGET = date(2025, 5, 2)
DEADLINE = date(2025, 6, 2)


def test_each_forecast_is_settled_exactly_once_then_evicted_from_state(
    spark, make_feeds, store, stop_before_commit
):
    run_dates = dict(
        enumerate(
            [MADE, date(2025, 5, 3), date(2025, 5, 20), DEADLINE, date(2025, 7, 1)], 1
        )
    )
    feeds = make_feeds(
        nightly_runs=[
            dict(run_seq=run_seq, run_date=day, started_at=midnight(day, 0))
            for run_seq, day in run_dates.items()
        ],
        fetch_log=[
            fetch(run_seq, "ANY", day=day) for run_seq, day in run_dates.items()
        ],
    )

    def log_forecasts(run_seq, **log_ids):
        append_to_feed(
            feeds.folder,
            "forecast_log",
            [
                make_log_row(log_id, ticker, MADE, run_seq=run_seq)
                for ticker, log_id in log_ids.items()
            ],
        )

    def append_bars(run_seq, **bar_ids):
        bars = [
            bar(ticker, TARGET, 105.0, fetch_id=run_seq, bar_id=bar_id)
            for ticker, bar_id in bar_ids.items()
        ]
        append_to_feed(
            feeds.folder,
            "price_bars",
            [*bars, bar("OTHER", run_dates[run_seq], 1.0, fetch_id=run_seq)],
        )

    def run_stream():
        log_df = add_log_event_time(
            feeds.stream("forecast_log"), feeds.read("nightly_runs")
        )
        deliveries_df = add_delivery_event_time(
            feeds.stream("price_bars"), feeds.read("fetch_log")
        )
        query = start_outcomes(log_df, deliveries_df, store, 9)
        query.awaitTermination()
        outcomes_df = (
            read_forecast_outcomes(store)
            .filter("horizon = '1d'")
            .select("ticker", "outcome", "log_id", "bar_id")
        )
        return (
            sorted(outcomes_df.collect()),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    log_forecasts(1, TIE=10, SILENT=11, TOO_LATE=12)
    log_forecasts(3, LOGGED_AFTER=31)
    append_bars(2, TIE=21, LOGGED_AFTER=22, STALE=23)
    assert run_stream()[0] == []

    log_forecasts(3, LOGGED_AFTER=30)
    log_forecasts(4, STALE=40)
    log_forecasts(5, OTHER=50)
    append_bars(2, TIE=20)
    append_bars(4, TOO_LATE=41)
    append_bars(5)
    stop_before_commit("lapses")
    with pytest.raises(StreamingQueryException, match="stopped in lapses"):
        run_stream()
    outcomes, state_row_count = run_stream()
    assert outcomes == [
        ("LOGGED_AFTER", "audited", 30, 22),
        ("SILENT", "lapsed", 11, None),
        ("STALE", "lapsed", 40, None),
        ("TIE", "audited", 10, 20),
        ("TOO_LATE", "lapsed", 12, None),
    ]
    # State holds only OTHER's two closes from the last month and its two forecasts, which new rows may still tie with.
    assert state_row_count == 4

    log_forecasts(5, SILENT=51, TIE=52)
    main(
        [
            "settle",
            f"--feeds={feeds.folder}",
            f"--store={store.folder}",
            f"--as-of={TODAY}",
            "--run=9",
        ]
    )
    columns = (
        "eval_id",
        "outcome",
        "decided_on",
        "log_id",
        "bar_id",
        "mae_usd",
        "direction_correct",
    )
    expected = fetch_sql_rows(
        feeds.folder, f"SELECT {', '.join(columns)} FROM ({STREAM_FORECAST_OUTCOMES})"
    )
    assert len(expected) == 12
    assert_same_rows(read_forecast_outcomes(store).select(*columns), expected)


def test_tickers_sharing_state_rows_keep_separate_close_prices(
    spark, make_feeds, tmp_path
):
    tickers = [f"T{i}" for i in range(40)]
    store = Store.create(spark, str(tmp_path / "store"), 1)
    feeds = make_feeds(
        nightly_runs=[dict(run_seq=1, run_date=MADE, started_at=midnight(MADE, 0))],
        fetch_log=[fetch(1, "ANY", day=date(2025, 5, 3))],
        forecast_log=[
            make_log_row(i, ticker, MADE) for i, ticker in enumerate(tickers)
        ],
        price_bars=[
            bar(ticker, TARGET, 100.0 + i) for i, ticker in enumerate(tickers) if i % 2
        ],
    )
    mark_complete_through(store, date(2025, 5, 20))
    log_df = add_log_event_time(
        feeds.stream("forecast_log"), feeds.read("nightly_runs")
    )
    query = start_outcomes(
        log_df,
        add_delivery_event_time(feeds.stream("price_bars"), feeds.read("fetch_log")),
        store,
        9,
    )
    query.awaitTermination()
    expected = [
        (ticker, "audited", 100.0 + i) for i, ticker in enumerate(tickers) if i % 2
    ]
    assert_same_rows(
        read_forecast_outcomes(store).select("ticker", "outcome", "actual_price"),
        expected,
    )
    # Eight ticker groups in each of two 14-day windows.
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 16
