"""Tests for incremental ingest across nightly runs: stored versions and the amount of data read and written."""

import re
from datetime import date, timedelta
from pathlib import Path
from string import ascii_uppercase

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, snapshot_files
from tests.made_up import (
    TODAY,
    append_to_feed,
    bar,
    fetch,
    make_macro_bars,
    midnight,
    last_weekdays,
    write_feeds,
)
from tickgrove.functions.dates import TRAINING_MONTHS, Period
from tickgrove.operators import watchlists
from tickgrove.operators.features import build_feature_matrix
from tickgrove.operators.labels import label_and_split
from tickgrove.operators.watchlists import (
    get_listed_tickers,
    create_single_watchlist,
    build_ticker_filter,
)
from tickgrove.plans import ingest
from tickgrove.plans.ingest import (
    read_version_by_number,
    run_ingest,
    run_missed_ingests,
    get_storage_history,
    stored_market,
    read_unprocessed_deliveries,
    get_version_history,
)
from tickgrove.plans.upkeep import compact_series
from tickgrove.queries.ingest_sql import INGEST_PRICE_HISTORY
from tickgrove.schemas import BAR_VALUES
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.store import Store

YESTERDAY = date(2025, 7, 17)
EXPIRING = date(2020, 7, 18)
EARLIER = date(2025, 7, 1)
FIVE_YEARS = Period.trailing(TODAY, TRAINING_MONTHS)
MANY_TICKERS = [
    first + second for first in ascii_uppercase for second in ascii_uppercase
]


def add_price_fetch(feeds, fetch_id, ticker, closes, run_seq, **overrides):
    append_to_feed(
        feeds.folder, "fetch_log", [fetch(fetch_id, ticker, run_seq=run_seq)]
    )
    append_to_feed(
        feeds.folder,
        "price_bars",
        [
            bar(ticker, *day_close, fetch_id=fetch_id, **overrides)
            for day_close in closes.items()
        ],
    )


def get_last_written_symbols(store):
    return {
        row.symbol
        for row in store.series.all_written()
        .filter(f"write_no = {store.series.version()}")
        .collect()
    }


def make_ticker_filter(spark, tickers):
    return build_ticker_filter(
        get_listed_tickers(create_single_watchlist(spark, ",".join(tickers))),
        literal_tickers=200,
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"), buckets=4)


@pytest.fixture
def plan_of(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "100000")
    return lambda df: re.sub(
        r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()
    )


def get_pushed_filters(plan, table):
    scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
    assert scans
    return [scan.partition("PushedFilters")[2] for scan in scans]


@pytest.mark.parametrize(
    "first_night", [YESTERDAY, TODAY + timedelta(3)], ids=["forwards", "backwards"]
)
def test_store_matches_fresh_ingest_after_as_of_date_changes(odd, store, first_night):
    for run_seq, as_of in enumerate([first_night, TODAY], 1):
        run_ingest(odd, store, odd.read("watchlists"), as_of, run_seq)
    series_df = read_version_by_number(store, 2).select(
        "kind", "symbol", "bar_date", *BAR_VALUES
    )
    assert_matches_sql(series_df, odd.folder, INGEST_PRICE_HISTORY)


def test_ingest_writes_only_changed_series(spark, make_feeds, store, plan_of):
    feeds = make_feeds(macro_bars=make_macro_bars([EXPIRING, EARLIER]))
    initial_closes = {EXPIRING: 1, EARLIER: 2}
    tickers = ["SAME", "CARRIED", "MOVED", "LATE", "VIX", "UNLISTED"]
    for fetch_id, ticker in enumerate(tickers, 1):
        add_price_fetch(feeds, fetch_id, ticker, initial_closes, 1, open_price=None)
    run_ingest(
        feeds,
        store,
        create_single_watchlist(spark, ",".join([*tickers, "FAILING"])),
        YESTERDAY,
        1,
    )
    first_version = read_version_by_number(store, 1).collect()

    add_price_fetch(feeds, 11, "SAME", {EARLIER: 2}, 2, open_price=None)
    add_price_fetch(feeds, 12, "MOVED", {EARLIER: 2}, 2, high_price=None)
    add_price_fetch(feeds, 13, "VIX", {EARLIER: 2, TODAY: 3}, 2, open_price=None)
    add_price_fetch(feeds, 14, "UNLISTED", {TODAY: 9}, 2)
    append_to_feed(feeds.folder, "price_bars", [bar("LATE", YESTERDAY, 5, fetch_id=4)])
    current_tickers = [*tickers[:-1], "FAILING"]
    unprocessed_df = read_unprocessed_deliveries(
        feeds,
        store,
        make_ticker_filter(spark, current_tickers),
        feeds.read("fetch_log"),
    )
    (pushed_filters,) = get_pushed_filters(plan_of(unprocessed_df), "price_bars")
    assert "Or(GreaterThanOrEqual(fetch_id,11),GreaterThan(bar_id," in pushed_filters
    run_ingest(
        feeds,
        store,
        create_single_watchlist(spark, ",".join(current_tickers)),
        TODAY,
        2,
    )

    assert get_last_written_symbols(store) == {"MOVED", "LATE", "VIX"}
    changes_df = get_version_history(store).filter("version_no = 2")
    columns = "kind", "symbol", "fetch_id", "bar_count", "added", "removed", "restated"
    assert sorted(changes_df.select(*columns).collect()) == [
        ("macro", "SP500", None, 1, 0, 1, 0),
        ("macro", "VIX", None, 1, 0, 1, 0),
        ("ticker", "CARRIED", 2, 1, 0, 1, 0),
        ("ticker", "LATE", 4, 2, 1, 1, 0),
        ("ticker", "MOVED", 12, 1, 0, 1, 1),
        ("ticker", "SAME", 11, 1, 0, 1, 0),
        ("ticker", "UNLISTED", 6, 2, 0, 0, 0),
        ("ticker", "VIX", 13, 2, 1, 1, 0),
    ]
    second_version = store.series.read().collect()
    assert len(second_version) == 11

    # The two series that were only appended to still reference the first write, exactly half of which is live.
    assert [compact_series(store, threshold) for threshold in (0.5, 0.51, 0.51)] == [
        [],
        [1, 2],
        [],
    ]
    assert [write.number for write in store.series.last().live] == [3, 4]
    assert_same_rows(store.series.read(), second_version)
    assert_same_rows(read_version_by_number(store, 1), first_version)


def assert_versions_round_trip(feeds, store, runs):
    """Ingest each run's closes by ticker, verify every version, and return the number of bars written per run."""
    for run_seq, (as_of, closes_by_ticker) in enumerate(runs, 1):
        for i, (ticker, closes) in enumerate(closes_by_ticker.items()):
            add_price_fetch(feeds, 10 * run_seq + i, ticker, closes, run_seq)
        run_ingest(
            feeds,
            store,
            create_single_watchlist(feeds.spark, ",".join(closes_by_ticker)),
            as_of,
            run_seq,
        )
    for version_no, (_, closes_by_ticker) in enumerate(runs, 1):
        expected = [
            (ticker, *day_close)
            for ticker, closes in closes_by_ticker.items()
            for day_close in closes.items()
        ]
        assert_same_rows(
            read_version_by_number(store, version_no).select(
                "symbol", "bar_date", "close_price"
            ),
            expected,
        )
    counts_by_write = dict(
        store.series.all_written().groupBy("write_no").count().collect()
    )
    reported_counts = [
        version.bars_written for version in sorted(get_storage_history(store).collect())
    ]
    assert reported_counts == [counts_by_write.get(i + 1, 0) for i in range(len(runs))]
    return reported_counts


def test_appends_only_new_bars_until_series_is_restated_or_exceeds_max_tails(
    make_feeds, store, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_TAILS", 2)
    days = last_weekdays(13)

    def make_run(num_days, first_close):
        closes = {day: 1 + i for i, day in enumerate(days[:num_days])}
        return days[num_days - 1], {
            "STEADY": closes,
            "RESTATED": closes | {days[0]: first_close},
        }

    runs = [make_run(10, 1), make_run(11, 7), make_run(12, 7), make_run(13, 7)]
    assert assert_versions_round_trip(make_feeds(), store, runs) == [
        10 + 10,
        1 + 11,
        1 + 1,
        13 + 1,
    ]
    assert [write.number for write in store.series.last().live] == [2, 3, 4]
    changes_df = get_version_history(store).filter("version_no > 1")
    assert_same_rows(
        changes_df.select(
            "version_no", "symbol", "last_close", "added", "removed", "restated"
        ),
        [
            (
                version,
                symbol,
                9 + version,
                1,
                0,
                int((version, symbol) == (2, "RESTATED")),
            )
            for version in (2, 3, 4)
            for symbol in ("STEADY", "RESTATED")
        ],
    )


def test_bars_hidden_by_earlier_as_of_date_do_not_reappear_after_append(
    make_feeds, store
):
    runs = [
        (YESTERDAY, {"A": {EARLIER: 1, YESTERDAY: 2}}),
        (EARLIER, {"A": {EARLIER: 1}}),
        (TODAY, {"A": {EARLIER: 1, TODAY: 3}}),
    ]
    assert assert_versions_round_trip(make_feeds(), store, runs) == [2, 0, 2]


def test_backfill_publishes_once_across_interruptions_and_failed_runs_write_nothing(
    spark, make_feeds, store, stop_before_commit
):
    runs = [
        dict(run_seq=run_seq, run_date=day, started_at=midnight(day))
        for run_seq, day in enumerate(last_weekdays(4), 1)
    ]
    feeds = make_feeds(nightly_runs=runs[:3])
    watchlist = create_single_watchlist(spark, "A")
    add_price_fetch(feeds, 1, "A", {EARLIER: 1}, 1)
    add_price_fetch(feeds, 5, "A", {}, 2)
    add_price_fetch(feeds, 3, "A", {EARLIER: 2}, 3)
    for table in ("series", "snapshots"):
        stop_before_commit(table)
        with pytest.raises(InterruptedError):
            run_missed_ingests(feeds, store, watchlist)
        assert read_version_by_number(store, 1).isEmpty()
    run_missed_ingests(feeds, store, watchlist)

    files_before = snapshot_files(store.series.path)
    append_to_feed(feeds.folder, "nightly_runs", runs[3:])
    add_price_fetch(feeds, 6, "UNLISTED", {EARLIER: 3}, 4)
    report_df = run_missed_ingests(feeds, store, watchlist).select(
        "run_seq", "succeeded_tickers"
    )
    assert_same_rows(report_df, [(1, 1), (2, 0), (3, 1), (4, 0)])
    assert_same_rows(
        store.snapshots.read().select("version_no", "run_seq", "last_close"),
        [(1, 1, 1), (2, 3, 2)],
    )
    assert snapshot_files(store.series.path) == files_before


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    """Return feeds with many tickers and an eight-bucket store loaded from them, at a path with special characters."""
    bars = [
        bar(ticker, day, 1) for ticker in MANY_TICKERS for day in (YESTERDAY, TODAY)
    ]
    feeds = Feeds(
        spark,
        write_feeds(
            tmp_path_factory.mktemp("wide"), price_bars=bars, fetch_log=[fetch(1, "AA")]
        ),
    )
    store = Store.create(spark, f"{feeds.folder}/the team's store", buckets=8)
    run_ingest(
        feeds, store, create_single_watchlist(spark, ",".join(MANY_TICKERS)), TODAY, 1
    )
    return feeds, Store(spark, store.folder)


def test_builds_features_and_labels_from_store_without_shuffle(wide, plan_of, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    labeled_df = label_and_split(build_feature_matrix(stored_market(*wide, FIVE_YEARS)))
    node = labeled_df._jdf.queryExecution().executedPlan()
    nodes_above_scan = []
    while node.children().nonEmpty():
        nodes_above_scan.append(node.nodeName())
        node = node.children().head()
    assert (
        "Bucketed: true" in node.toString()
        and "Window" in nodes_above_scan
        and "Exchange" not in nodes_above_scan
    )


@pytest.mark.parametrize(("count", "broadcast_bytes"), [(1, 0), (250, 0), (250, 10**6)])
def test_prunes_buckets_without_watchlist_tickers(
    spark, wide, monkeypatch, count, broadcast_bytes
):
    monkeypatch.setattr(watchlists, "BROADCAST_BYTES", broadcast_bytes)
    feeds, store = wide
    low_bucket_tickers_df = (
        feeds.read("price_bars")
        .filter("pmod(hash(ticker), 8) < 4")
        .select("ticker")
        .distinct()
    )
    ticker_filter = make_ticker_filter(
        spark, [row.ticker for row in low_bucket_tickers_df.take(count)]
    )
    high_bucket_files = {
        path: path.read_bytes()
        for path in Path(store.series.path).rglob("*_0000[4-7].c000*.parquet")
    }
    assert len(high_bucket_files) == 4
    try:
        for path in high_bucket_files:
            # Deliberately corrupt the file so that any read fails.
            path.write_text("not a Parquet file")
        assert (
            stored_market(feeds, store, FIVE_YEARS, ticker_filter).bars.count()
            == 2 * count
        )
    finally:
        for path, content in high_bucket_files.items():
            path.write_bytes(content)


def test_bucket_count_is_fixed_at_store_creation(spark, wide):
    assert wide[1].buckets == 8
    with pytest.raises(ValueError, match="empty folder"):
        Store.create(spark, wide[1].folder, buckets=16)
