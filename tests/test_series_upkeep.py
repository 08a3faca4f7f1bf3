"""Tests for digest-based incremental ingest, version diffs, and verifying and repairing corrupted series."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import TODAY, append_to_feed, bar, fetch, make_macro_bars
from tickgrove.cli import main
from tickgrove.operators.watchlists import create_single_watchlist
from tickgrove.plans.ingest import diff_versions, run_ingest
from tickgrove.plans.upkeep import repair_series, verify_series
from tickgrove.queries.ingest_sql import INGEST_PRICE_HISTORY
from tickgrove.schemas import BAR_VALUES, SERIES_EXTENT
from tickgrove.sources.store import Store

# EXPIRED is the latest date outside the five-year window ending on TODAY.
EXPIRED = date(2020, 7, 18)
YESTERDAY = date(2025, 7, 17)
LAST_YEAR = date(2024, 7, 18)


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"), buckets=3)


def ingest_night(feeds, store, run_seq, as_of, ticker_spec, **closes_by_ticker):
    append_to_feed(
        feeds.folder,
        "fetch_log",
        [fetch(run_seq, next(iter(closes_by_ticker)), run_seq=run_seq)],
    )
    rows = [
        bar(ticker, *day_close, fetch_id=run_seq)
        for ticker, closes in closes_by_ticker.items()
        for day_close in closes.items()
    ]
    append_to_feed(feeds.folder, "price_bars", rows)
    run_ingest(
        feeds, store, create_single_watchlist(feeds.spark, ticker_spec), as_of, run_seq
    )
    return rows


def list_bar_files(store, run_seq):
    return list(Path(store.series.path).glob(f"data/run-{run_seq}/*/bars/*.parquet"))


def faults(store):
    return {
        row.symbol: row.fault
        for row in verify_series(store).filter("fault <> 'none'").collect()
    }


@pytest.mark.parametrize(
    ("days_ago", "reads_bars"), [((40, 15), False), ((200, 15), True)]
)
def test_expires_bars_without_reading_them_unless_previous_run_is_old(
    make_feeds, store, days_ago, reads_bars
):
    first_run_date, second_run_date = (TODAY - timedelta(days) for days in days_ago)
    early_closes = {
        EXPIRED + timedelta(days): 100 + days
        for days in (-90, -30, -15, -1, 0, 1, 20, 30)
    }
    macro_bars = make_macro_bars(
        [*early_closes, first_run_date, second_run_date, TODAY]
    )
    ticker_spec = "GROWS,CARRIED,GONE,SHORT"
    feeds = make_feeds(
        macro_bars=macro_bars, watchlists=[dict(list_id=1, ticker_spec=ticker_spec)]
    )
    initial_closes = dict(
        GROWS=early_closes | {first_run_date: 1},
        CARRIED=early_closes,
        GONE={EXPIRED: 1},
        SHORT={EXPIRED: 1},
    )
    ingest_night(feeds, store, 1, first_run_date, ticker_spec, **initial_closes)

    backups = (
        {}
        if reads_bars
        else {path: path.read_bytes() for path in list_bar_files(store, 1)}
    )
    for path in backups:
        # Deliberately corrupt the file so that any read fails.
        path.write_text("not a Parquet file")
    extended_closes = initial_closes["GROWS"] | {second_run_date: 2}
    ingest_night(
        feeds,
        store,
        2,
        second_run_date,
        ticker_spec,
        GROWS=extended_closes,
        SHORT={EXPIRED: 1, EXPIRED + timedelta(2): 2},
    )
    ingest_night(
        feeds, store, 3, TODAY, ticker_spec, GROWS=extended_closes | {TODAY: 3}
    )
    for path, content in backups.items():
        path.write_bytes(content)

    series_df = store.series.read().select("kind", "symbol", "bar_date", *BAR_VALUES)
    assert_matches_sql(series_df, feeds.folder, INGEST_PRICE_HISTORY)
    extents_sql = f"""SELECT symbol, count(*) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date
                  FROM ({INGEST_PRICE_HISTORY}) GROUP BY symbol"""
    coverage_df = (
        store.series.coverage().filter("bar_count > 0").select("symbol", *SERIES_EXTENT)
    )
    assert_matches_sql(coverage_df, feeds.folder, extents_sql)
    assert faults(store) == {}
    assert [
        sum(pq.read_metadata(path).num_rows for path in list_bar_files(store, run_seq))
        for run_seq in (2, 3)
    ] == [4, 3]


def test_diffs_versions_in_both_directions(spark, make_feeds, store, tmp_path):
    feeds = make_feeds()
    ticker_spec = "GROWS,SAME,RESTATED,GONE,NEW"
    old_closes = {EXPIRED: 1, LAST_YEAR: 2, YESTERDAY: 3}
    ingest_night(
        feeds,
        store,
        1,
        YESTERDAY,
        ticker_spec,
        GROWS=old_closes,
        RESTATED=old_closes,
        SAME={LAST_YEAR: 4},
        GONE={EXPIRED: 5},
    )
    closes_by_ticker = dict(
        GROWS=old_closes | {TODAY: 6},
        RESTATED=old_closes | {YESTERDAY: None},
        SAME={LAST_YEAR: 4},
        NEW={TODAY: None},
    )
    new_tickers = {f"N{i}": {TODAY: 7} for i in range(30)}
    ingest_night(
        feeds,
        store,
        2,
        TODAY,
        ",".join([ticker_spec, *new_tickers]),
        **closes_by_ticker,
        **new_tickers,
    )
    assert len(list_bar_files(store, 2)) == store.buckets

    columns = "symbol", "bar_date", "change", "old_close", "close_price"
    expected = [
        ("GONE", EXPIRED, "removed", 5, None),
        ("GROWS", EXPIRED, "removed", 1, None),
        ("GROWS", TODAY, "added", None, 6),
        ("NEW", TODAY, "added", None, None),
        ("RESTATED", EXPIRED, "removed", 1, None),
        ("RESTATED", YESTERDAY, "restated", 3, None),
        *((ticker, TODAY, "added", None, 7) for ticker in new_tickers),
    ]
    main(
        [
            "changes",
            f"--store={store.folder}",
            "--since=1",
            f"--output={tmp_path}/changes",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/changes").select(*columns), expected
    )
    inverse_change = dict(added="removed", removed="added", restated="restated")
    expected_reverse = [
        (symbol, day, inverse_change[change], new, old)
        for symbol, day, change, old, new in expected
    ]
    assert_same_rows(diff_versions(store, 2, 1).select(*columns), expected_reverse)
    assert_same_rows(
        diff_versions(store, 0, 1).groupBy("change").count(), [("added", 8)]
    )
    assert diff_versions(store, 2, 2).isEmpty()
    with pytest.raises(ValueError, match="no version 3"):
        diff_versions(store, 2, 3)


def test_detects_corruption_and_repairs_only_from_identical_bars(
    make_feeds, store, stop_before_commit
):
    macro_bars = make_macro_bars([EXPIRED, LAST_YEAR, TODAY])
    closes = {EXPIRED: 1, LAST_YEAR: 2, TODAY: 3}
    closes_by_ticker = dict.fromkeys(
        ["SOUND", "LOST", "TWICE", "CHANGED", "PURGED"], closes
    )
    source_bars = ingest_night(
        make_feeds(macro_bars=macro_bars),
        store,
        1,
        TODAY,
        ",".join(closes_by_ticker),
        **closes_by_ticker,
    )
    expected_rows = store.series.read().filter("symbol <> 'PURGED'").collect()

    # Simulate corruption by dropping, altering and duplicating stored rows.
    for path in list_bar_files(store, 1):
        table = pq.read_table(path)
        rows = [
            row for row in table.to_pylist() if row["symbol"] not in ("LOST", "PURGED")
        ]
        rows = [
            row | {"close_price": 9.0} if row["symbol"] in ("CHANGED", "VIX") else row
            for row in rows
        ]
        rows += [row for row in rows if row["symbol"] == "TWICE"]
        pq.write_table(pa.Table.from_pylist(rows, table.schema), path)
        path.with_name(f".{path.name}.crc").unlink()

    retained_bars = [row for row in source_bars if row["ticker"] != "PURGED"]
    feeds = make_feeds(
        macro_bars=macro_bars,
        price_bars=[*retained_bars, bar("LOST", TODAY, 7, fetch_id=1)],
    )
    stop_before_commit("series")
    with pytest.raises(InterruptedError):
        repair_series(feeds, store)
    assert sorted(
        repair_series(feeds, store)
        .select("symbol", "fault", "bars_found", "mended")
        .collect()
    ) == [
        ("CHANGED", "altered", 2, True),
        ("LOST", "missing", 0, True),
        ("PURGED", "missing", 0, False),
        ("TWICE", "surplus", 4, True),
        ("VIX", "altered", 2, True),
    ]
    assert_same_rows(store.series.read(), expected_rows)
    main(["mend", f"--feeds={feeds.folder}", f"--store={store.folder}"])
    assert (faults(store), store.series.version()) == ({"PURGED": "missing"}, 2)
