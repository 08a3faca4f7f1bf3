"""Tests for feature and label logic, using series small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.made_up import (
    TODAY,
    bar,
    make_df,
    make_macro_bars,
    make_price_bars,
    last_weekdays,
)
from tickgrove.functions.dates import TRAINING_MONTHS, Period
from tickgrove.functions.indicators import moving_average
from tickgrove.operators.bars import get_daily_bars
from tickgrove.operators.features import (
    date_ordered_window,
    changed_features,
    build_feature_matrix,
    get_inference_features,
    get_latest_features,
    with_indicators,
)
from tickgrove.operators.fundamentals import parse_lookups
from tickgrove.operators.labels import get_training_eligibility, label_and_split
from tickgrove.plans.feature_table import build_feature_table, update_feature_table


@pytest.fixture
def indicators(make_feeds):
    """Return a function that computes indicator rows for a series of close prices or bar field overrides."""

    def compute(series):
        bar_overrides = [
            item if isinstance(item, dict) else {"close_price": item} for item in series
        ]
        bars = [
            bar("T", day, 1.0, **overrides)
            for day, overrides in zip(last_weekdays(len(series)), bar_overrides)
        ]
        return (
            with_indicators(make_feeds(price_bars=bars).market().bars)
            .orderBy("bar_date")
            .collect()
        )

    return compute


def null_rows(rows, column):
    return [row_number for row_number, row in enumerate(rows, 1) if row[column] is None]


def test_rolling_indicators_are_null_until_window_is_full(indicators):
    rows = indicators(range(1, 201))
    assert (null_rows(rows, "ma_5"), rows[4].ma_5) == ([1, 2, 3, 4], 3)
    assert (len(null_rows(rows, "ma_200")), rows[199].ma_200) == (199, 100.5)
    assert null_rows(rows, "volatility_5") == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("hole", [None, math.nan])
def test_missing_close_nulls_windows_that_contain_it(indicators, hole):
    rows = indicators([*range(1, 10), hole, *range(11, 31)])
    assert null_rows(rows, "ma_5")[4:] == [10, 11, 12, 13, 14]
    assert null_rows(rows, "daily_return") == [1, 10, 11]
    assert null_rows(rows, "volatility_5")[5:] == [10, 11, 12, 13, 14, 15]
    assert null_rows(rows, "rsi_14") == list(range(1, 14))


def test_computes_gap_range_and_returns(indicators):
    _, row = indicators(
        [80, dict(open_price=100, high_price=120, low_price=96, close_price=110)]
    )
    assert (row.gap, row.intraday_return, row.day_range, row.daily_return) == (
        0.25,
        0.1,
        0.25,
        0.375,
    )


def test_division_by_zero_returns_null(indicators):
    row = indicators([dict(open_price=0, low_price=0, close_price=0, volume=0)] * 200)[
        -1
    ]
    assert {
        row.gap,
        row.intraday_return,
        row.day_range,
        row.volume_ratio,
        row.distance_to_ma200,
    } == {None}


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([7] * 14, 0),
        (range(15), 100 - 100 / (1 + 1e9)),
        ([n + 2 * (n % 2) for n in range(15)], 75),
    ],
    ids=["flat", "rising", "up three, down one"],
)
def test_relative_strength_index(indicators, closes, expected):
    assert indicators(closes)[-1].rsi_14 == pytest.approx(expected, abs=1e-12)


def test_long_moving_average_keeps_precision_after_outlier_leaves_window(spark):
    closes = [1e300, *range(1, 48)]
    bars_df = make_df(
        spark,
        "ticker string, bar_date date, x double",
        zip("T" * 48, last_weekdays(48), closes),
    )
    averages = (
        bars_df.select(
            "bar_date", moving_average(F.col("x"), 47, date_ordered_window())
        )
        .orderBy("bar_date")
        .collect()
    )
    assert [row[1] for row in averages[-3:]] == [None, 1e300 / 47, 24]


def test_parse_lookups_accepts_only_numbers_in_single_valid_json_object(spark):
    # Synthetic payloads mapped to the expected (trailing_eps, missing_values).
    payloads = {
        ' {"trailingEps": -4, "revenuePerShare": 0, "revenueGrowth": 1e-2}\n': (-4, 0),
        '{"trailingEps": 0}': (1, 2),
        '{"revenueGrowth": [1], "trailingEps": 5, "revenuePerShare": true}': (5, 2),
        '{"trailingEps": "5"}': (1, 3),
        '{"trailingeps": 5, "a": {"trailingEps": 5}}': (1, 3),
        '{"trailingEps": 5} and more': (1, 3),
        '{"trailingEps": 5}, {}': (1, 3),
        '{"trailingEps": 5}]': (1, 3),
        '{"trailingEps":5},{"endOfPayload":true}]': (1, 3),
        '{"trailingEps": 5,}': (1, 3),
        '{"trailingEps": 5, "b": NaN}': (1, 3),
        "{'trailingEps': 5}": (1, 3),
        '[{"trailingEps": 5}]': (1, 3),
        "": (1, 3),
        None: (1, 3),
    }
    parsed_rows = parse_lookups(
        make_df(spark, "payload string", [(payload,) for payload in payloads])
    ).collect()
    assert [(row.trailing_eps, row.missing_values) for row in parsed_rows] == list(
        payloads.values()
    )


def test_missing_macro_series_is_imputed_only_for_training(make_feeds):
    days = last_weekdays(205)
    market = make_feeds(
        price_bars=make_price_bars("T", days),
        macro_bars=make_macro_bars(days[:-1], ["SP500"]),
    ).market()
    assert get_latest_features(build_feature_matrix(market)).select(
        "bar_date", "vix_close", "days_behind"
    ).collect() == [(days[-2], 15, 1)]
    assert get_inference_features(market).isEmpty()


def test_labels_skip_incomplete_rows(make_feeds):
    days = last_weekdays(202)
    bars = [bar("T", day, close) for day, close in zip(days, [100] * 200 + [110, 125])]
    market = make_feeds(
        price_bars=bars, macro_bars=make_macro_bars([*days[:200], days[201]], ["VIX"])
    ).market()
    rows = label_and_split(build_feature_matrix(market)).orderBy("bar_date").collect()
    assert [(row.target_1d, row.split) for row in rows[199:]] == [
        (0.25, None),
        (None, None),
        (None, "latest"),
    ]


def test_training_requires_225_bars(spark, make_feeds):
    bars = [
        row
        for size in (199, 204, 224, 225, 300)
        for row in make_price_bars(f"T{size}", last_weekdays(size))
    ]
    labeled_df = label_and_split(
        build_feature_matrix(make_feeds(price_bars=bars).market())
    )
    statuses = (
        get_training_eligibility(
            labeled_df, make_df(spark, "ticker string", [("NONE",)])
        )
        .orderBy("ticker")
        .collect()
    )
    assert [row.status for row in statuses] == [
        "no_data",
        "no_complete_rows",
        "too_short",
        "too_short",
        "ok",
        "ok",
    ]
    splits = [
        row.split
        for row in labeled_df.filter("ticker = 'T300'").orderBy("bar_date").collect()
    ]
    assert splits == [None] * 199 + ["train"] * 76 + ["test"] * 20 + [None] * 4 + [
        "latest"
    ]


def test_features_have_no_lookahead_or_cross_ticker_leakage(odd):
    market = odd.market()
    predicate = "ticker = 'AAPL' AND bar_date < DATE '2025-06-01'"
    isolated_df = build_feature_matrix(
        market.with_bars(market.bars.filter(predicate))
    ).orderBy("bar_date")
    assert (
        isolated_df.collect()
        == build_feature_matrix(market).filter(predicate).orderBy("bar_date").collect()
    )


def test_restated_bar_changes_exactly_200_rows_from_its_date(make_feeds):
    days = last_weekdays(1000)
    restated_bars = [
        bar("T", days[i], 55.0, bar_id=10**9 + i, fetch_id=2) for i in (250, 900)
    ]
    feeds = make_feeds(price_bars=make_price_bars("T", days) + restated_bars)
    old_bars_df, new_bars_df = (
        get_daily_bars(feeds.read("price_bars").filter(F.col("fetch_id") == fetch_id))
        for fetch_id in (1, 2)
    )
    rebuilt_rows = build_feature_matrix(feeds.market()).orderBy("bar_date").collect()
    changed_rows = (
        changed_features(feeds.market().with_bars(old_bars_df), new_bars_df)
        .drop("action")
        .orderBy("bar_date")
        .collect()
    )
    assert changed_rows == rebuilt_rows[250:450] + rebuilt_rows[900:]


def test_incremental_update_matches_full_rebuild(odd, store, stop_before_commit):
    period = Period.trailing(TODAY, TRAINING_MONTHS)
    raw_bars_df = odd.read("price_bars")
    is_new = F.col("fetch_id").isin(3, 15, 17)
    initial_market = odd.market(period).with_bars(
        get_daily_bars(raw_bars_df.filter(~is_new), period)
    )
    new_bars_df = get_daily_bars(raw_bars_df.filter(is_new), period)
    build_feature_table(initial_market, store, "first")
    stop_before_commit("features")
    with pytest.raises(InterruptedError):
        update_feature_table(initial_market, new_bars_df, store, "second")
    upserts_df = update_feature_table(initial_market, new_bars_df, store, "second")
    assert upserts_df.filter("ticker IN ('FLAT', 'FUND')").isEmpty()
    assert_same_rows(
        store.features.read().drop("action"), build_feature_matrix(odd.market(period))
    )


def test_feature_table_is_written_without_repartitioning(
    make_feeds, store, uncoalesced
):
    market = make_feeds(
        price_bars=[
            row
            for ticker in "ABCDEFGH"
            for row in make_price_bars(ticker, last_weekdays(5))
        ]
    ).market()
    build_feature_table(market, store, "first")
    rows = (
        build_feature_matrix(market)
        .select("ma_5", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert (
        len(store.features.read().inputFiles()) == len({row.task for row in rows}) > 1
    )
    assert_same_rows(store.features.read().drop("action"), build_feature_matrix(market))
