"""Tests that a corrupt model fails only its own ticker. All corruptions are synthetic."""

import math

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    TODAY,
    fetch,
    make_df,
    make_macro_bars,
    midnight,
    make_price_bars,
    last_weekdays,
    write_feeds,
)
from tickgrove.operators.audit import with_error_metrics
from tickgrove.operators.forest import ForestSettings
from tickgrove.operators.models import build_model_index
from tickgrove.operators.watchlists import build_ticker_filter
from tickgrove.plans.registry import load_latest_models, save_models
from tickgrove.plans.repair import forecast_from_registry, run_repair
from tickgrove.queries import forecast_log, scoring
from tickgrove.queries.scoring import (
    infer_from_ingested_store,
    infer_from_stored_models,
)
from tickgrove.queries.streams import stream_on_demand_forecasts
from tickgrove.sources.feeds import Feeds

SMALL_FOREST = ForestSettings(trees=3)

SOUND = dict(
    feature=[0, -1, -1],
    threshold=[1e9, 0, 0],
    left_child=[1, -1, -1],
    right_child=[2, -1, -1],
)
SOUND |= dict(value_1d=[0, 0.5, 0], value_5d=[0, 0.5, 0])
CORRUPTIONS = {
    "SOUND": {},
    "INDEX": dict(feature=[19, -1, -1]),
    "CHILD": dict(left_child=[3, -1, -1]),
    "ROOT_LOOP": dict(left_child=[0, -1, -1]),
    "INNER_LOOP": dict(
        feature=[0, 0, -1],
        threshold=[1e9] * 3,
        left_child=[1, 1, -1],
        right_child=[2, 2, -1],
    ),
    "SHORT": dict(value_5d=[0]),
    "NULL": dict(threshold=[None, 0, 0]),
    "NAN": dict(value_1d=[0, math.nan, 0]),
    "EMPTY": dict.fromkeys(SOUND, []),
    "LEAF": dict(feature=[0, 3, -1]),
    "CHAIN": dict(feature=[0, 0, -1], left_child=[1, 2, -1], right_child=[-1, -1, -1]),
    "APART": dict(feature=[-1, 0, -1], left_child=[-1, 1, -1], right_child=[-1, 2, -1]),
}
EXPECTED_FAULTS = {
    **dict.fromkeys(["SHORT", "NULL", "EMPTY"], "lists"),
    **dict.fromkeys(["CHILD", "ROOT_LOOP", "INNER_LOOP", "CHAIN", "APART"], "links"),
    **dict.fromkeys(["INDEX", "LEAF"], "feature"),
    "NAN": "values",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    days = last_weekdays(230)
    requests = [
        fetch(fetch_id, ticker, "5y" if fetch_id < len(CORRUPTIONS) else "2y")
        for fetch_id, ticker in enumerate([*CORRUPTIONS] * 2)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("damaged"),
        fetch_log=requests,
        price_bars=[
            row
            for request in requests
            for row in make_price_bars(
                request["ticker"], days, fetch_id=request["fetch_id"]
            )
        ],
        macro_bars=make_macro_bars(days),
        nightly_runs=[
            dict(run_seq=1, run_date=days[-9], started_at=midnight(days[-9]))
        ],
        watchlists=[dict(list_id=1, ticker_spec=",".join(CORRUPTIONS))],
        forest_trees=[
            dict(ticker=ticker, run_seq=1, tree_id=tree_id, **tree)
            for ticker, corruption in CORRUPTIONS.items()
            for tree_id, tree in enumerate([SOUND, SOUND | corruption])
        ],
    )


@pytest.mark.parametrize(
    "query",
    [infer_from_stored_models, infer_from_ingested_store, stream_on_demand_forecasts],
)
def test_inference_fails_only_for_tickers_with_corrupt_models(spark, folder, query):
    result_df = query(spark, folder).selectExpr(
        "ticker", "status", "pred_1d / current_price"
    )
    assert_same_rows(
        result_df,
        [
            (
                (ticker, "damaged_model", None)
                if CORRUPTIONS[ticker]
                else (ticker, "ok", 1.5)
            )
            for ticker in CORRUPTIONS
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_history,
        scoring.holdout_error,
        scoring.rebuild_missing_forecasts,
        scoring.forecast_spread,
        scoring.forecast_contributions,
        scoring.training_serving_skew,
        forecast_log.append_forecast_log,
    ],
)
def test_scoring_uses_only_valid_models(spark, folder, query):
    assert {row.ticker for row in query(spark, folder).collect()} == {"SOUND"}


def test_corrupt_versions_are_listed_with_null_error_metrics(spark, folder):
    versions = scoring.model_version_comparison(spark, folder).collect()
    assert {row.ticker: row.mae_1d_pct is None for row in versions} == {
        ticker: ticker in EXPECTED_FAULTS for ticker in CORRUPTIONS
    }
    assert len(scoring.publish_model_registry(spark, folder).collect()) == len(
        CORRUPTIONS
    )


def test_model_index_reports_highest_priority_fault_across_trees(make_feeds):
    kinds = ["SOUND", "NAN", "INDEX", "APART", "CHILD"]
    trees = [
        dict(ticker="T", run_seq=1, tree_id=tree_id, **SOUND | CORRUPTIONS[kind])
        for tree_id, kind in enumerate(kinds)
    ]
    assert build_model_index(
        make_feeds(forest_trees=trees).read("forest_trees")
    ).collect() == [("T", 1, "links", 3, 5, None)]


def test_models_are_validated_once_on_save(spark, folder, store, stop_before_commit):
    trees_df = Feeds(spark, folder).read("forest_trees")
    stop_before_commit("models_index")
    with pytest.raises(InterruptedError):
        save_models(store, trees_df)
    save_models(store, trees_df)
    index_df = load_latest_models(spark, store.models.path).index
    expected = [
        ("SOUND", "none", None, 2),
        *((ticker, fault, 1, 2) for ticker, fault in EXPECTED_FAULTS.items()),
    ]
    assert_same_rows(
        index_df.select("ticker", "fault", "faulty_tree_id", "trees"), expected
    )
    assert index_df.inputFiles() and all(
        "/models_index/" in path for path in index_df.inputFiles()
    )


def test_repair_retrains_once_keeps_all_versions_and_reports_unserved_tickers(
    make_feeds, store, stop_before_commit
):
    days = last_weekdays(230)
    versions = {
        "BROKEN": ["SOUND", "INDEX"],
        "HEALED": ["SHORT", "SOUND"],
        "YOUNG": ["SOUND", "APART"],
    }
    feeds = make_feeds(
        price_bars=[
            *make_price_bars("BROKEN", days),
            *make_price_bars("HEALED", days),
            *make_price_bars("YOUNG", days[-210:]),
        ],
        macro_bars=make_macro_bars(days),
        forest_trees=[
            dict(ticker=ticker, run_seq=run_seq, tree_id=7, **SOUND | CORRUPTIONS[kind])
            for ticker, kinds in versions.items()
            for run_seq, kind in enumerate(kinds, 1)
        ],
    )
    save_models(store, feeds.read("forest_trees"))
    stop_before_commit("models_index")
    with pytest.raises(InterruptedError):
        run_repair(feeds, store, TODAY, 3, SMALL_FOREST)
    assert sorted(run_repair(feeds, store, TODAY, 3, SMALL_FOREST).collect()) == [
        (3, "BROKEN", 2, "feature", 7, "retrained"),
        (3, "HEALED", 1, "lists", 7, "superseded"),
        (3, "YOUNG", 2, "links", 7, "unserved"),
    ]
    assert (
        run_repair(feeds, store, TODAY, 4, SMALL_FOREST)
        .filter("outcome = 'retrained'")
        .isEmpty()
    )

    models = forecast_from_registry(feeds, store, TODAY).collect()
    assert len(models) == 7 and store.models.read().count() == 6 + SMALL_FOREST.trees
    assert all(row.in_use == (row.pred_1d is not None) for row in models)
    active_models = {
        (row.ticker, row.run_seq, row.train_rows) for row in models if row.in_use
    }
    assert active_models == {("BROKEN", 3, 6), ("HEALED", 2, None)}


@pytest.mark.parametrize("literal_tickers", [1, 10])
def test_ticker_filter_returns_same_rows_for_literal_and_join_strategies(
    spark, literal_tickers
):
    ticker_filter = build_ticker_filter(
        make_df(spark, "ticker string", ["A", "A", "B"]), literal_tickers
    )
    assert_same_rows(
        ticker_filter(make_df(spark, "x int, ticker string", enumerate("AAaC"))),
        [(0, "A"), (1, "A")],
    )
