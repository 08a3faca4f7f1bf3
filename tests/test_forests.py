"""Test fitted models against a brute-force reference on edge-case rows, and by holdout accuracy on sample data."""

from collections import defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import TODAY
from tickgrove.operators.forecasts import select_rows_to_score
from tickgrove.operators.forest import (
    ForestSettings,
    compute_feature_importance,
    fit_forests,
    fit_single_trees,
)
from tickgrove.operators.keyed import salt
from tickgrove.operators.labels import train_rows
from tickgrove.operators.pooled_forest import fit_pooled_forest
from tickgrove.operators.scoring import score_latest, score_series
from tickgrove.operators.tree_arrays import bootstrap_draws
from tickgrove.operators.trials import (
    CANDIDATE_FORESTS,
    compare_settings,
    validate_walk_forward,
)
from tickgrove.queries.common import build_training_rows
from tickgrove.schemas import FEATURES
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds


def group_by_ticker(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.ticker].append(row)
    return groups


def inputs(row):
    return [row[name] for name in FEATURES]


def grow_reference_tree(rows, weights, max_depth=12):
    targets = np.array([(row.target_1d, row.target_5d) for row in rows])
    return brute_force.grow_tree(
        [inputs(row) for row in rows], targets, weights, max_depth, 3
    )


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir):
    return materialize(build_training_rows(Feeds(spark, odd_dir), TODAY))


@pytest.fixture(scope="module")
def odd_train(odd_rows):
    return group_by_ticker(train_rows(odd_rows).orderBy("bar_date").collect())


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    df = build_training_rows(Feeds(spark, sample_dir), TODAY)
    return group_by_ticker(df.filter("split IS NOT NULL").orderBy("bar_date").collect())


def naive_baseline_error(sample, tickers):
    return mean(
        100 * mean(abs(row.target_1d) for row in sample[ticker] if row.split == "test")
        for ticker in tickers
    )


def test_single_trees_match_brute_force(odd_rows, odd_train):
    expected = [
        (
            ticker,
            node_id,
            depth,
            size,
            None if feature is None else list(FEATURES)[feature],
            threshold,
            *values,
        )
        for ticker, rows in odd_train.items()
        for node_id, (
            depth,
            size,
            feature,
            threshold,
            *values,
            _,
        ) in grow_reference_tree(rows, np.ones(len(rows))).items()
    ]
    assert_same_rows(fit_single_trees(train_rows(odd_rows)), expected)


def test_feature_importance_is_share_of_total_gain(odd_rows, odd_train):
    expected = []
    for ticker, rows in odd_train.items():
        trees = [
            grow_reference_tree(rows, draws, 2)
            for draws in bootstrap_draws(len(rows), range(2), 42)
        ]
        nodes = [node for tree in trees for node in tree.values()]
        gains = [
            sum(node[-1] for node in nodes if node[2] == feature)
            for feature in range(len(FEATURES))
        ]
        expected += [
            (ticker, name, len(rows), gain / (sum(gains) or 1))
            for name, gain in zip(FEATURES, gains)
        ]
    assert_same_rows(
        compute_feature_importance(
            train_rows(odd_rows), ForestSettings(trees=2, max_depth=2)
        ),
        expected,
    )


def test_forest_is_independent_of_row_order_partitioning_and_other_tickers(odd_rows):
    settings = ForestSettings(trees=60)
    train_df = train_rows(odd_rows)
    multi_ticker_fit = group_by_ticker(fit_forests(train_df, settings).collect())[
        "AAPL"
    ]
    single_ticker_fit = fit_forests(
        train_df.filter("ticker = 'AAPL'").repartition(3, "volume"), settings
    ).collect()
    assert sorted(single_ticker_fit) == sorted(multi_ticker_fit)
    assert sorted(tree.tree_id for tree in single_ticker_fit) == list(range(60))


def test_both_scoring_methods_match_reference_traversal_at_unlimited_depth(odd_rows):
    fitted_df = fit_forests(
        train_rows(odd_rows), ForestSettings(trees=60, max_depth=None, min_leaf=1)
    )
    trees_df = materialize(fitted_df.withColumn("run_seq", F.lit(1).cast("long")))
    holdout_df = odd_rows.filter("split = 'test'")
    forests = group_by_ticker(trees_df.collect())
    expected = [
        (
            row.ticker,
            row.bar_date,
            *brute_force.predict(forests[row.ticker], inputs(row)),
        )
        for row in holdout_df.collect()
    ]
    unsharded_dfs = score_series(holdout_df, trees_df), score_latest(
        holdout_df, trees_df
    )
    sharded_df = score_series(holdout_df, trees_df, shard_trees=2)
    salted_df = score_latest(
        *salt(
            holdout_df, trees_df, holdout_df.select("ticker", "bar_date"), ["ticker"], 6
        )
    )
    for scored_df in (*unsharded_dfs, sharded_df, salted_df):
        assert_same_rows(
            scored_df.select("ticker", "bar_date", "return_1d", "return_5d"), expected
        )


def test_walk_forward_fold_trains_only_on_older_rows(odd_rows):
    settings = ForestSettings(trees=55)
    forests = group_by_ticker(
        fit_forests(odd_rows.filter("age > 40"), settings).collect()
    )
    expected = [
        (row.ticker, row.bar_date, 2, trees[0].train_rows, row.target_1d, row.target_5d)
        + brute_force.predict(trees, inputs(row))
        for row in odd_rows.filter("age BETWEEN 21 AND 40").collect()
        if (trees := forests[row.ticker])
    ]
    assert_same_rows(
        validate_walk_forward(odd_rows, settings).filter("fold = 2"), expected
    )


def reference_percent_errors(df, min_age, max_age, settings):
    """Fit a forest on rows older than the age range and return its MAE (%) on that range for each horizon.

    Predictions use the brute-force tree traversal.
    """
    trees = fit_forests(df.filter(F.col("age") > max_age), settings).collect()
    holdout_rows = df.filter(F.col("age").between(min_age, max_age)).collect()
    predicted = np.array(
        [brute_force.predict(trees, inputs(row)) for row in holdout_rows]
    )
    return 100 * np.abs(
        predicted - [(row.target_1d, row.target_5d) for row in holdout_rows]
    ).mean(axis=0)


def test_compare_settings_matches_reference_errors_and_breaks_ties_by_name(odd_rows):
    results_by_ticker = group_by_ticker(
        compare_settings(odd_rows).orderBy("setting").collect()
    )
    ticker_df = odd_rows.filter("ticker = '^IDX'")
    limited, _, unlimited = results_by_ticker["^IDX"]
    for row in (limited, unlimited):
        expected = reference_percent_errors(
            ticker_df, 1, 20, CANDIDATE_FORESTS[row.setting]
        )
        assert (row.mae_1d_pct, row.mae_5d_pct) == pytest.approx(expected)
    assert [(row.mae_1d_pct, row.chosen) for row in results_by_ticker["FLAT"]] == [
        (0, True),
        (0, False),
        (0, False),
    ]


def test_pooled_forest_fitted_on_one_row_predicts_its_targets(odd_rows):
    single_row_df = train_rows(odd_rows).filter("ticker = 'EDGE'")
    (row,) = fit_pooled_forest(single_row_df).transform(single_row_df).collect()
    assert (row.return_1d, row.return_5d) == pytest.approx(
        (row.target_1d, row.target_5d)
    )


def test_pooled_forest_save_and_load_preserves_forecasts(odd_rows, tmp_path):
    model = fit_pooled_forest(train_rows(odd_rows))
    scoring_df = select_rows_to_score(odd_rows)
    model.save(str(tmp_path / "model"))
    assert (
        PipelineModel.load(str(tmp_path / "model")).transform(scoring_df).collect()
        == model.transform(scoring_df).collect()
    )
