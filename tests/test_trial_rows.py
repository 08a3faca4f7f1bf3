"""Tests for how often a series is shuffled when fitting forests on it."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import TODAY
from tests.plans import get_physical_plan, get_shuffle_keys
from tickgrove.operators.forest import (
    ForestSettings,
    fit_and_sum_predictions,
    fit_forests,
    materialize_trial_rows,
)
from tickgrove.operators.trials import validate_walk_forward
from tickgrove.queries.common import build_training_rows
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return materialize(
        build_training_rows(Feeds(spark, odd_dir), TODAY).filter(
            "ticker IN ('AAPL', 'EDGE')"
        )
    )


def test_trials_share_ticker_rows_without_shuffle(rows):
    trials_df = validate_walk_forward(rows, ForestSettings(trees=2))
    plan_above_scan, scan, _ = get_physical_plan(trials_df).partition("FileScan")
    assert (
        scan and "Exchange" not in plan_above_scan and "Generate" not in plan_above_scan
    )
    assert get_shuffle_keys(trials_df) == []


def test_ticker_without_trials_or_rows_produces_no_output(spark, rows):
    trials_df = spark.sql("SELECT explode(array('AAPL', 'ABSENT')) AS ticker")
    sums_df = fit_and_sum_predictions(
        materialize_trial_rows(rows),
        trials_df.withColumn("forest", ForestSettings(trees=2).column()),
    )
    assert sums_df.groupBy("ticker", "trees").count().collect() == [("AAPL", 2, 20)]


def test_forest_split_across_tasks_has_smaller_forest_as_prefix(rows):
    train_df = rows.filter("ticker = 'AAPL' AND split = 'train'")
    large_df, small_df = (
        fit_forests(train_df, ForestSettings(num_trees)).select("tree_id", "feature")
        for num_trees in (430, 230)
    )
    assert sorted(tree.tree_id for tree in large_df.collect()) == list(range(430))
    assert_same_rows(large_df.filter("tree_id < 230"), small_df)
