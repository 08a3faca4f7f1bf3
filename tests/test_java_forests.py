"""Test forests trained in the JVM against the NumPy implementation, using synthetic series."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tests.made_up import last_weekdays
from tests.plans import get_physical_plan
from tickgrove.operators.forest import ForestSettings, fit_forests
from tickgrove.operators.models import build_model_index
from tickgrove.operators.tree_arrays import LEAF, bootstrap_draws, grow, sum_leaf_values
from tickgrove.operators.trials import validate_walk_forward
from tickgrove.schemas import FEATURES, TARGETS


def make_synthetic_series(spark, size, coarse_targets=False):
    rng = np.random.default_rng(size)
    features = rng.normal(size=(len(FEATURES), size)).astype(np.float32)
    features[0], features[1], features[3] = 1, features[1].round(), -2 * features[2]
    targets = (
        rng.integers(2, size=(2, size)) / 10
        if coarse_targets
        else rng.standard_t(3, size=(2, size)) / 100
    )
    columns = dict(zip([*FEATURES, *TARGETS], np.vstack([features, targets])))
    df = spark.createDataFrame(
        pd.DataFrame({"ticker": "T", "bar_date": last_weekdays(size), **columns})[::-1]
    )
    return df, features, targets[0] + 1j * targets[1]


def fit_numpy_forest(features, targets, settings):
    draws = bootstrap_draws(targets.size, range(settings.trees), settings.seed)
    return grow(features, targets, draws, settings.max_depth, settings.min_leaf)


@pytest.mark.parametrize(
    ("size", "coarse_targets", "settings"),
    [
        (1, False, ForestSettings(2)),
        (9, False, ForestSettings(30, seed=0)),
        (40, False, ForestSettings(3, max_depth=0)),
        (90, True, ForestSettings(40, max_depth=None, min_leaf=1, seed=2**40 + 1)),
        (2100, False, ForestSettings(5)),
    ],
)
def test_fit_forests_matches_numpy_without_python_worker(
    spark, size, coarse_targets, settings
):
    df, features, targets = make_synthetic_series(spark, size, coarse_targets)
    nodes = fit_numpy_forest(features, targets, settings)
    expected = []
    for tree_id in range(settings.trees):
        node_indices = np.flatnonzero(nodes.tree == tree_id)
        children = (
            np.where(child == LEAF, LEAF, node_indices.searchsorted(child))
            for child in (nodes.left, nodes.right)
        )
        node_arrays = (
            nodes.feature,
            nodes.threshold,
            *children,
            nodes.value.real,
            nodes.value.imag,
        )
        expected.append(
            (
                "T",
                tree_id,
                size,
                *(
                    pytest.approx(array[node_indices].tolist(), 1e-12, 1e-16)
                    for array in node_arrays
                ),
            )
        )
    trees_df = fit_forests(df, settings)
    assert "Arrow" not in get_physical_plan(trees_df)
    assert sorted(map(tuple, trees_df.collect())) == expected


def test_model_index_validates_trees_in_any_node_order_without_higher_order_functions(
    spark,
):
    trees_df = spark.sql("""
        SELECT *, 1L AS run_seq, 0L AS tree_id, array_repeat(0D, 5) AS threshold, threshold AS value_1d,
               threshold AS value_5d
        FROM VALUES ('BACKWARDS', array(0, -1, -1, -1, 0), array(4, -1, -1, -1, 1), array(3, -1, -1, -1, 2)),
                    ('SHARED', array(0, 0, -1, -1, -1), array(1, 2, -1, -1, -1), array(2, 3, -1, -1, -1)),
                    ('NEGATIVE', array(0, 0, -1, -1, -1), array(1, 3, -1, -1, -1), array(2, -4, -1, -1, -1)),
                    ('ABSENT', array(0, 0, -1, -1, -1), NULL, array(2, 4, -1, -1, -1))
             AS trees(ticker, feature, left_child, right_child)""")
    index_df = build_model_index(trees_df.repartition(2))
    assert "lambdafunction" not in get_physical_plan(index_df)
    expected = [
        ("BACKWARDS", "none"),
        ("SHARED", "links"),
        ("NEGATIVE", "links"),
        ("ABSENT", "lists"),
    ]
    assert_same_rows(index_df.select("ticker", "fault"), expected)


def test_walk_forward_predictions_match_numpy_without_python_worker(spark):
    (df, features, targets), settings, expected = (
        make_synthetic_series(spark, 100),
        ForestSettings(7),
        [],
    )
    for fold, train_size in {1: 80, 2: 60, 3: 40}.items():
        nodes = fit_numpy_forest(
            features[:, :train_size], targets[:train_size], settings
        )
        trees = (
            np.arange(7),
            nodes.feature,
            nodes.threshold,
            nodes.left,
            nodes.right,
            nodes.value,
        )
        returns = sum_leaf_values(features[:, train_size : train_size + 20], *trees) / 7
        expected += [
            (day, fold, train_size, mean.real, mean.imag)
            for day, mean in zip(last_weekdays(100)[train_size:], returns)
        ]
    ranked_df = df.selectExpr(
        "*",
        "80L AS train_rows",
        "rank() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS age",
    )
    predictions_df = validate_walk_forward(ranked_df, settings)
    assert "Arrow" not in get_physical_plan(predictions_df)
    assert_same_rows(predictions_df.drop("ticker", *TARGETS), expected)
