import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import grow_tree
from tickgrove.operators import tree_arrays
from tickgrove.operators.tree_arrays import (
    LEAF,
    TreeNodes,
    bootstrap_draws,
    grow,
    sum_leaf_values,
)


def index_nodes_by_number(
    nodes: TreeNodes, index: int, node_no: int = 1
) -> dict[int, tuple]:
    split = (
        (None, None)
        if nodes.feature[index] == LEAF
        else (nodes.feature[index], nodes.threshold[index])
    )
    value = nodes.value[index]
    entry = {
        node_no: (
            nodes.depth[index],
            nodes.rows[index],
            *split,
            value.real,
            value.imag,
            nodes.gain[index],
        )
    }
    if nodes.feature[index] == LEAF:
        return entry
    return (
        entry
        | index_nodes_by_number(nodes, nodes.left[index], 2 * node_no)
        | index_nodes_by_number(nodes, nodes.right[index], 2 * node_no + 1)
    )


def assert_matches_brute_force(features, targets, sample_weights, max_depth, min_leaf):
    nodes = grow(
        features.T.astype(np.float32),
        targets[:, 0] + 1j * targets[:, 1],
        sample_weights,
        max_depth,
        min_leaf,
    )
    for tree_id, weights in enumerate(sample_weights):
        expected = grow_tree(features, targets, weights, max_depth, min_leaf)
        assert index_nodes_by_number(nodes, tree_id) == {
            node_no: pytest.approx(node) for node_no, node in expected.items()
        }


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(1, 40),
    max_depth=st.sampled_from([0, 2, 12, None]),
    min_leaf=st.sampled_from([1, 3]),
    coarse_targets=st.booleans(),
)
def test_trees_match_exhaustive_search(seed, rows, max_depth, min_leaf, coarse_targets):
    rng = np.random.default_rng(seed)
    price = rng.normal(size=rows)
    features = np.column_stack(
        [
            np.ones(rows),
            rng.integers(3, size=rows),
            price,
            -2 * price,
            rng.normal(size=rows),
        ]
    )
    targets = (
        rng.integers(2, size=(rows, 2)) / 10
        if coarse_targets
        else rng.normal(size=(rows, 2)) / 100
    )
    assert_matches_brute_force(
        features, targets, bootstrap_draws(rows, range(3), seed), max_depth, min_leaf
    )


@pytest.mark.parametrize("rows", [2047, 2048, 2500])
def test_row_counts_at_and_above_short_sort_key_limit(rows):
    rng = np.random.default_rng(rows)
    sample_weights = np.vstack([np.ones(rows, int), bootstrap_draws(rows, range(1), 0)])
    assert_matches_brute_force(
        rng.normal(size=(rows, 2)).round(2),
        rng.normal(size=(rows, 2)),
        sample_weights,
        2,
        3,
    )


def test_outlier_target_does_not_reduce_precision_of_other_nodes():
    rng = np.random.default_rng(1)
    targets = rng.normal(size=(60, 2)) / 1000
    targets[17] = 1e6
    assert_matches_brute_force(
        rng.normal(size=(60, 4)), targets, bootstrap_draws(60, range(5), 1), None, 1
    )


def test_constant_features_produce_single_leaf():
    nodes = grow(
        np.ones((3, 10), np.float32), np.arange(10) + 0j, np.ones((1, 10), int), 12, 3
    )
    assert (nodes.feature.tolist(), nodes.value.tolist()) == ([LEAF], [4.5])


def test_tree_is_independent_of_other_trees_in_block():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(5, 300)).astype(np.float32)
    targets = rng.normal(size=300) + 0j
    full_block = grow(features, targets, bootstrap_draws(300, range(60), 42), None, 1)
    single_tree = grow(
        features, targets, bootstrap_draws(300, range(57, 58), 42), None, 1
    )
    assert index_nodes_by_number(full_block, 57) == {
        node_no: pytest.approx(node)
        for node_no, node in index_nodes_by_number(single_tree, 0).items()
    }


def test_bootstrap_sample_size_equals_row_count():
    sample_weights = bootstrap_draws(1000, range(20), 42)
    assert set(sample_weights.sum(axis=1)) == {1000}
    assert (sample_weights > 0).mean() == pytest.approx(1 - 1 / np.e, abs=0.01)


def test_fully_grown_trees_reproduce_training_targets():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(3, 80)).astype(np.float32)
    targets = rng.normal(size=80) + 1j * rng.normal(size=80)
    nodes = grow(features, targets, np.ones((70, 80), int), None, 1)
    sums = sum_leaf_values(
        features,
        np.arange(70),
        nodes.feature,
        nodes.threshold,
        nodes.left,
        nodes.right,
        nodes.value,
    )
    assert sums / 70 == pytest.approx(targets)


def test_few_candidate_splits_per_node_are_scored_in_full_precision(monkeypatch):
    rng = np.random.default_rng(4)
    original_close_cuts = tree_arrays._close_cuts
    candidate_counts = []

    def close_cuts_spy(*args):
        candidates = original_close_cuts(*args)
        candidate_counts.append(candidates[0].size)
        return candidates

    monkeypatch.setattr(tree_arrays, "_close_cuts", close_cuts_spy)
    features = rng.normal(size=(16, 1000)).astype(np.float32)
    targets = rng.normal(size=(1000, 2)) @ [1, 1j]
    nodes = grow(features, targets, bootstrap_draws(1000, range(10), 42), 12, 3)
    assert sum(candidate_counts) < 3 * (nodes.feature != LEAF).sum()


@pytest.mark.parametrize("seed", range(10))
def test_splits_with_tied_approximate_scores_are_ranked_exactly(seed):
    rng = np.random.default_rng(seed)
    targets = rng.integers(2, size=(30, 2)) + rng.normal(size=(30, 2)) * 3e-8
    assert_matches_brute_force(
        rng.normal(size=(30, 8)), targets, bootstrap_draws(30, range(4), seed), None, 1
    )
