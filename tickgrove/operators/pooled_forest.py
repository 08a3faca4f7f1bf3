"""Train one forest per horizon across all tickers, for listings with too little history for their own model.

The pooled data is unbounded, so splits are found from histograms aggregated across the cluster (Panda et al.,
"PLANET", 2009). The rows are binned once, and each pass grows one level of all trees for both horizons. Binning, random
sampling and tie-breaking match MLlib's ``RandomForestRegressor``, so the same seed produces the same forest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tickgrove.operators.forest import ForestSettings
from tickgrove.operators.histograms import (
    compute_bin_edges,
    build_binned_blocks,
    compute_node_histograms,
)
from tickgrove.operators.tree_arrays import LEAF
from tickgrove.schemas import FEATURES, HORIZONS

POOLED_FOREST = ForestSettings(trees=20, max_depth=6, min_leaf=20)

# Maximum nodes per pass; their histograms take 16 MB. Larger levels need multiple passes.
PASS_NODES = 2_048

# Averages the values of the leaves that a row reaches. The roots come first, and a leaf's children point to itself.
_PREDICTION = """
    transform(array(array({features})), pooled_row ->
        aggregate(sequence(0, {trees} - 1), 0D, (total, root) -> total + {value}[
            aggregate(array_repeat(0, {depth}), root, (node, step) ->
                IF(pooled_row[{feature}[node]] <= {edge}[node], {left}[node], {right}[node]))]))[0] / {trees}"""

_NODE_LISTS = {
    "feature": "int",
    "edge": "double",
    "left": "int",
    "right": "int",
    "value": "double",
}


@dataclass
class _Node:
    """A tree node with children at ``child`` and ``child + 1``.

    ``sums`` holds the count, sum and sum of squares of its targets.
    """

    horizon: int
    tree: int
    depth: int = 0
    sums: np.ndarray | None = None
    feature: int = LEAF
    last_left_bin: int = 0
    child: int = LEAF


class _ForestSampler:
    """Random sampling for one forest, using the same generators and call order as MLlib."""

    def __init__(self, spark: SparkSession, seed: int) -> None:
        self._random = spark._jvm.org.apache.spark.util.random
        self._choose = self._random.SamplingUtils.reservoirSampleAndCount
        self._as_map = spark._jvm.PythonUtils.toScalaMap
        self._features = spark._jvm.PythonUtils.toSeq(list(range(len(FEATURES))))
        self._tag = getattr(
            getattr(spark._jvm.scala.reflect, "ClassTag$"), "MODULE$"
        ).Int()
        self._as_text = spark._jvm.java.util.Arrays.toString
        self._seeds = spark._jvm.java.util.Random(seed)
        self.sample_seed = self._random.XORShiftRandom(seed).nextInt()

    def features(self) -> list[int]:
        """Sample half of the features as split candidates for the next node."""
        subset_size = -(-len(FEATURES) // 2)
        subset = self._choose(
            self._features.iterator(), subset_size, self._seeds.nextLong(), self._tag
        )._1()
        return json.loads(self._as_text(subset))

    def order(self, trees: list[int]) -> list[int]:
        """Return the trees in the order that MLlib splits their nodes (Scala map iteration order)."""
        return json.loads(
            self._as_map(dict.fromkeys(trees, 0)).keysIterator().mkString("[", ",", "]")
        )


def fit_pooled_forest(
    train_df: DataFrame, settings: ForestSettings = POOLED_FOREST
) -> PipelineModel:
    """Fit a model that adds ``return_1d`` and ``return_5d`` to complete feature rows. ``train_df`` must not be empty.

    Every tree is trained on all rows; trees differ only in the random half of the features considered at each split
    (Ho, 1998). Bootstrapping rows independently could leave a tree with no rows, causing predictions outside the
    target range.
    """
    samplers = [_ForestSampler(train_df.sparkSession, settings.seed) for _ in HORIZONS]
    bin_edges = compute_bin_edges(train_df, samplers[0].sample_seed)
    nodes = _grow_forests(
        build_binned_blocks(train_df, bin_edges),
        max(map(len, bin_edges)) + 1,
        samplers,
        settings,
    )
    prediction_exprs = [
        f"{_build_prediction_sql(nodes, i, bin_edges, settings.trees)} AS return_{h}"
        for i, h in enumerate(HORIZONS)
    ]
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="input")
    return PipelineModel(
        [
            assembler,
            SQLTransformer(
                statement=f"SELECT *, {', '.join(prediction_exprs)} FROM __THIS__"
            ),
        ]
    )


def _grow_forests(
    blocks: DataFrame,
    bins: int,
    samplers: list[_ForestSampler],
    settings: ForestSettings,
) -> list[_Node]:
    """Grow all forests level by level and return their nodes, roots first."""
    nodes = [
        _Node(horizon, tree)
        for horizon in range(len(HORIZONS))
        for tree in range(settings.trees)
    ]
    target_indices, frontier = [root.horizon for root in nodes], list(range(len(nodes)))
    while frontier:
        feature_subsets = [
            (node_id, samplers[nodes[node_id].horizon].features())
            for node_id in reversed(frontier)
        ]
        node_splits, child_sums = [
            (node.feature, node.last_left_bin, node.child) for node in nodes
        ], {}
        for start in range(0, len(feature_subsets), PASS_NODES):
            batch = dict(feature_subsets[start : start + PASS_NODES])
            for (node_id, features), sums in zip(
                batch.items(),
                compute_node_histograms(
                    blocks, bins, target_indices, node_splits, batch
                ),
            ):
                child_sums[node_id] = _split_node(
                    nodes[node_id], features, sums, settings
                )

        active_trees = [
            [
                nodes[node_id].tree
                for node_id in child_sums
                if nodes[node_id].horizon == i
            ]
            for i in range(len(samplers))
        ]
        tree_orders, frontier = [
            sampler.order(trees) for sampler, trees in zip(samplers, active_trees)
        ], []
        for node_id in sorted(
            child_sums,
            key=lambda node_id: tree_orders[nodes[node_id].horizon].index(
                nodes[node_id].tree
            ),
        ):
            parent = nodes[node_id]
            parent.child = len(nodes) if child_sums[node_id] else LEAF
            for sums in child_sums[node_id]:
                if (
                    parent.depth + 1 != settings.max_depth
                    and abs(_variance(sums)) >= np.finfo(float).eps
                ):
                    frontier.append(len(nodes))
                nodes.append(_Node(parent.horizon, parent.tree, parent.depth + 1, sums))
    return nodes


def _split_node(
    node: _Node, features: list[int], histogram: np.ndarray, settings: ForestSettings
) -> list[np.ndarray]:
    """Apply the split with the largest variance reduction to ``node`` and return the sums of its children.

    Ties go to the first candidate. Returns an empty list if the node remains a leaf.
    """
    left = np.moveaxis(histogram.cumsum(axis=1), -1, 0)
    right = left[..., -1:] - left
    if node.sums is None:
        first_splittable = (right[0] > 0).any(axis=1).argmax()
        node.sums = left[:, first_splittable, 0] + right[:, first_splittable, 0]
    row_count = node.sums[0]
    gains = (
        _variance(node.sums)
        - left[0] / row_count * _variance(left)
        - right[0] / row_count * _variance(right)
    )
    gains[np.minimum(left[0], right[0]) < settings.min_leaf] = 0
    best_feature, best_bin = divmod(int(gains.argmax()), gains.shape[1])
    if node.depth == settings.max_depth or not gains[best_feature, best_bin] > 0:
        return []
    node.feature, node.last_left_bin = features[best_feature], best_bin
    return [side[:, best_feature, best_bin].copy() for side in (left, right)]


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _build_prediction_sql(
    nodes: list[_Node], horizon: int, bin_edges: list[np.ndarray], trees: int
) -> str:
    """Compile one horizon's forest into a SQL expression over the feature columns."""
    horizon_nodes = {
        node_id: node for node_id, node in enumerate(nodes) if node.horizon == horizon
    }
    index_by_node_id = {node_id: index for index, node_id in enumerate(horizon_nodes)}
    records = []
    for index, node in enumerate(horizon_nodes.values()):
        if node.feature == LEAF:
            records.append((0, 0.0, index, index, node.sums[1] / node.sums[0]))
        else:
            left = index_by_node_id[node.child]
            records.append(
                (
                    node.feature,
                    bin_edges[node.feature][node.last_left_bin],
                    left,
                    left + 1,
                    0.0,
                )
            )
    # Encode each array as JSON so that it is a single literal rather than one literal per node.
    array_exprs = {
        name: f"from_json('{json.dumps(values)}', 'array<{element_type}>')"
        for (name, element_type), values in zip(_NODE_LISTS.items(), zip(*records))
    }
    features = ", ".join(f"double({name})" for name in FEATURES)
    depth = max(node.depth for node in horizon_nodes.values())
    return _PREDICTION.format(
        features=features, trees=trees, depth=depth, **array_exprs
    )
