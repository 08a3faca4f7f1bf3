"""Fit many small two-target random forests in parallel (Breiman, "Random Forests", 2001).

The unit of work is one series, with at most one row per day of the training period. A task fits one tree at a time
and returns at most `TREES_PER_TASK`, so its memory doesn't grow with the number of tickers, deliveries or trees.
Training is deterministic: rows are sorted by date and every tree has its own seed, so a forest is independent of
partitioning and of other tickers, and a retried task produces the same trees. Forests are fitted in
`java/Tree.java` and stay in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickgrove import java
from tickgrove.functions.arithmetic import reproducible_sum
from tickgrove.operators import tree_arrays
from tickgrove.operators.features import feature_vector, whole
from tickgrove.schemas import (
    DOUBLE,
    FEATURES,
    HORIZONS,
    INT,
    LONG,
    STRING,
    TARGETS,
    TREE_ARRAYS,
    struct,
)
from tickgrove.session import materialize_bucketed, get_partition_count

# A series is replicated in the shuffle once per batch of this many trees.
TREES_PER_TASK = 200


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``min_leaf`` counts distinct rows; ``max_depth=None`` means unlimited depth."""

    trees: int = 200
    max_depth: int | None = 12
    min_leaf: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.min_leaf < 1
            or self.seed < 0
            or (self.max_depth or 0) < 0
        ):
            raise ValueError(f"Impossible forest: {self}")

    def column(self) -> Column:
        """Return these settings as the ``forest`` struct column that `fit_and_sum_predictions` reads."""
        return forest_settings_column(
            *map(F.lit, (0, self.trees, self.max_depth, self.min_leaf, self.seed))
        )


NIGHTLY_FOREST_SETTINGS = ForestSettings()


def forest_settings_column(
    first_tree: Column, trees: Column, max_depth: Column, min_leaf: Column, seed: Column
) -> Column:
    """Build a per-series settings struct for fitting the trees with ids from ``first_tree`` up to ``trees``."""
    fields = "first_tree int, trees int, max_depth int, min_leaf int, seed bigint"
    return F.struct(first_tree, trees, max_depth, min_leaf, seed).cast(
        f"struct<{fields}>"
    )


def fit_forests(
    train_df: DataFrame, settings: ForestSettings = NIGHTLY_FOREST_SETTINGS
) -> DataFrame:
    """Fit a forest per ticker and return one row per tree: ``ticker, tree_id, train_rows`` and its six arrays."""
    return _fit_trees_with_gains(train_df, settings).drop("gains")


def materialize_trial_rows(split_df: DataFrame) -> DataFrame:
    """Materialize training and holdout rows bucketed by ticker, so `fit_and_sum_predictions` never shuffles them."""
    feature_exprs = (f"float({name}) AS {name}" for name in FEATURES)
    labelled = split_df.filter("split IN ('train', 'test')")
    projected = labelled.selectExpr(
        "ticker", "bar_date", "split", "age", "train_rows", *feature_exprs, *TARGETS
    )
    return materialize_bucketed(projected, "ticker", _get_fit_task_count(split_df))


def fit_and_sum_predictions(split_df: DataFrame, trials: DataFrame) -> DataFrame:
    """For each trial, fit on its ticker's ``train`` split and sum the trees' predictions for the remaining rows.

    ``trials`` has a ``ticker``, a ``forest`` settings struct and any label columns. An optional ``rewind`` drops that
    many of the latest rows and shifts the train/test split back by the same number. A ticker's trials share one copy
    of its rows, and the trees stay local to the task. Returns the ticker, the labels, ``bar_date``, the targets,
    ``trees`` and ``sum_1d, sum_5d``.
    """
    passthrough = F.struct("bar_date", *TARGETS).alias("carried")
    series = split_df.select(
        *_series_columns(),
        F.expr("split = 'train' AS is_train"),
        passthrough,
        "ticker",
        "bar_date",
    )
    rewind = F.col("rewind").cast(INT) if "rewind" in trials.columns else F.lit(0)
    labels = F.struct(*trials.drop("forest", "rewind").columns).alias("labels")
    trial_params = trials.select("forest", rewind.alias("rewind"), labels, "ticker")
    sums_schema = struct(trees=LONG, sum_1d=DOUBLE, sum_5d=DOUBLE)
    schema = StructType(
        [trial_params.schema["labels"], series.schema["carried"], *sums_schema]
    )
    sums = java.cogroup(
        "SumTrials", series, trial_params, ["ticker"], "bar_date", schema
    )
    return sums.select("labels.*", "carried.*", *sums_schema.names)


def merge_prediction_sums(sums: DataFrame) -> DataFrame:
    """Merge partial sums from `fit_and_sum_predictions` that cover different trees of the same forest."""
    aggs = {
        "trees": F.sum("trees"),
        **{f"sum_{h}": reproducible_sum(F.col(f"sum_{h}")) for h in HORIZONS},
    }
    keys = [name for name in sums.columns if name not in aggs]
    return sums.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))


def with_mean_returns(sums: DataFrame) -> DataFrame:
    """Add the forest's predictions ``return_1d`` and ``return_5d`` to the output of `fit_and_sum_predictions`."""
    return sums.withColumns(
        {f"return_{horizon}": F.expr(f"sum_{horizon} / trees") for horizon in HORIZONS}
    )


def compute_feature_importance(
    train_df: DataFrame, settings: ForestSettings = NIGHTLY_FOREST_SETTINGS
) -> DataFrame:
    """Fit a new forest per ticker and return each feature's share of the total squared error reduction."""
    feature_gains = F.explode(F.map_from_arrays(F.lit(list(FEATURES)), "gains")).alias(
        "feature", "gain"
    )
    tree_gains = _fit_trees_with_gains(train_df, settings).select(
        "ticker", "train_rows", feature_gains
    )
    gains = tree_gains.groupBy("ticker", "feature", "train_rows").agg(
        reproducible_sum(F.col("gain")).alias("gain")
    )
    total_gain = F.sum("gain").over(
        whole(Window.partitionBy("ticker").orderBy("feature"))
    )
    return gains.withColumn(
        "importance", F.coalesce(F.try_divide("gain", total_gain), F.lit(0.0))
    ).drop("gain")


def fit_single_trees(
    train_df: DataFrame, settings: ForestSettings = NIGHTLY_FOREST_SETTINGS
) -> DataFrame:
    """Fit one tree per ticker without bootstrapping and return a row per node. Node n has children 2n and 2n + 1."""
    max_depth = settings.max_depth
    min_leaf = settings.min_leaf
    if max_depth is None or max_depth > 30:
        raise ValueError("Node numbers need a depth of at most 30.")

    def fit_ticker_tree(series: pa.Table) -> pa.Table:
        series = series.sort_by("bar_date")
        sample_weights = np.ones((1, len(series)), int)
        nodes = tree_arrays.grow(
            to_input_matrix(series),
            _to_complex_targets(series),
            sample_weights,
            max_depth,
            min_leaf,
        )
        node_no = np.ones(nodes.depth.size, np.int32)
        is_leaf = nodes.feature == tree_arrays.LEAF
        for depth in range(nodes.depth.max()):
            parents = (nodes.depth == depth) & ~is_leaf
            node_no[nodes.left[parents]], node_no[nodes.right[parents]] = (
                2 * node_no[parents],
                2 * node_no[parents] + 1,
            )
        return pa.table(
            {
                "ticker": pa.repeat(series["ticker"][0], node_no.size),
                "node_no": node_no,
                "depth": nodes.depth.astype(np.int32),
                "node_rows": nodes.rows,
                "feature": pa.array(list(FEATURES)).take(
                    pa.array(nodes.feature, mask=is_leaf)
                ),
                "threshold": pa.array(nodes.threshold, mask=is_leaf),
                "value_1d": nodes.value.real,
                "value_5d": nodes.value.imag,
            }
        )

    value_fields = {f"value_{horizon}": DOUBLE for horizon in HORIZONS}
    schema = struct(
        ticker=STRING,
        node_no=INT,
        depth=INT,
        node_rows=LONG,
        feature=STRING,
        threshold=DOUBLE,
        **value_fields,
    )
    inputs = train_df.select(
        "ticker", "bar_date", feature_vector().alias("input"), *TARGETS
    )
    # Report a mean as zero if it differs from zero only by floating-point error.
    cleaned_values = {
        name: F.expr(f"IF(abs({name}) <= 1e-12, 0D, {name})") for name in value_fields
    }
    return (
        inputs.groupBy("ticker")
        .applyInArrow(fit_ticker_tree, schema)
        .withColumns(cleaned_values)
    )


def to_input_matrix(table: pa.Table) -> np.ndarray:
    """Convert the `feature_vector` column ``input`` to an array of shape (features, rows)."""
    return (
        table["input"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .T
    )


def _get_fit_task_count(df: DataFrame) -> int:
    """Return a task count high enough to limit the impact of stragglers."""
    return get_partition_count(df.sparkSession, per_core=4)


def _series_columns() -> list[Column]:
    """Return the leading columns that `java/Series.java` expects in each row."""
    features = F.expr(
        f"struct({', '.join(f'float({name}) AS {name}' for name in FEATURES)}) AS input"
    )
    return [*(F.col(name).cast(DOUBLE) for name in TARGETS), features]


def _fit_trees_with_gains(train_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return the output of `fit_forests` plus ``gains``, each tree's squared error reduction per feature."""
    keys = ["ticker", "first_tree"]
    first_tree = F.col("first_tree")
    batch_starts = F.expr(
        f"explode(sequence(0, {settings.trees - 1}, {TREES_PER_TASK})) AS first_tree"
    )
    batches = train_df.select(
        *_series_columns(), "ticker", "bar_date", batch_starts
    ).repartition(_get_fit_task_count(train_df), *keys)
    tree_params = map(F.lit, (settings.max_depth, settings.min_leaf, settings.seed))
    forest = forest_settings_column(
        first_tree,
        F.least(first_tree + TREES_PER_TASK, F.lit(settings.trees)),
        *tree_params,
    )
    series = batches.select(
        *TARGETS, "input", forest.alias("forest"), *keys, "bar_date"
    )
    # Arrays declared with containsNull=False are copied in bulk instead of element by element.
    array_fields = {
        name: ArrayType(data_type.elementType, False)
        for name, data_type in TREE_ARRAYS.items()
    }
    schema = struct(
        ticker=STRING,
        tree_id=LONG,
        train_rows=LONG,
        **array_fields,
        gains=ArrayType(DOUBLE, False),
    )
    return java.map_groups("GrowTrees", series, keys, "bar_date", schema)


def _to_complex_targets(table: pa.Table) -> np.ndarray:
    return table["target_1d"].to_numpy() + 1j * table["target_5d"].to_numpy()
