"""Score feature rows with stored trees.

There are two traversal strategies. For a single row per model, `score_latest` joins the row to the trees and traverses
them with column expressions. With many rows per model, that join would duplicate every tree for every row, so
`score_series` cogroups each model with its rows in one task instead. A holdout set is far smaller than its forest, so
it is broadcast.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickgrove import java
from tickgrove.functions.arithmetic import (
    reproducible_mean,
    reproducible_sum,
    return_to_price,
)
from tickgrove.operators import tree_arrays
from tickgrove.operators.features import feature_vector, whole
from tickgrove.operators.forest import (
    merge_prediction_sums,
    to_input_matrix,
    with_mean_returns,
)
from tickgrove.operators.keyed import (
    has_hot_key,
    salt,
    prepare_for_skew_join,
    with_group_row_number,
)
from tickgrove.schemas import DOUBLE, FEATURES, HORIZONS, INT, LONG, TREE_ARRAYS, struct
from tickgrove.session import materialize

# Maximum number of trees per task.
TREES_PER_SHARD = 1_000

# The model inputs for this many rows take 57 MB.
MAX_BROADCAST_ROWS = 750_000

# The nodes that ``input`` visits, from its leaf back to the root. A tree of n nodes is at most n / 2 levels deep.
_DECISION_PATH_SQL = """
    aggregate(sequence(0, size(feature) div 2), array(0), (path, step) ->
        CASE WHEN feature[path[0]] < 0 THEN path
             WHEN double(input[feature[path[0]]]) <= threshold[path[0]] THEN array(left_child[path[0]]) || path
             ELSE array(right_child[path[0]]) || path END)"""


def score_series(
    df: DataFrame,
    trees: DataFrame,
    shard_trees: int = TREES_PER_SHARD,
    forest_size: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Score rows that have a model, replacing their features with ``model_run_seq``, ``return_1d`` and ``return_5d``.

    If ``df`` has a ``model_run_seq`` column, it selects the model; otherwise ``trees`` must hold one model per ticker.
    A task holds at most one row per calendar day and one forest, or one shard of a forest with more than
    ``shard_trees`` trees. Trees are counted to decide on sharding unless ``forest_size`` is given. If ``row_count`` is
    given and is at most `MAX_BROADCAST_ROWS`, the rows are broadcast and the trees are never shuffled.
    """
    inputs, models = _to_model_inputs(df), _select_model_columns(trees, "tree_id")
    keys = [key for key in ("ticker", "model_run_seq") if key in df.columns]
    passthrough = {
        field.name: field.dataType
        for field in inputs.drop("input", "model_run_seq").schema
    }
    if row_count is not None and row_count <= MAX_BROADCAST_ROWS:
        return _score_with_broadcast_inputs(inputs, models, keys).select(
            *passthrough, "model_run_seq", "return_1d", "return_5d"
        )

    def score_group(series: pa.Table, model: pa.Table) -> pa.Table:
        series, model = (series if len(model) else series[:0]), model.sort_by("tree_id")
        arrays = {name: model[name].combine_chunks() for name in TREE_ARRAYS}
        feature, threshold, left, right, value_1d, value_5d = (
            array.flatten().to_numpy() for array in arrays.values()
        )
        tree_sizes = arrays["feature"].value_lengths().to_numpy()
        roots = tree_sizes.cumsum() - tree_sizes
        root_offsets = np.repeat(roots, tree_sizes)
        nodes = (
            feature,
            threshold,
            root_offsets + left,
            root_offsets + right,
            value_1d + 1j * value_5d,
        )
        sums = tree_arrays.sum_leaf_values(to_input_matrix(series), roots, *nodes)
        return pa.table(
            {
                **{name: series[name] for name in passthrough},
                "model_run_seq": model["model_run_seq"].take(
                    np.zeros(len(series), int)
                ),
                "trees": np.full(len(series), len(model)),
                "sum_1d": sums.real,
                "sum_5d": sums.imag,
            }
        )

    needs_sharding = (
        forest_size > shard_trees
        if forest_size
        else has_hot_key(models, keys, shard_trees)
    )
    if needs_sharding:
        models, inputs = salt(
            models, inputs, models.select(*keys, "tree_id"), keys, shard_trees
        )
        keys.append("shard")
    total_fields = dict(trees=LONG, sum_1d=DOUBLE, sum_5d=DOUBLE)
    cogrouped = inputs.groupBy(*keys).cogroup(models.groupBy(*keys))
    summed = cogrouped.applyInArrow(
        score_group, struct(**passthrough, model_run_seq=LONG, **total_fields)
    )
    return with_mean_returns(
        merge_prediction_sums(summed) if needs_sharding else summed
    ).drop(*total_fields)


def score_in_file_batches(
    df: DataFrame, trees: DataFrame, max_batch_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute the same result as `score_series` for any number of stored rows, with ``trees`` read directly from files.

    Tree files are processed in batches, and each batch broadcasts only the rows for its own tickers, at most
    ``max_batch_rows``. Every tree is therefore read once and never shuffled, unless a single file needs more rows than
    that, in which case this falls back to `score_series`. Expects one model per ticker.
    """
    file = F.col("_metadata.file_path")
    ticker_files = materialize(trees.select("ticker", file.alias("file")).distinct())
    counts = (
        ticker_files.join(df.groupBy("ticker").count(), "ticker")
        .groupBy("file")
        .agg(F.sum("count").alias("load"))
    )
    counts = sorted(counts.collect())
    if not counts or max(row_count for _, row_count in counts) > max_batch_rows:
        return score_series(df, trees)

    batches, remaining_capacity = [], 0
    for path, row_count in counts:
        if row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = max_batch_rows
        batches[-1].append(path)
        remaining_capacity -= row_count

    inputs = _to_model_inputs(df)
    keys = ["ticker"]
    sums = []
    series = materialize(_collect_inputs_by_model(inputs, keys))
    aggs = [F.count("*").alias("trees")]
    aggs += [
        reproducible_sum(F.expr(f"value_{h}[leaf]")).alias(f"sum_{h}") for h in HORIZONS
    ]
    for paths in batches:
        batch_series = series.join(
            ticker_files.filter(F.col("file").isin(paths)), keys, "left_semi"
        )
        sums.append(
            materialize(
                _group_leaves_by_row(
                    batch_series,
                    _select_model_columns(trees.filter(file.isin(paths))),
                    keys,
                ).agg(*aggs)
            )
        )
    scored = _join_returns_to_rows(
        series,
        with_mean_returns(merge_prediction_sums(reduce(DataFrame.union, sums))),
        keys,
    )
    return scored.select(
        *inputs.drop("input").columns, "model_run_seq", "return_1d", "return_5d"
    )


def score_latest(
    latest: DataFrame, trees: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Compute the same result as `score_series` for one row per ticker or request, entirely in the JVM."""
    if row_count is not None and row_count <= MAX_BROADCAST_ROWS:
        return score_series(latest, trees, row_count=row_count)
    tree_predictions = predict_per_tree(latest, trees)
    return_cols = [f"return_{horizon}" for horizon in HORIZONS]
    grouped = tree_predictions.groupBy(
        *(name for name in tree_predictions.columns if name not in return_cols)
    )
    return grouped.agg(
        *(reproducible_mean(F.col(name)).alias(name) for name in return_cols)
    )


def join_models(latest: DataFrame, trees: DataFrame, *extra_cols: str) -> DataFrame:
    """Join each row to every tree of its ticker's model and add the row's decision ``path`` through that tree.

    Adaptive query execution splits the trees of a very large model across several tasks.
    """
    shard_key = ["shard"] if "shard" in trees.columns else []
    inputs = prepare_for_skew_join(_to_model_inputs(latest))
    return inputs.join(
        _select_model_columns(trees, *shard_key, *extra_cols), ["ticker", *shard_key]
    ).withColumn("path", F.expr(_DECISION_PATH_SQL))


def predict_per_tree(
    latest: DataFrame, trees: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per input row and tree, with the leaf values as ``return_1d`` and ``return_5d``."""
    returns = {
        f"return_{horizon}": F.expr(f"value_{horizon}[path[0]]") for horizon in HORIZONS
    }
    return (
        join_models(latest, trees, *extra_cols)
        .withColumns(returns)
        .drop("input", "path", *TREE_ARRAYS)
    )


def with_predicted_prices(scored: DataFrame) -> DataFrame:
    """Add ``pred_1d`` and ``pred_5d``, the prices implied by the predicted returns."""
    close = F.col("close_price")
    return scored.withColumns(
        {f"pred_{h}": return_to_price(close, F.col(f"return_{h}")) for h in HORIZONS}
    )


def compute_forecast_spread(
    latest: DataFrame, trees: DataFrame, shard_trees: int = TREES_PER_SHARD
) -> DataFrame:
    """Summarize per-tree predicted prices by ticker and horizon: mean, p10, p50, p90 and share above the close.

    If any forest has more than ``shard_trees`` trees, prices are ranked in range partitions, not one task per forest.
    """
    keys = ["ticker", "horizon"]
    stack_args = ", ".join(f"'{horizon}', pred_{horizon}" for horizon in HORIZONS)
    prices = with_predicted_prices(
        predict_per_tree(latest, trees, "tree_id")
    ).selectExpr(
        "ticker",
        "tree_id",
        "close_price",
        f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, price)",
    )
    if has_hot_key(trees, ["ticker"], shard_trees):
        ranked = with_group_row_number(prices, keys, ["price", "tree_id"], "trees")
    else:
        window = Window.partitionBy(*keys).orderBy("price")
        ranked = prices.withColumns(
            {
                "place": F.row_number().over(window),
                "trees": F.count("*").over(whole(window)),
            }
        )
    deciles = {"low_price": 1, "median_price": 5, "high_price": 9}
    return ranked.groupBy(*keys, "trees").agg(
        F.avg("price").alias("mean_price"),
        *(
            F.expr(f"min(price) FILTER (WHERE 10 * place >= {n} * trees) AS {name}")
            for name, n in deciles.items()
        ),
        F.expr("count_if(price > close_price) / count(*) AS up_share"),
    )


def compute_feature_contributions(latest: DataFrame, trees: DataFrame) -> DataFrame:
    """Decompose each ticker's predicted returns into ``base`` and one contribution per feature.

    At each step of a decision path, the change in node value is attributed to the parent's split feature.
    """
    names = [*FEATURES, "base"]
    # Paths are never empty, but a non-outer explode would make Spark check that by traversing every tree again.
    contributions = (
        join_models(latest, trees)
        .selectExpr(
            "ticker",
            "path",
            "feature",
            "value_1d",
            "value_5d",
            "posexplode_outer(path) AS (step, node)",
        )
        .withColumn("parent", F.expr("get(path, step + 1)"))
        .selectExpr(
            "ticker",
            f"coalesce(feature[parent], {names.index('base')}) AS slot",
            *(
                f"value_{h}[node] - coalesce(value_{h}[parent], 0) AS credit_{h}"
                for h in HORIZONS
            ),
        )
        .groupBy("ticker", "slot")
        .agg(
            F.count("*").alias("steps"),
            *(
                reproducible_sum(F.col(f"credit_{h}")).alias(f"sum_{h}")
                for h in HORIZONS
            ),
        )
    )
    totals_by_slot = F.map_from_entries(
        F.collect_list(F.struct("slot", F.struct("steps", "sum_1d", "sum_5d")))
    )
    tree_count_sql = f"by_slot[{names.index('base')}].steps"
    return (
        contributions.groupBy("ticker")
        .agg(totals_by_slot.alias("by_slot"))
        .select("*", F.posexplode(F.lit(names)).alias("slot", "feature"))
        .selectExpr(
            "ticker",
            "feature",
            *(
                f"coalesce(by_slot[slot].sum_{h}, 0D) / {tree_count_sql} AS contribution_{h}"
                for h in HORIZONS
            ),
        )
    )


def _score_with_broadcast_inputs(
    inputs: DataFrame, models: DataFrame, keys: list[str]
) -> DataFrame:
    series = _collect_inputs_by_model(inputs, keys)
    mean_returns = (
        reproducible_mean(F.expr(f"value_{h}[leaf]")).alias(f"return_{h}")
        for h in HORIZONS
    )
    return _join_returns_to_rows(
        series, _group_leaves_by_row(series, models, keys).agg(*mean_returns), keys
    )


def _collect_inputs_by_model(inputs: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each model's inputs into one sorted array, where a row is identified by its index (``place``)."""
    return inputs.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*inputs.columns))).alias("rows")
    )


def _group_leaves_by_row(
    series: DataFrame, models: DataFrame, keys: list[str]
) -> GroupedData:
    """Broadcast-join the input arrays to their trees, find each row's ``leaf``, and group by model and ``place``."""
    tree = F.struct("feature", "threshold", "left_child", "right_child")
    leaves = java.call_java_udf(
        models.sparkSession,
        "Leaves",
        ArrayType(INT),
        tree,
        F.col("inputs"),
        F.lit(len(FEATURES)),
    )
    return (
        models.join(
            F.broadcast(series.select(*keys, F.flatten("rows.input").alias("inputs"))),
            keys,
        )
        .select("*", F.posexplode(leaves).alias("place", "leaf"))
        .groupBy("ticker", "model_run_seq", "place")
    )


def _join_returns_to_rows(
    series: DataFrame, returns: DataFrame, keys: list[str]
) -> DataFrame:
    indexed_rows = series.select(F.posexplode("rows").alias("place", "row")).select(
        "place", "row.*"
    )
    return indexed_rows.join(returns, [*keys, "place"])


def _to_model_inputs(df: DataFrame) -> DataFrame:
    """Assemble the features into the ``input`` array and drop all feature columns except ``close_price``."""
    non_feature_cols = [name for name in df.columns if name not in FEATURES]
    return df.select(*non_feature_cols, "close_price", feature_vector().alias("input"))


def _select_model_columns(trees: DataFrame, *extra_cols: str) -> DataFrame:
    return trees.selectExpr(
        "ticker", "run_seq AS model_run_seq", *extra_cols, *TREE_ARRAYS
    )
