"""Feature profiling: missing values, distributions, drift and explanatory power."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.arithmetic import QUANTILE_ACCURACY
from tickgrove.operators.features import (
    MAX_WINDOW_ROWS,
    date_ordered_window,
    is_complete,
    feature_vector,
)
from tickgrove.operators.forest import NIGHTLY_FOREST_SETTINGS, to_input_matrix
from tickgrove.operators.tree_arrays import MIN_GAIN, TIE_TOLERANCE
from tickgrove.schemas import DOUBLE, FEATURES, LONG, STRING, TARGETS, struct

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def count_missing_features(features: DataFrame) -> DataFrame:
    """Count nulls after warm-up per ticker and feature, and the rows in which it is the only null feature."""
    null_names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in FEATURES
    )
    return (
        features.withColumn("bar_no", F.row_number().over(date_ordered_window()))
        .filter((F.col("bar_no") >= MAX_WINDOW_ROWS) & ~is_complete())
        .selectExpr(
            "ticker", "bar_date", f"array_compact(array({null_names_sql})) AS lacking"
        )
        .selectExpr(
            "ticker",
            "bar_date",
            "size(lacking) = 1 AS sole_cause",
            "explode(lacking) AS feature",
        )
        .groupBy("ticker", "feature")
        .agg(
            F.count("*").alias("null_rows"),
            F.count_if("sole_cause").alias("sole_cause_rows"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
        )
    )


def estimate_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of each feature over all tickers, using sketches merged across partitions."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        features.unpivot([], list(FEATURES), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("at"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "at")).alias(
                "percent", "estimate"
            ),
        )
        .select("feature", "percent", "value_count", "estimate")
    )


def compute_feature_drift(training_set: DataFrame) -> DataFrame:
    """Measure drift between the training and holdout distributions per ticker and feature.

    ``cdf_gap`` is the two-sample Kolmogorov-Smirnov distance. The maximum occurs at or just below a holdout value, so
    only the 20 holdout values need ranking among the ticker's values, of which there is at most one per day.
    """
    train_value_aggs = [
        F.expr(f"collect_list(float({name})) FILTER (WHERE is_train)")
        for name in FEATURES
    ]
    per_feature = (
        training_set.withColumn("is_train", F.col("split") == "train")
        .groupBy("ticker")
        .agg(
            F.array(*train_value_aggs).alias("columns"),
            F.collect_list(F.when(~F.col("is_train"), feature_vector())).alias(
                "holdout"
            ),
        )
        .selectExpr("ticker", "holdout", "posexplode(columns) AS (slot, trains)")
        .withColumn("feature", _feature_name("slot"))
        .withColumn("tests", F.expr("transform(holdout, input -> input[slot])"))
        .selectExpr(
            "ticker",
            "feature",
            "double(array_min(trains)) AS train_min",
            "double(array_max(trains)) AS train_max",
            "sort_array(tests) AS tests",
            "sort_array(trains || tests) AS pooled",
        )
    )

    def cdf_gap_before_value(test_sql: str, pooled_sql: str) -> Column:
        test_rank, pooled_rank = (
            f"(array_position({array_sql}, value) - 1)"
            for array_sql in (test_sql, pooled_sql)
        )
        train_cdf = f"({pooled_rank} - {test_rank}) / (size(pooled) - size(tests))"
        return F.expr(f"abs({train_cdf} - {test_rank} / size(tests))")

    gaps = cdf_gap_before_value("tests", "pooled"), cdf_gap_before_value(
        "reverse(tests)", "reverse(pooled)"
    )
    return (
        per_feature.withColumn("value", F.explode_outer("tests"))
        .groupBy("ticker", "feature", "train_min", "train_max")
        .agg(
            F.expr("count_if(value < train_min) AS rows_below"),
            F.expr("count_if(value > train_max) AS rows_above"),
            F.max(F.greatest(*gaps)).alias("cdf_gap"),
        )
    )


def find_best_splits(
    train_df: DataFrame, min_leaf: int = NIGHTLY_FOREST_SETTINGS.min_leaf
) -> DataFrame:
    """Find the threshold per ticker and feature that most reduces the squared error of both targets.

    With centred targets, a split whose left side sums to ``s`` has gain ``s^2 * n / (left_rows * right_rows)``, so
    cumulative sums in value order score every split. Ties resolve to the lowest threshold. A ticker has at most one
    row per day, and its features are sorted within one task, so rows are not duplicated per feature.
    """

    def find_ticker_splits(series: pa.Table) -> pa.Table:
        series = series.sort_by("bar_date")
        features = to_input_matrix(series)
        num_rows = len(series)
        targets = np.array([series[name].to_numpy() for name in TARGETS])
        deviations = targets - targets.mean(axis=1, keepdims=True)
        order = features.argsort(axis=1, kind="stable")
        values = np.take_along_axis(features, order, axis=1).astype(np.float64)
        next_values = np.roll(values, -1, axis=1)
        left_rows = np.arange(1, num_rows + 1)

        # NaN sorts last and counts as the highest value, as it does in Spark.
        is_valid = (next_values != values) & ~np.isnan(values)
        is_valid &= np.minimum(left_rows, num_rows - left_rows) >= max(min_leaf, 1)
        squared_sums = (deviations.take(order, axis=1).cumsum(axis=2) ** 2).sum(axis=0)
        gains = np.where(
            is_valid,
            squared_sums * num_rows / np.maximum(left_rows * (num_rows - left_rows), 1),
            0,
        )
        best_gains = gains.max(axis=1)
        feature_idx = np.flatnonzero(best_gains > MIN_GAIN)
        split_idx = (
            gains[feature_idx] >= best_gains[feature_idx, None] * (1 - TIE_TOLERANCE)
        ).argmax(axis=1)
        return pa.table(
            {
                "ticker": pa.repeat(series["ticker"][0], feature_idx.size),
                "feature": pa.array(list(FEATURES)).take(feature_idx),
                "threshold": (
                    values[feature_idx, split_idx] + next_values[feature_idx, split_idx]
                )
                / 2,
                "left_rows": left_rows[split_idx],
                "right_rows": num_rows - left_rows[split_idx],
                "gain_share": gains[feature_idx, split_idx] / (deviations**2).sum(),
            }
        )

    schema = struct(
        ticker=STRING,
        feature=STRING,
        threshold=DOUBLE,
        left_rows=LONG,
        right_rows=LONG,
        gain_share=DOUBLE,
    )
    inputs = train_df.select(
        "ticker", "bar_date", feature_vector().alias("input"), *TARGETS
    )
    return inputs.groupBy("ticker").applyInArrow(find_ticker_splits, schema)


def _feature_name(index_col: str) -> Column:
    return F.get(F.lit(list(FEATURES)), index_col)
