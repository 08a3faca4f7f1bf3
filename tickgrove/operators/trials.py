"""Out-of-sample trials of the forest. All of a trial's tickers, folds and settings are fitted in one Spark stage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.operators.forecasts import return_mae_aggregates
from tickgrove.operators.forest import (
    NIGHTLY_FOREST_SETTINGS,
    ForestSettings,
    fit_and_sum_predictions,
    with_mean_returns,
    materialize_trial_rows,
)
from tickgrove.operators.labels import HOLDOUT_ROWS
from tickgrove.schemas import HORIZONS, TARGETS
from tickgrove.session import materialize

# The nightly forest and its predecessor, which has fewer trees and no depth or leaf-size limits.
CANDIDATE_FORESTS = {
    "limited": NIGHTLY_FOREST_SETTINGS,
    "unlimited": ForestSettings(trees=100, max_depth=None, min_leaf=1),
}
BASELINE_NAME = "no_change"


def validate_walk_forward(
    df: DataFrame, settings: ForestSettings = NIGHTLY_FOREST_SETTINGS, folds: int = 3
) -> DataFrame:
    """Predict each ticker's latest ``folds`` holdout periods, each with a forest fitted on all earlier rows."""
    split = F.expr(f"IF(age > {HOLDOUT_ROWS}, 'train', 'test')")
    labelled = materialize_trial_rows(
        df.filter("train_rows > 0 AND age > 0").withColumn("split", split)
    )
    trials = (
        labelled.select("ticker", "train_rows")
        .distinct()
        .withColumn("fold", F.explode(F.lit(list(range(1, folds + 1)))))
        .withColumn("rewind", F.expr(f"{HOLDOUT_ROWS} * (fold - 1)"))
        .withColumns(
            {"train_rows": F.expr("train_rows - rewind"), "forest": settings.column()}
        )
        .filter("train_rows > 0")
    )
    scored = with_mean_returns(fit_and_sum_predictions(labelled, trials))
    return scored.select(
        "ticker", "bar_date", "fold", "train_rows", *TARGETS, "return_1d", "return_5d"
    )


def compare_settings(
    df: DataFrame, candidates: Mapping[str, ForestSettings] = CANDIDATE_FORESTS
) -> DataFrame:
    """Compare per-ticker holdout errors of the candidates and a no-change baseline, marking the lowest ``chosen``."""
    settings = F.array(
        [
            F.struct(F.lit(name).alias("setting"), forest.column().alias("forest"))
            for name, forest in candidates.items()
        ]
    )
    labelled = materialize_trial_rows(df)
    trials = (
        labelled.select("ticker", "train_rows")
        .distinct()
        .select("*", F.inline(settings))
    )
    scored = materialize(with_mean_returns(fit_and_sum_predictions(labelled, trials)))
    baseline = scored.filter(F.col("setting") == min(candidates)).withColumns(
        {
            "setting": F.lit(BASELINE_NAME),
            **{f"return_{horizon}": F.lit(0.0) for horizon in HORIZONS},
        }
    )
    errors = (
        scored.unionByName(baseline)
        .groupBy("ticker", "setting", "train_rows")
        .agg(*return_mae_aggregates())
    )
    rank_window = Window.partitionBy("ticker").orderBy(
        F.expr("mae_1d_pct + mae_5d_pct"), "setting"
    )
    return errors.withColumn("chosen", F.row_number().over(rank_window) == 1)
