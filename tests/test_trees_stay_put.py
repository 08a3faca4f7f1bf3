"""Tests that scoring broadcasts the few input rows per model instead of shuffling the much larger stored trees."""

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.made_up import TODAY
from tests.plans import get_physical_plan
from tickgrove.operators.forecasts import select_rows_to_score
from tickgrove.operators.forest import ForestSettings, fit_forests
from tickgrove.operators.labels import train_rows
from tickgrove.operators.scoring import MAX_BROADCAST_ROWS, score_series
from tickgrove.plans.registry import save_models
from tickgrove.plans.repair import forecast_from_registry
from tickgrove.queries.common import build_training_rows
from tickgrove.session import materialize


@pytest.fixture
def without_cogroups(monkeypatch):
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda *_: pytest.fail("The trees were shuffled to their rows."),
    )


def test_broadcast_and_shuffle_scoring_match_and_large_inputs_are_not_broadcast(odd):
    labeled_df = materialize(build_training_rows(odd, TODAY))
    fitted_df = fit_forests(
        train_rows(labeled_df).filter("ticker <> 'FLAT'"), ForestSettings(trees=5)
    )
    trees_df = materialize(fitted_df.selectExpr("*", "1L AS run_seq"))
    holdout_df = select_rows_to_score(labeled_df)
    versioned_df = holdout_df.withColumn(
        "model_run_seq", F.expr("explode(array(1L, 2L))")
    )
    for input_df in (holdout_df.union(holdout_df), versioned_df):
        broadcast_df, shuffled_df = (
            score_series(input_df, trees_df, row_count=count)
            for count in (input_df.count(), MAX_BROADCAST_ROWS + 1)
        )
        assert "CoGroup" not in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
        assert broadcast_df.dtypes == shuffled_df.dtypes and not broadcast_df.isEmpty()
        assert_same_rows(broadcast_df, shuffled_df)


def test_forecast_from_registry_broadcasts_latest_rows(odd, store, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    save_models(store, odd.read("forest_trees"))
    forecasts_df = forecast_from_registry(odd, store, TODAY)
    assert "BroadcastHashJoin [ticker], [ticker], Inner" in get_physical_plan(
        forecasts_df
    )
    assert not forecasts_df.filter("pred_1d IS NOT NULL").isEmpty()
