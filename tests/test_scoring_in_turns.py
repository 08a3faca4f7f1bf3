"""Test batched scoring against stored trees for holdout sets too large for one broadcast, using synthetic prices."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import TODAY
from tickgrove.operators import forecasts, scoring
from tickgrove.operators.forest import ForestSettings, fit_forests
from tickgrove.operators.labels import train_rows
from tickgrove.queries.common import build_training_rows
from tickgrove.session import materialize

SMALL_FOREST = ForestSettings(trees=4)


@pytest.mark.parametrize("turn_rows", [1, 63])
def test_batched_scoring_handles_multi_file_forests_and_files_exceeding_batch_size(
    spark, odd, tmp_path, turn_rows
):
    df = materialize(build_training_rows(odd, TODAY))
    path = str(tmp_path / "model trees")
    fitted_df = fit_forests(train_rows(df), SMALL_FOREST).selectExpr(
        "*", "1L AS run_seq"
    )
    fitted_df.write.option("maxRecordsPerFile", 3).parquet(path)
    trees_df = spark.read.parquet(path)
    holdout_df = forecasts.select_rows_to_score(df)
    batched_df = scoring.score_in_file_batches(holdout_df, trees_df, turn_rows)
    shuffled_df = scoring.score_series(holdout_df, trees_df)
    assert batched_df.dtypes == shuffled_df.dtypes and not batched_df.isEmpty()
    assert_same_rows(batched_df, shuffled_df)
