import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import TODAY, make_df
from tickgrove.operators.features import get_latest_features
from tickgrove.operators.feed_quality import DELIVERIES_PER_BLOCK, find_close_revisions
from tickgrove.operators.keyed import (
    join_as_of,
    newest_rows,
    with_global_row_number,
    with_trailing_window_columns,
)
from tickgrove.operators.models import get_latest_models
from tickgrove.operators.scoring import compute_forecast_spread
from tickgrove.queries.common import build_training_features
from tickgrove.queries.scoring_sql import FORECAST_SPREAD


def test_deduplication_keeps_latest_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, id long, x double",
        [("a", 1, 5.0), ("a", 2, None), ("a", 2, None), ("A", 0, 1.0)],
    )
    assert_same_rows(newest_rows(df, ["key"], "id"), [("a", 2, None), ("A", 0, 1.0)])


def test_as_of_join_selects_highest_known_version_not_latest_date(spark):
    left_df = make_df(
        spark,
        "key string, day date",
        [("a", date(2025, 1, day)) for day in (1, 2, 3, 9)] + [("b", date.max)],
    )
    right_rows = [
        ("a", date(2025, 1, day), version)
        for day, version in [(2, 5), (2, 4), (3, 1), (9, 6), (10, 7)]
    ]
    joined_df = join_as_of(
        left_df,
        make_df(spark, "key string, day date, id int", right_rows),
        "key",
        "day",
        "id",
    )
    assert sorted((row.day.day, row.id) for row in joined_df.collect()) == [
        (2, 5),
        (3, 5),
        (9, 6),
    ]


def test_global_row_number_is_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(1000).withColumn("scrambled", F.xxhash64("id"))
    numbered_df = with_global_row_number(df, ["scrambled"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row.number for row in numbered_df.orderBy("scrambled").collect()] == list(
        range(1, 1001)
    )


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_splitting_hot_key_preserves_window_results_and_duplicates(
    spark, uncoalesced, block_rows
):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", "c"]), position, rng.randrange(100))
        for position in range(200)
    ]
    rows = sorted(rows + rows[::3], key=lambda row: row[1])
    expected = [
        (*row, sum([r[2] for r in rows[: n + 1] if r[0] == row[0]][-5:]))
        for n, row in enumerate(rows)
    ]

    def rolling_sum(window):
        return {"total": F.sum("x").over(window.rowsBetween(-4, 0))}

    df = make_df(spark, "key string, at int, x int", rows)
    assert_same_rows(
        with_trailing_window_columns(
            df, ["key"], ["at"], 4, rolling_sum, F.expr(f"at div {block_rows}")
        ),
        expected,
    )


def test_close_revisions_for_hot_key_spanning_multiple_blocks(spark, uncoalesced):
    deliveries_df = spark.range(4 * DELIVERIES_PER_BLOCK).selectExpr(
        "'HOT' AS ticker",
        "timestamp(0) AS bar_ts",
        "id div 2 AS bar_id",
        "double((bar_id + 1) div 1000) close_price",
    )
    revisions_df = find_close_revisions(deliveries_df).select(
        "previous_bar_id", "bar_id"
    )
    assert_same_rows(
        revisions_df,
        [(bar_id - 1, bar_id) for bar_id in range(999, 2 * DELIVERIES_PER_BLOCK, 1000)],
    )


def test_forecast_spread_deciles_match_sql_for_sharded_forest(odd, uncoalesced):
    features_df = get_latest_features(build_training_features(odd, TODAY))
    trees_df = get_latest_models(odd.read("forest_trees"))
    assert_matches_sql(
        compute_forecast_spread(features_df, trees_df, shard_trees=3),
        odd.folder,
        FORECAST_SPREAD,
    )
