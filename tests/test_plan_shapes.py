"""Test physical plan shapes with size-based automatic broadcast joins disabled."""

import re

import pytest

from tickgrove.operators.scoring import join_models
from tickgrove.queries import accuracy, audit, features, quality, scoring
from tickgrove.schemas import FEATURES
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds


@pytest.fixture
def plan_of(spark, sample_dir, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(query) -> str:
        query(spark, sample_dir).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_indicators_pre_aggregate_hot_tickers_before_shuffling_by_ticker(plan_of):
    plan = plan_of(features.moving_averages)
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [
        "ticker",
        "ticker, bar_date",
    ]
    assert "partial_max_by" in plan and plan.count("+- Sort ") == 1
    (scan,) = find_file_scans(plan, "price_bars")
    assert scan.endswith(
        "struct<bar_id:bigint,ticker:string,bar_ts:timestamp,close_price:double>"
    )


def test_features_labels_and_scoring_share_one_scan_and_sort_of_bars(plan_of):
    plan = plan_of(scoring.holdout_error)
    (scan,) = find_file_scans(plan, "price_bars")
    assert "GreaterThanOrEqual(bar_ts," in scan and "LessThan(bar_ts," in scan
    assert plan.count("Sort [ticker ASC NULLS FIRST, bar_date ASC NULLS FIRST]") == 1


@pytest.mark.parametrize(
    "query",
    [features.training_set, scoring.rebuild_missing_forecasts, scoring.forecast_spread],
)
def test_only_calendar_is_broadcast(plan_of, query):
    plan = plan_of(query)
    assert re.findall(r"Broadcast\w+Join \S+", plan) == [
        "BroadcastHashJoin [bar_date],"
    ]
    assert "CartesianProduct" not in plan


def test_audit_pushes_down_last_month_filter_to_all_three_tables(plan_of):
    plan = plan_of(audit.horizon_scorecard)
    assert "GreaterThanOrEqual(bar_ts," in find_file_scans(plan, "price_bars")[0]
    assert "In(ticker," in find_file_scans(plan, "price_bars")[0]
    assert "GreaterThan(prediction_date," in find_file_scans(plan, "forecast_log")[0]
    assert "GreaterThanOrEqual(eval_id," in find_file_scans(plan, "audit_ledger")[0]


@pytest.mark.parametrize(
    "query",
    [
        audit.unaudited_forecasts,
        audit.ledger_reconciliation,
        quality.point_in_time_valuation,
    ],
)
def test_joins_push_down_timestamp_lower_bound_to_price_scan(plan_of, query):
    assert (
        "GreaterThanOrEqual(bar_ts," in find_file_scans(plan_of(query), "price_bars")[0]
    )


def test_skew_join_splits_large_model_across_tasks(spark, sample_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    trees_df = (
        Feeds(spark, sample_dir)
        .read("forest_trees")
        .drop("ticker")
        .selectExpr("*", "'AAPL' AS ticker")
    )
    trees_df = materialize(trees_df.repartition(4))
    features_df = (
        trees_df.select("ticker")
        .distinct()
        .selectExpr("ticker", *(f"1D AS {name}" for name in FEATURES))
    )
    traversals = (
        join_models(features_df, trees_df)
        .selectExpr("path", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        len(traversals) == trees_df.count()
        and len({traversal.task for traversal in traversals}) > 1
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(accuracy.worst_misses))


def test_literal_ticker_filter_is_pushed_down_to_price_fundamentals_and_model_scans(
    plan_of, odd_dir
):
    plan = plan_of(
        lambda spark, _: scoring.infer_ticker_list(spark, odd_dir, tickers="AAPL")
    )
    for table in ("price_bars", "ticker_info", "forest_trees"):
        assert find_file_scans(plan, table) and all(
            "EqualTo(ticker,AAPL)" in scan for scan in find_file_scans(plan, table)
        )


@pytest.mark.parametrize("query", [quality.bar_revisions, accuracy.rolling_accuracy])
def test_trailing_windows_avoid_global_sort(plan_of, query):
    assert not re.search(
        "rangepartitioning|SinglePartition|ExistingRDD", plan_of(query)
    )
