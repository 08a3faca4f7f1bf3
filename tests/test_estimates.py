"""Tests comparing the approximate queries with exact results."""

from math import ceil, floor

import pytest

from tests.comparison import fetch_sql_rows
from tickgrove.operators.feed_quality import summarize_feed_coverage
from tickgrove.queries.accuracy import approx_error_quantiles
from tickgrove.queries.common_sql import DELIVERIES, SCORED_LEDGER, unpivot_features
from tickgrove.queries.features_sql import FEATURE_MATRIX
from tickgrove.queries.quality import approx_feature_quantiles, approx_feed_coverage


@pytest.fixture(params=["larger_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values_near_quantile(sorted_values, quantile):
    """Return the values within a 0.5% rank error of the given quantile."""
    size = len(sorted_values)
    return sorted_values[
        max(floor((quantile - 0.005) * size), 1) - 1 : ceil((quantile + 0.005) * size)
    ]


def test_error_quantiles(spark, folder):
    sql = f"""SELECT horizon, CAST(date_trunc('month', target_date) AS DATE), list(mae_pct ORDER BY mae_pct)
              FROM ({SCORED_LEDGER}) WHERE mae_pct IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(approx_error_quantiles(spark, folder).collect())
    for row, (horizon, month, errors) in zip(
        estimates, fetch_sql_rows(folder, sql), strict=True
    ):
        assert row[:3] == (horizon, month, len(errors))
        assert all(
            row[f"p{percent}"] in values_near_quantile(errors, percent / 100)
            for percent in (50, 90, 99)
        )


def test_feature_quantiles(spark, folder):
    sql = f"""SELECT feature, list(x ORDER BY x) FROM ({unpivot_features(FEATURE_MATRIX, "DOUBLE")})
              WHERE x IS NOT NULL GROUP BY feature"""
    exact = dict(fetch_sql_rows(folder, sql))
    estimates = approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == 7 * len(exact)
    for row in estimates:
        assert row.value_count == len(exact[row.feature])
        assert pytest.approx(row.estimate, rel=1e-9) in values_near_quantile(
            exact[row.feature], row.percent / 100
        )


def test_feed_coverage(spark, folder):
    sql = f"""SELECT period, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, bar_date))
              FROM (SELECT *, unnest([strftime(bar_date, '%Y-%m'), strftime(bar_date, '%Y'), 'all']) AS period
                    FROM ({DELIVERIES}))
              GROUP BY period ORDER BY period"""
    estimates = sorted(approx_feed_coverage(spark, folder).collect())
    for row, exact in zip(estimates, fetch_sql_rows(folder, sql), strict=True):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    ids_df = spark.range(0, 200_000, numPartitions=1)
    bars_df = ids_df.selectExpr(
        "string(id div 50) AS ticker", "timestamp(id % 50 * 86400) AS bar_ts"
    )
    baseline, duplicated = (
        sorted(summarize_feed_coverage(df).collect())
        for df in (bars_df, bars_df.union(bars_df).repartition(7))
    )
    assert duplicated == [
        (row.period, 2 * row.raw_rows, row.tickers, row.ticker_days) for row in baseline
    ]
