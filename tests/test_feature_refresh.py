"""Tests for the feature table refresh: reuse of inputs shared by the build and update, duplicates and null keys."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import TODAY, bar, fetch, last_weekdays
from tests.plans import get_physical_plan
from tickgrove.operators import watchlists
from tickgrove.queries.features import refresh_feature_table
from tickgrove.sources.tables import Table


def test_build_and_update_do_not_rescan_feeds(spark, make_feeds, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans, original_save = [], Table._save
    monkeypatch.setattr(
        Table,
        "_save",
        lambda self, df, *args: plans.append(get_physical_plan(df))
        or original_save(self, df, *args),
    )
    feeds = make_feeds(
        price_bars=[bar("A", TODAY, 1), bar("A", TODAY, 2, fetch_id=2)],
        fetch_log=[fetch(1, "A")],
    )

    assert_same_rows(
        refresh_feature_table(spark, feeds.folder).select("action", "close_price"),
        [("update", 2)],
    )
    build_plan, update_plan = plans
    assert "FileScan" not in build_plan + update_plan
    (old_bars_semi_join,) = (
        line for line in update_plan.splitlines() if "LeftSemi" in line
    )
    assert "BroadcastHashJoin" in old_bars_semi_join


@pytest.mark.parametrize("broadcast_bytes", [watchlists.BROADCAST_BYTES, 0])
def test_handles_duplicates_and_null_keys_with_and_without_broadcast(
    spark, make_feeds, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(watchlists, "BROADCAST_BYTES", broadcast_bytes)
    day1, day2, day3 = last_weekdays(3)
    old_bars = [
        bar("A", day1, None),
        bar("A", day2, 2),
        bar("QUIET", day1, 1),
        bar(None, day1, 1),
    ]
    new_bars = [
        bar("A", day1, float("nan"), fetch_id=2),
        bar("A", day2, 3, fetch_id=2),
        bar("A", day3, 4, fetch_id=None),
        bar("A", day3, 9, fetch_id=2, bar_ts=None),
        bar(None, day1, 5, fetch_id=2),
    ]
    feeds = make_feeds(
        price_bars=(old_bars + new_bars) * 2,
        fetch_log=[fetch(1, "A"), fetch(2, "A", day=TODAY)] * 2,
    )
    assert_same_rows(
        refresh_feature_table(spark, feeds.folder).select(
            "ticker", "bar_date", "action", "close_price"
        ),
        [("A", day2, "update", 3), ("A", day3, "insert", 4), (None, day1, "insert", 5)],
    )
