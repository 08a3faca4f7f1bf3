"""Tests that per-task memory does not grow with the number of bars when publishing or reading past versions."""

import pytest

from tests.made_up import bar, fetch, last_weekdays
from tests.plans import get_physical_plan
from tickgrove.operators import watchlists
from tickgrove.plans.ingest import publish_past_versions, read_version_by_run


@pytest.fixture
def two_nights(make_feeds):
    requests = [
        fetch(fetch_id, f"T{fetch_id % 20}", run_seq=1 + fetch_id // 20)
        for fetch_id in range(30)
    ]
    bars = [
        bar(
            request["ticker"],
            day,
            float(request["run_seq"]),
            fetch_id=request["fetch_id"],
        )
        for request in requests
        for day in last_weekdays(3)
    ]
    return make_feeds(fetch_log=requests, price_bars=bars)


@pytest.mark.parametrize("limit", [1, watchlists.BROADCAST_BYTES])
def test_reading_version_does_not_sort_bars(
    two_nights, store, set_conf, monkeypatch, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(watchlists, "BROADCAST_BYTES", limit)
    assert publish_past_versions(two_nights, store) == [1, 2]
    bars_df = read_version_by_run(store, 2)
    assert "Sort" not in get_physical_plan(bars_df)
    assert (
        sorted(row.close_price for row in bars_df.collect()) == [1.0] * 30 + [2.0] * 30
    )
