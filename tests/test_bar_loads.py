from tests.made_up import TODAY, bar
from tests.plans import get_physical_plan, get_shuffle_keys
from tickgrove.operators.bars import prepare_bar_batch


def test_batch_deduplicates_without_hash_aggregate_and_shuffles_by_ticker_and_date(
    make_feeds,
):
    latest_bar = bar("A", TODAY, None, bar_id=9)
    rows = [
        bar("A", TODAY, 1.0, bar_id=5),
        latest_bar,
        latest_bar,
        bar("A", TODAY, 2.0, bar_id=3),
    ]
    batch_df = prepare_bar_batch(
        make_feeds(price_bars=[*rows, bar("B", TODAY, 4.0, bar_id=1)]).read(
            "price_bars"
        )
    )
    assert "HashAggregate" not in get_physical_plan(batch_df) and get_shuffle_keys(
        batch_df
    ) == ["ticker, bar_date"]
    bars = batch_df.select("ticker", "close_price", "bar_id", "first_bar_id").collect()
    assert sorted(bars) == [("A", None, 9, 3), ("B", 4.0, 1, 1)]
