"""Test the training, inference and end-to-end nightly jobs using small forests."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from tests.comparison import snapshot_files
from tests.made_up import (
    TODAY,
    fetch,
    make_log_row,
    make_macro_bars,
    make_price_bars,
    last_weekdays,
    write_feeds,
)
from tickgrove.operators.audit import with_error_metrics
from tickgrove.operators.forest import ForestSettings
from tickgrove.plans.inference import run_inference
from tickgrove.plans.records import append_forecasts, import_forecast_log
from tickgrove.plans.registry import load_models, save_models
from tickgrove.queries.audit_sql import AUDIT_FORECASTS
from tickgrove.queries.ingest_sql import INGEST_PRICE_HISTORY
from tickgrove.sources.feeds import Feeds

SMALL_FOREST = ForestSettings(trees=4)
RUN_SEQ = 2


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Build the input feeds for a nightly run.

    STALE's five-year response ends a week early, but a later response has the closes needed to audit its forecast.
    """
    days = last_weekdays(260)
    bars = [
        *make_price_bars("ZED", days, fetch_id=1),
        *make_price_bars("STALE", days[:-5], fetch_id=2),
        *make_price_bars("YOUNG", days[-210:], fetch_id=3),
        *make_price_bars("UNLISTED", days, fetch_id=4),
        *make_price_bars("STALE", days[-5:], fetch_id=5),
    ]
    tables = dict(
        price_bars=bars,
        fetch_log=[
            *map(fetch, range(1, 5), ["ZED", "STALE", "YOUNG", "UNLISTED"]),
            fetch(5, "STALE", "1mo"),
        ],
        macro_bars=make_macro_bars(days),
        watchlists=[
            dict(list_id=1, ticker_spec="ZED,STALE,YOUNG,UNKNOWN"),
            dict(list_id=2, ticker_spec="STALE"),
        ],
        forecast_log=[make_log_row(50, "UNLISTED", date(2025, 7, 17))],
    )
    return Feeds(spark, write_feeds(tmp_path_factory.mktemp("night"), **tables))


def test_inference_raises_on_missing_model_path(feeds, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_inference(
            feeds,
            str(tmp_path / "nowhere"),
            feeds.read("watchlists"),
            TODAY,
            str(tmp_path),
        )


def test_append_to_corrupt_forecast_log_fails_without_writing(feeds, store):
    import_forecast_log(store, feeds.read("forecast_log"))
    for path in Path(store.forecast_log.path).rglob("*.parquet"):
        # Simulate file corruption.
        path.write_text("not a Parquet file")
    files_before = snapshot_files(store.folder)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        append_forecasts(
            store, feeds.read("forecast_log"), feeds.read("watchlists"), RUN_SEQ
        )
    assert snapshot_files(store.folder) == files_before


def test_save_models_is_idempotent_and_round_trips(spark, odd, store):
    trees_df = odd.read("forest_trees")
    for batch_df in (trees_df.filter("run_seq < 5"), trees_df, trees_df):
        save_models(store, batch_df)
    assert store.models.version() == 2
    assert sorted(load_models(spark, store.models.path).collect()) == sorted(
        trees_df.collect()
    )
