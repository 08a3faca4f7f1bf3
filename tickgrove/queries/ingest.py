"""Price ingestion and export queries: watchlists, provider responses, CSV files and published versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.operators import responses
from tickgrove.operators.bars import get_daily_bars
from tickgrove.operators.history_lines import file_report, file_symbol, parse_lines
from tickgrove.operators.macro import MACRO_SYMBOLS
from tickgrove.operators.watchlists import explode_watchlists, with_list_counts
from tickgrove.plans.file_import import imported_bars, refresh_macro_table
from tickgrove.plans.ingest import (
    diff_versions,
    merge_deliveries,
    get_latest_version,
    publish_past_versions,
    read_version_by_run,
    run_ingest,
    run_missed_ingests,
    get_storage_history,
    get_version_history,
)
from tickgrove.plans.upkeep import compact_series, verify_series
from tickgrove.queries.common import (
    AS_OF,
    FIRST_RUN,
    create_store,
    create_store_from_files,
)
from tickgrove.schemas import BAR_VALUES, SERIES_EXTENT
from tickgrove.session import new_shared_path
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.history_csv import read_export_folder, write_export_folder
from tickgrove.sources.store import format_run_name


def watchlist_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist entry with its position and the number of watchlists containing its ticker."""
    return with_list_counts(
        explode_watchlists(Feeds(spark, data_dir).read("watchlists"))
    )


def ingest_price_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly ingest and return the stored five-year series for watchlist tickers and macro symbols."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    run_ingest(feeds, store, feeds.read("watchlists"), as_of, FIRST_RUN)
    return store.series.read().select("kind", "symbol", "bar_date", *BAR_VALUES)


def ingest_successive_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all nightly ingests into one store and summarize each series and its changes per version."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    run_missed_ingests(feeds, store, feeds.read("watchlists"))
    series_cols = (
        "run_seq",
        "version_no",
        "kind",
        "symbol",
        "request_run_seq AS source_run_seq",
        "fetch_id",
    )
    return get_version_history(store).selectExpr(
        *series_cols, *SERIES_EXTENT, "last_close", "added", "removed", "restated"
    )


def ingest_write_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all nightly ingests into one store and count total and newly written bars per version."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    run_missed_ingests(feeds, store, feeds.read("watchlists"))
    return get_storage_history(store)


def newest_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all nightly ingests and return the bars added, removed or restated in the latest version."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    run_missed_ingests(feeds, store, feeds.read("watchlists"))
    latest_version = get_latest_version(store)
    return diff_versions(store, max(latest_version - 1, 0), latest_version)


def verify_series_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all nightly ingests, compact the store and verify each series against its stored checksum."""
    feeds = Feeds(spark, data_dir)
    store = create_store(spark)
    run_missed_ingests(feeds, store, feeds.read("watchlists"))
    compact_series(store)
    return verify_series(store)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingest's success count and failed tickers for each watchlist."""
    feeds = Feeds(spark, data_dir)
    return responses.ingest_summary(
        feeds.read("watchlists"), feeds.read("fetch_log"), feeds.read("price_bars")
    )


def merge_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw bars in batches and return the stored bars, one per ticker and UTC date."""
    store = create_store(spark)
    merge_deliveries(Feeds(spark, data_dir).read("price_bars"), store)
    return store.bars.read().drop("first_bar_id")


def publish_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a price snapshot for every successful ingest and list the series in each version."""
    store = create_store(spark)
    publish_past_versions(Feeds(spark, data_dir), store)
    return store.snapshots.read().selectExpr(
        "run_seq",
        "symbol AS ticker",
        "fetch_id",
        "source_run_seq = run_seq AS refreshed",
        "bar_count",
        "first_date",
        "last_date",
    )


def read_snapshot_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars in the latest published snapshot, looked up by run number."""
    store = create_store(spark)
    versions = publish_past_versions(Feeds(spark, data_dir), store)
    bars = read_version_by_run(store, max(versions, default=FIRST_RUN))
    return bars.selectExpr("symbol AS ticker", "bar_date", *BAR_VALUES, "fetch_id")


def history_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed price file and identify the current file for each symbol."""
    return file_report(Feeds(spark, data_dir).read("history_files"))


def import_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price files to a landing directory, import them and return the parsed ticker bars."""
    return imported_bars(
        create_store_from_files(Feeds(spark, data_dir).read("history_files"))
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the price files and return the quarantined lines with their source file and line number."""
    return create_store_from_files(
        Feeds(spark, data_dir).read("history_files")
    ).quarantine.read()


def import_macro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and import the index and volatility files, and return the macro table keyed by date."""
    files = Feeds(spark, data_dir).read("history_files")
    store = create_store_from_files(
        files.filter(file_symbol(F.col("file_name")).isin(*MACRO_SYMBOLS))
    )
    refresh_macro_table(store, format_run_name(FIRST_RUN))
    return store.macro.read()


def export_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily bars to one CSV file per ticker, then read the files back and return the parsed lines."""
    export_dir = new_shared_path(spark, "export")
    write_export_folder(
        get_daily_bars(Feeds(spark, data_dir).read("price_bars")), export_dir
    )
    lines = parse_lines(read_export_folder(spark, export_dir))
    return lines.selectExpr(
        "file_name", "line_no", "symbol AS ticker", "bar_date", *BAR_VALUES
    )
