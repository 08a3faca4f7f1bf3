"""Shared helpers for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickgrove.functions.dates import AUDIT_MONTHS, TRAINING_MONTHS, Period
from tickgrove.operators.features import build_feature_matrix
from tickgrove.operators.labels import label_and_split
from tickgrove.plans.audit import due_evaluations
from tickgrove.plans.file_import import import_price_files
from tickgrove.plans.records import import_forecast_log, import_ledger
from tickgrove.session import new_shared_path, get_partition_count
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.history_csv import land_files, read_landing_folder
from tickgrove.sources.log_csv import write_lines
from tickgrove.sources.store import Store, format_run_name

# Default as-of date for the queries.
AS_OF = date(2025, 7, 18)

FIRST_RUN = 1


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory, using the session's partition count as the bucket count."""
    return Store.create(
        spark, new_shared_path(spark, "store"), get_partition_count(spark)
    )


def create_store_with_records(feeds: Feeds) -> Store:
    """Create a store and import the forecast log and audit ledger from the feeds."""
    store = create_store(feeds.spark)
    import_forecast_log(store, feeds.read("forecast_log"))
    import_ledger(store, feeds.read("audit_ledger"))
    return store


def create_store_from_files(files: DataFrame) -> Store:
    """Write the price files to a landing directory and import them into a new store."""
    spark = files.sparkSession
    landing_dir = new_shared_path(spark, "landing")
    store = create_store(spark)
    land_files(files, landing_dir)
    import_price_files(
        read_landing_folder(spark, landing_dir), store, format_run_name(FIRST_RUN)
    )
    return store


def write_landing_file(feeds: Feeds, feed_name: str) -> str:
    """Write a feed's lines as text to a new path in the shared directory and return the path."""
    path = new_shared_path(feeds.spark, feed_name)
    write_lines(feeds.read(feed_name), path)
    return path


def build_training_features(feeds: Feeds, as_of: date) -> DataFrame:
    """Build features over the training period for every ticker in the price feed."""
    return build_feature_matrix(feeds.market(Period.trailing(as_of, TRAINING_MONTHS)))


def build_training_rows(feeds: Feeds, as_of: date) -> DataFrame:
    """Add labels and the train/test split to the output of `build_training_features`."""
    return label_and_split(build_training_features(feeds, as_of))


def compute_nightly_evaluations(feeds: Feeds, as_of: date) -> DataFrame:
    """Return the rows the nightly audit would append to the source ledger, without writing them."""
    log, ledger, raw_bars = map(
        feeds.read, ("forecast_log", "audit_ledger", "price_bars")
    )
    return due_evaluations(log, ledger, raw_bars, Period.trailing(as_of, AUDIT_MONTHS))
