"""Defines all tables that the jobs persist, under a single root folder."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.operators.bars import merge_bars
from tickgrove.operators.keyed import newest_rows, get_earliest_rows
from tickgrove.operators.watchlists import with_lookup_join_hint
from tickgrove.schemas import INGESTED_VERSION, STORE_SCHEMAS
from tickgrove.session import materialize
from tickgrove.sources.folders import Folder
from tickgrove.sources.series import SeriesTable
from tickgrove.sources.tables import CommitLog, MergeOnReadTable, Table

# Trees dominate a store's size. Thresholds and node values rarely repeat, so dictionary encoding only slows writes.
_TREE_PARQUET_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{name}.list.element": "false"
        for name in ("threshold", "value_1d", "value_5d")
    },
}

# Bucket count for stores not created with `Store.create`. This must never change.
DEFAULT_BUCKETS = 32

_SETTINGS_FILE = "settings.json"


class Store:
    """The tables under ``folder``, with schemas from `schemas.STORE_SCHEMAS`. Each is created on first write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        root = Folder(spark, folder)
        self.buckets = (
            json.loads(root.read_text(_SETTINGS_FILE))["buckets"]
            if root.has(_SETTINGS_FILE)
            else DEFAULT_BUCKETS
        )

        def bucket_expr(ticker_col: str) -> str:
            return f"pmod(xxhash64({ticker_col}), {self.buckets})"

        def table(name: str, **options) -> Table:
            table_cls = MergeOnReadTable if "merge" in options else Table
            return table_cls(spark, f"{folder}/{name}", STORE_SCHEMAS[name], **options)

        self.runs = CommitLog(spark, f"{folder}/runs")

        # Prices: upserted daily, overwritten as full series by the ingest job, or imported from files.
        self.bars = table(
            "bars",
            merge=merge_bars,
            partition=bucket_expr("ticker"),
            order=["ticker", "bar_date"],
        )
        self.series = SeriesTable(spark, f"{folder}/series", self.buckets)
        self.past_series = table("past_series")
        self.snapshots = table("snapshots", optional=list(INGESTED_VERSION))
        self.ingest_results = table("ingest_results")
        self.ingest_nights = table("ingest_nights")
        self.file_series = table(
            "file_series",
            merge=_filter_latest_file,
            partition=bucket_expr("symbol"),
            order=["symbol"],
        )
        self.seen_files = table("seen_files", merge=_last_write_wins("path"))
        self.quarantine = table("quarantine")
        self.macro = table("macro")

        self.features = table(
            "features",
            merge=_last_write_wins("ticker", "bar_date"),
            partition=_month_partition_expr("bar_date"),
            gather=False,
            options={"compression": "zstd"},
        )
        self.indicators = table(
            "indicators",
            merge=_last_write_wins("ticker"),
            partition=bucket_expr("ticker"),
        )

        self.models = table(
            "models", options=_TREE_PARQUET_OPTIONS, optional=["train_rows"]
        )
        self.models_index = table("models_index", order=["ticker"])
        self.model_repairs = table("model_repairs")
        self.pooled_models = CommitLog(spark, f"{folder}/pooled_models")
        self.training_results = table("training_results")
        self.defaulted_series = table("defaulted_series")
        self.forecast_log = table("forecast_log")
        self.answers = table("answers")

        # Rejected lines and line counts from CSV imports of a log or ledger.
        self.rejected_lines = table("rejected_lines")
        self.import_counts = table("import_counts")

        lineage_cols = ["log_id", "bar_id", "line_no", "repeats", "decided_on", "extra"]
        self.ledger = table("ledger", optional=lineage_cols, order=["eval_id"])
        self.lapses = table("lapses", order=["eval_id"])
        self.early_closes = table("early_closes")
        self.closed_days = table(
            "closed_days",
            merge=_last_write_wins("ticker", "target_date"),
            partition=_month_partition_expr("target_date"),
        )
        self.open_forecasts = table(
            "open_forecasts",
            merge=_merge_open_forecasts,
            partition=_month_partition_expr("target_date"),
        )
        self.audit_scorecards = table("audit_scorecards")
        self.live_scorecards = table(
            "live_scorecards", merge=_last_write_wins("run_seq", "horizon")
        )

        self.forecast_report = CommitLog(spark, f"{folder}/forecast_report")
        self.forecast_messages = table("forecast_messages")
        self.audit_report = CommitLog(spark, f"{folder}/audit_report")
        self.audit_messages = table("audit_messages")

    @classmethod
    def create(cls, spark: SparkSession, folder: str, buckets: int) -> Store:
        """Create a store with a permanent number of ticker ``buckets``. Each series bucket is read by one task."""
        root = Folder(spark, folder)
        if buckets < 1 or root.names():
            raise ValueError(
                f"A new store needs at least one bucket and an empty folder, unlike {folder}."
            )
        root.publish(_SETTINGS_FILE, json.dumps({"buckets": buckets}))
        return cls(spark, folder)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.folder}/checkpoints/{stream_name}"


def format_run_name(run_seq: int) -> str:
    """Return the commit name that a run uses for every table it writes."""
    return f"run-{run_seq}"


def _month_partition_expr(date_col: str) -> str:
    return f"100 * year({date_col}) + month({date_col})"


def _last_write_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return partial(newest_rows, keys=keys, by="commit_no")


def _filter_latest_file(rows: DataFrame) -> DataFrame:
    """Return the bars from each symbol's latest file. Each file is reduced to one row before comparison."""
    file_version = F.struct("file_id", "commit_no")
    files = (
        rows.select("symbol", "file_id", "commit_no")
        .distinct()
        .withColumn("arrival", file_version)
    )
    latest = materialize(files).groupBy("symbol").agg(F.max("arrival").alias("arrival"))
    return rows.withColumn("arrival", file_version).join(
        with_lookup_join_hint(latest, "symbol"), latest.columns, "left_semi"
    )


def _merge_open_forecasts(rows: DataFrame) -> DataFrame:
    return get_earliest_rows(
        rows, ["eval_id"], "log_id", closed=F.bool_or("closed")
    ).filter("NOT closed")
