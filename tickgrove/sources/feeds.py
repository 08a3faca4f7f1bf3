"""Readers for the input tables: price provider data, user configuration and the output of previous runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickgrove.functions.dates import ALL_HISTORY, Period
from tickgrove.operators.bars import get_daily_bars
from tickgrove.operators.features import MarketData
from tickgrove.operators.fundamentals import get_latest_fundamentals
from tickgrove.operators.macro import get_daily_macro
from tickgrove.operators.watchlists import TickerFilter, all_tickers
from tickgrove.schemas import FEEDS
from tickgrove.sources.folders import NO_MAX_FILE_AGE_OPTIONS

BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Feeds:
    """A folder with one Parquet file or directory ``NAME.parquet`` for each table in `schemas.FEEDS`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(FEEDS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Stream the table's files in micro-batches of about ``batch_bytes``, or with no size limit if ``None``."""
        reader = self.spark.readStream.schema(FEEDS[name]).options(
            **NO_MAX_FILE_AGE_OPTIONS
        )
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file stream source only accepts a single file as a glob, so wrap the name in braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def market(
        self, period: Period = ALL_HISTORY, only: TickerFilter = all_tickers
    ) -> MarketData:
        """Return the daily bars and macro closes for ``period``, along with the latest fundamentals."""
        return MarketData(
            get_daily_bars(only(self.read("price_bars")), period),
            get_daily_macro(self.read("macro_bars"), period),
            get_latest_fundamentals(only(self.read("ticker_info"))),
        )
