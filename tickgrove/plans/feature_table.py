"""Build the stored feature table and update it incrementally from new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.features import (
    MarketData,
    changed_features,
    build_feature_matrix,
)
from tickgrove.schemas import BAR_VALUES
from tickgrove.session import materialize
from tickgrove.sources.store import Store

# Bar columns required to build and update the table.
_BAR_COLUMNS = ["ticker", "bar_date", "bar_id", *BAR_VALUES]


def materialize_market(market: MarketData) -> MarketData:
    """Materialize the market data so the table can be built and then updated without rereading the feeds."""
    bars = market.bars.select(*_BAR_COLUMNS)
    return MarketData(
        materialize(bars), materialize(market.macro), materialize(market.fundamentals)
    )


def build_feature_table(market: MarketData, store: Store, commit_name: str) -> None:
    """Fully rebuild the table. Required whenever macro closes or fundamentals change."""
    store.features.replace(
        build_feature_matrix(market).withColumn("action", F.lit("insert")), commit_name
    )


def update_feature_table(
    market: MarketData, new_bars: DataFrame, store: Store, commit_name: str
) -> DataFrame:
    """Upsert and return the rows affected by ``new_bars``. The table must already reflect ``market``."""
    incoming_bars = materialize(new_bars.select(*_BAR_COLUMNS))
    store.features.append(changed_features(market, incoming_bars), commit_name)
    return store.features.read_written(commit_name)
